"""A wavelet matrix: a sequence of ids stored as one bit plane per bit, searchable without decoding.

Each plane holds one bit of every id, most significant first. Between planes, the ids are stably
partitioned by the previous bit, zeros first (Claude and Navarro, "The Wavelet Matrix", 2012).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

# The rank directory stores one count per block, a 12.5% memory overhead per plane.
BLOCK_BITS = 512


class BitPlane:
    """A packed bit vector, padded to whole blocks, with vectorised rank and select."""

    def __init__(self, packed: bytes) -> None:
        self.packed = packed
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, BLOCK_BITS // 64)

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        n_bytes = (len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8
        return cls(np.packbits(bits, bitorder="little").tobytes().ljust(n_bytes, b"\0"))

    @cached_property
    def _ones_before_block(self) -> np.ndarray:
        ones = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        return np.cumsum(ones) - ones

    def unpacked(self, length: int) -> np.ndarray:
        data = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(data, count=length, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        prefix_bits = np.clip(
            offset[:, None] - np.arange(0, BLOCK_BITS, 64), 0, 64
        ).astype(np.uint64)
        block_rank = np.bitwise_count(self._blocks[block] << (64 - prefix_bits)).sum(
            1, dtype=np.int64
        )
        ones = self._ones_before_block[block] + block_rank
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` with each zero-based rank."""
        ones = self._ones_before_block
        rank_directory = ones if bit else np.arange(len(ones)) * BLOCK_BITS - ones
        positions = (
            np.searchsorted(rank_directory, ranks, side="right") - 1
        ) * BLOCK_BITS
        step = BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions


class WaveletMatrix:
    def __init__(
        self, length: int, planes: Sequence[BitPlane], zeros: Sequence[int]
    ) -> None:
        self.length = length
        self.planes = planes
        self.zeros = zeros

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes, zeros = [], []
        for shift in reversed(range(max_id.bit_length())):
            bits = (ids & (1 << shift)) != 0
            zero_ids = ids.compress(~bits)
            one_ids = ids.compress(bits)
            planes.append(BitPlane.of(bits))
            zeros.append(len(zero_ids))
            ids = np.concatenate([zero_ids, one_ids])
        return cls(len(ids), planes, zeros)

    def _levels(self) -> list[tuple[int, BitPlane, int]]:
        return list(zip(reversed(range(len(self.planes))), self.planes, self.zeros))

    def decode(self) -> np.ndarray:
        """Decode the full id sequence. Much faster than accessing every position."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        parent_ids = np.empty_like(ids)
        for shift, plane, zeros in reversed(self._levels()):
            bits = plane.unpacked(self.length)
            parent_ids[np.flatnonzero(~bits)] = ids[:zeros]
            parent_ids[np.flatnonzero(bits)] = ids[zeros:] | (1 << shift)
            ids, parent_ids = parent_ids, ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for shift, plane, zeros in self._levels():
            bits = plane.at(positions)
            ids |= bits << shift
            positions = bits * zeros + plane.rank(bits, positions)
        return ids

    def _bottom(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Map positions along ``token``'s bits to the bottom level, where equal ids are adjacent."""
        if token >> len(self.planes):
            return np.zeros_like(positions)
        for shift, plane, zeros in self._levels():
            bit = token >> shift & 1
            positions = bit * zeros + plane.rank(bit, positions)
        return positions

    def count(self, token: int, bounds: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` between consecutive ``bounds``."""
        return np.diff(self._bottom(token, bounds))

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        positions = np.arange(*self._bottom(token, np.array([0, self.length])))
        for shift, plane, zeros in reversed(self._levels()):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * zeros)
        return positions
