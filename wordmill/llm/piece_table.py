"""A compact hash table from byte strings to integers, with vectorized lookups and inserts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from wordmill.llm.batches import to_bytes_and_offsets
from wordmill.llm.words import LOW_BYTE_MASKS, eight_byte_view, mix64

# A key is two longs (head and tail). Strings up to this many bytes are stored inline, and longer
# ones as a 120-bit digest. The last byte is the capped size plus one, so only an empty slot has a
# tail of 0.
KEY_BYTES = 15


def _keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes_and_offsets(pieces)
    uint64_view = eight_byte_view(data)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), KEY_BYTES + 1)
    heads = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    tails = (sizes + 1).view(np.uint64) << 56
    long_idx = np.flatnonzero(sizes > 8)
    inline_idx = long_idx[sizes[long_idx] <= KEY_BYTES]
    hashed_idx = long_idx[sizes[long_idx] > KEY_BYTES]
    tails[inline_idx] |= (
        uint64_view[starts[inline_idx] + 8] & LOW_BYTE_MASKS[sizes[inline_idx] - 8]
    )
    digests = map(
        xxhash.xxh3_128_digest, pieces.take(hashed_idx).to_numpy(zero_copy_only=False)
    )
    digest_halves = np.frombuffer(b"".join(digests), np.uint64)
    heads[hashed_idx] = digest_halves[::2]
    tails[hashed_idx] |= digest_halves[1::2] >> 8
    return heads, tails


class PieceHashTable:
    """A linear-probing hash table with 20-byte slots and a maximum load factor of 0.5."""

    def __init__(self, capacity: int) -> None:
        n_slots = 2 << max(capacity - 1, 0).bit_length()
        self._heads = np.zeros(n_slots, np.uint64)
        self._tails = np.zeros(n_slots, np.uint64)
        self._values = np.zeros(n_slots, np.int32)
        self.capacity, self.size = n_slots // 2, 0

    def _home(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        return (mix64(heads + 31 * tails) & (len(self._tails) - 1)).view(np.int64)

    def get(self, pieces: pa.Array) -> np.ndarray:
        """Return the value for each piece, or -1 if it is not in the table."""
        heads, tails = _keys(pieces)
        values = np.empty(len(pieces), np.int64)
        pending = np.arange(len(pieces))
        slots = self._home(heads, tails)
        while len(pending):
            stored_tails = self._tails[slots]
            is_match = (stored_tails == tails) & (self._heads[slots] == heads)
            values[pending] = np.where(is_match, self._values[slots], -1)
            collisions = np.flatnonzero(~is_match & (stored_tails != 0))
            pending = pending[collisions]
            heads = heads[collisions]
            tails = tails[collisions]
            slots = (slots[collisions] + 1) & (len(self._tails) - 1)
        return values

    def add(self, pieces: pa.Array, values: np.ndarray) -> None:
        """Insert distinct pieces not yet in the table. Earlier ones take priority on collision."""
        if self.size + len(pieces) > self.capacity:
            raise OverflowError(f"the table holds at most {self.capacity} pieces")
        self.size += len(pieces)
        heads, tails = _keys(pieces)
        pending = np.arange(len(pieces))
        slots = self._home(heads, tails)
        while len(pending):
            candidates = np.unique(slots, return_index=True)[1]
            insertable = candidates[self._tails[slots[candidates]] == 0]
            target_slots = slots[insertable]
            piece_idx = pending[insertable]
            self._heads[target_slots], self._tails[target_slots] = (
                heads[piece_idx],
                tails[piece_idx],
            )
            self._values[target_slots] = values[piece_idx]
            pending = np.delete(pending, insertable)
            slots = (np.delete(slots, insertable) + 1) & (len(self._tails) - 1)
