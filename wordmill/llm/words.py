"""Vectorised word splitting and hashing for batches of text, without a string per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wordmill.llm.batches import to_bytes_and_offsets

# Entry n selects the n low-order bytes, for n from 0 to 8.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    Words are delimited by non-alphanumeric ASCII characters and by the symbols, spaces and
    punctuation in U+0080-00BF, U+2000-203F and U+3000-303F.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        data, offsets = to_bytes_and_offsets(texts)
        is_word_byte = _word_byte_mask(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def spelled(self, start_index: int, count: int) -> list[bytes]:
        """Return the bytes of ``count`` words, starting at word ``start_index``."""
        word_slice = slice(start_index, start_index + count)
        return [
            self.data[a:b].tobytes()
            for a, b in zip(self.starts[word_slice], self.ends[word_slice])
        ]


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    mask = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    symbol_idx = np.flatnonzero(data == 0xC2)
    punct_idx = np.flatnonzero(data | 1 == 0xE3)
    punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
    mask[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return mask


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return the uint64 starting at each byte offset up to ``len(data)``, zero-padded at the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span from its length and its first and last eight bytes."""
    uint64_view = eight_byte_view(data)
    lengths = ends - starts
    capped_lengths = np.minimum(lengths, 8)
    masks = LOW_BYTE_MASKS[capped_lengths]
    prefixes = uint64_view[starts] & masks
    suffixes = uint64_view[ends - capped_lengths] & masks
    return mix64(mix64(prefixes + lengths.astype(np.uint64)) ^ suffixes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
