"""Subword tokenization in Spark tasks. Each distinct pre-token is encoded once and cached.

Texts are split into pre-tokens before each space that follows a visible character, and before
punctuation that follows an ASCII letter. The tokenizer is first checked to find which of these
boundaries it never merges across. Only those are used, so the token IDs of a text equal the
concatenated IDs of its pre-tokens.
"""

from __future__ import annotations

import hashlib
import os
import re
import string
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wordmill.llm.batches import from_bytes_and_offsets, to_bytes_and_offsets
from wordmill.llm.piece_table import PieceHashTable

# Token IDs are serialized as little-endian unsigned 32-bit integers packed into a binary value.
ID_TYPE = np.dtype("<u4")
MAX_VOCABULARY_BYTES = 128 << 20
# Maximum number of pre-tokens cached per worker (about 130 MB). The cache is cleared when full.
CACHE_ENTRIES = 1 << 21
CACHE_BYTES_PER_ENTRY = 20

# Sentinel byte, never valid in UTF-8. Prefixes a text's first pre-token, which may encode differently.
_TEXT_START = b"\xff"
_ENCODE_AT_ONCE = 2_000
_WORDS_PER_RUN = 64
_MARKS = [char for char in string.punctuation if char not in "'_"]
_SPLIT_PROBE = " It's  one of the 12 345 (odd) ways, é 's .\n\n so\t it goes  "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pre_tokenize(texts: pa.Array, delimiters: str) -> tuple[pa.Array, np.ndarray]:
    """Split texts before ``delimiters``. Return the pre-tokens and per-text offsets into them."""
    prefixed = pc.binary_join_element_wise(_TEXT_START, texts.cast(pa.binary()), b"")
    data, offsets = to_bytes_and_offsets(prefixed)
    is_boundary = np.zeros(len(data) + 1, bool)
    if " " in delimiters:
        # Exclude lead bytes C2 and E1 to E3, because some of their characters are whitespace.
        is_boundary[1:] = data - 0x21 < 0x5E
        is_boundary[2:] |= data[:-1] - 0xC3 < 0x1D
        is_boundary[3:] |= (data[:-2] == 0xE0) | (data[:-2] - 0xE4 < 0x0C)
        is_boundary[:-1] &= data == ord(" ")
    is_letter = (data | 0x20) - ord("a") < 26
    word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_boundary[1:-1]) + 1
    is_boundary[word_ends] = np.isin(data[word_ends], list(delimiters.encode()))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes_and_offsets(data, boundaries), np.searchsorted(
        boundaries, offsets
    )


def _ids_to_binary(encoded: list[list[int]]) -> pa.Array:
    ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
    return from_bytes_and_offsets(
        ids, np.cumsum([0, *map(len, encoded)]) * ID_TYPE.itemsize
    )


class _HuggingFaceModel:
    """A ``tokenizers`` model that encodes without adding special tokens, truncating or padding."""

    def __init__(self, content: bytes) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A vocabulary marks word boundaries on either the last or the first token of a word.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._marks_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._marks_word[list(vocabulary.values())] = [
            (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(("Ġ", "▁"))
            )
            for token in vocabulary
        ]

    def _ids(self, texts: list[bytes]) -> list[list[int]]:
        decoded = [text.removeprefix(_TEXT_START).decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        byte_strings = pre_tokens.to_numpy(zero_copy_only=False)
        is_word = np.asarray(
            pc.match_substring_regex(pre_tokens.view(pa.string()), r"^ \pL+$")
        )
        words = byte_strings[is_word].tolist()
        non_words = byte_strings[~is_word].tolist()
        encoded = pa.concat_arrays(
            [self._encode_words(words), _ids_to_binary(self._ids(non_words))]
        )
        positions = np.where(
            is_word, is_word.cumsum(), len(words) + (~is_word).cumsum()
        )
        return encoded.take(positions - 1)

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """Encode concatenated plain words (twice as fast), then split the IDs at word boundaries."""
        starts = range(0, len(words), _WORDS_PER_RUN)
        encoded_runs = self._ids(
            [b"".join(words[start : start + _WORDS_PER_RUN]) for start in starts]
        )
        ids = np.fromiter(chain.from_iterable(encoded_runs), ID_TYPE)
        marker_positions = np.flatnonzero(self._marks_word[ids])
        if len(marker_positions) != len(words):
            return _ids_to_binary(self._ids(words))
        offsets = (
            np.append(0, marker_positions + 1)
            if self._suffix
            else np.append(marker_positions, len(ids))
        )
        return from_bytes_and_offsets(ids, offsets * ID_TYPE.itemsize)

    def cut_marks(self) -> str:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        reserved_chars = "".join(
            token.content + " " * token.rstrip for token in added_tokens
        )
        probes = {" ": _SPLIT_PROBE} | {
            char: f"a{char}b{char * 2} c{char}\n" for char in _MARKS
        }
        candidates = [char for char in probes if char not in reserved_chars]
        return "".join(char for char in candidates if self._cuts(probes[char], char))

    def _cuts(self, probe: str, delimiter: str) -> bool:
        """Check that the tokenizer splits before ``delimiter`` and pre-splitting keeps the IDs."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if (
            pre_tokenizer is None
            or len(pre_tokenizer.pre_tokenize_str(f"a{delimiter}b")) < 2
        ):
            return False
        pre_tokens = pre_tokenize(pa.array([probe]), delimiter)[0].to_pylist()
        text_ids, *pre_token_ids = self._ids([probe.encode(), *pre_tokens])
        return text_ids == list(chain.from_iterable(pre_token_ids))


class _SentencePieceModel:
    """A ``sentencepiece`` model that encodes without BOS and EOS tokens."""

    def __init__(self, content: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=content)

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        # The model prepends a space to each text, so prefix non-initial pre-tokens with a dummy word.
        prefix_len = len(self._processor.encode("a"))
        byte_strings = pre_tokens.to_numpy(zero_copy_only=False)
        start_flags = [pre_token.startswith(_TEXT_START) for pre_token in byte_strings]
        texts = [
            (raw[1:] if is_first else b"a" + raw).decode()
            for raw, is_first in zip(byte_strings, start_flags)
        ]
        encoded = self._processor.encode(texts, num_threads=1)
        return _ids_to_binary(
            [
                ids if is_first else ids[prefix_len:]
                for ids, is_first in zip(encoded, start_flags)
            ]
        )

    def cut_marks(self) -> str:
        model = self._processor
        regular_ids = [
            i
            for i in range(len(model))
            if not (model.is_byte(i) or model.is_control(i))
        ]
        vocabulary_text = "\n".join(model.id_to_piece(regular_ids)).replace("▁", " ")
        merged_chars = set(re.findall(r"(?<=[A-Za-z]).|(?<=[^ \n]) ", vocabulary_text))
        return "".join(char for char in [" ", *_MARKS] if char not in merged_chars)


class Encoder:
    """A tokenizer with a bounded cache of encoded pre-tokens."""

    def __init__(self, content: bytes, is_json: bool) -> None:
        self._model = (
            _HuggingFaceModel(content) if is_json else _SentencePieceModel(content)
        )
        self._marks = self._model.cut_marks()
        self._forget(0)

    def _forget(self, room: int) -> None:
        self._entry_of = PieceHashTable(max(CACHE_ENTRIES, room))
        self._entries = pa.array([], pa.binary())

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return pre_tokenize(texts, self._marks)

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token IDs of each pre-token, packed into a binary value."""
        entry_indices = self._entry_of.get(pre_tokens)
        cache_misses = np.flatnonzero(entry_indices < 0)
        uncached = pre_tokens.take(cache_misses).dictionary_encode()
        new_pre_tokens = uncached.dictionary
        n_cached = len(self._entries)
        exceeds_byte_limit = (
            self._entries.nbytes > CACHE_ENTRIES * CACHE_BYTES_PER_ENTRY
        )
        if (
            exceeds_byte_limit
            or n_cached + len(new_pre_tokens) > self._entry_of.capacity
        ):
            self._forget(room=len(pre_tokens.unique()))
            return self.encode_pre_tokens(pre_tokens)
        starts = range(0, len(new_pre_tokens), _ENCODE_AT_ONCE)
        encoded = (
            self._model.encode(new_pre_tokens.slice(start, _ENCODE_AT_ONCE))
            for start in starts
        )
        self._entries = pa.concat_arrays([self._entries, *encoded])
        self._entry_of.add(new_pre_tokens, n_cached + np.arange(len(new_pre_tokens)))
        entry_indices[cache_misses] = n_cached + uncached.indices.to_numpy()
        return self._entries.take(entry_indices)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` after each text, and text offsets."""
        pre_tokens, bounds = self.split(texts)
        data, byte_offsets = to_bytes_and_offsets(self.encode_pre_tokens(pre_tokens))
        token_offsets = byte_offsets[bounds] // ID_TYPE.itemsize
        return np.insert(
            data.view(ID_TYPE), token_offsets[1:], end_id
        ), token_offsets + np.arange(len(token_offsets))


_worker_encoder_cache: dict[str, Encoder] = {}


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A size-checked vocabulary file, read on the driver and broadcast to the executors."""

    content: Broadcast
    digest: str
    is_json: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BroadcastTokenizer:
        """Load and broadcast a ``.json`` (``tokenizers``) or ``.model`` (``sentencepiece``) file."""
        if (
            not path.endswith((".json", ".model"))
            or os.path.getsize(path) > MAX_VOCABULARY_BYTES
        ):
            raise ValueError(
                f"not a .json or .model vocabulary of at most 128 MiB: {path}"
            )
        with open(path, "rb") as file:
            content = file.read()
        digest = hashlib.sha256(content).hexdigest()
        return cls(
            spark.sparkContext.broadcast(content), digest, path.endswith(".json")
        )

    def encoder(self) -> Encoder:
        """This worker's encoder, which keeps its cache until another vocabulary is asked for."""
        if self.digest not in _worker_encoder_cache:
            _worker_encoder_cache.clear()
            _worker_encoder_cache[self.digest] = Encoder(
                self.content.value, self.is_json
            )
        return _worker_encoder_cache[self.digest]
