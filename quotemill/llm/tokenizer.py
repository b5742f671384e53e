"""Tokenize text with a published byte-level BPE vocabulary."""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.llm.columns import utf8_bytes
from quotemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The regex that GPT-2 family vocabularies use to split text before applying BPE merges.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WORD_CACHE_SIZE = 340_000
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer defined by merge `ranks`. The next two ids are end-of-text and padding."""

    ranks: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a `.tiktoken` file. It is serialized with the tasks, so executors need no copy."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def end_id(self) -> int:
        """The end-of-text id appended to each text. No input text can encode to it."""
        return max(self.ranks.values()) + 1

    @property
    def pad_id(self) -> int:
        """The id used to pad the last sequence."""
        return self.end_id + 1

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian type that holds every id."""
        return np.dtype("<u2" if self.pad_id < 1 << 16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        """Build a `tiktoken.Encoding` for encoding and decoding individual texts."""
        return _build_encoding(self.ranks)

    def token_ids(self, text_col: str) -> Column:
        """Encode a text column as packed token ids followed by `end_id`. Null is treated as empty."""
        ranks, dtype = self.ranks, self.dtype

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode_word = _TokenIdCache(ranks, dtype).__getitem__
            for texts in batches:
                chunk_size = max(1, len(texts) * _BATCH_BYTES // max(1, texts.nbytes))
                for start in range(0, len(texts), chunk_size):
                    words = _pretokenize(texts[start : start + chunk_size])
                    dict_encoded = words.values.dictionary_encode()
                    ids = pa.array(
                        map(encode_word, dict_encoded.dictionary.to_pandas()),
                        pa.binary(),
                    )
                    ids = pa.ListArray.from_arrays(
                        words.offsets, ids.take(dict_encoded.indices)
                    )
                    yield pc.binary_join(ids, b"")
            pa.default_memory_pool().release_unused()

        return F.concat(
            encode(utf8_bytes(text_col)),
            F.lit(np.array([self.end_id], dtype).tobytes()),
        )


class _TokenIdCache(dict):
    """A bounded cache of packed ids per word. Keeps the first words seen, which tend to be common."""

    def __init__(self, ranks: dict[bytes, int], dtype: np.dtype):
        self._ids_of = _build_encoding(ranks).encode_ordinary
        self._dtype = dtype

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(
            self._ids_of(word.decode(errors="replace")), self._dtype
        ).tobytes()
        if len(self) < _WORD_CACHE_SIZE:
            self[word] = ids
        return ids


def _build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "bpe", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _pretokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space followed by a visible character, to encode words separately.

    `PRETOKENIZE_PATTERN` always splits there, so the ids match those of the full text. The UTF-8
    lead bytes C2 and E1 to E3 are excluded because they can start a Unicode whitespace character.
    """
    text = b"".join(texts.to_pylist())
    text_offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    data = np.frombuffer(text, np.uint8)
    is_visible = np.zeros(256, bool)
    is_visible[0x21:0x7F] = is_visible[0xC3:0xE1] = is_visible[0xE4:] = True
    is_boundary = np.append(data == 0x20, True)
    spaces = np.flatnonzero(is_boundary[:-1])
    is_boundary[spaces] = is_visible[data.take(spaces + 1, mode="clip")]
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(text)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )
