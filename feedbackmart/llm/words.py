"""Word tokenization for Spark expressions and for Arrow batches inside a task."""

from __future__ import annotations

import re
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

from feedbackmart.llm.arrays import GOLDEN_RATIO_64, mix64

# Tokens delimited by ASCII whitespace.
SPACE_SEPARATED = r"[^\x20\x09-\x0D]+"
# Runs of digits, a-z and non-ASCII characters; expects ASCII letters to be lower-cased already.
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_VECTORISED_BYTES = 32


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters only, regardless of locale."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts as UTF-8, each prefixed with a space; return the buffer and offsets.

    The offsets mark each leading space and the end of the last text. The buffer is padded with
    eight spaces so that :func:`sliding_uint64_view` can be read at any position in a text.
    """
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    _, offsets_buffer, data = pc.binary_join_element_wise(
        empty, filled, space
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return b"".join([data[: offsets[-1]], b" " * 8]), offsets


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of ``data`` that depends only on the span's bytes."""
    view = sliding_uint64_view(data)
    first_chunk = view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunk ^ lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    pending_idx = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORISED_BYTES, 8):
        remaining = lengths[pending_idx] - offset
        chunk = (
            view[starts[pending_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending_idx] = mix64(hashes[pending_idx] ^ chunk)
        pending_idx = pending_idx[remaining > 8]
    for span in pending_idx:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


@cache
def byte_class(pattern: str) -> bytes:
    """Build a ``bytes.translate`` table that maps word bytes to 1 and all other bytes to 0."""
    return bytes(bool(re.fullmatch(pattern, chr(byte))) for byte in range(256))


class WordBatch:
    """A batch of texts tokenized into words, with ASCII letters lower-cased.

    Words are indexed across the batch; text ``i`` covers indices ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, pattern: str):
        data, text_starts = concat_utf8(texts)
        self._data = data.lower()
        is_word_byte = np.frombuffer(self._data.translate(byte_class(pattern)), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.bounds = np.searchsorted(self._edges[::2], text_starts)

    def __len__(self) -> int:
        return len(self._edges) // 2

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_idx, side="right") - 1

    def hashes(
        self, word_idx: np.ndarray | slice = slice(None), max_bytes: int = 0
    ) -> np.ndarray:
        """Hash the selected words, or only their prefixes if ``max_bytes`` is set."""
        starts = self._edges[::2][word_idx]
        lengths = self._edges[1::2][word_idx] - starts
        return hash_spans(
            self._data, starts, lengths.clip(max=max_bytes) if max_bytes else lengths
        )

    def ending_hashes(self, max_bytes: int) -> np.ndarray:
        ends = self._edges[1::2]
        lengths = (ends - self._edges[::2]).clip(max=max_bytes)
        return hash_spans(self._data, ends - lengths, lengths)

    def spelling(self, word_idx: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._data)]
        count = max(len(self._edges) - 1, 0)
        words_and_separators = pa.Array.from_buffers(pa.large_binary(), count, buffers)
        return words_and_separators.take(2 * word_idx)
