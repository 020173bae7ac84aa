"""Benchmark contamination detection using word-level Wu-Manber search.

See Wu and Manber, "A fast algorithm for multi-pattern searching", 1994. The *block* of words ending
at the cursor determines how far the cursor can shift without skipping a match. Only when the shift
is zero are the patterns with that suffix looked up and verified word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from feedbackmart.llm.arrays import (
    GOLDEN_RATIO_64,
    list_offsets,
    mix64,
    list_parent_indices,
    ranges,
    to_list_array,
    to_struct,
)
from feedbackmart.llm.tables import (
    document_key,
    stored,
    unique_column_name,
    with_struct_fields,
)
from feedbackmart.llm.tasks import make_chunked_udf
from feedbackmart.llm.words import ALPHANUMERIC, WordBatch

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# Bytes of benchmark text per search table; a table uses about ten times as much memory.
MAX_TABLE_BYTES = 8_000_000

# Number of words each cursor scans. All cursors in a batch advance in one vectorized step.
_WORDS_PER_CURSOR = 64
_SHIFT_CELLS_PER_PATTERN = 16
_HITS_SCHEMA = "n_words bigint, spans array<struct<start:bigint, end:bigint>>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    max_table_bytes: int = MAX_TABLE_BYTES,
) -> DataFrame:
    """Find spans where documents share an n-gram of ``ngram_size`` words with a benchmark item.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. A shorter item forms a single n-gram, and
    items without words are ignored. Words are alphanumeric runs, with A-Z lowercased. Adds:

    - ``n_words``: the word count, 0 for null or empty text;
    - ``spans``: the matched word ranges ``[start, end)``;
    - ``n_hit``: the number of words covered by the spans;
    - ``item_ids``: distinct matched ids, sorted as strings; null ids match but are not listed;
    - ``contaminated``: whether there are matches covering at least ``threshold_percent`` of words.

    Texts are not truncated. Duplicate rows and rows with a null id each get a result. Empty input
    produces empty output, and an empty benchmark matches nothing. Other columns pass through
    unless they share a name with an output column.

    Documents are not shuffled if the benchmark fits within ``max_table_bytes``. A larger benchmark
    is split into hash partitions of about that size, each searched in a separate pass; spans from
    different partitions may overlap.
    """
    items_df = benchmark_df.select(col("item_id").cast("string"), "text")
    total_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_partitions = math.ceil(total_bytes / max_table_bytes)
    partition_id = when(
        col("text") != "", pmod(xxhash64("item_id", "text"), lit(num_partitions))
    )
    first_partition, *other_partitions = (
        items_df.filter(partition_id == i).distinct() for i in range(num_partitions)
    )

    hits_df = _with_hits(docs, first_partition, ngram_size)
    if other_partitions:
        hits_df = _merge_additional_hits(hits_df, docs, other_partitions, ngram_size)
    meets_threshold = 100 * col("n_hit") >= threshold_percent * col("n_words")
    coverage_df = hits_df.withColumn("n_hit", _count_covered_words(col("spans")))
    return coverage_df.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def _with_hits(docs: DataFrame, items_df: DataFrame, ngram_size: int) -> DataFrame:
    broadcast_matcher = docs.sparkSession.sparkContext.broadcast(
        BenchmarkMatcher(items_df.toArrow(), ngram_size)
    )

    def find_benchmark_hits(texts: pa.Array) -> pa.Array:
        return broadcast_matcher.value.hits(texts)

    return with_struct_fields(
        docs,
        make_chunked_udf(docs.sparkSession, find_benchmark_hits, _HITS_SCHEMA)("text"),
    )


def _merge_additional_hits(
    hits_df: DataFrame, docs: DataFrame, partitions: list[DataFrame], ngram_size: int
) -> DataFrame:
    keyed_df = docs.select(document_key("text").alias("key"), "text")
    partition_results = (
        _with_hits(keyed_df, items_df, ngram_size).drop("text")
        for items_df in partitions
    )
    partition_hits = [
        stored(df.filter(size("spans") > 0), "benchmark-hits")
        for df in partition_results
    ]
    array_columns = ("spans", "item_ids")
    extra_hits_col = unique_column_name(hits_df, "more")
    extra_hits_df = (
        reduce(DataFrame.unionByName, partition_hits)
        .groupBy("key")
        .agg(*(flatten(collect_set(name)).alias(name) for name in array_columns))
        .select(struct("*").alias(extra_hits_col))
    )
    merged_columns = {
        name: array_sort(array_union(name, coalesce(col(extra_hits_col)[name], name)))
        for name in array_columns
    }
    joined_df = hits_df.join(
        extra_hits_df,
        document_key("text") == extra_hits_df[extra_hits_col]["key"],
        "left",
    )
    return joined_df.withColumns(merged_columns).drop(extra_hits_col)


def _count_covered_words(sorted_spans: Column) -> Column:
    def make_state(word_count: Column, max_end: Column) -> Column:
        return struct(
            word_count.cast("long").alias("words"),
            max_end.cast("long").alias("reached"),
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reached"], span["end"])
        new_word_count = max_end - greatest(acc["reached"], span["start"])
        return make_state(acc["words"] + new_word_count, max_end)

    return aggregate(sorted_spans, make_state(lit(0), lit(0)), merge_span)["words"]


class WuManber:
    """Shift and hash tables for distinct patterns of ``length`` words beginning at ``starts``."""

    def __init__(self, words: WordBatch, starts: np.ndarray, length: int):
        self.length = length
        self._words, self._starts = words, starts
        self._block = min(3, (length + 1) // 2)
        max_shift = length - self._block + 1
        table_size = _SHIFT_CELLS_PER_PATTERN * (len(starts) + 1024)
        self._shifts = np.full(table_size, max_shift, np.min_scalar_type(max_shift))
        ends = starts + length - 1
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hashes(words, ends - shift) % table_size] = shift
        keys = self._bucket_keys(words, ends)
        self._by_bucket = np.argsort(keys)
        self._buckets = keys[self._by_bucket]

    def _block_hashes(self, words: WordBatch, ends: np.ndarray) -> np.ndarray:
        hashes = words.hashes((ends - np.arange(self._block)[:, None]).ravel())
        return reduce(
            lambda acc, x: acc * GOLDEN_RATIO_64 + x, hashes.reshape(self._block, -1)
        )

    def _bucket_keys(self, words: WordBatch, ends: np.ndarray) -> np.ndarray:
        """Combine the suffix block hash with the prefix block hash, which splits large buckets."""
        prefix_hashes = self._block_hashes(words, ends - self.length + self._block)
        return mix64(self._block_hashes(words, ends)) << 32 | prefix_hashes >> 32

    def stops(self, words: WordBatch) -> np.ndarray:
        """Return the end positions of candidate matches, where the shift is zero."""
        cursors = np.arange(self.length - 1, len(words), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._block_hashes(words, cursors) % len(self._shifts)
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def occurrences(self, words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of match start positions and their pattern ids."""
        ends = self.stops(words)
        ends = ends[words.text_of(ends) == words.text_of(ends - self.length + 1)]
        keys = self._bucket_keys(words, ends)
        bucket_pos, bucket_end = (
            np.searchsorted(self._buckets, keys, side) for side in ("left", "right")
        )
        starts = ends - self.length + 1
        while (pending := bucket_pos < bucket_end).any():
            starts = starts[pending]
            bucket_pos = bucket_pos[pending]
            bucket_end = bucket_end[pending]
            yield self._confirmed(words, starts, self._by_bucket[bucket_pos])
            bucket_pos = bucket_pos + 1

    def _confirmed(
        self, words: WordBatch, starts: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for offset in range(self.length):
            expected = self._words.spelling(self._starts[pattern_ids] + offset)
            is_match = np.asarray(pc.equal(words.spelling(starts + offset), expected))
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids


class _WindowIndex:
    """Inverted index from distinct n-grams of one length to the items that contain them."""

    def __init__(
        self, words: WordBatch, token_ids: np.ndarray, starts: np.ndarray, length: int
    ):
        ngrams = np.lib.stride_tricks.sliding_window_view(token_ids, length)[starts]
        ngram_keys = ngrams.view(f"V{ngrams.itemsize * length}").ravel()
        _, first_indices, pattern_ids = np.unique(
            ngram_keys, return_index=True, return_inverse=True
        )
        self.search = WuManber(words, starts[first_indices], length)
        self.item_counts = np.bincount(pattern_ids)
        self.item_starts = list_offsets(self.item_counts)
        self.items = words.text_of(starts[np.argsort(pattern_ids)])


class BenchmarkMatcher:
    """Matches texts against all n-grams of a set of benchmark items.

    Each n-gram length has its own tables, so one short item does not limit every pattern's shift.
    """

    def __init__(self, items: pa.Table, ngram_size: int):
        if ngram_size < 1:
            raise ValueError("a window needs at least one word")
        self._ids = pc.unique(items["item_id"]).drop_null().sort()
        self._id_of_item = np.asarray(
            pc.index_in(items["item_id"], self._ids).fill_null(-1)
        )
        words = WordBatch(items["text"].combine_chunks(), ALPHANUMERIC)
        token_ids = (
            words.spelling(np.arange(len(words))).dictionary_encode().indices.to_numpy()
        )
        lengths = np.minimum(words.counts, ngram_size)
        self._windows = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            starts = ranges(
                words.bounds[item_indices], words.counts[item_indices] - length + 1
            )
            self._windows.append(_WindowIndex(words, token_ids, starts, length))

    def hits(self, texts: pa.Array) -> pa.StructArray:
        words = WordBatch(texts, ALPHANUMERIC)
        # Pad each text with one extra position so spans from adjacent texts do not merge.
        offsets = words.bounds + np.arange(len(texts) + 1)
        is_hit = np.zeros(offsets[-1], bool)
        text_item_pairs = [np.empty(0, np.int64)]
        for ngram_index in self._windows:
            for starts, pattern_ids in ngram_index.search.occurrences(words):
                text_indices = words.text_of(starts)
                is_hit[
                    (starts + text_indices)[:, None]
                    + np.arange(ngram_index.search.length)
                ] = True
                text_item_pairs.append(
                    self._mentions(ngram_index, text_indices, pattern_ids)
                )

        start, end = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
        text_indices = np.searchsorted(offsets, start, side="right") - 1
        spans = to_struct(
            start=start - offsets[text_indices], end=end - offsets[text_indices]
        )
        pair_text_indices, id_indices = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), 1 << 32
        )
        return to_struct(
            n_words=words.counts,
            spans=to_list_array(spans, np.bincount(text_indices, minlength=len(texts))),
            item_ids=to_list_array(
                self._ids.take(id_indices),
                np.bincount(pair_text_indices, minlength=len(texts)),
            ),
        )

    def _mentions(
        self,
        ngram_index: _WindowIndex,
        text_indices: np.ndarray,
        pattern_ids: np.ndarray,
    ) -> np.ndarray:
        """Return (text index, item id index) pairs packed into an int64's high and low 32 bits."""
        text_indices, pattern_ids = np.divmod(
            np.unique(text_indices << 32 | pattern_ids), 1 << 32
        )
        counts = ngram_index.item_counts[pattern_ids]
        id_indices = self._id_of_item[
            ngram_index.items[ranges(ngram_index.item_starts[pattern_ids], counts)]
        ]
        return (text_indices[list_parent_indices(counts)] << 32 | id_indices)[
            id_indices >= 0
        ]
