"""Set-based insert-if-absent: keep the first row per key and skip keys that already exist."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    log2,
    max_by,
    min_by,
    signum,
    struct,
)
from pyspark.sql.types import IntegralType

from feedbackmart.operators.sizing import fits_broadcast

_MAX_KEY_RANGES = 16


@dataclass(frozen=True)
class KeyRanges:
    """Value ranges per key column and conditional row counts, computed in one pass over a batch."""

    by_key: Mapping[str, list[tuple[int, int]]]
    counts: Mapping[str, int]


def _deduplicate_by_key(
    rows: DataFrame, key: str, order_by: str, agg_fn: Callable[..., Column]
) -> DataFrame:
    # Use an aggregate instead of a ranking window: Catalyst pushes a downstream anti-join below
    # a window, which would shuffle every row of a hot key to one task before deduplication.
    value_struct = struct(*(column for column in rows.columns if column != key))
    deduped = (
        rows.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(agg_fn(value_struct, order_by).alias("row"))
    )
    return deduped.select(key, "row.*")


def first_per_key(rows: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each non-null key."""
    return _deduplicate_by_key(rows, key, order_by, min_by)


def last_per_key(rows: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each non-null key."""
    return _deduplicate_by_key(rows, key, order_by, max_by)


def prune_by_key_ranges(
    existing: DataFrame, batch: DataFrame, key: str, ranges: KeyRanges | None = None
) -> DataFrame:
    """Prune rows of ``existing`` that cannot match a key in ``batch``, where that is cheap to do.

    The batch's key ranges are pushed down to the scan to skip files and pages. A small batch is
    also applied as a broadcast semi-join, which filters without a shuffle. An anti-join cannot
    broadcast its left side, so Spark would otherwise shuffle all remaining keys.

    Computing the ranges takes one pass over the batch, unless ``ranges`` already covers ``key``.
    """
    if fits_broadcast(existing):
        return existing
    batch_keys = batch.select(key)
    if ranges is None or key not in ranges.by_key:
        ranges = compute_key_ranges(batch_keys, [key])
    if key in ranges.by_key:
        range_filters = (
            col(key).between(low, high) for low, high in ranges.by_key[key]
        )
        existing = existing.filter(reduce(or_, range_filters, lit(False)))
    return (
        existing.join(batch_keys, key, "left_semi")
        if fits_broadcast(batch_keys)
        else existing
    )


def get_pruning_keys(tables: Iterable[DataFrame]) -> list[str]:
    """Return the key (first column) of each table that :func:`prune_by_key_ranges` needs ranges for."""
    return sorted({df.columns[0] for df in tables if not fits_broadcast(df)})


def compute_key_ranges(
    rows: DataFrame, keys: Iterable[str], /, **conditions: Column
) -> KeyRanges:
    """Compute a few ranges that cover all values of each integral column in ``keys``.

    A single pass handles all keys and counts the rows matching each of the ``conditions``.
    Values are first bucketed on a log scale, which gives at most 128 buckets per bit.
    """
    keys = [key for key in keys if isinstance(rows.schema[key].dataType, IntegralType)]
    flagged = rows.withColumns(conditions)
    counts = [count_if(name).alias(name) for name in conditions]
    if not keys:
        return KeyRanges({}, flagged.agg(*counts).first().asDict() if counts else {})

    signed_log = signum("value") * log2(F.abs(col("value").cast("double")) + 1)
    buckets = (
        flagged.unpivot(list(conditions), keys, "key", "value")
        .groupBy("key", floor(64 * signed_log))
        .agg(F.min("value").alias("low"), F.max("value").alias("high"), *counts)
        .collect()
    )
    buckets_by_key = {
        key: [bucket for bucket in buckets if bucket.key == key] for key in keys
    }
    return KeyRanges(
        {
            key: _split_at_largest_gaps(key_buckets)
            for key, key_buckets in buckets_by_key.items()
        },
        # Any key gives the totals: its buckets, including the null bucket, count each row once.
        {
            name: sum(bucket[name] for bucket in buckets_by_key[keys[0]])
            for name in conditions
        },
    )


def _split_at_largest_gaps(buckets: Iterable[Row]) -> list[tuple[int, int]]:
    """Merge a key's buckets into ranges, split at the largest gaps so outliers do not widen them."""
    bounds = sorted(
        (bucket.low, bucket.high) for bucket in buckets if bucket.low is not None
    )
    gaps = nlargest(
        _MAX_KEY_RANGES - 1,
        range(1, len(bounds)),
        lambda i: bounds[i][0] - bounds[i - 1][1],
    )
    split_points = sorted({0, *gaps, len(bounds)})
    return [
        (bounds[start][0], bounds[end - 1][1]) for start, end in pairwise(split_points)
    ]


def find_new_rows(
    batch: DataFrame,
    existing: DataFrame,
    key: str,
    order_by: str,
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Return the first row for each non-null key in ``batch`` that is not in ``existing``."""
    existing_keys = prune_by_key_ranges(existing.select(key), batch, key, ranges)
    return first_per_key(batch, key, order_by).join(existing_keys, key, "left_anti")


def find_new_distinct_rows(
    batch: DataFrame, existing: DataFrame, key: str, ranges: KeyRanges | None = None
) -> DataFrame:
    """Like :func:`find_new_rows`, but assume that rows with the same key are exact duplicates."""
    existing_keys = prune_by_key_ranges(existing.select(key), batch, key, ranges)
    return (
        batch.filter(col(key).isNotNull())
        .dropDuplicates([key])
        .join(existing_keys, key, "left_anti")
    )


def deduplicate_lines(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``line_no`` and ``columns`` once per line, assuming repeated lines are exact duplicates."""
    return feed.select("line_no", *columns).distinct()
