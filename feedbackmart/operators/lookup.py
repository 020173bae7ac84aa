"""Skew-aware many-to-one joins.

The guest account, a best-selling product or a null key can each make up a third of all feedback.
A regular shuffle join would send all of those rows to one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from feedbackmart.functions.values import array_literal
from feedbackmart.operators.sizing import fits_broadcast, shuffle_partitions

# Split hot keys into slices (salt buckets) of a quarter of an average partition so they hash evenly.
_SLICES_PER_PARTITION = 4
# Enough sampled rows per slice to estimate a key's frequency with about 10% relative error.
_SAMPLE_ROWS_PER_SLICE = 100

_SALT_COLUMN = "_salt"

# Cache hot keys per live DataFrame so that reports on the same facts estimate them only once.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[str, dict[int, int]]] = (
    WeakKeyDictionary()
)


def join_dimensions(
    rows: DataFrame,
    required: Mapping[str, DataFrame] | None = None,
    optional: Mapping[str, DataFrame] | None = None,
    row_id: Column | str = "feedback_id",
) -> DataFrame:
    """Join ``rows`` to dimension tables, given as mappings from unique join key to table.

    ``required`` tables are inner-joined and ``optional`` tables are left-joined.
    A table within the broadcast threshold uses a regular join, and Spark broadcasts it.
    For a larger one, hot keys are salted by ``row_id`` and only the matching dimension rows
    are replicated. The salt is a hash, so partitioning is deterministic across task retries.

    Joined columns are included in every later shuffle, so list the widest table last.
    """
    required, optional = required or {}, optional or {}
    dimensions = {**required, **optional}
    shuffle_keys = [
        key for key, dim_df in dimensions.items() if not fits_broadcast(dim_df)
    ]
    slices = _hot_key_cache.setdefault(rows, {})
    if (
        uncached_keys := [key for key in shuffle_keys if key not in slices]
    ) and not fits_broadcast(rows):
        slices |= {key: {} for key in uncached_keys} | estimate_hot_key_slices(
            rows, uncached_keys
        )
    # Broadcast inner joins drop rows, so run them before the shuffles; left joins only add columns.
    broadcast_inner_keys = [key for key in required if key not in shuffle_keys]
    broadcast_left_keys = [key for key in optional if key not in shuffle_keys]
    for key in [*broadcast_inner_keys, *shuffle_keys, *broadcast_left_keys]:
        how = "inner" if key in required else "left"
        if key in shuffle_keys and slices.get(key):
            rows = _salted_join(rows, dimensions[key], key, how, slices[key], row_id)
        else:
            rows = rows.join(dimensions[key], key, how)
    return rows


def estimate_hot_key_slices(
    rows: DataFrame, keys: Sequence[str]
) -> dict[str, dict[int, int]]:
    """Return a mapping from hot value hash to slice count for each skewed key column.

    Frequencies are estimated from a sample; they affect only partitioning, never the join result.
    A hot value fills more than one slice, so the shuffle partition count bounds the result size.
    """
    row_count = rows.count()
    if not row_count:
        return {}
    slice_count = _SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_PER_SLICE * slice_count / row_count)
    hot_keys = (
        rows.select([xxhash64(key).alias(key) for key in keys])
        .sample(fraction, seed=0)
        .unpivot([], list(keys), "key", "value_hash")
        .groupBy("key", "value_hash")
        .count()
        .filter(col("count") > _SAMPLE_ROWS_PER_SLICE)
    )
    slices: dict[str, dict[int, int]] = {}
    for key, value_hash, count in hot_keys.collect():
        slices.setdefault(key, {})[value_hash] = math.ceil(
            count / _SAMPLE_ROWS_PER_SLICE
        )
    return slices


def _salted_join(
    rows: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str,
    slices: Mapping[int, int],
    row_id: Column | str,
) -> DataFrame:
    slices_by_hash = map_from_arrays(
        array_literal(list(slices), "array<bigint>"),
        array_literal(list(slices.values()), "array<int>"),
    )
    value_hash = xxhash64(col(key).try_cast(rows.schema[key].dataType))
    num_salts = coalesce(try_element_at(slices_by_hash, value_hash), lit(1))
    salted = rows.withColumn(
        _SALT_COLUMN, pmod(xxhash64(row_id), num_salts).cast("int")
    )
    replicated = dim_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, _SALT_COLUMN], how).drop(_SALT_COLUMN)
