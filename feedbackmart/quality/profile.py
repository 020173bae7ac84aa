"""Column profiles, computed in a single pass over each table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from feedbackmart.functions.measures import distinct_sketch, total
from feedbackmart.functions.values import empty_text_as_null

# Pre-merge sketches into this many groups, so no task has to merge one sketch per input split.
_MERGE_GROUPS = 256
_DIGEST_BYTES = 32


def approximate_profile(df: DataFrame) -> DataFrame:
    """Return each column's row count, missing count, maximum string length and distinct count.

    Empty strings count as missing. Only the distinct count is approximate.
    """
    aggregations = [count("*").alias("_rows")]
    profiles = []
    for name, dtype in df.dtypes:
        sketch_input = (
            col(name) if dtype in ("int", "bigint") else col(name).cast("string")
        )
        length = F.length(name) if dtype == "string" else lit(None).cast("int")
        aggregations += [
            count(name).alias(f"{name}_present"),
            F.max(length).alias(f"{name}_length"),
            distinct_sketch(sketch_input).alias(f"{name}_sketch"),
        ]
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                total("_rows").alias("row_count"),
                (total("_rows") - total(f"{name}_present")).alias("missing_count"),
                F.max(f"{name}_length").alias("max_length"),
                hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(
                    "approx_distinct"
                ),
            )
        )
    grouped = empty_text_as_null(df).withColumn(
        "_group", spark_partition_id() % _MERGE_GROUPS
    )
    merged = (
        grouped.groupBy("_group")
        .agg(*aggregations)
        .agg(array(profiles).alias("profiles"))
    )
    return merged.select(inline("profiles"))


def exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, distinct values and, for strings, code points per table and column.

    Long values are shuffled as SHA-256 digests. Unhashed values are always shorter than a digest,
    so the two cannot collide.
    """
    group_keys = ("table_name", "column_name", "is_text")
    unpivoted = reduce(
        DataFrame.unionByName,
        (_unpivot_values(name, df) for name, df in tables.items()),
    )
    char_count = total(col("length") * col("rows"))
    is_short = octet_length("value") < _DIGEST_BYTES
    value = when(is_short, col("value").cast("binary")).otherwise(
        unhex(sha2("value", 256))
    )
    return (
        unpivoted.groupBy(
            *group_keys, value.alias("value"), F.length("value").alias("length")
        )
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            total("rows", where=col("value").isNull()).alias("null_count"),
            count("value").alias("distinct_count"),
            when(col("is_text"), char_count).alias("char_count"),
        )
        .drop("is_text")
    )


def _unpivot_values(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per value. A zero-weight null row keeps an empty table's columns."""

    def build_value_struct(name: str, dtype: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(dtype == "string").alias("is_text"),
            col(name).cast("string").alias("value"),
        )

    placeholder = df.sparkSession.sql("SELECT 0 AS _weight")
    weighted = df.withColumn("_weight", lit(1))
    return weighted.unionByName(placeholder, allowMissingColumns=True).select(
        lit(table_name).alias("table_name"),
        inline(array([build_value_struct(name, dtype) for name, dtype in df.dtypes])),
        col("_weight").alias("rows"),
    )
