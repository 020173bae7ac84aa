"""Data quality checks and dry-run load reports for the source feed.

Rows with the same ``line_no`` are duplicates of one line and are counted once unless noted
otherwise. Each check selects only the columns it needs before deduplicating, to keep review
text out of the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from feedbackmart.functions.measures import total
from feedbackmart.functions.rules import is_invalid
from feedbackmart.functions.values import (
    is_distinct_from,
    empty_text_as_null,
    fingerprint,
)
from feedbackmart.operators.keyed import last_per_key, deduplicate_lines
from feedbackmart.schema import (
    CUSTOMER_DETAILS,
    SOURCE_COLUMNS,
    ORDER_STATUSES,
    RAW_TABLES,
    SENTIMENTS,
)
from feedbackmart.sources.store import TableSource

# Columns checked for corrections when a record is redelivered, in reporting order.
CORRECTABLE_COLUMNS = (
    "customer_id",
    "order_status",
    "rating",
    "review_text",
    "sentiment",
)

ALLOWED_VALUES = {"order_status": ORDER_STATUSES, "sentiment": SENTIMENTS}


def load_report(feed: DataFrame, raw: TableSource) -> DataFrame:
    """Count invalid, null-key, already stored, duplicate and new lines per file and raw table."""
    stored_key_dfs = [
        raw[table].select(lit(table_no).alias("table_no"), col(table.key).alias("key"))
        for table_no, table in enumerate(RAW_TABLES)
    ]
    stored_keys = reduce(DataFrame.unionByName, stored_key_dfs).withColumn(
        "is_stored", lit(True)
    )
    key_columns = [table.key for table in RAW_TABLES]
    # Pre-aggregate to at most two rows per key and file to limit skew in the join and window.
    candidates = (
        deduplicate_lines(
            feed, "file_id", is_invalid().alias("is_invalid"), *key_columns
        )
        .select("*", posexplode(array(key_columns)).alias("table_no", "key"))
        .groupBy("table_no", "key", "file_id", "is_invalid")
        .agg(count("*").alias("lines"), F.min("line_no").alias("line_no"))
    )
    key_window = Window.partitionBy("table_no", "key").orderBy("is_invalid", "line_no")
    is_valid = ~col("is_invalid")
    is_new = is_valid & col("key").isNotNull() & col("is_stored").isNull()
    inserted_count = count_if(is_new & (col("place") == 1))
    table_name = get(lit([table.name for table in RAW_TABLES]), col("table_no"))
    return (
        candidates.join(stored_keys, ["table_no", "key"], "left")
        .withColumn("place", row_number().over(key_window))
        .groupBy("file_id", "table_no")
        .agg(
            table_name.alias("table_name"),
            total("lines").alias("line_count"),
            total("lines", ~is_valid).alias("invalid_lines"),
            total("lines", is_valid & col("key").isNull()).alias("null_key_lines"),
            total("lines", is_valid & col("is_stored")).alias("stored_key_lines"),
            (total("lines", is_new) - inserted_count).alias("duplicate_lines"),
            inserted_count.alias("inserted_lines"),
        )
        .drop("table_no")
    )


def find_conflicting_duplicates(feed: DataFrame) -> DataFrame:
    """Find feedback ids on multiple lines and the columns whose corrections a load would drop."""
    normalised = empty_text_as_null(
        feed.select("line_no", "feedback_id", *CORRECTABLE_COLUMNS)
    )
    hashed = normalised.withColumn("review_text", fingerprint("review_text"))

    def has_conflict(column: str) -> Column:
        is_partly_null = count(column).between(1, count("*") - 1)
        return is_partly_null | (F.min(column) != F.max(column))

    changed_columns = [
        when(has_conflict(column), column) for column in CORRECTABLE_COLUMNS
    ]
    return (
        hashed.filter(col("feedback_id").isNotNull())
        .distinct()
        .groupBy("feedback_id")
        .agg(
            count("*").alias("line_count"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            concat_ws(",", *changed_columns).alias("changed_columns"),
        )
        .filter(col("line_count") > 1)
    )


def get_distinct_records(feed: DataFrame) -> DataFrame:
    """Return the first line number, line count and row count of each distinct source record."""
    return (
        empty_text_as_null(feed)
        .groupBy("line_no", "feedback_id", fingerprint(*SOURCE_COLUMNS).alias("record"))
        .count()
        .groupBy("record", "feedback_id")
        .agg(
            F.min("line_no").alias("line_no"),
            count("*").alias("line_count"),
            F.sum("count").alias("row_count"),
        )
        .select("line_no", "feedback_id", "line_count", "row_count")
    )


def find_unknown_values(feed: DataFrame) -> DataFrame:
    """Find order statuses and sentiment labels outside the allowed sets, including nulls."""
    unpivoted = empty_text_as_null(
        feed.select("line_no", "file_id", *ALLOWED_VALUES)
    ).unpivot(
        ["line_no", "file_id"], list(ALLOWED_VALUES), "column_name", "found_value"
    )
    is_allowed = coalesce(
        *(
            when(col("column_name") == column, col("found_value").isin(*allowed))
            for column, allowed in ALLOWED_VALUES.items()
        ),
        lit(False),
    )
    return (
        unpivoted.filter(~is_allowed)
        .distinct()
        .groupBy("column_name", "found_value")
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_id").alias("file_count"),
            F.min("line_no").alias("first_line_no"),
        )
    )


def ignored_customer_changes(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Find customer attributes whose latest feed value differs from the stored one loads retain."""
    incoming = feed.select("customer_id", "line_no", *CUSTOMER_DETAILS)
    latest = empty_text_as_null(last_per_key(incoming, "customer_id", "line_no")).alias(
        "latest"
    )
    comparisons = [
        struct(
            lit(column).alias("column_name"),
            col(f"stored.{column}").cast("string").alias("stored_value"),
            col(f"latest.{column}").cast("string").alias("latest_value"),
        )
        for column in CUSTOMER_DETAILS
    ]
    return (
        latest.join(empty_text_as_null(customers).alias("stored"), "customer_id")
        .select("customer_id", inline(array(comparisons)), "line_no")
        .filter(is_distinct_from(col("stored_value"), col("latest_value")))
    )
