"""Referential integrity and reconciliation checks, since file storage enforces no constraints."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct, when

from feedbackmart.functions.measures import total
from feedbackmart.operators.cleaning import validate_feedback
from feedbackmart.schema import FEEDBACK_FACT, FOREIGN_KEYS, RAW_FEEDBACK, ForeignKey
from feedbackmart.sources.store import TableSource


def count_orphans(
    tables: TableSource, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count total, null-key and orphaned child rows for each foreign key."""
    return reduce(
        DataFrame.unionByName,
        (_count_orphans_for_key(tables, key) for key in foreign_keys),
    )


def _count_orphans_for_key(tables: TableSource, foreign_key: ForeignKey) -> DataFrame:
    child, parent = foreign_key
    key = col(parent.key)
    parent_keys = tables[parent].select(key, lit(True).alias("is_known"))
    is_orphan = key.isNotNull() & col("is_known").isNull()
    child_counts = tables[child].groupBy(key).count()
    return child_counts.join(parent_keys, parent.key, "left").agg(
        lit(child.name).alias("child_table"),
        lit(parent.key).alias("child_column"),
        total("count").alias("row_count"),
        total("count", where=key.isNull()).alias("null_rows"),
        total("count", where=is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def reconcile(raw: TableSource, star: TableSource) -> DataFrame:
    """Return the ``match_state`` of every feedback id in the raw store, the fact table or both.

    Ids in both are ``same`` or ``differs``. Ids only in the raw store are ``waiting`` if the next
    load will accept them and ``rejected`` otherwise. The rest are ``warehouse_only``.
    """
    shared_columns = struct(
        [c for c in FEEDBACK_FACT.attributes if c in RAW_FEEDBACK.attributes]
    )
    raw_df = validate_feedback(raw).select(
        "feedback_id", shared_columns.alias("raw"), "reason"
    )
    fact_df = star[FEEDBACK_FACT].select("feedback_id", shared_columns.alias("fact"))
    match_state = (
        when(col("raw").isNull(), "warehouse_only")
        .when(col("raw") == col("fact"), "same")
        .when(col("fact").isNotNull(), "differs")
        .when(col("reason").isNull(), "waiting")
        .otherwise("rejected")
    )
    joined = raw_df.join(fact_df, "feedback_id", "full")
    return joined.select("feedback_id", match_state.alias("match_state"))
