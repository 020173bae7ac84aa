"""Warehouse load that revises its own rows, so the result is independent of batch boundaries.

A stream may replace a raw row when an earlier line arrives late, and may receive an order's
feedback out of order. Every star schema row records the job that wrote it and its source
feedback. Stale rows written by this job are retracted, and the feedback that can replace them
is reprocessed. Rows written by other jobs are never modified.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedbackmart.operators.cleaning import accepted_feedback
from feedbackmart.operators.keyed import prune_by_key_ranges
from feedbackmart.operators.lookup import join_dimensions
from feedbackmart.plans.warehouse_load import (
    WAITING_FEEDBACK,
    changed_feedback,
    stage_changes,
    with_feedback,
    with_origin,
)
from feedbackmart.schema import (
    CATEGORY_DIM,
    DATE_DIM,
    DIMENSIONS,
    FEEDBACK_FACT,
    ORDER_DIM,
    PRODUCT_DIM,
    RAW_CATEGORY,
    RAW_CUSTOMER,
    RAW_FEEDBACK,
    REVIEW_DIM,
    Table,
)
from feedbackmart.session import run_concurrently
from feedbackmart.sources.scratch import ScratchSpace
from feedbackmart.sources.store import Commit, Transaction, Snapshot, Store


def revise_warehouse(raw: Snapshot, warehouse: Store, job: str) -> Commit:
    """Update the rows written by ``job`` to match a single load of ``raw``, except for date ids.

    Older raw feedback is read only if a raw row has been replaced since the last load, and then
    only within the affected key ranges.
    """
    txn = warehouse.begin(job)
    previous = raw.store.snapshot(txn.consumed_version)
    with ScratchSpace(warehouse.spark) as scratch:
        to_reprocess = []
        if any(
            raw.has_rewritten(table, previous) for table in (RAW_CUSTOMER, RAW_FEEDBACK)
        ):
            to_reprocess.append(_retract_stale_rows(txn, previous, raw, scratch))
        candidates = reduce(
            DataFrame.unionByName, [changed_feedback(txn, raw, scratch), *to_reprocess]
        )
        feedback = (
            scratch.keep(candidates.dropDuplicates(["feedback_id"]))
            if to_reprocess
            else candidates
        )
        _retract_superseded_rows(txn, accepted_feedback(with_feedback(raw, feedback)))
        _refresh_categories(txn, raw.since(previous)[RAW_CATEGORY])
        stage_changes(txn, raw, feedback)
    return txn.commit()


def _rows_loaded_by_job(txn: Transaction, table: Table) -> DataFrame:
    return txn[with_origin(table)].filter(col("loaded_by") == txn.job)


def _filter_by_skewed_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter feedback to ``keys``, which must be distinct and may include hot keys."""
    key = keys.columns[0]
    return join_dimensions(prune_by_key_ranges(df, keys, key), {key: keys})


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` to ``keys`` with a semi join. Assumes the join key is not skewed."""
    key = keys.columns[0]
    return prune_by_key_ranges(df, keys, key).join(keys, key, "left_semi")


def _retract_stale_rows(
    txn: Transaction, previous: Snapshot, raw: Snapshot, scratch: ScratchSpace
) -> DataFrame:
    """Retract rows derived from replaced raw rows and return the feedback to reprocess."""
    spark = txn.store.spark
    changes = raw.since(previous)
    feedback = raw[RAW_FEEDBACK]

    def get_replaced_keys(table: Table) -> DataFrame:
        return _filter_by_keys(
            previous[table].select(table.key), changes[table].select(table.key)
        )

    customer_ids = scratch.keep(get_replaced_keys(RAW_CUSTOMER))
    customer_feedback_ids = _filter_by_skewed_keys(feedback, customer_ids).select(
        "feedback_id"
    )
    affected_ids = scratch.keep(
        get_replaced_keys(RAW_FEEDBACK).union(customer_feedback_ids).distinct()
    )

    def retract(table: Table) -> DataFrame:
        """Retract a dimension's stale rows and return the ids of feedback referencing them."""
        stale_rows = scratch.keep(
            _filter_by_keys(_rows_loaded_by_job(txn, table), affected_ids)
        )
        if stale_rows.isEmpty():
            return affected_ids.limit(0)
        txn.exclude(table, stale_rows.select(table.key))
        key = "feedback_date" if table == DATE_DIM else table.key
        return _filter_by_skewed_keys(feedback, stale_rows.select(key)).select(
            "feedback_id"
        )

    jobs = [partial(retract, table) for table in DIMENSIONS]
    referencing_ids = dict(zip(DIMENSIONS, run_concurrently(spark, jobs)))
    # A retracted date may be reinserted with a different id, so retract its facts too.
    retracted_ids = scratch.keep(affected_ids.union(referencing_ids.pop(DATE_DIM)))
    facts = _rows_loaded_by_job(txn, FEEDBACK_FACT).select("feedback_id")
    txn.exclude(FEEDBACK_FACT, _filter_by_keys(facts, retracted_ids))
    txn.exclude(WAITING_FEEDBACK, affected_ids)
    return _filter_by_keys(
        feedback,
        scratch.keep(reduce(DataFrame.union, referencing_ids.values(), retracted_ids)),
    )


def _retract_superseded_rows(txn: Transaction, accepted: DataFrame) -> None:
    """Retract the orders, products and reviews superseded by feedback with a lower id."""

    def retract(table: Table) -> None:
        job_rows = _rows_loaded_by_job(txn, table)
        if not job_rows.isEmpty():
            earliest_ids = accepted.groupBy(table.key).agg(
                F.min("feedback_id").alias("rival_id")
            )
            matched = prune_by_key_ranges(job_rows, earliest_ids, table.key).join(
                earliest_ids, table.key
            )
            txn.exclude(
                table, matched.filter("rival_id < feedback_id").select(table.key)
            )

    tables = (ORDER_DIM, PRODUCT_DIM, REVIEW_DIM)
    run_concurrently(txn.store.spark, [partial(retract, table) for table in tables])


def _refresh_categories(txn: Transaction, categories: DataFrame) -> None:
    """Update category attributes from replaced or late-arriving raw rows."""
    job_rows = _rows_loaded_by_job(txn, CATEGORY_DIM).drop(*CATEGORY_DIM.attributes)
    updated = job_rows.join(categories, CATEGORY_DIM.key)
    if not updated.isEmpty():
        txn.exclude(CATEGORY_DIM, updated.select(CATEGORY_DIM.key))
        txn.append(with_origin(CATEGORY_DIM), updated)
