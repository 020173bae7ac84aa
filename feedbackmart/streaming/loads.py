"""Streaming raw and warehouse loads. Each micro-batch is one commit of the batch job."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from feedbackmart.operators.keyed import prune_by_key_ranges
from feedbackmart.plans.raw_load import validate_lines, stage_lines, with_lineage
from feedbackmart.plans.revision import revise_warehouse
from feedbackmart.plans.warehouse_load import load_warehouse, with_feedback
from feedbackmart.schema import RAW_TABLES, Table
from feedbackmart.session import run_concurrently
from feedbackmart.sources.scratch import ScratchSpace
from feedbackmart.sources.store import Commit, Transaction, Store, TableSource
from feedbackmart.streaming.runner import Run


def start_raw_load(feed_df: DataFrame, store: Store, config: Run) -> StreamingQuery:
    """Stream feed lines into the three raw tables and the quarantine table."""
    return config.start(
        feed_df, partial(load_raw_batch, store=store, stream=config.name), store
    )


def load_raw_batch(batch: DataFrame, store: Store, stream: str) -> Commit:
    """Load one batch, keeping the lowest line number per key regardless of batch boundaries.

    A row loaded by this ``stream`` is replaced when an earlier line for its key arrives late.
    Rows from any other job are never replaced.
    """
    txn = store.begin(stream)
    with ScratchSpace(store.spark) as scratch:
        lines_df = scratch.keep(validate_lines(batch))
        _delete_superseded_rows(txn, lines_df.filter("is_valid"))
        stage_lines(txn, lines_df)
    return txn.commit()


def start_warehouse_load(
    feedback_df: DataFrame,
    get_raw_tables: Callable[[], TableSource],
    warehouse: Store,
    config: Run,
) -> StreamingQuery:
    """Stream raw feedback rows into the star schema.

    ``get_raw_tables`` reloads customers and categories for each batch; pass ``store.snapshot``.
    Facts and their dimension rows are committed atomically, and replaying a batch is idempotent.
    """

    def load_batch(batch: DataFrame) -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            load_warehouse(
                with_feedback(get_raw_tables(), scratch.keep(batch)), warehouse
            )

    return config.start(feedback_df, load_batch, warehouse)


def start_raw_and_warehouse_load(
    feed_df: DataFrame, raw_store: Store, warehouse: Store, config: Run
) -> StreamingQuery:
    """Load each batch of feed lines into the raw tables and then into the star schema.

    Earlier lines supersede this stream's rows in both stores, so both match a single batch load.
    """

    def load_batch(batch: DataFrame) -> None:
        revise_warehouse(
            load_raw_batch(batch, raw_store, config.name).after, warehouse, config.name
        )

    return config.start(feed_df, load_batch, raw_store, warehouse)


def _delete_superseded_rows(txn: Transaction, valid_df: DataFrame) -> None:
    min_line_no = valid_df.agg(F.min("line_no")).first()[0]
    # When lines arrive in order no rows match, and Parquet statistics let the scan skip the data.
    is_candidate = (col("loaded_by") == txn.job) & (col("line_no") > min_line_no)

    def delete_from_table(table: Table) -> None:
        candidates_df = txn[with_lineage(table)].filter(is_candidate)
        if not candidates_df.isEmpty():
            incoming_df = valid_df.groupBy(table.key).agg(
                F.min("line_no").alias("rival_line")
            )
            matched_df = prune_by_key_ranges(candidates_df, valid_df, table.key).join(
                incoming_df, table.key
            )
            txn.exclude(
                table, matched_df.filter("rival_line < line_no").select(table.key)
            )

    run_concurrently(
        txn.store.spark, [partial(delete_from_table, table) for table in RAW_TABLES]
    )
