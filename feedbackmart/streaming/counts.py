"""Incremental counts over the streaming feed.

A line may be duplicated or superseded years later, so no watermark could ever evict its state.
Counted records are therefore tracked in a narrow ledger table rather than in executor memory.
Each batch prunes the ledger to its own key ranges. The ledger and counts are committed
atomically, so replaying a batch is idempotent.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    datediff,
    inline,
    lit,
    month,
    nullif,
    struct,
    year,
)
from pyspark.sql.types import DateType, LongType
from pyspark.sql.streaming import StreamingQuery

from feedbackmart.functions.dates import parse_date
from feedbackmart.functions.rules import is_invalid
from feedbackmart.functions.values import is_true
from feedbackmart.operators.keyed import (
    first_per_key,
    prune_by_key_ranges,
    find_new_distinct_rows,
)
from feedbackmart.schema import SENTIMENTS, Table
from feedbackmart.sources.scratch import ScratchSpace
from feedbackmart.sources.store import Commit, Transaction, Store
from feedbackmart.streaming.runner import Run

# Feedback that is dated more than this many days before its arrival is late.
LATE_AFTER_DAYS = 30

_LINE_COUNT_COLUMNS = ("line_count", "invalid_lines", "null_key_lines", "late_lines")
_DAY_COLUMNS = {
    "received_day": DateType(),
    **dict.fromkeys(_LINE_COUNT_COLUMNS, LongType()),
}
DAILY_LINES = Table.of("daily_lines", **_DAY_COLUMNS)
LINE_LEDGER = Table.of("line_ledger", "line_no", **_DAY_COLUMNS)

_MONTHLY_GROUP_KEYS = ("cal_year", "cal_month", "product_category")
_LABEL_COUNT_COLUMNS = tuple(f"{label}_count" for label in SENTIMENTS)
_LABEL_COLUMNS = dict.fromkeys(_LABEL_COUNT_COLUMNS, LongType())
MONTHLY_SENTIMENT = Table.of(
    "monthly_sentiment", *_MONTHLY_GROUP_KEYS, **_LABEL_COLUMNS
)
FEEDBACK_LEDGER = Table.of(
    "feedback_ledger", "feedback_id", "line_no", *_MONTHLY_GROUP_KEYS, **_LABEL_COLUMNS
)


def start_load_monitor(feed_df: DataFrame, store: Store, config: Run) -> StreamingQuery:
    """Maintain ``daily_lines``: total, invalid, null-key and late line counts per arrival date."""
    return config.start(
        build_line_ledger_entries(feed_df), partial(count_lines, store=store), store
    )


def build_line_ledger_entries(feed_df: DataFrame) -> DataFrame:
    """Return each feed row's contribution to the daily line counts."""
    received_day = col("received_at").cast("date")
    flags = (
        lit(True),
        is_invalid(),
        col("feedback_id").isNull(),
        is_true(datediff(received_day, parse_date("feedback_date")) > LATE_AFTER_DAYS),
    )
    count_columns = (
        flag.cast("long").alias(name) for name, flag in zip(_LINE_COUNT_COLUMNS, flags)
    )
    return feed_df.select("line_no", received_day.alias("received_day"), *count_columns)


def count_lines(entries: DataFrame, store: Store) -> Commit:
    """Add one batch of entries to the daily counts, skipping lines already counted."""
    txn = store.begin("load_monitor")
    with ScratchSpace(store.spark) as scratch:
        new_df = find_new_distinct_rows(
            scratch.keep(entries), txn[LINE_LEDGER], "line_no"
        )
        _update_totals(
            txn, DAILY_LINES, txn.append(LINE_LEDGER, new_df), _LINE_COUNT_COLUMNS
        )
    return txn.commit()


def start_monthly_sentiment(
    feed_df: DataFrame, store: Store, config: Run
) -> StreamingQuery:
    """Maintain ``monthly_sentiment``, counting only the earliest line for each feedback ID."""
    return config.start(
        build_feedback_ledger_entries(feed_df),
        partial(count_feedback, store=store),
        store,
    )


def build_feedback_ledger_entries(feed_df: DataFrame) -> DataFrame:
    """Return each row's contribution to the monthly counts: zero for an invalid date or label."""
    date = parse_date("feedback_date")
    return feed_df.select(
        "feedback_id",
        "line_no",
        year(date).alias("cal_year"),
        month(date).alias("cal_month"),
        nullif("product_category", lit("")).alias("product_category"),
        *(
            is_true(date.isNotNull() & (col("sentiment") == label))
            .cast("long")
            .alias(name)
            for label, name in zip(SENTIMENTS, _LABEL_COUNT_COLUMNS)
        ),
    )


def count_feedback(entries: DataFrame, store: Store) -> Commit:
    """Add one batch to the monthly counts. If it has an earlier line for a counted feedback ID,
    the old entry is reversed by a negative one and the earlier line is counted instead.
    """
    txn = store.begin("monthly_sentiment")
    entry = struct(FEEDBACK_LEDGER.columns)
    with ScratchSpace(store.spark) as scratch:
        batch_df = scratch.keep(entries)
        history_df = prune_by_key_ranges(txn[FEEDBACK_LEDGER], batch_df, "feedback_id")
        reversals_df = (
            first_per_key(history_df, "feedback_id", "line_no")
            .withColumns({name: -col(name) for name in _LABEL_COUNT_COLUMNS})
            .select("feedback_id", entry.alias("reversal"))
        )
        deltas_df = (
            first_per_key(batch_df, "feedback_id", "line_no")
            .join(reversals_df, "feedback_id", "left")
            .filter(~is_true(col("reversal.line_no") <= col("line_no")))
            .select(inline(array_compact(array(entry, "reversal"))))
        )
        _update_totals(
            txn,
            MONTHLY_SENTIMENT,
            txn.append(FEEDBACK_LEDGER, deltas_df),
            _LABEL_COUNT_COLUMNS,
        )
    return txn.commit()


def _update_totals(
    txn: Transaction,
    totals_table: Table,
    deltas_df: DataFrame,
    count_columns: tuple[str, ...],
) -> None:
    """Add new ledger entries to a totals table, and drop groups whose counts are all zero."""
    totals_df = (
        txn[totals_table]
        .unionByName(deltas_df.select(totals_table.columns))
        .groupBy(
            [column for column in totals_table.columns if column not in count_columns]
        )
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    txn.replace(
        totals_table,
        totals_df.filter(reduce(or_, (col(name) != 0 for name in count_columns))),
    )
