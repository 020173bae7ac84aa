"""A streaming ranking of the customer names with the most positive feedback."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.types import IntegerType, LongType
from pyspark.sql.streaming import StreamingQuery

from feedbackmart.functions.dates import window_start
from feedbackmart.functions.measures import (
    average_rating,
    merged_rating_totals,
    rating_totals,
)
from feedbackmart.operators.keyed import last_per_key, prune_by_key_ranges
from feedbackmart.operators.lookup import join_dimensions
from feedbackmart.reports.standard import (
    RECENT_MONTHS,
    TOP_CUSTOMERS,
    top_names_by_feedback,
)
from feedbackmart.schema import RAW_CUSTOMER, Table
from feedbackmart.sources.scratch import ScratchSpace
from feedbackmart.sources.store import Commit, Store, TableSource
from feedbackmart.streaming.runner import Run

_NAME_COLUMNS = ["first_name", "last_name"]
_TOTAL_COLUMN_TYPES = dict.fromkeys(
    ("feedback_count", "rating_count", "rating_sum"), LongType()
)

RANKING = Table.of(
    "top_positive_customers",
    *_NAME_COLUMNS,
    positive_feedback_count=LongType(),
    average_rating=IntegerType(),
)
# Change history of each customer's totals, keyed by a hash of the name.
NAMED_TOTALS = Table.of(
    "named_totals",
    "name_hash",
    "customer_id",
    *_NAME_COLUMNS,
    name_hash=LongType(),
    **_TOTAL_COLUMN_TYPES,
)
UNKNOWN_CUSTOMERS = Table.of("unknown_customers", "customer_id", **_TOTAL_COLUMN_TYPES)


def start_ranking(
    feedback_df: DataFrame,
    get_raw_tables: Callable[[], TableSource],
    store: Store,
    config: Run,
    as_of: datetime,
    top_n: int = TOP_CUSTOMERS,
) -> StreamingQuery:
    """Rank names by their positive raw feedback since a year before ``as_of``, after each batch.

    Streaming state holds three totals per customer, partially aggregated before the shuffle, so the
    guest account causes no skew; each batch emits only updated totals. Names are looked up in
    ``get_raw_tables()``, and feedback for a late-arriving customer is counted once that customer
    exists. Raw feedback has a unique key, so each row is assumed to arrive once.
    """
    is_recent = col("feedback_date") >= window_start(as_of, RECENT_MONTHS)
    positive_df = feedback_df.filter(is_recent & (col("sentiment") == "positive"))
    totals_df = positive_df.groupBy("customer_id").agg(*rating_totals())
    return config.start(
        totals_df,
        lambda batch_df: rank_batch(batch_df, get_raw_tables(), store, top_n),
        store,
        mode="update",
    )


def rank_batch(
    totals_df: DataFrame, raw_tables: TableSource, store: Store, top_n: int
) -> Commit:
    """Update the ranking from the changed customer totals in ``totals_df``.

    Totals only increase, so a name that is neither ranked nor changed cannot enter the ranking.
    """
    txn = store.begin("customer_ranking")
    with ScratchSpace(store.spark) as scratch:
        changed_df = scratch.keep(
            _get_latest_totals(totals_df.unionByName(txn[UNKNOWN_CUSTOMERS]))
        )
        customers_df = prune_by_key_ranges(
            raw_tables[RAW_CUSTOMER], changed_df, "customer_id"
        )
        names_df = customers_df.select(
            "customer_id", *_NAME_COLUMNS, xxhash64(*_NAME_COLUMNS).alias("name_hash")
        )
        enriched_df = scratch.keep(changed_df.join(names_df, "customer_id", "left"))
        txn.replace(UNKNOWN_CUSTOMERS, enriched_df.filter(col("name_hash").isNull()))
        appended_df = txn.append(NAMED_TOTALS, enriched_df.dropna(subset=_NAME_COLUMNS))

    hashes_df = appended_df.select("name_hash").distinct()
    history_df = prune_by_key_ranges(txn[NAMED_TOTALS], appended_df, "name_hash")
    updated_totals_df = (
        _get_latest_totals(
            join_dimensions(history_df, {"name_hash": hashes_df}, row_id="customer_id")
        )
        .groupBy(_NAME_COLUMNS)
        .agg(*merged_rating_totals())
        .select(
            *_NAME_COLUMNS, "feedback_count", average_rating().alias("average_rating")
        )
    )
    candidates_df = (
        updated_totals_df.union(txn[RANKING])
        .groupBy(_NAME_COLUMNS)
        .agg(F.max(struct("feedback_count", "average_rating")).alias("newest"))
        .select(*_NAME_COLUMNS, "newest.*")
    )
    txn.replace(
        RANKING, top_names_by_feedback(candidates_df, top_n).toDF(*RANKING.columns)
    )
    return txn.commit()


def _get_latest_totals(totals_df: DataFrame) -> DataFrame:
    return last_per_key(totals_df, "customer_id", "feedback_count")
