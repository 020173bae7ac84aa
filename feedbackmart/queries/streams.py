"""Entry points that stream all available rows of a table and return the final state."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedbackmart.operators.star import flatten
from feedbackmart.queries.common import CLEAN_CTE, FEED_CTES, output_store, seeded_store
from feedbackmart.queries.model import train_and_reload_warehouse_model
from feedbackmart.queries.raw import (
    LOADED_RAW_CTES,
    WINNING_LINES_SQL,
    get_inserted_row_lineage,
)
from feedbackmart.schema import (
    FEED,
    FEEDBACK_FACT,
    ID_COLUMNS,
    RAW_FEEDBACK,
    RAW_TABLES,
    STAR_TABLES,
    Table,
)
from feedbackmart.sources.store import Snapshot, TableFolder
from feedbackmart.streaming import counts, loads, ranking, scoring
from feedbackmart.streaming.runner import Run, read_stream

# Default as-of timestamp for the ranking, fixed to keep results deterministic.
DEFAULT_AS_OF = datetime(2024, 12, 31, 12)


def _stream(data: TableFolder, table: Table) -> DataFrame:
    return read_stream(data.spark, data.path(table), table)


def _added_facts(star: Snapshot) -> DataFrame:
    inserted_facts = star.without_adopted()[FEEDBACK_FACT]
    return flatten(inserted_facts, star, [*ID_COLUMNS, "rating", "feedback_date"])


def stream_raw_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the feed into the three raw tables and return each inserted row's source line."""
    data = TableFolder(spark, data_dir)
    store = seeded_store(data, out_dir, "raw", *RAW_TABLES)
    loads.start_raw_load(
        _stream(data, FEED), store, Run.beside(store)
    ).awaitTermination()
    return get_inserted_row_lineage(store.snapshot().without_adopted())


STREAM_RAW_LOAD_SQL = WINNING_LINES_SQL


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream raw feedback into the star schema and return the inserted facts with their dates."""
    data = TableFolder(spark, data_dir)
    warehouse = seeded_store(data, out_dir, "warehouse", *STAR_TABLES)
    feedback = _stream(data, RAW_FEEDBACK)
    config = Run.beside(warehouse)
    loads.start_warehouse_load(
        feedback, lambda: data, warehouse, config
    ).awaitTermination()
    return _added_facts(warehouse.snapshot())


STREAM_WAREHOUSE_LOAD_SQL = f"""
WITH {CLEAN_CTE}
SELECT feedback_id, customer_id, category_id, order_id, product_id, review_id, rating, feedback_date
FROM clean ANTI JOIN feedback_fact USING (feedback_id)
"""


def stream_feed_to_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the feed through the raw tables into the star schema and return the inserted facts."""
    data = TableFolder(spark, data_dir)
    raw = seeded_store(data, out_dir, "raw", *RAW_TABLES)
    warehouse = seeded_store(data, out_dir, "warehouse", *STAR_TABLES)
    loads.start_raw_and_warehouse_load(
        _stream(data, FEED), raw, warehouse, Run.beside(raw)
    ).awaitTermination()
    return _added_facts(warehouse.snapshot())


STREAM_FEED_TO_WAREHOUSE_SQL = f"""
WITH {LOADED_RAW_CTES}
SELECT feedback_id, customer_id, category_id, order_id, product_id, review_id, rating, feedback_date
FROM clean ANTI JOIN feedback_fact USING (feedback_id)
"""


def stream_load_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the feed and return daily counts of total, invalid, null-key and late lines."""
    feed = _stream(TableFolder(spark, data_dir), FEED)
    store = output_store(spark, out_dir, "load_monitor")
    counts.start_load_monitor(feed, store, Run.beside(store)).awaitTermination()
    return store.snapshot()[counts.DAILY_LINES]


STREAM_LOAD_MONITOR_SQL = f"""
WITH {FEED_CTES}
SELECT received_at::DATE AS received_day, count(*) AS line_count,
       count(*) FILTER (is_invalid) AS invalid_lines,
       count(*) FILTER (feedback_id IS NULL) AS null_key_lines,
       count(*) FILTER (received_at::DATE - feedback_day > 30) AS late_lines
FROM checked
GROUP BY received_day
"""


def stream_monthly_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update sentiment counts per month and product category from the feed."""
    feed = _stream(TableFolder(spark, data_dir), FEED)
    store = output_store(spark, out_dir, "monthly_sentiment")
    counts.start_monthly_sentiment(feed, store, Run.beside(store)).awaitTermination()
    return store.snapshot()[counts.MONTHLY_SENTIMENT]


STREAM_MONTHLY_SENTIMENT_SQL = f"""
WITH {FEED_CTES}
SELECT year(feedback_day)::INT AS cal_year, month(feedback_day)::INT AS cal_month, product_category,
       count(*) FILTER (sentiment = 'positive') AS positive_count,
       count(*) FILTER (sentiment = 'neutral') AS neutral_count,
       count(*) FILTER (sentiment = 'negative') AS negative_count
FROM lines
WHERE line_no IN (SELECT min(line_no) FROM lines WHERE feedback_id IS NOT NULL GROUP BY feedback_id)
  AND feedback_day IS NOT NULL AND sentiment IN ('positive', 'neutral', 'negative')
GROUP BY ALL
"""


def stream_top_positive_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Stream raw feedback and maintain the top five customer names by positive feedback count."""
    data = TableFolder(spark, data_dir)
    store = output_store(spark, out_dir, "ranking")
    feedback = _stream(data, RAW_FEEDBACK)
    config = Run.beside(store)
    ranking.start_ranking(
        feedback, lambda: data, store, config, as_of
    ).awaitTermination()
    return store.snapshot()[ranking.RANKING]


STREAM_TOP_POSITIVE_CUSTOMERS_SQL = """
SELECT first_name, last_name, count(*) AS positive_feedback_count,
       (sum(rating) // count(rating))::INT AS average_rating
FROM raw_feedback JOIN raw_customer USING (customer_id)
WHERE sentiment = 'positive' AND feedback_date >= DATE '2024-01-01'
  AND first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY ALL
ORDER BY count(*) DESC, first_name, last_name
LIMIT 5
"""


def stream_sentiment_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the model, then score every incoming feed line that has review text."""
    data = TableFolder(spark, data_dir)
    store = output_store(spark, out_dir, "scoring")
    model = train_and_reload_warehouse_model(data, out_dir)
    scoring.start_scoring(
        _stream(data, FEED), model, store, Run.beside(store)
    ).awaitTermination()
    return store.snapshot()[scoring.SCORED_LINES]
