"""The seven standard reports.

Each report inner-joins the dimensions it uses, so unmatched facts are excluded. Strings are
compared exactly and nulls form their own group. Average ratings are truncated to integers
unless ``exact=True``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, desc, lit, try_divide

from feedbackmart.functions.dates import window_start
from feedbackmart.functions.measures import (
    age_group,
    average_rating,
    label_counts,
    merged_rating_totals,
    rating_totals,
)
from feedbackmart.operators.lookup import join_dimensions
from feedbackmart.schema import (
    CUSTOMER_DIM,
    DATE_DIM,
    FEEDBACK_FACT,
    ORDER_DIM,
    PRODUCT_DIM,
    REVIEW_DIM,
)
from feedbackmart.sources.store import TableSource

RECENT_MONTHS = 12
TOP_CUSTOMERS = 5
# An order amount is reported only if it has more feedback entries than this.
COMMON_AMOUNT_THRESHOLD = 10


def ratings_by(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate ratings by the attributes of ``dimension``, whose first column is the join key.

    Facts are pre-aggregated to one row per key, so hot keys do not skew the join.
    """
    join_key = dimension.columns[0]
    return regroup_totals(facts.groupBy(join_key).agg(*rating_totals()), dimension)


def regroup_totals(totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """Roll up per-key rating totals by the columns of ``dimension`` that follow its join key."""
    join_key, *group_columns = dimension.columns
    return (
        totals.join(dimension, join_key)
        .groupBy(*group_columns)
        .agg(*merged_rating_totals())
    )


def top_names_by_feedback(name_totals: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` names by feedback count, breaking ties by first name, then last name."""
    return name_totals.orderBy(desc("feedback_count"), "first_name", "last_name").limit(
        top
    )


def top_positive_customers(
    star: TableSource, as_of: datetime, top: int = TOP_CUSTOMERS, exact: bool = False
) -> DataFrame:
    """Return the top customers by positive feedback count since a year before ``as_of``.

    Results are grouped by name, so different customers with the same name are combined.
    """
    positive_reviews = (
        star[REVIEW_DIM].filter(col("sentiment") == "positive").select("review_id")
    )
    facts = join_dimensions(
        star[FEEDBACK_FACT],
        {
            "date_id": _recent_dates(star, as_of).select("date_id"),
            "review_id": positive_reviews,
        },
    )
    names = star[CUSTOMER_DIM].select("customer_id", "first_name", "last_name")
    return top_names_by_feedback(ratings_by(facts, names), top).select(
        concat("first_name", lit(" "), "last_name").alias("customer_name"),
        col("feedback_count").alias("positive_feedback_count"),
        average_rating(exact).alias("average_rating"),
    )


def monthly_sentiment(star: TableSource, as_of: datetime) -> DataFrame:
    """Count feedback by sentiment, month and product category since a year before ``as_of``."""
    group_columns = ("cal_year", "cal_month", "product_category")
    facts = join_dimensions(
        star[FEEDBACK_FACT],
        {
            "date_id": _recent_dates(star, as_of).select(
                "date_id", "cal_year", "cal_month"
            ),
            "product_id": star[PRODUCT_DIM].select("product_id", "product_category"),
            "review_id": star[REVIEW_DIM].select("review_id", "sentiment"),
        },
    )
    return (
        facts.groupBy(*group_columns)
        .agg(*label_counts("sentiment", "{}_count"))
        .orderBy(*group_columns)
    )


def rating_by_order_amount(
    star: TableSource,
    count_threshold: int = COMMON_AMOUNT_THRESHOLD,
    exact: bool = False,
) -> DataFrame:
    """Return the average rating per exact order amount with over ``count_threshold`` facts."""
    report = _rating_report(
        star, star[ORDER_DIM].select("order_id", "total_amount"), exact
    )
    return report.filter(col("feedback_count") > count_threshold).orderBy(
        "total_amount"
    )


def rating_by_age_group(star: TableSource, exact: bool = False) -> DataFrame:
    """Return the average rating per customer age group, highest first."""
    age_groups = star[CUSTOMER_DIM].select(
        "customer_id", age_group().alias("age_group")
    )
    return _rating_report(star, age_groups, exact).orderBy(
        desc("average_rating"), "age_group"
    )


def amounts_with_sentiment(star: TableSource) -> DataFrame:
    """Inner-join facts to orders and reviews to add ``total_amount`` and ``sentiment``."""
    return join_dimensions(
        star[FEEDBACK_FACT],
        {
            "order_id": star[ORDER_DIM].select("order_id", "total_amount"),
            "review_id": star[REVIEW_DIM].select("review_id", "sentiment"),
        },
    )


def order_amount_by_sentiment(star: TableSource) -> DataFrame:
    """Return the average order amount per review sentiment, highest first.

    An order is counted once for each fact that references it.
    """
    mean_amount = try_divide(
        F.sum("total_amount").cast("double"), count("total_amount")
    )
    return (
        amounts_with_sentiment(star)
        .groupBy("sentiment")
        .agg(
            mean_amount.alias("average_order_amount"),
            count("*").alias("number_of_orders"),
        )
        .orderBy(desc("average_order_amount"), "sentiment")
    )


def rating_by_quarter(star: TableSource, exact: bool = False) -> DataFrame:
    """Return the average rating per calendar quarter across all years."""
    quarters = star[DATE_DIM].select("date_id", "cal_quarter")
    return _rating_report(star, quarters, exact).orderBy("cal_quarter")


def standard_reports(star: TableSource, as_of: datetime) -> dict[str, DataFrame]:
    """Return the seven reports in their standard order, keyed by output name.

    Each table's files are listed once, so all reports read the same snapshot. The seventh report
    duplicates the sixth; see ``insights.consistent_products`` for a per-product ranking.
    """
    input_tables = (
        FEEDBACK_FACT,
        CUSTOMER_DIM,
        DATE_DIM,
        ORDER_DIM,
        PRODUCT_DIM,
        REVIEW_DIM,
    )
    star = {table: star[table] for table in input_tables}
    by_quarter = rating_by_quarter(star)
    return {
        "top_positive_customers": top_positive_customers(star, as_of),
        "monthly_sentiment": monthly_sentiment(star, as_of),
        "rating_by_order_amount": rating_by_order_amount(star),
        "rating_by_age_group": rating_by_age_group(star),
        "order_amount_by_sentiment": order_amount_by_sentiment(star),
        "rating_by_quarter": by_quarter,
        "consistent_ratings": by_quarter,
    }


def _recent_dates(star: TableSource, as_of: datetime) -> DataFrame:
    return star[DATE_DIM].filter(
        col("feedback_date") >= window_start(as_of, RECENT_MONTHS)
    )


def _rating_report(star: TableSource, dimension: DataFrame, exact: bool) -> DataFrame:
    return ratings_by(star[FEEDBACK_FACT], dimension).select(
        *dimension.columns[1:],
        average_rating(exact).alias("average_rating"),
        "feedback_count",
    )
