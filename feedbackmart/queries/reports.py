"""Entry points for the reports on the star schema."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from feedbackmart.functions.measures import total
from feedbackmart.plans.exports import export_reports
from feedbackmart.queries.common import output_store
from feedbackmart.reports import approximate, identity, insights, standard
from feedbackmart.schema import CUSTOMER_DIM
from feedbackmart.sources.formats import CSV
from feedbackmart.sources.scratch import new_work_folder
from feedbackmart.sources.store import TableFolder

# Default as-of timestamp for reports, fixed to keep results deterministic.
DEFAULT_AS_OF = datetime(2024, 6, 30, 12)

_WHOLE_AVERAGE = "(sum(rating) // count(rating))::INT AS average_rating"
_AGE_GROUP = """CASE WHEN age IS NULL OR age < 18 OR age > 60 THEN '60+'
            WHEN age < 26 THEN '18-25' WHEN age < 36 THEN '26-35' WHEN age < 46 THEN '36-45'
            ELSE '46-60' END AS age_group"""


def top_positive_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top five customer names by positive feedback count over the last year."""
    return standard.top_positive_customers(TableFolder(spark, data_dir), as_of)


TOP_POSITIVE_CUSTOMERS_SQL = f"""
SELECT first_name || ' ' || last_name AS customer_name, count(*) AS positive_feedback_count,
       {_WHOLE_AVERAGE}
FROM feedback_fact JOIN customer_dim USING (customer_id)
WHERE review_id IN (SELECT review_id FROM review_dim WHERE sentiment = 'positive')
  AND date_id IN (SELECT date_id FROM date_dim WHERE feedback_date >= DATE '2023-07-01')
GROUP BY first_name, last_name
ORDER BY count(*) DESC, first_name NULLS FIRST, last_name NULLS FIRST
LIMIT 5
"""


def monthly_sentiment_by_product_category(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count feedback by sentiment, month and product category over the last twelve months."""
    return standard.monthly_sentiment(TableFolder(spark, data_dir), as_of)


MONTHLY_SENTIMENT_BY_PRODUCT_CATEGORY_SQL = """
SELECT cal_year, cal_month, product_category,
       count(*) FILTER (sentiment = 'positive') AS positive_count,
       count(*) FILTER (sentiment = 'neutral') AS neutral_count,
       count(*) FILTER (sentiment = 'negative') AS negative_count
FROM feedback_fact
JOIN date_dim USING (date_id) JOIN product_dim USING (product_id) JOIN review_dim USING (review_id)
WHERE feedback_date >= DATE '2023-07-01'
GROUP BY ALL
"""


def rating_by_order_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating for each distinct order amount with over ten feedback records."""
    return standard.rating_by_order_amount(TableFolder(spark, data_dir))


RATING_BY_ORDER_AMOUNT_SQL = f"""
SELECT total_amount, {_WHOLE_AVERAGE}, count(*) AS feedback_count
FROM feedback_fact JOIN order_dim USING (order_id)
GROUP BY ALL
HAVING count(*) > 10
"""


def rating_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating and feedback count per customer age group."""
    return standard.rating_by_age_group(TableFolder(spark, data_dir))


RATING_BY_AGE_GROUP_SQL = f"""
SELECT {_AGE_GROUP}, {_WHOLE_AVERAGE}, count(*) AS feedback_count
FROM feedback_fact JOIN customer_dim USING (customer_id)
GROUP BY ALL
"""


def order_amount_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order amount and feedback count per review sentiment."""
    return standard.order_amount_by_sentiment(TableFolder(spark, data_dir))


ORDER_AMOUNT_BY_SENTIMENT_SQL = """
SELECT sentiment, avg(total_amount)::DOUBLE AS average_order_amount, count(*) AS number_of_orders
FROM feedback_fact JOIN order_dim USING (order_id) JOIN review_dim USING (review_id)
GROUP BY ALL
"""


def rating_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating and feedback count per calendar quarter across all years."""
    return standard.rating_by_quarter(TableFolder(spark, data_dir))


RATING_BY_QUARTER_SQL = f"""
SELECT cal_quarter, {_WHOLE_AVERAGE}, count(*) AS feedback_count
FROM feedback_fact JOIN date_dim USING (date_id)
GROUP BY ALL
"""


def report_suite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Export the seven standard reports and return the row count and feedback total for each."""
    report_store = output_store(spark, out_dir, "reports", CSV)
    reports = export_reports(TableFolder(spark, data_dir), report_store, as_of)
    summary_dfs = []
    for report_no, report in enumerate(reports.values(), start=1):
        count_cols = [col(name) for name, dtype in report.dtypes if dtype == "bigint"]
        summary_dfs.append(
            report.agg(
                lit(report_no).alias("report_no"),
                count("*").alias("row_count"),
                total(sum(count_cols)).alias("feedback_count"),
            )
        )
    return reduce(DataFrame.unionByName, summary_dfs)


REPORT_SUITE_SQL = " UNION ALL ".join(
    f"""SELECT {report_no} AS report_no, count(*) AS row_count,
               coalesce(sum({count_expr}), 0)::BIGINT AS feedback_count FROM ({report_sql})"""
    for report_no, count_expr, report_sql in [
        (1, "positive_feedback_count", TOP_POSITIVE_CUSTOMERS_SQL),
        (
            2,
            "positive_count + neutral_count + negative_count",
            MONTHLY_SENTIMENT_BY_PRODUCT_CATEGORY_SQL,
        ),
        (3, "feedback_count", RATING_BY_ORDER_AMOUNT_SQL),
        (4, "feedback_count", RATING_BY_AGE_GROUP_SQL),
        (5, "number_of_orders", ORDER_AMOUNT_BY_SENTIMENT_SQL),
        (6, "feedback_count", RATING_BY_QUARTER_SQL),
        (7, "feedback_count", RATING_BY_QUARTER_SQL),
    ]
)


def consistent_high_rated_products(
    spark: SparkSession, data_dir: str, min_ratings: int = 10, min_mean: float = 4.0
) -> DataFrame:
    """Return rating count, mean and standard deviation for products meeting both thresholds."""
    return insights.consistent_products(
        TableFolder(spark, data_dir), min_ratings, min_mean
    )


CONSISTENT_HIGH_RATED_PRODUCTS_SQL = """
SELECT product_id, product_name, count(rating) AS rating_count, avg(rating) AS mean_rating,
       stddev_samp(rating) AS rating_stddev
FROM feedback_fact JOIN product_dim USING (product_id)
GROUP BY ALL
HAVING rating_count >= 10 AND mean_rating >= 4
"""


def amount_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between order amount and rating."""
    return insights.amount_rating_correlation(TableFolder(spark, data_dir))


AMOUNT_RATING_CORRELATION_SQL = """
SELECT count(*) AS pair_count, avg(total_amount)::DOUBLE AS mean_amount, avg(rating) AS mean_rating,
       CASE WHEN count(DISTINCT total_amount) > 1 AND count(DISTINCT rating) > 1
            THEN corr(total_amount, rating) END AS correlation
FROM feedback_fact JOIN order_dim USING (order_id)
WHERE rating IS NOT NULL AND total_amount IS NOT NULL
"""


def rating_distribution_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating distribution within each customer age group."""
    return insights.rating_distribution(TableFolder(spark, data_dir))


RATING_DISTRIBUTION_BY_AGE_GROUP_SQL = f"""
SELECT *, feedback_count / sum(feedback_count) OVER (PARTITION BY age_group) AS group_share
FROM (
    SELECT {_AGE_GROUP}, rating, count(*) AS feedback_count
    FROM feedback_fact JOIN customer_dim USING (customer_id)
    WHERE rating IS NOT NULL
    GROUP BY ALL
)
"""


def seasonal_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quarterly mean ratings year over year to separate seasonality from trend."""
    return insights.seasonal_trend(TableFolder(spark, data_dir))


SEASONAL_RATING_TREND_SQL = """
WITH quarters AS (
    SELECT cal_year, cal_quarter, count(*) AS feedback_count, avg(rating) AS mean_rating
    FROM feedback_fact JOIN date_dim USING (date_id)
    WHERE cal_year IS NOT NULL AND cal_quarter IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, earlier.mean_rating AS previous_year_mean
FROM quarters this
LEFT JOIN quarters earlier
  ON earlier.cal_year = this.cal_year - 1 AND earlier.cal_quarter = this.cal_quarter
"""


def feedback_category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feedback categories by volume, distinct customers, mean rating and negative share."""
    return insights.category_scorecard(TableFolder(spark, data_dir))


FEEDBACK_CATEGORY_SCORECARD_SQL = """
SELECT category_name, count(*) AS feedback_count, count(DISTINCT customer_id) AS customer_count,
       avg(rating) AS mean_rating,
       avg((sentiment = 'negative')::INT)
           FILTER (sentiment IN ('positive', 'neutral', 'negative')) AS negative_share
FROM feedback_fact JOIN category_dim USING (category_id) LEFT JOIN review_dim USING (review_id)
GROUP BY ALL
"""


def product_net_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net review sentiment for every product (positive 1, neutral 0, negative -1)."""
    return insights.product_net_sentiment(TableFolder(spark, data_dir))


PRODUCT_NET_SENTIMENT_SQL = """
SELECT product_id, product_name, product_category, count(feedback_id) AS feedback_count,
       count(score) AS scored_count, coalesce(sum(score), 0)::BIGINT AS score_sum,
       avg(score) AS net_sentiment
FROM product_dim
LEFT JOIN feedback_fact USING (product_id)
LEFT JOIN review_dim USING (review_id)
LEFT JOIN (VALUES ('positive', 1), ('neutral', 0), ('negative', -1)) s(sentiment, score)
    USING (sentiment)
GROUP BY ALL
"""


def approx_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per month and product category, with monthly totals."""
    return approximate.customers_by_month(TableFolder(spark, data_dir))


EXACT_CUSTOMERS_BY_MONTH_SQL = """
SELECT cal_year, cal_month, product_category, grouping(product_category) = 1 AS is_total,
       count(*) AS feedback_count, count(DISTINCT customer_id) AS customers
FROM feedback_fact JOIN date_dim USING (date_id) JOIN product_dim USING (product_id)
GROUP BY cal_year, cal_month, ROLLUP (product_category)
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order amount quantiles, including the median, per sentiment."""
    return approximate.amount_quantiles(TableFolder(spark, data_dir))


AMOUNTS_BY_SENTIMENT_SQL = """
SELECT sentiment, list(total_amount) AS amounts
FROM feedback_fact JOIN order_dim USING (order_id) JOIN review_dim USING (review_id)
WHERE total_amount IS NOT NULL
GROUP BY sentiment
"""


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities by shared email or phone so reports can count unique people."""
    customers = TableFolder(spark, data_dir)[CUSTOMER_DIM]
    return identity.resolve_identities(
        customers, new_work_folder(spark, "identity_groups")
    )
