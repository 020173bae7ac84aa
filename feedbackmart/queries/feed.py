"""Entry points that validate, profile and repair the source feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from feedbackmart.operators.keyed import deduplicate_lines
from feedbackmart.plans.raw_load import QUARANTINE, quarantine_lines
from feedbackmart.quality import feed as checks
from feedbackmart.quality import profile, repairs
from feedbackmart.queries.common import FEED_CTES, output_store
from feedbackmart.schema import DATE_COLUMNS, SOURCE_COLUMNS, FEED, RAW_CUSTOMER
from feedbackmart.sources.store import TableFolder


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir)[FEED]


def feed_rule_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine lines that violate the target tables' constraints and list each violation."""
    raw = quarantine_lines(
        _read_feed(spark, data_dir), output_store(spark, out_dir, "raw")
    ).after
    violations = raw[QUARANTINE].select("line_no", "file_id", inline("violations"))
    return violations.select("line_no", "column_name", "file_id", "rule_name")


FEED_RULE_VIOLATIONS_SQL = f"WITH {FEED_CTES} SELECT * FROM violations"


def feed_conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feedback ids delivered more than once and the corrections that a load would drop."""
    return checks.find_conflicting_duplicates(_read_feed(spark, data_dir))


FEED_CONFLICTING_DUPLICATES_SQL = f"""
WITH {FEED_CTES}
SELECT feedback_id, count(*) AS line_count, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no,
       concat_ws(',',
           CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
           CASE WHEN count(DISTINCT [order_status]) > 1 THEN 'order_status' END,
           CASE WHEN count(DISTINCT [rating]) > 1 THEN 'rating' END,
           CASE WHEN count(DISTINCT [review_text]) > 1 THEN 'review_text' END,
           CASE WHEN count(DISTINCT [sentiment]) > 1 THEN 'sentiment' END
       ) AS changed_columns
FROM lines
WHERE feedback_id IS NOT NULL
GROUP BY feedback_id
HAVING count(*) > 1
"""


def feed_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first line number, line count and row count of each distinct source record."""
    return checks.get_distinct_records(_read_feed(spark, data_dir))


FEED_DISTINCT_RECORDS_SQL = f"""
WITH {FEED_CTES}
SELECT first_line AS line_no, feedback_id, line_count, row_count
FROM (
    SELECT * EXCLUDE (line_no, file_id, received_at), min(line_no) AS first_line,
           count(DISTINCT line_no) AS line_count, count(*) AS row_count
    FROM rows
    GROUP BY ALL
)
"""


def feed_unknown_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order statuses and sentiment labels in the feed that are outside the allowed sets."""
    return checks.find_unknown_values(_read_feed(spark, data_dir))


FEED_UNKNOWN_VALUES_SQL = f"""
WITH {FEED_CTES},
found AS (
    SELECT 'order_status' AS column_name, order_status AS found_value, line_no, file_id FROM lines
    WHERE coalesce(order_status, '')
          NOT IN ('Shipped', 'Delivered', 'Cancelled', 'Pending', 'Returned')
    UNION ALL
    SELECT 'sentiment', sentiment, line_no, file_id FROM lines
    WHERE coalesce(sentiment, '') NOT IN ('positive', 'neutral', 'negative')
)
SELECT column_name, found_value, count(*) AS line_count, count(DISTINCT file_id) AS file_count,
       min(line_no) AS first_line_no
FROM found
GROUP BY ALL
"""


def ignored_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer attributes whose latest feed value differs from the stored value."""
    tables = TableFolder(spark, data_dir)
    return checks.ignored_customer_changes(tables[FEED], tables[RAW_CUSTOMER])


IGNORED_CUSTOMER_CHANGES_SQL = f"""
WITH {FEED_CTES},
pairs AS (
    SELECT customer_id, line_no, unnest([
        ('first_name', s.first_name, l.first_name), ('last_name', s.last_name, l.last_name),
        ('email', s.email, l.email), ('phone_number', s.phone_number, l.phone_number),
        ('gender', s.gender, l.gender), ('age', s.age::VARCHAR, l.age::VARCHAR),
        ('customer_location', s.customer_location, l.customer_location)
    ]) AS pair
    FROM raw_customer s JOIN lines l USING (customer_id)
    WHERE line_no IN (SELECT max(line_no) FROM lines GROUP BY customer_id)
)
SELECT customer_id, pair[1] AS column_name, nullif(pair[2], '') AS stored_value,
       pair[3] AS latest_value, line_no
FROM pairs
WHERE stored_value IS DISTINCT FROM latest_value
"""


def feed_fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed line with missing values replaced by defaults."""
    return repairs.fill_defaults(
        deduplicate_lines(_read_feed(spark, data_dir), *SOURCE_COLUMNS)
    )


FEED_FILL_DEFAULTS_SQL = f"""
WITH {FEED_CTES}
SELECT line_no, coalesce(feedback_id, 0) AS feedback_id, coalesce(customer_id, 0) AS customer_id,
       coalesce(category_id, 0) AS category_id, coalesce(order_id, 0) AS order_id,
       coalesce(product_id, 0) AS product_id, coalesce(review_id, 0) AS review_id,
       coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
       coalesce(email, '') AS email, coalesce(phone_number, '0') AS phone_number,
       coalesce(gender, '') AS gender, coalesce(age, 0) AS age,
       coalesce(customer_location, '') AS customer_location,
       coalesce(category_name, '') AS category_name,
       coalesce(category_number, 0) AS category_number,
       coalesce(feedback_date, '') AS feedback_date, coalesce(order_date, '') AS order_date,
       coalesce(order_status, '') AS order_status, total_amount,
       coalesce(product_name, '') AS product_name,
       coalesce(product_category, '') AS product_category, product_price,
       coalesce(review_text, '') AS review_text, coalesce(sentiment, '') AS sentiment,
       coalesce(rating, 0) AS rating
FROM lines
"""


def feed_clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed line with its rating and age clipped to their valid ranges."""
    return repairs.clip_outliers(
        deduplicate_lines(_read_feed(spark, data_dir), "feedback_id", "rating", "age")
    )


FEED_CLIP_OUTLIERS_SQL = """
SELECT DISTINCT line_no, feedback_id,
       CASE WHEN f.rating IS NOT NULL THEN least(greatest(f.rating, 1), 5) END AS rating,
       CASE WHEN f.age IS NOT NULL THEN least(greatest(f.age, 18), 80) END AS age,
       coalesce(f.rating NOT BETWEEN 1 AND 5, false) AS rating_clipped,
       coalesce(f.age NOT BETWEEN 18 AND 80, false) AS age_clipped
FROM feedback_feed f
"""


def feed_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed line's date strings and add the feedback date's calendar fields."""
    return repairs.with_date_parts(
        deduplicate_lines(_read_feed(spark, data_dir), *DATE_COLUMNS)
    )


FEED_DATE_PARTS_SQL = f"""
WITH {FEED_CTES}
SELECT line_no, feedback_day AS feedback_date, order_day AS order_date,
       year(feedback_day)::INT AS cal_year, month(feedback_day)::INT AS cal_month,
       day(feedback_day)::INT AS cal_day, week(feedback_day)::INT AS cal_week,
       quarter(feedback_day)::INT AS cal_quarter, order_day <= feedback_day AS order_first
FROM lines
"""


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column's missing count, maximum length and approximate distinct count."""
    return profile.approximate_profile(
        _read_feed(spark, data_dir).select(*SOURCE_COLUMNS)
    )
