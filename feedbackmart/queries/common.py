"""Output store helpers and SQL fragments shared by the entry points."""

from __future__ import annotations

from pyspark.sql import SparkSession

from feedbackmart.schema import Table
from feedbackmart.sources.formats import PARQUET, FileFormat
from feedbackmart.sources.scratch import new_work_folder
from feedbackmart.sources.store import Store, TableFolder


def output_store(
    spark: SparkSession,
    out_dir: str | None,
    name: str,
    file_format: FileFormat = PARQUET,
) -> Store:
    """Return the store ``name`` in ``out_dir``, or a new one in the shared work directory."""
    root = f"{out_dir}/{name}" if out_dir else new_work_folder(spark, name)
    return Store(spark, root, file_format)


def seeded_store(
    source: TableFolder, out_dir: str | None, name: str, *tables: Table
) -> Store:
    """Return an output store, seeding any missing ``tables`` from ``source``."""
    return output_store(source.spark, out_dir, name).adopt(source, tables)


# `rows` converts empty strings in the feed to null, `lines` deduplicates to one row per line,
# `violations` lists the rule violations, and `checked` flags invalid lines.
FEED_CTES = """
rows AS (
    SELECT line_no, file_id, received_at, feedback_id, customer_id, category_id, order_id,
           product_id, review_id,
           nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
           nullif(email, '') AS email, nullif(phone_number, '') AS phone_number,
           nullif(gender, '') AS gender, age, nullif(customer_location, '') AS customer_location,
           nullif(category_name, '') AS category_name, category_number,
           nullif(feedback_date, '') AS feedback_date, nullif(order_date, '') AS order_date,
           nullif(order_status, '') AS order_status, total_amount,
           nullif(product_name, '') AS product_name,
           nullif(product_category, '') AS product_category, product_price,
           nullif(review_text, '') AS review_text, nullif(sentiment, '') AS sentiment, rating
    FROM feedback_feed
),
lines AS (
    SELECT DISTINCT *,
           CASE WHEN feedback_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                 AND feedback_date >= '0001' THEN try_cast(feedback_date AS DATE)
           END AS feedback_day,
           CASE WHEN order_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                 AND order_date >= '0001' THEN try_cast(order_date AS DATE)
           END AS order_day
    FROM rows
),
violations AS (
    SELECT line_no, rule[1] AS column_name, file_id, rule[2] AS rule_name
    FROM (
        SELECT line_no, file_id, unnest([
            ('rating', 'range', rating < 1 OR rating > 5),
            ('total_amount', 'range', abs(total_amount) >= 100000000),
            ('product_price', 'range', abs(product_price) >= 100000000),
            ('feedback_date', 'date', feedback_date IS NOT NULL AND feedback_day IS NULL),
            ('order_date', 'date', order_date IS NOT NULL AND order_day IS NULL),
            ('gender', 'length', length(gender) > 10),
            ('order_status', 'length', length(order_status) > 20),
            ('sentiment', 'length', length(sentiment) > 20),
            ('first_name', 'length', length(first_name) > 50),
            ('last_name', 'length', length(last_name) > 50),
            ('phone_number', 'length', length(phone_number) > 50),
            ('category_name', 'length', length(category_name) > 50),
            ('product_category', 'length', length(product_category) > 50),
            ('email', 'length', length(email) > 100),
            ('customer_location', 'length', length(customer_location) > 100),
            ('product_name', 'length', length(product_name) > 100)
        ]) AS rule
        FROM lines
    )
    WHERE rule[3]
),
checked AS (
    SELECT *, line_no IN (SELECT line_no FROM violations) AS is_invalid FROM lines
)"""

# `offers` has one row per line and raw table, with that table's key and whether it already exists.
CANDIDATE_CTES = f"""{FEED_CTES},
offers AS (
    SELECT 'raw_customer' AS table_name, customer_id AS record_id, line_no, file_id, is_invalid,
           customer_id IN (SELECT customer_id FROM raw_customer) AS is_stored
    FROM checked
    UNION ALL
    SELECT 'raw_feedback', feedback_id, line_no, file_id, is_invalid,
           feedback_id IN (SELECT feedback_id FROM raw_feedback)
    FROM checked
    UNION ALL
    SELECT 'raw_category', category_id, line_no, file_id, is_invalid,
           category_id IN (SELECT category_id FROM raw_category)
    FROM checked
)"""

# Predicate that a feedback row, joined to its customer, must satisfy to pass cleaning.
CLEAN_CONDITION = """order_date <= feedback_date
      AND product_category IS NOT NULL AND review_text IS NOT NULL
      AND first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
      AND order_status IN ('Shipped', 'Delivered', 'Cancelled', 'Pending', 'Returned')
      AND sentiment IN ('positive', 'neutral', 'negative')"""

# `clean` joins valid raw feedback to its customer, applies repairs and adds calendar fields.
CLEAN_CTE = f"""
clean AS (
    SELECT * REPLACE (
               CASE WHEN age < 18 THEN 18 WHEN age > 80 THEN 80 ELSE age END AS age,
               CASE WHEN email LIKE '%@%' THEN email END AS email,
               CASE WHEN phone_number SIMILAR TO '[0-9]{{10,}}'
                    THEN phone_number END AS phone_number
           ),
           year(feedback_date)::INT AS cal_year, month(feedback_date)::INT AS cal_month,
           day(feedback_date)::INT AS cal_day, week(feedback_date)::INT AS cal_week,
           quarter(feedback_date)::INT AS cal_quarter
    FROM raw_feedback JOIN raw_customer USING (customer_id)
    WHERE {CLEAN_CONDITION}
)"""
