"""Entry points that join, clean and validate the raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from feedbackmart.operators import cleaning
from feedbackmart.plans.warehouse_load import REJECTED_FEEDBACK, quarantine_rejects
from feedbackmart.queries.common import CLEAN_CTE, output_store
from feedbackmart.schema import RAW_CUSTOMER, WIDE_FEEDBACK
from feedbackmart.sources.store import TableFolder

log = logging.getLogger(__name__)

# `steps` lists the cleaning steps; `tested` lists the step numbers that each raw row fails.
_TESTED_CTES = """
steps(step_no, step_name) AS (
    VALUES (0, 'input'), (1, 'missing_date'), (2, 'order_after_feedback'),
           (3, 'missing_required'), (4, 'bad_status'), (5, 'bad_sentiment')
),
tested AS (
    SELECT feedback_id, list_filter([
        CASE WHEN feedback_date IS NULL OR order_date IS NULL THEN 1 END,
        CASE WHEN order_date > feedback_date THEN 2 END,
        CASE WHEN product_category || review_text || first_name || last_name || email IS NULL
             THEN 3 END,
        CASE WHEN order_status IN ('Shipped', 'Delivered', 'Cancelled', 'Pending', 'Returned')
             THEN NULL ELSE 4 END,
        CASE WHEN sentiment IN ('positive', 'neutral', 'negative') THEN NULL ELSE 5 END
    ], lambda step: step IS NOT NULL) AS failed
    FROM raw_feedback LEFT JOIN raw_customer USING (customer_id)
)"""


def feedback_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw feedback to its customer and category, logging the row count after each join."""
    raw = TableFolder(spark, data_dir)
    log.info("enriching feedback: %s", cleaning.join_counts(raw))
    return cleaning.enrich_feedback(raw)


FEEDBACK_ENRICH_SQL = """
SELECT f.*, c.* EXCLUDE (customer_id), k.* EXCLUDE (category_id),
       c.customer_id IS NOT NULL AS has_customer, k.category_id IS NOT NULL AS has_category
FROM raw_feedback f
LEFT JOIN raw_customer c ON c.customer_id = f.customer_id
LEFT JOIN raw_category k ON k.category_id = f.category_id
"""


def feedback_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and repaired wide feedback table."""
    return cleaning.clean_feedback(TableFolder(spark, data_dir))


FEEDBACK_CLEAN_SQL = f"""
WITH {CLEAN_CTE}
SELECT * REPLACE (CASE WHEN rating < 1 THEN 1 WHEN rating > 5 THEN 5 ELSE rating END AS rating)
FROM (
    SELECT {", ".join(WIDE_FEEDBACK.columns)} FROM clean LEFT JOIN raw_category USING (category_id)
)
"""


def cleaning_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine raw feedback that fails cleaning and list each row with its rejection reason."""
    store = output_store(spark, out_dir, "quarantine")
    quarantine = quarantine_rejects(TableFolder(spark, data_dir), store).after
    return quarantine[REJECTED_FEEDBACK].select("feedback_id", "reason", "failed_tests")


CLEANING_REJECTS_SQL = f"""
WITH {_TESTED_CTES}
SELECT feedback_id, step_name AS reason, len(failed)::INT AS failed_tests
FROM tested JOIN steps ON step_no = failed[1]
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped and remaining rows at each cleaning step."""
    return cleaning.funnel(TableFolder(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
WITH {_TESTED_CTES}
SELECT step_no, step_name,
       (SELECT count(*) FROM tested WHERE failed[1] = step_no) AS rows_dropped,
       (SELECT count(*) FROM tested WHERE coalesce(failed[1], 6) > step_no) AS rows_left
FROM steps
"""


def customer_contact_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer's validated email and phone number and clipped age."""
    return cleaning.repaired_contacts(TableFolder(spark, data_dir)[RAW_CUSTOMER])


CUSTOMER_CONTACT_CLEAN_SQL = """
SELECT customer_id,
       CASE WHEN NOT email_removed THEN email END AS email,
       CASE WHEN NOT phone_removed THEN phone_number END AS phone_number,
       CASE WHEN age_clipped THEN least(greatest(age, 18), 80) ELSE age END AS age,
       email_removed, phone_removed, age_clipped
FROM (
    SELECT *, coalesce(email NOT LIKE '%@%', false) AS email_removed,
           coalesce(phone_number NOT SIMILAR TO '[0-9]{10,}', false) AS phone_removed,
           coalesce(age NOT BETWEEN 18 AND 80, false) AS age_clipped
    FROM raw_customer
)
"""
