"""Entry points that load, validate, deduplicate and export the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedbackmart.operators.keyed import first_per_key
from feedbackmart.operators.star import flatten
from feedbackmart.plans.exports import export_flat, export_warehouse
from feedbackmart.plans.maintenance import REPOINTED_FACTS, deduplicate_dates
from feedbackmart.plans.warehouse_load import load_warehouse
from feedbackmart.quality import integrity, profile
from feedbackmart.queries.common import CLEAN_CTE, output_store, seeded_store
from feedbackmart.schema import (
    CATEGORY_DIM,
    CUSTOMER_DIM,
    DATE_DIM,
    FEEDBACK_FACT,
    FOREIGN_KEYS,
    ID_COLUMNS,
    ORDER_DIM,
    PRODUCT_DIM,
    REVIEW_DIM,
    STAR_TABLES,
    WIDE_FEEDBACK,
    Table,
)
from feedbackmart.sources.formats import CSV
from feedbackmart.sources.store import TableFolder


def _run_table_load(
    input_store: TableFolder, out_dir: str | None, table: Table
) -> DataFrame:
    warehouse = seeded_store(input_store, out_dir, "warehouse", table)
    return load_warehouse(input_store, warehouse, [table]).with_new_flag(table)


def _table_load_sql(table: Table, source: str = "clean") -> str:
    return f"""
SELECT *, false AS is_new FROM {table.name}
UNION ALL
SELECT {", ".join(table.columns)}, true
FROM {source} ANTI JOIN {table.name} USING ({table.key})
WHERE {table.key} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {table.key} ORDER BY feedback_id) = 1
"""


_LOADED_CATEGORIES = _table_load_sql(
    CATEGORY_DIM, "clean LEFT JOIN raw_category USING (category_id)"
)

_LOADED_DATES = """
SELECT feedback_date, * EXCLUDE (feedback_date), false AS is_new
FROM date_dim
WHERE feedback_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feedback_date ORDER BY date_id) = 1
UNION ALL
SELECT DISTINCT feedback_date,
       (SELECT coalesce(max(date_id), 0) + 1 FROM date_dim)
           + (feedback_date - min(feedback_date) OVER ()),
       cal_year, cal_month, cal_day, cal_week, cal_quarter, true
FROM clean ANTI JOIN date_dim USING (feedback_date)
"""


def customer_dim_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new customers from cleaned feedback and return the customer dimension."""
    return _run_table_load(TableFolder(spark, data_dir), out_dir, CUSTOMER_DIM)


CUSTOMER_DIM_LOAD_SQL = f"WITH {CLEAN_CTE} {_table_load_sql(CUSTOMER_DIM)}"


def category_dim_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new categories from cleaned feedback and return the category dimension."""
    return _run_table_load(TableFolder(spark, data_dir), out_dir, CATEGORY_DIM)


CATEGORY_DIM_LOAD_SQL = f"WITH {CLEAN_CTE} {_LOADED_CATEGORIES}"


def product_dim_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new products from cleaned feedback and return the product dimension."""
    return _run_table_load(TableFolder(spark, data_dir), out_dir, PRODUCT_DIM)


PRODUCT_DIM_LOAD_SQL = f"WITH {CLEAN_CTE} {_table_load_sql(PRODUCT_DIM)}"


def order_dim_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new orders from cleaned feedback and return the order dimension."""
    return _run_table_load(TableFolder(spark, data_dir), out_dir, ORDER_DIM)


ORDER_DIM_LOAD_SQL = f"WITH {CLEAN_CTE} {_table_load_sql(ORDER_DIM)}"


def review_dim_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new reviews from cleaned feedback and return the review dimension."""
    return _run_table_load(TableFolder(spark, data_dir), out_dir, REVIEW_DIM)


REVIEW_DIM_LOAD_SQL = f"WITH {CLEAN_CTE} {_table_load_sql(REVIEW_DIM)}"


def date_dim_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new dates from cleaned feedback and return each date with its lowest surrogate key."""
    dates = _run_table_load(TableFolder(spark, data_dir), out_dir, DATE_DIM)
    return first_per_key(dates, "feedback_date", "date_id")


DATE_DIM_LOAD_SQL = f"WITH {CLEAN_CTE} {_LOADED_DATES}"


def feedback_fact_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load cleaned feedback into the fact table and return the inserted rows with their dates."""
    input_store = TableFolder(spark, data_dir)
    warehouse = seeded_store(input_store, out_dir, "warehouse", DATE_DIM, FEEDBACK_FACT)
    load_result = load_warehouse(input_store, warehouse, [FEEDBACK_FACT])
    columns = [*ID_COLUMNS, "rating", "date_id", "feedback_date"]
    return flatten(load_result.added[FEEDBACK_FACT], load_result.after, columns)


FEEDBACK_FACT_LOAD_SQL = f"""
WITH {CLEAN_CTE}
SELECT feedback_id, customer_id, category_id, order_id, product_id, review_id, rating, date_id,
       feedback_date
FROM clean ANTI JOIN feedback_fact USING (feedback_id) JOIN ({_LOADED_DATES}) USING (feedback_date)
"""


def warehouse_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the full star schema and return all facts with attributes from each dimension."""
    input_store = TableFolder(spark, data_dir)
    load_result = load_warehouse(
        input_store, seeded_store(input_store, out_dir, "warehouse", *STAR_TABLES)
    )
    columns = [
        "feedback_id",
        "rating",
        "is_new",
        "feedback_date",
        "age",
        "email",
        "phone_number",
        "category_name",
        "order_status",
        "product_price",
        "sentiment",
    ]
    return flatten(load_result.with_new_flag(FEEDBACK_FACT), load_result.after, columns)


WAREHOUSE_LOAD_SQL = f"""
WITH {CLEAN_CTE},
facts AS (
    SELECT {", ".join(ID_COLUMNS)}, rating, feedback_date, false AS is_new
    FROM feedback_fact LEFT JOIN date_dim USING (date_id)
    UNION ALL
    SELECT {", ".join(ID_COLUMNS)}, rating, feedback_date, true
    FROM clean ANTI JOIN feedback_fact USING (feedback_id)
)
SELECT feedback_id, rating, facts.is_new, feedback_date, age, email, phone_number, category_name,
       order_status, product_price, sentiment
FROM facts
LEFT JOIN ({_table_load_sql(CUSTOMER_DIM)}) USING (customer_id)
LEFT JOIN ({_LOADED_CATEGORIES}) USING (category_id)
LEFT JOIN ({_table_load_sql(ORDER_DIM)}) USING (order_id)
LEFT JOIN ({_table_load_sql(PRODUCT_DIM)}) USING (product_id)
LEFT JOIN ({_table_load_sql(REVIEW_DIM)}) USING (review_id)
"""


def date_dim_compact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the date dimension and return each fact's old and new date key."""
    input_store = TableFolder(spark, data_dir)
    star = deduplicate_dates(
        seeded_store(input_store, out_dir, "warehouse", DATE_DIM, FEEDBACK_FACT)
    ).after
    columns = ["feedback_id", "old_date_id", "date_id", "feedback_date"]
    return flatten(star[REPOINTED_FACTS], star, columns)


DATE_DIM_COMPACT_SQL = """
SELECT feedback_id, f.date_id AS old_date_id, coalesce(lowest_id, f.date_id) AS date_id,
       feedback_date
FROM feedback_fact f
LEFT JOIN (
    SELECT date_id, feedback_date, min(date_id) OVER (PARTITION BY feedback_date) AS lowest_id
    FROM date_dim
    WHERE feedback_date IS NOT NULL
) d ON d.date_id = f.date_id
"""


def star_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referential integrity violations for each of the eight foreign keys."""
    return integrity.count_orphans(TableFolder(spark, data_dir))


STAR_ORPHAN_CHECK_SQL = " UNION ALL ".join(f"""
SELECT '{child.name}' AS child_table, '{parent.key}' AS child_column, count(*) AS row_count,
       count(*) - count(id) AS null_rows, count(id) FILTER (is_missing) AS orphan_rows,
       count(DISTINCT id) FILTER (is_missing) AS orphan_keys
FROM (
    SELECT {parent.key} AS id, id NOT IN (SELECT {parent.key} FROM {parent.name}) AS is_missing
    FROM {child.name}
)""" for child, parent in FOREIGN_KEYS)


def raw_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw feedback with the fact table and return each feedback ID's match state."""
    input_store = TableFolder(spark, data_dir)
    return integrity.reconcile(raw=input_store, star=input_store)


RAW_WAREHOUSE_RECONCILE_SQL = f"""
WITH {CLEAN_CTE},
equal AS (
    SELECT {", ".join(ID_COLUMNS)}, rating FROM raw_feedback
    INTERSECT
    SELECT {", ".join(ID_COLUMNS)}, rating FROM feedback_fact
)
SELECT feedback_id,
       CASE WHEN feedback_id IN (SELECT feedback_id FROM equal) THEN 'same'
            WHEN feedback_id NOT IN (SELECT feedback_id FROM raw_feedback) THEN 'warehouse_only'
            WHEN feedback_id IN (SELECT feedback_id FROM feedback_fact) THEN 'differs'
            WHEN feedback_id IN (SELECT feedback_id FROM clean) THEN 'waiting'
            ELSE 'rejected' END AS match_state
FROM (SELECT feedback_id FROM raw_feedback UNION SELECT feedback_id FROM feedback_fact)
"""


def star_flat_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the star schema as a single denormalised table and return it."""
    return export_flat(
        TableFolder(spark, data_dir), output_store(spark, out_dir, "flat")
    )


STAR_FLAT_EXPORT_SQL = f"""
SELECT {", ".join(WIDE_FEEDBACK.columns)}
FROM feedback_fact
LEFT JOIN customer_dim USING (customer_id) LEFT JOIN category_dim USING (category_id)
LEFT JOIN date_dim USING (date_id) LEFT JOIN order_dim USING (order_id)
LEFT JOIN (SELECT * EXCLUDE (category_id) FROM product_dim) USING (product_id)
LEFT JOIN review_dim USING (review_id)
"""


def warehouse_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the seven tables as CSV and profile the exported columns to verify the round trip."""
    export_store = output_store(spark, out_dir, "exports", CSV)
    return profile.exact_profile(
        export_warehouse(TableFolder(spark, data_dir), export_store)
    )


WAREHOUSE_EXPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
       count(*) - count(text) AS null_count, count(DISTINCT text) AS distinct_count,
       CASE WHEN '{field.dataType.typeName()}' = 'string'
            THEN coalesce(sum(length(text)), 0)::BIGINT END AS char_count
FROM (SELECT nullif({field.name}::VARCHAR, '') AS text FROM {table.name})"""
    for table in STAR_TABLES
    for field in table.schema
)
