"""Entry points that load the feed into the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, collect_list, lit

from feedbackmart.functions.dates import parsed_dates
from feedbackmart.functions.values import is_true
from feedbackmart.plans.raw_load import (
    QUARANTINE,
    RECOVERED_LINES,
    file_outcomes,
    load_lines,
    load_whole_files,
    merge_table,
    replay_quarantine,
    with_lineage,
)
from feedbackmart.quality.feed import load_report
from feedbackmart.queries.common import (
    CLEAN_CONDITION,
    FEED_CTES,
    CANDIDATE_CTES,
    seeded_store,
)
from feedbackmart.schema import (
    FEED,
    RAW_CATEGORY,
    RAW_CUSTOMER,
    RAW_FEEDBACK,
    RAW_TABLES,
    Table,
)
from feedbackmart.sources.store import TableFolder, TableSource

# Fallback date formats known to be used by upstream sources.
FURTHER_DATE_FORMATS = ("yyyy-M-d", "yyyyMMdd", "yyyy-MM-dd HH:mm:ss")


def get_inserted_row_lineage(raw: TableSource) -> DataFrame:
    """Return ``table_name``, ``record_id`` and source ``line_no`` for each inserted raw row."""
    lineage_dfs = [
        raw[with_lineage(table)].select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("record_id"),
            "line_no",
        )
        for table in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, lineage_dfs).filter(col("line_no").isNotNull())


WINNING_LINES_SQL = f"""
WITH {CANDIDATE_CTES}
SELECT table_name, record_id, min(line_no) AS line_no
FROM offers
WHERE NOT is_invalid AND record_id IS NOT NULL AND NOT is_stored
GROUP BY ALL
"""


def _run_merge(data: TableFolder, out_dir: str | None, table: Table) -> DataFrame:
    raw_store = seeded_store(data, out_dir, "raw", table)
    return merge_table(data[FEED], raw_store, table).with_new_flag(table)


def _merge_sql(table: Table) -> str:
    return f"""
WITH {FEED_CTES},
storable AS (
    SELECT * REPLACE (
        feedback_day AS feedback_date, order_day AS order_date,
        try_cast(total_amount AS DECIMAL(10, 2)) AS total_amount,
        try_cast(product_price AS DECIMAL(10, 2)) AS product_price
    )
    FROM checked
    WHERE NOT is_invalid AND {table.key} IS NOT NULL
)
SELECT *, false AS is_new FROM {table.name}
UNION ALL
SELECT {", ".join(table.columns)}, true
FROM storable ANTI JOIN {table.name} USING ({table.key})
QUALIFY row_number() OVER (PARTITION BY {table.key} ORDER BY line_no) = 1
"""


def raw_customer_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new customers from the feed and return the merged raw customer table."""
    return _run_merge(TableFolder(spark, data_dir), out_dir, RAW_CUSTOMER)


RAW_CUSTOMER_MERGE_SQL = _merge_sql(RAW_CUSTOMER)


def raw_feedback_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new feedback records from the feed and return the merged raw feedback table."""
    return _run_merge(TableFolder(spark, data_dir), out_dir, RAW_FEEDBACK)


RAW_FEEDBACK_MERGE_SQL = _merge_sql(RAW_FEEDBACK)


def raw_category_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new categories from the feed and return the merged raw category table."""
    return _run_merge(TableFolder(spark, data_dir), out_dir, RAW_CATEGORY)


RAW_CATEGORY_MERGE_SQL = _merge_sql(RAW_CATEGORY)

# CTEs for the raw tables after loading the feed; `clean` filters feedback by CLEAN_CONDITION.
LOADED_RAW_CTES = f"""
loaded_raw_customer AS ({RAW_CUSTOMER_MERGE_SQL}),
loaded_raw_feedback AS ({RAW_FEEDBACK_MERGE_SQL}),
loaded_raw_category AS ({RAW_CATEGORY_MERGE_SQL}),
clean AS (
    SELECT * FROM loaded_raw_feedback JOIN loaded_raw_customer USING (customer_id)
    WHERE {CLEAN_CONDITION}
)"""


def raw_load_strict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the feed, rejecting any file with an invalid line, and return per-file results."""
    data = TableFolder(spark, data_dir)
    raw_store = seeded_store(data, out_dir, "raw", *RAW_TABLES)
    return file_outcomes(data[FEED], load_whole_files(data[FEED], raw_store))


RAW_LOAD_STRICT_SQL = f"""
WITH {CANDIDATE_CTES},
files AS (
    SELECT file_id, count(*) AS line_count, count(*) FILTER (is_invalid) AS invalid_lines,
           NOT bool_or(is_invalid) AS is_loaded
    FROM checked
    GROUP BY ALL
),
winners AS (
    SELECT table_name, file_id
    FROM offers JOIN files USING (file_id)
    WHERE is_loaded AND record_id IS NOT NULL AND NOT is_stored
    QUALIFY row_number() OVER (PARTITION BY table_name, record_id ORDER BY line_no) = 1
)
SELECT files.*,
       count(*) FILTER (table_name = 'raw_customer') AS customers_added,
       count(*) FILTER (table_name = 'raw_feedback') AS feedback_added,
       count(*) FILTER (table_name = 'raw_category') AS categories_added
FROM files LEFT JOIN winners USING (file_id)
GROUP BY ALL
"""


def quarantine_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the feed, then replay quarantined lines with fallback date formats.

    Returns each quarantined line's recovery status, parsed dates and per-table insert flags.
    """
    data = TableFolder(spark, data_dir)
    raw_store = seeded_store(data, out_dir, "raw", *RAW_TABLES)
    load_lines(data[FEED], raw_store)
    raw = replay_quarantine(raw_store, FURTHER_DATE_FORMATS).after
    dates = (date.alias(name) for name, date in parsed_dates().items())
    recovered = raw[RECOVERED_LINES].select(
        "line_no", lit(True).alias("is_recovered"), *dates
    )
    quarantined = raw[QUARANTINE].select("line_no", lit(False).alias("is_recovered"))
    lineage = get_inserted_row_lineage(raw.without_adopted())
    tables_by_line = lineage.groupBy("line_no").agg(
        collect_list("table_name").alias("tables")
    )
    insert_flags = {
        table.name.replace("raw_", "adds_"): is_true(
            array_contains("tables", table.name)
        )
        for table in RAW_TABLES
    }
    lines = recovered.unionByName(quarantined, allowMissingColumns=True)
    return (
        lines.join(tables_by_line, "line_no", "left")
        .withColumns(insert_flags)
        .drop("tables")
    )


def _fallback_date_sql(column: str) -> str:
    text = f"trim({column}, ' ')"
    return f"""CASE
        WHEN {text} LIKE '0000%' THEN NULL
        WHEN {text} SIMILAR TO '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}' THEN try_cast({text} AS DATE)
        WHEN {text} SIMILAR TO '[0-9]{{8}}'
            THEN try_cast({text}[1:4] || '-' || {text}[5:6] || '-' || {text}[7:8] AS DATE)
        WHEN {text} SIMILAR TO '[0-9]{{4}}(-[0-9]{{2}}){{2}} ([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}'
            THEN try_cast({text}[1:10] AS DATE)
    END"""


QUARANTINE_REPLAY_SQL = f"""
WITH {CANDIDATE_CTES},
judged AS (
    SELECT line_no, {_fallback_date_sql("feedback_date")} AS feedback_now,
           {_fallback_date_sql("order_date")} AS order_now,
           (feedback_date IS NULL OR feedback_now IS NOT NULL)
               AND (order_date IS NULL OR order_now IS NOT NULL)
               AND line_no NOT IN (SELECT line_no FROM violations WHERE rule_name <> 'date')
               AS is_recovered
    FROM checked WHERE is_invalid
),
winners AS (
    SELECT table_name, line_no FROM offers LEFT JOIN judged USING (line_no)
    WHERE (is_recovered OR NOT is_invalid) AND record_id IS NOT NULL AND NOT is_stored
    QUALIFY row_number() OVER (PARTITION BY table_name, record_id ORDER BY is_invalid, line_no) = 1
)
SELECT line_no, is_recovered, CASE WHEN is_recovered THEN feedback_now END AS feedback_date,
       CASE WHEN is_recovered THEN order_now END AS order_date,
       count(*) FILTER (table_name = 'raw_customer') > 0 AS adds_customer,
       count(*) FILTER (table_name = 'raw_feedback') > 0 AS adds_feedback,
       count(*) FILTER (table_name = 'raw_category') > 0 AS adds_category
FROM judged LEFT JOIN winners USING (line_no)
GROUP BY ALL
"""


def raw_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dry-run load report with line counts by outcome for each file and raw table."""
    data = TableFolder(spark, data_dir)
    return load_report(data[FEED], data)


RAW_LOAD_REPORT_SQL = f"""
WITH {CANDIDATE_CTES},
outcomes AS (
    SELECT file_id, table_name,
           CASE WHEN is_invalid THEN 'invalid'
                WHEN record_id IS NULL THEN 'null key'
                WHEN is_stored THEN 'stored'
                WHEN line_no > min(line_no) OVER (PARTITION BY table_name, record_id, is_invalid)
                    THEN 'duplicate'
                ELSE 'inserted' END AS outcome
    FROM offers
)
SELECT file_id, table_name, count(*) AS line_count,
       count(*) FILTER (outcome = 'invalid') AS invalid_lines,
       count(*) FILTER (outcome = 'null key') AS null_key_lines,
       count(*) FILTER (outcome = 'stored') AS stored_key_lines,
       count(*) FILTER (outcome = 'duplicate') AS duplicate_lines,
       count(*) FILTER (outcome = 'inserted') AS inserted_lines
FROM outcomes
GROUP BY ALL
"""
