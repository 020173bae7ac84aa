"""Export warehouse tables and reports for consumers outside Spark.

Each export goes to a dedicated store, so a rerun replaces the previous output atomically and a
failed run leaves it intact.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from feedbackmart.operators.star import flatten
from feedbackmart.reports.standard import standard_reports
from feedbackmart.schema import FEEDBACK_FACT, STAR_TABLES, WIDE_FEEDBACK, Table
from feedbackmart.session import run_concurrently
from feedbackmart.sources.store import Store, TableSource


def publish(
    outputs: Mapping[str, DataFrame], target: Store, job_name: str
) -> dict[str, DataFrame]:
    """Write each output to its own folder, commit them atomically and return the published tables."""
    tables = {name: Table(name, df.schema) for name, df in outputs.items()}
    txn = target.begin(job_name)
    run_concurrently(
        target.spark,
        [partial(txn.replace, tables[name], outputs[name]) for name in outputs],
    )
    published = txn.commit().after
    return {name: published[table] for name, table in tables.items()}


def export_warehouse(star: TableSource, target: Store) -> dict[str, DataFrame]:
    """Export the six dimensions and the fact table in full."""
    return publish(
        {table.name: star[table] for table in STAR_TABLES}, target, "warehouse_export"
    )


def export_flat(star: TableSource, target: Store) -> DataFrame:
    """Export the facts joined to all six dimensions as one denormalized table."""
    wide_df = flatten(star[FEEDBACK_FACT], star, WIDE_FEEDBACK.columns)
    return publish({WIDE_FEEDBACK.name: wide_df}, target, "flat_export")[
        WIDE_FEEDBACK.name
    ]


def export_reports(
    star: TableSource, target: Store, as_of: datetime
) -> dict[str, DataFrame]:
    """Export the seven standard reports from a single warehouse snapshot."""
    return publish(standard_reports(star, as_of), target, "reports")
