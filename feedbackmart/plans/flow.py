"""End-to-end pipeline: input files to raw tables, warehouse, sentiment model and exports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from feedbackmart.plans.exports import export_warehouse
from feedbackmart.plans.raw_load import load_files
from feedbackmart.plans.sentiment import (
    SentimentRun,
    publish_derived_lexicon,
    train_and_score,
)
from feedbackmart.plans.warehouse_load import load_changes
from feedbackmart.schema import RAW_TABLES, REVIEW_DIM, STAR_TABLES
from feedbackmart.sentiment.lexicon import Lexicon
from feedbackmart.sentiment.training import TrainingConfig
from feedbackmart.sources.deliveries import Conventions
from feedbackmart.sources.formats import CSV
from feedbackmart.sources.store import Commit, Store

log = logging.getLogger(__name__)

STAGES = ("raw", "warehouse", "sentiment", "export")


class Site:
    """The stores under one output folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.raw = Store(spark, f"{root}/raw")
        self.warehouse = Store(spark, f"{root}/warehouse")
        self.models = Store(spark, f"{root}/models")
        self.exports = Store(spark, f"{root}/exports", CSV)
        self.reports = Store(spark, f"{root}/reports", CSV)


@dataclass
class FlowRun:
    """The result of each pipeline stage that ran."""

    site: Site
    raw: Commit | None = None
    warehouse: Commit | None = None
    sentiment: SentimentRun | None = None

    def table_growth(self) -> DataFrame:
        """Return ``rows_before`` and ``rows_added`` for each table in the load stages that ran."""
        table_counts = [
            commit.before[table].agg(
                lit(table.name).alias("table_name"),
                count("*").alias("rows_before"),
                lit(commit.rows_added(table)).cast("long").alias("rows_added"),
            )
            for commit, tables in (
                (self.raw, RAW_TABLES),
                (self.warehouse, STAR_TABLES),
            )
            for table in tables
            if commit
        ]
        return reduce(DataFrame.unionByName, table_counts)


def _log_step(step: str) -> None:
    log.info("finished %s", step)


def run_flow(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    lexicon: Lexicon | None = None,
    *,
    stages: Collection[str] = STAGES,
    plain: bool = False,
    strict: bool = False,
    conventions: Conventions = Conventions(),
    training_config: TrainingConfig = TrainingConfig(),
    on_step: Callable[[str], None] = _log_step,
) -> FlowRun:
    """Run the selected stages in order on the CSV files in ``input_dir``.

    Stages exchange data only through committed tables, and the loads are idempotent.
    A failure stops downstream stages and leaves no partial state, so rerun to recover.
    ``on_step`` is called after each stage and after each warehouse table is written.
    ``plain``, ``strict`` and ``conventions`` are passed to ``raw_load.load_files``.
    If no ``lexicon`` is given, one is derived from the reviews.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")

    stores = Site(spark, output_dir)
    run = FlowRun(stores)
    if "raw" in stages:
        options = {"plain": plain, "strict": strict, "conventions": conventions}
        run.raw = load_files(input_dir, stores.raw, **options)
        on_step("raw")
    if "warehouse" in stages:
        run.warehouse = load_changes(
            stores.raw.snapshot(), stores.warehouse, on_written=on_step
        )
        on_step("warehouse")
    star = stores.warehouse.snapshot()
    if "sentiment" in stages:
        reviews = star[REVIEW_DIM]
        lexicon = lexicon or publish_derived_lexicon(reviews, stores.models)
        run.sentiment = train_and_score(
            reviews, lexicon, stores.models, stores.exports, training_config
        )
        on_step("sentiment")
    if "export" in stages:
        export_warehouse(star, stores.exports)
        on_step("export")
    return run
