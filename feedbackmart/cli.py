"""The command line. Master, memory and ``spark.checkpoint.dir`` come from ``spark-submit``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from feedbackmart.plans.exports import export_flat, export_reports
from feedbackmart.plans.flow import STAGES, Site, run_flow
from feedbackmart.plans.maintenance import deduplicate_dates, merge_folders
from feedbackmart.plans.raw_load import replay_quarantine
from feedbackmart.quality.integrity import count_orphans
from feedbackmart.queries.catalog import QUERIES, writes_tables
from feedbackmart.schema import LEXICON, RAW_TABLES, STAR_TABLES
from feedbackmart.sentiment.lexicon import Lexicon
from feedbackmart.session import build_session
from feedbackmart.sources.deliveries import Conventions
from feedbackmart.sources.formats import PARQUET
from feedbackmart.sources.store import TableFolder
from feedbackmart.streaming.loads import start_raw_and_warehouse_load
from feedbackmart.streaming.runner import Run, read_delivery_stream

Command = Callable[[SparkSession, Namespace], int | None]


def run(spark: SparkSession, args: Namespace) -> None:
    """Load delivered CSV files, build the warehouse, train the model and export."""
    lexicon = None
    if args.lexicon:
        lexicon = Lexicon(PARQUET.reader(spark, LEXICON.schema).load(args.lexicon))
    options = {"stages": args.stages, "plain": args.plain, "strict": args.strict}
    run_flow(
        spark,
        args.input,
        args.site,
        lexicon,
        conventions=_conventions_from_args(args),
        **options,
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Load the quarantined lines that pass once further date formats are accepted."""
    replay_quarantine(Site(spark, args.site).raw, args.date_formats)


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Start a site from existing raw and warehouse Parquet tables, without copying them."""
    site = Site(spark, args.site)
    tables = TableFolder(spark, args.tables)
    site.raw.adopt(tables, RAW_TABLES)
    site.warehouse.adopt(tables, STAR_TABLES)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Load numbered CSV files into the raw tables and the warehouse as they arrive."""
    site = Site(spark, args.site)
    feed = read_delivery_stream(spark, args.input, _conventions_from_args(args))
    progress = Run.beside(site.raw, args.every)
    start_raw_and_warehouse_load(
        feed, site.raw, site.warehouse, progress
    ).awaitTermination()


def report(spark: SparkSession, args: Namespace) -> None:
    """Write the seven standard reports as CSV."""
    site = Site(spark, args.site)
    export_reports(
        site.warehouse.snapshot(), site.reports, args.as_of or datetime.now()
    )


def flatten(spark: SparkSession, args: Namespace) -> None:
    """Export the facts with all their dimensions as one wide CSV table."""
    site = Site(spark, args.site)
    export_flat(site.warehouse.snapshot(), site.exports)


def check(spark: SparkSession, args: Namespace) -> int:
    """Check the eight foreign keys; exit with status 1 if a row breaks one."""
    site = Site(spark, args.site)
    raw = site.raw.snapshot()
    star = site.warehouse.snapshot()
    tables = {**{t: raw[t] for t in RAW_TABLES}, **{t: star[t] for t in STAR_TABLES}}
    findings = count_orphans(tables).toPandas()
    print(findings.to_string(index=False))
    return int(findings.orphan_rows.any())


def tidy(spark: SparkSession, args: Namespace) -> None:
    """Merge the many small folders that loads have added to each table."""
    site = Site(spark, args.site)
    if args.dates:
        deduplicate_dates(site.warehouse)
    merge_folders(site.raw)
    merge_folders(site.warehouse)


def status(spark: SparkSession, args: Namespace) -> None:
    """List the current folders of every table, or the folders that are no longer in use."""
    for name, store in vars(Site(spark, args.site)).items():
        if args.unused:
            for path in store.unused_folders():
                print(path)
        else:
            state = store.snapshot()
            for table in sorted(state.folders):
                print(name, table, *state.paths(table), sep="\t")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one ready-made query on a folder of Parquet tables."""
    options = {"out_dir": args.out_dir} if writes_tables(args.name) else {}
    result = QUERIES[args.name](spark, args.tables, **options)
    if args.result:
        PARQUET.write(result, args.result)
    else:
        result.show()


def _conventions_from_args(args: Namespace) -> Conventions:
    return Conventions(args.null_values, args.date_formats, not args.no_line_breaks)


def _add_convention_args(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--null-values", nargs="+", default=(), help="mark a missing number, as NA"
    )
    sub.add_argument(
        "--date-formats", nargs="+", default=(), help="also accepted, as dd.MM.yyyy"
    )
    sub.add_argument(
        "--no-line-breaks",
        action="store_true",
        help="no text has one, so files can be split",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "feedbackmart", description="Customer-feedback analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, on_site: bool = True) -> ArgumentParser:
        about = command.__doc__
        sub = commands.add_parser(command.__name__, help=about, description=about)
        sub.set_defaults(command=command)
        if on_site:
            sub.add_argument(
                "--site", required=True, help="the folder that holds the stores"
            )
        return sub

    sub = add(run)
    sub.add_argument("--input", required=True, help="a CSV file, or a folder of them")
    sub.add_argument(
        "--plain", action="store_true", help="the files have no line numbers"
    )
    sub.add_argument(
        "--strict", action="store_true", help="one invalid line refuses its file"
    )
    sub.add_argument(
        "--lexicon", help="a Parquet table of word, is_stop, lemma (default: derived)"
    )
    sub.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    _add_convention_args(sub)

    add(replay).add_argument("--date-formats", nargs="+", required=True)

    add(adopt).add_argument(
        "--tables", required=True, help="a folder of <table>.parquet"
    )

    sub = add(watch)
    sub.add_argument("--input", required=True, help="the folder in which files arrive")
    sub.add_argument(
        "--every", help='such as "1 minute" (default: take what is there and stop)'
    )
    _add_convention_args(sub)

    add(report).add_argument(
        "--as-of", type=datetime.fromisoformat, help="default: now"
    )
    add(flatten)
    add(check)
    add(tidy).add_argument(
        "--dates", action="store_true", help="also collapse repeated dates"
    )
    add(status).add_argument("--unused", action="store_true")

    sub = add(query, on_site=False)
    sub.formatter_class = RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}\n    {entry.__doc__}" for name, entry in QUERIES.items()
    )
    sub.add_argument("name", choices=QUERIES, metavar="name", help="one of those below")
    sub.add_argument("--tables", required=True, help="a folder of <table>.parquet")
    sub.add_argument(
        "--out-dir", help="where a query that writes keeps its tables between runs"
    )
    sub.add_argument(
        "--result", help="a new Parquet folder (default: show the first rows)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedbackmart").setLevel(logging.INFO)
    return (
        args.command(build_session(f"feedbackmart {args.command.__name__}"), args) or 0
    )
