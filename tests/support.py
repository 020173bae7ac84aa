"""Helpers for building test tables and comparing results. All personal data is synthetic."""

import json
import math
import tempfile
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedbackmart.schema import RAW_TABLES, STAR_TABLES
from feedbackmart.sources.store import TableFolder

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

_CUSTOMER = {
    "first_name": "Ada",
    "last_name": "Quill",
    "email": "ada@shop.example",
    "phone_number": "0555000111",
    "age": 30,
}
_PURCHASE = {
    "customer_id": 1,
    "category_id": 1,
    "order_id": 1,
    "product_id": 1,
    "review_id": 1,
    "order_status": "Shipped",
    "total_amount": Decimal("10.00"),
    "product_category": "Camping",
    "review_text": "A sturdy tent.",
    "sentiment": "positive",
    "rating": 5,
}


def line(line_no, **changes):
    """Build a valid feed record, with ``changes`` overriding the defaults."""
    metadata = {
        "line_no": line_no,
        "file_id": 1,
        "received_at": datetime(2025, 1, 10, 12),
    }
    dates = {"feedback_date": "2025-01-09", "order_date": "2025-01-02"}
    return {
        **metadata,
        "feedback_id": line_no,
        **_CUSTOMER,
        **_PURCHASE,
        **dates,
        **changes,
    }


def feedback(feedback_id, **changes):
    """Build a valid raw feedback row that can also be used as a fact row."""
    dates = {
        "feedback_date": date(2024, 5, 2),
        "order_date": date(2024, 5, 1),
        "date_id": 1,
    }
    return {"feedback_id": feedback_id, **_PURCHASE, **dates, **changes}


def customer(customer_id, **changes):
    return {"customer_id": customer_id, **_CUSTOMER, **changes}


def _to_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def frame(spark, table, rows):
    """Build a ``table`` DataFrame from dicts. Missing columns are null; extra keys are ignored."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def tables(spark, **rows_by_name):
    """Build a DataFrame for each raw and warehouse table, empty unless rows are provided."""
    all_tables = (*RAW_TABLES, *STAR_TABLES)
    return {
        table: frame(spark, table, rows_by_name.get(table.name, []))
        for table in all_tables
    }


def write_file(path: Path, table, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(folder: Path, rows_by_table) -> str:
    for table, rows in rows_by_table.items():
        write_file(folder / f"{table.name}.parquet", table, rows)
    return str(folder)


def file_backed_frame(spark, folder: Path, table, rows):
    """Like :func:`frame`, but backed by a file so that :func:`rows_read` counts every scan."""
    return TableFolder(spark, write_tables(folder, {table: rows}))[table]


def read_rows(folder: str, table) -> list[dict]:
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()


@contextmanager
def _relation(folder: str, sql: str):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        yield connection.sql(sql)


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``folder`` and return its column names and rows."""
    with _relation(folder, sql) as result:
        return result.columns, result.fetchall()


def _sort_key(row):
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def values(df, *columns):
    """Collect ``columns`` (default: all) as sorted tuples, or as scalars if only one is given."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(map(tuple, selected_df.collect()), key=_sort_key)
    return [value for (value,) in rows] if len(columns) == 1 else rows


def _is_close(left, right):
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else left == right
    )


def assert_matches_sql(df, folder: str, sql: str) -> None:
    """Assert that ``df`` matches the query's column names, types and rows, ignoring row order."""
    with _relation(folder, sql) as relation:
        dtypes = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        columns = list(zip(relation.columns, dtypes))
        expected = relation.fetchall()
    actual = values(df)
    assert df.dtypes == columns, set(df.dtypes) ^ set(columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for actual_row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        assert all(map(_is_close, actual_row, expected_row)), (actual_row, expected_row)


def executed_plan(df) -> str:
    """Execute ``df`` and return its final physical plan, including AQE changes."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def logged_events(spark):
    """Yield a list that is populated on exit with the Spark events logged inside the block."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    with tempfile.TemporaryDirectory() as folder:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(folder).as_uri()),
            conf,
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield events
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events += map(json.loads, Path(folder, "log").read_bytes().splitlines())


def rows_read(events) -> int:
    """Return the total input records read by the tasks captured by :func:`logged_events`."""
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


@contextmanager
def setting(spark, name, value):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
