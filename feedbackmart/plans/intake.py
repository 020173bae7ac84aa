"""Discover input files that have not been loaded yet and read them as a feed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, unix_millis
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from feedbackmart.operators.lookup import join_dimensions
from feedbackmart.schema import SOURCE_COLUMNS, FEED, Table
from feedbackmart.sources.deliveries import Conventions, read_by_header
from feedbackmart.sources.files import uri_to_path
from feedbackmart.sources.store import Transaction

# ``received_at`` is the file's modification time in UTC; ``file_no`` is assigned in that order.
DELIVERED_FILES = Table.of(
    "delivered_files",
    file_no=LongType(),
    file_path=StringType(),
    file_size=LongType(),
    received_at=TimestampNTZType(),
)

# For plain files, ``line_no`` is the file number followed by a ten-digit row number.
_MAX_LINES_PER_FILE = 10**10

_PLAIN_LAYOUT = Table(
    "plain_file", StructType([FEED.schema[name] for name in SOURCE_COLUMNS])
)

# Writes parsed rows to storage, optionally adding columns.
Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Delivery:
    """A batch of new input files: their paths and their ``delivered_files`` rows."""

    paths: list[str]
    files: DataFrame

    def register(self, txn: Transaction) -> None:
        """Record the files in the same transaction as their data, so a failed load can retry them."""
        txn.append(DELIVERED_FILES, self.files)


def find_delivery(path: str, txn: Transaction) -> Delivery | None:
    """Return the files under ``path`` that have not been loaded, or None if there are none.

    An overwritten file counts as new. File contents are not read, and the driver collects no
    more than the file listing that Spark already needs to plan a read.
    """
    spark = txn.store.spark
    received_at = expr(
        "timestampadd(MILLISECOND, millis, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    listing = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata", unix_millis("modificationTime").alias("millis"))
        .select(
            "_metadata.file_path",
            "_metadata.file_size",
            received_at.alias("received_at"),
        )
    )
    loaded_files = txn[DELIVERED_FILES]
    new_files = listing.join(
        loaded_files, DELIVERED_FILES.attributes, "left_anti"
    ).toArrow()
    if not new_files.num_rows:
        return None
    sorted_files = new_files.sort_by(
        [("received_at", "ascending"), ("file_path", "ascending")]
    )
    ranked_files = sorted_files.append_column(
        "place", pa.array(range(1, new_files.num_rows + 1))
    )
    max_file_no = loaded_files.agg(coalesce(F.max("file_no"), lit(0))).scalar()
    files = spark.createDataFrame(
        ranked_files, listing.withColumn("place", lit(0)).schema
    )
    numbered_files = files.withColumn("file_no", max_file_no + col("place"))
    paths = [uri_to_path(uri) for uri in sorted_files["file_path"].to_pylist()]
    return Delivery(paths, numbered_files.select(DELIVERED_FILES.columns))


def read_numbered_delivery(
    delivery: Delivery, keep: Materializer, conventions: Conventions = Conventions()
) -> DataFrame:
    """Read files with a ``line_no`` column as a feed.

    A null ``received_at`` defaults to the file's modification time. A null ``file_id`` defaults
    to the lowest ``file_id`` in the same file, falling back to its ``file_no``.
    """
    spark = delivery.files.sparkSession
    df = read_by_header(spark, delivery.paths, FEED, keep, ["line_no"], conventions)
    if df.filter("file_id IS NULL OR received_at IS NULL").isEmpty():
        return df.drop("file_path", "row_no")
    # Predicate pushdown lets the scan skip files in which every file_id is null.
    with_file_id = df.filter("file_id IS NOT NULL")
    min_file_ids = with_file_id.groupBy("file_path").agg(
        F.min("file_id").alias("named_id")
    )
    defaults = delivery.files.join(min_file_ids, "file_path", "left").select(
        "file_path",
        coalesce("named_id", "file_no").alias("default_file_id"),
        col("received_at").alias("default_received_at"),
    )
    local_defaults = spark.createDataFrame(defaults.toArrow(), defaults.schema)
    fill_exprs = {
        name: coalesce(name, f"default_{name}") for name in ("file_id", "received_at")
    }
    joined = join_dimensions(df, {"file_path": local_defaults}, row_id="row_no")
    return joined.withColumns(fill_exprs).drop("row_no", *local_defaults.columns)


def read_plain_delivery(
    delivery: Delivery, keep: Materializer, conventions: Conventions = Conventions()
) -> DataFrame:
    """Read unnumbered files as a feed, assigning ``line_no`` by modification time, path and row.

    ``feedback_id`` is a required column; a file without it fails the read.
    """
    spark = delivery.files.sparkSession
    df = read_by_header(
        spark, delivery.paths, _PLAIN_LAYOUT, keep, ["feedback_id"], conventions
    )
    return join_dimensions(df, {"file_path": delivery.files}, row_id="row_no").select(
        (col("file_no") * _MAX_LINES_PER_FILE + col("row_no")).alias("line_no"),
        col("file_no").alias("file_id"),
        "received_at",
        *df.drop("file_path", "row_no").columns,
    )
