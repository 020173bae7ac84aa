"""Streaming file sources and a runner that writes micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, lit, raise_error, when
from pyspark.sql.streaming import StreamingQuery

from feedbackmart.functions.values import is_true
from feedbackmart.plans.maintenance import merge_small_folders
from feedbackmart.plans.raw_load import validate_lines
from feedbackmart.schema import FEED, Table
from feedbackmart.sources.deliveries import (
    Conventions,
    build_string_schema,
    cast_columns,
    strip_trailing_cr,
)
from feedbackmart.sources.files import escape_glob
from feedbackmart.sources.formats import PARQUET, FileFormat
from feedbackmart.sources.store import Store

# A backlog is processed in batches of about this much input per core.
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024
# Spark would otherwise skip a late file dated over a week before the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession,
    path: str,
    table: Table,
    file_format: FileFormat = PARQUET,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``table`` as a stream from ``path``, which may be a folder or a single file."""
    reader = spark.readStream.format(file_format.name).schema(table.schema)
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader.option("maxBytesPerTrigger", _BATCH_BYTES_PER_CORE * cores)
    # Spark requires a plain path to be a folder; a glob matching only that path also allows a file.
    parent, slash, name = escape_glob(path.rstrip("/")).rpartition("/")
    pattern = f"{parent}{slash}{{{name}}}"
    return reader.options(**file_format.read_options, maxFileAge=_MAX_FILE_AGE).load(
        pattern
    )


def read_delivery_stream(
    spark: SparkSession, path: str, parse_options: Conventions = Conventions()
) -> DataFrame:
    """Stream and validate incoming CSV lines, including malformed ones, as the batch load does.

    A stream has a fixed schema, so the files must have the feed's columns in order. Header rows are
    skipped; a mismatched header fails the stream.
    """
    csv_format = parse_options.file_format
    headerless_format = FileFormat(
        csv_format.name, {**csv_format.read_options, "header": "false"}
    )
    last_column = FEED.columns[-1]
    raw_df = read_stream(
        spark, path, build_string_schema(FEED.columns), headerless_format
    )
    fields = array(FEED.columns)
    is_data = (
        when(
            ~is_true(
                array_contains(fields, "line_no") & array_contains(fields, last_column)
            ),
            True,
        )
        .when(fields == lit(FEED.columns), False)
        .otherwise(raise_error("a file does not have the feed's columns in order"))
    )
    non_blank_df = raw_df.filter(~col(FEED.key).eqNullSafe("\r"))
    data_df = non_blank_df.withColumn(
        last_column, strip_trailing_cr(last_column)
    ).filter(is_data)
    return validate_lines(
        cast_columns(data_df, FEED, parse_options.null_values),
        parse_options.date_formats,
    )


@dataclass(frozen=True)
class Run:
    """The checkpoint location and trigger interval of a stream.

    Without ``every`` (such as ``"1 minute"``) the stream processes the available data and stops.
    Restarting with the same checkpoint resumes it.
    """

    checkpoint: str
    every: str | None = None

    @classmethod
    def beside(cls, store: Store, every: str | None = None) -> Run:
        """Create a config with its checkpoint inside the target store, so the two stay together."""
        return cls(f"{store.root.uri}/_checkpoint", every)

    @property
    def name(self) -> str:
        """A unique stream identifier that is stable across restarts."""
        return f"stream {self.checkpoint}"

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame], object],
        *stores: Store,
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch, then compact the target ``stores``.

        ``process_batch`` must be idempotent, because the last batch is replayed after a crash.
        """

        def process_and_compact(batch_df: DataFrame, _batch_id: int) -> None:
            process_batch(batch_df)
            for store in stores:
                merge_small_folders(store)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_and_compact)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
