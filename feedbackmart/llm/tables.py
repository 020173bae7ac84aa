"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    octet_length,
    try_add,
    xxhash64,
    zeroifnull,
)

from feedbackmart.sources.files import escape_glob
from feedbackmart.sources.scratch import ScratchSpace, materialize, new_work_folder

_LOW_RESOURCE_CONF = {
    # Spark would otherwise keep every step's shuffle files until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and each Python worker hold several off-heap copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in the shared folder, keeping the files since results read from them."""
    return materialize(rows, new_work_folder(rows.sparkSession, purpose))


class ScratchTables(ScratchSpace):
    """Scratch space for long jobs that temporarily configures Spark to use less disk and memory."""

    def __enter__(self) -> ScratchTables:
        self._settings_before = {
            name: self._spark.conf.get(name) for name in _LOW_RESOURCE_CONF
        }
        super().__enter__()
        self._apply(_LOW_RESOURCE_CONF)
        return self

    def __exit__(self, *exc_info) -> None:
        self._apply(self._settings_before)
        super().__exit__(*exc_info)

    def _apply(self, settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            self._spark.conf.set(name, value)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


class ColumnGuard:
    """Temporarily renames columns so that an operator's output cannot overwrite them.

    In ``frame``, only the ``visible`` columns keep their names. :meth:`restored` selects all the
    original columns under their original names.
    """

    def __init__(self, rows: DataFrame, *visible: str):
        self._names = rows.columns
        self._aliases = [
            n if n in visible else f"carried_{i}" for i, n in enumerate(self._names)
        ]
        self.frame = rows.toDF(*self._aliases)

    def restored(self, rows: DataFrame) -> DataFrame:
        return rows.select(self._aliases).toDF(*self._names)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(rows, "fields")
    rows = rows.withColumn(temp_col, struct)
    fields = {
        field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names
    }
    return rows.withColumns(fields).drop(temp_col)


def document_key(*content_cols: str) -> Column:
    """Build a join key that identifies a document even if its ID is null or duplicated."""
    content_hash = xxhash64(*content_cols, *(isnull(column) for column in content_cols))
    # Make the hash nullable to match keys read from a table; a cast in the join would cause a
    # second shuffle.
    return F.struct("doc_id", try_add(content_hash, lit(0)).alias("content_hash"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Null IDs belong to no fold.
    """
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def bounded_sample(rows: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample distinct rows in hash order, up to ``max_rows`` rows and ``max_bytes`` of ``text``.

    The sample is independent of partitioning. Only hashes are ranked, at most ``max_rows`` per
    task, and only the selected hashes are broadcast.
    """
    hashed_df = rows.withColumn("draw", xxhash64(*rows.columns))
    sizes_df = hashed_df.select(
        "draw", coalesce(octet_length("text"), lit(0)).alias("bytes")
    )
    selected_df = (
        sizes_df.filter(col("bytes") <= max_bytes)
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .withColumn(
            "total", F.sum("bytes").over(Window.partitionBy(lit(0)).orderBy("draw"))
        )
        .filter(col("total") <= max_bytes)
    )
    sample_df = hashed_df.join(
        broadcast(selected_df.select("draw")), "draw", "left_semi"
    )
    return sample_df.dropDuplicates(["draw"])


def with_running_total(
    rows: DataFrame,
    output_col: str,
    value_col: str,
    group_col: str,
    section: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add a running total of ``value_col`` per group, excluding the current row.

    Rows are ordered by ``section``, then ``order_cols``. Each section is summed separately and
    then offset, which spreads a very large group across many tasks.
    """
    rows = rows.withColumn("section", section)
    preceding_rows = (Window.unboundedPreceding, -1)
    group_window = (
        Window.partitionBy(group_col).orderBy("section").rowsBetween(*preceding_rows)
    )
    section_window = (
        Window.partitionBy(group_col, "section")
        .orderBy(*order_cols)
        .rowsBetween(*preceding_rows)
    )
    offsets_df = (
        rows.groupBy(group_col, "section")
        .agg(F.sum(value_col).alias("section_total"))
        .select(
            group_col,
            "section",
            F.sum("section_total").over(group_window).alias("section_start"),
        )
    )
    total = zeroifnull("section_start") + zeroifnull(
        F.sum(value_col).over(section_window)
    )
    joined_df = rows.join(offsets_df, [group_col, "section"])
    return joined_df.withColumn(output_col, total).drop("section", "section_start")


def with_range_bucket(
    rows: DataFrame, output_col: str, key_col: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add a bucket index: the number of distinct ``boundaries`` <= ``key_col``, or 0 for nulls."""
    if not boundaries:
        return rows.withColumn(output_col, lit(0))
    splits = [
        float("-inf"),
        *sorted({float(boundary) for boundary in boundaries}),
        float("inf"),
    ]
    temp_col = unique_column_name(rows, "value")
    input_df = rows.withColumn(
        temp_col, coalesce(col(key_col).cast("double"), lit(splits[0]))
    )
    bucketed_df = Bucketizer(
        splits=splits, inputCol=temp_col, outputCol=output_col
    ).transform(input_df)
    return bucketed_df.withColumn(output_col, col(output_col).cast("int")).drop(
        temp_col
    )
