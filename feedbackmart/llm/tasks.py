"""Running numpy code on Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from feedbackmart.llm.arrays import run_starts
from feedbackmart.sources.files import Folder
from feedbackmart.sources.scratch import shared_folder

# Text per numpy call. Working arrays are some tens of times larger and should stay in the cache.
_CHUNK_BYTES = 512 * 1024
_PACKAGE = __name__.partition(".")[0]

_contexts_with_package: WeakSet = WeakSet()


def iter_chunks(*texts: pa.Array) -> Iterator[slice]:
    """Cut the rows of text columns into runs of about half a megabyte; no text is split."""
    sizes = sum(pc.binary_length(column).fill_null(0).to_numpy() for column in texts)
    starts = np.flatnonzero(
        run_starts(np.cumsum(sizes + 1, dtype=np.int64) // _CHUNK_BYTES)
    )
    return (slice(start, end) for start, end in pairwise([0, *starts[1:], len(sizes)]))


def make_batch_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """A column function that gives ``function`` whole Arrow batches.

    It is declared non-deterministic only so that Spark does not copy it into filters and run it
    twice.
    """
    _ship_package(spark)

    def call(*columns: pa.Array) -> pa.Array:
        return function(*columns)

    call.__name__ = function.__name__
    return arrow_udf(call, result_type).asNondeterministic()


def make_chunked_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Like :func:`per_batch` for text columns, handed over in :func:`chunks`."""

    def call(*texts: pa.Array) -> pa.Array:
        parts = [
            function(*(column[rows] for column in texts))
            for rows in iter_chunks(*texts)
        ]
        return pa.concat_arrays(parts)

    call.__name__ = function.__name__
    return make_batch_udf(spark, call, result_type)


def map_arrow_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    _ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def _ship_package(spark: SparkSession) -> None:
    """Let the executors import this library even where it is not installed."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        pending = [(_PACKAGE, resources.files(_PACKAGE))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    folder, name = (
        Folder(spark, shared_folder(spark)),
        f"{_PACKAGE}-{uuid.uuid4().hex}.zip",
    )
    folder.publish_bytes(name, content.getvalue())
    context.addPyFile(f"{folder.uri}/{name}")
    _contexts_with_package.add(context)
