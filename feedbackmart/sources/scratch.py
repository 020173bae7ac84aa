"""Working storage in the folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedbackmart.sources.files import TemporaryFolder, escape_glob


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode has a default."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedbackmart-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for output that outlives the job that writes it."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder as Parquet and read it back.

    Downstream steps then benefit from column pruning, and losing an executor causes a re-read
    instead of a recomputation.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


class ScratchSpace:
    """Context manager that stores a job's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def __enter__(self) -> ScratchSpace:
        self._folder = TemporaryFolder(self._spark, shared_folder(self._spark))
        return self

    def __exit__(self, *_exc_info) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` so that downstream steps can reuse it without recomputation."""
        return materialize(df, f"{self._folder.uri}/{uuid.uuid4().hex}")
