"""Groups of tables with atomic multi-table commits.

A job writes its rows with Spark into new folders and then commits one small JSON manifest that
lists the folders of every table::

    <root>/<table>/<load id>/part-*.parquet
    <root>/_commits/0000000007.json

Readers use the latest manifest, so they never see a partial load, and a failed job needs no
rollback. Loads are incremental; committed files are never modified or deleted. When a job
rewrites only some files in a folder, the manifest lists the remaining files individually.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, substring_index
from pyspark.sql.types import LongType

from feedbackmart.operators.keyed import prune_by_key_ranges
from feedbackmart.schema import Table
from feedbackmart.sources.files import Folder, escape_glob
from feedbackmart.sources.formats import PARQUET, FileFormat

log = logging.getLogger(__name__)

_COMMIT_FILES = "_commits/*.json"
_MANAGED_FOLDERS_GLOB = "*/????????T??????-????????????"
# Appended rows record their commit version, which is preserved when they move to another folder.
_STORED_IN = "stored_in"


def _new_folder(name: str) -> str:
    return f"{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _commit_file(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _is_external(folder: str) -> bool:
    """Return whether a folder is external (a URI) rather than managed (relative to the root)."""
    return ":" in folder


class TableSource(Protocol):
    """Maps a table to its DataFrame, such as a snapshot, a folder of tables or a plain dict."""

    def __getitem__(self, table: Table) -> DataFrame: ...


class ConcurrentCommitError(RuntimeError):
    """Another job committed first. None of this job's changes are visible; it is safe to retry."""


@dataclass(frozen=True)
class TableFolder:
    """A folder that holds each table as a file or subfolder named ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def __getitem__(self, table: Table) -> DataFrame:
        return PARQUET.reader(self.spark, table.schema).load(
            escape_glob(self.path(table))
        )


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of a store at one version. A missing table reads as empty.

    ``consumed_version`` is the latest version of an upstream store loaded into this one.
    """

    store: Store
    version: int
    folders: Mapping[str, Sequence[str]]
    consumed_version: int = 0
    after_version: int = 0

    def paths(self, name: str) -> list[str]:
        return [self.store.resolve(folder) for folder in self.folders.get(name, ())]

    def __getitem__(self, table: Table) -> DataFrame:
        folders = self.folders.get(table.name, ())
        if not self.after_version:
            return self.store.read(table, folders)
        df = self.store.read(table.extended(**{_STORED_IN: LongType()}), folders)
        is_newer = isnull(_STORED_IN) | (col(_STORED_IN) > self.after_version)
        return df.filter(is_newer).select(table.columns)

    def without_adopted(self) -> Snapshot:
        """Return a snapshot of the rows written to this store, excluding external data."""
        external = {
            name: [*filter(_is_external, folders)]
            for name, folders in self.folders.items()
        }
        return self.since(Snapshot(self.store, 0, external))

    def since(self, earlier: Snapshot) -> Snapshot:
        """Return a snapshot of the rows added after ``earlier``, excluding rows that only moved."""
        new_folders = {
            name: sorted(set(folders) - set(earlier.folders.get(name, ())))
            for name, folders in self.folders.items()
        }
        return Snapshot(
            self.store, self.version, new_folders, after_version=earlier.version
        )

    def has_rewritten(self, table: Table, earlier: Snapshot) -> bool:
        """Return whether a table has had any non-append changes since ``earlier``."""
        return bool(
            {*earlier.folders.get(table.name, ())} - {*self.folders.get(table.name, ())}
        )


@dataclass(frozen=True)
class Commit:
    """The result of a job: the snapshots before and after it, and the counts it reported."""

    before: Snapshot
    after: Snapshot
    counts: Mapping[str, int]

    @property
    def added(self) -> Snapshot:
        return self.after.since(self.before)

    def rows_added(self, table: Table) -> int:
        return self.counts.get(f"{table.name}.added", 0)

    def with_new_flag(self, table: Table) -> DataFrame:
        """Return all rows of a table after an append, with ``is_new`` marking the appended rows."""
        existing_df = self.before[table].withColumn("is_new", lit(False))
        return existing_df.unionByName(
            self.added[table].withColumn("is_new", lit(True))
        )


class Store:
    """A root folder whose tables are committed together atomically."""

    def __init__(
        self, spark: SparkSession, root: str, file_format: FileFormat = PARQUET
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.file_format = file_format

    def resolve(self, folder: str) -> str:
        return folder if _is_external(folder) else f"{self.root.uri}/{folder}"

    def read(self, table: Table, folders: Collection[str]) -> DataFrame:
        if not folders:
            null_row = lit(None).cast(table.schema).alias("row")
            return self.spark.range(0).select(null_row).select("row.*").limit(0)
        # An external table may be partitioned, and then cannot share a scan with other folders.
        groups = [[folder] for folder in folders if _is_external(folder)]
        if managed_folders := [
            folder for folder in folders if not _is_external(folder)
        ]:
            groups.append(managed_folders)
        reader = self.file_format.reader(self.spark, table.schema)
        scans = [
            reader.load([escape_glob(self.resolve(f)) for f in group])
            for group in groups
        ]
        return reduce(DataFrame.unionByName, scans).select(table.columns)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (default: latest). Version 0 is the empty store."""
        name = (
            self.root.find_last(_COMMIT_FILES)
            if version is None
            else _commit_file(version)
        )
        if name is None or version == 0:
            return Snapshot(self, 0, {})
        manifest = json.loads(self.root.read_text(name))
        consumed_version = manifest.get("consumed_version", 0)
        return Snapshot(self, manifest["version"], manifest["tables"], consumed_version)

    def history(self) -> list[dict]:
        """Return all manifests, oldest first, with ``job``, ``published_at``, ``counts``, etc."""
        return [
            json.loads(self.root.read_text(name))
            for name in self.root.find(_COMMIT_FILES)
        ]

    def unused_folders(self) -> list[str]:
        """List folders the latest snapshot does not reference, for use by a retention policy.

        They may belong to superseded, failed or still running jobs.
        """
        entries = (
            entry for folders in self.snapshot().folders.values() for entry in folders
        )
        in_use = {"/".join(entry.split("/")[:2]) for entry in entries}
        return [
            self.resolve(name)
            for name in self.root.find(_MANAGED_FOLDERS_GLOB)
            if name not in in_use
        ]

    def begin(self, job: str) -> Transaction:
        return Transaction(self.snapshot(), job)

    def adopt(self, source: TableFolder, tables: Iterable[Table]) -> Store:
        """Initialize missing tables by registering external Parquet tables, without copying.

        The external tables must not be modified afterwards.
        """
        txn = self.begin("adopt")
        for table in tables:
            txn.folders.setdefault(
                table.name, [Folder(self.spark, source.path(table)).uri]
            )
        if txn.folders != txn.before.folders:
            txn.commit()
        return self


class Transaction:
    """The uncommitted changes of one job. Different tables may be written concurrently."""

    def __init__(self, before: Snapshot, job: str):
        self.before = before
        self.store = before.store
        self.job = job
        self.folders = {name: list(folders) for name, folders in before.folders.items()}
        self.consumed_version = before.consumed_version
        self.counts: dict[str, int] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        """Read a table, including this transaction's uncommitted changes."""
        return self.store.read(table, self.folders.get(table.name, ()))

    def _write(self, table: Table, df: DataFrame) -> str:
        folder = _new_folder(table.name)
        self.store.file_format.write(
            df.select(table.columns), self.store.resolve(folder)
        )
        return folder

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the written rows.

        Files are sorted by key, so that key lookups can skip most rows using Parquet statistics.
        """
        observation = Observation()
        versioned_df = (
            df.select(table.columns)
            .sortWithinPartitions(table.key)
            .withColumn(_STORED_IN, lit(self.before.version + 1).cast("long"))
            .observe(observation, F.count("*").alias("rows"))
        )
        folder = self._write(Table(table.name, versioned_df.schema), versioned_df)
        count = self.counts[f"{table.name}.added"] = observation.get["rows"]
        if count or table.name not in self.folders:
            self.folders.setdefault(table.name, []).append(folder)
        return self.store.read(table, [folder])

    def replace(self, table: Table, df: DataFrame, keep: Sequence[str] = ()) -> None:
        """Overwrite a table with ``df``, retaining the folders in ``keep``."""
        self.folders[table.name] = [*keep, self._write(table, df)]

    def own_folders(self, name: str) -> list[str]:
        """Return a table's managed (non-external) folders, oldest first."""
        return [
            folder for folder in self.folders.get(name, ()) if not _is_external(folder)
        ]

    def rewrite(
        self, name: str, folders: Collection[str], without: DataFrame | None = None
    ) -> None:
        """Compact managed Parquet folders, keeping audit columns and dropping ``without`` keys."""
        paths = (escape_glob(self.store.resolve(folder)) for folder in folders)
        df = self.store.spark.read.parquet(*paths, mergeSchema=True)
        table = Table(name, df.schema)
        if without is not None:
            df = df.join(without, table.key, "left_anti")
        other_folders = [
            folder for folder in self.folders[name] if folder not in folders
        ]
        self.replace(table, df.sortWithinPartitions(table.key), keep=other_folders)

    def exclude(self, table: Table, keys_df: DataFrame) -> None:
        """Delete the rows with the given keys, rewriting only the files that contain them.

        Applies to managed data only; external tables are left unchanged.
        """
        if not (managed_folders := self.own_folders(table.name)):
            return
        file_col = substring_index("_metadata.file_path", "/", -3).alias("file")
        key_files_df = prune_by_key_ranges(
            self.store.read(table, managed_folders).select(table.key, file_col),
            keys_df,
            table.key,
        )
        matched_files_df = (
            key_files_df.join(keys_df, table.key, "left_semi").select("file").distinct()
        )
        if files := {row.file for row in matched_files_df.collect()}:
            entries = self.folders[table.name]
            for folder in {file.rpartition("/")[0] for file in files}.intersection(
                entries
            ):
                index = entries.index(folder)
                entries[index : index + 1] = self.store.root.find(f"{folder}/part-*")
            self.rewrite(table.name, files, without=keys_df)

    def reserve(self, name: str) -> str:
        """Return a new path for a non-table artifact, such as a model, included in this commit."""
        self.folders[name] = [_new_folder(name)]
        return self.store.resolve(self.folders[name][0])

    def commit(self) -> Commit:
        """Commit all changes atomically."""
        version = self.before.version + 1
        counts = dict(sorted(self.counts.items()))
        manifest = {
            "version": version,
            "job": self.job,
            "published_at": datetime.now(timezone.utc).isoformat(),
            "counts": counts,
            "tables": self.folders,
            "consumed_version": self.consumed_version,
        }
        try:
            self.store.root.publish_text(_commit_file(version), json.dumps(manifest))
        except FileExistsError as exc:
            raise ConcurrentCommitError(f"another job has published {exc}") from exc
        log.info(
            "%s published version %d of %s %s",
            self.job,
            version,
            self.store.root.uri,
            counts,
        )
        after = Snapshot(self.store, version, self.folders, self.consumed_version)
        return Commit(self.before, after, counts)
