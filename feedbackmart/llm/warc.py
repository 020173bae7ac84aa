"""Deterministic, sharded WARC archive writer and reader.

::

    <folder>/pages-00003-00000.warc.gz    a shard is a range of page ids, rolled into files
    <folder>/manifest/                    one row per file; written last to commit the archive

The same pages and settings produce byte-identical files on any cluster. Each task writes to a
temporary file and then renames it, so a retried task never sees a partially written file.
Tasks access the folder through ``pyarrow.fs``: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedbackmart.llm.tables import ScratchTables, with_range_bucket
from feedbackmart.llm.tasks import iter_chunks, map_arrow_partitions
from feedbackmart.llm.warc_format import (
    DamagedArchiveError,
    build_info_record,
    build_page_record,
    parse_page,
    parse_records,
)
from feedbackmart.sources.files import Folder, escape_glob

MANIFEST_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "file_bytes": pa.int64(),
        "sha256": pa.string(),
        "pages": pa.int64(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "file_name": pa.string(),
        "payload": pa.binary(),
    }
)

_COMMIT_MARKER = "manifest/_COMMITTED"
# Approximate header size per record, so that empty pages also count towards shard size.
_HEADER_BYTES = 500
# Number of page ids sampled per shard to compute the shard boundaries.
_SAMPLES_PER_SHARD = 32
_READ_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and record settings for an archive.

    Shards hold about ``shard_bytes`` before compression, or more to stay within ``max_shards``.
    A file rolls over before it would exceed ``file_bytes``; a larger record gets its own file.
    ``date`` is the WARC-Date of all records, since pages have no timestamp and the current time
    would not be reproducible.
    """

    file_bytes: int = 1_000_000_000
    shard_bytes: int = 16 << 20
    max_shards: int = 32_768
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response, and those with larger ids as revisits of it. Null html becomes an empty
    payload and a null URL becomes ``about:blank``. Rows with a null id sort first and are always
    responses. Duplicate rows each get a record, and extra columns are ignored. Empty input gives
    an empty manifest. Files are never overwritten, but a partially written archive is completed.
    """
    spark = pages.sparkSession
    folder = Folder(spark, path)
    if folder.find(_COMMIT_MARKER):
        raise FileExistsError(f"{folder.uri} already holds an archive")
    payload = coalesce("html", lit("")).cast("binary")
    content_hash = unhex(sha2("payload", 256)).alias("content")
    page_rows = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    )
    uri = folder.uri

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["payload"])
        )
        records = (record for chunk in chunks for record in chunk.to_pylist())
        for shard, group in groupby(records, itemgetter("shard")):
            yield pa.RecordBatch.from_pylist(
                [*_write_shard(uri, shard, group, layout)], MANIFEST_SCHEMA
            )

    with ScratchTables(spark) as scratch:
        size = octet_length("payload").alias("size")
        digests = scratch.keep(page_rows.select("page_id", "url", size, content_hash))
        revisits = _find_revisits(
            digests.where(col("size") >= layout.min_revisit_bytes), scratch
        )
        records = _sorted_records(
            page_rows.select("*", content_hash),
            revisits,
            _shard_boundaries(digests, layout),
        )
        manifest = map_arrow_partitions(
            records, write_shards, from_arrow_schema(MANIFEST_SCHEMA)
        )
        attempt_dir = f"files-{uuid.uuid4().hex}"
        manifest.write.json(f"{uri}/manifest/{attempt_dir}")
    folder.publish_text(_COMMIT_MARKER, attempt_dir)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    folder = Folder(spark, path)
    if not folder.find(_COMMIT_MARKER):
        raise FileNotFoundError(f"{folder.uri} holds no committed archive")
    manifest_path = escape_glob(
        f"{folder.uri}/manifest/{folder.read_text(_COMMIT_MARKER)}"
    )
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).json(manifest_path)


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the page records of all files in the manifest, with the columns of ``RECORD_SCHEMA``.

    Size and digest describe the full payload, even for a revisit, whose ``payload`` is null.
    Files are streamed, and the read fails on a digest, length or record count mismatch.
    """
    manifest = read_manifest(spark, path)
    uri = Folder(spark, path).uri
    schema = (
        RECORD_SCHEMA
        if payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _to_record_batches(_read_file(uri, entry), schema)

    repartitioned = manifest.repartitionByRange(max(manifest.count(), 1), "file_name")
    return map_arrow_partitions(repartitioned, read_files, from_arrow_schema(schema))


def _find_revisits(digests: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return ``(page_id, content, original)`` for pages that duplicate a smaller id's payload."""
    with_id = digests.where(col("page_id").isNotNull())
    originals = scratch.keep(
        with_id.groupBy("content")
        .agg(
            F.min(struct("page_id", "url")).alias("original"), count("*").alias("pages")
        )
        .where(col("pages") > 1)
    )
    revisits = with_id.join(originals, "content").where(
        col("page_id") > col("original.page_id")
    )
    return revisits.select("page_id", "content", "original")


def _shard_boundaries(digests: DataFrame, layout: ArchiveLayout) -> list[int]:
    """Return the page ids that split the archive into shards of similar size.

    Pages are sampled by a hash of their id, weighted by size. Unlike the sampling in
    ``repartitionByRange``, this is deterministic. ``max_shards`` bounds the size of the sample
    collected to the driver.
    """
    record_bytes = col("size").cast("long") + _HEADER_BYTES
    total_bytes = digests.agg(F.sum(record_bytes)).first()[0] or 1
    num_shards = min(math.ceil(total_bytes / layout.shard_bytes), layout.max_shards)
    bytes_per_sample = math.ceil(total_bytes / (num_shards * _SAMPLES_PER_SHARD))
    sampled = digests.where(
        pmod(xxhash64("page_id"), lit(bytes_per_sample)) < record_bytes
    )
    ids = sorted(
        sampled.select("page_id").dropna().distinct().toArrow()["page_id"].to_pylist()
    )
    return (
        [ids[len(ids) * shard // num_shards] for shard in range(1, num_shards)]
        if ids
        else []
    )


def _sorted_records(
    pages: DataFrame, revisits: DataFrame, boundaries: list[int]
) -> DataFrame:
    """Sort the pages by shard and id, attaching ``original`` to each revisit.

    Revisit markers are unioned with the pages to share one shuffle; a join would need a second.
    Each shard gets its own partition, since hash partitioning would assign several shards to some
    tasks and none to others.
    """
    combined = pages.unionByName(revisits, allowMissingColumns=True)
    page_window = Window.partitionBy("shard", "page_id", "content").orderBy(
        isnull("payload"), "url"
    )
    full_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_range_bucket(combined, "shard", "page_id", boundaries)
        .repartitionById(len(boundaries) + 1, "shard")
        .withColumns(
            {
                "original": F.max("original").over(full_window),
                "repeat": row_number().over(page_window),
            }
        )
        .where(col("payload").isNotNull())
        .sortWithinPartitions("shard", "page_id", "content")
        .drop("content")
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )


class _ArchiveFile:
    """An archive file, written to a temporary path until committed, and its manifest entry."""

    def __init__(
        self, file_system: FileSystem, folder: str, name: str, first_page_id: int | None
    ):
        self._file_system = file_system
        self._path = f"{folder}/{name}"
        self._draft = f"{folder}/_{name}.{uuid.uuid4().hex}.open"
        self._stream = file_system.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.entry = dict(
            file_name=name, file_bytes=0, pages=0, first_page_id=first_page_id
        )

    def write(self, gzip_member: bytes) -> None:
        self._stream.write(gzip_member)
        self._digest.update(gzip_member)
        self.entry["file_bytes"] += len(gzip_member)

    def add_page(self, page_id: int | None, gzip_member: bytes) -> None:
        self.write(gzip_member)
        self.entry |= {"pages": self.entry["pages"] + 1, "last_page_id": page_id}

    def commit(self) -> dict:
        """Move the file to its final path, unless an earlier attempt wrote the same bytes there."""
        self._stream.close()
        if self._file_system.get_file_info(self._path).is_file:
            self._file_system.delete_file(self._draft)
            if self._stored_digest() != self._digest.digest():
                raise FileExistsError(f"{self._path} exists with other content")
        else:
            self._file_system.move(self._draft, self._path)
        return self.entry | {"sha256": self._digest.hexdigest()}

    def _stored_digest(self) -> bytes:
        digest = hashlib.sha256()
        with self._file_system.open_input_file(self._path) as existing_file:
            while block := existing_file.read(_READ_BATCH_BYTES):
                digest.update(block)
        return digest.digest()


def _write_shard(
    uri: str, shard: int, pages: Iterable[dict], layout: ArchiveLayout
) -> Iterator[dict]:
    file_system, folder = _resolve_filesystem(uri)
    file_system.create_dir(folder)
    file, file_idx = None, 0
    for page in pages:
        record_id, gzip_member = build_page_record(page, layout.date)
        if file and file.entry["file_bytes"] + len(gzip_member) > layout.file_bytes:
            yield file.commit()
            file, file_idx = None, file_idx + 1
        if not file:
            name = f"pages-{shard:05d}-{file_idx:05d}.warc.gz"
            file = _ArchiveFile(file_system, folder, name, page["page_id"])
            file.write(build_info_record(name, layout.date, record_id))
        file.add_page(page["page_id"], gzip_member)
    yield file.commit()


def _read_file(uri: str, entry: dict) -> Iterator[dict]:
    file_system, folder = _resolve_filesystem(uri)
    name, num_pages = entry["file_name"], 0
    with file_system.open_input_file(f"{folder}/{name}") as compressed:
        if compressed.size() != entry["file_bytes"]:
            raise DamagedArchiveError(
                f"{name} has {compressed.size()} of {entry['file_bytes']} bytes"
            )
        for headers, block in parse_records(
            gzip.GzipFile(fileobj=compressed, mode="rb")
        ):
            if headers["warc-type"] != "warcinfo":
                num_pages += 1
                yield parse_page(headers, block) | {"file_name": name}
    if num_pages != entry["pages"]:
        raise DamagedArchiveError(f"{name} has {num_pages} of {entry['pages']} pages")


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += _HEADER_BYTES + len(record["payload"] or b"")
        if batch_bytes >= _READ_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
