"""Tests for WARC I/O. Pages and URLs are synthetic, and some archives are deliberately corrupted."""

import base64
import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.sql.functions import lit

from feedbackmart.llm.warc import ArchiveLayout, read_archive, write_archive
from tests.llm.support import collect_by_id, make_pages_df, generate_text
from tests.support import values

SMALL_FILES = ArchiveLayout(file_bytes=6000, shard_bytes=30_000)
PAGES = [
    (
        7 * n - 100,
        f"http://site.example/{n}",
        f"<p>{generate_text(n if n % 3 else 0, 60, 'de')}",
    )
    for n in range(90)
]


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def iter_gzip_members(compressed):
    while compressed:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(compressed)
        compressed = decompressor.unused_data


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive 100%"
    manifest = write_archive(make_pages_df(spark, PAGES), str(archive_dir), SMALL_FILES)
    return archive_dir, manifest.orderBy("file_name").collect()


def test_pages_round_trip_and_duplicates_refer_to_lowest_id(spark, archive):
    records = collect_by_id(read_archive(spark, str(archive[0])), "page_id")
    assert len(records) == len(PAGES)
    for page_id, url, html in PAGES:
        record, payload = records[page_id], html.encode()
        canonical_id = min(
            other_id for other_id, _, content in PAGES if content == html
        )
        assert (record.url, record.payload_bytes) == (url, len(payload))
        assert base64.b32decode(record.payload_digest) == hashlib.sha1(payload).digest()
        expected = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        assert (record.record_type, record.refers_to, record.payload) == expected


def test_files_are_ordered_by_page_id_roll_over_by_size_and_match_manifest(archive):
    archive_dir, manifest = archive
    files = read_warc_files(archive_dir)
    assert {row.file_name: (row.file_bytes, row.sha256) for row in manifest} == {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    }
    shards = {name.split("-")[1] for name in files}
    assert (
        1 < len(shards) < len(files)
        and max(map(len, files.values())) <= SMALL_FILES.file_bytes
    )
    ids = re.findall(rb"\nPage-ID: (\S+)", gzip.decompress(b"".join(files.values())))
    assert list(map(int, ids)) == [page_id for page_id, *_ in PAGES]
    assert not list(archive_dir.glob("*.open"))


def test_each_task_writes_one_shard(archive):
    archive_dir, manifest = archive
    listings = [
        part.read_text() for part in archive_dir.glob("manifest/files-*/part-*")
    ]
    shards_by_task = sorted(
        sorted(set(re.findall(r"pages-(\d+)-", listing))) for listing in listings
    )
    shards = sorted({row.file_name.split("-")[1] for row in manifest})
    assert shards_by_task == [[shard] for shard in shards]


def test_each_record_is_a_gzip_member_and_revisits_refer_to_a_response(archive):
    record_types, referenced_ids = {}, set()
    for record in iter_gzip_members(b"".join(read_warc_files(archive[0]).values())):
        raw_headers, _, body = record.partition(b"\r\n\r\n")
        version, *lines = raw_headers.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and body[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert headers["WARC-Record-ID"] not in record_types
        record_types[headers["WARC-Record-ID"]] = headers["WARC-Type"]
        referenced_ids.add(headers.get("WARC-Refers-To"))
    assert [record_types[record_id] for record_id in referenced_ids - {None}] == [
        "response"
    ]


def test_interrupted_write_is_unreadable_and_rerun_is_byte_identical(
    spark, archive, tmp_path
):
    (committed_name, content), (pending_name, _), *_ = read_warc_files(
        archive[0]
    ).items()
    (tmp_path / committed_name).write_bytes(content)
    (tmp_path / f"_{pending_name}.0.open").write_bytes(b"left by a lost task")
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    write_archive(
        make_pages_df(spark, PAGES[::-1]).repartition(5), str(tmp_path), SMALL_FILES
    )
    assert read_warc_files(tmp_path) == read_warc_files(archive[0])
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, []), str(tmp_path))


def test_existing_file_with_different_content_is_not_overwritten(spark, tmp_path):
    (tmp_path / "pages-00000-00000.warc.gz").write_bytes(b"foreign")
    with pytest.raises(Exception, match="exists with other content"):
        write_archive(make_pages_df(spark, PAGES[:1]), str(tmp_path))
    assert list(read_warc_files(tmp_path).values()) == [b"foreign"]


def test_writes_one_record_per_edge_case_page(spark, tmp_path):
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large_html = generate_text(0, 300_000)
    rows = [
        (None, None, warc_like_html),
        *[(1, "http://x.example/a b\r\nWARC-Type: é", warc_like_html)] * 2,
        *[(2, "", warc_like_html)] * 2,
        (2, "", large_html),
        (3, "u", None),
        (2**63 - 1, "u", ""),
    ]
    conflicting_columns = {
        name: lit("old") for name in ("payload", "shard", "original", "content")
    }
    layout = ArchiveLayout(file_bytes=5000, shard_bytes=10**6, min_revisit_bytes=1)
    write_archive(
        make_pages_df(spark, rows).withColumns(conflicting_columns),
        str(tmp_path),
        layout,
    )
    records = read_archive(spark, str(tmp_path))
    assert values(records, "page_id", "payload_bytes", "refers_to", "url") == [
        (None, len(warc_like_html), None, "about:blank"),
        *[
            (
                1,
                len(warc_like_html),
                None,
                "http://x.example/a%20b%0D%0AWARC-Type:%20%C3%A9",
            )
        ]
        * 2,
        *[(2, len(warc_like_html), 1, "about:blank")] * 2,
        (2, len(large_html), None, "about:blank"),
        (3, 0, None, "u"),
        (2**63 - 1, 0, None, "u"),
    ]


def test_empty_payloads_are_deduplicated_and_truncated_file_raises_on_read(
    spark, tmp_path
):
    write_archive(make_pages_df(spark, [(0, "u", None), (1, "u", "")]), str(tmp_path))
    assert values(read_archive(spark, str(tmp_path)), "page_id", "refers_to") == [
        (0, None),
        (1, 0),
    ]
    (path,) = tmp_path.glob("*.warc.gz")
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(Exception, match="DamagedArchiveError"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(make_pages_df(spark, []), str(tmp_path)).collect() == []
    assert read_archive(spark, str(tmp_path)).collect() == []
