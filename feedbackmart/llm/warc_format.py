"""Serialization and parsing of WARC 1.1 records (ISO 28500), one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_RECORD_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DEFAULT_TARGET_URI = "about:blank"


class DamagedArchiveError(ValueError):
    """Raised when an archive's content does not match its headers or manifest."""


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def target_uri(url: str | None) -> str:
    """Return a header-safe URI, percent-encoding spaces, control and non-ASCII characters."""
    return quote(url, safe=string.punctuation) if url else _DEFAULT_TARGET_URI


def record_id(*key_parts: object) -> str:
    """Return a deterministic record id derived from ``key_parts``."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def build_info_record(file_name: str, date: str, first_record_id: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(file_name, first_record_id),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(headers, b"format: WARC File Format 1.1\r\n")


def build_page_record(page: Mapping, date: str) -> tuple[str, bytes]:
    """Return the id and bytes of a response record, or a revisit if the page has an ``original``.

    ``repeat`` gives duplicate rows distinct record ids. A revisit stores only the HTTP headers.
    """
    payload = page["payload"]
    original = page["original"]
    digest = sha1_base32(payload)
    warc_record_id = record_id(date, page["page_id"], digest, page["repeat"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": warc_record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if not original:
        return warc_record_id, _build_gzip_member(
            headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload
        )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": record_id(date, original["page_id"], digest, 1),
        "WARC-Refers-To-Target-URI": target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return warc_record_id, _build_gzip_member(
        headers, _HTTP_HEADER_TEMPLATE % len(payload)
    )


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    fields = [
        (name, value)
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    ]
    header_bytes = "".join(f"{name}: {value}\r\n" for name, value in fields).encode()
    return gzip.compress(
        b"".join([_VERSION, header_bytes, b"\r\n", block, _RECORD_END]), 6, mtime=0
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and verified block of each record in an uncompressed stream.

    Header names are lower-cased.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise DamagedArchiveError(f"a record begins with {version[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise DamagedArchiveError(
                f"{headers.get('warc-record-id')} has the wrong length"
            )
        _verify_digest(headers, "warc-block-digest", block)
        yield headers, block


def parse_page(headers: Mapping[str, str], block: bytes) -> dict:
    """Parse a record built by :func:`build_page_record`; ``payload`` is None for a revisit."""
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    if headers["warc-type"] == "revisit":
        payload = None
        size = int(re.search(rb"(?im)^content-length: *(\d+)", http_headers)[1])
    else:
        _verify_digest(headers, "warc-payload-digest", payload)
        size = len(payload)
    page_id, refers_to = (
        headers.get(name) for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "payload_bytes": size,
        "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
        "record_type": headers["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "url": headers["warc-target-uri"],
        "payload": payload,
    }


def _verify_digest(
    headers: Mapping[str, str], header_name: str, content: bytes
) -> None:
    if headers.get(header_name) != f"sha1:{sha1_base32(content)}":
        raise DamagedArchiveError(
            f"{headers.get('warc-record-id')} fails its {header_name}"
        )
