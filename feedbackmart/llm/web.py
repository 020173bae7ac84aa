"""Column expressions for web pages: URL parts, declared language and visible text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:]++)"
# Under a country-code TLD, these labels are part of the public suffix, as in example.co.uk.
_DOMAIN_PATTERN = r"[^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++)$"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z_-]+)"""
# Matches a comment, a script or style with its content, any other tag, or a character reference.
_MARKUP_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)|[/!?a-z][^<>]*+>)|&#?\w{1,32};"


def _extract_or_null(text: Column | str, pattern: str, group: int) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))


def extract_host(url: Column | str) -> Column:
    """Extract the lower-cased host without user info or port; null if the URL has no host."""
    return lower(_extract_or_null(url, _HOST_PATTERN, 1))


def extract_domain(host: Column) -> Column:
    """Extract the registered domain; a host without dots is returned unchanged."""
    return coalesce(_extract_or_null(host, _DOMAIN_PATTERN, 0), host)


def extract_tld(host: Column) -> Column:
    """Extract the top-level domain; null for a host without dots."""
    return _extract_or_null(host, r"\.([^.]++)$", 1)


def primary_language(tag: Column | str) -> Column:
    """Extract the primary language subtag, e.g. ``de`` from ``de-AT`` or ``DE_at``.

    The result is null for invalid language tags and for ``und``.
    """
    return _extract_or_null(lower(tag), r"^\s*(?!und\b)([a-z]{2,3})(?:[-_]|\s*$)", 1)


def declared_language(html: Column | str) -> Column:
    """Extract the ``lang`` attribute of the root element."""
    return _extract_or_null(html, _HTML_LANG_PATTERN, 1)


def strip_markup(html: Column | str) -> Column:
    """Replace all markup with spaces. Suitable for language detection, not for readable text."""
    return regexp_replace(html, _MARKUP_PATTERN, " ")
