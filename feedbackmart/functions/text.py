"""Tokenization and token replacement for review text, using only native Spark functions."""

from __future__ import annotations

import zlib
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    crc32,
    get,
    lit,
    lower,
    regexp_extract_all,
    transform,
    try_element_at,
)

from feedbackmart.functions.values import array_literal

# English contraction suffixes. At most one is stripped per word, so "wouldn't" becomes "would".
CONTRACTIONS = ("n't", "'m", "'s", "'re", "'ve", "'ll", "'d")

_ALNUM = r"[\p{L}\p{N}]"
_JOINER = r"[-.']"
# Fast path: most words end at a space, so try that before checking for a suffix or a joiner.
_PLAIN_WORD = rf"({_ALNUM}+)(?: |(?:{'|'.join(CONTRACTIONS)})?(?!{_JOINER}?{_ALNUM}))"
# Use possessive quantifiers: a backtracking group would overflow the stack on a very long compound.
_COMPOUND = rf"{_ALNUM}++(?:{_JOINER}{_ALNUM}++)*+"


def words(column: str) -> Column:
    """Tokenize text into lowercase alphanumeric words, in order. Null yields an empty array.

    Compounds such as "add-on" or "3.50" are skipped entirely.
    """
    text = lower(coalesce(column, lit("")))
    return array_remove(
        regexp_extract_all(text, lit(f"{_PLAIN_WORD}|{_COMPOUND}"), 1), ""
    )


def replace_tokens(tokens: Column, replacements: Mapping[str, str]) -> Column:
    """Apply ``replacements`` in a single pass, leaving unmapped tokens unchanged.

    Spark map lookups are linear scans, so the entries are hash-bucketed into many small maps and
    each token's CRC32 selects the bucket to search.
    """
    buckets: list[dict[str, str]] = [{} for _ in range(len(replacements) // 2 + 1)]
    for token, replacement in replacements.items():
        buckets[zlib.crc32(token.encode()) % len(buckets)][token] = replacement
    bucket_maps = array_literal(buckets, "array<map<string,string>>")

    def replace_token(token: Column) -> Column:
        bucket = (crc32(token.cast("binary")) % len(buckets)).cast("int")
        return coalesce(try_element_at(get(bucket_maps, bucket), token), token)

    return transform(tokens, replace_token)
