"""Closed-syncmer document fingerprints and position-aware text comparison.

A k-mer, here ``k`` consecutive UTF-8 bytes, is a closed syncmer if its minimum s-mer is its first
or last (Edgar, "Syncmers are more sensitive than minimizers", PeerJ 2021). Selection depends only
on the k-mer, so a passage yields the same anchors at any offset, and every window of
``2k - s - 1`` bytes contains at least one anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedbackmart.llm.arrays import (
    GOLDEN_RATIO_64,
    list_offsets,
    list_parent_indices,
    run_starts,
    to_list_array,
    to_struct,
)
from feedbackmart.llm.tables import with_struct_fields
from feedbackmart.llm.tasks import make_chunked_udf
from feedbackmart.llm.words import hash_spans, concat_utf8, sliding_uint64_view

_PASSAGE_SCHEMA = "struct<start: bigint, other_start: bigint, length: bigint>"


@dataclass(frozen=True)
class Fingerprint:
    """Byte positions, lengths and hashes of a text's anchors, ordered by position."""

    positions: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    @cached_property
    def digest(self) -> str:
        return hashlib.sha256(
            self.positions.tobytes() + self.hashes.tobytes()
        ).hexdigest()

    @cached_property
    def _occurrences(self) -> np.ndarray:
        """Unique key per anchor, so a hash's n-th occurrence only matches another text's n-th."""
        order = np.argsort(self.hashes, kind="stable")
        indices = np.arange(len(order), dtype=np.uint64)
        occurrence = indices - np.maximum.accumulate(
            indices * run_starts(self.hashes[order])
        )
        keys = self.hashes.copy()
        keys[order] += occurrence * GOLDEN_RATIO_64
        return keys

    def align(self, other: Fingerprint) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the anchors that align with ``other`` and their byte shifts.

        A shared anchor aligns only if an adjacent shared anchor has the same shift, which filters
        out chance matches on common phrases. The check is skipped if either text has one anchor.
        """
        _, indices, other_indices = np.intersect1d(
            self._occurrences,
            other._occurrences,
            assume_unique=True,
            return_indices=True,
        )
        order = np.argsort(indices)
        indices = indices[order]
        shifts = other.positions[other_indices[order]] - self.positions[indices]
        if not len(indices) or min(len(self.hashes), len(other.hashes)) == 1:
            return indices, shifts
        is_aligned = ~(run_starts(shifts) & run_starts(shifts[::-1])[::-1])
        return indices[is_aligned], shifts[is_aligned]

    def likeness(self, other: Fingerprint) -> float:
        """Return the fraction of both texts' anchors that align, or 1 for equal fingerprints."""
        if self.digest == other.digest:
            return 1.0
        return 2 * len(self.align(other)[0]) / (len(self.hashes) + len(other.hashes))

    def passages(self, other: Fingerprint) -> np.ndarray:
        """Return a ``(start, other_start, length)`` row per run of anchors with the same shift."""
        indices, shifts = self.align(other)
        is_run_start = run_starts(shifts)
        is_run_end = run_starts(shifts[::-1])[::-1]
        start = self.positions[indices[is_run_start]]
        end = (self.positions + self.lengths)[indices[is_run_end]]
        return np.column_stack([start, start + shifts[is_run_start], end - start])


@dataclass(frozen=True)
class Syncmers:
    """Anchor selector that samples about two in every ``k - s + 1`` positions."""

    k: int = 24
    s: int = 6

    def __post_init__(self):
        if not 1 <= self.s <= min(8, self.k - 1):
            raise ValueError("s must be 1 to 8 bytes and shorter than k")

    def anchors(self, texts: pa.Array) -> tuple[Fingerprint, np.ndarray]:
        """Return the concatenated anchors of all texts and the anchor count per text."""
        data, bounds = concat_utf8(texts)
        text_starts = bounds[:-1] + 1
        text_ends = bounds[1:]
        starts = self._closed_syncmers(data)
        text_idx = np.searchsorted(text_starts, starts, side="right") - 1
        in_bounds = (text_idx >= 0) & (starts + self.k <= text_ends[text_idx])
        starts = starts[in_bounds]
        counts = np.bincount(text_idx[in_bounds], minlength=len(texts))

        short_idx = np.flatnonzero((counts == 0) & (text_ends > text_starts))
        insert_at = np.searchsorted(starts, text_starts[short_idx])
        lengths = np.insert(
            np.full(len(starts), self.k),
            insert_at,
            (text_ends - text_starts)[short_idx],
        )
        starts = np.insert(starts, insert_at, text_starts[short_idx])
        counts[short_idx] = 1
        positions = starts - text_starts[list_parent_indices(counts)]
        return (
            Fingerprint(positions, lengths, hash_spans(data, starts, lengths)),
            counts,
        )

    def fingerprints(self, texts: pa.Array) -> list[Fingerprint]:
        anchors, counts = self.anchors(texts)
        return [
            Fingerprint(
                anchors.positions[lo:hi], anchors.lengths[lo:hi], anchors.hashes[lo:hi]
            )
            for lo, hi in pairwise(list_offsets(counts))
        ]

    def _closed_syncmers(self, data: bytes) -> np.ndarray:
        smers = sliding_uint64_view(data) & np.uint64((1 << 8 * self.s) - 1)
        smers *= GOLDEN_RATIO_64
        ranks = (smers >> 32).astype(np.uint32)
        window = self.k - self.s + 1
        minima, span = ranks, 1
        while span < window:
            step = min(span, window - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return np.flatnonzero(
            (minima == ranks[: len(minima)]) | (minima == ranks[window - 1 :])
        )


def with_anchors(docs: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Add ``anchors``: the byte ``position`` and ``hash`` of each closed syncmer of ``text``.

    A text too short to contain a syncmer becomes a single anchor; null or empty text has none. If
    s-mers tie for the minimum, the first or last takes precedence. Rows are processed
    independently, so no shuffle is needed.
    """

    def extract_anchors(texts: pa.Array) -> pa.Array:
        anchors, counts = syncmers.anchors(texts)
        return to_list_array(
            to_struct(position=anchors.positions, hash=anchors.hashes.view("i8")),
            counts,
        )

    udf = make_chunked_udf(
        docs.sparkSession,
        extract_anchors,
        "array<struct<position:bigint, hash:bigint>>",
    )
    return docs.withColumn("anchors", udf("text"))


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Compare each row's ``text`` with the text columns named in ``other_cols``.

    Adds ``fingerprint``, a digest of the anchors, and for each other column ``<name>_fingerprint``
    and ``near_<name>``, a similarity score from 0 to 1. Null and empty texts score 1 against each
    other and 0 against any other text. Texts are never truncated, and repeated anchors are matched
    in order of occurrence. Rows are processed independently, so duplicates are preserved and empty
    input gives empty output. Existing columns pass through, nulls included, unless their names
    collide with an output column.
    """

    def compute_similarity(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        fps = syncmers.fingerprints(texts)
        fields = {"fingerprint": pa.array([fp.digest for fp in fps], pa.string())}
        for name, column in zip(other_cols, other_texts):
            other_fps = syncmers.fingerprints(column)
            fields[f"{name}_fingerprint"] = pa.array(
                [fp.digest for fp in other_fps], pa.string()
            )
            fields[f"near_{name}"] = pa.array(
                map(Fingerprint.likeness, fps, other_fps), pa.float64()
            )
        return to_struct(**fields)

    fields_ddl = "".join(
        f", `{name}_fingerprint` string, `near_{name}` double" for name in other_cols
    )
    udf = make_chunked_udf(
        df.sparkSession, compute_similarity, f"fingerprint string{fields_ddl}"
    )
    return with_struct_fields(df, udf("text", *other_cols))


def with_shared_passages(
    df: DataFrame, other_col: str, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add ``passages``: the byte spans where ``text`` aligns with the text in ``other_col``."""

    def find_passages(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        pairs = zip(syncmers.fingerprints(texts), syncmers.fingerprints(other_texts))
        passages = [fp.passages(other_fp) for fp, other_fp in pairs]
        start, other_start, length = np.concatenate(passages).T
        spans = to_struct(start=start, other_start=other_start, length=length)
        return to_list_array(
            spans, np.array([len(row_passages) for row_passages in passages])
        )

    udf = make_chunked_udf(df.sparkSession, find_passages, f"array<{_PASSAGE_SCHEMA}>")
    return df.withColumn("passages", udf("text", other_col))
