"""Shingle sets, and the partition of their universe on which the Jaccard join rests."""

from __future__ import annotations

import math
from bisect import bisect_right
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from feedbackmart.llm.arrays import (
    GOLDEN_RATIO_64,
    list_offsets,
    mix64,
    ranges,
    run_starts,
)
from feedbackmart.llm.words import SPACE_SEPARATED, WordBatch

# Ratio of the sizes at which neighbouring bands begin. Narrower bands put most sets into two of
# them, wider ones cut their small sets into more segments than needed.
_BAND_GROWTH_RATIO = Fraction(7, 5)
# Segments beyond the pigeonhole minimum, so that a few empty or common ones can be left out.
_EXTRA_SEGMENT_RATIO = Fraction(1, 10)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    A text of fewer words is one shingle, and one without words has none.
    """
    words = WordBatch(texts, SPACE_SEPARATED)
    # Zeros after each text fill up the shingle of a short one.
    text_starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    padded[ranges(text_starts, words.counts)] = words.hashes()
    rolling = padded[:-width].copy()
    for offset in range(1, width):
        rolling *= GOLDEN_RATIO_64
        rolling += padded[offset : offset - width]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = mix64(rolling[ranges(text_starts, counts)])
    in_order = (
        np.sort(hashes[start:end]) for start, end in pairwise(list_offsets(counts))
    )
    return [shingles[run_starts(shingles)] for shingles in in_order]


@dataclass(frozen=True)
class UniversePartition:
    """Size bands, each of which cuts the range of hashes into equal segments.

    Two sets meet in the band of the smaller one. If they are similar, they differ in fewer than
    :meth:`needed` shingles. So if segments are allotted 0, 1 or 2 differences that add up to that
    number, one segment has fewer than allotted: its subsets are equal, or equal after one deletion.
    """

    threshold: Fraction

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def is_link(self, common, size_sum):
        """The exact Jaccard test, for numbers, numpy arrays or columns."""
        return (
            common * self.threshold.denominator
            >= (size_sum - common) * self.threshold.numerator
        )

    @cached_property
    def _band_starts(self) -> list[int]:
        starts = [1]
        while starts[-1] < 1 << 32:
            starts.append(
                math.ceil(starts[-1] * max(_BAND_GROWTH_RATIO, 1 / self.threshold))
            )
        return starts

    def bands(self, size: int) -> range:
        """The band of a set, and any lower one that may hold a partner. The empty set has none."""
        smallest = math.ceil(size * self.threshold)
        first = max(bisect_right(self._band_starts, smallest) - 1, 0)
        return range(first, bisect_right(self._band_starts, size))

    def needed(self, size: int, band: int) -> int:
        """The number of differences that rules out every partner in a band."""
        top = self._band_starts[band + 1] - 1
        largest_partner = top if size > top else size // self.threshold
        return (size + largest_partner) * (1 - self.threshold) // (
            1 + self.threshold
        ) + 1

    def segments(self, band: int) -> int:
        top = self._band_starts[band + 1] - 1
        return math.ceil(self.needed(top, band) * (1 + _EXTRA_SEGMENT_RATIO)) + 1

    def subset_signatures(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """A hash of each segment's subset: the sum of its shingles and the segment's salt."""
        cuts, salts = _segment_bounds_and_salts(self, band)
        sums = np.zeros(len(shingles) + 1, np.uint64)
        np.cumsum(shingles, out=sums[1:])
        before = sums[np.searchsorted(shingles, cuts)]
        return np.concatenate([before[1:], sums[-1:]]) - before + salts

    def deletion_signatures(
        self, shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each shingle, its segment and the signature of that segment's subset without it."""
        segment = (
            np.searchsorted(
                _segment_bounds_and_salts(self, band)[0], shingles, side="right"
            )
            - 1
        )
        return segment, self.subset_signatures(shingles, band)[segment] - shingles


@lru_cache(maxsize=128)
def _segment_bounds_and_salts(
    partition: UniversePartition, band: int
) -> tuple[np.ndarray, np.ndarray]:
    segment = np.arange(partition.segments(band), dtype=np.uint64)
    return segment * np.uint64((2**64 - 1) // len(segment)), mix64(
        segment + (band + 1 << 40)
    )
