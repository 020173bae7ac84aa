"""Count the hashes that belong to exactly one owner in very large datasets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedbackmart.llm.arrays import run_starts, to_list_array, to_struct
from feedbackmart.llm.tasks import map_arrow_partitions

# Hashes per bucket. Only 32 bits are compared within a bucket, so about 1 in 16,000 collides.
_BUCKET_HASHES = 1 << 18
# Sentinel owner ID for a hash with multiple owners.
_SEVERAL = 0

_COUNTS = "owner: bigint, private: bigint"
_PARCELS = "bucket bigint, hashes array<int>, owners array<bigint>, "
_PARCELS += f"credits array<struct<{_COUNTS}>>"


def count_exclusive_hashes(
    rows: DataFrame,
    extract_hashes: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    hash_count: int,
) -> DataFrame:
    """Count the distinct hashes exclusive to each owner, returning ``(owner, private)``.

    ``extract_hashes`` returns the unsigned hashes and their owners for a batch of ``rows``.
    ``hash_count`` estimates the total number of distinct hashes. Results may undercount slightly
    but never overcount.

    Hashes are shuffled in arrays, at 12 bytes each. Most are exclusive, so each batch emits
    provisional counts (``credits``) of the hashes that are exclusive within that batch, and each
    bucket only needs to compute corrections.
    """
    num_buckets = hash_count // _BUCKET_HASHES + 1

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, owners in map(extract_hashes, batches):
            if len(hashes):
                yield _pack_hash_buckets(
                    *_resolve_hash_owners(hashes % np.uint64(num_buckets << 32), owners)
                )

    return (
        map_arrow_partitions(rows, pack_batches, _PARCELS)
        .groupBy("bucket")
        .applyInArrow(_reconcile_bucket_counts, _COUNTS)
        .filter(col("owner") != _SEVERAL)
        .groupBy("owner")
        .agg(F.sum("private").alias("private"))
    )


def _resolve_hash_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the owner of each, or ``_SEVERAL`` if shared."""
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    starts = np.flatnonzero(run_starts(hashes))
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return hashes[starts], np.where(min_owner == max_owner, min_owner, _SEVERAL)


def _pack_hash_buckets(hashes: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
    """Pack sorted hashes into one row per bucket, spreading the provisional counts evenly."""
    buckets, bucket_sizes = np.unique(hashes >> 32, return_counts=True)
    owner_ids, owner_counts = np.unique(owners, return_counts=True)
    owners_per_row = np.diff(
        np.arange(len(buckets) + 1) * len(owner_ids) // len(buckets)
    )
    return pa.record_batch(
        {
            "bucket": buckets.view(np.int64),
            "hashes": to_list_array(hashes.astype(np.int32), bucket_sizes),
            "owners": to_list_array(owners, bucket_sizes),
            "credits": to_list_array(
                to_struct(owner=owner_ids, private=owner_counts), owners_per_row
            ),
        }
    )


def _reconcile_bucket_counts(parcels: pa.Table) -> pa.Table:
    """Return a bucket's provisional counts plus corrections for shared and duplicate hashes."""
    hashes, owners, provisional_counts = (
        parcels[name].combine_chunks().flatten()
        for name in ("hashes", "owners", "credits")
    )
    _, resolved_owners = _resolve_hash_owners(hashes.to_numpy(), owners.to_numpy())
    owner_ids, overcounts = np.unique(owners.to_numpy(), return_counts=True)
    exclusive_owners, counts = np.unique(
        resolved_owners[resolved_owners != _SEVERAL], return_counts=True
    )
    overcounts[np.searchsorted(owner_ids, exclusive_owners)] -= counts
    corrections = to_struct(
        owner=owner_ids[overcounts > 0], private=-overcounts[overcounts > 0]
    )
    return pa.Table.from_struct_array(
        pa.concat_arrays([provisional_counts, corrections])
    )
