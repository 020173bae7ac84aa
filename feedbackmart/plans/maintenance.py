"""Table maintenance: date dimension deduplication and small-file compaction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql.functions import coalesce
from pyspark.sql.types import LongType

from feedbackmart.operators.lookup import join_dimensions
from feedbackmart.operators.star import with_date_key
from feedbackmart.schema import DATE_DIM, FEEDBACK_FACT
from feedbackmart.session import run_concurrently
from feedbackmart.sources.store import Commit, Transaction, Store

REPOINTED_FACTS = FEEDBACK_FACT.extended(old_date_id=LongType())

# Minimum ratio of merged size to largest input folder for streaming compaction to run.
_MERGE_FACTOR = 6


def deduplicate_dates(warehouse: Store) -> Commit:
    """Keep the row with the lowest id for each date and remap the facts' foreign keys to it.

    Rows with a null date are all kept, and null or unmatched foreign keys are unchanged. Each
    fact's previous id is saved in the audit column ``old_date_id``. Both tables commit atomically.
    """
    txn = warehouse.begin("compact_dates")
    dates = txn[DATE_DIM]
    canonical_id = coalesce("date_id", "old_date_id")
    id_mapping = with_date_key(
        dates.withColumnRenamed("date_id", "old_date_id"), dates, "old_date_id"
    )
    deduped_dates = id_mapping.withColumn("date_id", canonical_id).filter(
        "date_id = old_date_id"
    )
    facts = join_dimensions(
        txn[FEEDBACK_FACT].withColumnRenamed("date_id", "old_date_id"),
        optional={"old_date_id": id_mapping.select("old_date_id", "date_id")},
    )
    jobs = [
        partial(txn.replace, DATE_DIM, deduped_dates),
        partial(
            txn.replace, REPOINTED_FACTS, facts.withColumn("date_id", canonical_id)
        ),
    ]
    run_concurrently(warehouse.spark, jobs)
    return txn.commit()


def merge_folders(store: Store) -> Commit:
    """Compact the folders added by incremental loads into one folder per Parquet table.

    The first folder, which usually holds most of the data, is skipped. Audit columns are preserved.
    Spark packs small files into full-sized partitions on read, so no shuffle is needed.
    """
    txn = store.begin("merge_folders")
    return _merge_and_commit(
        txn, {name: paths[1:] for name, paths in txn.folders.items() if len(paths) > 2}
    )


def merge_small_folders(store: Store) -> Commit | None:
    """Run size-tiered compaction on each table's smallest folders; return None if none qualify.

    Streaming jobs call this after each micro-batch. A merged folder is several times larger than
    any input, so the folder count and rewrites per row grow logarithmically with load history.
    """
    txn = store.begin("merge_small_folders")
    to_compact = {}
    for name in txn.folders:
        folders = txn.own_folders(name)
        if len(folders) >= 2 * _MERGE_FACTOR:
            sizes, folders = zip(
                *sorted(zip(map(store.root.size_of, folders), folders))
            )
            running_totals = enumerate(accumulate(sizes), start=1)
            merge_counts = [
                n
                for n, total in running_totals
                if total >= _MERGE_FACTOR * max(sizes[n - 1], 1)
            ]
            if merge_counts:
                to_compact[name] = folders[: max(merge_counts)]
    return _merge_and_commit(txn, to_compact) if to_compact else None


def _merge_and_commit(
    txn: Transaction, folders_by_table: Mapping[str, Sequence[str]]
) -> Commit:
    jobs = [
        partial(txn.rewrite, name, folders)
        for name, folders in folders_by_table.items()
    ]
    run_concurrently(txn.store.spark, jobs)
    return txn.commit()
