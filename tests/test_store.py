import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from feedbackmart.plans.maintenance import merge_folders, merge_small_folders
from feedbackmart.schema import RAW_CATEGORY, RAW_CUSTOMER
from feedbackmart.session import run_concurrently
from feedbackmart.sources.scratch import ScratchSpace, shared_folder
from feedbackmart.sources.store import ConcurrentCommitError, Store, TableFolder
from tests.support import customer, frame, values, write_tables


def append(store, *ids, table=RAW_CUSTOMER):
    txn = store.begin("test")
    txn.append(
        table, frame(store.spark, table, [customer(key, line_no=key) for key in ids])
    )
    return txn


def stored_ids(snapshot):
    return values(snapshot[RAW_CUSTOMER], "customer_id")


def test_missing_table_reads_as_empty_with_its_schema(store):
    df = store.snapshot()[RAW_CATEGORY]
    assert df.schema == RAW_CATEGORY.schema and df.isEmpty()


def test_writes_are_isolated_until_commit(store):
    txn = append(store, 1, 2)
    assert stored_ids(txn) == [1, 2]
    assert stored_ids(store.snapshot()) == []
    assert txn.commit().rows_added(RAW_CUSTOMER) == 2
    assert stored_ids(store.snapshot()) == [1, 2]


def test_snapshot_stays_readable_after_later_commits(spark, store):
    old_snapshot = append(store, 1).commit().after
    txn = store.begin("test")
    txn.replace(RAW_CUSTOMER, frame(spark, RAW_CUSTOMER, [customer(9)]))
    txn.commit()
    assert (stored_ids(old_snapshot), stored_ids(store.snapshot())) == ([1], [9])
    assert store.unused_folders() == old_snapshot.paths(RAW_CUSTOMER.name)


def test_second_concurrent_commit_is_rejected(store):
    first, second = append(store, 1), append(store, 2)
    first.commit()
    with pytest.raises(ConcurrentCommitError):
        second.commit()
    assert stored_ids(store.snapshot()) == [1]


def test_versions_are_ordered_numerically(store):
    for number in range(11):
        store.begin(f"job {number}").commit()
    assert store.snapshot().version == 11
    assert [record["job"] for record in store.history()] == [
        f"job {n}" for n in range(11)
    ]


def test_excluding_keys_rewrites_only_affected_folders(spark, store):
    (unaffected_folder,) = append(store, 1, 2).commit().after.folders[RAW_CUSTOMER.name]
    append(store, 3, 4).commit()
    txn = store.begin("test")
    txn.exclude(RAW_CUSTOMER, spark.range(3, 4).toDF("customer_id"))
    new_snapshot = txn.commit().after
    assert stored_ids(new_snapshot) == [1, 2, 4]
    assert unaffected_folder in new_snapshot.folders[RAW_CUSTOMER.name]


def test_excluding_key_rewrites_only_affected_file(spark, store):
    txn = store.begin("test")
    categories = frame(spark, RAW_CATEGORY, [{"category_id": n} for n in range(9)])
    txn.append(RAW_CATEGORY, categories.repartition(3))
    old_snapshot = txn.commit().after
    for key in (4, 5):
        files = set(store.snapshot()[RAW_CATEGORY].inputFiles())
        txn = store.begin("test")
        txn.exclude(RAW_CATEGORY, spark.range(key, key + 1).toDF("category_id"))
        new_snapshot = txn.commit().after
        assert len(files - set(new_snapshot[RAW_CATEGORY].inputFiles())) == 1
    assert values(new_snapshot[RAW_CATEGORY], "category_id") == [0, 1, 2, 3, 6, 7, 8]
    assert new_snapshot.since(old_snapshot)[RAW_CATEGORY].isEmpty()
    assert old_snapshot.paths(RAW_CATEGORY.name)[0] not in store.unused_folders()


def test_small_folders_are_compacted_without_affecting_incremental_reads(store):
    for key in range(11):
        append(store, key).commit()
    assert merge_small_folders(store) is None
    last = append(store, 11).commit()
    merged = merge_small_folders(store).after
    assert len(merged.folders[RAW_CUSTOMER.name]) == 1
    assert (stored_ids(merged), stored_ids(merged.since(last.before))) == (
        list(range(12)),
        [11],
    )


def test_external_table_accepts_appends_without_modifying_source_files(
    spark, store, tmp_path
):
    source = TableFolder(
        spark, write_tables(tmp_path / "given", {RAW_CUSTOMER: [customer(1)]})
    )
    original_bytes = Path(source.path(RAW_CUSTOMER)).read_bytes()
    lineage_table = RAW_CUSTOMER.extended("line_no")
    append(store.adopt(source, [RAW_CUSTOMER]), 2, table=lineage_table).commit()
    append(store, 3).commit()

    merged = merge_folders(store).after
    assert len(merged.folders[RAW_CUSTOMER.name]) == 2
    assert values(merged[lineage_table], "customer_id", "line_no") == [
        (1, None),
        (2, 2),
        (3, None),
    ]
    assert Path(source.path(RAW_CUSTOMER)).read_bytes() == original_bytes
    assert store.adopt(source, [RAW_CUSTOMER]).snapshot().version == merged.version


def test_partitioned_external_table_can_be_registered(spark, store, tmp_path):
    source = TableFolder(spark, str(tmp_path))
    df = frame(spark, RAW_CUSTOMER, [customer(1, age=20), customer(2, age=21)])
    df.write.partitionBy("age").parquet(source.path(RAW_CUSTOMER))
    append(store.adopt(source, [RAW_CUSTOMER]), 3).commit()
    stored_df = store.snapshot()[RAW_CUSTOMER]
    assert stored_df.columns == RAW_CUSTOMER.columns
    assert values(stored_df, "customer_id", "age") == [(1, 20), (2, 21), (3, 30)]


def test_store_can_be_copied_to_path_with_glob_characters(spark, store, tmp_path):
    append(store, 1).commit()
    copy = Store(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "copy [1] {a}"))
    )
    append(copy, 2).commit()
    assert (stored_ids(copy.snapshot()), stored_ids(store.snapshot())) == ([1, 2], [1])


def test_scratch_space_cleans_up_only_its_own_folder_on_failure(spark):
    shared_dir = Path(shared_folder(spark))
    entries_before = set(shared_dir.iterdir())
    with pytest.raises(KeyError), ScratchSpace(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert len(set(shared_dir.iterdir()) - entries_before) == 1
        raise KeyError
    assert set(shared_dir.iterdir()) == entries_before


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
