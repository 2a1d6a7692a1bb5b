from pathlib import Path

import pytest

from perilworks.concurrency import run_concurrently
from perilworks.plans.housekeeping import store_folders
from perilworks.sources.scratch import materialize
from perilworks.sources.store import Store
from tests.support import collect_sorted_tuples


def reopen_store(store: Store) -> Store:
    return Store(store.spark, store.root)


def test_table_can_be_overwritten_by_query_that_reads_it(spark, store):
    original_df = store.replace("numbers", spark.range(3))
    store.replace("numbers", original_df.filter("id > 0"))
    store.append("numbers", spark.range(9, 10))
    assert collect_sorted_tuples(reopen_store(store).read("numbers")) == [
        (1,),
        (2,),
        (9,),
    ]
    assert original_df.count() == 3


def test_changes_are_published_only_when_outermost_transaction_commits(spark, store):
    with store.commit():
        with store.commit():
            store.replace("a", spark.range(1))
        store.set_marker("progress", 7)
        assert "a" in store and "a" not in reopen_store(store)
    assert (
        "a" in reopen_store(store) and reopen_store(store).marker("progress", -1) == 7
    )


def test_failed_transaction_rolls_back(spark, store):
    store.replace("a", spark.range(1))
    with pytest.raises(ZeroDivisionError), store.commit():
        run_concurrently(
            spark, lambda: store.append("a", spark.range(5)), lambda: 1 / 0
        )
    assert store.read("a").count() == reopen_store(store).read("a").count() == 1
    (orphaned_folder,) = store.unused_folders()
    assert Path(orphaned_folder).exists()


def test_conflicting_write_fails_without_overwriting(spark, store):
    stale_store = reopen_store(store)
    store.replace("a", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_store.replace("a", spark.range(2))
    assert reopen_store(store).read("a").count() == 1


def test_store_folders_distinguishes_current_and_replaced_versions(spark, store):
    store.replace("a", spark.range(1))
    (replaced_folder,) = store.folders("a")
    store.replace("a", spark.range(2))
    expected = [(None, replaced_folder), ("a", *store.folders("a"))]
    assert collect_sorted_tuples(store_folders(spark, store.root)) == expected


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(KeyError, match="absent_table"):
        store.read("absent_table")


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert paths and all(checkpoint_dir.removeprefix("file:") in path for path in paths)
