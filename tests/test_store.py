from pathlib import Path

import pytest

from eventlens.operators.rows import add_counts
from eventlens.sinks import store as store_module
from eventlens.sinks.store import Store
from tests.support import frame, collect_sorted_rows

SCHEMA = "key string, epoch_s bigint, cnt bigint"


def merge(store: Store, *rows: tuple) -> None:
    with store.commit() as commit:
        commit.table("counts", "epoch_s").merge(
            frame(store.spark, SCHEMA, rows), add_counts
        )


def test_merge_rewrites_only_affected_partitions(store):
    merge(store, ("a", 0, 1), ("a", 7200, 1))
    before_df = store.read("counts")
    merge(store, ("a", 7200, 2), (None, 7200, 5))
    after_df = store.read("counts")

    assert collect_sorted_rows(after_df) == [
        (None, 7200, 5),
        ("a", 0, 1),
        ("a", 7200, 3),
    ]
    assert collect_sorted_rows(before_df) == [("a", 0, 1), ("a", 7200, 1)]
    (shared_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "period=0" in shared_file


def test_failed_commit_leaves_store_unchanged(store):
    merge(store, ("a", 0, 1))
    with pytest.raises(ZeroDivisionError), store.commit() as commit:
        commit.table("counts", "epoch_s").replace(
            frame(store.spark, SCHEMA, [("b", 0, 9)])
        )
        commit.notes["progress"] = 1
        raise ZeroDivisionError
    assert collect_sorted_rows(store.read("counts")) == [("a", 0, 1)]
    assert store.notes == {}


def test_only_one_concurrent_commit_succeeds(spark, store):
    with pytest.raises(FileExistsError), store.commit():
        with Store(spark, store.root.path).commit() as concurrent_commit:
            concurrent_commit.notes["writer"] = "other"
    assert store.notes == {"writer": "other"}


def test_partition_can_be_overwritten_with_empty_dataframe(store):
    merge(store, ("a", 0, 1))
    with store.commit() as commit:
        commit.table("counts", "epoch_s").replace(frame(store.spark, SCHEMA, []), {0})
    assert collect_sorted_rows(store.read("counts")) == []
    assert store.read("counts").columns == ["key", "epoch_s", "cnt"]


def test_out_of_range_timestamps_share_two_partitions(store):
    merge(
        store,
        *[("a", sign * 10**power, 1) for sign in (1, -1) for power in (12, 15, 18)]
    )
    with store.commit() as commit:
        assert len(commit.table("counts").periods) == 2
    assert store.read("counts").count() == 6


def test_repeated_appends_to_partition_trigger_compaction(store, monkeypatch):
    monkeypatch.setattr(store_module, "_MOST_FOLDERS_PER_PERIOD", 2)
    with store.commit() as commit:
        for cnt in range(3):
            commit.table("log").append(frame(store.spark, SCHEMA, [("a", 0, cnt)]))
    assert collect_sorted_rows(store.read("log"), "cnt") == [(0,), (1,), (2,)]
    assert len({Path(file).parent for file in store.read("log").inputFiles()}) == 1


def test_cleanup_removes_only_superseded_files_from_current_run(
    spark, store, monkeypatch
):
    table_dir = Path(store.root.path, "counts")
    merge(store, ("a", 0, 1))
    (previous_run_dir,) = table_dir.iterdir()
    monkeypatch.setattr(store_module, "_COMMITS_KEPT_FOR_READERS", 1)
    reopened_store = Store(spark, store.root.path)
    merge(reopened_store, ("a", 0, 1))
    merge(reopened_store, ("a", 0, 1))

    assert previous_run_dir.exists() and len(list(table_dir.iterdir())) == 2
    assert reopened_store.unused_folders() == [str(previous_run_dir)]
    assert collect_sorted_rows(reopened_store.read("counts")) == [("a", 0, 3)]


def test_live_partition_does_not_block_stale_partition_cleanup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "_COMMITS_KEPT_FOR_READERS", 1)
    store = Store(spark, str(tmp_path))
    merge(store, ("a", 0, 1), ("a", 3600, 1), ("a", 7200, 1))
    merge(store, ("a", 0, 1))
    assert len(list(tmp_path.rglob("*.parquet"))) == 3

    merge(Store(spark, str(tmp_path)), ("a", 3600, 1))
    assert [Path(folder).name for folder in store.unused_folders()] == ["period=1"]


def test_compaction_aggregates_appended_counts(store, monkeypatch):
    monkeypatch.setattr(store_module, "_MOST_FOLDERS_PER_PERIOD", 2)
    with store.commit() as commit:
        for cnt in (1, 2, 4):
            commit.table("log").append(
                frame(store.spark, SCHEMA, [("a", 0, cnt)]), add_counts
            )
    assert collect_sorted_rows(store.read("log"), "cnt") == [(3,), (4,)]


def test_reading_unknown_table_raises_key_error(store):
    with pytest.raises(KeyError, match="no table 'nothing'"):
        store.read("nothing")
