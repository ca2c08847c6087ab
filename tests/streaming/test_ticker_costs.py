"""Tests that VisitorTicker aggregates each window only once. All data is synthetic."""

import pytest

from eventlens.functions.time import HOUR
from eventlens.operators import timeline
from eventlens.operators.skew import MIN_PART_ROWS
from eventlens.plans.traffic.ticker import VisitorTicker
from eventlens.session import configured
from eventlens.sinks.store import ALL_TIME
from tests.support import (
    IncrementalJobRunner,
    assert_matches_sql,
    frame,
    numbered,
    collect_sorted_rows,
)


def emit(spark, store, visitors_per_hour: list[int]) -> None:
    hourly_counts = [
        (HOUR * hour, n_visitors)
        for hour, n_visitors in enumerate(visitors_per_hour, 1)
    ]
    views = numbered(
        [
            (user_id, end_s - 1, end_s)
            for end_s, n in hourly_counts
            for user_id in range(1, n + 1)
        ]
    )
    schema = "seq bigint, user_id bigint, epoch_s bigint, window_end bigint"
    with configured(spark, {MIN_PART_ROWS: "20"}), store.commit() as commit:
        VisitorTicker().emit(frame(spark, schema, views), commit)
    assert collect_sorted_rows(store.read("steps"), "seq", "cnt") == [
        view[:2] for view in views
    ]
    assert (
        collect_sorted_rows(store.read("counts"), "window_end", "cnt") == hourly_counts
    )


def test_windows_that_fit_one_task_are_not_recounted_or_sampled(
    spark, store, monkeypatch
):
    for method_name in ("count", "sample"):
        monkeypatch.setattr(
            type(spark.range(0)), method_name, lambda *_, **__: pytest.fail("a scan")
        )
    emit(spark, store, [20, 15, 20])


def test_skewed_window_is_split(spark, store, monkeypatch):
    hot_key_results = []
    original_find_hot_keys = timeline.find_hot_keys

    def record_hot_keys(*args):
        hot_key_results.append(original_find_hot_keys(*args))
        return hot_key_results[-1]

    monkeypatch.setattr(timeline, "find_hot_keys", record_hot_keys)
    emit(spark, store, [3, 200])
    assert hot_key_results[0].most_cuts > 1


def test_empty_batch_produces_empty_tables(spark, store):
    emit(spark, store, [])


def test_handles_null_late_and_duplicate_views_across_batches(
    spark, two_partitions, tmp_path
):
    first_batch = [(1, 10), (1, 10), (None, 11), (2, None), (2, HOUR), (3, 12), (3, 12)]
    second_batch = [(2, HOUR + 1), (4, HOUR + 2), (5, 13)]
    views = numbered(
        [
            (user_id, 1, 1, "pv", epoch_s)
            for user_id, epoch_s in first_batch + second_batch
        ]
    )
    runner = IncrementalJobRunner(spark, tmp_path, VisitorTicker(), ALL_TIME)
    runner.deliver(views[: len(first_batch)])
    runner.deliver(views[len(first_batch) :], final=True)
    assert_matches_sql(runner.result(), "visitor_ticker", runner.data_dir)
    assert runner.table("counts", "window_end", "cnt") == [(HOUR, 1), (2 * HOUR, 2)]
    assert runner.table("rejects", "seq") == [(3,), (4,)]
