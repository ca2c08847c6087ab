"""Tests that rows marked late are exactly those Spark's watermark drops. All data is synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from eventlens.plans.pages.accounted import AccountedPageCounts
from eventlens.plans.pages.queries import page_counts_accounted
from eventlens.session import configured
from eventlens.sinks.store import ALL_TIME, Store
from eventlens.sources.logs import ACCESS
from tests.support import (
    IncrementalJobRunner,
    numbered,
    collect_sorted_rows,
    write_logs,
)

pytestmark = pytest.mark.usefixtures("two_partitions")

SKIP_NO_DATA_BATCH_CONFIGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def requests(start_seq: int, *event_times: int) -> list[tuple]:
    return numbered(
        [("a", "-", epoch_s, "GET", "/a") for epoch_s in event_times], start_seq
    )


def test_cutoff_lags_watermark_by_one_batch(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, AccountedPageCounts(), ALL_TIME)
    with configured(spark, SKIP_NO_DATA_BATCH_CONFIGS):
        runner.deliver(requests(1, 10, 181, -5, 10**12))
        runner.deliver(requests(5, 11))
        assert runner.table("counts") == [("/a", 60, 2)] and runner.table("late") == []

        # The second window ends exactly 61 s before the max event time, so it is still open.
        runner.deliver(requests(6, 59, 60), final=True)
    assert runner.table("late", "seq", "window_end", "clock") == [(6, 60, 181)]
    assert runner.table("rejects", "seq", "reason") == [
        (3, "bad time"),
        (4, "bad time"),
    ]
    assert collect_sorted_rows(runner.result()) == [
        ("/a", 60, 2, 1),
        ("/a", 120, 1, 0),
        ("/a", 240, 1, 0),
    ]


def test_batch_retry_and_repeated_final_run_are_idempotent(spark, tmp_path):
    def fail(_: object) -> None:
        raise OSError("made up for the test")

    runner = IncrementalJobRunner(spark, tmp_path, AccountedPageCounts(), ALL_TIME)
    write_logs(Path(runner.data_dir), {ACCESS: requests(1, 10, 500)})
    streams = [ACCESS.stream(spark, ACCESS.path_in(runner.data_dir))]
    with pytest.raises(StreamingQueryException, match="made up"):
        runner.job.catch_up(
            Store(spark, runner.store.root.path, ALL_TIME, fail), streams
        )
    runner.deliver(requests(3, 11))
    runner.deliver(requests(4, 12), final=True)
    runner.job.catch_up(runner.store, streams, final=True)
    assert collect_sorted_rows(runner.result()) == [("/a", 60, 2, 1), ("/a", 540, 1, 0)]


def test_empty_log_produces_no_counts(spark, tmp_path):
    assert (
        collect_sorted_rows(
            page_counts_accounted(spark, write_logs(tmp_path, {ACCESS: []}))
        )
        == []
    )
