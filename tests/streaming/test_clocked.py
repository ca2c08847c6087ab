"""Tests for jobs with expiring Spark state: exact across restarts, bounded state, no data loss."""

import logging
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from eventlens.cli import main
from eventlens.functions.time import DAY, HOUR, MAX_EPOCH_S
from eventlens.operators.windows import per_window
from eventlens.plans.ads.gate import AdClickLimiter
from eventlens.plans.items.closing import FinalizedHotItems
from eventlens.plans.logins.patterns import LoginPatterns
from eventlens.plans.orders.deadlines import OrderDeadlines
from eventlens.plans.orders.reports import outcomes
from eventlens.plans.pages.updates import HotPageUpdates
from eventlens.plans.payments.verdicts import PaymentVerdicts
from eventlens.plans.traffic.ticker import ClosingVisitorBitmaps, VisitorTicker
from eventlens.sinks.store import ALL_TIME, Store
from eventlens.sources.logs import ACCESS, BEHAVIOR, LOGINS, ORDERS
from eventlens.streaming import relay
from eventlens.streaming.clocked import STATE_CHECKPOINT_DIR
from tests.drifting import drifting_logs
from tests.support import (
    MIDNIGHT,
    IncrementalJobRunner,
    numbered,
    collect_sorted_rows,
    write_logs,
)

pytestmark = pytest.mark.usefixtures("two_partitions")

CLOCKED_QUERIES = {
    "ad_click_gate": AdClickLimiter(),
    "tx_verdict_stream": PaymentVerdicts(),
    "login_patterns_on_time": LoginPatterns(),
    "visitor_ticker": VisitorTicker(),
    "unique_visitors_on_time": ClosingVisitorBitmaps(),
    "hot_items_on_time": FinalizedHotItems(n_buckets=3),
    "hot_pages_updates": HotPageUpdates(),
}


def read_job_state(
    runner: IncrementalJobRunner, *columns: str, **options: object
) -> list[tuple]:
    """Read the job's checkpointed state rows with Spark's state store reader."""
    reader = runner.spark.read.format("statestore").options(**options)
    return collect_sorted_rows(
        reader.load((runner.store.root / STATE_CHECKPOINT_DIR).path), *columns
    )


def views(start_seq: int, *users_and_times: tuple) -> list[tuple]:
    return numbered(
        [(user_id, 1, 1, "pv", epoch_s) for user_id, epoch_s in users_and_times],
        start_seq,
    )


def test_order_deadlines_match_batch_report_for_on_time_rows(spark, tmp_path):
    runner = IncrementalJobRunner(
        spark, tmp_path, OrderDeadlines(limit_s=4, wait_s=3), ALL_TIME
    )
    event_types = {"fail": "create", "success": "pay", "FAIL": "pay"}
    rows = [
        (seq, order_id, event_types.get(state), "", epoch_s)
        for seq, order_id, _, state, epoch_s in drifting_logs()[LOGINS]
    ]
    runner.deliver_in_pieces([rows], 3)
    on_time_df = ORDERS.load(spark, runner.data_dir).join(
        runner.store.read("late"), "seq", "left_anti"
    )
    result_df = runner.result()
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        outcomes(on_time_df, limit_s=4), *result_df.columns
    )
    assert len(
        set(collect_sorted_rows(result_df, "result_state"))
    ) == 4 and runner.table("late")
    assert read_job_state(runner, stateVarName="alarm") == []


def test_click_limiter_keeps_one_counter_per_key_until_midnight(spark, tmp_path):
    def make_clicks(start_seq: int, *users_and_offsets: tuple) -> list[tuple]:
        rows = [
            (user_id, 1, "north", "", MIDNIGHT + offset)
            for user_id, offset in users_and_offsets
        ]
        return numbered(rows, start_seq)

    runner = IncrementalJobRunner(
        spark, tmp_path, AdClickLimiter(cap=2, window_s=600), ALL_TIME
    )
    state_options = {"operatorId": 1, "stateVarName": "counter"}
    runner.deliver(
        make_clicks(
            1, (7, -400), (7, -410), (7, -420), (7, -430), (8, -350), (None, -340)
        )
    )
    assert read_job_state(runner, "key.user_id", "value.n", **state_options) == [
        (7, 3),
        (8, 1),
    ]
    assert runner.table("blacklist", "user_id", "seq", "warning_msg") == [
        (7, 3, "click over 2times.")
    ]
    assert runner.table("counts") == []

    null_timestamp_row = (30, 8, 1, "north", "", None)
    runner.deliver(
        [*make_clicks(10, (7, -300), (8, -301), (7, 0), (8, -1)), null_timestamp_row]
    )
    assert read_job_state(runner, "key.day_end", "value.n", **state_options) == [
        (MIDNIGHT + DAY, 1)
    ]
    assert runner.table("blacklist", "seq") == [(3,)]
    assert runner.table("counts") == [
        ("north", MIDNIGHT - 300, 4, 2),
        ("north", MIDNIGHT, 5, 3),
    ]
    assert runner.table("late", "seq", "reason") == [
        (11, "missed a window"),
        (13, "expired"),
    ]
    assert runner.table("rejects", "seq", "reason") == [(30, "missing epoch_s")]


def test_state_holds_only_pending_payments_and_match_deletes_timer(spark, tmp_path):
    runner = IncrementalJobRunner(
        spark, tmp_path, PaymentVerdicts(before_s=3, after_s=60), ALL_TIME
    )
    payments = [
        (1, 1, "pay", "a", 100),
        (2, 2, "pay", "b", 100),
        (3, 3, "pay", "c", 170),
    ]
    runner.deliver(payments, [(1, "d", "card", 110)])
    assert read_job_state(runner, "key.tx_id", stateVarName="memory") == [
        ("a",),
        ("b",),
    ]
    assert read_job_state(runner, "key.tx_id", stateVarName="left") == [("c",)]
    assert read_job_state(runner, "key.tx_id", stateVarName="right") == [("d",)]

    runner.deliver(
        [(4, 4, "create", "", 180)], [(2, "a", "card", 111), (3, "", "card", 125)]
    )
    assert runner.table("matches", "side", "seq", "partner_seq") == [
        ("pay", 1, 2),
        ("receipt", 2, 1),
    ]
    assert runner.table("unmatched_receipts", "tx_id") == [("",), ("d",)]
    timers = read_job_state(
        runner, "key.tx_id", "expiration_timestamp_ms", readRegisteredTimers=True
    )
    assert timers == [("b", 161_000), ("c", 171_000)]

    runner.deliver(
        [(5, 5, "create", "", 221)], [(4, "", "card", 164), (5, "b", "card", 160)]
    )
    assert runner.table("unmatched_pays", "tx_id") == [("b",)]
    assert runner.table("rejects", "seq", "status") == [(5, "late")]


def test_reorder_buffer_stays_small_during_brute_force_attack(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, LoginPatterns(), ALL_TIME)
    runner.deliver(numbered([(7, "a", "fail", 100 + i // 500) for i in range(5000)]))
    buffered_rows = read_job_state(
        runner, "list_element.epoch_s", "list_element.n_hits", stateVarName="waiting"
    )
    assert buffered_rows == [
        (epoch_s, n_hits) for epoch_s in range(106, 110) for n_hits in (1, 1, 498)
    ]
    assert read_job_state(runner, "value.recent_s", stateVarName="memory") == [
        ([105, 105],)
    ]
    bursts_df = runner.result().filter("pattern = 'burst'")
    assert collect_sorted_rows(bursts_df, "seq", "warning_msg") == [
        (seq, "login fail in 2s for 1500 times") for seq in (1, 1501)
    ]


def test_bitmaps_of_closed_windows_are_evicted_from_state(spark, tmp_path):
    runner = IncrementalJobRunner(
        spark, tmp_path, ClosingVisitorBitmaps(size_log2=16), ALL_TIME
    )
    runner.deliver(
        views(
            1, *((user_id, hour * HOUR) for hour in range(40) for user_id in range(50))
        )
    )
    assert runner.table("counts", "cnt") == [(50,)] * 39
    assert read_job_state(runner, "key.window_end", operatorId=1) == [(40 * HOUR,)]


def test_by_batch_cutoff_lags_like_watermark_without_data_loss(spark, tmp_path):
    runner = IncrementalJobRunner(
        spark, tmp_path, VisitorTicker(by_batch=True), ALL_TIME
    )
    runner.deliver(views(1, (1, HOUR + 5), (2, 10)))
    runner.deliver(views(3, (3, 20), (4, HOUR), (1, HOUR + 9)))
    assert runner.table("steps", "seq", "cnt") == [(1, 1), (2, 1), (4, 2)]
    assert runner.table("late", "seq") == [(3,)]
    assert runner.table("counts") == [("uv", HOUR, 1), ("uv", 2 * HOUR, 2)]
    assert read_job_state(runner, "key.window_end") == [(2 * HOUR,)] * 2


def test_event_times_outside_watermark_range_are_counted_exactly(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, VisitorTicker(), ALL_TIME)
    far_future_s = MAX_EPOCH_S - 2 * HOUR
    runner.deliver(views(1, (1, -9000)))
    runner.deliver(views(2, (1, -9000), (2, -9000), (1, far_future_s)))
    runner.deliver(
        views(5, (1, far_future_s), (2, far_future_s), (3, MAX_EPOCH_S)), final=True
    )
    assert runner.table("steps", "seq", "cnt") == [(1, 1), (3, 2), (4, 1), (6, 2)]
    assert runner.table("rejects", "seq", "reason") == [(7, "bad time")]


@pytest.mark.parametrize(
    "failure", ["before the handover", "after the tables are written"]
)
def test_failure_between_queries_preserves_exactly_once_output(
    spark, tmp_path, monkeypatch, failure
):
    def fail(*_: object) -> None:
        raise OSError("made up for the test")

    def fail_after_write(commit) -> None:
        if commit.changed("steps"):
            fail()

    runner = IncrementalJobRunner(spark, tmp_path, VisitorTicker(), ALL_TIME)
    write_logs(Path(runner.data_dir), {BEHAVIOR: views(1, (1, 10), (2, 11))})
    stream = BEHAVIOR.stream(spark, BEHAVIOR.path_in(runner.data_dir))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        if failure == "before the handover":
            patch.setattr(relay.Location, "rename", fail)
        runner.job.catch_up(
            Store(spark, runner.store.root.path, ALL_TIME, fail_after_write), [stream]
        )
    runner.deliver(views(3, (2, 12), (3, 13)))
    assert runner.table("steps", "seq", "cnt") == [(1, 1), (2, 2), (4, 3)]


def test_batch_is_not_lost_when_stateful_query_is_stopped(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, VisitorTicker(), ALL_TIME)
    write_logs(Path(runner.data_dir), {BEHAVIOR: views(1, (1, 10))})
    stream = BEHAVIOR.stream(spark, BEHAVIOR.path_in(runner.data_dir))
    store = runner.store
    with pytest.raises(StreamingQueryException, match="was stopped"):
        with runner.job.following(store) as follower:
            spark.streams.active[0].stop()
            runner.job.start(store, [stream], follower=follower).awaitTermination()
    runner.deliver(views(2, (1, 11), (2, 12)))
    assert runner.table("steps", "seq", "cnt") == [(1, 1), (3, 2)]


def test_running_job_ingests_new_text_files_and_allows_concurrent_reads(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "output"))
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    options = [
        "--text",
        f"behavior={log_dir}",
        "--output",
        store.root.path,
        "--trigger-s",
        "1",
    ]
    job_future = ThreadPoolExecutor().submit(main, ["run", "visitor-ticker", *options])
    deadline = time.monotonic() + 300
    try:
        for n_visitors in (1, 2):
            (log_dir / "_unfinished").write_text(
                f"1,1,1,pv,10\n{n_visitors},1,1,pv,11\n"
            )
            (log_dir / "_unfinished").rename(log_dir / f"{n_visitors}.log")
            expected = [("uv", HOUR, n_visitors)]
            while (
                "counts" not in store.table_names
                or collect_sorted_rows(store.read("counts")) != expected
            ):
                assert time.monotonic() < deadline and not job_future.done()
                time.sleep(0.5)
    finally:
        for query in spark.streams.active:
            query.stop()
    job_future.exception(timeout=60)
    assert not spark.streams.active


def test_empty_logs_produce_empty_tables(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, PaymentVerdicts(), ALL_TIME)
    runner.deliver([], [], final=True)
    assert runner.result().count() == 0
