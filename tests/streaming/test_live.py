"""Tests for the intermediate output and failure recovery of live jobs. All data is synthetic."""

import time
from collections import Counter
from pathlib import Path

import pytest

from eventlens.plans.ads.jobs import CappedAdClicks
from eventlens.plans.items.jobs import HotItems, HotItemsSql
from eventlens.plans.logins.jobs import (
    LoginFailBursts,
    LoginFailPairs,
    LoginFailRunsOnTime,
)
from eventlens.plans.orders.jobs import OrderOutcomes, OrderPayChecks, OrderStatus
from eventlens.plans.payments.jobs import ReconcilePayments
from eventlens.plans.shoppers.jobs import UserSessions
from eventlens.plans.traffic.jobs import PageViews
from eventlens.sources.logs import BEHAVIOR
from tests.support import (
    MIDNIGHT,
    IncrementalJobRunner,
    numbered,
    collect_sorted_rows,
    write_logs,
)

PAGE_VIEW_ROW = (1, 7, 1, 1, "pv", 0)


def test_partially_failed_batch_is_counted_once(spark, tmp_path, monkeypatch):
    def update_then_fail(self, batch_df, commit):
        original_update(self, batch_df, commit)
        raise OSError("lost the disk")

    runner = IncrementalJobRunner(spark, tmp_path, PageViews())
    original_update = PageViews.update
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the disk"
    ):
        patch.setattr(PageViews, "update", update_then_fail)
        runner.deliver([PAGE_VIEW_ROW, (2, 7, 1, 1, "pv", None)])
    runner.deliver([])
    assert runner.table("counts") == [("pv", 3600, 1)]
    assert runner.table("rejects") == [(2, None, "missing epoch_s")]


def test_replayed_batch_is_counted_once(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, PageViews())
    runner.deliver([PAGE_VIEW_ROW])
    # Simulate a crash between the job's own commit and Spark's checkpoint commit.
    for commit_file in Path(runner.store.root.path, "_stream", "commits").iterdir():
        commit_file.unlink()
    runner.deliver([PAGE_VIEW_ROW])
    assert runner.table("counts") == [("pv", 3600, 2)]

    with pytest.raises(ValueError, match=r"written with PageViews\(window_s=3600\)"):
        IncrementalJobRunner(spark, tmp_path, PageViews(window_s=60)).deliver(
            [PAGE_VIEW_ROW]
        )


def test_tables_are_readable_while_job_runs(spark, store, tmp_path):
    input_path = BEHAVIOR.path_in(write_logs(tmp_path, {BEHAVIOR: [PAGE_VIEW_ROW]}))
    query = PageViews().start(store, [BEHAVIOR.stream(spark, input_path)], trigger_s=1)
    try:
        while query.isActive and not store.table_names:
            time.sleep(0.2)
        assert (
            collect_sorted_rows(store.read("counts")) == [("pv", 3600, 1)]
            and query.isActive
        )
    finally:
        query.stop()


def test_empty_log_directory_produces_empty_tables(spark, store, tmp_path):
    (tmp_path / "log").mkdir()
    PageViews().catch_up(
        store, [BEHAVIOR.stream(spark, str(tmp_path / "log"))], final=True
    )
    assert collect_sorted_rows(PageViews().result(store)) == []


def test_input_after_final_run_raises(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, PageViews())
    runner.deliver([PAGE_VIEW_ROW], final=True)
    with pytest.raises(Exception, match="more input came after the final run"):
        runner.deliver([PAGE_VIEW_ROW])


def test_malformed_message_is_quarantined_once_without_failing_job(spark, tmp_path):
    lines = ["1,2,3,pv,0", "1,2,3,pv", f"1,2,3,pv,{2**63 - 1}"]
    messages = [(offset, 0, line, 0) for offset, line in enumerate(lines)]
    runner = IncrementalJobRunner(spark, tmp_path, HotItems(window_s=300))
    runner.deliver(messages * 2)
    assert runner.table("rankings") == [(300, 1, 2, 1)]
    assert runner.table("rejects", "msg_offset", "reason") == [
        (1, "too few fields"),
        (2, "bad time"),
    ]
    assert "NO 1: 商品ID = 2 热门度 = 1" in runner.table("leaderboards", "report")[0][0]


def test_ranking_changelog_records_inserts_and_retractions(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, HotItemsSql(window_s=300, n=1))
    runner.deliver([PAGE_VIEW_ROW])
    runner.deliver(numbered([(7, 2, 1, "pv", 5)] * 2, start=2))
    changes = runner.table("changes", "version", "is_add", "item_id", "cnt")
    assert changes == [(1, True, 1, 1), (2, False, 1, 1), (2, True, 2, 2)]


def test_late_click_pushes_counted_click_over_cap(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, CappedAdClicks(window_s=300, cap=1))
    runner.deliver([(1, 7, 1, "north", "", 20), (2, 7, 1, "north", "", 30)])
    runner.deliver([(3, 7, 1, "south", "", 10)])
    assert runner.table("counts") == [("south", 300, 1)]
    assert runner.table("blacklist", "seq") == [(1,)]


def test_late_successful_login_retracts_warning(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, LoginFailPairs())
    runner.deliver(
        numbered(
            [
                (user_id, "a", "fail", epoch_s)
                for user_id in (7, 8)
                for epoch_s in (3598, 3600)
            ]
        )
    )
    runner.deliver([(5, 7, "a", "success", 3599)])
    assert runner.table("warnings", "user_id") == [(8,)]


def test_late_failed_login_shifts_only_later_burst_windows(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, LoginFailBursts(), period_s=4)
    runner.deliver(
        numbered(
            [(7, "a", "fail", epoch_s) for epoch_s in range(2, 22) if epoch_s != 11]
        )
    )
    runner.deliver([(99, 7, "a", "fail", 11)])
    span_columns = ("first_fail_s", "last_fail_s")
    assert runner.table("warnings", *span_columns) == [
        (start, start + 2) for start in range(2, 20, 3)
    ]
    assert runner.table("warnings_waiting", *span_columns) == [(20, 21)]


def test_on_time_warnings_wait_for_out_of_order_events_and_are_final(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, LoginFailRunsOnTime(n=2))
    runner.deliver(
        numbered([(7, "a", "fail", 0), (7, "a", "fail", 2), (8, "a", "fail", 5)])
    )
    assert runner.table("warnings") == []
    runner.deliver([(4, None, "a", "fail", 6), (5, 7, "a", "success", 1)])
    assert runner.table("warnings", "seq") == [(2,)] and runner.table(
        "late", "seq"
    ) == [(5,)]


def test_order_times_out_when_other_orders_advance_event_time(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, OrderPayChecks())
    runner.deliver([(1, 1, "create", None, 0), (2, 2, "create", None, 0)])
    assert runner.table("timeouts") == [] and len(runner.table("timeouts_waiting")) == 2
    runner.deliver([(3, 3, "modify", None, 900), (4, 2, "pay", "t", 899)])
    assert runner.table("timeouts", "order_id") == [(1,)] and runner.table(
        "paid", "order_id"
    ) == [(2,)]
    assert runner.table("timeouts_waiting") == []


def test_late_payment_appends_retraction_of_emitted_timeout(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, OrderOutcomes(wait_s=10))
    runner.deliver(
        numbered(
            [
                (order_id, "create", None, epoch_s)
                for order_id, epoch_s in [(1, 0), (1, 50), (2, 500)]
            ]
        )
    )
    assert runner.table("problems") == []
    runner.deliver([(4, 2, "pay", "t", 600), (5, 3, "modify", None, 911)])
    assert runner.table("problems") == [(1, 1, 900, "timeout", True, 2)]
    runner.deliver([(6, 1, "pay", "t", 100), (7, 2, "create", None, 400)], final=True)
    assert runner.table("problems") == [
        (1, 1, 900, "timeout", False, 3),
        (1, 1, 900, "timeout", True, 2),
    ]
    assert runner.table("successes", "seq", "is_add", "version") == [
        (4, True, 2),
        (6, True, 3),
    ]
    assert collect_sorted_rows(runner.result(), "seq") == [(4,), (6,)]


def test_far_future_event_does_not_time_out_paid_order(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, OrderOutcomes())
    runner.deliver(
        [(1, 9, "modify", None, MIDNIGHT * 1000), (2, 1, "create", None, MIDNIGHT - 1)]
    )
    runner.deliver([(3, 1, "pay", "t", MIDNIGHT + 4)], final=True)
    assert collect_sorted_rows(runner.result()) == [
        (3, 1, MIDNIGHT + 4, "payed successfully")
    ]


def test_late_create_event_moves_order_from_problems_to_successes(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, OrderStatus())
    runner.deliver([(1, 1, "pay", "t", 3700), (2, 2, "create", None, 3700)])
    runner.deliver([(3, 1, "create", None, 3500)])
    assert runner.table("successes") == [(1, 3500, 3700, "payed successfully")]
    assert runner.table("problems") == [(2, 3700, None, "timeout")]


def test_late_payment_rematches_only_later_rows(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, ReconcilePayments(), period_s=6)
    payments = [
        (epoch_s, 1, "pay", "t", epoch_s)
        for epoch_s in range(1, 29, 2)
        if epoch_s != 13
    ]
    runner.deliver(
        payments, [(epoch_s, "t", "card", epoch_s) for epoch_s in range(2, 30, 2)]
    )
    assert (15, 14) in runner.table("matches", "pay_s", "receipt_s")
    runner.deliver([(99, 1, "pay", "t", 13)], [])
    assert Counter(
        collect_sorted_rows(runner.result().selectExpr("status", "receipt_s - pay_s"))
    ) == {("matched-pays", 1): 14}


def test_payment_is_unmatched_only_after_receipt_event_time_advances(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, ReconcilePayments())
    runner.deliver(
        [(1, 1, "pay", "a", 100), (2, 2, "pay", "b", 101), (3, 3, "pay", "c", 999)], []
    )
    assert runner.table("unmatched_pays") == []
    runner.deliver([], [(1, "other", "card", 106)])
    assert runner.table("unmatched_pays", "tx_id") == [("a",)]
    assert runner.table("unmatched_receipts", "tx_id") == [("other",)]


def test_late_event_merges_two_sessions(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, UserSessions())
    runner.deliver(
        numbered([(7, 1, 1, "pv", epoch_s) for epoch_s in (0, 3600, 5400, 7200, 9001)])
    )
    runner.deliver([(9, 7, 1, 1, "buy", 1800)])
    assert runner.table("sessions") == [(7, 0, 7200, 5, 4, 1), (7, 9001, 9001, 1, 1, 0)]
