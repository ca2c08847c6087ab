"""Hand-worked cases on the edges of each rule. All events are made up for the tests."""

from eventlens.operators.windows import per_window
from eventlens.plans.ads import reports as ads
from eventlens.plans.items import reports as items
from eventlens.plans.logins import reports as logins
from eventlens.plans.orders import reports as orders
from eventlens.plans.payments import reports as payments
from eventlens.sources.logs import ACCESS, AD_CLICKS, BEHAVIOR, LOGINS, ORDERS, RECEIPTS
from tests.support import MIDNIGHT, make_log_df, collect_sorted_rows

SPAN_COLUMNS = ("user_id", "first_fail_s", "last_fail_s")


def make_login_log(spark, *user_specs: str):
    """Build a login log with one user per spec: ``f2`` is a failure at second 2, ``s3`` a success."""
    rows = [
        (user_id, "a", {"f": "fail", "s": "success"}[attempt[0]], int(attempt[1:]))
        for user_id, attempts in enumerate(user_specs)
        for attempt in attempts.split()
    ]
    return make_log_df(spark, LOGINS, rows)


def make_order_log(spark, *order_specs: str):
    """Build an order log with one order per spec: ``c0`` is a create at second 0, ``p9`` a payment."""
    rows = [
        (order_id, {"c": "create", "p": "pay"}[event[0]], None, int(event[1:]))
        for order_id, events in enumerate(order_specs)
        for event in events.split()
    ]
    return make_log_df(spark, ORDERS, rows)


def test_hot_items_breaks_ties_by_id_and_matches_views_case_sensitively(spark):
    views = [(7, item, 1, "pv", 0) for item in (6, 5, 4, 3, 2, 1)] + [
        (7, 6, 1, "PV", 0)
    ]
    first_window = items.hot_items(make_log_df(spark, BEHAVIOR, views)).filter(
        "window_end = 300"
    )
    assert collect_sorted_rows(first_window, "row_num", "item_id") == [
        (n, n) for n in range(1, 6)
    ]


def test_click_cap_resets_at_local_midnight(spark):
    clicks = make_log_df(
        spark, AD_CLICKS, [(7, 1, "", "", MIDNIGHT + s) for s in range(-4, 1)]
    )
    verdicts = collect_sorted_rows(ads.verdicts(clicks, cap=2), "seq", "passed")
    assert [passed for _, passed in verdicts] == [True, True, False, False, True]
    warnings = ads.blacklist(clicks, cap=2)
    assert collect_sorted_rows(warnings, "seq", "warning_msg") == [
        (3, "click over 2times.")
    ]


def test_time_limit_is_inclusive_for_pairs_and_exclusive_for_patterns(spark):
    log = make_login_log(spark, "f0 f2", "f0 s1 f2", "f1 f0", "f0 f3")
    assert collect_sorted_rows(logins.detect_failure_pairs(log), *SPAN_COLUMNS) == [
        (0, 0, 2),
        (2, 0, 1),
    ]
    assert collect_sorted_rows(
        logins.detect_failure_runs(log, n=2, within_s=2), *SPAN_COLUMNS
    ) == [(2, 0, 1)]


def test_each_pattern_step_has_its_own_condition(spark):
    steps = [logins.is_failure(), ~logins.is_failure()]
    log = make_login_log(spark, "f0 s1", "s0 f1", "f0 f1")
    assert collect_sorted_rows(
        logins.match_login_pattern(log, steps, within_s=2), *SPAN_COLUMNS
    ) == [(0, 0, 1)]


def test_failure_runs_can_overlap(spark):
    log = make_login_log(spark, "f0 f1 f2 f3", "f0 f1 f5")
    assert collect_sorted_rows(logins.detect_failure_runs(log), *SPAN_COLUMNS) == [
        (0, 0, 2),
        (0, 1, 3),
    ]


def test_failure_window_never_extends_and_is_cancelled_by_success(spark):
    log = make_login_log(spark, "f0 f1 f2 f3 f4", "f0 f1 s2", "f0 s1 f1 f3 s4")
    assert collect_sorted_rows(
        logins.detect_failure_bursts(logins.build_failure_windows(log)),
        *SPAN_COLUMNS,
        "warning_msg",
    ) == [
        (0, 0, 2, "login fail in 2s for 3 times"),
        (0, 3, 4, "login fail in 2s for 2 times"),
        (2, 1, 3, "login fail in 2s for 2 times"),
    ]


def test_payment_must_follow_creation_and_precede_deadline(spark):
    log = make_order_log(spark, "c0 p899", "c0 p900", "c0 c10 p20", "p5 c5", "p0")
    assert collect_sorted_rows(
        orders.check_pay_deadlines(log), "order_id", "result_state"
    ) == [
        (0, "payed"),
        (1, "timeout 900000"),
        (2, "payed"),
        (2, "payed"),
        (3, "timeout 905000"),
    ]


def test_order_status_uses_full_event_history(spark):
    log = make_order_log(spark, "c0 p899", "c0 p900", "p0 c5", "p0", "c0")
    assert collect_sorted_rows(
        orders.with_status(orders.get_order_milestones(log)), "order_id", "result_state"
    ) == [
        (0, "payed successfully"),
        (1, "payed but already timeout"),
        (2, "payed successfully"),
        (3, "payed but not found created log"),
        (4, "timeout"),
    ]


def test_emitted_outcomes_are_not_revised_by_later_events(spark):
    log = make_order_log(spark, "p5 c5", "c0 p900", "c0 c900 p901", "c0 c901 p902")
    assert collect_sorted_rows(
        orders.outcomes(log), "order_id", "decided_s", "result_state"
    ) == [
        (0, 5, "payed successfully"),
        (1, 900, "payed but already timeout"),
        (2, 900, "timeout"),
        (2, 901, "payed but not found created log"),
        (3, 900, "timeout"),
        (3, 902, "payed successfully"),
    ]


def test_receipt_matches_from_three_seconds_before_to_five_after_payment(spark):
    lags = (-4, -3, 5, 6)
    payments_df = make_log_df(
        spark, ORDERS, [(lag, "pay", f"t{lag}", 0) for lag in lags]
    )
    receipts_df = make_log_df(
        spark, RECEIPTS, [(f"t{lag}", "card", lag) for lag in lags]
    )
    assert collect_sorted_rows(
        payments.join_payments_to_receipts(payments_df, receipts_df), "order_id"
    ) == [(-3,), (5,)]
    assert collect_sorted_rows(
        payments.unmatched_payments(payments_df, receipts_df), "order_id"
    ) == [(-4,), (6,)]
    assert collect_sorted_rows(
        payments.unmatched_receipts(payments_df, receipts_df), "epoch_s"
    ) == [(-4,), (6,)]


def test_payments_join_receipts_at_min_and_max_timestamps(spark):
    bounds = (-(2**63), 2**63 - 1)
    payments_df = make_log_df(
        spark, ORDERS, [(1, "pay", "t", epoch_s) for epoch_s in bounds]
    )
    receipts_df = make_log_df(
        spark, RECEIPTS, [("t", "card", epoch_s) for epoch_s in bounds]
    )
    joined_df = payments.join_payments_to_receipts(payments_df, receipts_df)
    assert collect_sorted_rows(joined_df, "pay_seq", "receipt_seq") == [(1, 1), (2, 2)]


def test_reconciliation_uses_each_row_once(spark):
    payments_df = make_log_df(spark, ORDERS, [(1, "pay", "t", 0)])
    receipts_df = make_log_df(
        spark, RECEIPTS, [("t", "card", 1), ("t", "card", 2), (None, "card", 0)]
    )
    assert collect_sorted_rows(
        payments.reconcile(payments_df, receipts_df), "receipt_seq", "pay_seq", "status"
    ) == [
        (1, 1, "matched-pays"),
        (2, None, "unmatched-receipts"),
        (3, None, "unmatched-receipts"),
    ]
