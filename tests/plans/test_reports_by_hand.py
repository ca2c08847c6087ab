"""Hand-computed report results, covering both sides of each boundary. All events are synthetic."""

from datetime import date
from eventlens.plans.ads import reports as ads
from eventlens.plans.logins import reports as logins
from eventlens.plans.marketing import reports as marketing
from eventlens.plans.orders import reports as orders
from eventlens.plans.pages import visits
from eventlens.plans.payments import reports as payments
from eventlens.plans.shoppers import reports as shoppers
from eventlens.plans.traffic.crawlers import CrawlerTraffic
from eventlens.sources.logs import (
    ACCESS,
    AD_CLICKS,
    BEHAVIOR,
    MARKETING,
    ORDERS,
    RECEIPTS,
)
from tests.plans.test_boundaries import make_login_log, make_order_log
from tests.support import MIDNIGHT, frame, make_log_df, collect_sorted_rows


def make_behavior_log(spark, *specs: str):
    """Build a behavior log with one user, item and category per spec.

    In a spec, ``pv@3`` is a view at second 3.
    """
    events = [
        (i, *token.split("@")) for i, spec in enumerate(specs) for token in spec.split()
    ]
    return make_log_df(
        spark, BEHAVIOR, [(i, i, i, action, int(ts)) for i, action, ts in events]
    )


def test_settlement(spark):
    pay_times = {1: 899, 2: 900, 3: 10, 4: 10, 5: 10}
    events = [(order, "create", None, 0) for order in range(6)]
    events += [
        (order, "pay", f"t{order}", epoch_s) for order, epoch_s in pay_times.items()
    ]
    events += [(5, "pay", "", 9), (9, "pay", "t1", 899)]
    receipts = [("t1", "card", 896), ("t1", "wallet", 896), ("t2", "card", 905)]
    receipts += [
        ("t3", "card", 6),
        ("t4", "card", 16),
        ("t5", "card", 10),
        ("", "card", 9),
    ]
    result = payments.build_order_settlement(
        make_log_df(spark, ORDERS, events), make_log_df(spark, RECEIPTS, receipts)
    )
    assert collect_sorted_rows(result) == [
        (0, 0, None, None, None, None, "unpaid"),
        (1, 0, 899, "t1", 896, "card", "settled"),
        (2, 0, 900, "t2", 905, "card", "settled late"),
        (3, 0, 10, "t3", None, None, "no receipt"),
        (4, 0, 10, "t4", None, None, "no receipt"),
        (5, 0, 9, None, None, None, "no receipt"),
    ]


def test_receipt_lags(spark):
    payments_df = make_log_df(
        spark, ORDERS, [(1, "pay", "t", 100), (1, "refund", "t", 200)]
    )
    receipts = [("t", "card", epoch_s) for epoch_s in (96, 97, 105, 106)]
    receipts += [("t", "tie", 150), ("t", "next", 151), ("other", None, 100)]
    assert collect_sorted_rows(
        payments.receipt_lags(payments_df, make_log_df(spark, RECEIPTS, receipts))
    ) == [
        (None, 1, 1, 0, 0, 0, None, None),
        ("card", 4, 0, 1, 2, 1, -3, 6),
        ("next", 1, 0, 1, 0, 0, -49, -49),
        ("tie", 1, 0, 0, 0, 1, 50, 50),
    ]


def test_purchase_funnel(spark):
    log = make_behavior_log(
        spark,
        "pv@1 fav@1 buy@1",
        "pv@1 buy@2 cart@2",
        "cart@1 pv@1 buy@2",
        "cart@1 buy@2 PV@0",
    )
    assert collect_sorted_rows(shoppers.purchase_funnel(log)) == [
        (0, 1, 1, 1),
        (1, 1, 1, 0),
        (2, 1, 0, 0),
    ]


def test_abandoned_carts(spark):
    log = make_behavior_log(
        spark, "cart@0 cart@5 buy@86399", "cart@0 buy@86400", "buy@1 cart@1"
    )
    assert collect_sorted_rows(
        shoppers.find_abandoned_carts(log), "user_id", "expired"
    ) == [(1, True), (2, False)]


def test_channel_buyers(spark):
    installs = [
        (0, "install", "web", 5000),
        (0, "INSTALL", None, 5000),
        (0, "INSTALL", "a", 5001),
    ]
    installs += [(1, "INSTALL", None, 5001), (2, "CLICK", "web", 0)]
    purchases = make_behavior_log(spark, "buy@4 buy@5 buy@5", "buy@5 BUY@9", "buy@9")
    result = marketing.channel_buyers(
        frame(spark, MARKETING.schema, installs), purchases
    )
    assert collect_sorted_rows(result) == [(None, 1, 0, 0), ("web", 1, 1, 2)]


def test_takeover_suspects(spark):
    log = make_login_log(
        spark, "f0 f1 f90 s94", "f0 f1 f2 s7", "f0 f1 s2", "s0 f1 f1 f2 f3 s3 s4"
    )
    columns = ("user_id", "epoch_s", "n_fails", "first_fail_s", "known_ip")
    result = collect_sorted_rows(logins.detect_account_takeovers(log), *columns)
    assert result == [(0, 94, 3, 0, False), (3, 3, 4, 1, True)]


def test_purchase_attribution(spark):
    clicks = [
        (0, 1, "", "", 0),
        (0, 2, "", "", 0),
        (0, None, "", "", 5),
        (1, 3, "", "", 0),
    ]
    purchases = make_behavior_log(spark, "buy@-1 buy@0 buy@3600 buy@3601")
    result = ads.purchase_attribution(purchases, make_log_df(spark, AD_CLICKS, clicks))
    assert collect_sorted_rows(result, "epoch_s", "ad_id", "delay_s") == [
        (-1, None, None),
        (0, 2, 0),
        (3600, 2, 3600),
        (3601, None, None),
    ]


def test_clicks_with_users_blocked(spark):
    day_end = MIDNIGHT - 1
    clicks = [(7, 2, "before", "", day_end), *[(7, 1, "spree", "", day_end)] * 101]
    clicks += [(7, None, "after", "", day_end), (7, 1, "after", "", MIDNIGHT)]
    clicks += [(8, 1, "at cap", "", day_end)] * 100 + [
        (None, 1, "no user", "", day_end)
    ] * 101
    assert collect_sorted_rows(
        ads.clicks_with_users_blocked(make_log_df(spark, AD_CLICKS, clicks))
    ) == [
        (date(2025, 5, 30), "after", 0, 1),
        (date(2025, 5, 30), "at cap", 100, 0),
        (date(2025, 5, 30), "before", 1, 0),
        (date(2025, 5, 30), "no user", 101, 0),
        (date(2025, 5, 30), "spree", 100, 1),
        (date(2025, 5, 31), "after", 1, 0),
    ]


def test_open_orders_by_minute(spark):
    log = make_order_log(spark, "c0 c500", "c60 p180", "c61 p181", "p60 c60", "p0")
    expected = dict.fromkeys(range(0, 900, 60), 1) | {60: 2, 120: 3, 180: 2}
    assert dict(collect_sorted_rows(orders.open_orders_by_minute(log))) == expected


def make_access_log(spark, *specs: str):
    """Build an access log with one IP per spec: ``a@3`` is a request for page a at second 3."""
    events = [
        (str(i), *token.split("@"))
        for i, spec in enumerate(specs)
        for token in spec.split()
    ]
    return make_log_df(
        spark, ACCESS, [(ip, "-", int(ts), "GET", url) for ip, url, ts in events]
    )


def test_visit_ends_only_when_inactivity_gap_exceeds_thirty_minutes(spark):
    stats = visits.visit_stats(
        make_access_log(spark, "a@0 b@1800 a@1810 a@3611", "b@5 c.js@6")
    )
    assert collect_sorted_rows(stats) == [
        ("a", 3, 2, 2, 2, 1, 1800.0),
        ("b", 2, 2, 1, 1, 1, 10.0),
    ]


def test_page_path_counts_once_per_visit_and_requires_min_support(spark):
    log = make_access_log(
        spark, "a@0 a@1 b@2 a@3 b@4", "a@0 b@1 a@2", "a@0 b@1 a@1802", "c@0", "c@0"
    )
    assert collect_sorted_rows(
        visits.mine_frequent_page_paths(log, min_visits=1, one_visit_in=3)
    ) == [
        (2, 1, "a > b", 3),
        (2, 2, "b > a", 2),
        (3, 1, "a > b > a", 2),
    ]
    assert collect_sorted_rows(
        visits.mine_frequent_page_paths(log, 1, one_visit_in=2), "path"
    ) == [("a > b",)]


def test_crawler_detection_requires_twenty_active_hours_in_one_local_day(spark, store):
    hours_by_user = {1: range(20), 2: range(-1, 19), None: range(24)}
    views = [
        (user, 1, 1, "PV", MIDNIGHT + 3600 * hour)
        for user, hours in hours_by_user.items()
        for hour in hours
    ]
    result = CrawlerTraffic().run(store, make_log_df(spark, BEHAVIOR, views))
    assert collect_sorted_rows(store.read("crawlers")) == [(1, date(2025, 5, 31), 20)]
    assert collect_sorted_rows(result)[:2] == [
        (MIDNIGHT, 0, 0, 1, 1),
        (MIDNIGHT + 3600, 1, 1, 2, 1),
    ]
    assert [store.read(name).count() for name in ("crawler_views", "kept_views")] == [
        20,
        44,
    ]
