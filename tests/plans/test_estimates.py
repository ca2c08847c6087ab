"""Check that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from eventlens import catalog
from eventlens.functions.time import DAY
from eventlens.plans.items.queries import hot_items_approx
from eventlens.plans.items.reports import find_heavy_hitters
from eventlens.plans.orders.queries import pay_delay_quantiles
from eventlens.plans.traffic import queries as traffic
from eventlens.plans.traffic.jobs import BitmapVisitors, NewVisitors, SketchVisitors
from tests.support import connect_duckdb, collect_sorted_rows

LOCAL_DAY = "CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE)"
VISITS = (
    "behavior_events WHERE lower(behavior) = 'pv' AND user_id + epoch_s IS NOT NULL"
)


def views(spark, first_user: int, n_users: int, epoch_s: int = 0):
    return spark.range(first_user, first_user + n_users).selectExpr(
        "id AS seq", "id AS user_id", "'pv' AS behavior", f"{epoch_s}L AS epoch_s"
    )


def assert_close(estimates: list[tuple], exact: list[tuple]) -> None:
    assert {row[:-1]: row[-1] for row in estimates} == pytest.approx(
        {row[:-1]: row[-1] for row in exact}, rel=0.05, abs=3
    )
    assert len(estimates) == len(exact)


def test_hourly_visitor_estimates(spark, shop_dir):
    exact_sql = f"SELECT (epoch_s // 3600 + 1) * 3600, count(DISTINCT user_id) FROM {VISITS} GROUP BY 1"
    estimates = collect_sorted_rows(traffic.unique_visitors_approx(spark, shop_dir))
    assert_close(estimates, connect_duckdb(shop_dir).sql(exact_sql).fetchall())


def test_large_sketches_with_overlapping_users_merge(spark, store):
    SketchVisitors().run(store, views(spark, 0, 200_000))
    estimates = SketchVisitors().run(store, views(spark, 100_000, 200_000))
    assert_close(collect_sorted_rows(estimates), [(3600, 300_000)])
    assert store.read("counts").select(F.length("sketch")).first()[0] < 17_000


def test_small_bitmap_saturates(spark, store):
    assert collect_sorted_rows(
        BitmapVisitors(size_log2=7).run(store, views(spark, 0, 5000)), "cnt"
    ) == [(128,)]


def test_category_reach(spark, shop_dir):
    exact_sql = f"""
        SELECT category_id, {LOCAL_DAY} AS day, count(DISTINCT user_id)
        FROM {VISITS} AND category_id IS NOT NULL GROUP BY CUBE (category_id, day)
    """
    estimates = collect_sorted_rows(traffic.category_reach_rollup(spark, shop_dir))
    assert_close(estimates, connect_duckdb(shop_dir).sql(exact_sql).fetchall())


def test_new_visitors(spark, shop_dir):
    exact = sorted(
        connect_duckdb(shop_dir)
        .sql(catalog.plain_sql(traffic.traffic_daily))
        .fetchall()
    )
    estimates = collect_sorted_rows(traffic.new_visitors_approx(spark, shop_dir))
    for (day, _, visitors, new_visitors), estimate in zip(
        exact, estimates, strict=True
    ):
        assert estimate[:2] == (day, visitors)
        assert new_visitors - max(3, 0.02 * new_visitors) <= estimate[2] <= new_visitors


def test_visitor_state_persists_across_runs_as_filters_grow(spark, store):
    NewVisitors("1970-01-01").run(store, views(spark, 0, 30_000))
    NewVisitors("1970-01-02").run(store, views(spark, 20_000, 110_000, DAY))
    late_views = views(spark, 0, 9, DAY)
    daily_counts = NewVisitors("1970-01-03").run(
        store, late_views.union(views(spark, 0, 40_000, 2 * DAY))
    )
    _, visitors, new_visitors = zip(*collect_sorted_rows(daily_counts))
    assert len(store.notes["filter_sizes"]) == 2
    assert visitors == (30_000, 110_000, 40_000)
    assert (
        new_visitors[0] == 30_000
        and 98_000 <= new_visitors[1] <= 100_000
        and new_visitors[2] == 0
    )


def test_day_accepts_visits_until_explicitly_closed(spark, store):
    first_batch = views(spark, 0, 100).union(views(spark, 50, 1, DAY))
    NewVisitors("1970-01-01").run(
        store, first_batch.union(views(spark, 7, 1, 99 * DAY))
    )
    NewVisitors().run(store, views(spark, 51, 499, DAY))
    daily_counts = NewVisitors("1970-01-02").run(store, views(spark, 500, 550, DAY))
    assert [row[1:] for row in collect_sorted_rows(daily_counts)] == [
        (100, 100),
        (1000, 950),
        (1, 0),
    ]
    assert collect_sorted_rows(store.read("open_visits"), "user_id") == [(7,)]


def test_many_visitors_on_open_days_do_not_saturate_filter(spark, store):
    NewVisitors("1970-01-01").run(store, views(spark, 0, 10))
    large_batch = views(spark, 10, 400_000, DAY).union(
        views(spark, 500_000, 10_000, 2 * DAY)
    )
    assert (
        9_800
        <= collect_sorted_rows(NewVisitors().run(store, large_batch))[2][2]
        <= 10_000
    )


def test_heavy_hitters(spark, shop_dir):
    exact = connect_duckdb(shop_dir).sql(f"""
        SELECT {LOCAL_DAY} AS day, item_id, count(*), sum(count(*)) OVER (PARTITION BY day)
        FROM behavior_events WHERE behavior = 'pv' AND item_id + epoch_s IS NOT NULL
        GROUP BY day, item_id
        """)
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(hot_items_approx(spark, shop_dir))
    }
    for day, item_id, cnt, day_views in exact.fetchall():
        if (day, item_id) in reported:
            estimate, total = reported.pop((day, item_id))
            assert total == day_views and cnt >= 0.003 * day_views
            assert abs(estimate - cnt) <= 0.002 * day_views
        else:
            assert cnt < 0.005 * day_views
    assert not reported


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item_id = F.expr(
        "CASE WHEN seq % 1000 < 5 THEN -1 WHEN seq % 1000 < 7 THEN -2 ELSE seq END"
    )
    ((item, cnt),) = collect_sorted_rows(
        find_heavy_hitters(views(spark, 0, 300_000).withColumn("item_id", item_id)),
        "item_id",
        "cnt",
    )
    assert item == -1 and abs(cnt - 1500) <= 600


def test_pay_delay_quantiles(spark, shop_dir):
    exact = connect_duckdb(shop_dir).sql(f"""
        SELECT {LOCAL_DAY}, list_sort(list(pay_s - epoch_s))
        FROM (
            SELECT
                min(epoch_s) FILTER (WHERE event_type = 'pay') AS pay_s,
                min(epoch_s) FILTER (WHERE event_type = 'create') AS epoch_s
            FROM order_events WHERE order_id IS NOT NULL GROUP BY order_id
        )
        WHERE pay_s >= epoch_s GROUP BY 1 ORDER BY 1
        """)
    result = collect_sorted_rows(pay_delay_quantiles(spark, shop_dir))
    for (day, delays), row in zip(exact.fetchall(), result, strict=True):
        assert row[:2] == (day, len(delays))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            assert estimate in delays
            assert bisect_left(delays, estimate) <= (quantile + 0.005) * len(delays) + 1
            assert (
                bisect_right(delays, estimate) >= (quantile - 0.005) * len(delays) - 1
            )
