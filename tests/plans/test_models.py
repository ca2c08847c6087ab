"""Evaluate the trained models against simple baselines on a holdout day."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.functions.time import DAY, local_day
from eventlens.plans.ads.fraud import ClickFraudScores
from eventlens.plans.shoppers import propensity, segments
from eventlens.plans.shoppers.recommendations import ItemRecommendations
from eventlens.plans.traffic.forecast import TrafficForecast
from eventlens.sources.logs import AD_CLICKS, BEHAVIOR
from tests.support import MIDNIGHT, connect_duckdb, make_log_df, collect_sorted_rows


@pytest.fixture
def behavior(spark, shop_dir):
    return BEHAVIOR.load(spark, shop_dir)


@pytest.fixture
def with_other_last_day(behavior):
    """Return the behavior log with most of the last day's rows dropped and earlier days intact."""
    last_day = behavior.agg(F.max(local_day())).first()[0]
    return behavior.where((local_day() < last_day) | (F.xxhash64("seq") > 2**62))


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~labels).sum()
    )


def test_recommendations_exclude_seen_items_and_beat_popularity_baseline(
    store, behavior, shop_dir
):
    db = connect_duckdb(shop_dir)
    db.register("recommended", ItemRecommendations().run(store, behavior).toArrow())
    db.execute("""
        CREATE TABLE acts AS
        SELECT user_id, item_id, (epoch_s + 28800) // 86400 AS day, day = max(day) OVER () AS test
        FROM behavior_events
        WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND user_id + item_id + epoch_s IS NOT NULL;
        CREATE TABLE seen AS SELECT DISTINCT user_id, item_id FROM acts WHERE NOT test;
        CREATE TABLE popular AS
        FROM (SELECT DISTINCT user_id FROM seen)
        CROSS JOIN (SELECT item_id, count(*) AS users FROM seen GROUP BY item_id)
        ANTI JOIN seen USING (user_id, item_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY users DESC, item_id) <= 10;
        """)

    def count_rows(query: str) -> int:
        return len(db.sql(query).fetchall())

    hits, baseline_hits = (
        count_rows(f"SELECT DISTINCT user_id FROM {table} NATURAL JOIN acts WHERE test")
        for table in ("recommended", "popular")
    )
    in_order = "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) = row_num"
    assert hits >= 1.1 * baseline_hits
    assert collect_sorted_rows(store.read("quality")) == [(hits, baseline_hits)]
    unseen_sql = "SELECT user_id, item_id FROM recommended EXCEPT FROM seen"
    assert (
        count_rows(unseen_sql)
        == count_rows("FROM recommended")
        == count_rows("FROM popular")
    )
    assert count_rows(f"FROM recommended QUALIFY {in_order}") == count_rows(
        "FROM popular"
    )


def test_recommendations_match_exhaustive_scoring_with_saved_model(
    store, behavior, shop_dir
):
    job = ItemRecommendations()
    db = connect_duckdb(shop_dir)
    recommended = collect_sorted_rows(job.run(store, behavior))
    events = job.prepare(behavior)
    db.register(
        "seen", events.where(F.col("day") < events.agg(F.max("day")).scalar()).toArrow()
    )
    for name in ("tastes", "shelves"):
        db.register(name, store.read(name).toArrow())
    expected = db.sql("""
        WITH scores AS (
            SELECT user_id, item_id, sum(taste * appeal) AS score
            FROM tastes JOIN shelves USING (shelf) ANTI JOIN seen USING (user_id, item_id)
            GROUP BY ALL
        )
        SELECT user_id, row_number() OVER in_order AS row_num, item_id, score FROM scores
        WINDOW in_order AS (PARTITION BY user_id ORDER BY score DESC, item_id)
        QUALIFY row_num <= 10
        """)
    assert recommended == sorted(expected.fetchall())
    seen_pools_sql = "SELECT user_id, shelf FROM seen JOIN shelves USING (item_id)"
    assert not db.sql(
        f"{seen_pools_sql} EXCEPT SELECT user_id, shelf FROM tastes"
    ).fetchall()


def test_recommends_remaining_items_when_user_has_seen_nearly_all(spark, store):
    history = [(1, item, None, "pv", 0) for item in range(1500)]
    history += [(2, item, 9, "buy", 0) for item in (0, 2000, 2001)]
    log = make_log_df(spark, BEHAVIOR, [*history, (3, 5000, 9, "pv", DAY)])
    recommended = collect_sorted_rows(
        ItemRecommendations(n=3).run(store, log), "user_id", "item_id"
    )
    assert recommended == [(1, 2000), (1, 2001), (2, 1), (2, 2), (2, 3)]


def test_propensity_beats_past_purchases_baseline_without_leakage(
    store, behavior, with_other_last_day
):
    scores = propensity.PurchasePropensity().run(store, behavior).toPandas()
    auc = area_under_curve(scores.score, scores.bought)
    assert auc >= area_under_curve(scores.past_buys, scores.bought)
    assert 0.5 <= scores.score.mean() / scores.bought.mean() <= 2
    assert store.read("quality").first().auc == pytest.approx(auc, abs=0.005)
    assert propensity.load_model(store).numFeatures == len(propensity.FEATURES)

    rescored = propensity.PurchasePropensity().run(store, with_other_last_day)
    assert dict(collect_sorted_rows(rescored, "user_id", "score")) == pytest.approx(
        dict(zip(scores.user_id, scores.score)), abs=1e-9
    )


def test_propensity_trains_on_single_day(spark, store):
    behavior = BEHAVIOR.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    two_days = behavior.where(
        local_day() >= behavior.agg(F.max(local_day()) - 1).first()[0]
    )
    scores = propensity.PurchasePropensity().run(store, two_days).toPandas()
    auc, baseline = (
        area_under_curve(predictor, scores.bought)
        for predictor in (scores.score, scores.past_buys)
    )
    assert (
        auc >= baseline - 0.01
        and 0.5 <= scores.score.mean() / scores.bought.mean() <= 2
    )


def test_forecast_uses_full_history(spark, store):
    def get_peak_forecast(old_views: int) -> float:
        days = [*range(6)] * old_views + [40] + [41] * 9 + [42]
        log = make_log_df(
            spark, BEHAVIOR, [(7, 1, 1, "pv", MIDNIGHT + day * DAY) for day in days]
        )
        return max(collect_sorted_rows(TrafficForecast().run(store, log), "forecast"))[
            0
        ]

    assert (
        get_peak_forecast(old_views=3),
        get_peak_forecast(old_views=7),
    ) == pytest.approx((3, 7))


def test_forecast_beats_previous_day_baseline_without_leakage(
    store, behavior, with_other_last_day, shop_dir
):
    forecasts = collect_sorted_rows(TrafficForecast().run(store, behavior))
    hourly = connect_duckdb(shop_dir).sql("""
        SELECT category_id, (epoch_s // 3600 + 1) * 3600, count(*) FROM behavior_events
        WHERE lower(behavior) = 'pv' AND category_id + epoch_s IS NOT NULL GROUP BY ALL
        """)
    views = {(category, end): cnt for category, end, cnt in hourly.fetchall()}
    mae = np.mean([abs(forecast - actual) for _, _, forecast, actual in forecasts])
    baseline_mae = np.mean(
        [abs(views.get((c, end - DAY), 0) - cnt) for c, end, _, cnt in forecasts]
    )
    assert len(forecasts) == 24 * len({category for category, _ in views})
    assert all(row[2] >= 0 and row[3] == views.get(row[:2], 0) for row in forecasts)
    assert mae <= 0.95 * baseline_mae
    assert tuple(store.read("quality").first()) == pytest.approx((mae, baseline_mae))

    rerun_forecasts = collect_sorted_rows(
        TrafficForecast().run(store, with_other_last_day)
    )
    assert [row[:3] for row in rerun_forecasts] == [row[:3] for row in forecasts]


def test_segments_beat_view_quartile_baseline_on_inertia(spark, store, behavior):
    assignments = segments.UserSegments().run(store, behavior)
    users = collect_sorted_rows(
        assignments.join(segments.build_activity_features(behavior), "user_id")
    )
    users.sort(key=lambda user: (user[2][0], user[0]))
    labels = np.array([user[1] for user in users])
    points = np.array([user[2] for user in users])

    def compute_inertia(clusters: list[np.ndarray]) -> float:
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    clusters = [points[labels == segment] for segment in range(4)]
    distances = np.stack(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters]
    )
    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    assert compute_inertia(clusters) <= compute_inertia(np.array_split(points, 4))

    new_user_features = segments.build_activity_features(
        make_log_df(spark, BEHAVIOR, [(-1, 1, 1, "pv", None)])
    )
    assert collect_sorted_rows(
        segments.assign_segments(new_user_features, store.read("centres"))
    ) == [(-1, 0)]


def test_click_burst_below_cap_is_flagged_as_suspect(spark, store, behavior, shop_dir):
    # Inject a synthetic click burst from a user with no shop activity.
    burst = [(-1, 1, "north", "", MIDNIGHT + s) for s in range(0, 360, 6)]
    clicks = AD_CLICKS.load(spark, shop_dir).union(make_log_df(spark, AD_CLICKS, burst))
    scores = ClickFraudScores().run(store, clicks, behavior).toPandas()
    injected = scores[scores.user_id == -1].iloc[0]
    assert (
        injected.n_clicks,
        injected.top_minute_clicks,
        injected.clicks_per_action,
    ) == (60, 10, 60)
    assert injected.is_suspect and scores.is_suspect.mean() < 0.02
    assert area_under_curve(scores.score, scores.is_over_cap) > 0.99
    assert not scores.duplicated(["user_id", "day"]).any()
