"""Review reports for the risk team. A blind buy is a purchase with no prior view of the item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import local_day
from eventlens.operators.graphs import bipartite_core, with_node_degrees
from eventlens.operators.rows import filter_not_null, union_all
from eventlens.operators.skew import salted_join
from eventlens.plans.ads.reports import DAILY_CAP, daily_click_counts
from eventlens.plans.behavior import is_action
from eventlens.plans.logins.reports import detect_failure_pairs


def fake_order_suspects(behavior: DataFrame, min_buys: int = 3) -> DataFrame:
    """Find users who buy an item at least ``min_buys`` times in one day without a prior view."""
    keys = ["user_id", "item_id"]
    events = filter_not_null(behavior, *keys, "epoch_s")
    first_views = (
        events.filter(is_action("pv"))
        .groupBy(*keys)
        .agg(F.min("epoch_s").alias("viewed_s"))
    )
    return (
        salted_join(events.filter(is_action("buy")), first_views, keys, "seq", "left")
        .filter(F.isnull("viewed_s") | (F.col("epoch_s") < F.col("viewed_s")))
        .groupBy(*keys, local_day())
        .agg(
            F.count("*").alias("blind_buys"),
            F.min("epoch_s").alias("first_s"),
            F.max("epoch_s").alias("last_s"),
        )
        .filter(F.col("blind_buys") >= min_buys)
    )


def fake_order_core(
    behavior: DataFrame, min_items: int = 3, min_users: int = 3
) -> DataFrame:
    """Return the core of the bipartite graph of users and items they bought but never viewed."""
    edges = (
        filter_not_null(behavior.filter(is_action("pv", "buy")), "user_id", "item_id")
        .groupBy("user_id", "item_id")
        .agg(F.bool_and(is_action("buy")).alias("is_blind"))
        .filter("is_blind")
        .drop("is_blind")
    )
    core = bipartite_core(edges, {"user_id": min_items, "item_id": min_users})
    return with_node_degrees(
        core, {"user_id": "items_of_user", "item_id": "users_of_item"}
    )


def daily_user_risk(
    clicks: DataFrame, logins: DataFrame, behavior: DataFrame
) -> DataFrame:
    """Return each day's users with capped ads or login alerts, and their purchase counts that day."""
    rows_by_metric = {
        "capped_ads": daily_click_counts(clicks).filter(F.col("n_clicks") > DAILY_CAP),
        "login_alerts": detect_failure_pairs(logins).select(
            "user_id", local_day("last_fail_s")
        ),
        "buys": filter_not_null(behavior.filter(is_action("buy")), "epoch_s").select(
            "user_id", local_day()
        ),
    }
    combined = union_all(
        filter_not_null(df, "user_id").select(
            "user_id", "day", F.lit(True).alias(metric)
        )
        for metric, df in rows_by_metric.items()
    )
    return (
        combined.groupBy("user_id", "day")
        .agg(*(F.count(metric).alias(metric) for metric in rows_by_metric))
        .filter(F.col("capped_ads") + F.col("login_alerts") > 0)
    )
