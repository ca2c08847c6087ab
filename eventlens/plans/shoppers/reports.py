"""Shopper reports built from the behavior log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import DAY, local_day, saturating_add_seconds
from eventlens.operators.baskets import top_cooccurring_items
from eventlens.operators.rows import filter_not_null, sums
from eventlens.operators.sequences import with_is_followed
from eventlens.operators.skew import salted_join
from eventlens.operators.timeline import EVENT_ORDER
from eventlens.plans.behavior import ACTIONS, action_counts, is_action


def purchase_funnel(behavior: DataFrame) -> DataFrame:
    """Count the user-item pairs that reach each funnel stage in order, per category.

    The stages are view (``viewed``), add to cart or favourite (``marked``), and buy (``bought``).
    """
    funnel_keys = ["user_id", "item_id", "category_id"]
    events = filter_not_null(behavior, *funnel_keys, "epoch_s").withColumn(
        "at", F.struct(*EVENT_ORDER)
    )

    def aggregate_by_keys(df: DataFrame, **aggregations: Column) -> DataFrame:
        return df.groupBy(*funnel_keys).agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )

    purchases = aggregate_by_keys(events.filter(is_action("buy")), last_buy=F.max("at"))
    purchase_intents = aggregate_by_keys(
        salted_join(
            events.filter(is_action("cart", "fav")),
            purchases,
            funnel_keys,
            "seq",
            "left",
        ),
        last_mark=F.max("at"),
        last_mark_before_buy=F.max(
            F.when(F.col("at") < F.col("last_buy"), F.col("at"))
        ),
    )
    return (
        aggregate_by_keys(events.filter(is_action("pv")), first_view=F.min("at"))
        .join(purchase_intents, funnel_keys, "left")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("viewed"),
            F.count_if(F.col("first_view") < F.col("last_mark")).alias("marked"),
            F.count_if(F.col("first_view") < F.col("last_mark_before_buy")).alias(
                "bought"
            ),
        )
    )


def find_abandoned_carts(behavior: DataFrame, within_s: int = DAY) -> DataFrame:
    """Return cart additions not followed by a purchase of the item within ``within_s`` seconds.

    ``expired`` indicates whether that interval has elapsed as of the latest event.
    """
    events = filter_not_null(behavior, "user_id", "item_id", "epoch_s").drop(
        "category_id"
    )
    is_expired = (
        F.col("epoch_s")
        <= events.agg(saturating_add_seconds(F.max("epoch_s"), -within_s)).scalar()
    )
    return (
        with_is_followed(
            events,
            ["user_id", "item_id"],
            is_action("cart"),
            is_action("buy"),
            within_s,
        )
        .filter(~F.col("is_followed"))
        .select("seq", "user_id", "item_id", "epoch_s", is_expired.alias("expired"))
    )


def build_user_profiles(behavior: DataFrame) -> DataFrame:
    """Return each user's activity counts, first and last event times, and top category."""
    events = filter_not_null(behavior, "user_id", "epoch_s")
    category_sort_key = F.when(
        F.isnotnull("category_id"), F.struct(-F.col("n_events"), "category_id")
    )
    activity = (
        events.groupBy("user_id", "category_id")
        .agg(
            *action_counts(),
            F.count("*").alias("n_events"),
            F.min("epoch_s").alias("first_s"),
            F.max("epoch_s").alias("last_s"),
        )
        .groupBy("user_id")
        .agg(
            *sums(*ACTIONS),
            F.min("first_s").alias("first_s"),
            F.max("last_s").alias("last_s"),
            F.min(category_sort_key)["category_id"].alias("top_category_id"),
        )
    )
    distinct_counts = events.groupBy("user_id").agg(
        F.count_distinct(local_day()).alias("active_days"),
        F.count_distinct("item_id").alias("n_items"),
    )
    return activity.join(distinct_counts, "user_id").select(
        "user_id",
        *ACTIONS,
        "first_s",
        "last_s",
        "active_days",
        "n_items",
        "top_category_id",
    )


def find_copurchased_items(behavior: DataFrame, n: int = 5) -> DataFrame:
    """For each item, return the ``n`` other items with the most buyers in common."""
    purchases = filter_not_null(behavior.filter(is_action("buy")), "user_id", "item_id")
    item_pairs = top_cooccurring_items(
        purchases.select("user_id", "item_id").toDF("basket", "item"), n
    )
    return item_pairs.select(
        F.col("item").alias("item_id"),
        "row_num",
        F.col("other_item").alias("other_item_id"),
        F.col("baskets").alias("buyers"),
    )
