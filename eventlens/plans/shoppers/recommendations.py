"""Item recommendations from a weighted mixture of global and per-category popularity.

A candidate pool (``shelf``) holds the items of one category or of the whole catalogue. An item's
popularity (``appeal``) is its share of the pool's per-item distinct user counts. Each user has an
affinity (``taste``) for the global pool and for every category they have interacted with. An item's
score is affinity times popularity, summed over the global pool and the item's category pool.

Both pools rank items by user count, so an item is outranked by every unseen item ahead of it in
either pool. The exact top N can therefore be found in a prefix of each of the user's pools, and the
cost scales with the interaction history rather than with users times items.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div, local_day
from eventlens.job import Job
from eventlens.operators.rows import filter_not_null, top_n, union_all
from eventlens.operators.skew import Salting, find_hot_keys, salted_join
from eventlens.operators.timeline import Timeline
from eventlens.plans.behavior import is_action
from eventlens.session import get_shuffle_partitions
from eventlens.sinks.store import Commit
from eventlens.sources.logs import BEHAVIOR

# Implicit feedback weight of each action type.
ACTION_WEIGHTS = {"pv": 1, "cart": 3, "fav": 3, "buy": 5}

# ID of the pool containing all items. Category IDs are 32-bit, so they cannot collide with it.
GLOBAL_POOL_ID = 1 << 32

_GLOBAL_POOL_INTEREST = 5.0
_RANKS_PER_ROW = 32


def compute_interest_scores(history: DataFrame) -> DataFrame:
    """Compute ``interest`` per user and item, log-scaled to dampen repeated interactions."""
    weight = sum(
        F.when(is_action(action), value).otherwise(0)
        for action, value in ACTION_WEIGHTS.items()
    )
    return history.groupBy("user_id", "item_id").agg(
        F.min("category_id").alias("category_id"),
        F.log1p(F.sum(weight)).alias("interest"),
    )


def build_item_catalogue(user_items: DataFrame) -> DataFrame:
    """Return each item's user count (``users``) and most common non-null ``category_id``."""
    category_sort_key = F.when(
        F.isnotnull("category_id"), F.struct(-F.col("count"), "category_id")
    )
    return (
        user_items.groupBy("item_id", "category_id")
        .count()
        .groupBy("item_id")
        .agg(
            F.min(category_sort_key)["category_id"].alias("category_id"),
            F.sum("count").alias("users"),
        )
    )


def build_candidate_pools(items: DataFrame) -> DataFrame:
    """Rank each pool's items, with in-pool (``appeal``) and global (``shop_appeal``) popularity."""
    pool_items = _assign_candidate_pools(items).withColumn(
        "minus_users", -F.col("users")
    )
    ranked = (
        Timeline.of(pool_items, ["shelf"], ["minus_users", "item_id"])
        .numbered("place")
        .rows
    )
    totals = pool_items.groupBy("shelf").agg(F.sum("users").alias("total"))
    pool_popularity = (F.col("users") / F.col("total")).alias("appeal")
    global_popularity = (F.col("users") / items.agg(F.sum("users")).scalar()).alias(
        "shop_appeal"
    )
    with_totals = Salting(pool_items, ["shelf"], "item_id").join(ranked, totals)
    return with_totals.select(
        "shelf", "place", "item_id", pool_popularity, global_popularity
    )


def compute_user_affinities(user_items: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the affinity (``taste``) and seen item count (``n_seen``) per user and pool.

    Each row also includes the user's affinity for the global pool (``shop_taste``).
    """
    categories = items.select("item_id", "category_id")
    categorized = salted_join(
        user_items.drop("category_id"), categories, ["item_id"], "user_id"
    )
    category_interest = F.round(F.sum("interest"), 6)
    interest = F.when(
        F.col("shelf") == GLOBAL_POOL_ID, _GLOBAL_POOL_INTEREST
    ).otherwise(category_interest)
    total_interest = F.round(F.sum("interest").over(Window.partitionBy("user_id")), 6)
    return (
        _assign_candidate_pools(categorized)
        .groupBy("user_id", "shelf")
        .agg(interest.alias("interest"), F.count("*").alias("n_seen"))
        .withColumn("taste", F.col("interest") / total_interest)
        .withColumn("shop_taste", _GLOBAL_POOL_INTEREST / total_interest)
        .drop("interest")
    )


def recommend(
    affinities: DataFrame, pools: DataFrame, seen_items: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` items for each user, excluding ``seen_items``.

    The first ``n_seen + n`` items of a pool include at least ``n`` unseen items, so the score at
    that rank in any pool is a lower bound on the user's top ``n`` scores. Pools are joined in
    chunks of consecutive ranks, and only items that meet the highest bound are shuffled. For users
    with very long histories, the chunks are distributed across tasks.
    """
    # A candidate found only in the global pool either has no category score or can't make the top n.
    category_score = F.when(
        F.col("shelf") != GLOBAL_POOL_ID, F.col("taste") * F.col("appeal")
    )
    score = F.col("shop_taste") * F.col("shop_appeal") + F.zeroifnull(category_score)
    max_rank = F.col("n_seen") + n
    cutoffs = affinities.withColumn("place", max_rank)
    cutoffs = salted_join(cutoffs, pools, ["shelf", "place"], "user_id", "left")
    threshold = F.zeroifnull(F.max(score).over(Window.partitionBy("user_id")))
    with_threshold = cutoffs.select(*affinities.columns, threshold.alias("bar"))

    chunk_items = F.collect_list(
        F.struct("place", "item_id", "appeal", "shop_appeal")
    ).alias("stock")
    chunks = pools.groupBy(
        "shelf", floor_div("place", _RANKS_PER_ROW).alias("row")
    ).agg(chunk_items)
    chunk_id = F.explode(F.sequence(F.lit(0), floor_div(max_rank, _RANKS_PER_ROW)))
    scores = (
        Salting(affinities.withColumn("row", chunk_id), ["shelf", "row"], "user_id")
        .join(with_threshold.withColumn("row", chunk_id), chunks)
        .select(*with_threshold.columns, F.inline("stock"))
        .filter((F.col("place") <= max_rank) & (score >= F.col("bar")))
        .select("user_id", "item_id", score.alias("score"))
    )
    return _top_unseen_items(scores, seen_items, n).select(
        "user_id", "row_num", "item_id", "score"
    )


@dataclass(frozen=True)
class ItemRecommendations(Job):
    """Recommend unseen items, holding out the log's last day to count hits.

    Tables: recommendations, tastes and shelves (the model), quality (vs. a popularity baseline).
    """

    inputs = (BEHAVIOR,)
    result_table = "recommendations"
    report_table = "quality"

    n: int = 10

    def prepare(self, behavior: DataFrame) -> DataFrame:
        events = filter_not_null(
            behavior.filter(is_action(*ACTION_WEIGHTS)), "user_id", "item_id", "epoch_s"
        )
        return events.select("*", local_day())

    def update(self, df: DataFrame, commit: Commit) -> None:
        test_day = F.date_from_unix_date(
            F.lit(df.agg(F.unix_date(F.max("day"))).first()[0])
        )
        user_items = commit.cached(
            compute_interest_scores(df.filter(F.col("day") < test_day))
        )
        affinities = commit.table("tastes")
        pools = commit.table("shelves")
        items = commit.cached(build_item_catalogue(user_items))
        affinities.replace(compute_user_affinities(user_items, items))
        pools.replace(build_candidate_pools(items))
        recommendations = commit.table("recommendations")
        recommendations.replace(
            recommend(affinities.read(), pools.read(), user_items, self.n)
        )

        holdout = (
            df.filter(F.col("day") == test_day).select("user_id", "item_id").distinct()
        )
        holdout = commit.cached(holdout)
        global_affinities = affinities.read().filter(F.col("shelf") == GLOBAL_POOL_ID)
        global_affinities = global_affinities.join(
            holdout.select("user_id").distinct(), "user_id"
        )
        recs_by_method = {
            "hits": recommendations.read(),
            "baseline_hits": recommend(
                global_affinities, pools.read(), user_items, self.n
            ),
        }
        hits = union_all(
            recs.withColumn("method", F.lit(method))
            for method, recs in recs_by_method.items()
        ).join(holdout, ["user_id", "item_id"])
        commit.table("quality").replace(
            hits.select("method", "user_id")
            .distinct()
            .agg(
                *(
                    F.count_if(F.col("method") == method).alias(method)
                    for method in recs_by_method
                )
            )
        )


def _top_unseen_items(scores: DataFrame, seen_items: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` unseen items by maximum score, with only one full shuffle."""
    combined = union_all(
        [scores, seen_items.select("user_id", "item_id", F.lit(True).alias("is_seen"))]
    )
    hot_keys = find_hot_keys(seen_items, ["user_id"], ["item_id"])
    combined = hot_keys.with_part(combined, "part") if hot_keys else combined
    partition_by = ["user_id", "part"] if hot_keys else ["user_id"]
    order_by = [F.desc("score"), "item_id"]
    unseen = (
        combined.repartition(get_shuffle_partitions(combined), *partition_by)
        .groupBy(*partition_by, "item_id")
        .agg(F.max("score").alias("score"), F.max("is_seen").alias("is_seen"))
        .filter(F.isnull("is_seen"))
    )
    return top_n(
        top_n(unseen, partition_by, order_by, n) if hot_keys else unseen,
        ["user_id"],
        order_by,
        n,
    )


def _assign_candidate_pools(df: DataFrame) -> DataFrame:
    pool_id = F.explode(
        F.array(F.col("category_id").cast("bigint"), F.lit(GLOBAL_POOL_ID))
    )
    return filter_not_null(df.withColumn("shelf", pool_id), "shelf")
