import pytest
from pyspark.sql import functions as F

from eventlens.operators import baskets, graphs, joins
from eventlens.operators.rows import null_safe_semi_join
from eventlens.operators.skew import Salting, grid_join, salted_join, with_group_total
from eventlens.session import checkpointed
from tests.support import frame, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, small_parts, how):
    keys = ["hot", "hot", "missing", None]
    rows = [(seq, key) for seq, key in enumerate(keys * 40 + ["cold"])]
    left = frame(spark, "seq bigint, key string", rows)
    lookup = frame(
        spark, "key string, value int", [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)]
    )
    salted = salted_join(left, lookup, ["key"], "seq", how)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        left.join(lookup, "key", how)
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one key, with AQE and auto-broadcast off."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session.range(300_000).selectExpr("id", "greatest(id, 99999) AS key")


def count_rows_per_partition(df) -> list[int]:
    return [
        size
        for (size,) in collect_sorted_rows(
            df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]


def test_group_total_distributes_hot_key_across_partitions(skewed):
    totals_df = with_group_total(skewed, "key", F.count("*").alias("size"), "id")
    hot_key_df = totals_df.withColumn("task", F.spark_partition_id()).filter(
        "size = 100000"
    )
    sizes = [
        size
        for (size,) in collect_sorted_rows(hot_key_df.groupBy("task").count(), "count")
    ]
    assert sum(sizes) == 100_000 and len(sizes) >= 3


def test_salted_semi_join_distributes_hot_key_across_partitions(skewed):
    sizes = count_rows_per_partition(
        null_safe_semi_join(
            skewed, skewed.select("key").distinct(), ["key"], salted=True
        )
    )
    assert sum(sizes) == 300_000 and max(sizes) < 90_000


@pytest.mark.parametrize("burst_side", [0, 1], ids=["left", "right"])
def test_interval_join_distributes_hot_key_with_identical_timestamps(
    skewed, burst_side
):
    burst = skewed.selectExpr("key", "id AS seq", "9L AS epoch_s")
    sides = [burst.filter("seq >= 99999")] * 2
    sides[burst_side] = burst
    pairs = checkpointed(joins.interval_join(*sides, "key", joins.Tolerance(3, 5)))
    sizes = count_rows_per_partition(pairs.filter("key = 99999"))
    assert pairs.count() == 300_000 and sum(sizes) == 100_000 and max(sizes) < 50_000


def test_grid_join_matches_plain_join(spark, small_parts):
    rows = [(seq % 50, key) for seq, key in enumerate(["hot", "hot", None] * 30)]
    left = frame(
        spark, "seq bigint, key string", [*rows, (1, "cold"), (2, "only left")]
    )
    right = frame(
        spark, "value bigint, key string", [*rows[:20], (3, "cold"), (4, "only right")]
    )
    assert collect_sorted_rows(grid_join(left, right, ["key"])) == collect_sorted_rows(
        left.join(right, "key")
    )


@pytest.fixture
def unevenness_of_joins(monkeypatch) -> list[float]:
    """Record the skew ratio (max / mean rows per non-empty partition) of each salted join."""

    def spy_join(*args, join=Salting.join):
        sizes = count_rows_per_partition(joined := checkpointed(join(*args)))
        skew_ratios.append(max(sizes) * len(sizes) / sum(sizes))
        return joined

    skew_ratios = []
    monkeypatch.setattr(Salting, "join", spy_join)
    return skew_ratios


def test_page_rank_limits_skew_from_high_in_degree_node(skewed, unevenness_of_joins):
    edges = skewed.toDF("source", "target").withColumn("weight", F.lit(1))
    graphs.page_rank(skewed.select("id").toDF("node"), edges, 0.85, iterations=1)
    assert len(unevenness_of_joins) == 4 and max(unevenness_of_joins) < 2.2


def test_cooccurrence_limits_skew_from_item_in_every_basket(
    skewed, unevenness_of_joins
):
    baskets.top_cooccurring_items(
        skewed.selectExpr("id % 100000 AS basket", "key AS item"), 1
    )
    assert len(unevenness_of_joins) == 3 and max(unevenness_of_joins) < 2.2
