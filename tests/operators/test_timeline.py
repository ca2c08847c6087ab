import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from eventlens.operators.timeline import (
    Timeline,
    preceding_max,
    previous_non_null,
    total,
    next_non_null,
)
from tests.support import frame, collect_sorted_rows

SCHEMA = "seq bigint, key string, epoch_s bigint, value bigint"


@pytest.mark.parametrize("keys", [["key"], []])
def test_split_hot_keys_match_sequential_scan(spark, small_parts, keys):
    rng = random.Random(1)
    rows = [
        (seq, rng.choice(["hot", "hot", None, f"k{seq}"]), rng.randrange(5), value)
        for seq in range(150)
        for value in [rng.choice([None, None, None, rng.randrange(-9, 9)])]
    ]
    expected = []
    get_key = (lambda row: str(row[1])) if keys else (lambda row: "")
    for _, group in groupby(
        sorted(rows, key=lambda row: (get_key(row), row[2], row[0])), get_key
    ):
        seqs, _, _, values = zip(*group)
        for index, seq in enumerate(seqs):
            preceding = [value for value in values[:index] if value is not None]
            following = [value for value in values[index + 1 :] if value is not None]
            lags = [
                values[index - offset] if offset <= index else None
                for offset in range(1, 8)
            ]
            running = [
                (preceding or [None])[-1],
                (following or [None])[0],
                max(preceding, default=None),
            ]
            expected.append((seq, *running, sum(preceding), *lags))

    value = F.col("value")
    lag_names = [f"lag_{offset}" for offset in range(1, 8)]
    timeline = Timeline.of(frame(spark, SCHEMA, rows), keys)
    scanned = timeline.scan(
        a=previous_non_null(value),
        b=next_non_null(value),
        c=preceding_max(value),
        d=total(value),
    )
    result_df = scanned.lagged(value, lag_names).rows
    assert timeline.is_cut
    assert collect_sorted_rows(
        result_df, "seq", "a", "b", "c", "d", *lag_names
    ) == sorted(expected)


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    is_hot = F.col("id") < 100_000
    df = session.range(300_000).select(
        F.col("id").alias("seq"),
        F.when(is_hot, -1).otherwise(F.col("id")).alias("key"),
        F.lit(0).alias("epoch_s"),
    )
    numbered_df = Timeline.of(df, ["key"]).numbered("n").rows.filter("key = -1")
    partition_stats = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("n") != F.col("seq") + 1).alias("wrong"),
    )
    sizes, mismatch_counts = zip(*collect_sorted_rows(partition_stats, "rows", "wrong"))
    assert sum(sizes) == 100_000 and not any(mismatch_counts)
    assert len(sizes) >= 3


def test_unskewed_keys_use_plain_window(spark):
    df = spark.range(50_000).selectExpr(
        "id AS seq", "id div 10 AS key", "id AS epoch_s"
    )
    assert not Timeline.of(df, ["key"]).is_cut
