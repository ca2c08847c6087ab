import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators import sequences
from tests.support import frame, numbered, collect_sorted_rows

COLUMNS = ("key", "start_s", "seq", "last_s", "n_events", "ended_seq")


def reference_waits(events: list[tuple], length_s: int) -> list[tuple]:
    windows = []
    for seq, key, opens, epoch_s in sorted(
        events, key=lambda row: (row[1], row[3], row[0])
    ):
        window = windows[-1] if windows else [None] * 6
        if window[0] == key and window[5] is None and epoch_s <= window[1] + length_s:
            window[3:] = (
                (epoch_s, window[4] + 1, None) if opens else (*window[3:5], seq)
            )
        elif opens:
            windows.append([key, epoch_s, seq, epoch_s, 1, None])
    return sorted(map(tuple, windows))


@pytest.mark.parametrize(
    "length_s, waits_per_block", [(0, 2), (2, 1), (2, 3), (9, 2), (2, 512)]
)
def test_timer_windows_continue_across_block_boundaries(
    spark, monkeypatch, length_s, waits_per_block
):
    monkeypatch.setattr(sequences, "_WAITS_PER_BLOCK", waits_per_block)
    rng = random.Random(length_s)
    keys = rng.choices([1, 1, 1, 2], k=600)
    rows = [(key, int(rng.random() > 0.01), rng.randint(-150, 150)) for key in keys]
    events = frame(
        spark, "seq bigint, key int, opens int, epoch_s bigint", numbered(rows)
    )
    result_df = sequences.build_timer_windows(
        events, "key", F.col("opens") == 1, length_s
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == reference_waits(
        numbered(rows), length_s
    )


def test_long_streak_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    per_second_df = session.range(100_000).selectExpr(
        "7 AS streak", "6 * id AS epoch_s", "id AS seq", "1 AS n_events"
    )
    starts_df = sequences._with_timer_starts(per_second_df, 2).filter(
        "start_s = epoch_s"
    )
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            starts_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(sizes) == 100_000 and max(sizes) < 20_000
