"""Stateful sliding-window counts, and rankings emitted on window close or updated incrementally.

Entries are ranked by ``cnt`` descending, then by key ascending.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.rows import top_n, null_safe_semi_join
from eventlens.operators.windows import Windows, per_window
from eventlens.sinks.store import Table
from eventlens.streaming.event_time import with_deadline_event_time

# Streaming queries don't support ROW_NUMBER. A window's top N is contained in the top N of its hash
# buckets, so a two-stage aggregation ranks it without collecting all of its keys in one group.
FINAL_RANKING_SQL = """
WITH bucket_leaders AS (
    SELECT
        ts,
        window_end,
        slice(sort_array(collect_list(struct(-cnt AS minus_cnt, key))), 1, {n}) AS leaders
    FROM {counts}
    GROUP BY ts, window_end, pmod(xxhash64(key), {n_buckets})
),
window_leaders AS (
    SELECT window_end, slice(sort_array(flatten(collect_list(leaders))), 1, {n}) AS leaders
    FROM bucket_leaders
    GROUP BY ts, window_end
)
SELECT window_end, CAST(place + 1 AS BIGINT) AS row_num, entry.key, -entry.minus_cnt AS cnt
FROM window_leaders LATERAL VIEW posexplode(leaders) AS place, entry
"""


def aggregate_open_windows(
    spans_df: DataFrame, key: str, windows: Windows
) -> DataFrame:
    """Sum ``cnt`` per key and window, keeping state until the watermark reaches ``window_end``."""
    exploded_df = with_deadline_event_time(per_window(spans_df, windows), "window_end")
    return exploded_df.groupBy("ts", "window_end", key).agg(F.sum("cnt").alias("cnt"))


def compute_final_top_n(
    counts_df: DataFrame, key: str, n: int, n_buckets: int
) -> DataFrame:
    """Return each window's top ``n`` keys, emitted in append mode by the batch that closes it."""
    counts_df = counts_df.withColumnRenamed(key, "key")
    ranked_df = counts_df.sparkSession.sql(
        FINAL_RANKING_SQL, counts=counts_df, n=n, n_buckets=n_buckets
    )
    return ranked_df.withColumnRenamed("key", key)


def update_top_n(
    changed_df: DataFrame, rankings_table: Table, key: str, n: int
) -> DataFrame:
    """Return updated rankings for only the windows that appear in ``changed_df``.

    Counts only increase, so an unranked key whose count is unchanged can't enter the top ``n``.
    """
    order_by = [F.desc("cnt"), key]
    candidates_df = rankings_table.commit.cached(
        top_n(changed_df, ["window_end"], order_by, n)
    )
    stored_df = null_safe_semi_join(
        rankings_table.near(candidates_df), candidates_df, ["window_end"]
    )
    merged_df = (
        candidates_df.unionByName(stored_df)
        .groupBy("window_end", key)
        .agg(F.max("cnt").alias("cnt"))
    )
    return top_n(merged_df, ["window_end"], order_by, n).select(
        "window_end", "row_num", key, "cnt"
    )
