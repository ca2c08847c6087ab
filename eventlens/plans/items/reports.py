"""Item rankings and counts from the behavior log."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import HOUR, elapsed_seconds, local_day, window_end
from eventlens.operators.ranking import ITEM_LABEL, leaderboards, window_top_n
from eventlens.operators.rows import filter_not_null, top_n
from eventlens.operators.windows import (
    LAST_HOUR,
    Windows,
    count_runs,
    count_spans,
    window_counts,
)
from eventlens.plans.behavior import is_action

TOP_ITEMS = 5

HOPPING_COUNTS_SQL = """
WITH spans AS (
    SELECT
        item_id,
        try_add(epoch_s, {slide} - pmod(pmod(epoch_s, {slide}) - {size}, {slide})) AS first_end,
        try_add(epoch_s, {size} - pmod(epoch_s, {slide})) AS last_end,
        count(*) AS cnt
    FROM {behavior}
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
    GROUP BY ALL
)
SELECT item_id, window_end, sum(cnt) AS cnt
FROM spans LATERAL VIEW explode(sequence(first_end, last_end, {slide})) AS window_end
GROUP BY item_id, window_end
"""

# ROW_NUMBER sorts a task's entire input, so pre-aggregate to a few rows per count first. The n-th
# ranked of those sets a threshold that keeps the window's top n and prunes most other rows.
RANKING_SQL = """
WITH picks AS (
    SELECT window_end, cnt, min(item_id) AS item_id
    FROM {counts}
    GROUP BY window_end, cnt, pmod(xxhash64(item_id), greatest({n}, 1))
),
bars AS (
    SELECT window_end, cnt AS bar_cnt, item_id AS bar_item_id
    FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS place
        FROM picks
    )
    WHERE place = {n}
),
contenders AS (
    SELECT /*+ BROADCAST(bars) */ item_id, cnt, window_end
    FROM {counts} LEFT JOIN bars USING (window_end)
    WHERE (cnt < bar_cnt OR cnt = bar_cnt AND item_id > bar_item_id) IS NOT TRUE
)
SELECT item_id, cnt, window_end, CAST(row_num AS BIGINT) AS row_num
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
    FROM contenders
)
WHERE row_num <= {n}
"""


def filter_item_views(behavior: DataFrame) -> DataFrame:
    """Return views with a non-null item and event time."""
    return filter_not_null(behavior.filter(is_action("pv")), "item_id", "epoch_s")


def view_counts(behavior: DataFrame, windows: Windows = LAST_HOUR) -> DataFrame:
    """Count views per item and window."""
    return window_counts(filter_item_views(behavior), ["item_id"], windows)


def count_views_sql(behavior: DataFrame, windows: Windows = LAST_HOUR) -> DataFrame:
    """Compute ``view_counts`` in SQL that analysts can adapt.

    Views are pre-aggregated per slide before being exploded into windows.
    """
    size, slide = windows.size_s, windows.slide_s
    return behavior.sparkSession.sql(
        HOPPING_COUNTS_SQL, behavior=behavior, size=size, slide=slide
    )


def rank_items_sql(counts: DataFrame, n: int = TOP_ITEMS) -> DataFrame:
    """Return each window's top ``n`` items, given counts per item and window."""
    return counts.sparkSession.sql(RANKING_SQL, counts=counts, n=n)


def hot_items(
    behavior: DataFrame, windows: Windows = LAST_HOUR, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the ``n`` most viewed items per window."""
    spans = count_spans(filter_item_views(behavior), ["item_id"], windows)
    return window_top_n(count_runs(spans, ["item_id"], windows), "item_id", windows, n)


def hot_items_by_category(
    behavior: DataFrame, windows: Windows = LAST_HOUR, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the ``n`` most viewed items per window and category, using each event's category."""
    keys = ["category_id", "item_id"]
    spans = count_spans(
        filter_not_null(filter_item_views(behavior), "category_id"), keys, windows
    )
    return window_top_n(
        count_runs(spans, keys, windows), "item_id", windows, n, ["category_id"]
    )


def item_leaderboards(behavior: DataFrame) -> DataFrame:
    """Format each window's most viewed items as a text leaderboard."""
    return leaderboards(hot_items(behavior), "item_id", ITEM_LABEL)


def trending_items(behavior: DataFrame, n: int = TOP_ITEMS) -> DataFrame:
    """Return each hour's top ``n`` items by hour-over-hour increase in views."""
    hourly = (
        filter_item_views(behavior)
        .groupBy("item_id", window_end())
        .agg(F.count("*").alias("cnt"))
    )
    item_window = Window.partitionBy("item_id").orderBy("window_end")
    has_prev_hour = (
        elapsed_seconds(F.lag("window_end").over(item_window), "window_end") == HOUR
    )
    prev_cnt = F.when(has_prev_hour, F.lag("cnt").over(item_window)).otherwise(0)
    delta = F.col("cnt") - F.col("prev_cnt")
    trending = hourly.withColumn("prev_cnt", prev_cnt).filter(delta > 0)
    ranked = top_n(trending, ["window_end"], [delta.desc(), "item_id"], n)
    return ranked.select("window_end", "row_num", "item_id", "cnt", "prev_cnt")


def find_heavy_hitters(
    behavior: DataFrame, min_share: float = 0.004, max_tracked: int = 8192
) -> DataFrame:
    """Estimate which items have at least ``min_share`` of a day's views.

    A frequent-items sketch tracks up to ``max_tracked`` items per day, regardless of catalogue
    size. The estimation error is at most ``3.5 / max_tracked`` of the day's views.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("item_id"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(max_tracked),
    )
    return (
        filter_item_views(behavior)
        .groupBy(local_day())
        .agg(top_k.alias("heaviest"), F.count("*").alias("day_views"))
        .select("day", F.inline("heaviest").alias("item_id", "cnt"), "day_views")
        .filter(F.col("cnt") >= min_share * F.col("day_views"))
    )
