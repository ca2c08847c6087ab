"""Access log sessionization: entry and exit pages, dwell time and navigation paths."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import MINUTE, elapsed_seconds
from eventlens.operators.paths import mine_frequent_paths
from eventlens.operators.rows import filter_not_null, sums
from eventlens.operators.timeline import (
    Timeline,
    previous_non_null,
    total,
    next_non_null,
)
from eventlens.plans.pages.reports import page_requests
from eventlens.session import checkpointed

VISIT_GAP_S = 30 * MINUTE


def sessionize_requests(access_log: DataFrame, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """Split each IP's page requests into visits at inactivity gaps longer than ``gap_s``.

    The ``visit`` ID is the ``seq`` of its first request, which is flagged ``is_entry``. ``stay_s``
    is the time until the visit's next request, or null for the last one. ``is_step`` is true unless
    a request repeats the visit's previous page, and ``step_no`` is the running step count per IP.
    """
    requests = filter_not_null(page_requests(access_log), "ip").select(
        "ip", "seq", "epoch_s", "url"
    )
    timeline = Timeline.of(requests, ["ip"]).scan(
        last=previous_non_null(F.struct("epoch_s", "url")),
        next_s=next_non_null(F.col("epoch_s")),
    )
    is_entry = F.coalesce(
        elapsed_seconds("last.epoch_s", "epoch_s") > gap_s, F.lit(True)
    )
    is_step = is_entry | (F.col("url") != F.col("last.url"))
    entry_seq = F.when(is_entry, F.col("seq"))
    rows = timeline.scan(
        visit=previous_non_null(entry_seq), step_no=total(is_step.cast("bigint"))
    ).rows
    dwell_time_s = elapsed_seconds("epoch_s", "next_s")
    return rows.select(
        F.coalesce(entry_seq, "visit").alias("visit"),
        "url",
        "step_no",
        is_entry.alias("is_entry"),
        is_step.alias("is_step"),
        F.when(dwell_time_s <= gap_s, dwell_time_s).alias("stay_s"),
    )


def visit_stats(access_log: DataFrame, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """Compute requests, visits, entries, exits, bounces and mean dwell time per page."""
    is_exit = F.isnull("stay_s")
    return (
        sessionize_requests(access_log, gap_s)
        .groupBy("url", "visit")
        .agg(
            F.count("*").alias("requests"),
            F.count_if("is_entry").alias("entries"),
            F.count_if(is_exit).alias("exits"),
            F.count_if(F.col("is_entry") & is_exit).alias("bounces"),
            *sums("stay_s"),
        )
        .groupBy("url")
        .agg(
            *sums("requests"),
            F.count("*").alias("visits"),
            *sums("entries", "exits", "bounces"),
            F.try_divide(F.sum("stay_s"), F.sum("requests") - F.sum("exits")).alias(
                "mean_stay_s"
            ),
        )
    )


def mine_frequent_page_paths(
    access_log: DataFrame,
    min_visits: int = 10,
    one_visit_in: int = 10_000,
    gap_s: int = VISIT_GAP_S,
) -> DataFrame:
    """Find multi-step paths in at least ``min_visits`` visits and ``1 / one_visit_in`` of all visits.

    Paths of the same length are ranked by visit count, with ties broken by page sequence. The
    relative support threshold keeps the number of paths from growing with traffic.
    """
    steps = sessionize_requests(access_log, gap_s).filter("is_step")
    steps = checkpointed(steps.select("visit", "step_no", "url", "is_entry"))
    n_visits = steps.filter("is_entry").count()
    min_support = max(min_visits, (n_visits + one_visit_in - 1) // one_visit_in)
    paths = mine_frequent_paths(
        steps.withColumnsRenamed({"visit": "trail", "url": "item"}), min_support
    )
    n_steps = F.size("path").cast("bigint")
    row_num = F.row_number().over(
        Window.partitionBy(n_steps).orderBy(F.desc("n_trails"), "path")
    )
    return (
        paths.filter(n_steps > 1)
        .select(
            n_steps, row_num.cast("bigint"), F.array_join("path", " > "), "n_trails"
        )
        .toDF("n_steps", "row_num", "path", "visits")
    )
