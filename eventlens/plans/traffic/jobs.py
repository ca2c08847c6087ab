"""Jobs that maintain page view and visitor counts. Late views update their event-time window."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.bits import (
    BITMAP_MULTIPLIER,
    BITMAP_SIZE_LOG2,
    bitmap_position,
)
from eventlens.functions.time import HOUR, day_seconds, local_day, window_end
from eventlens.job import Job
from eventlens.operators import distinct
from eventlens.operators.rows import add_counts, filter_not_null
from eventlens.plans.behavior import is_page_view, visits
from eventlens.plans.traffic.reports import to_metric
from eventlens.sinks.quarantine import quarantine_invalid_rows
from eventlens.sinks.store import Commit, Store
from eventlens.sources.logs import BEHAVIOR
from eventlens.streaming.live import LiveJob

_MIN_FILTER_WORDS = 1 << 14


@dataclass(frozen=True)
class _StreamingTraffic(LiveJob):
    inputs = (BEHAVIOR,)
    result_table = "counts"
    rereads_batch = False

    window_s: int = HOUR

    def prepare(self, behavior: DataFrame) -> DataFrame:
        return behavior.filter(is_page_view()).select("seq", "user_id", "epoch_s")

    def window_visits(self, df: DataFrame, commit: Commit) -> DataFrame:
        end = window_end(size_s=self.window_s)
        return quarantine_invalid_rows(
            df, commit, "user_id", "epoch_s", until=end
        ).select(end, "user_id")


@dataclass(frozen=True)
class PageViews(_StreamingTraffic):
    """Count page views per window.

    Tables: counts, rejects.
    """

    def prepare(self, behavior: DataFrame) -> DataFrame:
        return super().prepare(behavior).drop("user_id")

    def update(self, df: DataFrame, commit: Commit) -> None:
        end = window_end(size_s=self.window_s)
        views = quarantine_invalid_rows(df, commit, "epoch_s", until=end)
        counts = views.groupBy(end).agg(F.count("*").alias("cnt"))
        commit.table("counts", "window_end").merge(to_metric(counts, "pv"), add_counts)


@dataclass(frozen=True)
class UniqueVisitors(_StreamingTraffic):
    """Compute the exact number of distinct visitors per window.

    Tables: counts, visitors, rejects.
    """

    def update(self, df: DataFrame, commit: Commit) -> None:
        visitors = commit.table("visitors", "window_end")
        batch_visits = self.window_visits(df, commit).distinct()
        visitors.insert_new(batch_visits, ["window_end", "user_id"])
        changed_periods = visitors.changed
        counts = (
            visitors.read(changed_periods)
            .groupBy("window_end")
            .agg(F.count("*").alias("cnt"))
        )
        commit.table("counts", "window_end").replace(
            to_metric(counts, "uv"), changed_periods
        )


@dataclass(frozen=True)
class BitmapVisitors(_StreamingTraffic):
    """Estimate visitors per window with a bitmap. Users that hash to the same bit count once.

    Tables: counts, bitmaps, rejects.
    """

    size_log2: int = BITMAP_SIZE_LOG2
    multiplier: int = BITMAP_MULTIPLIER

    def update(self, df: DataFrame, commit: Commit) -> None:
        position = bitmap_position("user_id", self.size_log2, self.multiplier)
        batch_visits = self.window_visits(df, commit).distinct()
        bitmaps = commit.table("bitmaps", "window_end")
        bitmaps.merge(
            distinct.bitmap(batch_visits, ["window_end"], position),
            distinct.merge_words,
        )
        changed_periods = bitmaps.changed
        counts = distinct.count_bits(bitmaps.read(changed_periods), ["window_end"])
        commit.table("counts", "window_end").replace(
            to_metric(counts, "uv"), changed_periods
        )


@dataclass(frozen=True)
class SketchVisitors(_StreamingTraffic):
    """Estimate visitors per window with a HyperLogLog sketch, avoiding bitmap saturation.

    Tables: counts (with each window's sketch), rejects.
    """

    size_log2: int = distinct.SKETCH_SIZE_LOG2

    def update(self, df: DataFrame, commit: Commit) -> None:
        def with_estimate(sketches: DataFrame) -> DataFrame:
            return sketches.withColumn("visitors", F.hll_sketch_estimate("sketch"))

        sketch = F.hll_sketch_agg("user_id", self.size_log2).alias("sketch")
        batch_sketches = (
            self.window_visits(df, commit).groupBy("window_end").agg(sketch)
        )
        commit.table("counts", "window_end").merge(
            with_estimate(batch_sketches),
            lambda combined: with_estimate(_merge_sketches(combined, "window_end")),
        )

    def result(self, store: Store) -> DataFrame:
        return super().result(store).drop("sketch")


@dataclass(frozen=True)
class CategoryReach(Job):
    """Maintain a visitor sketch per category and day, rolled up across both dimensions on read.

    In the result, a null category or day marks the total over that dimension.
    Updates are idempotent.
    Tables: sketches.
    """

    inputs = (BEHAVIOR,)
    result_table = "sketches"

    def update(self, df: DataFrame, commit: Commit) -> None:
        sketch = F.hll_sketch_agg("user_id", distinct.SKETCH_SIZE_LOG2).alias("sketch")
        views = filter_not_null(visits(df), "category_id")
        batch_sketches = views.groupBy("category_id", local_day()).agg(sketch)
        commit.table("sketches", day_seconds()).merge(
            batch_sketches,
            lambda combined: _merge_sketches(combined, "category_id", "day"),
        )

    def result(self, store: Store) -> DataFrame:
        visitors = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors")
        return super().result(store).cube("category_id", "day").agg(visitors)


@dataclass(frozen=True)
class NewVisitors(Job):
    """Count total and first-time visitors per day, tracking past visitors only in Bloom filters.

    A day stays open to updates until a run sets close_through (yyyy-mm-dd) to that day or later.
    Its user IDs are then added to the filters and dropped, and late views update only the filters.
    False positives can classify a new visitor as returning, but never the reverse.
    Tables: days, filters, open_visits.
    """

    inputs = (BEHAVIOR,)
    result_table = "days"

    close_through: str = ""

    def update(self, df: DataFrame, commit: Commit) -> None:
        days, filters, open_visits = map(
            commit.table, ("days", "filters", "open_visits")
        )
        batch_visits = filter_not_null(visits(df).select("user_id", local_day()), "day")
        user_days = commit.cached(
            batch_visits.unionByName(open_visits.read(like=batch_visits)).distinct()
        )
        prev_closed_days = commit.notes.get("closed_days", [])
        was_closed = F.unix_date("day").isin(prev_closed_days)
        is_closed = was_closed
        if self.close_through:
            is_closed |= F.col("day") <= date.fromisoformat(self.close_through)
        n_users, n_to_store, closed_days = user_days.agg(
            F.approx_count_distinct("user_id"),
            F.approx_count_distinct(F.when(is_closed, F.col("user_id"))),
            F.collect_set(F.when(is_closed, F.unix_date("day"))),
        ).first()
        commit.notes["closed_days"] = sorted({*prev_closed_days, *closed_days})

        filter_sizes = self._make_room(commit.notes, n_users)
        commit.notes["filter_room"] -= n_to_store
        probes = distinct.bloom_probes(user_days, "user_id", filter_sizes)
        new_words = probes.filter(is_closed & (F.col("n_words") == filter_sizes[-1]))[
            "n_words", "word", "bits"
        ]
        probes = probes.withColumn("day_no", F.unix_date("day"))
        stored_words = filters.read(like=new_words)
        membership = distinct.check_bloom_membership(
            probes, stored_words, filter_sizes[-1], "user_id", "day_no"
        )
        daily_counts = membership.groupBy(
            F.date_from_unix_date("day_no").alias("day")
        ).agg(
            F.count("*").alias("visitors"),
            F.count_if(~F.col("is_seen")).alias("new_visitors"),
        )
        days.upsert(daily_counts.filter(~was_closed), ["day"])
        filters.merge(new_words, distinct.merge_words)
        open_visits.replace(user_days.filter(~is_closed))

    @staticmethod
    def _make_room(metadata: dict, n_users: int) -> list[int]:
        """Add a larger filter if ``n_users`` exceeds remaining capacity, and return all sizes."""
        filter_sizes = metadata.setdefault("filter_sizes", [])
        if not filter_sizes or n_users > metadata["filter_room"]:
            target_words = math.ceil(2 * n_users / distinct.BLOOM_IDS_PER_WORD)
            filter_sizes.append(
                max(target_words, 4 * sum(filter_sizes), _MIN_FILTER_WORDS)
            )
            metadata["filter_room"] = filter_sizes[-1] * distinct.BLOOM_IDS_PER_WORD
        return filter_sizes


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))
