"""Streaming visitor counts that evict state when a window closes and report late views."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.bits import (
    BITMAP_MULTIPLIER,
    BITMAP_SIZE_LOG2,
    bitmap_position,
)
from eventlens.functions.time import HOUR, elapsed_seconds, window_end
from eventlens.operators.rows import sums, union_all
from eventlens.operators.timeline import Timeline, total
from eventlens.plans.behavior import is_page_view
from eventlens.plans.traffic.reports import to_metric
from eventlens.sinks.quarantine import quarantine_invalid_rows
from eventlens.sinks.store import Commit, Store
from eventlens.sources.logs import BEHAVIOR
from eventlens.streaming.clocked import LATE_TABLE, ClockedJob
from eventlens.streaming.counts import COUNTS_TABLE
from eventlens.streaming.event_time import with_deadline_event_time


@dataclass(frozen=True)
class _FirstViews(ClockedJob):
    """Base job that selects each batch's first view per open window and bitmap position."""

    inputs = (BEHAVIOR,)
    admitted = (
        "window_end bigint, position bigint, seq bigint, user_id bigint, epoch_s bigint"
    )

    window_s: int = HOUR
    wait_s: int = 0
    size_log2: int = BITMAP_SIZE_LOG2
    multiplier: int = BITMAP_MULTIPLIER

    @property
    def watermark_delay_s(self) -> int:
        return self.wait_s

    @property
    def end(self) -> Column:
        return window_end("epoch_s", self.window_s)

    def prepare(self, behavior: DataFrame) -> DataFrame:
        return behavior.select("seq", "user_id", "behavior", "epoch_s")

    def admit(self, df: DataFrame, commit: Commit) -> DataFrame:
        views = self.clocked(df, commit).filter(is_page_view())
        views = quarantine_invalid_rows(
            views, commit, "user_id", "epoch_s", until=self.end
        ).select("*", self.end)
        # The quarantine write populates the cache. Concurrent writes would recompute ``clock``.
        commit.wait_for_writes()
        is_late = F.coalesce(
            elapsed_seconds("window_end", "clock") >= self.wait_s, F.lit(False)
        )
        commit.table(LATE_TABLE, "clock").append(views.filter(is_late))
        return (
            views.filter(~is_late)
            .groupBy("window_end", "user_id")
            .agg(F.min("seq").alias("seq"), F.min_by("epoch_s", "seq").alias("epoch_s"))
            .withColumn(
                "position", bitmap_position("user_id", self.size_log2, self.multiplier)
            )
            .groupBy("window_end", "position")
            .agg(
                *(
                    F.min_by(name, "seq").alias(name)
                    for name in ("seq", "user_id", "epoch_s")
                )
            )
        )


@dataclass(frozen=True)
class VisitorTicker(_FirstViews):
    """Emit each new visitor in a window on arrival, with the running count.

    Visitors are deduplicated by bitmap position. State holds the set positions of each open window,
    so it is bounded by the bitmap size. A window closes wait_s seconds after its end.
    Tables: steps, counts (latest count per window, monotonically increasing), late, rejects.
    """

    result_table = "steps"

    def keep(self, first_views: DataFrame) -> DataFrame:
        return with_deadline_event_time(first_views, "window_end").dropDuplicates(
            ["ts", "window_end", "position"]
        )

    def emit(self, results: DataFrame, commit: Commit) -> None:
        # A window's stored count has a null seq, so it sorts first and seeds the running total.
        increments = results.select(
            "seq", "user_id", "epoch_s", "window_end", F.lit(1).alias("cnt")
        )
        counts = commit.table(COUNTS_TABLE, "window_end")
        combined = union_all(
            [increments, counts.near(increments).select("window_end", "cnt")]
        )
        # One aggregation gives both the updated window counts and the row counts Timeline needs.
        aggregations = (
            *sums("cnt"),
            F.count("*").alias("n_rows"),
            F.count("seq").alias("n_steps"),
        )
        window_stats = commit.cached(combined.groupBy("window_end").agg(*aggregations))
        n_rows, max_window_rows = window_stats.agg(
            F.sum("n_rows"), F.max("n_rows")
        ).first()
        timeline = Timeline.of(
            combined, ["window_end"], ["seq"], n_rows, max_window_rows
        )
        prefix_sums = timeline.scan(before=total(F.col("cnt"))).rows
        running_counts = prefix_sums.withColumn("cnt", F.col("before") + 1).drop(
            "before"
        )
        commit.table("steps", "window_end").append(
            running_counts.filter(F.isnotnull("seq"))
        )
        updated_counts = window_stats.filter(F.col("n_steps") > 0)
        counts.upsert(to_metric(updated_counts, "uv"), ["window_end"])

    def result(self, store: Store) -> DataFrame:
        """Return the running counts together with late views, which have a null ``cnt``."""
        combined = union_all([store.read("steps"), store.read(LATE_TABLE)])
        is_late = F.isnull("cnt").alias("is_late")
        return combined.select(
            "seq", "user_id", "epoch_s", "window_end", is_late, "cnt"
        )


@dataclass(frozen=True)
class ClosingVisitorBitmaps(_FirstViews):
    """Emit each window's final visitor count and evict its bitmap when the window closes.

    Each bitmap is distributed across tasks in 4 KB buckets. At the default size it uses at most
    64 MB regardless of visitor count, so this job scales to higher traffic than VisitorTicker.
    Tables: counts, late, rejects.
    """

    result_table = COUNTS_TABLE

    def keep(self, first_views: DataFrame) -> DataFrame:
        # Spark's bitmap functions use 1-based positions.
        window_keys = ["ts", "window_end"]
        position = F.col("position") + 1
        return (
            with_deadline_event_time(first_views, "window_end")
            .groupBy(*window_keys, F.bitmap_bucket_number(position).alias("bucket"))
            .agg(
                F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bitmap")
            )
            .groupBy(*window_keys)
            .agg(F.sum(F.bitmap_count("bitmap")).alias("cnt"))
        )

    def emit(self, results: DataFrame, commit: Commit) -> None:
        commit.table(COUNTS_TABLE, "window_end").append(to_metric(results, "uv"))
