"""Streaming job that sessionizes shopper activity."""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import DAY, MINUTE, floor_div, saturating_add_seconds
from eventlens.operators.rows import filter_not_null, null_safe_anti_join
from eventlens.operators.sequences import merge_sessions
from eventlens.plans.behavior import is_action
from eventlens.sinks.store import Commit, Table
from eventlens.sources.logs import BEHAVIOR
from eventlens.streaming.live import LiveJob


@dataclass(frozen=True)
class UserSessions(LiveJob):
    """Group each user's events into sessions that end after gap_s of inactivity.

    Each event starts as a single-event session and is merged with the stored sessions, so it may
    extend a session or, if it arrives late, bridge two.
    Tables: sessions.
    """

    inputs = (BEHAVIOR,)
    result_table = "sessions"
    rereads_batch = False

    gap_s: int = 30 * MINUTE

    def prepare(self, behavior: DataFrame) -> DataFrame:
        return filter_not_null(behavior, "user_id", "epoch_s").select(
            "user_id",
            F.col("epoch_s").alias("start_s"),
            F.col("epoch_s").alias("end_s"),
            F.lit(1).alias("n_events"),
            F.when(is_action("pv"), 1).otherwise(0).alias("views"),
            F.when(is_action("buy"), 1).otherwise(0).alias("buys"),
        )

    def update(self, batch: DataFrame, commit: Commit) -> None:
        sessions = commit.table("sessions", "end_s")
        new_sessions = self._merged(batch)
        if not sessions.periods:
            sessions.append(new_sessions)
            return

        # Re-merge only the sessions affected by this batch. The rest are copied unchanged.
        affected = commit.cached(self._touched(sessions, commit.cached(new_sessions)))
        merged = commit.cached(self._merged(affected.unionByName(new_sessions)))
        periods = sessions.periods_of(affected)
        unaffected = null_safe_anti_join(
            sessions.read(periods), affected, ["user_id", "start_s"]
        )
        sessions.replace(unaffected, periods)
        sessions.append(merged)

    def _merged(self, partial_sessions: DataFrame) -> DataFrame:
        return merge_sessions(
            partial_sessions, "user_id", self.gap_s, ["n_events", "views", "buys"]
        )

    def _touched(self, sessions: Table, new_sessions: DataFrame) -> DataFrame:
        def overlaps(from_s: Column | int, to_s: Column | int) -> Column:
            return (F.col("end_s") >= from_s) & (F.col("start_s") <= to_s)

        merge_bounds = new_sessions.select(
            "user_id",
            saturating_add_seconds("start_s", -self.gap_s).alias("from_s"),
            saturating_add_seconds("end_s", self.gap_s).alias("to_s"),
        )

        # Filter on one time range per day in the batch so the scan can skip unrelated files.
        day = floor_div(
            sessions.period("from_s"), math.ceil(DAY / sessions.commit.period_s)
        )
        ranges = merge_bounds.groupBy(day).agg(F.min("from_s"), F.max("to_s")).collect()
        in_any_range = reduce(
            operator.or_, (overlaps(*bounds) for _, *bounds in ranges), F.lit(False)
        )
        candidates = sessions.read().filter(in_any_range)
        overlapping = candidates.join(merge_bounds, "user_id").filter(
            overlaps(F.col("from_s"), F.col("to_s"))
        )
        return overlapping.select(*candidates.columns).distinct()
