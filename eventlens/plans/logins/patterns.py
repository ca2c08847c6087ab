"""Detect all four login failure patterns using one reorder buffer per user."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import elapsed_seconds, saturating_add_seconds
from eventlens.plans.logins.reports import (
    BURST_WARNING,
    PAIR_WARNING,
    RUN_WARNING,
    is_failure,
)
from eventlens.sinks.quarantine import quarantine_invalid_rows
from eventlens.sinks.store import Commit
from eventlens.sources.logs import LOGINS
from eventlens.streaming.clocked import LATE_TABLE, ClockedJob
from eventlens.streaming.keyed import StreakMatcher, bundle_stateless_keys
from eventlens.streaming.processors import BurstPattern, RunPattern, StreakProcessor

# Values of the pattern column in the warnings table.
PAIR = "pair"
NEXT = "next"
RUN = "run"
BURST = "burst"


@dataclass(frozen=True)
class LoginPatterns(ClockedJob):
    """Detect rapid login failures within seconds, buffering out-of-order events for wait_s.

    ``pair`` matches two consecutive failures at most within_s apart; ``next`` requires a gap of
    strictly less than within_s. ``run`` matches n consecutive failures in less than run_within_s.
    ``burst`` matches a window of within_s with at least two failures and no other outcome.
    Per-user state holds the buffered logins, the last n - 1 failure times and one open burst,
    and is evicted a few seconds after the last login.
    Tables: warnings, late, rejects.
    """

    inputs = (LOGINS,)
    result_table = "warnings"
    admitted = f"user_id bigint, whole_key bigint, frontier bigint, {StreakProcessor.event_schema}"

    wait_s: int = 3
    within_s: int = 2
    n: int = 3
    run_within_s: int = 5

    @property
    def watermark_delay_s(self) -> int:
        return self.wait_s

    @property
    def search(self) -> StreakMatcher:
        run_patterns = [
            RunPattern(PAIR, 2, self.within_s),
            RunPattern(NEXT, 2, self.within_s - 1),
            RunPattern(RUN, self.n, self.run_within_s - 1),
        ]
        return StreakMatcher(
            "user_id", run_patterns, BurstPattern(BURST, 2, self.within_s)
        )

    def admit(self, df: DataFrame, commit: Commit) -> DataFrame:
        prev_max_event_time = self.clock(commit)
        logins = quarantine_invalid_rows(
            self.clocked(df, commit), commit, "user_id", "epoch_s"
        )
        is_late = F.coalesce(
            elapsed_seconds("epoch_s", "clock") > self.wait_s, F.lit(False)
        )
        commit.table(LATE_TABLE, "clock").append(logins.filter(is_late))
        final_matches, events = self.search.split(
            logins.filter(~is_late), is_failure(), commit.cached
        )
        self.emit(final_matches, commit)
        events = events.withColumn(
            "frontier", saturating_add_seconds(F.lit(self.clock(commit)), -self.wait_s)
        )
        return bundle_stateless_keys(
            events, "user_id", self.search.buffer, prev_max_event_time
        )

    def keep(self, df: DataFrame) -> DataFrame:
        return self.search.matches(df)

    def emit(self, results: DataFrame, commit: Commit) -> None:
        pattern = F.col("pattern")
        burst_warning = F.format_string(
            BURST_WARNING.format(within_s=self.within_s), "n"
        )
        message = (
            F.when(pattern == PAIR, PAIR_WARNING.format(within_s=self.within_s))
            .when(pattern == BURST, burst_warning)
            .otherwise(F.format_string(RUN_WARNING.format(n="%s"), "n"))
        )
        warnings = results.select(
            "pattern", "seq", "user_id", "first_s", "last_s", message
        ).toDF(
            "pattern", "seq", "user_id", "first_fail_s", "last_fail_s", "warning_msg"
        )
        commit.table("warnings", "last_fail_s").append(warnings)
