"""Streaming jobs that emit warnings for failed logins."""

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import elapsed_seconds, saturating_add_seconds
from eventlens.operators.lateness import with_log_clock
from eventlens.plans.logins import reports
from eventlens.sinks.quarantine import quarantine_invalid_rows
from eventlens.sinks.store import Commit
from eventlens.sources.logs import LOGINS
from eventlens.streaming.live import LiveJob, advance_clock, is_crossed_by_clock
from eventlens.streaming.revision import IncrementalRecompute, flush_pending_results


@dataclass(frozen=True)
class _LoginMonitor(LiveJob):
    inputs = (LOGINS,)
    result_table = "warnings"

    within_s: int = 2

    def prepare(self, logins: DataFrame) -> DataFrame:
        return logins.drop("ip")


@dataclass(frozen=True)
class _ConsecutiveFailures(_LoginMonitor):
    alert_tables = ("warnings",)

    @abstractmethod
    def warnings(self, logins: DataFrame) -> DataFrame:
        """Return the warnings triggered by ``logins``."""

    def update(self, df: DataFrame, commit: Commit) -> None:
        logins = quarantine_invalid_rows(df, commit, "user_id", "epoch_s")
        history = commit.table("history", "epoch_s")
        recompute = IncrementalRecompute(
            history, logins, ["user_id"], back_s=self.within_s
        )
        recompute.publish(
            commit.table("warnings", "last_fail_s"), self.warnings(recompute.events)
        )


@dataclass(frozen=True)
class LoginFailPairs(_ConsecutiveFailures):
    """Warn when a user has two consecutive failed logins within the time limit.

    Late logins are reprocessed in event-time order and may add or retract a warning.
    Tables: warnings, warnings_changes, history, rejects.
    """

    def warnings(self, logins: DataFrame) -> DataFrame:
        return reports.detect_failure_pairs(logins, self.within_s)


@dataclass(frozen=True)
class LoginFailRuns(_ConsecutiveFailures):
    """Warn when a user has n consecutive failed logins in less than the time limit.

    Late logins are reprocessed in event-time order and may add or retract a warning.
    Tables: warnings, warnings_changes, history, rejects.
    """

    within_s: int = 5
    n: int = 3

    def warnings(self, logins: DataFrame) -> DataFrame:
        return reports.detect_failure_runs(logins, self.n, self.within_s)


@dataclass(frozen=True)
class LoginFailBursts(_LoginMonitor):
    """Warn once per failure-triggered window with at least n failures and no other outcome.

    A warning is emitted once the maximum event time passes the window end. Late logins are
    reprocessed in event-time order and may shift the user's windows up to the next inactivity gap.
    Tables: warnings, warnings_changes, warnings_waiting, watches, history, rejects.
    """

    alert_tables = ("warnings",)

    n: int = 2

    def update(self, df: DataFrame, commit: Commit) -> None:
        logins = quarantine_invalid_rows(df, commit, "user_id", "epoch_s")
        history = commit.table("history", "epoch_s")
        windows_table = commit.table("watches", "start_s")
        recompute = IncrementalRecompute(
            history, logins, ["user_id"], ahead_s=self.within_s, chained=True
        )
        events = recompute.events_resuming(
            windows_table,
            end_s=F.coalesce(
                "ended_s", saturating_add_seconds("start_s", self.within_s)
            ),
            first_event={"epoch_s": F.col("start_s"), "login_state": F.lit("fail")},
        )
        failure_windows = commit.cached(
            reports.build_failure_windows(events, self.within_s)
        )
        recompute.publish(windows_table, failure_windows)
        _, max_event_time = advance_clock(df, commit)
        recompute.publish_when_due(
            commit.table("warnings", "first_fail_s"),
            reports.detect_failure_bursts(failure_windows, self.n, self.within_s),
            is_due=saturating_add_seconds("first_fail_s", self.within_s)
            < max_event_time,
        )

    def flush(self, commit: Commit) -> None:
        flush_pending_results(commit.table("warnings", "first_fail_s"))


@dataclass(frozen=True)
class LoginFailRunsOnTime(_LoginMonitor):
    """Emit append-only warnings for n consecutive failures after a short watermark delay.

    Logins more than wait_s behind the maximum event time are routed to the late table.
    Tables: warnings, late, recent, rejects.
    """

    within_s: int = 5
    n: int = 3
    wait_s: int = 3

    def update(self, df: DataFrame, commit: Commit) -> None:
        prev_max_event_time, max_event_time = advance_clock(df, commit)
        is_late = F.coalesce(
            elapsed_seconds("epoch_s", "clock") > self.wait_s, F.lit(False)
        )
        events = commit.cached(with_log_clock(df, prev_max_event_time))
        commit.table("late", "epoch_s").append(events.filter(is_late))
        on_time = quarantine_invalid_rows(
            events.filter(~is_late).drop("clock"), commit, "user_id", "epoch_s"
        )

        recent_table = commit.table("recent")
        logins = on_time.unionByName(recent_table.read(like=on_time))
        self._append_warnings(logins, commit, prev_max_event_time, max_event_time)
        expires_at = saturating_add_seconds("epoch_s", self.within_s + self.wait_s)
        recent_table.replace(logins.filter(expires_at >= F.lit(max_event_time)))

    def flush(self, commit: Commit) -> None:
        recent_table = commit.table("recent")
        self._append_warnings(recent_table.read(), commit, commit.notes["clock"], None)
        recent_table.clear()

    def _append_warnings(
        self,
        logins: DataFrame,
        commit: Commit,
        prev_max_event_time: int | None,
        max_event_time: int | None,
    ) -> None:
        is_final = is_crossed_by_clock(
            saturating_add_seconds("last_fail_s", self.wait_s),
            prev_max_event_time,
            max_event_time,
        )
        warnings = reports.detect_failure_runs(logins, self.n, self.within_s).filter(
            is_final
        )
        commit.table("warnings", "last_fail_s").append(warnings)
