"""Rate limiter that evaluates each ad click once, on arrival, using counters that expire at midnight."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import SHOP_ZONE, day_end, saturating_add_seconds
from eventlens.operators.lateness import AllowedLatenessWindows
from eventlens.operators.rows import filter_not_null, sums, union_all
from eventlens.operators.windows import LAST_HOUR, Windows, per_window
from eventlens.plans.ads.reports import DAILY_CAP, to_blacklist_warnings, with_click_day
from eventlens.sinks.quarantine import quarantine_invalid_rows
from eventlens.sinks.store import Commit, Store
from eventlens.sources.logs import AD_CLICKS
from eventlens.streaming.clocked import LATE_TABLE, ClockedJob
from eventlens.streaming.counts import COUNTS_TABLE
from eventlens.streaming.event_time import with_deadline_event_time
from eventlens.streaming.keyed import Quota

# Reason codes for the late clicks table.
EXPIRED = "expired"
MISSED_WINDOWS = "missed a window"

_SPAN_KEY = ("province", "first_end", "last_end")


@dataclass(frozen=True)
class AdClickLimiter(ClockedJob):
    """Allow the first ``cap`` clicks per user, ad and day in arrival order, and count all clicks.

    State consists of one counter per user, ad and day, evicted at midnight, and the open windows
    downstream. Warnings and each window's counts are appended once. A click is late for windows
    that have already closed, and for all its windows if its day has ended.
    Tables: counts, blacklist, late (with the missed windows first_end to last_end), rejects.
    """

    inputs = (AD_CLICKS,)
    shown_tables = (COUNTS_TABLE, "blacklist")
    admitted = (
        "province string, first_end bigint, last_end bigint, n_clicks bigint, n_passed bigint, "
        "user_id bigint, ad_id bigint, day_end bigint, seq bigint, epoch_s bigint, clock bigint, "
        "row_no bigint"
    )

    cap: int = DAILY_CAP
    zone: str = SHOP_ZONE
    window_s: int = LAST_HOUR.size_s
    slide_s: int = LAST_HOUR.slide_s

    @property
    def windows(self) -> Windows:
        return Windows(self.window_s, self.slide_s)

    @property
    def quota(self) -> Quota:
        """A quota of ``cap + 1`` clicks, since the first click over the cap triggers the warning."""
        return Quota(["user_id", "ad_id", "day_end"], self.cap + 1)

    def prepare(self, clicks: DataFrame) -> DataFrame:
        return clicks.drop("city")

    def admit(self, rows: DataFrame, commit: Commit) -> DataFrame:
        windows = self.windows
        lateness = AllowedLatenessWindows(self.windows, disorder_s=0, lateness_s=0)
        bounds = {
            "first_end": windows.first_end("epoch_s"),
            "last_end": windows.last_end("epoch_s"),
        }
        initial_clock = commit.notes.get("clock")
        clicks = quarantine_invalid_rows(
            self.clocked(rows, commit), commit, "epoch_s", until=bounds["last_end"]
        )
        is_expired = F.coalesce(F.col("clock") >= day_end(zone=self.zone), F.lit(False))
        unexpired = clicks.filter(~is_expired)
        expired = clicks.filter(is_expired).withColumns(
            {**bounds, "reason": F.lit(EXPIRED)}
        )
        missed = unexpired.withColumns(
            {**lateness.missed_windows(), "reason": F.lit(MISSED_WINDOWS)}
        )
        commit.table(LATE_TABLE, "clock").append(
            expired.unionByName(filter_not_null(missed, "first_end"))
        )

        # Windows receive all clicks pre-aggregated. The counters only determine how many pass.
        unexpired = unexpired.select("*", day_end(zone=self.zone)).withColumns(
            lateness.open_windows()
        )
        has_null_key = F.isnull("user_id") | F.isnull("ad_id")
        totals = unexpired.groupBy(*_SPAN_KEY).agg(
            F.count("*").alias("n_clicks"), F.count_if(has_null_key).alias("n_passed")
        )
        # A backlog batch may contain complete days, whose clicks appear in no other batch.
        start_clock, end_clock = (
            F.lit(clock).cast("bigint") for clock in (initial_clock, self.clock(commit))
        )
        is_new_day = start_clock.isNull() | (
            F.col("day_end") > day_end(start_clock, self.zone)
        )
        candidates = self.quota.contenders(
            unexpired, is_new_day & (F.col("day_end") <= end_clock)
        )
        return union_all([totals, candidates])

    def keep(self, admitted: DataFrame) -> DataFrame:
        # Each warning is its own group in the same aggregation, emitted when the clock next advances.
        is_over_cap = F.col("row_no") > self.cap
        warning_deadline = F.when(
            is_over_cap, saturating_add_seconds(F.greatest("clock", "epoch_s"), 1)
        )
        decisions = self.quota.numbered(admitted).select(
            "ts",
            "province",
            *(
                F.coalesce(warning_deadline, end).alias(end)
                for end in ("first_end", "last_end")
            ),
            "n_clicks",
            F.coalesce("n_passed", (~is_over_cap).cast("bigint")).alias("n_passed"),
            F.when(is_over_cap, F.struct("user_id", "ad_id", "seq", "epoch_s")).alias(
                "warning"
            ),
        )
        return (
            with_deadline_event_time(per_window(decisions, self.windows), "window_end")
            .groupBy("ts", "window_end", "province", "warning")
            .agg(*sums("n_clicks", "n_passed"))
        )

    def emit(self, results: DataFrame, commit: Commit) -> None:
        first_over_cap = with_click_day(results.select("warning.*"), self.zone)
        commit.table("blacklist", "epoch_s").append(
            to_blacklist_warnings(first_over_cap, self.cap)
        )
        n_capped = (F.col("n_clicks") - F.col("n_passed")).alias("n_capped")
        counts = filter_not_null(results, "n_clicks").select(
            "province", "window_end", "n_passed", n_capped
        )
        commit.table(COUNTS_TABLE, "window_end").append(counts)

    def result(self, store: Store) -> DataFrame:
        """Return the passed, capped and late click counts per province and window."""
        late = (
            store.read(LATE_TABLE).groupBy(*_SPAN_KEY).agg(F.count("*").alias("n_late"))
        )
        measures = ["n_passed", "n_capped", "n_late"]
        combined = union_all(
            [store.read(COUNTS_TABLE), per_window(late, self.windows)]
        ).fillna(0, measures)
        return combined.groupBy("province", "window_end").agg(*sums(*measures))
