"""Item rankings computed with stateful aggregations in the streaming query."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from eventlens.operators.lateness import AllowedLatenessWindows
from eventlens.operators.ranking import contenders
from eventlens.operators.windows import LAST_HOUR, Windows, to_window_runs
from eventlens.plans.behavior import is_action
from eventlens.plans.items.reports import TOP_ITEMS
from eventlens.sinks.quarantine import quarantine_invalid_rows
from eventlens.sinks.store import Commit
from eventlens.sources.logs import BEHAVIOR
from eventlens.streaming.clocked import ClockedJob, assign_to_open_windows
from eventlens.streaming.counts import RANKINGS_TABLE
from eventlens.streaming.rankings import compute_final_top_n, aggregate_open_windows


@dataclass(frozen=True)
class FinalizedHotItems(ClockedJob):
    """Append the most viewed items of each sliding window once, wait_s after the window ends.

    Items are first ranked within n_buckets buckets. A good value is roughly the square root of the
    number of items per window. Use wait_s=0 for a log sorted by event time. For windows contained
    in a single batch, as most are in a backfill, only top-N candidates enter the state store.
    Tables: rankings, late (with the missed windows first_end to last_end), rejects.
    """

    inputs = (BEHAVIOR,)
    result_table = RANKINGS_TABLE
    admitted = "item_id bigint, first_end bigint, last_end bigint, cnt bigint"

    window_s: int = LAST_HOUR.size_s
    slide_s: int = LAST_HOUR.slide_s
    wait_s: int = 0
    n: int = TOP_ITEMS
    n_buckets: int = 64

    @property
    def windows(self) -> Windows:
        return Windows(self.window_s, self.slide_s)

    @property
    def watermark_delay_s(self) -> int:
        return self.wait_s

    def prepare(self, behavior: DataFrame) -> DataFrame:
        return behavior.select("seq", "item_id", "behavior", "epoch_s")

    def admit(self, df: DataFrame, commit: Commit) -> DataFrame:
        prev_max_event_time = self.clock(commit)
        views = self.clocked(df, commit).filter(is_action("pv"))
        last_end = self.windows.last_end("epoch_s")
        valid_views = quarantine_invalid_rows(
            views, commit, "item_id", "epoch_s", until=last_end
        )
        lateness_policy = AllowedLatenessWindows(
            self.windows, self.wait_s, lateness_s=0
        )
        spans = assign_to_open_windows(valid_views, commit, "item_id", lateness_policy)
        complete, partial = lateness_policy.split_whole(
            spans, "item_id", prev_max_event_time, self.clock(commit)
        )
        return partial.unionByName(
            to_window_runs(contenders(complete, "item_id", self.windows, self.n))
        )

    def keep(self, df: DataFrame) -> DataFrame:
        counts = aggregate_open_windows(df, "item_id", self.windows)
        return compute_final_top_n(counts, "item_id", self.n, self.n_buckets)

    def emit(self, results: DataFrame, commit: Commit) -> None:
        commit.table(RANKINGS_TABLE, "window_end").append(results)
