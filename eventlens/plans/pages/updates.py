"""Page rankings updated incrementally from the counts that change in each batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.lateness import AllowedLatenessWindows
from eventlens.operators.ranking import PAGE_LABEL, contenders
from eventlens.operators.rows import union_all
from eventlens.operators.windows import Windows, to_window_runs, per_window
from eventlens.plans.pages.reports import (
    LAST_TEN_MINUTES,
    PAGE_WINDOWS,
    TOP_PAGES,
    page_requests,
)
from eventlens.sinks.changelog import append_changes
from eventlens.sinks.quarantine import quarantine_invalid_rows
from eventlens.sinks.store import Commit
from eventlens.sources.logs import ACCESS
from eventlens.streaming.clocked import ClockedJob, assign_to_open_windows
from eventlens.streaming.counts import RANKINGS_TABLE, update_rankings
from eventlens.streaming.rankings import aggregate_open_windows


@dataclass(frozen=True)
class HotPageUpdates(ClockedJob):
    """Rank the most requested pages per sliding window, using count state that expires.

    A window accepts requests until disorder_s + lateness_s after its end, when its state is
    evicted. Each batch emits only changed counts and re-ranks only the affected windows. Windows
    fully contained in one batch, as most are when processing a backlog, need no state.
    Tables: rankings, leaderboards, count_updates (the highest version of each count is current),
    late (with the missed windows first_end through last_end), rejects.
    """

    inputs = (ACCESS,)
    result_table = RANKINGS_TABLE
    admitted = (
        "url string, first_end bigint, last_end bigint, cnt bigint, is_whole boolean"
    )
    output_mode = "update"

    window_s: int = LAST_TEN_MINUTES.size_s
    slide_s: int = LAST_TEN_MINUTES.slide_s
    disorder_s: int = PAGE_WINDOWS.disorder_s
    lateness_s: int = PAGE_WINDOWS.lateness_s
    n: int = TOP_PAGES

    @property
    def windows(self) -> Windows:
        return Windows(self.window_s, self.slide_s)

    @property
    def watermark_delay_s(self) -> int:
        return self.disorder_s + self.lateness_s

    def admit(self, rows: DataFrame, commit: Commit) -> DataFrame:
        start_clock = self.clock(commit)
        last_end = self.windows.last_end("epoch_s")
        valid_rows = quarantine_invalid_rows(
            self.clocked(rows, commit), commit, "url", "epoch_s", until=last_end
        )
        lateness_policy = AllowedLatenessWindows(
            self.windows, self.disorder_s, self.lateness_s
        )
        spans = assign_to_open_windows(
            page_requests(valid_rows), commit, "url", lateness_policy
        )
        complete_spans, partial_spans = lateness_policy.split_whole(
            spans, "url", start_clock, self.clock(commit)
        )
        return union_all(
            [partial_spans, complete_spans.withColumn("is_whole", F.lit(True))]
        )

    def keep(self, spans: DataFrame) -> DataFrame:
        """Return the counts changed by a batch, encoded as window ranges."""
        stateful_counts = aggregate_open_windows(
            spans.filter(F.isnull("is_whole")), "url", self.windows
        )
        complete_counts = spans.filter("is_whole").drop("is_whole", "ts")
        return to_window_runs(stateful_counts.drop("ts")).unionByName(complete_counts)

    def emit(self, results: DataFrame, commit: Commit) -> None:
        counts = per_window(results, self.windows).select("window_end", "url", "cnt")
        append_changes(counts, commit, "count_updates")
        top_n_candidates = contenders(results, "url", self.windows, self.n)
        update_rankings(commit, top_n_candidates, "url", self.n, PAGE_LABEL)
