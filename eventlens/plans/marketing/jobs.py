"""Streaming counts of app marketing events. Late events update the windows they belong to."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import equals_ignore_case
from eventlens.functions.time import HOUR, floor_div
from eventlens.operators.windows import Windows, count_spans
from eventlens.plans.marketing.reports import TOTAL
from eventlens.sinks.quarantine import quarantine_invalid_rows
from eventlens.sinks.store import Commit, Store
from eventlens.sources.logs import MARKETING
from eventlens.streaming.counts import COUNT_RUNS_TABLE, CountRuns
from eventlens.streaming.live import LiveJob


@dataclass(frozen=True)
class MarketingByChannel(LiveJob):
    """Count events per channel, behavior and sliding window, except uninstalls (case-insensitive).

    Tables: count_runs (each row adds its count to windows first_end through last_end), rejects.
    """

    inputs = (MARKETING,)
    result_table = COUNT_RUNS_TABLE
    rereads_batch = False

    window_s: int = HOUR
    slide_s: int = 5

    @property
    def counts(self) -> CountRuns:
        return CountRuns(["channel", "behavior"], Windows(self.window_s, self.slide_s))

    def update(self, rows: DataFrame, commit: Commit) -> None:
        events = self.promotions(quarantine_invalid_rows(rows, commit, "epoch_ms"))
        events = events.withColumn("epoch_s", floor_div("epoch_ms", 1000))
        self.counts.add(
            count_spans(events, self.counts.keys, self.counts.windows), commit
        )

    def result(self, store: Store) -> DataFrame:
        return self.counts.per_window(store)

    def promotions(self, events: DataFrame) -> DataFrame:
        """Return the events to count, with channel and behavior as the grouping keys."""
        return events.filter(
            ~equals_ignore_case("behavior", "UNINSTALL").eqNullSafe(True)
        )


@dataclass(frozen=True)
class MarketingTotal(MarketingByChannel):
    """Count events across all channels per sliding window, except UNINSTALL (case-sensitive).

    Tables: count_runs (each row adds its count to windows first_end through last_end), rejects.
    """

    def promotions(self, events: DataFrame) -> DataFrame:
        filtered_events = events.filter(~F.col("behavior").eqNullSafe("UNINSTALL"))
        return filtered_events.withColumns(
            {"channel": F.lit(TOTAL), "behavior": F.lit(TOTAL)}
        )
