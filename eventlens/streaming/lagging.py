"""Windowed counts that use Spark's native watermark and capture the late rows it drops.

Spark has no side output for late rows, so a single query sends each row down two branches: one is
aggregated and the other passes through. Both copies are in the same batch, where the pass-through
copy is checked against the cutoff that Spark applied to the aggregation. That cutoff is the
watermark of the *previous* batch, which reflects only the batches before that one. A late row is
therefore still counted in the batch right after the watermark advances.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import MINUTE
from eventlens.operators.rows import filter_not_null, sums, union_all
from eventlens.operators.windows import Windows
from eventlens.sinks.quarantine import quarantine_invalid_rows
from eventlens.sinks.store import Commit, Store
from eventlens.streaming.counts import COUNTS_TABLE
from eventlens.streaming.live import CHECKPOINT_DIR, advance_clock
from eventlens.streaming.watermarks import (
    WatermarkedJob,
    aggregate_closed_windows,
    with_watermark,
)

LATE_TABLE = "late"

_MAX_EVENT_TIME_S = 1 << 32
_ALLOW_MULTIPLE_STATEFUL_CONF = "spark.sql.streaming.statefulOperator.allowMultiple"


@dataclass(frozen=True)
class AuditedWindowCounts(WatermarkedJob):
    """Counts per ``keys`` and tumbling window, appended once when the watermark closes the window.

    Every event goes to exactly one of the counts, late and rejects tables. Event times before 1970
    are rejected because the watermark would drop them, and those after 2106 because they would
    corrupt it. Use a ``delay_s`` of 0 for a log that is sorted by event time.
    """

    keys: ClassVar[Sequence[str]]
    result_table = COUNTS_TABLE
    rereads_batch = True

    window_s: int = MINUTE

    @property
    def windows(self) -> Windows:
        return Windows(self.window_s, self.window_s)

    @abstractmethod
    def events(self, *logs: DataFrame) -> DataFrame:
        """Return the rows to count. Only these rows advance the watermark."""

    def prepare(self, *logs: DataFrame) -> DataFrame:
        events_df = self.events(*logs)
        if (
            events_df.sparkSession.conf.get(
                _ALLOW_MULTIPLE_STATEFUL_CONF, "true"
            ).lower()
            != "true"
        ):
            raise ValueError(
                f"late rows can't be told without {_ALLOW_MULTIPLE_STATEFUL_CONF}"
            )
        watermarked_df = with_watermark(
            events_df.filter(self._has_usable_time()), self.delay_s
        )
        counts_df = aggregate_closed_windows(watermarked_df, self.keys, self.windows)
        return union_all([counts_df, events_df.select(F.struct("*").alias("arrival"))])

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        events_df = filter_not_null(batch_df, "arrival").select("arrival.*")
        clock = lagging_clock(events_df.filter(self._has_usable_time()), commit)
        window_end = F.when(self._has_usable_time(), self.windows.last_end("epoch_s"))
        valid_df = quarantine_invalid_rows(
            events_df, commit, "epoch_s", until=window_end
        ).withColumns({"window_end": window_end, "clock": F.lit(clock).cast("bigint")})
        is_dropped = F.col("window_end") + self.delay_s < F.col("clock")
        commit.table(LATE_TABLE, "clock").append(valid_df.filter(is_dropped))
        commit.table(COUNTS_TABLE, "window_end").append(
            filter_not_null(batch_df, "cnt").drop("arrival")
        )

    def flush(self, commit: Commit) -> None:
        """Flush open windows from the state store, as the watermark will never close them."""
        if "batch_id" not in commit.notes or commit.notes.get("is_final"):
            return
        state_df = commit.root.spark.read.format("statestore").load(
            (commit.root / CHECKPOINT_DIR).path
        )
        open_windows_df = state_df.select(
            *(f"key.{key}" for key in self.keys),
            F.unix_seconds("key.window.end").alias("window_end"),
            F.col("value.count").alias("cnt"),
        )
        commit.table(COUNTS_TABLE, "window_end").append(open_windows_df)

    def result(self, store: Store) -> DataFrame:
        """Return the counted (``cnt``) and dropped (``late_cnt``) totals per key and window."""
        group_cols = [*self.keys, "window_end"]
        counts_df = store.read(COUNTS_TABLE).select(
            *group_cols, "cnt", F.lit(0).alias("late_cnt")
        )
        late_df = store.read(LATE_TABLE).select(*group_cols, F.lit(0), F.lit(1))
        return (
            counts_df.union(late_df).groupBy(*group_cols).agg(*sums("cnt", "late_cnt"))
        )

    @staticmethod
    def _has_usable_time() -> Column:
        return F.col("epoch_s").between(0, _MAX_EVENT_TIME_S)


def lagging_clock(events_df: DataFrame, commit: Commit) -> int | None:
    """Record a batch, even if empty, and return the clock from before the previous batch."""
    lagged_clock = commit.notes.get("lagging_clock")
    commit.notes["lagging_clock"], _ = advance_clock(events_df, commit)
    return lagged_clock
