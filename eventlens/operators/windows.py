"""Sliding window counts whose cost is independent of how much the windows overlap.

A one-hour window with a five-second slide puts each event in 720 windows. Instead of duplicating
events, each row represents a range of windows, from ``first_end`` to ``last_end`` inclusive:

* a *span* adds a partial ``cnt`` to each window in its range, and a key's spans may overlap;
* a *run* holds its key's total ``cnt`` for each window in its range, so runs don't overlap.

Only the final runs are exploded into one row per window, after the last shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import DAY, HOUR, MINUTE, floor_div

_WINDOWS_PER_BLOCK = 2880


@dataclass(frozen=True)
class Windows:
    """Sliding windows ``window_end - size_s <= time < window_end``, starting every ``slide_s``.

    A window end that overflows bigint is null.
    """

    size_s: int
    slide_s: int

    def __post_init__(self):
        if not 0 < self.slide_s <= self.size_s:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def offset_s(self) -> int:
        """The offset of each window end from a multiple of the slide."""
        return self.size_s % self.slide_s

    def first_end(self, epoch_s: Column | str) -> Column:
        """Return the end of the first window that contains ``epoch_s``."""
        return F.try_add(epoch_s, self.slide_s - self._since_end(epoch_s))

    def last_end(self, epoch_s: Column | str) -> Column:
        """Return the end of the last window that contains ``epoch_s``."""
        return F.try_add(epoch_s, self.size_s - F.pmod(epoch_s, F.lit(self.slide_s)))

    def latest_end_by(self, epoch_s: Column | str) -> Column:
        """Return the latest window end at or before ``epoch_s``."""
        return F.try_subtract(epoch_s, self._since_end(epoch_s))

    def _since_end(self, epoch_s: Column | str) -> Column:
        remainder = F.pmod(epoch_s, F.lit(self.slide_s))
        return (
            F.pmod(remainder - self.offset_s, F.lit(self.slide_s))
            if self.offset_s
            else remainder
        )


LAST_HOUR = Windows(HOUR, 5 * MINUTE)


def window_counts(
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    weight: Column | None = None,
) -> DataFrame:
    """Count events per key and ``window_end`` as ``cnt``. Empty windows are omitted."""
    runs = count_runs(count_spans(events, keys, windows, weight), keys, windows)
    return per_window(runs, windows).select(*keys, "window_end", "cnt")


def count_spans(
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    weight: Column | None = None,
) -> DataFrame:
    """Aggregate events into one span per key and window range, summing ``weight`` (default 1).

    An event whose last window end is null is not counted in any window.
    """
    cnt = F.count("*") if weight is None else F.sum(weight)
    bounds = {
        "first_end": windows.first_end("epoch_s"),
        "last_end": windows.last_end("epoch_s"),
    }
    return events.withColumns(bounds).groupBy(*keys, *bounds).agg(cnt.alias("cnt"))


def split_at_block_boundaries(
    ranges: DataFrame, windows: Windows, block_s: int
) -> DataFrame:
    """Split spans or runs at multiples of ``block_s``, so each row's window ends share a block."""
    block = F.col("_block")
    first_end = F.col("first_end")
    last_end = F.col("last_end")
    first_block = floor_div(first_end, block_s)
    last_block = floor_div(last_end, block_s)
    bounds = {
        "first_end": F.when(block == first_block, first_end).otherwise(
            windows.first_end(block * block_s - 1)
        ),
        "last_end": F.when(block == last_block, last_end).otherwise(
            windows.latest_end_by((block + 1) * block_s - 1)
        ),
    }
    blocks = ranges.withColumn("_block", F.explode(F.sequence(first_block, last_block)))
    return blocks.withColumns(bounds).filter(first_end <= last_end).drop("_block")


def count_runs(
    spans: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    measures: Sequence[str] = ("cnt",),
    block_s: int | None = None,
) -> DataFrame:
    """Merge overlapping spans into runs, using a running sum of deltas at their starts and ends.

    The sum is partitioned into time blocks of ``block_s``, so even a global count is distributed
    across many tasks, and no run crosses a block boundary.
    """
    block_s = block_s or max(
        windows.size_s, min(DAY, _WINDOWS_PER_BLOCK * windows.slide_s)
    )
    sign = F.col("_sign")
    boundary = F.when(sign > 0, F.col("first_end") - 1).otherwise(F.col("last_end"))
    deltas = (
        split_at_block_boundaries(spans, windows, block_s)
        .withColumn("_sign", F.explode(F.lit([1, -1])))
        .select(
            *keys,
            floor_div("first_end", block_s).alias("_block"),
            boundary.alias("_after"),
            *((sign * F.col(measure)).alias(measure) for measure in measures),
        )
    )
    window_spec = Window.partitionBy(*keys, "_block").orderBy("_after")
    cumulative = window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = deltas.withColumns(
        {
            "_until": F.lead("_after").over(window_spec),
            **{m: F.sum(m).over(cumulative) for m in measures},
        }
    )
    runs = running_totals.select(
        *keys,
        windows.first_end("_after").alias("first_end"),
        windows.latest_end_by("_until").alias("last_end"),
        *measures,
    )
    is_nonzero = sum(F.abs(measure) for measure in measures) > 0
    return runs.filter((F.col("first_end") <= F.col("last_end")) & is_nonzero)


def per_window(runs: DataFrame, windows: Windows) -> DataFrame:
    """Explode runs into one row per ``window_end``."""
    window_ends = F.sequence("first_end", "last_end", F.lit(windows.slide_s))
    return runs.withColumn("window_end", F.explode(window_ends)).drop(
        "first_end", "last_end"
    )


def to_window_runs(counts: DataFrame) -> DataFrame:
    """Convert each ``window_end`` row to a single-window run."""
    bounds = dict.fromkeys(("first_end", "last_end"), F.col("window_end"))
    return counts.withColumns(bounds).drop("window_end")


def window_distinct_counts(
    events: DataFrame, keys: Sequence[str], distinct_col: str, windows: Windows
) -> DataFrame:
    """Compute the exact distinct count (``members``) and event count (``cnt``) per key and window.

    The runs of one ``distinct_col`` value don't overlap, so counting runs counts each value once.
    """
    group_keys = [*keys, distinct_col]
    value_runs = count_runs(
        count_spans(events, group_keys, windows), group_keys, windows
    )
    spans = value_runs.groupBy(*keys, "first_end", "last_end").agg(
        F.count("*").alias("members"), F.sum("cnt").alias("cnt")
    )
    return per_window(count_runs(spans, keys, windows, ["members", "cnt"]), windows)
