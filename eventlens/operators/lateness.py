"""Late data handling based on event time, independent of batch boundaries and wall-clock time.

A row's ``clock`` is the maximum event time among all rows that arrived before it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import (
    MIN_EPOCH_S,
    elapsed_seconds,
    floor_div,
    saturating_add_seconds,
)
from eventlens.operators.ranking import window_top_n
from eventlens.operators.rows import filter_not_null, top_n
from eventlens.operators.timeline import Timeline, preceding_max
from eventlens.operators.windows import Windows, count_runs, per_window

COUNT_COLUMNS = ("on_time_cnt", "cnt")

_MOST_BROADCAST_SECONDS = 1 << 20
_SEQ_RANGES = 64


def with_clock(
    df: DataFrame, start: int | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``clock``, resuming from ``start``. Each key has an independent clock."""
    clocked_df = (
        Timeline.of(df, keys, ["seq"]).scan(clock=preceding_max(F.col("epoch_s"))).rows
    )
    return clocked_df.withColumn(
        "clock", F.greatest("clock", F.lit(start).cast("bigint"))
    )


def with_log_clock(df: DataFrame, start: int | None = None) -> DataFrame:
    """Add a log-wide ``clock`` like ``with_clock``, usually without shuffling the rows.

    The clock advances at most once per second of event time. Unless the data spans weeks, these
    steps are broadcast by ``seq`` range, and each row finds its preceding step by binary search.
    """
    arrivals = (
        filter_not_null(df, "epoch_s").groupBy("epoch_s").agg(F.min("seq").alias("seq"))
    )
    arrivals = arrivals.limit(_MOST_BROADCAST_SECONDS + 1).toArrow().sort_by("seq")
    if not 0 < len(arrivals) <= _MOST_BROADCAST_SECONDS:
        return with_clock(df, start)
    times, seqs = (column.to_numpy() for column in arrivals.columns)
    advances_clock = times == np.maximum.accumulate(times)
    times, seqs = times[advances_clock], seqs[advances_clock]

    # Each range also includes the last clock step before it.
    first_seq, last_seq = int(seqs[0]), int(seqs[-1])
    width = (last_seq - first_seq) // _SEQ_RANGES + 1
    range_ids = np.arange(first_seq // width, last_seq // width + 1)
    ends = np.searchsorted(seqs // width, range_ids, "right")
    slices = [slice(max(begin - 1, 0), end) for begin, end in zip([0, *ends], ends)]
    columns = {"_seqs": [seqs[s] for s in slices], "_times": [times[s] for s in slices]}
    steps = df.sparkSession.createDataFrame(pa.table({"_range": range_ids, **columns}))

    range_id = floor_div(F.least("seq", F.lit(last_seq)), width)
    result = df.withColumns({"_range": range_id, "_n_steps": F.lit(0)})
    result = result.join(F.broadcast(steps), "_range", "left")
    for bit in reversed(range(max(map(len, columns["_seqs"])).bit_length())):
        n_steps = F.col("_n_steps")
        is_earlier = F.get("_seqs", n_steps + ((1 << bit) - 1)) < F.col("seq")
        result = result.withColumn(
            "_n_steps", n_steps + F.when(is_earlier, 1 << bit).otherwise(0)
        )
    clock = F.greatest(
        F.get("_times", F.col("_n_steps") - 1), F.lit(start).cast("bigint")
    )
    return result.select(*df.columns, clock.alias("clock"))


@dataclass(frozen=True)
class AllowedLatenessWindows:
    """Event-time windows with a watermark delay and allowed lateness.

    A window closes ``disorder_s`` after its end, accepts late rows for another ``lateness_s``, and
    then expires.
    """

    windows: Windows
    disorder_s: int
    lateness_s: int

    @property
    def patience_s(self) -> int:
        """Seconds the clock must advance past a window's end for the window to expire."""
        return self.disorder_s + self.lateness_s

    def is_too_late(self, clock: Column | str = "clock") -> Column:
        """Return whether all of a row's windows have expired at ``clock``."""
        overdue_s = elapsed_seconds(self.windows.last_end("epoch_s"), clock)
        return F.coalesce(overdue_s >= self.patience_s, F.lit(False))

    def open_windows(self) -> dict[str, Column]:
        """Return ``first_end`` and ``last_end`` of a row's unexpired windows, or nulls if none."""
        first = self._first_end_within(self.patience_s)
        last = self.windows.last_end("epoch_s")
        return {
            "first_end": F.when(first <= last, first),
            "last_end": F.when(first <= last, last),
        }

    def missed_windows(self) -> dict[str, Column]:
        """Return ``first_end`` and ``last_end`` of a row's expired windows, or nulls if none."""
        first = self.windows.first_end("epoch_s")
        last_expired = self.windows.latest_end_by(
            saturating_add_seconds("clock", -self.patience_s)
        )
        last = F.least(self.windows.last_end("epoch_s"), last_expired)
        has_expired = first <= last_expired
        return {
            "first_end": F.when(has_expired, first),
            "last_end": F.when(has_expired, last),
        }

    def split_whole(
        self, spans: DataFrame, key: str, clock: int | None, new_clock: int | None
    ) -> tuple[DataFrame, DataFrame]:
        """Split a batch's ``spans`` into runs for complete windows and spans for partial windows.

        ``clock`` and ``new_clock`` are the log clock before and after the batch. A window is
        complete if it starts after ``clock`` and has expired by ``new_clock``, so no other batch
        can contribute to its counts.
        """
        after_s = MIN_EPOCH_S if clock is None else clock + self.windows.size_s
        if (
            new_clock is None
            or new_clock - self.patience_s < after_s + self.windows.slide_s
        ):
            return spans.filter(F.lit(False)), spans
        first_complete = self.windows.first_end(F.lit(after_s).cast("bigint"))
        last_complete = self.windows.latest_end_by(
            F.lit(new_clock - self.patience_s).cast("bigint")
        )
        first = F.col("first_end")
        last = F.col("last_end")
        slide_s = self.windows.slide_s
        complete_spans = spans.filter(
            (first <= last_complete) & (last >= first_complete)
        ).withColumns(
            {
                "first_end": F.greatest(first, first_complete),
                "last_end": F.least(last, last_complete),
            }
        )
        partial_spans = spans.filter(last > last_complete).withColumn(
            "first_end",
            F.greatest(first, saturating_add_seconds(last_complete, slide_s)),
        )
        if clock is not None:
            earlier_spans = spans.filter(first < first_complete).withColumn(
                "last_end",
                F.least(last, saturating_add_seconds(first_complete, -slide_s)),
            )
            partial_spans = partial_spans.unionByName(earlier_spans)
        return count_runs(complete_spans, [key], self.windows), partial_spans

    def spans(self, clocked_df: DataFrame, key: str) -> DataFrame:
        """Count accepted rows (``cnt``) and on-time rows (``on_time_cnt``) per key and span."""
        first_open = self._first_end_within(self.disorder_s)
        last_end = self.windows.last_end("epoch_s")
        ranges = F.array(
            _range(first_open, last_end, is_on_time=True),
            _range(
                self._first_end_within(self.patience_s),
                F.least(
                    last_end, saturating_add_seconds(first_open, -self.windows.slide_s)
                ),
                is_on_time=False,
            ),
        )
        return (
            clocked_df.select(key, F.inline(ranges))
            .filter(F.col("first_end") <= F.col("last_end"))
            .groupBy(key, "first_end", "last_end")
            .agg(
                F.count_if("is_on_time").alias("on_time_cnt"), F.count("*").alias("cnt")
            )
        )

    def ranking_versions(self, clocked_df: DataFrame, key: str, n: int) -> DataFrame:
        """Return every version of each window's top ``n``, numbered from 0 as ``revision``.

        The first version covers rows that arrived before the window closed. A new version follows
        for each clock second in which late rows changed the ranking. ``as_of_s`` is the last clock
        second included in a version.
        """
        runs = count_runs(
            self.spans(clocked_df, key), [key], self.windows, COUNT_COLUMNS
        )
        on_time = runs.withColumn("cnt", F.col("on_time_cnt")).filter(F.col("cnt") > 0)
        initial_ranking = window_top_n(on_time, key, self.windows, n).withColumn(
            "as_of_s", saturating_add_seconds("window_end", self.disorder_s - 1)
        )
        updated_windows = per_window(
            runs.filter(F.col("cnt") > F.col("on_time_cnt")), self.windows
        )
        running_window = Window.partitionBy(key, "window_end").orderBy("as_of_s")
        updates = (
            self._stragglers(clocked_df, key)
            .join(updated_windows.drop("cnt"), [key, "window_end"])
            .withColumn("cnt", F.col("on_time_cnt") + F.sum("cnt").over(running_window))
            .drop("on_time_cnt")
        )
        top_updates = top_n(updates, ["window_end", "as_of_s"], [F.desc("cnt"), key], n)
        return _build_ranking_versions(initial_ranking.unionByName(top_updates), key, n)

    def _first_end_within(self, wait_s: int) -> Column:
        """Return a row's first window end that is less than ``wait_s`` behind its clock."""
        return self.windows.first_end(
            F.greatest("epoch_s", saturating_add_seconds("clock", -wait_s))
        )

    def _stragglers(self, clocked_df: DataFrame, key: str) -> DataFrame:
        """Count late rows within the allowed lateness, per key, window and clock second."""
        last_closed = self.windows.latest_end_by(
            saturating_add_seconds("clock", -self.disorder_s)
        )
        ranges = clocked_df.filter(F.isnotnull("clock")).select(
            key,
            F.col("clock").alias("as_of_s"),
            self._first_end_within(self.patience_s).alias("first_end"),
            F.least(self.windows.last_end("epoch_s"), last_closed).alias("last_end"),
        )
        spans = (
            ranges.filter(F.col("first_end") <= F.col("last_end"))
            .groupBy(*ranges.columns)
            .agg(F.count("*").alias("cnt"))
        )
        return (
            per_window(spans, self.windows)
            .groupBy(key, "window_end", "as_of_s")
            .agg(F.sum("cnt").alias("cnt"))
        )


def _range(first_end: Column, last_end: Column, is_on_time: bool) -> Column:
    return F.struct(
        first_end.alias("first_end"),
        last_end.alias("last_end"),
        F.lit(is_on_time).alias("is_on_time"),
    )


def _build_ranking_versions(entries: DataFrame, key: str, n: int) -> DataFrame:
    """Build the ranking history from the top ``n`` updated counts per window and second.

    Counts only increase, so each ranking is the top ``n`` keys among the entries so far. A window
    has at most ``n`` entries per second of allowed lateness.
    """
    entry = F.struct((-F.col("cnt")).alias("minus_cnt"), F.col(key).alias("key"))
    window_spec = Window.partitionBy("window_end").orderBy("as_of_s")
    history = F.col("known")
    ranking = F.transform(
        F.slice(F.array_distinct(history["key"]), 1, n),
        lambda top_key: F.element_at(
            history, F.array_position(history["key"], top_key).cast("int")
        ),
    )
    return (
        entries.groupBy("window_end", "as_of_s")
        .agg(F.collect_list(entry).alias("new"))
        .withColumn(
            "known", F.sort_array(F.flatten(F.collect_list("new").over(window_spec)))
        )
        .withColumn("ranking", ranking)
        .withColumn(
            "is_repeat", F.col("ranking").eqNullSafe(F.lag("ranking").over(window_spec))
        )
        .filter(~F.col("is_repeat"))
        .withColumn("revision", F.row_number().over(window_spec).cast("bigint") - 1)
        .select("*", F.posexplode("ranking").alias("index", "entry"))
        .select(
            "window_end",
            "revision",
            "as_of_s",
            (F.col("index") + 1).cast("bigint").alias("row_num"),
            F.col("entry.key").alias(key),
            (-F.col("entry.minus_cnt")).alias("cnt"),
        )
    )
