"""Streaming monitor that records every raw log line as counted, late or rejected."""

from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import elapsed_seconds, window_end
from eventlens.operators.lateness import with_clock
from eventlens.operators.rows import add_counts, filter_not_null, union_all
from eventlens.sinks.changelog import append_changes
from eventlens.sinks.console import print_added
from eventlens.sinks.quarantine import REJECTS_TABLE, quarantine
from eventlens.sinks.store import Commit, Store
from eventlens.sources.feeds import FEEDS, validate_lines
from eventlens.sources.logs import LOG_LINES
from eventlens.streaming.clocked import LATE_TABLE
from eventlens.streaming.live import CommitCallback, LiveJob

HOURS_TABLE = "hours"

_OPEN_HOURS_TABLE = "open_hours"


@dataclass(frozen=True)
class LogFilesMonitor(LiveJob):
    """Count lines per feed in hourly windows, recording late and invalid lines separately.

    Each feed has its own watermark (its maximum event time minus its delay), so a lagging feed
    neither blocks the others nor has its lines marked late by them. A window is finalized,
    appended and printed once, when the watermark reaches its end.
    Tables: hours, open_hours (one or two rows per feed), late, rejects.
    """

    inputs = (LOG_LINES,)
    shown_tables = ()
    rereads_batch = False

    behavior_wait_s: int = 0
    access_wait_s: int = 1
    ad_clicks_wait_s: int = 0
    logins_wait_s: int = 3
    orders_wait_s: int = 0
    receipts_wait_s: int = 0
    printed_rows: int = 10_000

    def update(self, df: DataFrame, commit: Commit) -> None:
        checked_lines = commit.cached(validate_lines(df))
        quarantine(filter_not_null(checked_lines, "reason").drop("epoch_s"), commit)
        valid_lines = (
            filter_not_null(checked_lines, "epoch_s")
            .drop("reason")
            .select("*", window_end())
        )

        max_event_times = commit.notes.setdefault("clocks", {})
        lines = with_clock(valid_lines, keys=["feed"])
        lines = commit.cached(
            lines.withColumn(
                "clock", F.greatest("clock", _lookup_by_feed(max_event_times))
            )
        )
        is_late = self._has_closed(F.col("clock"))
        commit.table(LATE_TABLE, "clock").append(lines.filter(is_late))
        max_event_times.update(
            lines.groupBy("feed").agg(F.max(F.greatest("clock", "epoch_s"))).collect()
        )

        batch_counts = _counts(lines.filter(~is_late))
        open_hours = commit.table(_OPEN_HOURS_TABLE)
        hourly_counts = commit.cached(
            add_counts(batch_counts.unionByName(open_hours.read(like=batch_counts)))
        )
        is_closed = self._has_closed(_lookup_by_feed(max_event_times))
        append_changes(hourly_counts.filter(is_closed), commit, HOURS_TABLE)
        open_hours.replace(hourly_counts.filter(~is_closed))

    def flush(self, commit: Commit) -> None:
        open_hours = commit.table(_OPEN_HOURS_TABLE)
        append_changes(open_hours.read(), commit, HOURS_TABLE)
        open_hours.clear()

    def following(self, store: Store) -> AbstractContextManager[CommitCallback]:
        print_options = {
            "label": "feed",
            "order": ["window_end"],
            "n_rows": self.printed_rows,
        }
        return nullcontext(partial(print_added, table=HOURS_TABLE, **print_options))

    def result(self, store: Store) -> DataFrame:
        """Return the number of counted, late and rejected lines per feed and closed window."""
        rejects = store.read(REJECTS_TABLE).withColumn(
            "window_end", F.lit(None).cast("bigint")
        )
        counts_by_status = {
            "counted": store.read(HOURS_TABLE),
            "late": _counts(store.read(LATE_TABLE)),
            "rejected": _counts(rejects),
        }
        return union_all(
            counts.select("feed", "window_end", F.lit(status).alias("status"), "cnt")
            for status, counts in counts_by_status.items()
        )

    def _has_closed(self, max_event_time: Column) -> Column:
        delay_s = _lookup_by_feed(
            {feed: getattr(self, f"{feed}_wait_s") for feed in FEEDS}
        )
        return F.coalesce(
            elapsed_seconds("window_end", max_event_time) >= delay_s, F.lit(False)
        )


def _lookup_by_feed(values_by_feed: Mapping[str, int]) -> Column:
    cases = (F.when(F.col("feed") == feed, values_by_feed.get(feed)) for feed in FEEDS)
    return F.coalesce(*cases).cast("bigint")


def _counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("feed", "window_end").agg(F.count("*").alias("cnt"))
