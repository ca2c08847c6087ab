"""Incremental jobs for item rankings and counts. Late views update the windows they belong to."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import day_seconds, floor_div, local_day
from eventlens.job import Job
from eventlens.operators.ranking import ITEM_LABEL, changelog, contenders
from eventlens.operators.rows import filter_not_null, sums
from eventlens.operators.windows import LAST_HOUR, Windows, count_spans
from eventlens.plans.behavior import ACTIONS, action_counts
from eventlens.plans.items.reports import TOP_ITEMS, filter_item_views, rank_items_sql
from eventlens.sinks.changelog import append_changes
from eventlens.sinks.quarantine import INVALID_TIME_REASON, quarantine
from eventlens.sinks.store import Commit, Periods, Store
from eventlens.sources.feeds import FEEDS, accepted, parse, rejected
from eventlens.sources.logs import BEHAVIOR, BEHAVIOR_TOPIC
from eventlens.streaming.counts import (
    RANKINGS_TABLE,
    CountRuns,
    count_and_rank,
    replace_rankings,
)
from eventlens.streaming.live import LiveJob

VIEWS_SQL = """
SELECT item_id, epoch_s
FROM behavior_stream
WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
"""


@dataclass(frozen=True)
class _ItemRanking(LiveJob):
    rereads_batch = False

    window_s: int = LAST_HOUR.size_s
    slide_s: int = LAST_HOUR.slide_s
    n: int = TOP_ITEMS

    @property
    def windows(self) -> Windows:
        return Windows(self.window_s, self.slide_s)

    @property
    def counts(self) -> CountRuns:
        return CountRuns(["item_id"], self.windows)

    def count(self, views: DataFrame, commit: Commit) -> Periods:
        return self.counts.add(count_spans(views, ["item_id"], self.windows), commit)


@dataclass(frozen=True)
class HotItems(_ItemRanking):
    """Rank the most viewed items per sliding window from raw queue messages.

    Redelivered messages are deduplicated, so each is counted once.
    Tables: rankings, leaderboards, rejects.
    """

    inputs = (BEHAVIOR_TOPIC,)
    result_table = RANKINGS_TABLE

    def update(self, df: DataFrame, commit: Commit) -> None:
        feed = FEEDS["behavior"]
        delivered = commit.table("delivered", floor_div("appended_ms", 1000))
        messages = parse(delivered.unseen(df.distinct(), ["shard", "msg_offset"]), feed)
        time_error = F.when(
            self.windows.last_end("epoch_s").isNull(), INVALID_TIME_REASON
        )
        messages = commit.cached(
            messages.withColumn("reason", F.coalesce("reason", time_error))
        )

        delivered.append(messages.select("shard", "msg_offset", "appended_ms"))
        quarantine(rejected(messages, feed), commit)
        spans = count_spans(
            filter_item_views(accepted(messages)), ["item_id"], self.windows
        )
        count_and_rank(commit, spans, self.counts, self.n, ITEM_LABEL)


@dataclass(frozen=True)
class HotItemsSql(_ItemRanking):
    """Rank the most viewed items per sliding window using SQL on the behavior_stream view.

    Tables: rankings, changes (rows inserted and retracted by each commit).
    """

    inputs = (BEHAVIOR,)
    result_table = RANKINGS_TABLE

    def prepare(self, behavior: DataFrame) -> DataFrame:
        behavior.select("item_id", "behavior", "epoch_s").createOrReplaceTempView(
            "behavior_stream"
        )
        return behavior.sparkSession.sql(VIEWS_SQL)

    def update(self, df: DataFrame, commit: Commit) -> None:
        periods = self.count(df, commit)
        runs = self.counts.of_periods(commit, periods)
        ranked = rank_items_sql(
            contenders(runs, "item_id", self.windows, self.n), self.n
        )
        commit.table(RANKINGS_TABLE, "window_end").replace(ranked, periods)

    def announce(self, commit: Commit) -> None:
        if (changes := commit.changes(RANKINGS_TABLE)) is not None:
            append_changes(changes, commit, "changes")


@dataclass(frozen=True)
class ItemChangelog(_ItemRanking):
    """Maintain a changelog of item leaderboard insertions and retractions per window.

    Tables: changelog, rankings.
    """

    inputs = (BEHAVIOR,)
    result_table = "changelog"

    def prepare(self, behavior: DataFrame) -> DataFrame:
        return filter_item_views(behavior).select("item_id", "epoch_s")

    def update(self, df: DataFrame, commit: Commit) -> None:
        updated_periods = self.count(df, commit)
        replace_rankings(commit, updated_periods, self.counts, self.n)
        log = commit.table("changelog", "window_end")
        periods = log.around(updated_periods, after_s=self.slide_s)
        rankings = commit.table(RANKINGS_TABLE).read(
            log.around(periods, before_s=self.slide_s)
        )
        changes = changelog(rankings, self.windows)
        log.replace(
            changes.select("window_end", "is_add", "row_num", "item_id", "cnt"), periods
        )


@dataclass(frozen=True)
class ItemDailyCounts(Job):
    """Incrementally merge view, cart, favourite and purchase counts per item and day.

    Each run processes only rows above the seq high-water mark, so reruns are idempotent.
    Tables: item_days.
    """

    inputs = (BEHAVIOR,)
    result_table = "item_days"

    def update(self, df: DataFrame, commit: Commit) -> None:
        if "merged_seq" in commit.notes:
            df = df.filter(F.col("seq") > commit.notes["merged_seq"])
        max_seq = df.agg(F.max("seq")).first()[0]
        if max_seq is not None:
            commit.notes["merged_seq"] = max_seq
        counts = (
            filter_not_null(df, "item_id", "epoch_s")
            .groupBy("item_id", local_day())
            .agg(*action_counts(), F.max("epoch_s").alias("last_s"))
        )
        commit.table("item_days", day_seconds()).merge(
            counts,
            lambda combined: combined.groupBy("item_id", "day").agg(
                *sums(*ACTIONS), F.max("last_s").alias("last_s")
            ),
        )

    def run_in_loads(
        self, store: Store, behavior: DataFrame, n_loads: int
    ) -> DataFrame:
        """Backfill in ``n_loads`` incremental loads, so an interruption loses at most one load."""
        min_seq, max_seq = behavior.agg(F.min("seq"), F.max("seq")).first()
        for load_no in range(1, n_loads if min_seq is not None else 0):
            end_seq = min_seq + (max_seq - min_seq) * load_no // n_loads
            self.run(store, behavior.filter(F.col("seq") <= end_seq))
        return self.run(store, behavior)
