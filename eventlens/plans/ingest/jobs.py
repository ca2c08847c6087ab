"""Idempotent jobs that ingest, clean and publish events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div
from eventlens.job import Job
from eventlens.operators.rows import filter_not_null, union_all
from eventlens.sinks.quarantine import REJECTS_TABLE, parse_and_quarantine, quarantine
from eventlens.sinks.store import Commit, Store
from eventlens.sources import feeds, kafka
from eventlens.sources.feeds import FEEDS
from eventlens.sources.logs import BEHAVIOR, BEHAVIOR_TOPIC, LOG_LINES
from eventlens.streaming.live import LiveJob


@dataclass(frozen=True)
class IngestLines(LiveJob):
    """Parse the raw lines of one feed into a typed table.

    In strict mode, an invalid line fails the whole batch and nothing is written.
    Tables: events, rejects.
    """

    inputs = (LOG_LINES,)
    result_table = "events"

    feed: str = "behavior"
    strict: bool = False

    def __post_init__(self):
        if self.feed not in FEEDS:
            raise ValueError(f"the feed must be one of {', '.join(FEEDS)}")

    def prepare(self, log_lines: DataFrame) -> DataFrame:
        return log_lines.filter(F.col("feed") == self.feed)

    def update(self, df: DataFrame, commit: Commit) -> None:
        events = parse_and_quarantine(df, commit, FEEDS[self.feed], self.strict)
        commit.table("events", "epoch_s").insert_new(events, ["seq"])


@dataclass(frozen=True)
class QuarantineLines(Job):
    """Quarantine invalid lines from all feeds in one table.

    Tables: rejects, feed_counts (accepted and rejected line counts for the latest run).
    """

    inputs = (LOG_LINES,)
    result_table = REJECTS_TABLE
    report_table = "feed_counts"

    def update(self, df: DataFrame, commit: Commit) -> None:
        invalid_lines = commit.cached(feeds.find_invalid_lines(df))
        quarantine(invalid_lines, commit, once_per="seq")
        n_lines = F.count_if(F.isnull("reason"))
        n_rejected = F.count("reason")
        commit.table("feed_counts").replace(
            union_all([df.select("feed"), invalid_lines.select("feed", "reason")])
            .groupBy("feed")
            .agg((n_lines - n_rejected).alias("accepted"), n_rejected.alias("rejected"))
        )


@dataclass(frozen=True)
class IngestTopic(LiveJob):
    """Ingest each queue message exactly once, deduplicating redeliveries by shard and offset.

    Tables: events, rejects.
    """

    inputs = (BEHAVIOR_TOPIC,)
    result_table = "events"

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select("shard", "msg_offset", "appended_ms", "line")

    def update(self, df: DataFrame, commit: Commit) -> None:
        feed = FEEDS["behavior"]
        parsed = commit.cached(feeds.parse(df.distinct(), feed))
        outputs = {
            "events": feeds.accepted(parsed),
            REJECTS_TABLE: feeds.rejected(parsed, feed),
        }
        for name, messages in outputs.items():
            table = commit.table(name, floor_div("appended_ms", 1000))
            table.insert_new(messages, ["shard", "msg_offset"])


@dataclass(frozen=True)
class DeduplicateBehavior(LiveJob):
    """Deduplicate behavior events, regardless of how late a duplicate arrives.

    Duplicates share an event time, so a batch is checked only against its own time partitions.
    Tables: events.
    """

    inputs = (BEHAVIOR,)
    result_table = "events"

    def prepare(self, behavior: DataFrame) -> DataFrame:
        return filter_not_null(behavior, "epoch_s").drop("seq")

    def update(self, df: DataFrame, commit: Commit) -> None:
        commit.table("events", "epoch_s").insert_new(df.distinct(), df.columns)


@dataclass(frozen=True)
class PublishBehavior(Job):
    """Publish behavior events as text messages without keys.

    The destination is kafka://host:port or a directory for text files, with at-least-once
    delivery. Without a destination, messages are written only to the messages table.
    Tables: messages, rejects.
    """

    inputs = (BEHAVIOR,)
    result_table = "messages"

    destination: str = ""
    topic: str = "hotitems"

    def update(self, df: DataFrame, commit: Commit) -> None:
        lines = feeds.format_lines(df, FEEDS["behavior"])
        quarantine(
            filter_not_null(lines, "reason").drop("line"), commit, once_per="seq"
        )
        messages = lines.filter(F.isnull("reason")).withColumn(
            "topic", F.lit(self.topic)
        )
        sent = commit.table("messages", "epoch_s")
        unsent = sent.unseen(
            messages.select("seq", "topic", "line", "epoch_s"), ["seq", "topic"]
        )
        address = f"{self.destination.rstrip('/')}/{self.topic}"
        if self.destination.startswith(kafka.SCHEME):
            kafka.Topic.from_address(address).publish(unsent)
        elif self.destination:
            unsent.select("line").write.mode("append").text(address)
        sent.append(unsent)

    def result(self, store: Store) -> DataFrame:
        return super().result(store).drop("epoch_s")
