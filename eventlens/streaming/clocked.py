"""Streaming jobs that keep small, expiring state in Spark without silently dropping rows.

Spark advances its watermark between batches and silently drops the rows behind it, so lateness
depends on batch boundaries. A clocked job runs two synchronized streaming queries:

1. The admission query checks each row against the log clock, routes late rows to a side output,
   and reduces hot keys to a bounded number of rows.
2. The stateful query keeps its state in RocksDB, with a watermark driven by the same clock.
   Admitted rows are never behind that watermark, so Spark drops none of them, and the cost of a
   batch depends only on its own rows.
"""

import logging
import math
from abc import abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.lateness import AllowedLatenessWindows, with_log_clock
from eventlens.operators.rows import filter_not_null, union_all
from eventlens.session import configured, get_state_partition_configs
from eventlens.sinks.store import Commit, Store
from eventlens.streaming import relay
from eventlens.streaming.event_time import with_heartbeat_watermark, create_heartbeat
from eventlens.streaming.live import CommitCallback, LiveJob, advance_clock

logger = logging.getLogger(__name__)

LATE_TABLE = "late"
STATE_CHECKPOINT_DIR = "_state"

_BATCH_ID_KEY = "state_batch_id"
_STATE_STORE_CONFIGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    "spark.sql.streaming.pollingDelay": "100ms",
}


@dataclass(frozen=True)
class ClockedJob(LiveJob):
    """A streaming job with three steps: ``admit``, ``keep`` and ``emit``.

    ``admitted`` is the schema of the rows passed from ``admit`` to ``keep``. A row's clock is the
    maximum event time of all earlier rows. With ``by_batch`` it is the maximum of all earlier
    batches, like Spark's own watermark: fewer rows are late, but which ones depends on batching.
    """

    admitted: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    by_batch: bool = False

    @property
    def watermark_delay_s(self) -> int:
        return 0

    @abstractmethod
    def admit(self, batch_df: DataFrame, commit: Commit) -> DataFrame:
        """Route late or invalid rows to side outputs and return the stateful query's input."""

    @abstractmethod
    def keep(self, admitted_df: DataFrame) -> DataFrame:
        """Build the stateful plan over the watermarked stream of admitted rows."""

    @abstractmethod
    def emit(self, results_df: DataFrame, commit: Commit) -> None:
        """Write one micro-batch of the stateful query's output."""

    def clock(self, commit: Commit) -> int | None:
        """Return the event time that drives the watermark after a batch has been admitted."""
        return commit.notes.get("clock")

    def clocked(
        self, log_df: DataFrame, commit: Commit, clock_key: str = "clock"
    ) -> DataFrame:
        """Add a ``clock`` column to a batch of log rows and record the new clock in the commit."""
        previous_clock, _ = advance_clock(log_df, commit, clock_key)
        if self.by_batch:
            return log_df.withColumn("clock", F.lit(previous_clock).cast("bigint"))
        return commit.cached(with_log_clock(log_df, previous_clock))

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        admitted_df = self.admit(batch_df, commit)
        relay.send(
            union_all(
                [
                    admitted_df,
                    create_heartbeat(batch_df.sparkSession, self.clock(commit)),
                ]
            ),
            commit,
        )

    def flush(self, commit: Commit) -> None:
        relay.send(create_heartbeat(commit.root.spark, math.inf), commit)

    @contextmanager
    def following(self, store: Store) -> Iterator[CommitCallback]:
        receiver = relay.Receiver(store)
        query = self._start_keeping(store, receiver)

        def await_processing() -> None:
            query.processAllAvailable()
            if not query.isActive:
                raise RuntimeError(
                    f"the query that keeps the state of {self} was stopped"
                )

        def on_commit(_: Commit | None) -> None:
            receiver.deliver(await_processing)
            if batches := [
                batch for batch in query.recentProgress if batch.stateOperators
            ]:
                n_state_rows = sum(op.numRowsTotal for op in batches[-1].stateOperators)
                logger.info("%s holds %s rows of state", self, n_state_rows)

        try:
            await_processing()
            on_commit(None)
            yield on_commit
        finally:
            query.stop()
            receiver.tidy()

    def _start_keeping(self, store: Store, receiver: relay.Receiver) -> StreamingQuery:
        checkpoint = store.root / STATE_CHECKPOINT_DIR
        if _BATCH_ID_KEY in store.notes and not checkpoint.exists():
            raise FileNotFoundError(
                f"can't resume without the state in {checkpoint.path}"
            )

        def commit_batch(results_df: DataFrame, batch_id: int) -> None:
            receiver.tidy()
            if batch_id <= store.notes.get(_BATCH_ID_KEY, -1):
                # Already committed to the tables, but the batch must run to update the state store.
                results_df.write.format("noop").mode("append").save()
                return
            with store.commit() as commit:
                if (
                    commit.cached(results_df).count()
                    or _BATCH_ID_KEY not in commit.notes
                ):
                    self.emit(results_df, commit)
                commit.notes[_BATCH_ID_KEY] = batch_id

        stream_df = receiver.stream(f"{self.admitted}, ts timestamp")
        with configured(
            store.spark, _STATE_STORE_CONFIGS | get_state_partition_configs(store.spark)
        ):
            return (
                self.keep(with_heartbeat_watermark(stream_df, self.watermark_delay_s))
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", checkpoint.path)
                .foreachBatch(commit_batch)
                .start()
            )


def assign_to_open_windows(
    clocked_df: DataFrame, commit: Commit, key: str, windows: AllowedLatenessWindows
) -> DataFrame:
    """Count rows by ``key`` and open window range, appending rows that miss a window to ``late``.

    In that table ``first_end`` and ``last_end`` give the range of missed windows, so the counted
    and late rows of each window add up to its total.
    """
    late_df = filter_not_null(
        clocked_df.withColumns(windows.missed_windows()), "first_end"
    )
    commit.table(LATE_TABLE, "clock").append(late_df)
    on_time_df = filter_not_null(
        clocked_df.withColumns(windows.open_windows()), "first_end"
    )
    return on_time_df.groupBy(key, "first_end", "last_end").agg(
        F.count("*").alias("cnt")
    )
