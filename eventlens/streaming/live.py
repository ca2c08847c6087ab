"""Streaming jobs that commit each micro-batch exactly once, even across restarts."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.job import Job, create_scratch_store
from eventlens.sinks.store import Commit, Store

CommitCallback = Callable[[Commit], None]

CHECKPOINT_DIR = "_stream"


def _noop_callback(_: Commit) -> None:
    """Do nothing. This is the default post-commit callback."""


@dataclass(frozen=True)
class LiveJob(Job):
    """A job that reads its logs as streams.

    ``prepare`` defines the streaming plan, so its filters and projections are pushed down to the
    scan, and ``update`` is called for each micro-batch. Each batch is read once and cached. A job
    that makes at most two passes over it can disable caching with ``rereads_batch = False``.
    """

    rereads_batch: ClassVar[bool] = True

    def following(self, store: Store) -> AbstractContextManager[CommitCallback]:
        """Return a context manager that yields the callback to run once each commit is visible."""
        return nullcontext(_noop_callback)

    def start(
        self,
        store: Store,
        streams: Sequence[DataFrame],
        trigger_s: int | None = None,
        follower: CommitCallback = _noop_callback,
    ) -> StreamingQuery:
        """Start or resume the query. Without ``trigger_s`` it stops once it has caught up."""
        self._check_resumable(store)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= store.notes.get("batch_id", -1):
                # Already committed to the tables, but the state store may still need this batch.
                batch_df.write.format("noop").mode("append").save()
                return
            with store.commit() as commit:
                if commit.notes.get("is_final"):
                    raise ValueError(
                        f"more input came after the final run into {store.root.path}"
                    )
                self.update(
                    commit.cached(batch_df) if self.rereads_batch else batch_df, commit
                )
                self.announce(commit)
                commit.notes.update(batch_id=batch_id, settings=repr(self))
            follower(commit)

        trigger = (
            {"processingTime": f"{trigger_s} seconds"}
            if trigger_s
            else {"availableNow": True}
        )
        return (
            self.prepare(*streams)
            .writeStream.option(
                "checkpointLocation", (store.root / CHECKPOINT_DIR).path
            )
            .foreachBatch(commit_batch)
            .trigger(**trigger)
            .start()
        )

    def wait_for(self, query: StreamingQuery) -> None:
        """Block until ``query`` terminates, raising its exception if it failed."""
        query.awaitTermination()

    def keep_up(
        self, store: Store, streams: Sequence[DataFrame], trigger_s: int
    ) -> None:
        """Process new rows every ``trigger_s`` seconds until the query is stopped."""
        self._check_resumable(store)
        with self.following(store) as on_commit:
            self.wait_for(self.start(store, streams, trigger_s, on_commit))

    def catch_up(
        self, store: Store, streams: Sequence[DataFrame], final: bool = False
    ) -> None:
        """Process all available rows, then stop. Set ``final`` if no more input will arrive."""
        self._check_resumable(store)
        with self.following(store) as on_commit:
            self.wait_for(self.start(store, streams, follower=on_commit))
            if final:
                on_commit(self._finish(store, streams))

    def _finish(self, store: Store, streams: Sequence[DataFrame]) -> Commit:
        with store.commit() as commit:
            if "batch_id" not in commit.notes:
                schema = self.prepare(*streams).schema
                self.update(store.spark.createDataFrame([], schema), commit)
            self.flush(commit)
            self.announce(commit)
            commit.notes["is_final"] = True
        return commit

    def _check_resumable(self, store: Store) -> None:
        metadata = store.notes
        checkpoint = store.root / CHECKPOINT_DIR
        if metadata.get("settings", repr(self)) != repr(self):
            raise ValueError(
                f"{store.root.path} was written with {metadata['settings']}"
            )
        if "batch_id" in metadata and not checkpoint.exists():
            raise FileNotFoundError(
                f"can't resume without the checkpoint {checkpoint.path}"
            )


def replay(job: LiveJob, spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the complete logs in ``data_dir`` through ``job`` and return its final result."""
    store = create_scratch_store(job, spark)
    streams = [log.stream(spark, log.path_in(data_dir)) for log in job.inputs]
    job.catch_up(store, streams, final=True)
    return job.result(store)


def advance_clock(
    batch_df: DataFrame, commit: Commit, clock_key: str = "clock"
) -> tuple[int | None, int | None]:
    """Record the maximum event time seen and return its values before and after ``batch_df``."""
    previous_clock = commit.notes.get(clock_key)
    new_clock = batch_df.agg(
        F.greatest(F.max("epoch_s"), F.lit(previous_clock))
    ).first()[0]
    commit.notes[clock_key] = new_clock
    return previous_clock, new_clock


def is_crossed_by_clock(
    time_col: Column, previous_clock: int | None, new_clock: int | None
) -> Column:
    """Return whether ``time_col`` is in ``[previous_clock, new_clock)``. None means unbounded."""
    is_new = F.lit(True) if previous_clock is None else time_col >= previous_clock
    return is_new if new_clock is None else is_new & (time_col < new_clock)
