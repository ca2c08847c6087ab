"""Skew-tolerant quotas, one-to-one matching, timeouts and streak detection using keyed state.

Each operator has two phases. The first processes a batch in parallel with built-in functions. It
resolves everything that other batches can't affect, reducing even a hot key to a few rows. The
second runs a stateful processor over the stream of remaining rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.functions.time import elapsed_seconds
from eventlens.operators.joins import Tolerance
from eventlens.operators.rows import filter_not_null, top_n, union_all
from eventlens.operators.timeline import Timeline, preceding_max
from eventlens.streaming.processors import (
    BurstPattern,
    ExpiringCounter,
    AdjacentPairProcessor,
    ReorderBuffer,
    RunPattern,
    StreakProcessor,
    TimeoutProcessor,
)

LEFT, RIGHT = 0, 1

Cache = Callable[[DataFrame], DataFrame]

_EVENTS_PER_BUNDLE = 1000


@dataclass(frozen=True)
class Quota:
    """Keeps the first ``limit`` rows to arrive per key. The last key column is the expiry time."""

    keys: Sequence[str]
    limit: int

    def contenders(self, batch_df: DataFrame, is_complete: Column) -> DataFrame:
        """Return the candidate rows for the quota. Each task drops the rest before the shuffle.

        If a key ``is_complete`` in this batch, its rows get a ``row_no`` without using state.
        """
        candidates_df = top_n(
            filter_not_null(batch_df, *self.keys), self.keys, ["seq"], self.limit
        )
        return candidates_df.withColumn(
            "row_no", F.when(is_complete, F.col("row_num"))
        ).drop("row_num")

    def numbered(self, stream_df: DataFrame) -> DataFrame:
        """Assign a ``row_no`` to the remaining candidates and drop those over the limit.

        Rows with a null ``seq`` pass through unchanged. Further stateful operators may follow.
        """
        needs_counter = F.isnotnull("seq") & F.isnull("row_no")
        pending_df = stream_df.filter(needs_counter).drop("row_no", "ts")
        schema = (
            StructType([*pending_df.schema])
            .add("row_no", "long")
            .add("ts", "timestamp")
        )
        numbered_df = pending_df.groupBy(*self.keys).transformWithState(
            ExpiringCounter(self.limit),
            schema,
            "append",
            "eventTime",
            eventTimeColumnName="ts",
        )
        return union_all([numbered_df, stream_df.filter(~needs_counter)])


@dataclass(frozen=True)
class Pairing:
    """Streaming ``joins.match_one_to_one`` over ``key``, ``epoch_s``, ``side`` and ``seq``."""

    key: str
    tolerance: Tolerance

    @property
    def waits_s(self) -> tuple[int, int]:
        """The maximum delay from a row to its match, for each side."""
        return self.tolerance.after_s, self.tolerance.before_s

    @property
    def buffer(self) -> ReorderBuffer:
        return AdjacentPairProcessor(self.waits_s)

    def split(
        self, batch_df: DataFrame, has_key: Column, cache: Cache
    ) -> tuple[DataFrame, DataFrame]:
        """Split timestamped rows into unmatchable rows and match candidates. Triggers an action.

        Only adjacent rows with a key can match. Within one second and side, all rows but the first
        and last lie between rows of the same side, so a key has at most four candidates per second.
        """
        block_cols = [self.key, "epoch_s", "side"]
        has_key = F.coalesce(has_key, F.lit(False))
        seq = F.col("seq")
        first_seq = F.col("_first")
        last_seq = F.col("_last")
        seq_bounds = F.min(seq).alias("_first"), F.max(seq).alias("_last")
        blocks_df = cache(
            batch_df.filter(has_key).groupBy(*block_cols).agg(*seq_bounds)
        )
        boundary_seq = F.explode(F.array_distinct(F.array(first_seq, last_seq))).alias(
            "seq"
        )

        # count() gives Spark the size of the multi-row blocks, so it can broadcast them if small.
        # Otherwise both sides are shuffled by the struct key, so Spark can split a skewed block.
        join_key = F.struct(*block_cols).alias("_block")
        multi_row_df = cache(
            blocks_df.filter(first_seq < last_seq).select(join_key, first_seq, last_seq)
        )
        if multi_row_df.count():
            joined_df = batch_df.select("*", join_key).join(
                multi_row_df, "_block", "left"
            )
            unmatched_df = joined_df.filter(
                ~has_key | ((first_seq < seq) & (seq < last_seq))
            )
        else:
            unmatched_df = batch_df.filter(~has_key)
        return unmatched_df.select(*batch_df.columns), blocks_df.select(
            *block_cols, boundary_seq
        )

    def verdicts(self, stream_df: DataFrame) -> DataFrame:
        """Emit each candidate once, when the ``frontier`` finalizes its ``partner_seq`` or null."""
        output_ddl = f"{AdjacentPairProcessor.event_schema}, partner_seq bigint"
        return _process_in_event_order(stream_df, self.key, self.buffer, output_ddl)


@dataclass(frozen=True)
class TimeoutMatcher:
    """Tracks intervals that a key's ``LEFT`` rows open and ``RIGHT`` rows close within ``limit_s``.

    An outcome has the closing row's ``seq``, ``opened_s`` and ``closed_s``. A timeout has the
    opening row's ``seq`` and a null ``closed_s``. An unmatched closing row has a null ``opened_s``.
    """

    key: str
    limit_s: int

    @property
    def buffer(self) -> ReorderBuffer:
        return TimeoutProcessor(self.limit_s)

    def split(self, batch_df: DataFrame, cache: Cache) -> tuple[DataFrame, DataFrame]:
        """Split a batch into final outcomes and rows that need stateful processing.

        Only the first row per key, second and side can open or close an interval.
        """
        earliest_df = cache(
            batch_df.groupBy(self.key, "epoch_s", "side").agg(F.min("seq").alias("seq"))
        )
        unmatched_df = batch_df.filter(F.col("side") == RIGHT).join(
            earliest_df.select("seq"), "seq", "left_anti"
        )
        null_opened_s = F.lit(None).cast("bigint").alias("opened_s")
        return (
            unmatched_df.select(
                self.key, "seq", null_opened_s, F.col("epoch_s").alias("closed_s")
            ),
            earliest_df,
        )

    def outcomes(self, stream_df: DataFrame) -> DataFrame:
        """Emit each remaining outcome as soon as the ``frontier`` has passed it."""
        output_ddl = "seq bigint, opened_s bigint, closed_s bigint"
        return _process_in_event_order(stream_df, self.key, self.buffer, output_ddl)


@dataclass(frozen=True)
class StreakMatcher:
    """Detects ``runs`` and ``burst`` patterns per key, ordering rows by ``epoch_s`` and ``seq``.

    A match has a ``pattern``, ``first_s``, ``last_s`` and hit count ``n``. Its ``seq`` comes from
    the last row of a run or the first row of a burst.
    """

    key: str
    runs: Sequence[RunPattern]
    burst: BurstPattern

    @property
    def buffer(self) -> ReorderBuffer:
        return StreakProcessor(self.runs, self.burst)

    def split(
        self, batch_df: DataFrame, is_hit: Column, cache: Cache
    ) -> tuple[DataFrame, DataFrame]:
        """Split a batch into final run matches and pre-aggregated events for stateful processing.

        Within a second, later batches sort after this one, so their rows can't interleave. Only the
        first few rows of a second can end a run that began earlier. The rest become a single event.
        """
        group_cols = [self.key, "epoch_s"]
        max_run_length = max(run.n for run in self.runs)
        hit = F.col("is_hit")
        row_no = F.col("no")
        streak = F.col("streak")
        df = batch_df.select(
            *group_cols, "seq", F.coalesce(is_hit, F.lit(False)).alias("is_hit")
        )
        timeline = Timeline.of(df, group_cols, ["seq"]).numbered("no")
        df = timeline.scan(last_miss=preceding_max(F.when(~hit, row_no))).rows
        consecutive_hits = F.when(hit, row_no - F.zeroifnull("last_miss")).otherwise(0)
        df = cache(df.withColumn("streak", consecutive_hits))
        tail_df = df.filter(row_no >= max_run_length)

        run_structs = [
            F.struct(F.lit(run.name), F.lit(run.n).cast("bigint")) for run in self.runs
        ]
        matches_df = (
            tail_df.select("*", F.inline(F.array(*run_structs)).alias("pattern", "n"))
            .filter(streak >= F.col("n"))
            .withColumns({"first_s": F.col("epoch_s"), "last_s": F.col("epoch_s")})
            .select(self.key, "pattern", "seq", "first_s", "last_s", "n")
        )
        head_df = df.filter(row_no < max_run_length).select(
            *group_cols,
            "seq",
            (~hit).alias("breaks"),
            hit.cast("bigint").alias("n_hits"),
        )
        is_streak_start = hit & ((streak == 1) | (row_no == max_run_length))
        tail_summary_df = tail_df.groupBy(*group_cols).agg(
            F.coalesce(
                F.max(F.when(is_streak_start, F.col("seq"))), F.max("seq")
            ).alias("seq"),
            F.bool_or(~hit).alias("breaks"),
            F.least(F.max_by(streak, row_no), F.count("*")).alias("n_hits"),
        )
        events_df = head_df.withColumn("is_single", F.lit(True)).unionByName(
            tail_summary_df.withColumn("is_single", F.lit(False))
        )
        return matches_df, events_df.withColumn("side", F.lit(LEFT))

    def matches(self, stream_df: DataFrame) -> DataFrame:
        """Emit each remaining match as soon as the ``frontier`` has passed it."""
        output_ddl = (
            "pattern string, seq bigint, first_s bigint, last_s bigint, n bigint"
        )
        return _process_in_event_order(stream_df, self.key, self.buffer, output_ddl)


def bundle_stateless_keys(
    events_df: DataFrame, key: str, processor: ReorderBuffer, previous_clock: int | None
) -> DataFrame:
    """Hash a batch's stateless keys into bundles that each take one ``processor`` call.

    Each call costs several state store round trips, and a backlog has millions of small keys. A key
    is stateless if all its events are more than ``reach_s`` before their ``frontier`` and after
    ``previous_clock``, the maximum event time of earlier batches. It moves to ``whole_key`` and is
    replaced by a bundle ID. Collisions with real keys are safe, as the processor separates the rows.
    """
    is_new = (
        elapsed_seconds(F.lit(previous_clock).cast("bigint"), "epoch_s")
        > processor.reach_s
    )
    is_final = elapsed_seconds("epoch_s", "frontier") > processor.reach_s
    boundary_df = events_df.filter(
        ~(F.coalesce(is_new, F.lit(True)) & F.coalesce(is_final, F.lit(False)))
    )
    stateful_keys_df = (
        boundary_df.select(key).distinct().withColumn("_is_held", F.lit(True))
    )
    n_bundles = events_df.count() // _EVENTS_PER_BUNDLE + 1
    bundle_id = F.pmod(F.xxhash64(key), F.lit(n_bundles)).cast(
        events_df.schema[key].dataType
    )
    is_stateless = F.isnull("_is_held")
    key_col = F.col(key)
    key_exprs = {
        key: F.when(is_stateless, bundle_id).otherwise(key_col),
        "whole_key": F.when(is_stateless, key_col),
    }
    return (
        events_df.join(stateful_keys_df, key, "left")
        .withColumns(key_exprs)
        .drop("_is_held")
    )


def _process_in_event_order(
    stream_df: DataFrame, key: str, processor: ReorderBuffer, output_ddl: str
) -> DataFrame:
    event_cols = StructType.fromDDL(processor.event_schema).names
    schema = f"key {stream_df.schema[key].dataType.simpleString()}, {output_ddl}"
    return (
        stream_df.select(key, "whole_key", "frontier", *event_cols)
        .groupBy(key)
        .transformWithState(processor, schema, "append", "eventTime")
        .withColumnRenamed("key", key)
    )
