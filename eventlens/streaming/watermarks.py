"""Operators backed by Spark's built-in streaming state, for results needed within seconds.

The cost of a batch depends only on its own rows, state is evicted as the watermark advances, and
each result is emitted once. The trade-off is that Spark drops rows older than the watermark, which
starts at the Unix epoch.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import try_timestamp
from eventlens.operators.joins import Tolerance
from eventlens.operators.rows import filter_not_null
from eventlens.operators.windows import Windows
from eventlens.streaming.live import LiveJob

logger = logging.getLogger(__name__)

_REPORT_INTERVAL_S = 30


def with_watermark(stream: DataFrame, delay_s: int = 0) -> DataFrame:
    """Add the event-time column ``ts`` with a watermark delay of ``delay_s`` for out-of-order rows.

    One extra millisecond is allowed so that rows exactly at the watermark aren't treated as late.
    A delay of 0 is therefore safe for a log that is sorted by time.
    """
    timestamped = filter_not_null(
        stream.withColumn("ts", try_timestamp("epoch_s")), "ts"
    )
    return timestamped.withWatermark("ts", f"{delay_s * 1000 + 1} milliseconds")


def aggregate_closed_windows(
    stream: DataFrame, keys: Sequence[str], windows: Windows
) -> DataFrame:
    """Compute ``cnt`` per key and ``window_end``, emitting each window in the batch that closes it.

    Events are pre-aggregated per pane, so only pane counts are replicated to overlapping windows.
    """
    size = f"{windows.size_s} seconds"
    slide = f"{windows.slide_s} seconds"
    pane = f"{math.gcd(windows.size_s, windows.slide_s)} seconds"
    counts = stream.groupBy(F.window("ts", pane), *keys).agg(F.count("*").alias("cnt"))
    if windows.size_s > windows.slide_s:
        sliding_window = F.window("window", size, slide)
        counts = counts.groupBy(sliding_window, *keys).agg(F.sum("cnt").alias("cnt"))
    return counts.select(*keys, F.unix_seconds("window.end").alias("window_end"), "cnt")


def outer_interval_join(
    left: DataFrame, right: DataFrame, key: str, tolerance: Tolerance
) -> DataFrame:
    """Full outer join two streams on ``key`` within the time ``tolerance``.

    Matches are emitted immediately, and unmatched rows once the watermark rules out a match.
    Returns ``key`` and the structs ``left`` and ``right``, one of which may be null. All buffered
    rows of a key are compared in one task, so use ``interval_join`` for heavily skewed keys.
    """

    def prepare_side(df: DataFrame, name: str) -> DataFrame:
        fields = F.struct(*df.drop(key, "ts").columns).alias(name)
        return df.select(
            F.col(key).alias(f"{name}_key"), F.col("ts").alias(f"{name}_ts"), fields
        )

    in_range = F.col("right_ts").between(
        F.col("left_ts") - F.expr(f"INTERVAL {tolerance.before_s} SECONDS"),
        F.col("left_ts") + F.expr(f"INTERVAL {tolerance.after_s} SECONDS"),
    )
    same_key = F.col("left_key") == F.col("right_key")
    joined = prepare_side(left, "left").join(
        prepare_side(right, "right"), same_key & in_range, "full"
    )
    return joined.select(
        F.coalesce("left_key", "right_key").alias(key), "left", "right"
    )


@dataclass(frozen=True)
class WatermarkedJob(LiveJob):
    """A live job with a stateful ``prepare`` and a watermark delay of ``delay_s``.

    Intended for unbounded streams: results stay pending until the watermark reaches them. Each
    batch in which Spark drops late rows logs a warning with the count. Rows that a task has already
    partially aggregated count as a single dropped row.
    """

    rereads_batch = False

    delay_s: int = 0

    def wait_for(self, query: StreamingQuery) -> None:
        terminated, last_logged_id = False, -1
        while not terminated:
            terminated = query.awaitTermination(_REPORT_INTERVAL_S)
            for progress in query.recentProgress:
                n_dropped = sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                )
                if n_dropped and progress.batchId > last_logged_id:
                    last_logged_id = progress.batchId
                    logger.warning(
                        "%s dropped %s late rows in batch %s",
                        self,
                        n_dropped,
                        last_logged_id,
                    )
