"""Helpers for driving Spark's watermark and timers from the log clock.

The watermark follows *heartbeats*, rows that contain only the clock as ``ts``. Rows that a job
filters out therefore still advance event time, and a final heartbeat flushes all state when the
input ends.

Spark's event time ranges from 1970 to an upper limit that corrupt timestamps can exceed. Deadlines
outside that range are clamped, always to a later point in the run, so state is never evicted early.
"""

import math
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HORIZON_S = 1 << 32
_END_OF_INPUT_S = 2 * _HORIZON_S


def create_heartbeat(spark: SparkSession, clock: float | None) -> DataFrame:
    """Create a row that advances the watermark to ``clock``. Infinity marks the end of input."""
    seconds = (
        _END_OF_INPUT_S if clock == math.inf else min(max(clock or 0, 0), _HORIZON_S)
    )
    return spark.range(1, numPartitions=1).select(
        F.timestamp_seconds(F.lit(seconds)).alias("ts")
    )


def with_heartbeat_watermark(stream_df: DataFrame, delay_s: int) -> DataFrame:
    """Apply a watermark that lags the heartbeats by ``delay_s``, then drop the heartbeat rows."""
    if not 0 <= delay_s < _HORIZON_S:
        raise ValueError("a wait can't be negative or last for centuries")
    # observe() blocks predicate pushdown, which would drop the heartbeats before the watermark.
    watermarked_df = stream_df.withWatermark("ts", f"{delay_s} seconds")
    return watermarked_df.observe("ticks", F.max("ts").alias("clock")).filter(
        F.isnull("ts")
    )


def with_deadline_event_time(
    stream_df: DataFrame, deadline_s: Column | str
) -> DataFrame:
    """Set ``ts`` so that state grouped by it expires when the watermark reaches ``deadline_s``."""
    seconds = F.least(F.greatest(deadline_s, F.lit(1)), F.lit(_HORIZON_S + 1))
    ts = F.timestamp_seconds(seconds).alias(
        "ts", metadata=stream_df.schema["ts"].metadata
    )
    return stream_df.select(*stream_df.drop("ts").columns, ts)


def timer_ms(deadline_s: int) -> int:
    """Return the expiry time of a timer that fires when the watermark reaches ``deadline_s``."""
    return 1000 * min(max(deadline_s, 1), _HORIZON_S + 1)


def timestamp(deadline_s: int) -> datetime:
    """Return the timer's expiry as a datetime, for the event time of a processor's output row."""
    return datetime.fromtimestamp(timer_ms(deadline_s) // 1000, timezone.utc)


def watermark_to_clock_s(watermark_ms: int) -> float:
    """Return a lower bound on the log clock, given the watermark at which a timer fired."""
    return math.inf if watermark_ms > 1000 * _HORIZON_S else watermark_ms // 1000
