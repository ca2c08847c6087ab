"""Time-bounded pattern matching on a watermarked stream, using keyed state and event-time timeouts.

State is partitioned by key bucket and short time slice rather than by key. This lets one call match
many keys, spreads a hot key across tasks, and expires each group with its slice. Events near a
slice boundary are replicated to the neighbouring slices that need them. Keys must be integers.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.functions.time import floor_div

Matcher = Callable[[pd.DataFrame], pd.DataFrame]

_EVENT_COLUMNS = ["key", "epoch_s", "seq", "meets"]


@dataclass(frozen=True)
class StateSliceSpec:
    """State partitioning. Results are emitted after their slice ends; buckets keep groups small."""

    slice_s: int
    n_buckets: int


def consecutive(
    stream: DataFrame,
    key: str,
    steps: Sequence[Column],
    within_s: int,
    spec: StateSliceSpec,
) -> DataFrame:
    """Streaming equivalent of ``sequences.match_consecutive``."""
    n_steps = len(steps)

    def match(events: pd.DataFrame) -> pd.DataFrame:
        by_key = events.groupby("key")
        first_s = by_key["epoch_s"].shift(n_steps - 1, fill_value=0)
        is_match = events["epoch_s"] - first_s < within_s
        for step in range(n_steps):
            bitmask = by_key["meets"].shift(n_steps - 1 - step, fill_value=0)
            is_match &= (bitmask & (1 << step)) > 0
        return events.assign(found=first_s)[is_match]

    matches = _match_per_slice(stream, key, steps, match, spec, back_s=within_s)
    return matches.select("seq", "key", "found", "epoch_s").toDF(
        "seq", key, "first_s", "last_s"
    )


def followed_by(
    stream: DataFrame,
    key: str,
    first: Column,
    then: Column,
    within_s: int,
    spec: StateSliceSpec,
) -> DataFrame:
    """Streaming ``sequences.with_is_followed``. Emits each result after its time limit expires."""

    def match(events: pd.DataFrame) -> pd.DataFrame:
        is_first, is_then = ((events["meets"] & bit) > 0 for bit in (1, 2))
        then_s = events["epoch_s"].where(is_then).groupby(events["key"]).shift(-1)
        is_followed = (
            then_s.groupby(events["key"]).bfill() - events["epoch_s"] < within_s
        )
        return events.assign(found=is_followed.astype("int64"))[is_first]

    results = _match_per_slice(
        stream, key, [first, then], match, spec, ahead_s=within_s
    )
    is_followed = (F.col("found") > 0).alias("is_followed")
    return results.select("seq", F.col("key").alias(key), "epoch_s", is_followed)


def _match_per_slice(
    stream: DataFrame,
    key: str,
    conditions: Sequence[Column],
    matcher: Matcher,
    spec: StateSliceSpec,
    back_s: int = 0,
    ahead_s: int = 0,
) -> DataFrame:
    """Buffer each slice until the watermark passes its end plus ``ahead_s``, then run ``matcher``.

    ``matcher`` receives the sorted events, where bit i of ``meets`` is set if condition i holds. It
    returns a subset of them with an integer ``found`` column. Each slice emits only the rows within
    its own time range.
    """
    slice_s = spec.slice_s

    def process_slice(
        group_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        slice_no = int(group_key[0])
        buffered = (
            [pd.DataFrame(dict(zip(_EVENT_COLUMNS, state.get)))] if state.exists else []
        )
        if state.hasTimedOut:
            state.remove()
            matches = matcher(
                buffered[0].sort_values(["epoch_s", "seq"], ignore_index=True)
            )
            yield matches[matches["epoch_s"] // slice_s == slice_no]
        else:
            events = pd.concat(
                [*buffered, *(batch[_EVENT_COLUMNS] for batch in batches)]
            )
            state.update(tuple(events[name].tolist() for name in _EVENT_COLUMNS))
            timeout_ms = ((slice_no + 1) * slice_s + ahead_s - 1) * 1000
            state.setTimeoutTimestamp(
                max(timeout_ms, state.getCurrentWatermarkMs() + 1)
            )

    bitmask = sum(
        F.when(cond, 1 << bit).otherwise(0) for bit, cond in enumerate(conditions)
    )
    target_slices = F.sequence(
        floor_div(F.col("epoch_s") - ahead_s, slice_s),
        floor_div(F.col("epoch_s") + back_s, slice_s),
    )
    return (
        stream.withColumns({"key": F.col(key), "meets": bitmask})
        .select(*_EVENT_COLUMNS, "ts", F.explode(target_slices).alias("slice_no"))
        .withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(spec.n_buckets)))
        .groupBy("slice_no", "bucket")
        .applyInPandasWithState(
            process_slice,
            ", ".join(f"{name} bigint" for name in [*_EVENT_COLUMNS, "found"]),
            ", ".join(f"{name} array<bigint>" for name in _EVENT_COLUMNS),
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
