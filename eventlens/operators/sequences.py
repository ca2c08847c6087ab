"""Pattern matching over the events of each key, ordered by ``epoch_s``, then ``seq``.

A condition that evaluates to null for an event is treated as false.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import elapsed_seconds, floor_div
from eventlens.operators.rows import sums
from eventlens.operators.timeline import EVENT_ORDER, Timeline, next_non_null

_WAITS_PER_BLOCK = 512


def match_consecutive(
    events: DataFrame,
    key: str,
    steps: Sequence[Column],
    within_s: int,
    inclusive: bool = False,
) -> DataFrame:
    """Find strictly consecutive events that match ``steps`` in order. Matches may overlap.

    A match must span less than ``within_s`` seconds, or at most ``within_s`` if ``inclusive``.
    Returns the key, the last event's ``seq``, ``first_s`` and ``last_s``.
    """
    if not steps:
        raise ValueError("a pattern needs at least one step")
    step_cols = [f"_meets_{index}" for index in range(len(steps))]
    flagged = events.withColumns(dict(zip(step_cols, steps))).select(
        key, "seq", "epoch_s", *step_cols
    )
    event = F.struct("epoch_s", *step_cols)
    lag_cols = [f"_back_{offset}" for offset in range(1, len(steps))]
    match = [*map(F.col, reversed(lag_cols)), event]
    first_s = match[0]["epoch_s"]
    return (
        Timeline.of(flagged, [key])
        .lagged(event, lag_cols)
        .rows.filter(
            reduce(operator.and_, (row[step] for row, step in zip(match, step_cols)))
        )
        .filter(
            elapsed_seconds(first_s, "epoch_s")
            <= (within_s if inclusive else within_s - 1)
        )
        .select("seq", key, first_s.alias("first_s"), F.col("epoch_s").alias("last_s"))
    )


def with_is_followed(
    events: DataFrame,
    keys: Sequence[str],
    trigger: Column,
    follow_up: Column,
    within_s: int,
) -> DataFrame:
    """Return the events that match ``trigger``, with an ``is_followed`` flag.

    The flag is true if a later event matches ``follow_up`` in less than ``within_s`` seconds. The
    two need not be consecutive, and one follow-up may match several triggers.
    """
    timeline = Timeline.of(events.filter(trigger | follow_up), keys)
    rows = timeline.scan(
        _next_s=next_non_null(F.when(follow_up, F.col("epoch_s")))
    ).rows
    is_followed = F.coalesce(
        elapsed_seconds("epoch_s", "_next_s") < within_s, F.lit(False)
    )
    return rows.filter(trigger).withColumn("is_followed", is_followed).drop("_next_s")


def find_streak_events(
    events: DataFrame,
    key: str,
    condition: Column,
    breaker_columns: Sequence[str] = (),
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return each event that matches ``condition``, with the ``breaker`` that ends its streak.

    ``breaker`` is the next non-matching event, as a struct of ``epoch_s``, ``seq`` and
    ``breaker_columns``. It is null if the streak continues through the key's last event.
    """
    flagged = events.withColumn("_is_member", F.coalesce(condition, F.lit(False)))
    breaker = F.when(~F.col("_is_member"), F.struct("epoch_s", "seq", *breaker_columns))
    rows = Timeline.of(flagged, [key], order).scan(breaker=next_non_null(breaker)).rows
    return rows.filter("_is_member").drop("_is_member")


def build_timer_windows(
    events: DataFrame,
    key: str,
    trigger: Column,
    duration_s: int,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Group events into fixed-duration timer windows that never extend or overlap.

    An event that matches ``trigger`` joins the active timer, or starts one that runs for
    ``duration_s`` (end inclusive). Any other event cancels the timer. Returns the key, the first
    event's ``seq`` and ``start_s``, the ``last_s`` and ``n_events`` of the matching events, and the
    cancelling event's ``ended_s`` and ``ended_seq``, which are null if the timer expired.
    """
    # Pre-aggregate per second so a streak's size is bounded by its duration, not its event volume.
    per_second = (
        find_streak_events(events, key, trigger, order=order)
        .groupBy(F.struct(key, "breaker").alias("streak"), "epoch_s")
        .agg(F.min("seq").alias("seq"), F.count("*").alias("n_events"))
    )
    breaker = F.col("streak.breaker")
    cancel_event = F.when(
        elapsed_seconds("start_s", breaker["epoch_s"]) <= duration_s, breaker
    )
    return (
        _with_timer_starts(per_second, duration_s)
        .groupBy("streak", "start_s")
        .agg(
            F.min_by("seq", "epoch_s").alias("seq"),
            F.max("epoch_s").alias("last_s"),
            *sums("n_events"),
        )
        .select(
            f"streak.{key}",
            cancel_event["epoch_s"].alias("ended_s"),
            cancel_event["seq"].alias("ended_seq"),
            "*",
        )
        .drop("streak")
    )


def _with_timer_starts(per_second: DataFrame, duration_s: int) -> DataFrame:
    """Add ``start_s``, the start time of the timer that each row belongs to.

    Each start depends on the previous one, which a window function can't express. Instead, split
    each streak into time blocks, in which each row points to the first row after its timer would
    expire. Following the pointers gives a block's last start for each candidate first start. Only
    these summaries are folded across blocks.
    """
    block_s = _WAITS_PER_BLOCK * (duration_s + 1)
    block_window = Window.partitionBy("streak", "block").orderBy("offset_s")
    next_index = F.count("*").over(
        block_window.rangeBetween(Window.unboundedPreceding, duration_s)
    )
    entry = F.struct("epoch_s", "seq", "n_events", "next")
    blocks = (
        per_second.withColumn("block", floor_div("epoch_s", block_s))
        .withColumn("offset_s", F.pmod("epoch_s", F.lit(block_s)))
        .withColumn("next", next_index.cast("int"))
        .groupBy("streak", "block")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("seconds"),
            F.count_if(F.col("offset_s") < duration_s).cast("int").alias("n_early"),
            (F.max("offset_s") >= block_s - duration_s).alias("reaches_out"),
        )
    )
    entries = F.col("seconds")
    candidate_indices = F.sequence(F.lit(0), F.least("n_early", F.size(entries) - 1))

    def can_start(epoch_s: Column, last_start_s: Column) -> Column:
        return F.coalesce(
            elapsed_seconds(last_start_s, epoch_s) > duration_s, F.lit(True)
        )

    def find_start_indices(first_index: Column) -> Column:
        def append_next_start(starts: Column, _: Column) -> Column:
            next_start = F.get(entries, F.element_at(starts, -1))["next"]
            has_next = next_start < F.size(entries)
            return F.when(has_next, F.array_append(starts, next_start)).otherwise(
                starts
            )

        return F.aggregate(
            F.slice(entries, 2, _WAITS_PER_BLOCK),
            F.array(first_index),
            append_next_start,
        )

    def summarize_path(first_index: Column) -> Column:
        last_start_s = entries[F.array_max(find_start_indices(first_index))]["epoch_s"]
        return F.struct(
            entries[first_index]["epoch_s"].alias("first_s"),
            last_start_s.alias("last_start_s"),
        )

    def append_carry(acc: Column, block: Column) -> Column:
        last_start_s = F.element_at(acc, -1)
        path = F.get(
            F.filter(block["ways"], lambda p: can_start(p["first_s"], last_start_s)), 0
        )
        return F.array_append(acc, F.coalesce(path["last_start_s"], last_start_s))

    # A block with no events near either boundary is independent of the others.
    boundary_blocks = blocks.filter((F.col("n_early") > 0) | F.col("reaches_out"))
    block_summary = F.struct(
        "block", F.transform(candidate_indices, summarize_path).alias("ways")
    )
    initial_carry = F.array(F.lit(None).cast("bigint"))
    carries = (
        boundary_blocks.select("streak", block_summary.alias("ways"))
        .groupBy("streak")
        .agg(F.sort_array(F.collect_list("ways")).alias("blocks"))
        .withColumn("carried_s", F.aggregate("blocks", initial_carry, append_carry))
        .select("streak", F.inline(F.arrays_zip("blocks.block", "carried_s")))
    )

    carried_s = F.col("carried_s")
    first_index = F.get(
        F.filter(
            candidate_indices, lambda i: can_start(entries[i]["epoch_s"], carried_s)
        ),
        0,
    )
    carried_timer = _timer_struct(
        carried_s, F.slice(entries, 1, F.coalesce(first_index, F.size(entries)))
    )
    new_timers = F.transform(
        F.array_compact(find_start_indices(first_index)),
        lambda i: _timer_struct(
            entries[i]["epoch_s"], F.slice(entries, i + 1, entries[i]["next"] - i)
        ),
    )
    return (
        blocks.join(carries, ["streak", "block"], "left")
        .select("streak", F.inline(F.array_append(new_timers, carried_timer)))
        .select("streak", "start_s", F.inline("seconds"))
    )


def _timer_struct(start_s: Column, entries: Column) -> Column:
    return F.struct(start_s.alias("start_s"), entries.alias("seconds"))


def merge_sessions(
    intervals: DataFrame, key: str, gap_s: int, measures: Sequence[str]
) -> DataFrame:
    """Merge intervals (``start_s`` to ``end_s``) that are at most ``gap_s`` apart into sessions.

    An interval is a single event or an existing session; ``measures`` are summed. Intervals that
    start in the same gap-sized time bucket are pre-aggregated, so a hot key shuffles only a few
    rows per hour.
    """
    session_aggs = [
        F.min("start_s").alias("start_s"),
        F.max("end_s").alias("end_s"),
        *sums(*measures),
    ]
    window_spec = Window.partitionBy(key).orderBy("start_s")
    active_until = F.max("end_s").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(key, floor_div("start_s", gap_s + 1).alias("_stretch"))
        .agg(*session_aggs)
        .withColumn("_follows_gap", elapsed_seconds(active_until, "start_s") > gap_s)
        .withColumn("_session", F.count_if("_follows_gap").over(window_spec))
        .groupBy(key, "_session")
        .agg(*session_aggs)
        .drop("_session")
    )
