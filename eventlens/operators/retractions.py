"""Changelogs of matches that are added and retracted as rows arrive out of order.

Arrival order is ``seq``; event-time order is ``epoch_s``, then ``seq``. A changelog record
identifies a match by its row's ``seq`` and ``epoch_s``, and states whether the arrival ``at_seq``
adds (``is_add``) or retracts it. No log is replayed row by row, and no key is confined to one task.

Event counts are optional hints. They save a pass over the events and affect only partitioning.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div, saturating_add_seconds
from eventlens.operators.rows import filter_not_null, union_all
from eventlens.operators.timeline import Timeline, preceding_max, lowest
from eventlens.session import checkpointed

_ARRIVALS_PER_BLOCK = 128
_BLOCKS_PER_FAMILY = 32


def kth_row_changelog(
    events: DataFrame,
    keys: Sequence[str],
    k: int,
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
    n_events: int | None = None,
) -> DataFrame:
    """Return the changelog of each key's ``k``-th row in event-time order. Keys must not be null.

    Each key's arrivals are split into small blocks. A block needs only the first ``k`` rows of the
    preceding blocks, and these summaries are merged by tree aggregation.
    """
    numbered = Timeline.of(events, keys, ["seq"], n_events).numbered("_no").rows
    block = floor_div(F.col("_no") - 1, _ARRIVALS_PER_BLOCK).alias("_block")
    by_arrival = F.sort_array(
        F.collect_list(F.struct("seq", F.struct("epoch_s", "seq")))
    )
    blocks = numbered.groupBy(*keys, block).agg(by_arrival["col2"].alias("_rows"))
    may_reach_k = (F.col("_block") > 0) | (
        F.size("_rows") >= min(k, _ARRIVALS_PER_BLOCK)
    )
    blocks = materialize(
        blocks.filter(may_reach_k).withColumn("_first", _first(F.col("_rows"), k))
    )
    blocks = _with_prior_first_k(
        blocks, keys, k, blocks.agg(F.max("_block")).first()[0] or 0
    )

    def get_kth_after(n_rows: Column) -> Column:
        seen_rows = F.concat("_before", F.slice("_rows", 1, n_rows))
        return F.when(
            F.size("_before") + n_rows >= k, F.get(F.sort_array(seen_rows), k - 1)
        )

    cutoff = F.get("_before", k - 1)
    old = F.get("_kths", F.col("_place"))
    new = F.get("_kths", F.col("_place") + 1)
    return (
        blocks.withColumn(
            "_rows", F.filter("_rows", lambda row: cutoff.isNull() | (row < cutoff))
        )
        .withColumn(
            "_kths", F.transform(F.sequence(F.lit(0), F.size("_rows")), get_kth_after)
        )
        .select(*keys, "_kths", F.posexplode("_rows.seq").alias("_place", "at_seq"))
        .filter(~old.eqNullSafe(new))
        .select(
            *keys, "at_seq", F.posexplode(F.array(old, new)).alias("is_add", "_row")
        )
        .filter(F.isnotnull("_row"))
        .select(
            *keys, "_row.seq", "_row.epoch_s", "at_seq", F.col("is_add").cast("boolean")
        )
    )


def consecutive_pair_changelog(
    events: DataFrame,
    key: str,
    condition: Column,
    within_s: int,
    n_events: int | None = None,
) -> DataFrame:
    """Return the changelog of rows where both the row and its predecessor satisfy ``condition``.

    The predecessor must be at most ``within_s`` earlier. A row sorts after all earlier arrivals in
    the same second, so only the first row of a second can get a new predecessor. Each row is
    therefore replicated to its own second and the next ``within_s`` seconds.
    """
    df = events.select(
        key, "epoch_s", "seq", F.coalesce(condition, F.lit(False)).alias("holds")
    )
    seconds = F.explode(
        F.sequence("epoch_s", saturating_add_seconds("epoch_s", within_s))
    )
    row = F.struct("epoch_s", "seq", "holds")
    is_original = F.col("epoch_s") == F.col("_second")
    exploded = df.withColumn("_second", seconds)
    n_exploded = None if n_events is None else n_events * (within_s + 1)
    timeline = Timeline.of(exploded, [key, "_second"], ["seq"], n_exploded).scan(
        _opener=lowest(F.when(is_original, row)),
        _last=preceding_max(row),
        _leader=preceding_max(F.when(~is_original, row)),
    )
    matches_on_arrival = is_original & F.col("holds") & F.col("_last.holds")
    is_new_predecessor = ~is_original & (F.isnull("_leader") | (row > F.col("_leader")))
    condition_changed = F.col("holds") != F.coalesce("_leader.holds", F.lit(False))
    updates_first_row = is_new_predecessor & condition_changed & F.col("_opener.holds")
    return timeline.rows.filter(matches_on_arrival | updates_first_row).select(
        key,
        F.when(is_original, F.col("seq")).otherwise(F.col("_opener.seq")).alias("seq"),
        F.col("_second").alias("epoch_s"),
        F.col("seq").alias("at_seq"),
        F.col("holds").alias("is_add"),
    )


def with_first_response(
    events: DataFrame,
    key: str,
    is_request: Column,
    is_response: Column,
    within_s: int,
    n_requests: int | None = None,
    n_responses: int | None = None,
) -> DataFrame:
    """Return request rows with ``answered_at``, the ``seq`` of the first response to arrive.

    A response must follow the request by less than ``within_s``. Event time is split into blocks of
    that length, so a request's responses are those after it in its own block and those before its
    offset in the next block.
    """
    shift = F.explode(F.when(is_response, F.lit([0, 1])).when(is_request, F.lit([0])))
    bucketed = events.withColumn("_shift", shift).withColumns(
        {
            "_block": floor_div("epoch_s", within_s) - F.col("_shift"),
            "_offset": F.pmod("epoch_s", F.lit(within_s)),
        }
    )
    is_shifted = F.col("_shift") > 0
    seq = F.col("seq")
    n_bucketed = (
        None if None in (n_requests, n_responses) else n_requests + 2 * n_responses
    )
    timeline = Timeline.of(
        bucketed, [key, "_block"], ["_offset", "_shift", "seq"], n_bucketed
    ).scan(
        _here=lowest(F.when(is_response & ~is_shifted, seq), looks_ahead=True),
        _next=lowest(F.when(is_shifted, seq)),
    )
    answered_at = F.least("_here", "_next").alias("answered_at")
    return timeline.rows.filter(is_request & ~is_shifted).select(
        *events.columns, answered_at
    )


def with_deadline_arrival(
    df: DataFrame,
    log: DataFrame,
    deadline_s: Column,
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
) -> DataFrame:
    """Add ``due_at``, the first ``seq`` in ``log`` whose event time reaches the deadline, or null.

    Both inputs are read once. ``materialize`` is applied to their union because the timeline scans
    it several times.
    """
    arrivals = log.groupBy(F.col("epoch_s").alias("_time")).agg(
        F.min("seq").alias("seq")
    )
    combined = union_all(
        [
            df.withColumns({"_time": deadline_s, "_is_log": F.lit(False)}),
            filter_not_null(arrivals, "_time").withColumn("_is_log", F.lit(True)),
        ]
    )
    due_at = lowest(F.when(F.col("_is_log"), F.col("seq")), looks_ahead=True)
    timeline = Timeline.of(materialize(combined), [], ["_time", "_is_log", "seq"]).scan(
        due_at=due_at
    )
    return timeline.rows.filter(~F.col("_is_log")).select(*df.columns, "due_at")


def _first(rows: Column, k: int) -> Column:
    return F.slice(F.sort_array(rows), 1, k)


def _with_prior_first_k(
    blocks: DataFrame, keys: Sequence[str], k: int, last_block: int
) -> DataFrame:
    """Add ``_before``, the first ``k`` rows of a key's preceding blocks, by merging ``_first``."""
    group_cols = [*keys, "_family"]
    summaries = F.collect_list("_first")
    blocks = blocks.withColumn("_family", floor_div("_block", _BLOCKS_PER_FAMILY))
    window_spec = Window.partitionBy(*group_cols).orderBy("_block")
    prior_rows = F.flatten(
        summaries.over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
    )
    result = blocks.withColumn("_before", _first(prior_rows, k))
    if last_block < _BLOCKS_PER_FAMILY:
        return result
    parent_blocks = blocks.groupBy(*group_cols).agg(_first(F.flatten(summaries), k))
    parent_blocks = _with_prior_first_k(
        parent_blocks.toDF(*keys, "_block", "_first"),
        keys,
        k,
        last_block // _BLOCKS_PER_FAMILY,
    )
    parent_prefixes = parent_blocks.select(*keys, "_block", "_before").toDF(
        *group_cols, "_outside"
    )
    prior_first_k = _first(F.concat("_outside", "_before"), k)
    return result.join(parent_prefixes, group_cols).withColumn("_before", prior_first_k)
