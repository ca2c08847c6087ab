"""Incremental recomputation that keeps order-sensitive patterns exact under arbitrarily late data.

A late row can complete or invalidate a match. Jobs therefore store their events in a history table
and, for each batch, recompute results only for the keys and periods that the batch can affect.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.rows import (
    filter_not_null,
    union_all,
    null_safe_semi_join,
    null_safe_anti_join,
)
from eventlens.operators.sequences import merge_sessions
from eventlens.sinks.store import Periods, Table


class IncrementalRecompute:
    """Appends ``batch_df`` to ``history`` and finds the ``periods`` and ``events`` to reprocess.

    A result may depend on its key's events from ``back_s`` before its timestamp to ``ahead_s``
    after it. If results are ``chained``, each may also affect the next, as long as the key's events
    are at most ``ahead_s`` apart. If only a subset of the batch can change a result, pass that
    subset as ``deciding``.
    """

    def __init__(
        self,
        history: Table,
        batch_df: DataFrame,
        key: Sequence[str],
        back_s: int = 0,
        ahead_s: int = 0,
        chained: bool = False,
        deciding: DataFrame | None = None,
    ):
        self._history = history
        self._key = key
        self._ahead_s = ahead_s
        self._is_first_batch = not history.periods
        self.events = batch_df
        self.periods: Periods = set()

        history.append(batch_df)
        if self._is_first_batch:
            return
        changed_periods = (
            history.changed if deciding is None else history.periods_of(deciding)
        )
        deciding = batch_df if deciding is None else deciding
        self._changed_keys = history.commit.cached(deciding.select(*key).distinct())
        self.periods = history.around(changed_periods, before_s=ahead_s, after_s=back_s)
        if chained:
            self._follow_chains(deciding)
        self.events = self._own(
            history.around(self.periods, before_s=back_s, after_s=ahead_s)
        )

    def _own(self, periods: Periods) -> DataFrame:
        return null_safe_semi_join(
            self._history.read(periods), self._changed_keys, self._key, salted=True
        )

    def _follow_chains(self, new_df: DataFrame) -> None:
        """Extend ``periods`` to cover the event chains that contain a row of ``new_df``."""
        history, (key,) = self._history, self._key
        scanned = set(self.periods)
        lookahead_s = self._ahead_s
        while (
            history.around(self.periods, after_s=self._ahead_s) & history.periods
        ) - scanned:
            scanned = history.around(self.periods, after_s=lookahead_s)
            events = union_all(
                [self._own(scanned), new_df.withColumn("n_new", F.lit(1))]
            )
            intervals = events.withColumns(
                dict.fromkeys(["start_s", "end_s"], F.col("epoch_s"))
            )
            chains = filter_not_null(
                merge_sessions(intervals, key, self._ahead_s, ["n_new"]), "n_new"
            )
            bounds = chains.select(
                history.period("start_s"), history.period("end_s")
            ).distinct()
            for first, last in bounds.collect():
                self.periods.update(range(first, last + 1))
            lookahead_s = 2 * max(lookahead_s, history.commit.period_s)

        # Also recompute gaps too narrow to fit both a lookahead window and a chain restart.
        for prev_period, next_period in pairwise(sorted(self.periods)):
            if (
                next_period - prev_period - 1
            ) * history.commit.period_s < 2 * self._ahead_s:
                self.periods.update(range(prev_period, next_period))

    def events_resuming(
        self, results: Table, end_s: Column, first_event: dict[str, Column]
    ) -> DataFrame:
        """Return ``events`` plus the seed events that resume a chain from unaffected results.

        An unaffected result ending at ``end_s`` may have consumed events in the affected periods.
        Prepending its ``first_event`` makes the recomputation consume those events again.
        """
        tables = [
            table for table in (results, _get_pending_table(results)) if table.periods
        ]
        if self._is_first_batch or not tables:
            return self.events
        preceding_periods = (
            results.around(self.periods, before_s=self._ahead_s) - self.periods
        )
        stored = union_all(table.read(preceding_periods) for table in tables)
        overlapping = stored.filter(results.period(end_s).isin(self.periods))
        seed_events = null_safe_semi_join(
            overlapping, self._changed_keys, self._key
        ).withColumns(first_event)
        return union_all([self.events, seed_events]).select(*self.events.columns)

    def publish(self, table: Table, results: DataFrame) -> None:
        """Overwrite the affected rows of ``table`` with ``results`` computed from ``events``."""
        if self._is_first_batch:
            table.append(results)
        else:
            stored = table.read(self.periods, like=results)
            unaffected = null_safe_anti_join(
                stored, self._changed_keys, self._key, salted=True
            )
            table.replace(results.unionByName(unaffected), self.periods)

    def publish_when_due(
        self, table: Table, results: DataFrame, is_due: Column
    ) -> None:
        """Publish results that depend on the absence of an event, such as timeouts.

        Results that are not yet due are held in a pending table named ``<table>_waiting``.
        """
        is_due = F.coalesce(is_due, F.lit(False))
        pending_table = _get_pending_table(table)
        if pending_table.periods:
            pending_df = pending_table.read()
            table.append(pending_df.filter(is_due))
            pending_table.replace(pending_df.filter(~is_due))
        self.publish(table, results.filter(is_due))
        self.publish(pending_table, results.filter(~is_due))


def flush_pending_results(table: Table) -> None:
    """Publish all pending results to ``table`` at the end of the input."""
    pending_table = _get_pending_table(table)
    if pending_table.periods:
        table.append(pending_table.read())
        pending_table.clear()


def _get_pending_table(table: Table) -> Table:
    return table.commit.table(f"{table.name}_waiting", table.time)
