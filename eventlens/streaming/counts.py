"""Windowed counts and rankings that can be updated by arbitrarily late rows."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import DAY
from eventlens.operators.ranking import contenders, leaderboards, window_top_n
from eventlens.operators.rows import add_counts, null_safe_semi_join
from eventlens.operators.windows import Windows, count_runs, per_window, window_counts
from eventlens.sinks.store import Commit, Periods, Store
from eventlens.streaming.rankings import update_top_n

COUNTS_TABLE = "counts"
COUNT_RUNS_TABLE = "count_runs"
RANKINGS_TABLE = "rankings"
LEADERBOARDS_TABLE = "leaderboards"

_RUNS_OVERLAP = "runs_overlap"


def upsert_window_counts(
    commit: Commit,
    events_df: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    weight: Column | None = None,
) -> None:
    """Merge event counts into a table with one row per key and window. Suits low cardinality."""
    counts_df = window_counts(events_df, keys, windows, weight)
    commit.table(COUNTS_TABLE, "window_end").merge(counts_df, add_counts)


@dataclass(frozen=True)
class CountRuns:
    """A run-length encoded table of counts per key and window, with one row per count change.

    Each batch appends only its own runs. Overlapping runs are summed on read and during compaction.
    """

    keys: Sequence[str]
    windows: Windows
    measures: Sequence[str] = ("cnt",)

    def add(self, spans_df: DataFrame, commit: Commit) -> Periods:
        """Add ``spans_df`` to the counts and return the changed periods."""
        table = commit.table(COUNT_RUNS_TABLE, "first_end")
        commit.notes[_RUNS_OVERLAP] = bool(table.periods)
        merge_runs = partial(self._fold, period_s=commit.period_s)
        table.append(merge_runs(spans_df), merge_runs)
        return table.changed

    def raise_by(self, spans_df: DataFrame, commit: Commit) -> DataFrame:
        """Add ``spans_df`` to the counts and return only the updated totals, as runs."""
        spans_df = commit.cached(spans_df)
        stored_df = null_safe_semi_join(
            commit.table(COUNT_RUNS_TABLE).read(self.add(spans_df, commit)),
            spans_df,
            self.keys,
        )
        markers_df = spans_df.withColumns(
            {**dict.fromkeys(self.measures, F.lit(0)), "_new": F.lit(1)}
        )
        flagged_df = stored_df.withColumn("_new", F.lit(0)).unionByName(markers_df)
        runs_df = replace(self, measures=[*self.measures, "_new"])._fold(
            flagged_df, commit.period_s
        )
        return runs_df.filter(F.col("_new") > 0).drop("_new")

    def of_periods(self, commit: Commit, periods: Periods) -> DataFrame:
        """Return the total counts of the windows that end in ``periods``, as runs."""
        runs_df = commit.table(COUNT_RUNS_TABLE).read(periods)
        return (
            self._fold(runs_df, commit.period_s)
            if commit.notes[_RUNS_OVERLAP]
            else runs_df
        )

    def per_window(self, store: Store) -> DataFrame:
        """Expand the stored runs to one row per key and ``window_end``."""
        runs_df = store.read(COUNT_RUNS_TABLE)
        runs_df = (
            self._fold(runs_df, DAY) if store.notes.get(_RUNS_OVERLAP) else runs_df
        )
        return per_window(runs_df, self.windows).select(
            *self.keys, "window_end", *self.measures
        )

    def _fold(self, spans_df: DataFrame, period_s: int) -> DataFrame:
        block_s = period_s if period_s % DAY else DAY
        return count_runs(spans_df, self.keys, self.windows, self.measures, block_s)


def replace_rankings(
    commit: Commit, periods: Periods, counts: CountRuns, n: int
) -> None:
    """Recompute the rankings for ``periods`` from stored ``counts`` with a single key column."""
    ranked_df = window_top_n(
        counts.of_periods(commit, periods), *counts.keys, counts.windows, n
    )
    commit.table(RANKINGS_TABLE, "window_end").replace(ranked_df, periods)


def count_and_rank(
    commit: Commit, spans_df: DataFrame, counts: CountRuns, n: int, label: str
) -> None:
    """Add spans with one key column and update the affected windows' rankings and leaderboards."""
    (key,) = counts.keys
    if commit.table(COUNT_RUNS_TABLE).periods:
        candidates_df = contenders(
            counts.raise_by(spans_df, commit), key, counts.windows, n
        )
        update_rankings(commit, candidates_df, key, n, label)
        return
    replace_rankings(commit, counts.add(spans_df, commit), counts, n)
    leaderboards_df = leaderboards(commit.table(RANKINGS_TABLE).read(), key, label)
    commit.table(LEADERBOARDS_TABLE, "window_end").replace(leaderboards_df)


def update_rankings(
    commit: Commit, changed_df: DataFrame, key: str, n: int, label: str
) -> None:
    """Merge increased counts with the stored top ``n`` and upsert the rankings and leaderboards."""
    rankings_table = commit.table(RANKINGS_TABLE, "window_end")
    ranked_df = commit.cached(update_top_n(changed_df, rankings_table, key, n))
    rankings_table.upsert(ranked_df, ["window_end"])
    leaderboards_df = leaderboards(ranked_df, key, label)
    commit.table(LEADERBOARDS_TABLE, "window_end").upsert(
        leaderboards_df, ["window_end"]
    )
