"""Labelled console output for monitoring a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from eventlens.sinks.store import Commit


def show(df: DataFrame, label: str, n_rows: int = 20) -> None:
    """Print the first ``n_rows`` rows with a leading ``label`` column."""
    df.select(F.lit(label).alias("label"), "*").show(n_rows, truncate=False)


def show_leaderboards(leaderboards: DataFrame, label: str, n_windows: int = 20) -> None:
    """Print the leaderboards of the latest windows, oldest first."""
    latest = leaderboards.orderBy(F.desc("window_end")).take(n_windows)
    for leaderboard in reversed(latest):
        print(f"{label}> {leaderboard.report}", end="")


def print_added(
    commit: Commit, table: str, label: str, order: Sequence[str], n_rows: int
) -> None:
    """Print each row that ``commit`` appended to a changelog, prefixed by its ``label`` column.

    Rows beyond ``n_rows`` are counted in the same scan but not printed.
    """
    if n_rows <= 0 or not commit.changed(table):
        return
    added = commit.table(table).read(commit.changed(table))
    added = added.filter(F.col("version") == commit.version).drop("version")
    observation = Observation()
    added = added.observe(observation, F.count("*").alias("n_added"))
    fields = F.to_json(
        F.struct(*added.drop(label).columns), {"ignoreNullFields": "false"}
    )
    lines = (
        added.orderBy(label, *order)
        .select(F.concat(label, F.lit("> "), fields))
        .take(n_rows)
    )
    for (line,) in lines:
        print(line)
    if len(lines) == n_rows and (n_omitted := observation.get["n_added"] - n_rows):
        print(f"... and {n_omitted} more in the table {table}")


def show_changes(commit: Commit, tables: Sequence[str]) -> None:
    """Print the first rows that ``commit`` inserted into or retracted from each of ``tables``."""
    for name in tables:
        if (changes := commit.changes(name)) is not None:
            show(changes, f"{name} #{commit.version}")
