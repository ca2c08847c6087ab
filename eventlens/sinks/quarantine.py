"""The ``rejects`` table, where a job quarantines invalid rows."""

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.rows import filter_not_null, null_safe_anti_join
from eventlens.sinks.store import Commit
from eventlens.sources.feeds import Feed, accepted, parse, rejected

REJECTS_TABLE = "rejects"
INVALID_TIME_REASON = "bad time"


class BadLineError(ValueError):
    """Raised when an invalid line is found in strict mode."""


def quarantine(
    df: DataFrame,
    commit: Commit,
    once_per: str | None = None,
    table_name: str = REJECTS_TABLE,
) -> None:
    """Store invalid rows, partitioned by processing time because their event time is unreliable."""
    table = commit.table(table_name, F.lit(int(time.time())))
    if once_per and table.periods:
        # Offsets increase, so Parquet statistics usually let this filter skip all stored files.
        min_offset = commit.cached(df).agg(F.min(once_per)).first()[0]
        df = null_safe_anti_join(
            df, table.read().filter(F.col(once_per) >= min_offset), [once_per]
        )
    table.append(df)


def quarantine_invalid_rows(
    df: DataFrame, commit: Commit, *required_cols: str, until: Column | None = None
) -> DataFrame:
    """Quarantine rows with a null in ``required_cols``, with a reason, and return the valid rows.

    ``until`` is a row's last window end or its deadline. If it is null (not representable as a
    bigint), the row cannot produce a result and is quarantined as having an invalid time.
    """
    has_end = F.lit(True) if until is None else until.isNotNull()
    missing_reasons = (
        F.when(F.isnull(name), f"missing {name}") for name in required_cols
    )
    reason = F.coalesce(*missing_reasons, F.when(~has_end, INVALID_TIME_REASON))
    quarantine(filter_not_null(df.withColumn("reason", reason), "reason"), commit)
    return filter_not_null(df, *required_cols).filter(has_end)


def parse_and_quarantine(
    log_lines: DataFrame, commit: Commit, feed: Feed, strict: bool = False
) -> DataFrame:
    """Parse ``feed`` into typed rows. Quarantine each invalid line once, or raise if ``strict``."""
    parsed = parse(log_lines.filter(F.col("feed") == feed.name), feed)
    invalid_lines = rejected(parsed, feed)
    if strict and (row := invalid_lines.first()):
        raise BadLineError(f"{row.reason} in {feed.name} line {row.seq}: {row.line!r}")
    quarantine(invalid_lines, commit, once_per="seq")
    return accepted(parsed)
