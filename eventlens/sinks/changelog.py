"""Append-only changelogs of the rows that each commit inserted into or retracted from a table.

A consumer tracks the last ``version`` it processed and reads the rows with a higher version.
"""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.rows import net_changes
from eventlens.sinks.store import Commit, Store


def append_changes(changes: DataFrame, commit: Commit, log_name: str) -> None:
    """Append rows with an ``is_add`` column to a changelog partitioned by processing time."""
    changelog = commit.table(log_name, F.lit(int(time.time())))
    changelog.append(
        changes.withColumn("version", F.lit(commit.version).cast("bigint"))
    )


def read_since(store: Store, log_name: str, version: int = 0) -> tuple[DataFrame, int]:
    """Return the changelog rows committed after ``version``, and the version to resume from."""
    new_changes = store.read(log_name).filter(F.col("version") > version)
    return new_changes, new_changes.agg(F.max("version")).first()[0] or version


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Cancel out matching inserts and retractions. A full changelog reduces to its table's rows."""
    signed = changes.withColumn("_sign", F.when(F.col("is_add"), 1).otherwise(-1))
    return net_changes(signed.drop("is_add", "version"))
