"""Base class for jobs that persist results to tables. Dataclass fields define job parameters."""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import new_scratch_path
from eventlens.sinks.changelog import append_changes
from eventlens.sinks.store import ALL_TIME, Commit, Store
from eventlens.sources.logs import Log

logger = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 20


@dataclass(frozen=True)
class Job(ABC):
    """A job that reads the logs in ``inputs`` and updates the tables of a store.

    ``report_table`` names a small run summary table, which is logged after each run.
    Each table in ``alert_tables`` has a ``<name>_changes`` changelog of the rows that each commit
    inserted or retracted, so consumers can track alerts without diffing snapshots.
    """

    inputs: ClassVar[tuple[Log, ...]]
    result_table: ClassVar[str]
    report_table: ClassVar[str | None] = None
    alert_tables: ClassVar[tuple[str, ...]] = ()

    @property
    def shown_tables(self) -> tuple[str, ...]:
        """The tables whose changes are printed to the console."""
        return self.alert_tables or (self.result_table,)

    def prepare(self, *input_dfs: DataFrame) -> DataFrame:
        """Reduce the inputs to one DataFrame with the rows and columns that ``update`` needs."""
        (df,) = input_dfs
        return df

    @abstractmethod
    def update(self, df: DataFrame, commit: Commit) -> None:
        """Update the job's tables with the prepared rows in ``df``."""

    def flush(self, commit: Commit) -> None:
        """Write any output buffered while waiting for more input. Most jobs buffer nothing."""

    def announce(self, commit: Commit) -> None:
        """Append alert table changes from ``update`` and ``flush`` to their changelogs."""
        for name in self.alert_tables:
            if (changes_df := commit.changes(name)) is not None:
                append_changes(changes_df, commit, f"{name}_changes")

    def result(self, store: Store) -> DataFrame:
        """Read the job's main output table."""
        return store.read(self.result_table)

    def run(self, store: Store, *input_dfs: DataFrame) -> DataFrame:
        """Process complete batch inputs in a single commit and return the result."""
        with store.commit() as commit:
            self.update(self.prepare(*input_dfs), commit)
            self.flush(commit)
            self.announce(commit)
        if self.report_table and logger.isEnabledFor(logging.INFO):
            for row in store.read(self.report_table).take(_MAX_LOGGED_ROWS):
                logger.info("%s %s: %s", self, self.report_table, row.asDict())
        return self.result(store)


def create_scratch_store(
    job: Job, spark: SparkSession, period_s: int = ALL_TIME
) -> Store:
    """Create a store in shared scratch storage. Write-once tables need no partitioning."""
    store_path = new_scratch_path(spark, type(job).__name__)
    logger.info("%s writes its tables to %s", job, store_path)
    return Store(spark, store_path, period_s)


def run_once(job: Job, spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``job`` on the logs in ``data_dir`` using a new scratch store and return its result."""
    return job.run(
        create_scratch_store(job, spark),
        *(log.load(spark, data_dir) for log in job.inputs),
    )
