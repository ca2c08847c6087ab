"""Helpers for building small test inputs and comparing results."""

from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from eventlens import catalog
from eventlens.functions.time import HOUR
from eventlens.sinks.store import Store
from eventlens.sources.logs import Log
from eventlens.streaming.live import LiveJob

# 31 May 2025, 00:00 in the shop's time zone.
MIDNIGHT = 1_748_620_800

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(columns)
        }
    )


def frame(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def numbered(rows: Sequence[tuple], start: int = 1) -> list[tuple]:
    """Prepend a sequence number (``seq``) to each row."""
    return [(seq, *row) for seq, row in enumerate(rows, start)]


def make_log_df(spark: SparkSession, log: Log, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame with the schema of ``log``, adding ``seq`` to rows in arrival order."""
    return frame(spark, log.schema, numbered(rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_logs(folder: Path, rows_by_log: Mapping[Log, Sequence[tuple]]) -> str:
    """Append one Parquet file to each given log under ``folder`` and return the folder path."""
    for log, rows in rows_by_log.items():
        log_dir = Path(log.path_in(str(folder)))
        log_dir.mkdir(parents=True, exist_ok=True)
        file_path = log_dir / f"{len(list(log_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(log.schema, rows), file_path)
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each log in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_matches_sql(actual_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the result is non-empty and matches the reference SQL's schema and rows."""
    sql = catalog.plain_sql(catalog.queries()[query_name])
    with connect_duckdb(data_dir) as db:
        db.register("actual", actual_df.toArrow())
        db.execute(f"CREATE TABLE expected AS {sql}")
        actual_columns, expected_columns = (
            [column[:2] for column in db.sql(f"DESCRIBE {name}").fetchall()]
            for name in ("actual", "expected")
        )
        assert actual_columns == expected_columns, (actual_columns, expected_columns)
        extra = db.sql("FROM actual EXCEPT ALL FROM expected").fetchall()
        missing = db.sql("FROM expected EXCEPT ALL FROM actual").fetchall()
        assert not extra and not missing, f"extra: {extra[:5]}, missing: {missing[:5]}"
        assert db.sql(
            "FROM expected LIMIT 1"
        ).fetchall(), "the input gives no result to compare"


class IncrementalJobRunner:
    """Runs a live job incrementally, restarting it for each new batch of input files."""

    def __init__(
        self, spark: SparkSession, folder: Path, job: LiveJob, period_s: int = HOUR
    ):
        self.spark = spark
        self.job = job
        self.data_dir = str(folder / "input")
        self._output = str(folder / "output")
        self._period_s = period_s

    @property
    def store(self) -> Store:
        return Store(self.spark, self._output, self._period_s)

    def deliver(self, *rows_per_log: Sequence[tuple], final: bool = False) -> None:
        write_logs(Path(self.data_dir), dict(zip(self.job.inputs, rows_per_log)))
        streams = [
            log.stream(self.spark, log.path_in(self.data_dir))
            for log in self.job.inputs
        ]
        self.job.catch_up(self.store, streams, final)

    def deliver_in_pieces(
        self, rows_per_log: Sequence[Sequence[tuple]], n_batches: int
    ) -> None:
        """Process the logs in ``n_batches`` consecutive batches, marking the last as final."""
        for index in range(n_batches):
            batch_rows_per_log = (
                rows[
                    len(rows)
                    * index
                    // n_batches : len(rows)
                    * (index + 1)
                    // n_batches
                ]
                for rows in rows_per_log
            )
            self.deliver(*batch_rows_per_log, final=index == n_batches - 1)

    def table(self, name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(self.store.read(name), *columns)

    def result(self) -> DataFrame:
        return self.job.result(self.store)
