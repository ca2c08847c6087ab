"""Transactional Parquet tables in a job's output directory.

Parquet has no upsert, and a job updates several tables per batch. Data files are therefore
immutable: every write goes to a new directory, and a JSON manifest in ``_commits`` then lists the
directories that make up each table. Each batch becomes visible atomically, and a failed attempt
leaves the tables unchanged.

Tables are partitioned by event-time period. A change rewrites only the affected partitions.
"""

import copy
import json
import math
import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import closing, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.files import Location
from eventlens.functions.time import DAY, HOUR, floor_div
from eventlens.operators.rows import changes, null_safe_anti_join
from eventlens.session import persist_with_aqe

Periods = set[int]

# A partition width large enough to disable partitioning.
ALL_TIME = DAY << 16

# Times before 1970 or after 2106 come from faulty clocks and are clamped to the edge partitions.
_MAX_PARTITION_TIME_S = 1 << 32
_MOST_FOLDERS_PER_PERIOD = 16
_COMMITS_KEPT_FOR_READERS = 100


class Store:
    """The tables under ``root``, with a single writer and any number of concurrent readers.

    ``period_s`` is the partition width and is fixed by the first commit. ``on_commit`` is called
    with each commit once it is visible to readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period_s: int = HOUR,
        on_commit: Callable[["Commit"], None] | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self._period_s = period_s
        self._on_commit = on_commit
        self._made_here: set[str] = set()
        self._recently_listed: deque[set[str]] = deque(maxlen=_COMMITS_KEPT_FOR_READERS)

    @property
    def notes(self) -> dict:
        """Job metadata stored in the manifest alongside the tables."""
        return self._latest()["notes"]

    @property
    def table_names(self) -> list[str]:
        return sorted(self._latest()["tables"])

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        tables = self._latest()["tables"]
        if name not in tables:
            raise KeyError(f"no table {name!r} in {self.root.path}")
        return _read(self.root, tables[name])

    def unused_folders(self) -> list[str]:
        """List unreferenced directories left by past commits and failed attempts."""
        manifest = self._latest()
        referenced = _get_referenced_dirs(manifest)
        write_dirs = [
            f"{table}/{name}"
            for table in manifest["tables"]
            for name in (self.root / table).names()
            if name < f"{manifest['version'] + 1:012d}"
        ]
        partition_dirs = [
            f"{folder}/period={period}"
            for folder in referenced.intersection(write_dirs)
            for period in _list_periods(self.root / folder)
        ]
        return [
            f"{self.root.path}/{d}"
            for d in sorted({*write_dirs, *partition_dirs} - referenced)
        ]

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Commit all changes inside the block atomically, or none if it raises."""
        manifest = self._latest()
        manifest["version"] += 1
        with closing(Commit(self.root, manifest)) as commit:
            yield commit
            commit.wait_for_writes()
        manifest_path = f"_commits/{manifest['version']:012d}.json"
        (self.root / manifest_path).create(json.dumps(manifest))
        self._made_here |= commit.written | {manifest_path}
        self._recently_listed.append(_get_referenced_dirs(manifest) | {manifest_path})
        self._remove_superseded()
        if self._on_commit:
            self._on_commit(commit)

    def _latest(self) -> dict:
        manifest_file = (self.root / "_commits").last_match("*.json")
        if manifest_file is None:
            return {"version": 0, "period_s": self._period_s, "notes": {}, "tables": {}}
        return json.loads(manifest_file.read_text())

    def _remove_superseded(self) -> None:
        """Delete paths written by this instance that no recent commit references."""
        for path in self._made_here.difference(*self._recently_listed):
            (self.root / path).remove()
            self._made_here.remove(path)


class Commit:
    """A transaction over the tables and metadata of a store.

    Writes to different tables run concurrently. Accessing a table blocks on its pending write, so
    a job always reads its own writes.
    """

    def __init__(self, root: Location, manifest: dict):
        self.root = root
        self.version: int = manifest["version"]
        self.period_s: int = manifest["period_s"]
        self.notes: dict = manifest["notes"]
        self.written: set[str] = set()
        self._entries: dict[str, dict] = manifest["tables"]
        self._entries_before = copy.deepcopy(self._entries)
        self._changed: dict[str, Periods] = defaultdict(set)
        self._writers = ThreadPoolExecutor()
        self._writes: dict[str, Future] = {}
        self._cached: list[DataFrame] = []

    def table(self, name: str, time_col: Column | str | None = None) -> "Table":
        """Return a table whose writes are partitioned by ``time_col`` (epoch seconds), if given."""
        return Table(self, name, time_col)

    def new_folder(self, name: str) -> str:
        """Return a new path relative to the root that is unique across attempts at this commit."""
        return f"{name}/{self.version:012d}-{uuid.uuid4().hex[:12]}"

    def cached(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` for reuse across tables until this commit ends."""
        self._cached.append(persist_with_aqe(df))
        return df

    def entry(self, name: str) -> dict:
        """Return a table's manifest entry: its ``schema``, if any, and partition directories."""
        if name in self._writes:
            self._writes[name].result()
        return self._entries.get(name, {"periods": {}})

    def changed(self, name: str) -> Periods:
        """Return the partitions of a table that this commit has written to or replaced."""
        self.entry(name)
        return set(self._changed[name])

    def changes(self, name: str) -> DataFrame | None:
        """Return the rows that this commit inserted into (``is_add``) or retracted from a table.

        Only added or removed directories are read. Return None if there are none.
        """
        entry = self.entry(name)
        old_paths = _get_partition_paths(
            self._entries_before.get(name, {"periods": {}})
        )
        new_paths = _get_partition_paths(entry)
        if old_paths == new_paths and (
            name in self._entries_before or "schema" not in entry
        ):
            return None
        added = _read_paths(self.root, entry, new_paths - old_paths)
        if old_paths <= new_paths:
            return added.withColumn("is_add", F.lit(True))
        return changes(_read_paths(self.root, entry, old_paths - new_paths), added)

    def write(
        self, name: str, df: DataFrame, period: Column | None, replacing: Periods
    ) -> None:
        """Write ``df`` to a table asynchronously, overwriting the partitions in ``replacing``."""
        existing_dirs = self.entry(name)["periods"]
        dirs_by_period = {
            p: dirs for p, dirs in existing_dirs.items() if int(p) not in replacing
        }
        folder = self.new_folder(name)
        target = self.root / folder
        if period is None:
            output_df = df.withColumn("period", F.lit(0))
        else:
            output_df = df.withColumn("period", period).hint("rebalance", "period")

        def write_and_register() -> None:
            output_df.write.parquet(target.path, partitionBy="period")
            new_periods = _list_periods(target)
            self.written.update(f"{folder}/period={p}" for p in new_periods)
            dirs_by_period.update(
                {p: [*dirs_by_period.get(p, []), folder] for p in new_periods}
            )
            self._entries[name] = {
                "schema": df.schema.jsonValue(),
                "periods": dirs_by_period,
            }
            self._changed[name].update(replacing, map(int, new_periods))

        self.written.add(folder)
        inherit_properties = inheritable_thread_target(self.root.spark)
        self._writes[name] = self._writers.submit(
            inherit_properties(write_and_register)
        )

    def wait_for_writes(self) -> None:
        """Wait for all pending writes and propagate any failure."""
        for future in self._writes.values():
            future.result()

    def close(self) -> None:
        self._writers.shutdown()
        for df in reversed(self._cached):
            df.unpersist()


class Table:
    """A handle for reading and writing one table within a commit."""

    def __init__(self, commit: Commit, name: str, time_col: Column | str | None):
        self.commit = commit
        self.name = name
        self.time = time_col

    @property
    def periods(self) -> Periods:
        """The non-empty partitions."""
        return set(map(int, self._folders))

    @property
    def changed(self) -> Periods:
        """The partitions that this commit has changed so far."""
        return self.commit.changed(self.name)

    def period(self, time_col: Column | str | None) -> Column:
        """Return the partition value for ``time_col``."""
        if time_col is None or self.commit.period_s >= ALL_TIME:
            return F.lit(0)
        clamped_s = F.least(
            F.greatest(time_col, F.lit(0)), F.lit(_MAX_PARTITION_TIME_S)
        )
        return floor_div(clamped_s, self.commit.period_s)

    def periods_of(self, df: DataFrame) -> Periods:
        """Return the partitions that ``df`` would be written to."""
        return set(df.agg(F.collect_set(self.period(self.time))).first()[0])

    def around(self, periods: Periods, before_s: int = 0, after_s: int = 0) -> Periods:
        """Expand ``periods`` to cover ``before_s`` seconds earlier and ``after_s`` later."""
        before, after = (
            math.ceil(span_s / self.commit.period_s) for span_s in (before_s, after_s)
        )
        return {
            period + offset
            for period in periods
            for offset in range(-before, after + 1)
        }

    def read(
        self, periods: Periods | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the given partitions, or all. An empty table takes the schema of ``like``."""
        if like is not None and not self.periods:
            return like.filter(F.lit(False))
        return _read(self.commit.root, self.commit.entry(self.name), periods)

    def near(self, df: DataFrame, margin_s: int = 0) -> DataFrame:
        """Read all partitions within ``margin_s`` of the rows in ``df``."""
        affected_periods = self.periods_of(df) if self.periods else set()
        return self.read(self.around(affected_periods, margin_s, margin_s), like=df)

    def unseen(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return rows whose ``key`` isn't stored. Rows sharing a key must have the same time."""
        if not self.periods:
            return df
        df = self.commit.cached(df)
        return null_safe_anti_join(df, self.near(df), key)

    def append(
        self,
        df: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda stored: stored,
    ) -> None:
        """Append rows and compact fragmented partitions, applying ``compact_fn`` to stored rows."""
        fragmented = {
            int(p)
            for p, f in self._folders.items()
            if len(f) >= _MOST_FOLDERS_PER_PERIOD
        }
        self._write(
            df.unionByName(compact_fn(self.read(fragmented))) if fragmented else df,
            fragmented,
        )

    def insert_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Idempotently append the rows whose ``key`` isn't stored yet."""
        self.append(self.unseen(df, key))

    def replace(self, df: DataFrame, periods: Periods | None = None) -> None:
        """Overwrite the given partitions, or the whole table. Rows outside them are not written."""
        if periods is None:
            self._write(df, replacing=self.periods)
        else:
            self._write(
                df.filter(self.period(self.time).isin(periods)), replacing=periods
            )

    def merge(self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the partitions affected by ``df``.

        ``merge_fn`` receives the union of their stored rows and ``df``, and returns rows to write.
        """
        affected_periods = set()
        if self.periods:
            affected_periods = self.periods_of(self.commit.cached(df))
            df = self.read(affected_periods).unionByName(df)
        self._write(merge_fn(df), replacing=affected_periods)

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``df`` by ``key``. Rows sharing a key must have the same time."""
        affected_periods = set()
        if self.periods:
            affected_periods = self.periods_of(self.commit.cached(df))
            df = df.unionByName(
                null_safe_anti_join(self.read(affected_periods), df, key)
            )
        self._write(df, replacing=affected_periods)

    def clear(self) -> None:
        """Truncate the table."""
        self._folders.clear()

    @property
    def _folders(self) -> dict[str, list[str]]:
        return self.commit.entry(self.name)["periods"]

    def _write(self, df: DataFrame, replacing: Periods) -> None:
        is_partitioned = self.time is not None and self.commit.period_s < ALL_TIME
        self.commit.write(
            self.name, df, self.period(self.time) if is_partitioned else None, replacing
        )


def _list_periods(folder: Location) -> list[str]:
    return [
        name.removeprefix("period=")
        for name in folder.names()
        if name.startswith("period=")
    ]


def _get_partition_paths(entry: dict, periods: Periods | None = None) -> set[str]:
    return {
        f"{folder}/period={period}"
        for period, folders in entry["periods"].items()
        if periods is None or int(period) in periods
        for folder in folders
    }


def _get_referenced_dirs(manifest: dict) -> set[str]:
    """Return the partition directories in ``manifest`` and their parent write directories."""
    paths = {
        path
        for entry in manifest["tables"].values()
        for path in _get_partition_paths(entry)
    }
    return paths | {path.rpartition("/")[0] for path in paths}


def _read(root: Location, entry: dict, periods: Periods | None = None) -> DataFrame:
    return _read_paths(root, entry, _get_partition_paths(entry, periods))


def _read_paths(root: Location, entry: dict, paths: set[str]) -> DataFrame:
    schema = StructType.fromJson(entry["schema"])
    if not paths:
        return root.spark.createDataFrame([], schema).filter(F.lit(False))
    full_paths = [f"{root.path}/{path}" for path in sorted(paths)]
    return root.spark.read.schema(schema).parquet(*full_paths)
