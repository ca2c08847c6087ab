"""Compute the document frequency of each id pair and propagate the counts back to the documents.

1. A task spills its pair-document records whenever its buffer fills, sorted and partitioned by the
   low bits of the pair's first id. A run stores each pair once with its record count, and keeps
   the document indices in a separate frame.
2. Each partition's runs are merged in a tree, ``fan_in`` at a time. Merges skip the document frames,
   so even a pair that occurs in every document costs only one entry per run.
3. The final merge sees all totals for a first id together, so it can flag the maximum. It streams
   each run a *reply* with the totals for that run's pairs, which propagates down to the spills.
4. Each spill aggregates its replies per document.

Spark shuffles only the addresses of runs. Per-task memory does not grow with corpus size.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventlens.functions.time import floor_div
from eventlens.llm.arrays import merge_counts, run_offsets
from eventlens.llm.spill_runs import (
    ID_BITS,
    Block,
    RunCursor,
    merge_runs,
    read_frame,
    read_run,
    flag_max_counts,
    write_frame,
    write_run,
)
from eventlens.llm.storage import ADDRESS_TYPE, RecordAppender, RangeReader
from eventlens.llm.tables import materialize
from eventlens.session import get_shuffle_partitions

# A record packs a pair followed by this many bits for the document's index within its spill.
DOCUMENT_BITS = 16

_FRAMES_TYPE = pa.list_(ADDRESS_TYPE)
_RUN_FIELDS = {"radix": pa.int32(), "run": pa.int64()}
SPILLED_RUN_TYPE = pa.struct(
    {"radix": pa.int32(), "counts": _FRAMES_TYPE, "documents": ADDRESS_TYPE}
)

_MERGED_SCHEMA = pa.schema({**_RUN_FIELDS, "counts": _FRAMES_TYPE})
_REPLY_SCHEMA = pa.schema({**_RUN_FIELDS, "reply": _FRAMES_TYPE})
_TOTALS_SCHEMA = pa.schema(
    {"a": pa.int32(), "b": pa.int32(), "n_docs": pa.int64(), "is_best": pa.bool_()}
)

# Sentinel run id whose reply holds the complete totals from the final merge.
_ALL_RUNS = -1


@dataclass(frozen=True)
class SpillCounter:
    """External pair counter with configurable buffer size, partitioning, fan-in and frame size."""

    buffer_records: int = 1 << 20
    radix_bits: int = 4
    fan_in: int = 64
    frame_pairs: int = 1 << 15

    def __post_init__(self):
        if self.fan_in < 2 or not 0 <= self.radix_bits <= 16:
            raise ValueError(
                "a merge needs two runs or more, and a radix has at most 16 bits"
            )

    def spill(self, writer: RecordAppender, blocks: Iterable[Block]) -> list[dict]:
        """Write one sorted run per partition, summing the weights of duplicate records."""
        records, weights = merge_counts(blocks)
        radixes = (
            records >> ID_BITS + DOCUMENT_BITS & (1 << self.radix_bits) - 1
        ).astype("u2")
        runs = []
        for radix in np.flatnonzero(np.bincount(radixes)).tolist():
            partition_rows = np.flatnonzero(radixes == radix)
            pairs, doc_indices = np.divmod(records[partition_rows], 1 << DOCUMENT_BITS)
            offsets = run_offsets(pairs)
            count_frames = write_run(
                writer, [(pairs[offsets[:-1]], np.diff(offsets))], self.frame_pairs
            )
            deltas = np.diff(doc_indices, prepend=0) & (1 << DOCUMENT_BITS) - 1
            address = write_frame(writer, [deltas, weights[partition_rows]])
            runs.append({"radix": radix, "counts": count_frames, "documents": address})
        return runs

    def merge(
        self, group: dict, source: RangeReader, writer: RecordAppender
    ) -> Iterator[dict]:
        """Merge a group's child runs into a single run, summing the counts per pair."""
        totals = merge_runs(
            [read_run(source, child["counts"]) for child in group["children"]]
        )
        count_frames = write_run(writer, totals, self.frame_pairs)
        yield {
            "radix": [group["radix"]],
            "run": [group["run"]],
            "counts": [count_frames],
        }

    def reply(
        self, group: dict, source: RangeReader, writer: RecordAppender
    ) -> Iterator[dict]:
        """Write the global totals for each child run's pairs.

        Totals come from the group's own reply or, at the root of the tree, from the final merge.
        """
        frames_by_run = {child["run"]: child["counts"] for child in group["children"]}
        selectors = {
            run: RunCursor(read_run(source, frames)).share_of
            for run, frames in frames_by_run.items()
        }
        if "reply" in group:
            totals = read_run(source, group["reply"])
        else:
            totals = flag_max_counts(
                merge_runs(
                    [read_run(source, frames) for frames in frames_by_run.values()]
                )
            )
            selectors[_ALL_RUNS] = lambda block: block
        replies = {run: [] for run in selectors}
        for block in totals:
            for run, select_pairs in selectors.items():
                replies[run] += write_run(
                    writer, [select_pairs(block)], self.frame_pairs
                )
        radixes = len(replies) * [group["radix"]]
        yield {"radix": radixes, "run": [*replies], "reply": [*replies.values()]}


def count_pairs(
    runs: DataFrame, n_spills: int, spill_dir: str, counter: SpillCounter
) -> tuple[DataFrame, DataFrame]:
    """Merge the spilled ``runs``, whose ``run`` column is the zero-based spill index.

    Returns ``runs`` with a ``reply`` column added, and the totals for all pairs: ``a``, ``b``,
    ``n_docs`` and ``is_best``, which flags the pairs with the highest count for their ``a``.
    """
    levels = [_group_runs_by_parent(runs, counter.fan_in)]
    while n_spills > counter.fan_in ** len(levels):
        parents = materialize(
            map_file_tasks(levels[-1], spill_dir, counter.merge, _MERGED_SCHEMA),
            "merged-runs",
        )
        levels.append(_group_runs_by_parent(parents, counter.fan_in))
    replies = materialize(
        map_file_tasks(levels.pop(), spill_dir, counter.reply, _REPLY_SCHEMA), "replies"
    )
    totals = map_file_tasks(
        replies.where(F.col("run") == _ALL_RUNS),
        spill_dir,
        _read_totals,
        _TOTALS_SCHEMA,
    )
    for groups in reversed(levels):
        reply_tasks = groups.join(replies, [*_RUN_FIELDS])
        replies = materialize(
            map_file_tasks(reply_tasks, spill_dir, counter.reply, _REPLY_SCHEMA),
            "replies",
        )
    return runs.join(replies, [*_RUN_FIELDS]), totals


def compute_document_contributions(
    source: RangeReader, runs: Iterable[dict], n_documents: int
) -> np.ndarray:
    """Sum the weights of ``is_best`` pairs and all weighted counts for each document in a spill."""
    sums = np.zeros((2, n_documents), np.int64)
    for run in runs:
        _, n_records = map(np.concatenate, zip(*read_run(source, run["counts"])))
        _, counts, is_best = map(np.concatenate, zip(*read_run(source, run["reply"])))
        deltas, weights = read_frame(source, run["documents"])
        doc_indices = np.cumsum(deltas) & (1 << DOCUMENT_BITS) - 1
        for total, pair_values in zip(sums, (is_best, counts)):
            np.add.at(total, doc_indices, np.repeat(pair_values, n_records) * weights)
    return sums


def map_file_tasks(
    tasks: DataFrame,
    spill_dir: str,
    task_fn: Callable[[dict, RangeReader, RecordAppender], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``task_fn`` to each row of ``tasks``, with a reader and writer for ``spill_dir``.

    Rows are repartitioned evenly because each one represents expensive file processing.
    """

    def run_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(RangeReader(spill_dir)) as source, closing(
            RecordAppender(spill_dir, ".zst")
        ) as writer:
            for task in (task for batch in batches for task in batch.to_pylist()):
                for columns in task_fn(task, source, writer):
                    yield pa.record_batch(columns, schema=schema)

    repartitioned = tasks.repartition(get_shuffle_partitions(tasks))
    return repartitioned.mapInArrow(run_tasks, from_arrow_schema(schema))


def _group_runs_by_parent(runs: DataFrame, fan_in: int) -> DataFrame:
    parent = floor_div("run", fan_in).alias("parent")
    children = F.collect_list(F.struct("run", "counts")).alias("children")
    return (
        runs.groupBy("radix", parent).agg(children).withColumnRenamed("parent", "run")
    )


def _read_totals(run: dict, source: RangeReader, _: RecordAppender) -> Iterator[dict]:
    for pairs, counts, is_best in read_run(source, run["reply"]):
        a, b = np.divmod(pairs, 1 << ID_BITS)
        yield {"a": a, "b": b, "n_docs": counts, "is_best": is_best > 0}
