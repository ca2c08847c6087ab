"""Shared helpers for near-duplicate detection: bucket tiling and connected components.

A bucket with too many rows for one task is split into shards. Each pair of shards, including a
shard with itself, forms a tile. Every pair of rows is compared in exactly one tile.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import columns_to_numpy, run_offsets, rebatch_by_group
from eventlens.llm.tables import lookup_join, materialize
from eventlens.operators.graphs import connected_components
from eventlens.session import get_shuffle_partitions

_TILE_KEYS = ("bucket", "low_shard", "high_shard")


def n_shards(n_rows: Column, rows_per_shard: int) -> Column:
    return F.ceil(n_rows / rows_per_shard).alias("n_shards")


def into_tiles(entries: DataFrame) -> DataFrame:
    """Replicate each entry to its tiles, then repartition and sort by tile.

    Each entry has a ``node``, a ``bucket`` and that bucket's ``n_shards``. Entries already known
    to be connected to each other may be marked ``in_clique``. They go into ``n_clique_shards``
    additional shards, which are paired only with the regular shards.
    """
    if "in_clique" not in entries.columns:
        entries = entries.withColumns(
            {"in_clique": F.lit(False), "n_clique_shards": F.lit(0)}
        )
    node_hash = F.xxhash64("node")
    n_regular = F.col("n_shards")
    n_clique = F.col("n_clique_shards")
    shard = F.when(F.col("in_clique"), n_regular + F.pmod(node_hash, n_clique))
    n_tiles = F.when(F.col("in_clique"), n_regular).otherwise(n_regular + n_clique)
    sharded = (
        entries.filter(n_regular > 0)
        .withColumn("shard", shard.otherwise(F.pmod(node_hash, n_regular)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
    )
    pair = {
        "low_shard": F.least("shard", "other"),
        "high_shard": F.greatest("shard", "other"),
    }
    tiles = sharded.withColumns(pair).drop(
        "other", "n_shards", "in_clique", "n_clique_shards"
    )
    partitioned = tiles.repartition(get_shuffle_partitions(tiles), *_TILE_KEYS)
    return partitioned.sortWithinPartitions(*_TILE_KEYS, "shard", "node")


def tile_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batches of whole tiles, with their shard offsets and the shard pairs to compare."""
    for batch in rebatch_by_group(batches, *_TILE_KEYS):
        bucket, low, high, shard = columns_to_numpy(batch, *_TILE_KEYS, "shard")
        shard_offsets = run_offsets(bucket, low, high, shard)
        bucket, low, high = (
            column[shard_offsets[:-1]] for column in (bucket, low, high)
        )
        tile_offsets = run_offsets(bucket, low, high)
        first = tile_offsets[:-1]
        last = tile_offsets[1:] - 1
        is_complete = (first < last) | (low[first] == high[first])
        yield batch, shard_offsets, np.stack([first, last])[:, is_complete]


class SpanningForest:
    """Union-find that reduces any number of edges between rows to one edge per connected node."""

    def __init__(self, node_ids: np.ndarray):
        self.nodes, self.place_of_row = np.unique(node_ids, return_inverse=True)
        self._roots = np.arange(len(self.nodes))

    @property
    def roots(self) -> np.ndarray:
        """The smallest node in the connected component of each of ``nodes``."""
        return self.nodes[self._roots]

    def link(self, rows_a: np.ndarray, rows_b: np.ndarray) -> None:
        a = self._roots[self.place_of_row[rows_a]]
        b = self._roots[self.place_of_row[rows_b]]
        while (is_disjoint := a != b).any():
            a, b = a[is_disjoint], b[is_disjoint]
            np.minimum.at(self._roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            a, b = self._roots[a], self._roots[b]


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``, and the smallest ``first_id`` in it as ``component_id``.

    ``edges`` connect a ``node`` to a ``root``. Components stay distinct even with duplicate ids.
    """
    components = connected_components(edges.select("node", "root").toDF("a", "b"))
    members = nodes.join(components, "node", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "node")), "members"
    )
    min_id = F.min("first_id").alias("smallest")
    size = F.count("*").alias("size")
    min_ids = (
        members.groupBy("component")
        .agg(min_id, size)
        .filter(F.col("size") > 1)
        .drop("size")
    )
    joined = lookup_join(
        members, materialize(min_ids, "components"), "component", "left"
    )
    return joined.withColumn("component_id", F.coalesce("smallest", "first_id")).drop(
        "smallest"
    )
