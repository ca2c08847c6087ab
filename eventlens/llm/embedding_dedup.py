"""Near-duplicate embedding detection: E8 lattice LSH, verified by exact cosine similarity.

Identical vectors are collapsed before comparison. Dense clusters also skip pairwise comparison:
vectors within half the threshold angle of a centroid form a clique, whose links are only counted.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import (
    columns_to_numpy,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    spans,
)
from eventlens.llm.lattice import LatticeHash
from eventlens.llm.linking import (
    SpanningForest,
    into_tiles,
    n_shards,
    tile_batches,
    with_component_ids,
)
from eventlens.llm.tables import lookup_join, materialize

_SAMPLE_VECTORS = 1024
_COSINE_BINS = 49
_ROUNDING_MARGIN = 1e-12
_PAIRS_PER_STEP = 1 << 16
_ELEMENTS_PER_STEP = 1 << 17

_Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def near_duplicates(
    vectors: DataFrame,
    hashing: LatticeHash,
    within: str | None = None,
    shard_rows: int = 512,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two rows are linked if they share a non-null value in the ``within`` column, one probes the
    other's cell, and their ``embedding`` cosine similarity is at least ``hashing.min_cosine``.
    Identical vectors and members of a clique are always linked. Each connected component is
    identified by its smallest id, and that row is ``kept``. If too many dissimilar vectors would
    collide, ``hashing`` gets more blocks, plus enough extra tables to preserve recall. Tuning uses
    a sample of about a thousand vectors; hashing covers the full input.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Neither are vectors of different dimensions. Duplicate rows count as separate vectors. A
    component id is null only if all member ids are null. Empty input gives an empty result.
    """
    group = F.col(within) if within else F.lit(0)
    embedding = F.col("embedding")
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), group, embedding).alias(salt) for salt in "ab")
    )
    rows = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.when(group.isNotNull() & _is_valid_vector(embedding), digest).alias("digest"),
        F.xxhash64(group).alias("group"),
        embedding,
    )

    # Collapse identical vectors into one node, weighted by their count.
    distinct = (
        rows.filter(F.isnotnull("digest"))
        .groupBy("digest", "group", "embedding")
        .agg(F.count("*").alias("weight"), F.min("vec_id").alias("first_id"))
    )
    hashing = _tune_hash(hashing, distinct := materialize(distinct, "distinct"))
    nodes = _with_cells(distinct, hashing).withColumn(
        "node", F.monotonically_increasing_id()
    )
    nodes = materialize(nodes, "cells")
    placed = _with_cliques(nodes, hashing, shard_rows)
    links = _cell_links(placed, nodes, hashing, shard_rows).unionByName(
        _clique_links(placed)
    )
    links = materialize(links, "links")
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = with_component_ids(
        nodes.select("node", "digest", "weight", "first_id"), links
    )
    components = components.join(degrees, "node", "left").select(
        "digest",
        "component_id",
        (F.zeroifnull("n_links") + F.col("weight") - 1).alias("n_links"),
    )

    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(
        rows, materialize(components, "classes"), "digest", "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.equal_null("vec_id", component_id).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    # NaN sorts above infinity.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and float64 matrix per dimension, rescaled exactly to avoid overflow."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        mask = dims == dim
        matrix = (
            vectors.filter(mask).flatten().to_numpy().astype(float).reshape(-1, dim)
        )
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield mask, np.ldexp(matrix, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _with_cells(distinct: DataFrame, hashing: LatticeHash) -> DataFrame:
    n_cells = hashing.n_tables * (1 + hashing.n_probes)

    @F.arrow_udf("array<bigint>")
    def compute_cells(vectors: pa.Array, groups: pa.Array) -> pa.Array:
        cells = np.repeat(groups.to_numpy()[:, None], n_cells, axis=1)
        for mask, matrix in _group_by_dimension(vectors):
            cells[mask] += hashing.cells(_l2_normalize(matrix)).reshape(-1, n_cells)
        return build_list_array(cells.ravel(), n_cells * np.arange(len(cells) + 1))

    return distinct.withColumn("cells", compute_cells("embedding", "group"))


def _tune_hash(hashing: LatticeHash, distinct: DataFrame) -> LatticeHash:
    """Tune the hash to the vector count and the sampled cosine distribution of non-duplicates."""
    n_vectors = distinct.count()
    sample_key = F.pmod("digest.a", F.lit(max(n_vectors, 1)))
    sample = (
        distinct.filter(sample_key < _SAMPLE_VECTORS)
        .select("group", "embedding")
        .toArrow()
    )
    bin_edges = np.linspace(
        min(hashing.min_cosine, 0), hashing.min_cosine, _COSINE_BINS + 1
    )
    n_pairs = np.zeros(_COSINE_BINS)
    for mask, matrix in _group_by_dimension(sample["embedding"].combine_chunks()):
        groups = sample["group"].to_numpy()[mask]
        unit_vectors = _l2_normalize(matrix)
        is_comparable = (groups[:, None] == groups) & ~np.eye(len(groups), dtype=bool)
        n_pairs += np.histogram(
            (unit_vectors @ unit_vectors.T)[is_comparable], bin_edges
        )[0]
    n_dissimilar = n_pairs * n_vectors / max(len(sample), 1) ** 2
    return hashing.refined_for((bin_edges[1:] + bin_edges[:-1]) / 2, n_dissimilar)


def _with_cliques(nodes: DataFrame, hashing: LatticeHash, min_rows: int) -> DataFrame:
    """Replace each node's vector with a nullable ``clique``. Other clusters are compared in tiles.

    Each cell's leader is the centroid with the largest ``size`` that hashes to it or probes it. A
    node joins the largest leader within range, so a cluster spanning cells still forms one clique.
    """
    centroids = materialize(
        _with_cells(_dense_cell_centroids(nodes, min_rows), hashing), "centres"
    )
    if centroids.isEmpty():
        return nodes.withColumn("clique", F.lit(None).cast("bigint")).drop("embedding")
    min_centroid_cosine = math.sqrt((1 + hashing.min_cosine) / 2) + _ROUNDING_MARGIN

    @F.arrow_udf("boolean")
    def is_near_centroid(vectors: pa.Array, centroid_vectors: pa.Array) -> pa.Array:
        rows = np.arange(len(vectors))
        is_near = np.zeros(len(vectors), bool)
        combined = pa.concat_arrays(
            [vectors.cast(centroid_vectors.type), centroid_vectors]
        )
        for matches, _ in _filter_by_cosine(
            combined, [(rows, rows + len(rows))], min_centroid_cosine
        ):
            is_near[matches] = True
        return pa.array(is_near)

    cell = F.explode("cells").alias("cell")
    rank_key = F.struct("size", "clique")
    leaders = (
        centroids.select("*", cell).groupBy("cell").agg(F.max(rank_key).alias("leader"))
    )
    candidates = lookup_join(
        nodes.select("node", cell), materialize(leaders, "leaders"), "cell"
    )
    candidates = (
        candidates.select("node", "leader.*")
        .distinct()
        .join(nodes.drop("cells"), "node")
    )
    centroids = centroids.select(
        "clique", F.struct("group", "embedding").alias("centre")
    )
    members = (
        lookup_join(candidates, centroids, "clique")
        .filter(F.col("group") == F.col("centre.group"))
        .filter(is_near_centroid("embedding", "centre.embedding"))
        .groupBy("node")
        .agg(F.max(rank_key)["clique"].alias("clique"))
    )
    return materialize(nodes.drop("embedding").join(members, "node", "left"), "cliques")


def _dense_cell_centroids(nodes: DataFrame, min_rows: int) -> DataFrame:
    """Return ``size``, ``group`` and mean ``embedding`` per dense home cell of the first table."""
    nodes = nodes.withColumn("clique", F.col("cells")[0])
    sizes = (
        nodes.groupBy("clique")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > min_rows)
    )
    group_cols = ["clique", "size", "group"]
    axis_means = (
        lookup_join(nodes, materialize(sizes, "crowded"), "clique")
        .select(*group_cols, F.posexplode("embedding").alias("axis", "value"))
        .groupBy(*group_cols, "axis")
        .agg(F.avg("value").alias("value"))
    )
    centroid = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
        "embedding"
    )
    return (
        axis_means.groupBy(*group_cols)
        .agg(centroid)
        .filter(_is_valid_vector(F.col("embedding")))
    )


def _clique_links(nodes: DataFrame) -> DataFrame:
    members = nodes.filter(F.isnotnull("clique"))
    totals = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("weight").alias("n")
    )
    return lookup_join(members, materialize(totals, "clique-sizes"), "clique").select(
        "node", "root", (F.col("n") - F.col("weight")).alias("n_links")
    )


def _cell_links(
    placed: DataFrame, nodes: DataFrame, hashing: LatticeHash, shard_rows: int
) -> DataFrame:
    """Return rows of a linked ``node``, a ``root`` connected to it, and a partial ``n_links``."""
    entries = placed.select(
        "node", "clique", F.posexplode("cells").alias("slot", "bucket")
    )
    is_home_cell = F.col("slot") % (1 + hashing.n_probes) == 0
    entry_counts = entries.select(
        "bucket", "clique", F.lit(1).alias("n"), is_home_cell.alias("has_host")
    )
    by_clique = entry_counts.filter(F.isnotnull("clique")).groupBy("bucket", "clique")
    counts = entry_counts.filter(F.isnull("clique")).union(
        by_clique.agg(F.sum("n"), F.bool_or("has_host"))
    )
    n_in_clique = F.when(F.isnotnull("clique"), F.col("n"))
    max_clique_size = F.zeroifnull(F.max(n_in_clique))
    candidate_buckets = counts.groupBy("bucket").agg(
        F.max_by("clique", n_in_clique).alias("main_clique"),
        n_shards(F.sum("n") - max_clique_size, shard_rows),
        n_shards(max_clique_size, shard_rows).alias("n_clique_shards"),
        (
            F.bool_or("has_host") & (F.sum("n") > F.greatest(max_clique_size, F.lit(1)))
        ).alias("is_meeting"),
    )
    candidate_buckets = materialize(
        candidate_buckets.filter("is_meeting").drop("is_meeting"), "meetings"
    )

    # Shuffle vectors only to the cells that contain candidate pairs.
    probes = lookup_join(entries, candidate_buckets, "bucket")
    probes = probes.join(nodes.select("node", "weight", "embedding"), "node")
    in_clique = F.coalesce(F.col("clique") == F.col("main_clique"), F.lit(False))
    probes = (
        probes.withColumn("in_clique", in_clique)
        .drop("main_clique")
        .fillna(-1, "clique")
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets, shard_pairs in tile_batches(batches):
            node, weight = columns_to_numpy(batch, "node", "weight")
            forest = SpanningForest(node)
            n_links = np.zeros(len(forest.nodes), np.int64)
            candidates = _candidate_pairs(batch, _pairs(offsets, shard_pairs), hashing)
            links = _filter_by_cosine(
                batch["embedding"], candidates, hashing.min_cosine
            )
            for a, b in _deduplicate_links(batch, links, hashing):
                forest.link(a, b)
                np.add.at(n_links, forest.place_of_row[a], weight[b])
                np.add.at(n_links, forest.place_of_row[b], weight[a])
            columns = {"node": forest.nodes, "root": forest.roots, "n_links": n_links}
            yield pa.record_batch(columns).filter(n_links > 0)

    return into_tiles(probes).mapInArrow(
        verify_candidates, "node bigint, root bigint, n_links bigint"
    )


def _pairs(offsets: np.ndarray, shard_pairs: np.ndarray) -> _Pairs:
    """Yield the row pairs of each tile in chunks of bounded size."""
    left_shards, right_shards = shard_pairs
    sizes = np.diff(offsets)[left_shards]
    rows = concat_ranges(offsets[left_shards], sizes)
    paired_shards = np.repeat(right_shards, sizes)
    starts = np.maximum(offsets[paired_shards], rows + 1)
    counts = offsets[paired_shards + 1] - starts
    for span in spans(lengths_to_offsets(counts), _PAIRS_PER_STEP):
        yield np.repeat(rows[span], counts[span]), concat_ranges(
            starts[span], counts[span]
        )


def _candidate_pairs(
    batch: pa.RecordBatch, pairs: _Pairs, hashing: LatticeHash
) -> _Pairs:
    """Yield (target, query) pairs in the target's home cell. Clique pairs are counted elsewhere."""
    node, slot, clique = columns_to_numpy(batch, "node", "slot", "clique")
    probe = slot % (1 + hashing.n_probes)
    for a, b in pairs:
        is_candidate = (np.minimum(probe[a], probe[b]) == 0) & (
            (clique[a] != clique[b]) | (clique[a] < 0)
        )
        a, b = a[is_candidate], b[is_candidate]
        a_is_target = (probe[a] < probe[b]) | (
            (probe[a] == probe[b]) & (node[a] < node[b])
        )
        yield np.where(a_is_target, a, b), np.where(a_is_target, b, a)


def _deduplicate_links(
    batch: pa.RecordBatch, links: _Pairs, hashing: LatticeHash
) -> _Pairs:
    """Keep each link only at its first collision, so it is counted once without storing pairs.

    If both nodes probe each other's home cell in that table, the smaller node's cell is used. Cells
    are recomputed here for the few linked rows, to avoid shuffling them with every row.
    """
    node, slot = columns_to_numpy(batch, "node", "slot")
    table = slot // (1 + hashing.n_probes)
    cells = np.zeros((hashing.n_tables, 1 + hashing.n_probes, len(batch)), np.int64)
    is_cached, is_needed = np.zeros((2, len(batch)), bool)

    def probes_home_cell(
        keys: np.ndarray, queries: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        return (keys.take(queries, axis=1) == keys[0].take(targets)).any(axis=0)

    for target, query in links:
        is_needed[target] = is_needed[query] = True
        uncached = np.flatnonzero(is_needed & ~is_cached)
        for mask, matrix in _group_by_dimension(batch["embedding"].take(uncached)):
            cells[..., uncached[mask]] = hashing.cells(_l2_normalize(matrix)).transpose(
                1, 2, 0
            )
        is_cached[uncached] = True
        for table_idx, keys in enumerate(cells):
            in_table = table[target] == table_idx
            has_reverse_hit = probes_home_cell(keys, target, query)
            is_first = in_table & ~(has_reverse_hit & (node[query] < node[target]))
            yield target[is_first], query[is_first]
            is_pending = ~(
                in_table | has_reverse_hit | probes_home_cell(keys, query, target)
            )
            if not is_pending.any():
                break
            target = target[is_pending]
            query = query[is_pending]


def _filter_by_cosine(
    vectors: pa.ListArray, pairs: _Pairs, min_cosine: float
) -> _Pairs:
    matrices = [
        (mask, np.cumsum(mask) - 1, matrix, np.linalg.norm(matrix, axis=1))
        for mask, matrix in _group_by_dimension(vectors)
    ]
    for left_rows, right_rows in pairs:
        is_similar = np.zeros(len(left_rows), bool)
        for mask, matrix_index, matrix, norms in matrices:
            pair_indices = np.flatnonzero(mask[left_rows] & mask[right_rows])
            chunk_size = max(1, _ELEMENTS_PER_STEP // matrix.shape[1])
            for chunk in np.split(
                pair_indices, range(chunk_size, len(pair_indices), chunk_size)
            ):
                a = matrix_index[left_rows[chunk]]
                b = matrix_index[right_rows[chunk]]
                dot_products = np.vecdot(matrix[a], matrix[b])
                is_similar[chunk] = dot_products / (norms[a] * norms[b]) >= min_cosine
        if is_similar.any():
            yield left_rows[is_similar], right_rows[is_similar]
