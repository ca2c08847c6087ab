"""Iterative graph algorithms built on salted joins and aggregations, with periodic checkpoints."""

from collections.abc import Iterable
from functools import partial
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.skew import Salting, salted_join, with_group_total
from eventlens.session import checkpointed

_PASSES_BY_ID = 4
_PASSES_PER_CHECKPOINT = 4
_EQUAL_PART = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another node by an edge ``a``-``b``.

    Each pass merges every node into its lowest-ranked neighbour, until no edges remain. The first
    passes rank by id, which converges quickly on shallow graphs. Later passes rank by reseeded
    hashes (randomised contraction; Bögeholz, Brand and Todor, ICDE 2020), so even a long chain
    shrinks by a constant factor per pass. Each component is labelled with one of its node ids.
    """
    edges = checkpointed(_simplify_edges(edges))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        rank = (
            F.col
            if len(mappings) < _PASSES_BY_ID
            else partial(F.xxhash64, F.lit(len(mappings)))
        )
        min_node = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
        mapping = checkpointed(
            edges.select(
                F.explode(F.array("a", "b")).alias("node"), min_node.alias("component")
            )
            .groupBy("node")
            .agg(F.min_by("component", rank("component")).alias("component"))
        )
        mappings.append(mapping)
        contracted = edges
        for endpoint, salting in _salt_both_sides(edges, ["a", "b"]).items():
            contracted = salting.join(
                contracted, mapping.toDF(endpoint, f"new_{endpoint}")
            )
        edges = checkpointed(
            _simplify_edges(contracted.select("new_a", "new_b").toDF("a", "b"))
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "last")
        components = salted_join(
            mapping, final_labels, ["component"], "node", "left"
        ).select("node", F.coalesce("last", "component").alias("component"))
    return components


def with_node_degrees(edges: DataFrame, degree_cols: dict[str, str]) -> DataFrame:
    """Add the degree of both endpoints to distinct ``edges``.

    ``degree_cols`` maps each of the two endpoint columns to its output column.
    """
    result = edges
    for side, salting in _salt_both_sides(edges, degree_cols).items():
        degrees = edges.groupBy(side).agg(F.count("*").alias(degree_cols[side]))
        result = salting.join(
            result, degrees.filter(F.col(degree_cols[side]) > 1), "left"
        )
    return result.fillna(1, list(degree_cols.values())).select(
        *edges.columns, *degree_cols.values()
    )


def bipartite_core(edges: DataFrame, min_degrees: dict[str, int]) -> DataFrame:
    """Return the largest subset of distinct ``edges`` whose nodes all satisfy ``min_degrees``."""
    edges = checkpointed(edges)
    saltings = _salt_both_sides(edges, min_degrees)
    prev_n_edges, n_edges = None, edges.count()
    while n_edges and n_edges != prev_n_edges:
        for side, min_degree in min_degrees.items():
            eligible_nodes = (
                edges.groupBy(side).count().filter(F.col("count") >= min_degree)
            )
            edges = (
                saltings[side]
                .join(edges, eligible_nodes, "left_semi")
                .select(*edges.columns)
            )
        edges = checkpointed(edges)
        prev_n_edges, n_edges = n_edges, edges.count()
    return edges


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each distinct ``node``.

    ``edges`` has columns ``source``, ``target`` and ``weight``. Scores start uniform and sum to 1.
    A dangling node (one with no outgoing edges) distributes its score evenly across all nodes.
    """
    nodes = checkpointed(nodes.withColumn("id", F.monotonically_increasing_id()))
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.select("node", F.lit(0.0).alias("score"))

    weights = with_group_total(
        edges, "source", F.sum("weight").alias("outgoing"), "target"
    )
    for endpoint, salting in _salt_both_sides(edges, ["target", "source"]).items():
        weights = salting.join(weights, nodes.toDF(endpoint, f"{endpoint}_id"))
    share = F.sum(damping * F.col("weight") / F.col("outgoing")).alias("share")

    # A score is the sum of incoming contributions plus a uniform share of the remaining rank mass.
    # That share is modelled as a virtual node, so an iteration needs no separate global sum. It
    # both contributes to and depends on every edge, so its own edges are the subtotals of a cube.
    transitions = (
        weights.cube("source_id", "target_id")
        .agg(share)
        .fillna(_EQUAL_PART, "source_id")
    )
    transitions = checkpointed(transitions.withColumnRenamed("source_id", "id"))
    salting = Salting(transitions, ["id"], "target_id")
    incoming = F.sum(F.col("value") * F.col("share"))
    value = F.when(F.isnull("target_id"), (1 - incoming) / n_nodes).otherwise(incoming)
    values = nodes.sparkSession.range(_EQUAL_PART, 0).withColumn(
        "value", F.lit(1 / n_nodes)
    )
    for remaining_iterations in reversed(range(iterations)):
        values = salting.join(transitions, values).groupBy("target_id").agg(value)
        values = values.toDF("id", "value").fillna(_EQUAL_PART, "id")
        if remaining_iterations % _PASSES_PER_CHECKPOINT == 0:
            values = checkpointed(values)

    total_incoming = (
        values.filter(F.col("id") != _EQUAL_PART).agg(F.sum("value")).scalar()
    )
    score = F.zeroifnull("value") + (1 - F.zeroifnull(total_incoming)) / n_nodes
    return nodes.join(values, "id", "left").select("node", score.alias("score"))


def _salt_both_sides(edges: DataFrame, sides: Iterable[str]) -> dict[str, Salting]:
    return {
        side: Salting(edges, [side], other_side)
        for side, other_side in permutations(sides)
    }


def _simplify_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return normalized.filter(F.col("a") != F.col("b")).distinct()
