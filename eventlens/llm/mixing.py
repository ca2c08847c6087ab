"""Mix sources to target weights using pivotal sampling (Deville and Tille, 1998).

Every document in a source has the same expected number of copies, which is rarely an integer.
Documents with a fractional copy are paired, and word mass moves from one to the other until one has
a full copy or none. The direction is randomised to preserve each document's expected mass, and the
total is conserved. Documents that are still fractional move to the next level of a reduction tree,
until at most one per source remains.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import (
    columns_to_numpy,
    run_offsets,
    text_batches,
    rebatch_by_group,
)
from eventlens.llm.selection import replicate_by_key
from eventlens.llm.tables import (
    lookup_join,
    map_wide_rows,
    row_key,
    materialize,
    with_exclusive_prefix_sum,
)
from eventlens.llm.words import count_words

# Sampling uses fixed-point integers with this many units per word to avoid rounding errors.
_UNITS_PER_WORD = 1 << 16


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return the ``source``, ``size`` in words and ``n_rows`` of each distinct ``row_key``.

    Words are separated by ASCII whitespace. A null ``text`` has zero words, and long texts are
    never truncated. Empty input gives an empty result.
    """

    def add_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sizes = pa.array(count_words(batch["text"]), pa.int64())
            yield batch.drop_columns("text").append_column("size", sizes)

    rows = docs.select(
        _row_key(), F.col("source").cast("string"), F.col("text").cast("binary")
    )
    sizes = map_wide_rows(
        rows,
        add_word_counts,
        f"row_key {rows.dtypes[0][1]}, source string, size bigint",
    )
    return materialize(
        sizes.groupBy(*sizes.columns).agg(F.count("*").alias("n_rows")), "sizes"
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources, sorted by code point, nulls last."""
    order = [F.asc_nulls_last("source")]
    sources = with_exclusive_prefix_sum(
        sizes.select("source").distinct(), order, F.lit(1), "rank"
    )
    weights = F.lit([float(weight) for weight in cycle])
    return sources.select("source", weights[F.col("rank") % len(cycle)].alias("weight"))


def source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` word count.

    A budget of ``share`` times the total word count is allocated by ``weight``. Each source is
    capped at ``max_copies`` times its size, and the excess is redistributed by weight. A null
    source is treated like any other. Sources without a positive weight get a target of zero, and
    multiple weights for the same source are summed.
    """
    word_counts = sizes.select(
        "source", (F.col("size") * F.col("n_rows")).alias("source_size")
    )
    weight = F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight")
    sources = (
        word_counts.unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        .groupBy("source")
        .agg(F.sum("source_size").alias("source_size"), weight)
        .filter(F.isnotnull("source_size"))
    )
    sources = materialize(sources, "sources")

    # Water-filling: raise the words per unit of weight until no further source reaches its cap.
    cap = (max_copies * F.col("source_size")).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * F.col("weight")
        n_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (share * n_words - capped_words) / uncapped_weight <= words_per_weight
        ):
            target = F.least(cap, words_per_weight * F.col("weight")).alias("target")
            return sources.select("source", "source_size", target)
        words_per_weight = (share * n_words - capped_words) / uncapped_weight


def plan_mix(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, fan_in: int = 256
) -> DataFrame:
    """Add ``source_size``, ``target`` and an integer number of ``copies`` to each row of ``sizes``.

    A document's copy count is its source's sampling rate, rounded up or down. A source's last
    fractional document is rounded to the nearest integer, so the source misses its target by at
    most half that document. Documents without words get no copies, and duplicate rows are rounded
    together. The result depends on the rows and ``seed``, not on row order or partitioning. Empty
    input gives an empty plan.
    """
    source_key = F.struct("source").alias("source_key")
    targets = targets.select(source_key, "source_size", "target")
    rows = lookup_join(sizes.select("*", source_key), targets, "source_key").drop(
        "source_key"
    )
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    capacity = (F.col("size") * F.col("n_rows") * _UNITS_PER_WORD).alias("whole")
    mass = F.rint((rate - F.floor(rate)) * capacity).cast("bigint").alias("held")
    row_hash = F.xxhash64(F.lit(seed), "row_key").alias("ticket")
    pending = rows.select(
        "row_key", F.xxhash64("source").alias("tree"), row_hash, capacity, mass
    )
    pending = pending.filter(F.col("held") > 0)

    # Each node of a source's reduction tree groups rows whose hashes share the same low bits.
    level_bits = (fan_in - 1).bit_length()
    selected = pending.limit(0)
    for n_bits in [*range(sizes.count().bit_length() - level_bits, 0, -level_bits), 0]:
        sampled = materialize(
            _pivotal_sample_by_node(pending, F.pmod("ticket", F.lit(1 << n_bits))),
            "duels",
        )
        selected = selected.unionByName(sampled.filter(F.col("held") == F.col("whole")))
        pending = sampled.filter(F.col("held") < F.col("whole"))
    selected = selected.unionByName(pending.filter(2 * F.col("held") >= F.col("whole")))

    extra_copies = selected.select("row_key", F.lit(1).alias("extra"))
    copies = (F.floor(rate) + F.zeroifnull("extra")).alias("copies")
    return rows.join(extra_copies, "row_key", "left").select(*rows.columns, copies)


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of ``docs``, with all columns, following a ``plan`` built from them."""
    return replicate_by_key(docs, _row_key(), plan)


def pivotal_sample(
    mass: np.ndarray, capacity: np.ndarray, hashes: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return ``mass`` redistributed so each run of equal ``nodes`` has at most one partial copy."""
    mass, rows = mass.copy(), np.arange(len(mass))
    while True:
        rows = rows[(mass[rows] > 0) & (mass[rows] < capacity[rows])]
        offsets = run_offsets(nodes[rows])
        rank_in_node = np.arange(len(rows)) - np.repeat(offsets[:-1], np.diff(offsets))
        pair_ends = np.flatnonzero(rank_in_node % 2)
        if not len(pair_ends):
            return mass
        a, b = rows[pair_ends - 1], rows[pair_ends]
        gain = np.minimum(capacity[a] - mass[a], mass[b])
        loss = np.minimum(capacity[b] - mass[b], mass[a])
        delta = np.where(
            _draw(hashes[a], hashes[b]) * (gain + loss) < loss, gain, -loss
        )
        mass[a] += delta
        mass[b] -= delta


def _row_key() -> Column:
    return row_key("text", F.isnull("text"), "source")


def _pivotal_sample_by_node(pending: DataFrame, node: Column) -> DataFrame:
    """Run pivotal sampling within each tree node and return the rows left with positive mass."""

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tree", "node"):
            offsets = run_offsets(*columns_to_numpy(batch, "tree", "node"))
            nodes = np.repeat(offsets[:-1], np.diff(offsets))
            mass = pivotal_sample(
                *columns_to_numpy(batch, "held", "whole", "ticket"), nodes
            )
            sampled = batch.drop_columns(["held", "node"]).append_column(
                "held", pa.array(mass)
            )
            yield sampled.filter(mass > 0)

    partitioned = pending.withColumn("node", node).repartition("tree", "node")
    return partitioned.sortWithinPartitions("tree", "node", "ticket").mapInArrow(
        sample_batches, pending.schema
    )


def _draw(hashes_a: np.ndarray, hashes_b: np.ndarray) -> np.ndarray:
    """Map each pair of hashes to a uniform value in [0, 1) using the SplitMix64 finaliser."""
    bits = hashes_a.view(np.uint64) * 0x9E3779B97F4A7C15 + hashes_b.view(np.uint64)
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return (bits >> 11) / (1 << 53)
