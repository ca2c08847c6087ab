"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using a self-join of binary tries.

The 64 bits are split into more blocks than the maximum Hamming distance, so similar fingerprints
must match exactly on some blocks. Each combination of such blocks has a trie that uses them as an
exact-match prefix. The subtries below that prefix are independent and distributed across tasks.
"""

import re
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import text_batches
from eventlens.llm.hamming_trie import Tries
from eventlens.llm.linking import (
    SpanningForest,
    into_tiles,
    n_shards,
    tile_batches,
    with_component_ids,
)
from eventlens.llm.selection import keep_first_per_group
from eventlens.llm.tables import lookup_join, map_wide_rows, row_key, materialize

_SEED = 42
_SPACE = re.compile(rb"\s")
_VOTING_BYTES = 1 << 18
_USUAL_SUBTRIE_ROWS = 256
_MAX_EXACT_BLOCKS = 4


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with too few words
    forms a single shingle, and one with no words hashes to zero. Long texts are read in chunks.
    """
    bit_counts, n_shingles, words, start = np.zeros(64, np.int64), 0, [], 0
    while start < len(text):
        boundary = _SPACE.search(text, start + _VOTING_BYTES)
        end = boundary.start() if boundary else len(text)
        words += text[start:end].lower().split()
        is_short = end == len(text) and not n_shingles and len(words) < shingle_words
        shifts = range(len(words) if is_short else shingle_words)
        shingles = map(
            b" ".join, zip(*(islice(words, shift, None) for shift in shifts))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles, words, start = n_shingles + len(hashes), words[len(hashes) :], end
    return int.from_bytes(np.packbits(bit_counts > n_shingles // 2), "big", signed=True)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_rows: int = 4096,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``fingerprint``, ``component_id``, ``component`` and ``row_key`` for every
    input row, including duplicate rows. Empty input gives an empty result.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest non-null id in the component, or null if all its ids are null.
    A null ``text`` is treated as empty, and its zero fingerprint is matched like any other. Texts
    are never truncated. A task compares at most two shards of about ``shard_rows`` fingerprints
    at a time.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            hashes = [
                fingerprint(text or b"", shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"row_key": batch["row_key"], "node": pa.array(hashes, "int64")}
            )

    texts = docs.select(row_key("text"), F.col("text").cast("binary"))
    schema = f"row_key {texts.dtypes[0][1]}, node bigint"
    fingerprints = materialize(
        map_wide_rows(texts, compute_fingerprints, schema), "fingerprints"
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("row_key.doc_id").alias("first_id")),
        "distinct",
    )
    edges = hamming_forest(nodes, max_distance, shard_rows)
    components = materialize(
        with_component_ids(nodes, edges).drop("first_id"), "classes"
    )
    return lookup_join(fingerprints, components, "node").select(
        "row_key.doc_id",
        F.col("node").alias("fingerprint"),
        "component_id",
        "component",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the row with the smallest id in each component from ``find_near_duplicates``."""
    members = find_near_duplicates(docs, shingle_words, max_distance)
    return keep_first_per_group(docs, members, "component")


def hamming_forest(nodes: DataFrame, max_distance: int, shard_rows: int) -> DataFrame:
    """Return ``node``-to-``root`` edges that preserve the Hamming graph's connected components.

    That graph links distinct nodes that differ in at most ``max_distance`` bits.
    """
    masks = F.lit(_exact_bit_masks(nodes.count(), max_distance)).cast("array<bigint>")
    mask = F.col("mask")
    entries = nodes.select("node", F.explode(masks).alias("mask")).select(
        "node", F.xxhash64(mask, mask.bitwiseAND(F.col("node"))).alias("bucket")
    )
    large_buckets = (
        entries.groupBy("bucket")
        .agg(n_shards(F.count("*"), shard_rows))
        .filter("n_shards > 1")
    )
    entries = lookup_join(
        entries, materialize(large_buckets, "large-subtries"), "bucket", "left"
    )

    def join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets, shard_pairs in tile_batches(batches):
            keys = batch["node"].to_numpy()
            forest = SpanningForest(keys)
            for rows_a, rows_b in Tries(keys, offsets).join(shard_pairs, max_distance):
                forest.link(rows_a, rows_b)
            edges = pa.record_batch({"node": forest.nodes, "root": forest.roots})
            yield edges.filter(forest.nodes != forest.roots)

    tiles = into_tiles(entries.fillna(1, "n_shards"))
    return tiles.mapInArrow(join_tries, "node bigint, root bigint")


def _exact_bit_masks(n_keys: int, max_distance: int) -> list[int]:
    """Return each trie's exact-match prefix mask, using longer prefixes as ``n_keys`` grows."""
    for n_exact in range(1, _MAX_EXACT_BLOCKS + 1):
        n_blocks = max_distance + n_exact
        if n_keys >> (64 * n_exact // n_blocks) <= _USUAL_SUBTRIE_ROWS:
            break
    blocks = [
        sum(1 << bit for bit in range(offset, 64, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = {sum(exact_blocks) for exact_blocks in combinations(blocks, n_exact)}
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()
