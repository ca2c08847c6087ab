import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
import xxhash

from eventlens.llm import simhash
from eventlens.llm.hamming_trie import Tries
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    generate_text,
    compute_component_ids,
    table,
)


def plain_fingerprint(text: str | None) -> int:
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    is_set = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(is_set[bit] << bit for bit in range(63)) - (is_set[63] << 63)


def find_near_pairs(keys: list[int], max_distance: int) -> list[tuple[int, int]]:
    pairs = combinations(range(len(keys)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((keys[a] ^ keys[b]) % 2**64).bit_count() <= max_distance
    ]


def generate_clustered_keys(seed: int, n_keys: int) -> list[int]:
    """Generate distinct keys, most within a small Hamming distance of an earlier key."""
    rng, keys = random.Random(seed), [0, 2**63, 2**64 - 1]
    while len(keys) < n_keys:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 5, 32]))
        )
        keys = [*{*keys, rng.choice(keys) ^ flip_mask}]
    return [key - 2**63 for key in keys]


@pytest.mark.parametrize("budget", [0, 1, 4, 9])
def test_trie_join_finds_each_near_pair_once(budget):
    keys = generate_clustered_keys(budget, 400)
    keys = [*sorted(keys[:1]), *sorted(keys[1:150]), *sorted(keys[150:])]
    tries = Tries(np.array(keys), np.array([0, 1, 150, 400]))
    batches = tries.join(np.array([[0, 1, 2, 0, 0, 1], [0, 1, 2, 1, 2, 2]]), budget)
    pairs = [
        tuple(sorted(pair))
        for rows_a, rows_b in batches
        for pair in zip(rows_a, rows_b)
    ]
    assert sorted(pairs) == find_near_pairs(keys, budget)


@pytest.mark.parametrize("shard_rows, usual_rows", [(4096, 256), (3, 256), (20, -1)])
def test_trie_sharding_preserves_connected_components(
    spark, monkeypatch, shard_rows, usual_rows
):
    monkeypatch.setattr(simhash, "_USUAL_SUBTRIE_ROWS", usual_rows)
    keys = generate_clustered_keys(0, 300)
    edges = simhash.hamming_forest(
        table(spark, "node bigint", [*zip(keys)]), 4, shard_rows
    )
    index_pairs = [
        (keys.index(node), keys.index(root)) for node, root in edges.collect()
    ]
    assert compute_component_ids(keys, index_pairs) == compute_component_ids(
        keys, find_near_pairs(keys, 4)
    )


def test_components_match_brute_force(spark):
    near_duplicates = [
        (100 - i, f"{generate_text(i % 3, 400)} {generate_text(i, i % 12)}")
        for i in range(60)
    ]
    rows = [
        *EDGE_CASE_DOCS,
        *near_duplicates,
        *((1000 + i, generate_text(5, 30)) for i in range(40)),
    ]
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    components = compute_component_ids(ids, find_near_pairs(fingerprints, 4))
    assert len(set(components)) < len(set(fingerprints))

    result = simhash.find_near_duplicates(documents(spark, rows), shard_rows=8)
    expected = Counter(zip(ids, fingerprints, components))
    assert to_multiset(result, "doc_id", "fingerprint", "component_id") == expected


@pytest.mark.parametrize(
    "rows, kept", [(EDGE_CASE_DOCS, [3, -7, None, 8, 8, 10, 11, 12]), ([], [])]
)
def test_keeps_one_row_per_component(spark, rows, kept):
    docs = documents(spark, rows)
    result = simhash.drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes and to_multiset(result, "doc_id") == Counter(
        zip(kept)
    )


@pytest.mark.parametrize("n_bytes", [1, 9, 500])
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, n_bytes):
    monkeypatch.setattr(simhash, "_VOTING_BYTES", n_bytes)
    for text in [
        generate_text(1, 700),
        "a b c",
        "a b c d   ",
        " \t ",
        "one" + " " * 900 + "two",
    ]:
        assert (
            simhash.fingerprint(text.encode(), 4) % 2**64
            == plain_fingerprint(text) % 2**64
        )


def test_peak_memory_is_below_input_size_for_long_text():
    text = b" ".join([generate_text(1, 50_000).encode()] * 50)
    tracemalloc.start()
    simhash.fingerprint(text, 4)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(text)
