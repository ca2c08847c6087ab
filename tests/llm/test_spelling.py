"""All words here, and their misspellings, are made up for the tests."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import edit_probes, spelling
from eventlens.llm.edit_probes import BloomShards, Edits, CodePointBatch
from tests.llm.corpus import EDGE_CASE_DOCS, to_multiset, documents, table


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    prefix_len = len(commonprefix([a, b]))
    return (
        a != b
        and longer[prefix_len + 1 :] == shorter[prefix_len + (len(a) == len(b)) :]
    )


def reference_variants(
    words: list[str], min_length: int = 7, dominance: int = 10
) -> Counter:
    counts = {
        w: n for w, n in Counter(words).items() if w and len(w) >= min_length and n >= 2
    }
    neighbours = {
        a: [b for b in counts if abs(len(a) - len(b)) < 2 and is_one_edit_apart(a, b)]
        for a in counts
    }
    top_neighbour = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return Counter(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def make_words_df(spark, words: list[str]):
    return table(spark, "word string", [(word,) for word in words])


def generate_similar_words() -> list[str]:
    rng = random.Random(0)
    stems = ["".join(rng.choices("aab÷🙂", k=rng.randint(2, 6))) for _ in range(700)]
    stems += ["y" * 29 + stem for stem in stems[:150]]
    return [
        word for word in stems for _ in range(rng.choice([1, 2, 2, 4, 8, 16, 32, 64]))
    ]


def test_multi_pass_grouping_of_similar_words_matches_brute_force(spark, no_broadcasts):
    words = [*generate_similar_words(), None, None, "", ""]
    result = spelling.group_variants(
        make_words_df(spark, words), 3, 2, 2, max_filter_bytes=700
    )
    expected = reference_variants(words, min_length=3, dominance=2)
    assert to_multiset(result, "*") == expected and any(
        row[1] not in (None, row[2]) for row in expected
    )


def test_false_positives_and_hash_collisions_do_not_affect_results(spark, monkeypatch):
    # This hash makes all anagrams collide, and a saturated Bloom filter accepts every key.
    monkeypatch.setattr(
        edit_probes,
        "_terms",
        lambda pos, code_points: (0 * pos + code_points).astype("u8"),
    )
    monkeypatch.setattr(edit_probes, "_WORDS_PER_BLOCK", 1000)
    words = generate_similar_words()
    result = spelling.group_variants(make_words_df(spark, words), 3)
    assert to_multiset(result, "*") == reference_variants(words, min_length=3)


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    counts = {"lantern": 200, "lanterm": 20, "lamterm": 2, "lantirm": 3, "lanterns": 1}
    counts |= {"mellown": 2, "mellowz": 20, "mellowé": 20}
    result = spelling.group_variants(
        make_words_df(spark, [*Counter(counts).elements()])
    )
    assert sorted(map(tuple, result.collect())) == [
        ("lamterm", "lanterm", "lantern", 2, 1, 20),
        ("lanterm", "lantern", "lantern", 20, 3, 200),
        ("lantern", None, "lantern", 200, 1, None),
        ("lantirm", None, "lantirm", 3, 1, None),
        ("mellown", "mellowz", "mellowz", 2, 2, 20),
        ("mellowz", None, "mellowz", 20, 2, None),
        ("mellowé", None, "mellowé", 20, 2, None),
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_edge_case_documents_match_brute_force(spark, rows):
    rows = 2 * rows + [(1, "x" * 49_999 + " ÀÉÎSTRAßE,ÀÉÎstraße àÉÎstraße")] * 2 * bool(
        rows
    )
    tokens = re.findall("[A-Za-zÀ-ÿ]+", " ".join(text or "" for _, text in rows))
    words = [token.encode().lower().decode() for token in tokens]
    result = spelling.group_variants(spelling.extract_words(documents(spark, rows)))
    assert to_multiset(result, "*") == reference_variants(words)


def test_edit_hash_matches_hash_of_edited_word():
    words = ["abba", "", "é🙂a", "b"]
    batch = CodePointBatch(pa.array(words))
    for edits in batch.edits(np.array([*map(ord, "b🙂aé")])):
        locations = zip(batch.rows[edits.places], batch.positions[edits.places])
        edited = [
            words[i][:pos] + edits.new_letter + words[i][pos + 1 :]
            for i, pos in locations
        ]
        assert CodePointBatch(pa.array(edited)).keys.tolist() == edits.keys.tolist()


def test_bloom_filters_have_no_false_negatives_and_few_false_positives():
    keys = np.random.default_rng(0).integers(0, 2**64, 400_000, np.uint64)
    lengths = np.full(len(keys), 9)
    shards = BloomShards.sized_for({8: 5, 9: 10_000})
    blocks = np.zeros(shards.n_blocks, np.int64)
    np.bitwise_or.at(blocks, *shards.locate(keys[:10_000], lengths[:10_000]))
    hits = shards.passing(Edits(np.arange(len(keys)), keys, lengths, ""), 0, blocks)
    assert hits[9_999] == 9_999 and len(hits) < 10_000 + len(keys) / 2000
