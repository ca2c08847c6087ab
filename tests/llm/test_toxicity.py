"""The insults here, which all begin with "grumb" or "snarf", are made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from eventlens.llm import toxicity
from eventlens.llm.arrays import SparseRows, lengths_to_offsets
from eventlens.llm.block_max import BlockMaxIndex
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    generate_text,
    table,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def build_index(vectors: np.ndarray, **options: float) -> BlockMaxIndex:
    chunks = [
        SparseRows(
            lengths_to_offsets((chunk > 0).sum(axis=1)),
            np.nonzero(chunk)[1],
            chunk[chunk > 0],
        )
        for chunk in np.array_split(vectors, 3)
    ]
    return BlockMaxIndex(
        lambda: chunks, np.arange(len(vectors)), vectors.shape[1], **options
    )


@pytest.mark.parametrize("block_size", [1, 8, 1000])
@pytest.mark.parametrize("common_share", [0, 0.1, 1])
def test_nearest_neighbours_match_brute_force(block_size, common_share):
    # Multiples of 1/8 sum exactly in floating point, which produces many exact ties.
    rng = np.random.default_rng(block_size)
    vectors = (
        rng.integers(1, 8, (500, 40))
        / 8
        * (rng.random((500, 40)) < 0.6 / np.arange(1, 41))
    )
    index = build_index(vectors[100:], block_size=block_size, common_share=common_share)
    for query in vectors[:100] * 4.0 ** rng.integers(0, 3, (100, 40)):
        dot_products = vectors[100:] @ query
        expected = [
            i
            for i in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[i] > 0
        ]
        actual, actual_products = index.nearest(
            np.flatnonzero(query), query[query > 0], 7
        )
        assert (
            actual.tolist() == expected
            and (actual_products == dot_products[expected]).all()
        )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    # The last term has a low query weight, but outscores the high-weight term in one block.
    vectors = np.stack(
        [np.ones(800), np.linspace(0.1, 1, 800), np.full(800, 0.001)], axis=1
    )
    vectors[400, 2] = 9
    index = build_index(vectors, block_size=8)
    scored = []
    original = index._common_products
    monkeypatch.setattr(
        index,
        "_common_products",
        lambda *args: scored.extend(args[0]) or original(*args),
    )
    assert index.nearest(np.array([1, 2]), np.array([1, 0.1]), 3)[0].tolist() == [
        400,
        799,
        798,
    ]
    assert 3 <= len(scored) <= 3 * 8


def test_calibration_recovers_true_curve():
    rng = np.random.default_rng(0)
    votes = rng.random(50_000)
    true_curve = toxicity.Calibration(-1.0, 3.0)
    fitted = toxicity.Calibration.fitted(
        votes, rng.random(len(votes)) < true_curve(votes)
    )
    assert fitted(votes) == pytest.approx(true_curve(votes), abs=0.02)


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    insults = [f" {('grumb', 'snarf')[i % 2]}{i}!" for i in range(60)] + [""] * 440
    rows = [
        (doc_id, generate_text(doc_id, 80) + insult)
        for doc_id, insult in enumerate(insults)
    ]
    # Duplicates of one toxic document must not make its benign words look toxic.
    rows += [(doc_id, "grumble at the peaceful meadow") for doc_id in range(500, 700)]
    labels = [(doc_id, int(not 60 <= doc_id < 500)) for doc_id, _ in rows]
    labels += [(0, 0), (61, None), (None, 1), (999, 1)]
    return toxicity.train(documents(spark, rows), table(spark, LABEL_SCHEMA, labels))


def test_detects_unseen_insult_variants_anywhere_in_text(spark, model):
    rows = [
        (1, generate_text(1000, 30_000) + " SNARFing"),
        (2, generate_text(1001, 200) + " the peaceful meadow"),
    ]
    toxic, clean = sorted(toxicity.scores(documents(spark, rows), model).collect())
    assert toxic.score > 0.9 and clean.score < 0.05
    assert toxic.terms == ["snar"] and clean.terms == []
    assert [
        (neighbour.doc_id % 2, neighbour.toxic) for neighbour in toxic.neighbours
    ] == [(1, True)] * 3
    assert [neighbour.toxic for neighbour in clean.neighbours] == [False] * 3


def test_scores_match_dense_brute_force_knn(spark):
    texts = [
        generate_text(i, 5 + i % 90) + f" grumb{i} grumbo" * (i % 7 == 0)
        for i in range(400)
    ]
    is_toxic = np.array([i % 7 == 0 or i % 50 == 1 for i in range(300)])
    docs = documents(spark, [*enumerate(texts)])
    model = toxicity.train(
        docs, table(spark, LABEL_SCHEMA, [*enumerate(is_toxic.astype(int).tolist())])
    )
    assert model.space.stems.forms.to_pylist() == ["grum"]

    term_counts = [Counter(re.sub(r"grum\w*", "grum", text).split()) for text in texts]
    terms = sorted({term for counts in term_counts[:300] for term in counts} - {"grum"})
    tf = np.array(
        [[counts[term] for term in ["grum", *terms]] for counts in term_counts]
    )
    idf = 1 + np.log(401 / (1 + (tf > 0).sum(axis=0)))
    sublinear_tf = (tf > 0) + np.log(np.maximum(tf, 1))
    length_feature = 1 + np.log([counts.total() for counts in term_counts])
    (evidence,), word_features = (
        model.space.stems.evidence,
        (sublinear_tf * idf**4)[:, 1:],
    )
    word_features *= (0.3 * length_feature / np.linalg.norm(word_features, axis=1))[
        :, None
    ]
    stem_feature = sublinear_tf[:, 0] * idf[0] * math.sqrt(evidence / (evidence + 10))
    vectors = np.column_stack([stem_feature, length_feature, word_features])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    actual = sorted(toxicity.scores(docs, model).collect())
    for row, cosines in zip(actual, vectors @ vectors[:300].T, strict=True):
        nearest = np.argsort(-cosines)[:15]
        weights = cosines[nearest] ** 4
        assert [neighbour.cosine for neighbour in row.neighbours] == pytest.approx(
            cosines[nearest[:3]]
        )
        vote = weights @ is_toxic[nearest] / (weights.sum() + 1)
        assert row.score == pytest.approx(model.curve(vote), abs=1e-6)


def test_detects_toxic_combination_of_benign_words(spark):
    phrases = [
        "you are trash",
        "take out the trash",
        "you are welcome",
        "you take the bus",
    ]
    rows = [(doc_id, f"{phrases[doc_id % 4]} {doc_id}") for doc_id in range(300)]
    docs = documents(spark, rows)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    model = toxicity.train(docs, table(spark, LABEL_SCHEMA, labels))
    filtered_df = toxicity.filter_by_toxicity(docs.filter("doc_id >= 200"), model, 0.3)
    assert not len(model.space.stems.forms)
    assert sorted(to_multiset(filtered_df, "doc_id")) == [
        (doc_id,) for doc_id in range(200, 300) if doc_id % 4
    ]


def test_distinguishes_single_stem_match_from_repeated_matches(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 80)
            + "".join(f" grumb{chr(0x4E00 + 4 * doc_id + i)}" for i in range(n_hits)),
        )
        for doc_id, n_hits in enumerate([4] * 40 + [1] * 20 + [0] * 240)
    ]
    labels = table(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 40)) for doc_id, _ in rows]
    )
    model = toxicity.train(documents(spark, rows), labels)
    unseen = [
        (1, generate_text(900, 80) + " grumbo"),
        (2, generate_text(901, 80) + " grumbo grumby" * 2),
    ]
    single_hit, many_hits = sorted(
        toxicity.scores(documents(spark, unseen), model).collect()
    )
    assert single_hit.score < 0.3 < many_hits.score


def test_learns_stem_from_inflections_in_few_examples_but_not_from_repeats(spark):
    suffix = " grumbs grumbed grumbing" + " weather" * 30
    rows = [
        (doc_id, generate_text(doc_id, 80) + suffix * (doc_id < 3))
        for doc_id in range(100)
    ]
    labels = table(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 12)) for doc_id, _ in rows]
    )
    assert toxicity.train(
        documents(spark, rows), labels
    ).space.stems.forms.to_pylist() == ["grum"]


def test_edge_case_documents_score_equally_and_pass_filter(spark, model):
    docs = documents(spark, EDGE_CASE_DOCS)
    (((score,), n_rows),) = to_multiset(toxicity.scores(docs, model), "score").items()
    assert 0 < score < 0.05 and n_rows == len(EDGE_CASE_DOCS)
    filtered_df = toxicity.filter_by_toxicity(
        documents(spark, [*EDGE_CASE_DOCS, (8, "grumbs")]), model, 0.3
    )
    assert filtered_df.dtypes == docs.dtypes and to_multiset(
        filtered_df, "*"
    ) == to_multiset(docs, "*")


def test_indexes_full_sample_and_computes_idf_over_all_documents(spark):
    rows = [
        (doc_id, generate_text(doc_id, 20) + " grumb snarf" * (doc_id % 4 == 0))
        for doc_id in range(600)
    ]
    labels = table(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    )
    model = toxicity.train(documents(spark, rows), labels, max_examples=100)
    evidence, (_, weights) = model.space.stems.evidence, model.space.table
    assert len(model.examples[0]) == 100 and len(evidence) == 2
    expected = (1 + np.log(601 / 151)) * np.sqrt(evidence / (evidence + 10))
    assert weights[[*model.space.stem_names]] == pytest.approx(expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_filter_keeps_all_documents_when_no_labels_are_toxic(spark, rows):
    docs = documents(spark, rows)
    model = toxicity.train(
        docs, table(spark, LABEL_SCHEMA, [(doc_id, 0) for doc_id, _ in rows])
    )
    assert toxicity.filter_by_toxicity(docs, model, 0.3).count() == len(rows)
