"""The junk texts here are deliberately corrupted prose, made up for the tests."""

import math
import os
import re
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlens.llm import quality, queries
from eventlens.llm.arrays import SparseRows
from eventlens.llm.ftrl import Ftrl
from eventlens.llm.tables import read_table
from eventlens.llm.words import pieces
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    generate_text,
    table,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def example(no: int) -> tuple[int, str]:
    """Return (doc_id, text): clean prose for odd IDs, one of three kinds of noise for even IDs."""
    text = generate_text(no, 60)
    noise_word = chr(0x3B1 + no % 17) * (no % 23 + 1)
    noisy_texts = (text.upper(), text.replace(" ", "$$$ "), f"{noise_word} " * 60)
    return no, text if no % 2 else noisy_texts[no % 3]


def test_ftrl_updates_match_published_algorithm():
    rng = np.random.default_rng(0)
    learner = Ftrl(rate=0.5, smoothing=1.0, l1=0.7, l2=0.1)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6

    def reference_weight(i: int) -> float:
        thresholded = z[i] - math.copysign(0.7, z[i]) if abs(z[i]) > 0.7 else 0.0
        return -thresholded / ((1.0 + math.sqrt(n[i])) / 0.5 + 0.1)

    for _ in range(200):
        features, values = rng.permutation(5)[:3], rng.random(3)
        label = 0 in features
        learner.update(
            *state, SparseRows(np.array([0, 3]), features, values), np.array([label])
        )
        probability = 1 / (
            1
            + math.exp(-sum(reference_weight(i) * x for i, x in zip(features, values)))
        )
        for i, x in zip(features, values):
            gradient = (probability - label) * x
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * reference_weight(i)
            n[i] += gradient**2
    assert learner.weights(*state) == pytest.approx([*map(reference_weight, range(6))])
    assert reference_weight(0) > 1 and reference_weight(5) == 0


def test_features_match_normalized_ngram_counts():
    texts = ["It is, it is so so SO... 12 iPads", "", "so", "so so", " \n", "été Été"]
    rows = quality.NgramHasher(longest=3, bits=22).rows(pa.array(texts))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\W\d]+|\d+|[^\w\s]+", text)
        shapes = [
            (
                (word == prev_word,)
                if word == prev_word
                else (word.islower(), word.istitle(), *flags)
            )
            for prev_word, word in zip([None, *words], words)
            for flags in [(word.isupper(), word.isalpha(), word.isalnum())]
        ]
        counts = Counter(
            tuple(sequence[start : start + n])
            for sequence in (words, shapes)
            for n in (1, 2, 3)
            for start in range(len(sequence) - n + 1)
        )
        expected = [1, *(math.sqrt(n / (counts.total() + 1)) for n in counts.values())]
        assert sorted(rows.between(i, i + 1).values) == pytest.approx(sorted(expected))


@pytest.mark.parametrize("n_bytes", [1, 7, 300])
def test_chunking_preserves_all_ngrams(monkeypatch, n_bytes):
    texts = pa.array(
        [generate_text(1, 400), "", None, "a a a a b", "  ", generate_text(2, 3)]
    )
    expected = quality.NgramHasher(longest=3).rows(texts)
    monkeypatch.setattr(quality, "pieces", partial(pieces, n_bytes=n_bytes))
    assert all(
        map(np.array_equal, quality.NgramHasher(longest=3).rows(texts), expected)
    )


@pytest.fixture(
    scope="module", params=[1 << 22, 30_000], ids=["one shard", "many shards"]
)
def model(spark, request) -> quality.QualityModel:
    rows = [*map(example, range(500))]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in rows] + [
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    docs = documents(spark, rows)
    labels = table(spark, LABEL_SCHEMA, labels)
    return quality.train(docs, labels, shard_bytes=request.param)


def test_sparse_model_filters_out_unseen_low_quality_text(spark, model):
    docs = documents(spark, [*map(example, range(1000, 1060))])
    result = quality.filter_by_quality(docs, model, 0.3)
    assert result.dtypes == docs.dtypes and to_multiset(result, "*") == to_multiset(
        docs.filter("doc_id % 2 = 1"), "*"
    )
    training_features = model.hasher.rows(
        pa.array([example(i)[1] for i in range(500)])
    ).features
    assert 0 < np.count_nonzero(model.weights) < len(set(training_features)) / 2


def test_edge_case_scores_match_full_text_reference(spark, model):
    def reference_score(text: str | None) -> float:
        _, features, values = model.hasher.rows(pa.array([text or ""]))
        return round(1 / (1 + math.exp(-sum(model.weights[features] * values))), 9)

    actual = to_multiset(
        quality.scores(documents(spark, EDGE_CASE_DOCS), model),
        "doc_id",
        F.round("score", 9),
    )
    assert actual == Counter(
        (doc_id, reference_score(text)) for doc_id, text in EDGE_CASE_DOCS
    )


def test_trailing_spam_lowers_score_of_long_text(spark, model):
    rows = [
        (1, generate_text(1, 200_000)),
        (2, generate_text(1, 200_000) + " SPAM$$$" * 900_000),
    ]
    clean, corrupted = sorted(quality.scores(documents(spark, rows), model).collect())
    assert corrupted.score < 0.3 < clean.score


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_scores_default_to_one_half_without_labels(spark, rows):
    docs = documents(spark, rows)
    result = quality.scores(docs, quality.train(docs, table(spark, LABEL_SCHEMA, [])))
    assert [row.score for row in result.collect()] == [0.5] * len(rows)


def test_quality_scores_are_accurate_on_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = queries.quality_scores(spark, data_dir).filter("held_out")
    rows = scores.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert sum(row.predicted == row.quality for row in rows) > 0.95 * len(rows)
    assert abs(sum(row.score - row.quality for row in rows)) < 0.02 * len(rows)


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_quality = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = read_table(spark, corpus_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, corpus_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    original_scores, flipped_label_scores = (
        [row.score for row in sorted(queries.quality_scores(spark, data_dir).collect())]
        for data_dir in (corpus_dir, str(tmp_path))
    )
    assert original_scores == pytest.approx(flipped_label_scores, abs=1e-9)
