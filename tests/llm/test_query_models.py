"""Compare queries using production settings with Python references on hand-crafted test cases.

All hosts, pages and vectors are synthetic.
"""

import re
from collections import Counter
from hashlib import sha1
from itertools import cycle

import numpy as np
import pytest

from eventlens.llm import queries
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_text,
    compute_component_ids,
    table,
)
from tests.llm.test_embedding_dedup import (
    RESULT_COLUMNS,
    VECTOR_SCHEMA,
    rotate_to_cosine,
    normalize_vectors,
)
from tests.llm.test_simhash import find_near_pairs, plain_fingerprint


def test_url_verdicts_apply_rules_then_fall_back_to_labels(spark, tmp_path):
    hosts = [
        "spam.example.org",
        "Shop.example.org",
        "a.example.com",
        "www.example.com",
        "a.net",
    ]
    prefixes = [
        f"{host}/{language}" for host in hosts for language in ("en", "es", "de")
    ] * 8
    urls = {
        page_id: f"https://{prefix}/{page_id}.html"
        for page_id, prefix in enumerate(prefixes)
    }
    labels = [
        (page_id, 1, int("spam" in url or "www" in url))
        for page_id, url in urls.items()
        if page_id % 4
    ]
    pages = table(spark, "page_id bigint, url string", [*urls.items()])
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    labels = table(spark, "doc_id bigint, quality int, toxic int", labels)
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    def reference_verdict(url: str) -> tuple:
        host, path = re.search("://([^/]*)(.*)", url.lower()).groups()
        matching_rules = [
            rule for rule in queries.URL_RULES if f".{rule.name}" in f".{host}{path}"
        ]
        if rule := max(matching_rules, key=lambda rule: len(rule.name), default=None):
            return host, path, rule.name, rule.verdict
        return host, path, None, "block" if "spam" in host else "allow"

    result = queries.url_verdicts(spark, str(tmp_path))
    expected = Counter(
        (page_id, *reference_verdict(url)) for page_id, url in urls.items()
    )
    assert to_multiset(result, "page_id", "host", "path", "rule", "verdict") == expected


def test_embedding_duplicates_require_same_label_and_min_cosine(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = normalize_vectors(rng.normal(size=(12, 64)))
    vectors = np.vstack(
        [
            vectors,
            *(
                rotate_to_cosine(rng, vectors, cosine)
                for cosine in (0.979, 0.983, 0.999)
            ),
        ]
    )
    labels = [None if i % 11 == 0 else int(i % 7 == 0) for i in range(len(vectors))]
    rows = [*zip(range(len(vectors)), vectors.tolist(), labels)]
    table(spark, VECTOR_SCHEMA, rows).write.parquet(f"{tmp_path}/embeddings.parquet")

    similar_pairs = np.argwhere(vectors @ vectors.T >= 0.98).tolist()
    edges = [
        (a, b)
        for a, b in similar_pairs
        if a != b and labels[a] == labels[b] is not None
    ]
    degrees = Counter(a for a, _ in edges)
    components = enumerate(compute_component_ids(range(len(vectors)), edges))
    expected = Counter(
        (i, degrees[i], component_id, i == component_id)
        for i, component_id in components
    )
    assert (
        to_multiset(queries.embedding_duplicates(spark, str(tmp_path)), *RESULT_COLUMNS)
        == expected
    )


def test_simhash_duplicates_return_hex_fingerprints(spark, tmp_path):
    texts = [
        None,
        " ",
        *(f"{generate_text(i % 9, 300)} {generate_text(i, i % 7)}" for i in range(90)),
    ]
    documents(spark, [*enumerate(texts)]).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = [*map(plain_fingerprint, texts)]
    components = compute_component_ids(
        range(len(texts)), find_near_pairs(fingerprints, 4)
    )
    expected = zip(
        range(len(texts)), (f"{fp % 2**64:016x}" for fp in fingerprints), components
    )
    assert len(set(components)) < len(set(fingerprints))
    assert to_multiset(
        queries.simhash_duplicates(spark, str(tmp_path)), "*"
    ) == Counter(expected)


def test_source_mix_redistributes_shortfall_of_small_sources(spark, tmp_path):
    n_docs = {"B": 20, "a": 300, "é": 150, None: 130}
    sources = [*Counter(n_docs).elements()]
    rows = [
        (i, generate_text(i, i % 13) or None, source)
        for i, source in enumerate(sources)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    sizes = {
        name: sum(doc_id % 13 for doc_id, _, source in rows if source == name)
        for name in n_docs
    }
    weights = dict(zip(n_docs, cycle((3, 1, 2))))
    targets = {}
    for name in sorted(n_docs, key=lambda name: sizes[name] / weights[name]):
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        targets[name] = min(words_per_weight * weights.pop(name), 2 * sizes[name])

    sampled_words = Counter()
    result_rows = sorted(queries.source_mix(spark, str(tmp_path)).collect())
    for row, (doc_id, _, source) in zip(result_rows, rows, strict=True):
        assert row[:4] == (
            doc_id,
            doc_id % 13,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=6)


def test_warc_round_trip_uses_revisit_records_only_for_large_duplicates(
    spark, tmp_path
):
    pages = [None, "", "é" * 500, "a" * 999, "b" * 1000, "c" * 5000] * 3 + ["d" * 2000]
    rows = [
        (page_id, f"http://a.org/{page_id}", html) for page_id, html in enumerate(pages)
    ]
    pages_df = table(spark, "page_id bigint, url string, html string", rows)
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")

    payloads = [(html or "").encode() for html in pages]
    expected = Counter()
    last_id_by_payload = {payload: page_id for page_id, payload in enumerate(payloads)}
    for page_id, payload in enumerate(payloads):
        is_revisit = len(payload) >= 1000 and page_id < last_id_by_payload[payload]
        record = (
            ("revisit", last_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        expected[(page_id, len(payload), sha1(payload).hexdigest(), *record)] += 1
    assert to_multiset(queries.warc_round_trip(spark, str(tmp_path)), "*") == expected
