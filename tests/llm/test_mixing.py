import math
import re
from collections import Counter

import numpy as np
import pytest

from eventlens.llm import mixing
from eventlens.llm.queries import build_mix_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    generate_text,
    table,
)


def test_pivotal_sample_preserves_word_total_and_inclusion_probabilities():
    rng, n_trials = np.random.default_rng(0), 20_000
    sizes = np.array([100, 900, 50, 400, 7000, 10, 300])
    allocations = np.array([10, 450, 45, 400, 2100, 0, 200])
    random_keys = rng.integers(-(2**63), 2**63, n_trials * len(sizes))
    nodes = np.repeat(np.arange(n_trials), len(sizes))
    sampled = mixing.pivotal_sample(
        np.tile(allocations, n_trials), np.tile(sizes, n_trials), random_keys, nodes
    )
    sampled = sampled.reshape(n_trials, -1)
    assert (sampled.sum(axis=1) == allocations.sum()).all()
    assert (((sampled != 0) & (sampled != sizes)).sum(axis=1) <= 1).all()
    assert sampled.mean(axis=0) / sizes == pytest.approx(allocations / sizes, abs=0.015)


def test_assigns_source_weights_in_code_point_order(spark, many_tasks):
    names = ["", "B", "a10", "a9", "é", "\uffff", "🙂", None]
    weights = mixing.cyclic_weights(
        table(spark, "source string", [*zip(names * 2)]), (3, 1, 2)
    )
    assert dict(weights.collect()) == dict(zip(names, [3, 1, 2] * 3))


@pytest.mark.parametrize(
    "share, expected",
    [(0.1, [10, 5, 5, 0, 0]), (1.0, [20, 80, 100, 0, 0]), (9.0, [20, 80, 200, 0, 0])],
)
def test_redistributes_budget_above_source_cap(spark, share, expected):
    source_sizes = {"a": 10, None: 40, "c": 100, "unweighted": 50, "wordless": 0}
    rows = [(source, size, 1) for source, size in source_sizes.items()]
    sizes = table(spark, "source string, size bigint, n_rows bigint", rows)
    weight_rows = [
        ("a", 2.0),
        (None, 1.0),
        ("c", 1.0),
        ("wordless", 5.0),
        ("absent", 5.0),
    ]
    weights = table(spark, "source string, weight double", weight_rows)
    targets = mixing.source_targets(sizes, weights, share, 2).select("source", "target")
    assert dict(targets.collect()) == pytest.approx(dict(zip(source_sizes, expected)))


def test_each_source_meets_target_regardless_of_partitioning(spark, many_tasks):
    sources = [("hot", "hot", None, f"s{i % 3}")[i % 4] for i in range(900)]
    rows = [
        (i, generate_text(i, 1 + i % 23), source) for i, source in enumerate(sources)
    ]
    sizes = mixing.document_sizes(documents(spark, rows))
    targets = mixing.source_targets(
        sizes, mixing.cyclic_weights(sizes, (3, 1, 2)), 1.1, 2
    )
    plan = mixing.plan_mix(sizes, targets, fan_in=8).collect()

    assert len(plan) == len(rows)
    for source, source_size, target in targets.collect():
        source_rows = [row for row in plan if row.source == source]
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 23 / 2
        rate = target / source_size
        assert (
            {row.copies for row in source_rows}
            == {math.floor(rate), math.ceil(rate)}
            <= {0, 1, 2}
        )
    assert set(
        mixing.plan_mix(sizes.repartition(3), targets, fan_in=8).collect()
    ) == set(plan)
    assert set(mixing.plan_mix(sizes, targets, seed=1, fan_in=8).collect()) != set(plan)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_mix_matches_planned_copy_counts(spark, no_broadcasts, rows):
    docs = documents(
        spark, [(*row, ("a", None)[len(row[1] or "") % 2]) for row in rows]
    )
    plan = build_mix_plan(docs)
    sizes, copies = Counter(), Counter()
    for row in plan.collect():
        sizes[row.row_key.doc_id, row.size] += row.n_rows
        copies[row.row_key.doc_id, row.source] += row.n_rows * row.copies
        assert row.size or not row.copies
    assert sizes == Counter(
        (doc_id, len(re.findall("[^ \t-\r]+", text or ""))) for doc_id, text in rows
    )
    mix = mixing.apply_mix_plan(docs, plan)
    assert mix.dtypes == docs.dtypes and to_multiset(mix, "doc_id", "source") == copies
