import random
from collections import Counter
from itertools import permutations

import pytest

from eventlens.operators.baskets import top_cooccurring_items
from eventlens.operators.graphs import bipartite_core, connected_components, page_rank
from tests.support import frame, collect_sorted_rows


def test_long_chain_and_star_each_form_one_component(spark):
    chain = [(node, node + 1) for node in range(120)]
    star = [(-1, -leaf) for leaf in range(2, 40)]
    edges = frame(spark, "a bigint, b bigint", [*chain, *star, (999, 999), (1, 0)])
    members = {}
    for node, component in collect_sorted_rows(connected_components(edges)):
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == [list(range(-39, 0)), list(range(121))]


def test_bipartite_core_iteratively_prunes_low_degree_nodes(spark):
    core = [(user, item) for user in (1, 2) for item in (1, 2)]
    tail = [(2, 3), (3, 3), (3, 4), (4, 4), (4, 5)]
    edges = frame(spark, "user bigint, item bigint", core + tail)
    assert (
        collect_sorted_rows(
            bipartite_core(edges, {"user": 2, "item": 2}), "user", "item"
        )
        == core
    )


@pytest.mark.parametrize("largest_small_basket", [0, 5, 1000])
def test_cooccurrences_are_exact_for_any_basket_size_threshold(
    spark, largest_small_basket
):
    rng = random.Random(3)
    sizes = [300, 280, 40, *[rng.randrange(1, 6) for _ in range(150)]]
    baskets = [rng.sample(range(320 if size > 5 else 50), size) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    cooccurrences = {}
    for (item, other), count in pair_counts.items():
        cooccurrences.setdefault(item, []).append((-count, other))
    expected = [
        (item, rank, other, -neg_count)
        for item in sorted(cooccurrences)
        for rank, (neg_count, other) in enumerate(sorted(cooccurrences[item])[:3], 1)
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = frame(spark, "basket bigint, item bigint", rows + rows[:50])
    result_df = top_cooccurring_items(df, 3, largest_small_basket)
    assert (
        collect_sorted_rows(result_df, "item", "row_num", "other_item", "baskets")
        == expected
    )


def test_page_rank_is_uniform_without_edges(spark):
    nodes = frame(spark, "node string", [("a",), ("b",)])
    edges = frame(spark, "source string, target string, weight bigint", [])
    assert collect_sorted_rows(page_rank(nodes, edges, damping=0.85, iterations=2)) == [
        ("a", 0.5),
        ("b", 0.5),
    ]
