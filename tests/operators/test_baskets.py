"""Top co-occurrences are exact for large, randomly overlapping baskets without pairing all items."""

import random
from collections import Counter

import pytest

from eventlens.operators import baskets
from tests.support import frame, collect_sorted_rows

SCHEMA = "basket bigint, item bigint"


def reference_top_cooccurrences(basket_items: list[list[int]], n: int) -> list[tuple]:
    top_pairs = []
    for item in sorted({item for basket in basket_items for item in basket}):
        counts = Counter(
            other for basket in basket_items if item in basket for other in basket
        )
        del counts[item]
        ranked = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))
        top_pairs += [(item, rank, *entry) for rank, entry in enumerate(ranked[:n], 1)]
    return top_pairs


@pytest.mark.parametrize("most_listed", [2, 8])
def test_cooccurrences_match_brute_force_for_narrow_and_wide_item_groups(
    spark, monkeypatch, most_listed
):
    rng = random.Random(most_listed)
    basket_items = [[0, *rng.sample(range(1, 600), 100)] for _ in range(12)]
    basket_items += [rng.sample(range(60), 4) for _ in range(80)]
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(basket_items)
        for item in basket
    ]
    pair_counts, wide_pairs = [], baskets._wide_pairs

    def spy_wide_pairs(group_entries):
        pair_counts.append(wide_pairs(group_entries).count())
        return wide_pairs(group_entries)

    monkeypatch.setattr(baskets, "_MOST_LISTED_BASKETS", most_listed)
    monkeypatch.setattr(baskets, "_wide_pairs", spy_wide_pairs)
    result_df = baskets.top_cooccurring_items(
        frame(spark, SCHEMA, rows), 3, largest_small_basket=10
    )
    assert collect_sorted_rows(
        result_df, "item", "row_num", "other_item", "baskets"
    ) == reference_top_cooccurrences(basket_items, 3)

    large_basket_counts = Counter(
        item for basket in basket_items[:12] for item in basket
    )
    n_wide = sum(count > most_listed for count in large_basket_counts.values())
    assert 0 < pair_counts[0] <= 2 * n_wide * len(large_basket_counts)
