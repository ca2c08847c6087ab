"""Check that the SQL ranking sorts only the top-N candidates. All counts are synthetic."""

import pytest

from eventlens.plans.items.reports import rank_items_sql
from tests.executed import execute_and_walk_plan, metric, walk_plan
from tests.support import frame, collect_sorted_rows


@pytest.mark.parametrize("n", [1, 5])
def test_sort_input_stays_small_even_when_all_counts_tie(spark, n):
    windows = {
        300: [(item, 1) for item in range(5000)],
        600: [(item, 1 + item % 7) for item in range(5000)],
        900: [(3, 1), (4, 2)],
    }
    counts = [(*entry, end) for end, entries in windows.items() for entry in entries]
    ranked = rank_items_sql(
        frame(spark, "item_id bigint, cnt bigint, window_end bigint", counts), n
    )
    assert collect_sorted_rows(ranked) == sorted(
        (*entry, end, row_num)
        for end, entries in windows.items()
        for row_num, entry in enumerate(
            sorted(entries, key=lambda e: (-e[1], e[0]))[:n], 1
        )
    )

    sort_input_sizes = [
        next(
            filter(
                None,
                (metric(descendant, "numOutputRows") for descendant in walk_plan(node)),
            )
        )
        for node in execute_and_walk_plan(ranked)
        if node.nodeName() == "Sort"
    ]
    assert max(sort_input_sizes) < len(counts) / 50
