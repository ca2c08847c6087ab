"""Check that recommendations shuffle little beyond the top-N candidates. All users are synthetic."""

from collections import Counter

import pytest

from eventlens.operators.skew import MIN_PART_ROWS
from eventlens.plans.shoppers import recommendations as model
from eventlens.session import checkpointed, configured
from tests.executed import execute_and_walk_plan, metric
from tests.support import frame, collect_sorted_rows

N_USERS, N_CATEGORIES, N = 60, 30, 10


@pytest.mark.parametrize("min_part_rows", ["1", "20000"])
def test_low_affinity_candidate_pools_are_pruned_before_shuffle(spark, min_part_rows):
    # Each user has high interest in one category and low interest in all others.
    # One extra user has seen most items.
    history = [
        (user, 100 * category, category, 500 if category == user % N_CATEGORIES else 1)
        for user in range(N_USERS)
        for category in range(N_CATEGORIES)
    ]
    history += [
        (-1, 100 * category + i, category, 1)
        for category in range(N_CATEGORIES)
        for i in range(1, 15 if category else 70)
    ]
    schema = "user_id bigint, item_id bigint, category_id int, interest bigint"
    interactions = frame(spark, schema, history)
    items = model.build_item_catalogue(interactions)
    affinities = checkpointed(model.compute_user_affinities(interactions, items))
    candidate_pools = checkpointed(model.build_candidate_pools(items))

    scores = {user: Counter() for user, *_ in history}
    for row in affinities.join(candidate_pools, "shelf").collect():
        scores[row.user_id][row.item_id] += row.taste * row.appeal
    for user, item, *_ in history:
        del scores[user][item]
    expected = [
        (user, row_num, *entry)
        for user, item_scores in sorted(scores.items())
        for row_num, entry in enumerate(
            sorted(item_scores.items(), key=lambda e: (-e[1], e[0]))[:N], 1
        )
    ]

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_PART_ROWS: min_part_rows,
    }
    with configured(spark, settings):
        recommended = model.recommend(affinities, candidate_pools, interactions, N)
        shuffle_counts = [
            metric(node, "shuffleRecordsWritten")
            for node in execute_and_walk_plan(recommended)
        ]
        assert collect_sorted_rows(recommended) == expected
    assert 0 < max(shuffle_counts) < N_USERS * N_CATEGORIES * N / 3
