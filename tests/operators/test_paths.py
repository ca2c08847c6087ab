import random
from collections import Counter
from itertools import combinations

from eventlens.operators.paths import mine_frequent_paths
from tests.support import frame

STEP_SCHEMA = "trail bigint, step_no bigint, item string"


def test_frequent_paths_of_any_length_match_brute_force(spark, small_parts):
    rng = random.Random(0)
    long_path = "".join(rng.choices("abcd", k=21))
    sequences = ["".join(rng.choices("aabcde", k=rng.randrange(9))) for _ in range(60)]
    sequences += [f"{'e' * i}{long_path[i // 2 :]}" for i in range(7)] + ["ab" * 200]
    subpath_sets = (
        {seq[a:b] for a, b in combinations(range(len(seq) + 1), 2)} for seq in sequences
    )
    support_counts = Counter(path for subpaths in subpath_sets for path in subpaths)

    steps = [
        (i, *step) for i, seq in enumerate(sequences) for step in enumerate(seq, i)
    ]
    actual = mine_frequent_paths(
        frame(spark, STEP_SCHEMA, steps), min_trails=4
    ).collect()
    expected = sorted((path, n) for path, n in support_counts.items() if n >= 4)
    assert sorted(("".join(path), n) for path, n in actual) == expected
    assert (long_path[1:], 4) in expected


def test_empty_input_returns_no_paths(spark):
    assert mine_frequent_paths(frame(spark, STEP_SCHEMA, []), min_trails=1).count() == 0
