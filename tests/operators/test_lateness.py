import random
from itertools import accumulate

import pytest

from eventlens.operators import lateness
from tests.support import frame, collect_sorted_rows


@pytest.mark.parametrize("most_seconds, start", [(1000, None), (1000, 40), (5, None)])
def test_log_clock_is_max_preceding_event_time(
    spark, monkeypatch, capsys, most_seconds, start
):
    monkeypatch.setattr(lateness, "_MOST_BROADCAST_SECONDS", most_seconds)
    rng = random.Random(0)
    seqs = [*accumulate(rng.choices([1, 1, 2, 900, 2**40], k=300), initial=-(2**62))]
    event_times = [None, *(rng.choice([None, i // 2, i // 2 - 9]) for i in range(300))]
    log_df = frame(spark, "seq bigint, epoch_s bigint", [*zip(seqs, event_times)])

    result_df = lateness.with_log_clock(log_df, start)
    expected_clocks = [
        max({start, *event_times[:i]} - {None}, default=None)
        for i in range(len(event_times))
    ]
    assert collect_sorted_rows(result_df) == [*zip(seqs, event_times, expected_clocks)]
    result_df.explain()
    assert ("Window" in capsys.readouterr().out) == (most_seconds == 5)
