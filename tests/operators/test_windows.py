import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.functions.time import MIN_EPOCH_S, MAX_EPOCH_S
from eventlens.operators.windows import Windows, window_counts
from tests.support import frame, collect_sorted_rows

SCHEMA = "key bigint, epoch_s bigint"
EVENTS = st.lists(
    st.tuples(st.integers(0, 9), st.integers(-700, 700)), min_size=40, max_size=90
)


def test_event_is_counted_in_every_overlapping_window(spark):
    counts = window_counts(frame(spark, SCHEMA, [(1, 0)]), [], Windows(3600, 300))
    assert collect_sorted_rows(counts) == [(end, 1) for end in range(300, 3601, 300)]


def test_window_end_is_exclusive(spark):
    counts = window_counts(
        frame(spark, SCHEMA, [(1, 3599), (1, 3600)]), [], Windows(3600, 3600)
    )
    assert collect_sorted_rows(counts) == [(3600, 1), (7200, 1)]


def test_event_is_counted_only_if_last_window_end_fits_in_bigint(spark):
    aligned_max = MAX_EPOCH_S - MAX_EPOCH_S % 5
    aligned_min = MIN_EPOCH_S - MIN_EPOCH_S % 5
    events = frame(
        spark, SCHEMA, [(1, MIN_EPOCH_S), (2, aligned_max - 6), (3, aligned_max - 5)]
    )
    counts = collect_sorted_rows(
        window_counts(events, ["key"], Windows(10, 5)), "key", "window_end"
    )
    assert counts == [
        (1, aligned_min + 5),
        (1, aligned_min + 10),
        (2, aligned_max - 5),
        (2, aligned_max),
    ]


@pytest.mark.parametrize("size_s, slide_s", [(10, -5), (5, 10), (5, 0)])
def test_rejects_invalid_slide_duration(size_s, slide_s):
    with pytest.raises(ValueError):
        Windows(size_s, slide_s)


@pytest.mark.parametrize("size_s", [35, 38])
@given(events=EVENTS)
def test_counts_match_builtin_window(spark, size_s, events):
    df = frame(spark, SCHEMA, events)
    window = F.window(F.timestamp_seconds("epoch_s"), f"{size_s} seconds", "7 seconds")
    grouped = df.groupBy("key", window)
    expected = grouped.count().select("key", F.unix_seconds("window.end"), "count")
    assert collect_sorted_rows(
        window_counts(df, ["key"], Windows(size_s, 7))
    ) == collect_sorted_rows(expected)
