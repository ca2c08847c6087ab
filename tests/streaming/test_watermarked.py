"""Tests that low-latency jobs match exact jobs when all rows arrive within the watermark delay."""

import re

import pytest

from eventlens.functions.time import DAY
from eventlens.plans import watermarked
from eventlens.sinks.store import ALL_TIME
from eventlens.sources.logs import BEHAVIOR, LOGINS, ORDERS, RECEIPTS
from tests.support import MIDNIGHT, IncrementalJobRunner

# One sentinel row per log advances the watermark past all other rows without producing output.
LATER = MIDNIGHT + 9 * DAY
SENTINEL_ROWS = {
    BEHAVIOR: (0, 0, 0, 0, "pv", LATER),
    LOGINS: (0, 0, "a", "success", LATER),
    ORDERS: (0, 0, "pay", "last pay", LATER),
    RECEIPTS: (0, "last receipt", "card", LATER),
}


def test_join_emits_matched_and_unmatched_rows(spark, tmp_path):
    runner = IncrementalJobRunner(
        spark, tmp_path, watermarked.WatermarkedPaymentJoin(delay_s=10), ALL_TIME
    )
    lags = (-4, -3, 5, 6)
    runner.deliver([(1, lag, "pay", f"t{lag}", 100) for lag in lags], [])
    receipts = [(lag, f"t{lag}", "card", 100 + lag) for lag in lags]
    runner.deliver([SENTINEL_ROWS[ORDERS]], [*receipts, SENTINEL_ROWS[RECEIPTS]])
    assert runner.table("results", "status", "order_id", "receipt_seq") == [
        ("matched-pays", -3, -3),
        ("matched-pays", 5, 5),
        ("unmatched-pays", -4, None),
        ("unmatched-pays", 6, None),
        ("unmatched-receipts", None, -4),
        ("unmatched-receipts", None, 6),
    ]


def test_row_at_watermark_is_counted_and_older_row_is_dropped(spark, tmp_path, caplog):
    runner = IncrementalJobRunner(
        spark, tmp_path, watermarked.WatermarkedLoginRuns(delay_s=0, n=2), ALL_TIME
    )
    runner.deliver([(1, 7, "a", "fail", 100), (2, 8, "a", "fail", 100)])
    runner.deliver(
        [(3, 7, "a", "fail", 100), (4, 8, "a", "fail", 99), SENTINEL_ROWS[LOGINS]]
    )
    assert runner.table("warnings", "user_id") == [(7,)]
    assert re.search(r"dropped [1-9] late rows in batch", caplog.text)
