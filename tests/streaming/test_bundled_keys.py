"""Check that keys contained within one batch share processor calls. All events are synthetic."""

import pytest

from eventlens.plans.logins.patterns import LoginPatterns
from eventlens.plans.orders.deadlines import OrderDeadlines
from eventlens.plans.payments.verdicts import PaymentVerdicts
from eventlens.sinks.store import ALL_TIME
from eventlens.sources.logs import LOGINS, ORDERS, RECEIPTS, Log
from eventlens.streaming import relay
from tests.support import MIDNIGHT, IncrementalJobRunner, assert_matches_sql, numbered

N_KEYS = 600


def events(log: Log, step_s: int) -> list[tuple]:
    """Generate one new key per time step, each with a second event up to seven steps later.

    Key 0 collides with a bundle ID and falls on the boundary between the two batches.
    """
    rows = []
    for i in range(N_KEYS):
        key = i - N_KEYS // 2
        start_s, end_s = (MIDNIGHT + step * step_s for step in (i, i + i % 8))
        rows += {
            LOGINS: [(key, "a", "fail", start_s), (key, "a", "fail", end_s)],
            ORDERS: [(key, "create", str(key), start_s), (key, "pay", "", end_s)],
            RECEIPTS: [(str(key), "card", end_s)],
        }[log]
    return numbered(sorted(rows, key=lambda row: row[-1]))


@pytest.mark.parametrize(
    "name, job, key, step_s",
    [
        ("tx_verdict_stream", PaymentVerdicts(), "tx_id", 1),
        ("order_outcomes_on_time", OrderDeadlines(), "order_id", 180),
        ("login_patterns_on_time", LoginPatterns(), "user_id", 1),
    ],
)
def test_only_keys_at_batch_boundaries_get_separate_processor_calls(
    spark, two_partitions, tmp_path, monkeypatch, name, job, key, step_s
):
    call_counts, original_send = [], relay.send

    def spy_send(df, commit) -> None:
        if key in df.columns:
            call_counts.append(df.select(key).distinct().count())
        original_send(df, commit)

    monkeypatch.setattr(relay, "send", spy_send)
    runner = IncrementalJobRunner(spark, tmp_path, job, ALL_TIME)
    runner.deliver_in_pieces([events(log, step_s) for log in job.inputs], 2)
    assert_matches_sql(runner.result(), name, runner.data_dir)
    assert 0 < sum(call_counts) < N_KEYS / 10
