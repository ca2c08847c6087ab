"""Compare the alert changelog with a reference that recomputes all alerts after each arrival."""

import random
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.cli import main
from eventlens.functions.time import DAY, HOUR
from eventlens.operators import retractions, timeline
from eventlens.plans.risk.changes import (
    CHANGES_TABLE,
    RiskAlertChanges,
    get_active_alerts,
)
from eventlens.sinks.changelog import append_changes, read_since
from eventlens.sinks.console import print_added
from eventlens.sources.logs import AD_CLICKS, LOGINS
from tests.drifting import drifting_logs
from tests.support import (
    MIDNIGHT,
    IncrementalJobRunner,
    assert_matches_sql,
    frame,
    make_log_df,
    numbered,
    collect_sorted_rows,
)


def sorted_groups(
    rows: list[tuple], key: Callable[[tuple], object]
) -> Iterator[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[-1], row[0])):
        groups[key(row)].append(row)
    return groups.values()


def blacklisted(clicks: list[tuple], _: bool) -> set[tuple]:
    daily_groups = sorted_groups(
        clicks, lambda click: (*click[1:3], (click[-1] + 8 * HOUR) // DAY)
    )
    return {
        (*group[100][:2], group[100][-1]) for group in daily_groups if len(group) > 100
    }


def failing(logins: list[tuple], _: bool) -> set[tuple]:
    return {
        (*curr[:2], curr[-1])
        for user_logins in sorted_groups(logins, lambda login: login[1])
        for prev, curr in pairwise(user_logins)
        if prev[3] == curr[3] == "fail" and curr[-1] - prev[-1] <= 2
    }


def timed_out(orders: list[tuple], has_ended: bool) -> set[tuple]:
    max_event_time = max(row[-1] for row in orders)
    return {
        (*row[:2], row[-1] + 900)
        for order_events in sorted_groups(orders, lambda order: order[1])
        for i, row in enumerate(order_events)
        if row[2] == "create" and (has_ended or max_event_time >= row[-1] + 900)
        if not any(
            later[2] == "pay" and later[-1] < row[-1] + 900
            for later in order_events[i:]
        )
    }


def reference_alert_changes(clicks: list, logins: list, orders: list) -> set[tuple]:
    changes = set()
    for kind, log, n_ids, detect_alerts in (
        ("blacklist", clicks, 2, blacklisted),
        ("login-fail", logins, 1, failing),
        ("order-timeout", orders, 1, timed_out),
    ):
        rows = [row for row in log if None not in (*row[1 : 1 + n_ids], row[-1])]
        previous = set()
        for n_rows, at_seq in enumerate([*(row[0] for row in rows), None], 1):
            current = detect_alerts(rows[:n_rows], at_seq is None)
            changes |= {
                (kind, alert[0], at_seq, alert in current, *alert[1:])
                for alert in current ^ previous
            }
            previous = current
    return changes


def generate_delayed_orders() -> list[tuple]:
    """Generate order events where many payments fall on the deadline and some arrive after it."""
    rng = random.Random(0)

    def make_order_event(i: int) -> tuple:
        epoch_s = MIDNIGHT + 150 * (i // 12 - rng.choice([0, 0, 0, 1, 6, 7, 13]))
        event_type = rng.choice(["create", "create", "create", "pay", "pay", "cancel"])
        order_id = rng.choice([1, None, *range(i // 40, i // 40 + 9)])
        return (
            order_id,
            event_type,
            "",
            epoch_s + rng.choice([0, 0, -1]) + 2000 * (order_id is None),
        )

    return numbered([*map(make_order_event, range(600))])


@pytest.mark.parametrize("n_pieces", [1, 4])
def test_changelog_matches_reference_regardless_of_batching(
    spark, small_parts, tmp_path, capsys, n_pieces
):
    logs = (
        drifting_logs()[AD_CLICKS],
        drifting_logs()[LOGINS][:700],
        generate_delayed_orders(),
    )
    runner = IncrementalJobRunner(spark, tmp_path, RiskAlertChanges(), 1200)
    runner.deliver_in_pieces(logs, n_pieces)
    expected = reference_alert_changes(*logs)
    actual = collect_sorted_rows(runner.result())
    assert len(actual) == len(expected) and set(actual) == expected
    assert len({(kind, is_add) for kind, _, _, is_add, *_ in expected}) == 6
    assert_matches_sql(
        get_active_alerts(runner.result()), "risk_alert_feed", runner.data_dir
    )
    labels = [line.partition("> ")[0] for line in capsys.readouterr().out.splitlines()]
    assert sorted(labels) == sorted(change[0] for change in expected)


def test_consumer_reads_each_change_once(spark, tmp_path, capsys):
    runner = IncrementalJobRunner(spark, tmp_path, RiskAlertChanges())
    runner.deliver([], [(1, 7, "a", "fail", 10), (2, 7, "a", "fail", 12)], [])
    changes, version = read_since(runner.store, CHANGES_TABLE)
    assert collect_sorted_rows(changes, "seq", "at_seq", "is_add") == [(2, 2, True)]
    assert capsys.readouterr().out == (
        'login-fail> {"seq":2,"at_seq":2,"is_add":true,"subject_id":7,"alert_s":12}\n'
    )

    runner.deliver(
        [], [(3, 7, "a", "success", 11), (4, 7, "a", "fail", 11)], [], final=True
    )
    changes, version = read_since(runner.store, CHANGES_TABLE, version)
    assert collect_sorted_rows(changes, "seq", "at_seq", "is_add") == [
        (2, 3, False),
        (2, 4, True),
    ]
    capsys.readouterr()
    main(["news", runner.store.root.path, CHANGES_TABLE, "--since", str(version)])
    output = capsys.readouterr().out
    assert "login-fail" not in output and output.endswith(f"--since {version}\n")


@pytest.mark.parametrize("k", [1, 7])
def test_kth_row_changelog_merges_hot_key_blocks_hierarchically(
    spark, small_parts, monkeypatch, k
):
    monkeypatch.setattr(retractions, "_ARRIVALS_PER_BLOCK", 4)
    monkeypatch.setattr(retractions, "_BLOCKS_PER_FAMILY", 5)
    rng = random.Random(k)
    rows = numbered(
        [(rng.choice([1, 1, i]), rng.randrange(30) - i // 3) for i in range(500)]
    )
    expected, rows_by_key = [], defaultdict(list)
    for seq, key, epoch_s in rows:
        old = rows_by_key[key][k - 1 : k]
        rows_by_key[key] = sorted([*rows_by_key[key], (epoch_s, seq)])
        new = rows_by_key[key][k - 1 : k]
        expected += [(key, kth[1], kth[0], seq, kth in new) for kth in {*old} ^ {*new}]
    events = frame(spark, "seq bigint, key bigint, epoch_s bigint", rows)
    assert collect_sorted_rows(
        retractions.kth_row_changelog(events, ["key"], k)
    ) == sorted(expected)


def test_deadline_arrival_scans_log_once(spark):
    n_reads = spark.sparkContext.accumulator(0)

    def count_read(epoch_s: int | None) -> int | None:
        n_reads.add(1)
        return epoch_s

    arrivals = numbered([(10,), (None,), (30,), (30,), (20,), (40,)])
    log = frame(spark, "seq bigint, epoch_s bigint", arrivals)
    count_read_udf = F.udf(count_read, "bigint", useArrow=False).asNondeterministic()
    log = log.withColumn("epoch_s", count_read_udf("epoch_s"))
    deadlines = frame(
        spark,
        "seq bigint, until_s bigint",
        numbered([(5,), (20,), (20,), (40,), (41,)]),
    )
    result = retractions.with_deadline_arrival(deadlines, log, F.col("until_s"))
    assert collect_sorted_rows(result, "seq", "due_at") == [
        (1, 1),
        (2, 3),
        (3, 3),
        (4, 6),
        (5, None),
    ]
    assert n_reads.value == len(arrivals)


@pytest.mark.parametrize("n_added, n_more", [(0, 0), (2, 0), (3, 0), (40, 37)])
def test_print_added_counts_omitted_rows_without_second_scan(
    spark, store, monkeypatch, capsys, n_added, n_more
):
    def make_alerts(n_rows: int) -> DataFrame:
        return spark.range(n_rows, numPartitions=4).withColumn("kind", F.lit("alert"))

    for n_rows in (5, n_added):
        with store.commit() as commit:
            append_changes(make_alerts(n_rows), commit, CHANGES_TABLE)
    monkeypatch.setattr(
        type(make_alerts(0)), "count", lambda _: pytest.fail("a second scan")
    )
    print_added(commit, CHANGES_TABLE, "kind", ["id"], 3)
    expected = [f'alert> {{"id":{i}}}' for i in range(n_added - n_more)]
    expected += [f"... and {n_more} more in the table changes"] * bool(n_more)
    assert capsys.readouterr().out.splitlines() == expected


def test_changelog_handles_null_and_duplicate_orders_across_batches(spark, tmp_path):
    first_batch = [
        (1, "create", "", 0),
        (1, "create", "", 0),
        (None, "create", "", 5000),
    ]
    first_batch += [(2, "create", "", None), (3, "create", "", 10), (4, None, "", 900)]
    second_batch = [
        (1, "pay", "", 899),
        (1, "pay", "", 899),
        (5, "create", "", 0),
        (3, "pay", "", 20),
    ]
    orders = numbered([*first_batch, *second_batch, (6, "create", "", 905)])
    runner = IncrementalJobRunner(spark, tmp_path, RiskAlertChanges())
    runner.deliver([], [], orders[: len(first_batch)])
    assert runner.table("open_orders", "seq") == [(5,)]
    runner.deliver([], [], orders[len(first_batch) :], final=True)
    assert collect_sorted_rows(runner.result(), "seq", "at_seq", "is_add") == [
        (1, 6, True),
        (1, 7, False),
        (2, 6, True),
        (2, 7, False),
        (9, 9, True),
        (11, None, True),
    ]
    assert runner.table("order_history", "seq") == [(1,), (2,), (7,), (8,), (9,), (10,)]


def test_backlog_summary_provides_row_counts_and_max_event_time(
    spark, store, monkeypatch
):
    # Synthetic events, including duplicates and null IDs, timestamps and event types.
    clicks = [(1, 1, "", "", 5)] * 3 + [(None, 1, "", "", 5), (1, 1, "", "", None)]
    logins = [(7, "a", "fail", 10)] * 2 + [(None, "a", "fail", 10), (7, "a", None, 11)]
    orders = [(1, "create", "", 0)] * 2 + [(2, "pay", "", 1), (3, None, "", 900)]
    orders += [(None, "create", "", 5000), (4, "pay", "", None)]
    job = RiskAlertChanges(cap=2)
    row_counts = []
    original_find_hot_keys = timeline.find_hot_keys

    def spy_find_hot_keys(df, keys, order, n_rows=None, *args):
        if keys:
            row_counts.append((n_rows, df.count()))
        return original_find_hot_keys(df, keys, order, n_rows, *args)

    monkeypatch.setattr(timeline, "find_hot_keys", spy_find_hot_keys)
    logs = (
        make_log_df(spark, *log) for log in zip(job.inputs, (clicks, logins, orders))
    )
    assert collect_sorted_rows(job.run(store, *logs), "kind", "seq", "at_seq") == [
        ("blacklist", 3, 3),
        ("login-fail", 2, 2),
        ("order-timeout", 1, 4),
        ("order-timeout", 2, 4),
    ]
    assert row_counts == [(3, 3), (9, 9), (4, 4)]
    assert store.notes["clock"] == 900
