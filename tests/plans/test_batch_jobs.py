"""Tests for batch job side outputs and idempotent reruns."""

from datetime import date

import pytest

from eventlens.functions.time import DAY
from eventlens.plans.ads.jobs import AdBlacklist
from eventlens.plans.ingest.jobs import IngestLines, PublishBehavior, QuarantineLines
from eventlens.plans.items.jobs import ItemDailyCounts
from eventlens.plans.payments.jobs import MatchPaymentLines
from eventlens.sinks.quarantine import BadLineError
from eventlens.sources.logs import BEHAVIOR, LOG_LINES
from tests.support import MIDNIGHT, make_log_df, collect_sorted_rows

# Synthetic log lines; the last two are intentionally invalid.
LINES = [
    ("orders", "1,create,,5"),
    ("logins", "7,a,fail,5"),
    ("orders", "1,pay"),
    ("other", ""),
]


def test_strict_ingest_fails_only_on_malformed_lines_in_selected_feed(spark, store):
    lines = make_log_df(spark, LOG_LINES, LINES)
    with pytest.raises(BadLineError, match="too few fields in orders line 3"):
        IngestLines("orders", strict=True).run(store, lines)
    assert store.table_names == []
    assert collect_sorted_rows(
        IngestLines("logins", strict=True).run(store, lines)
    ) == [(2, 7, "a", "fail", 5)]


def test_quarantine_reports_counts_per_feed(spark, store):
    QuarantineLines().run(store, make_log_df(spark, LOG_LINES, LINES))
    counts = collect_sorted_rows(store.read("feed_counts"))
    assert counts == [("logins", 1, 0), ("orders", 1, 1), ("other", 0, 1)]


def test_messages_are_published_exactly_once(spark, store, tmp_path):
    rows = [(1, 2, 3, None, 4), (1, 2, 3, "p\nv", 4), (1, None, 3, "", 4)]
    events = make_log_df(spark, BEHAVIOR, rows)
    for _ in range(2):
        PublishBehavior(str(tmp_path / "queue"), "views").run(store, events)
    assert collect_sorted_rows(spark.read.text(str(tmp_path / "queue" / "views"))) == [
        ("1,2,3,,4",)
    ]
    assert collect_sorted_rows(store.read("rejects"), "seq", "reason") == [
        (2, "separator in behavior"),
        (3, "missing item_id"),
    ]


def test_incremental_load_is_idempotent_and_skips_unchanged_partitions(spark, store):
    rows = [
        (7, 1, 1, behavior, MIDNIGHT + offset_s)
        for behavior, offset_s in [("pv", -9), ("pv", 0), ("buy", -DAY)]
    ]
    before = ItemDailyCounts().run(store, make_log_df(spark, BEHAVIOR, rows[:2]))
    for _ in range(2):
        after = ItemDailyCounts().run(store, make_log_df(spark, BEHAVIOR, rows))
    assert collect_sorted_rows(after, "day", "views", "buys", "last_s") == [
        (date(2025, 5, 30), 1, 1, MIDNIGHT - 9),
        (date(2025, 5, 31), 1, 0, MIDNIGHT),
    ]
    assert len(set(before.inputFiles()) & set(after.inputFiles())) == 1
