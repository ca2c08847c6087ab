"""Tests for selecting a batch's payment and receipt match candidates. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from eventlens.plans.payments.verdicts import PaymentVerdicts
from eventlens.session import configured
from eventlens.sinks.store import ALL_TIME
from tests.executed import execute_and_walk_plan, metric
from tests.support import (
    IncrementalJobRunner,
    assert_matches_sql,
    frame,
    numbered,
    collect_sorted_rows,
)

SCHEMA = "seq bigint, side int, tx_id string, epoch_s bigint"
BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"


def split(spark, commit, rows: list[tuple]):
    batch_df = frame(spark, SCHEMA, rows)
    return PaymentVerdicts().pairing.split(
        batch_df, F.col("tx_id") != "", commit.cached
    )


def test_split_broadcasts_only_duplicate_keys_without_shuffling_batch(spark, store):
    rows = numbered([(0, f"t{i}", i) for i in range(2000)] + [(1, "again", 5)] * 4)
    with configured(spark, {BROADCAST_THRESHOLD_CONF: "4k"}), store.commit() as commit:
        unmatchable_df, _ = split(spark, commit, rows)
        plan_nodes = {
            node.nodeName(): node for node in execute_and_walk_plan(unmatchable_df)
        }
        assert "Exchange" not in plan_nodes
        assert metric(plan_nodes["BroadcastExchange"], "numOutputRows") == 1
        assert collect_sorted_rows(unmatchable_df, "seq") == [(2002,), (2003,)]


def test_hot_key_uses_skew_join_when_duplicates_cannot_be_broadcast(spark, store):
    rows = numbered([(0, "hot" if i % 2 else f"t{i // 4}", 5) for i in range(8000)])
    spark_configs = {
        BROADCAST_THRESHOLD_CONF: "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, spark_configs), store.commit() as commit:
        unmatchable_df, _ = split(spark, commit, rows)
        assert any(
            "skew=true" in node.nodeName()
            for node in execute_and_walk_plan(unmatchable_df)
        )
        assert collect_sorted_rows(unmatchable_df, "seq") == [
            (seq,) for seq in range(4, 8000, 2)
        ]


@pytest.mark.parametrize("n_repeats", [0, 1, 3])
def test_rows_without_tx_id_are_unmatchable(spark, store, n_repeats):
    rows = numbered([(1, None, 5), (1, "", 5), (1, "", 5)] + [(1, "a", 5)] * n_repeats)
    first_and_last_rows = sorted({*rows[3:][:1], *rows[3:][-1:]})
    with store.commit() as commit:
        unmatchable_df, candidates_df = split(spark, commit, rows * 2)
        assert (
            collect_sorted_rows(candidates_df, "seq", "side", "tx_id", "epoch_s")
            == first_and_last_rows
        )
        assert collect_sorted_rows(unmatchable_df) == [
            row for row in rows if row not in first_and_last_rows for _ in range(2)
        ]


def test_null_late_and_duplicate_rows_match_reference_sql(
    spark, two_partitions, tmp_path
):
    events = [("a", 100)] * 3 + [
        (None, 100),
        ("", 100),
        ("b", None),
        ("c", 200),
        ("a", 100),
    ]
    payments = numbered([(1, "pay", tx_id, epoch_s) for tx_id, epoch_s in events])
    receipts = numbered([(tx_id, "card", epoch_s) for tx_id, epoch_s in events])
    runner = IncrementalJobRunner(spark, tmp_path, PaymentVerdicts(), ALL_TIME)
    runner.deliver(payments, receipts, final=True)
    assert_matches_sql(runner.result(), "tx_verdict_stream", runner.data_dir)
