"""Payment and receipt reconciliation reports. Transaction IDs must match exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.text import empty_to_null
from eventlens.functions.time import elapsed_seconds
from eventlens.operators import joins
from eventlens.operators.graphs import with_node_degrees
from eventlens.operators.joins import Tolerance
from eventlens.operators.rows import filter_not_null, union_all
from eventlens.plans.orders.reports import (
    PAY_LIMIT_S,
    filter_creates_and_pays,
    is_create,
    is_pay,
)
from eventlens.session import checkpointed

# A receipt can match from 3 seconds before the payment to 5 seconds after it.
RECEIPT_TOLERANCE = Tolerance(before_s=3, after_s=5)

# Status values for one-to-one reconciliation.
MATCHED = "matched-pays"
UNMATCHED_PAY = "unmatched-pays"
UNMATCHED_RECEIPT = "unmatched-receipts"

_PAIR_COLUMNS = {
    "pay_seq": "left.seq",
    "order_id": "left.order_id",
    "event_type": "left.event_type",
    "pay_s": "left.epoch_s",
    "receipt_seq": "right.seq",
    "pay_channel": "right.pay_channel",
    "receipt_s": "right.epoch_s",
}


def filter_payments(orders: DataFrame) -> DataFrame:
    """Return order events with a non-empty transaction ID, regardless of event type."""
    return orders.filter(F.col("tx_id") != "")


def filter_timestamped_payments(orders: DataFrame) -> DataFrame:
    """Return payments with a non-null timestamp."""
    return filter_not_null(filter_payments(orders), "epoch_s")


def flatten_pairs(pairs: DataFrame) -> DataFrame:
    """Flatten the ``left`` (payment) and ``right`` (receipt) structs into columns."""
    return pairs.select("tx_id", *_PAIR_COLUMNS.values()).toDF("tx_id", *_PAIR_COLUMNS)


def to_reconciliation(pairs: DataFrame) -> DataFrame:
    """Flatten payment-receipt pairs and add a match ``status``. Either side may be null."""
    status = (
        F.when(F.isnull("pay_seq"), UNMATCHED_RECEIPT)
        .when(F.isnull("receipt_seq"), UNMATCHED_PAY)
        .otherwise(MATCHED)
    )
    return flatten_pairs(pairs).select(status.alias("status"), "*").drop("event_type")


def join_payments_to_receipts(
    orders: DataFrame, receipts: DataFrame, tolerance: Tolerance = RECEIPT_TOLERANCE
) -> DataFrame:
    """Join payments to receipts on ``tx_id`` within ``tolerance``. Duplicate keys fan out."""
    return flatten_pairs(
        joins.interval_join(
            filter_timestamped_payments(orders), receipts, "tx_id", tolerance
        )
    )


def reconcile(
    orders: DataFrame, receipts: DataFrame, tolerance: Tolerance = RECEIPT_TOLERANCE
) -> DataFrame:
    """Match timestamped payments and receipts one-to-one. Each appears once, matched or not."""
    receipts = filter_not_null(receipts, "epoch_s")
    return to_reconciliation(
        joins.match_one_to_one(
            filter_timestamped_payments(orders), receipts, "tx_id", tolerance
        )
    )


def unmatched_payments(
    orders: DataFrame, receipts: DataFrame, tolerance: Tolerance = RECEIPT_TOLERANCE
) -> DataFrame:
    """Return payments with no receipt within ``tolerance``. A receipt may match many payments."""
    return joins.interval_anti_join(
        filter_timestamped_payments(orders), receipts, "tx_id", tolerance
    )


def unmatched_receipts(
    orders: DataFrame, receipts: DataFrame, tolerance: Tolerance = RECEIPT_TOLERANCE
) -> DataFrame:
    """Return receipts with no payment within ``tolerance``. A payment may match many receipts."""
    receipts = filter_not_null(receipts, "epoch_s")
    return joins.interval_anti_join(
        receipts, filter_payments(orders), "tx_id", tolerance.mirrored
    )


def reconcile_by_id(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compare payment and receipt counts per transaction ID, regardless of timing."""
    events = union_all(
        [
            orders.select(
                "tx_id", F.col("epoch_s").alias("pay_s"), F.lit(True).alias("is_pay")
            ),
            receipts.select("tx_id", F.col("epoch_s").alias("receipt_s")),
        ]
    )
    status = (
        F.when(F.col("n_receipts") == 0, "no receipt")
        .when(F.col("n_pays") == 0, "no payment")
        .when(F.col("n_pays") == F.col("n_receipts"), "matched")
        .otherwise("count differs")
    )
    return (
        events.filter(F.col("tx_id") != "")
        .groupBy("tx_id")
        .agg(
            F.count("is_pay").alias("n_pays"),
            F.count_if(F.isnull("is_pay")).alias("n_receipts"),
            F.min("pay_s").alias("first_pay_s"),
            F.min("receipt_s").alias("first_receipt_s"),
        )
        .withColumn("status", status)
    )


def build_order_settlement(
    orders: DataFrame,
    receipts: DataFrame,
    pay_limit_s: int = PAY_LIMIT_S,
    tolerance: Tolerance = RECEIPT_TOLERANCE,
) -> DataFrame:
    """Derive each created order's status from its first payment and that payment's first receipt."""
    first_payment = F.min(F.when(is_pay(), F.struct("epoch_s", "seq", "tx_id")))
    created_orders = (
        filter_creates_and_pays(orders)
        .groupBy("order_id")
        .agg(
            F.min(F.when(is_create(), F.col("epoch_s"))).alias("create_s"),
            first_payment.alias("pay"),
        )
        .filter(F.isnotnull("create_s"))
        .select(
            "order_id",
            "create_s",
            "pay.epoch_s",
            empty_to_null("pay.tx_id").alias("tx_id"),
        )
    )
    status = (
        F.when(F.isnull("epoch_s"), "unpaid")
        .when(F.isnull("fit"), "no receipt")
        .when(elapsed_seconds("create_s", "epoch_s") >= pay_limit_s, "settled late")
        .otherwise("settled")
    )
    created_orders = checkpointed(created_orders.withColumn("seq", F.col("order_id")))
    return joins.with_first_match(created_orders, receipts, "tx_id", tolerance).select(
        "order_id",
        "create_s",
        F.col("epoch_s").alias("pay_s"),
        "tx_id",
        F.col("fit.epoch_s").alias("receipt_s"),
        "fit.pay_channel",
        status.alias("status"),
    )


def receipt_lags(
    orders: DataFrame, receipts: DataFrame, tolerance: Tolerance = RECEIPT_TOLERANCE
) -> DataFrame:
    """Summarize, per channel, each receipt's lag from the nearest payment with the same ``tx_id``.

    The median is computed from a per-second lag histogram to avoid sorting a channel's receipts.
    """
    payment_times = filter_payments(orders).select("tx_id", "seq", "epoch_s")
    joined = joins.as_of_join(
        filter_not_null(receipts, "epoch_s"), payment_times, "tx_id", F.col("epoch_s")
    )
    prev_lag, next_lag = (
        elapsed_seconds(f"{side}.epoch_s", "epoch_s") for side in ("before", "after")
    )
    nearest_lag = F.when(-next_lag < prev_lag, next_lag).otherwise(
        F.coalesce(prev_lag, next_lag)
    )
    histogram = joined.groupBy("pay_channel", nearest_lag.alias("lag_s")).count()

    lag_s = F.col("lag_s")
    channel_window = Window.partitionBy("pay_channel")
    n_lags = F.sum(F.when(lag_s.isNotNull(), F.col("count")))
    is_upper_half = 2 * n_lags.over(channel_window.orderBy("lag_s")) >= n_lags.over(
        channel_window
    )
    count_conditions = {
        "n_receipts": F.lit(True),
        "no_payment": lag_s.isNull(),
        "too_early": lag_s < -tolerance.before_s,
        "in_range": lag_s.between(-tolerance.before_s, tolerance.after_s),
        "too_late": lag_s > tolerance.after_s,
    }
    return (
        histogram.withColumn("is_upper_half", is_upper_half)
        .groupBy("pay_channel")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.min(F.when(F.col("is_upper_half"), lag_s)).alias("median_lag_s"),
            F.max(lag_s).alias("max_lag_s"),
        )
    )


def find_duplicate_payments(orders: DataFrame) -> DataFrame:
    """Find orders paid under multiple transaction IDs and IDs shared by multiple orders."""
    charges = checkpointed(
        filter_not_null(filter_payments(orders).filter(is_pay()), "order_id")
        .groupBy("order_id", "tx_id")
        .agg(F.min("epoch_s").alias("first_pay_s"))
    )
    charges_with_counts = with_node_degrees(
        charges, {"order_id": "txs_of_order", "tx_id": "orders_of_tx"}
    )
    return charges_with_counts.filter(
        (F.col("txs_of_order") > 1) | (F.col("orders_of_tx") > 1)
    )
