"""Payment queries that run against the logs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.job import run_once
from eventlens.plans.payments import jobs, reports
from eventlens.plans.payments.verdicts import PaymentVerdicts
from eventlens.sources.logs import ORDERS, RECEIPTS
from eventlens.streaming.live import replay


def tx_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments to receipts one-to-one, including unmatched rows from both sides."""
    return replay(jobs.ReconcilePayments(), spark, data_dir)


def tx_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join payments to receipts on transaction ID within the time tolerance."""
    return replay(jobs.PaymentPairs(), spark, data_dir)


def tx_match_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments to receipts within the time tolerance, directly from raw log lines."""
    return run_once(jobs.MatchPaymentLines(), spark, data_dir)


def tx_unmatched_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with no matching receipt within the time tolerance."""
    return reports.unmatched_payments(*_load_orders_and_receipts(spark, data_dir))


def tx_unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with no matching payment within the time tolerance."""
    return reports.unmatched_receipts(*_load_orders_and_receipts(spark, data_dir))


def tx_reconcile_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the closing reconciliation, matching on transaction ID only."""
    return reports.reconcile_by_id(*_load_orders_and_receipts(spark, data_dir))


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settlement status of each created order."""
    return reports.build_order_settlement(*_load_orders_and_receipts(spark, data_dir))


def receipt_lag_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment-to-receipt lag per payment channel."""
    return reports.receipt_lags(*_load_orders_and_receipts(spark, data_dir))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with multiple transactions and transactions shared by multiple orders."""
    return reports.find_duplicate_payments(ORDERS.load(spark, data_dir))


def _load_orders_and_receipts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return ORDERS.load(spark, data_dir), RECEIPTS.load(spark, data_dir)


def tx_verdict_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final status of each payment and receipt: matched, unmatched, late or no time."""
    return replay(PaymentVerdicts(), spark, data_dir)
