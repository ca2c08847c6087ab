"""Order analysis queries that run against the logs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.orders import jobs, reports
from eventlens.plans.orders.deadlines import OrderDeadlines
from eventlens.sources.logs import ORDERS
from eventlens.streaming.live import replay


def order_pay_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each create event was followed by a payment within 15 minutes."""
    return replay(jobs.OrderPayChecks(), spark, data_dir)


def order_pay_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest payment status of each order."""
    return replay(jobs.OrderStatus(), spark, data_dir)


def order_timeout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order outcomes emitted as event time advances."""
    return replay(jobs.OrderOutcomes(), spark, data_dir)


def order_outcomes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders paid on time, paid late and unpaid, by hour of creation."""
    return reports.hourly_outcomes(ORDERS.load(spark, data_dir))


def open_orders_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders awaiting payment at each minute."""
    return reports.open_orders_by_minute(ORDERS.load(spark, data_dir))


def pay_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of the delay from order creation to payment."""
    return reports.pay_delay_quantiles(ORDERS.load(spark, data_dir))


def order_outcomes_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final order outcomes from create and pay events that arrive at most a minute late."""
    return replay(OrderDeadlines(), spark, data_dir)
