"""Risk queries that run against the logs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.risk import jobs, reports
from eventlens.plans.risk.changes import RiskAlertChanges
from eventlens.sources.logs import AD_CLICKS, BEHAVIOR, LOGINS
from eventlens.streaming.live import replay


def risk_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined feed of click, login and order alerts."""
    return replay(jobs.RiskAlerts(), spark, data_dir)


def user_risk_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with click or login alerts on each day, with their purchase counts."""
    logs = (AD_CLICKS, LOGINS, BEHAVIOR)
    return reports.daily_user_risk(*(log.load(spark, data_dir) for log in logs))


def fake_order_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who repeatedly buy the same item in one day without a prior view."""
    return reports.fake_order_suspects(BEHAVIOR.load(spark, data_dir))


def fake_order_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense groups of accounts that buy the same items without ever viewing them."""
    return reports.fake_order_core(BEHAVIOR.load(spark, data_dir))


def risk_alert_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click, login or order alert addition and retraction, with its triggering event."""
    return replay(RiskAlertChanges(), spark, data_dir)
