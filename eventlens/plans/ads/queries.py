"""Ad analytics queries that run against a log directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.job import run_once
from eventlens.plans.ads import jobs, reports
from eventlens.plans.ads.fraud import ClickFraudScores
from eventlens.plans.ads.gate import AdClickLimiter
from eventlens.sources.logs import AD_CLICKS, BEHAVIOR
from eventlens.streaming.live import replay


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad clicks per province over a one-hour window that slides every five minutes."""
    return replay(jobs.AdClicksByProvince(), spark, data_dir)


def ad_clicks_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad clicks per province and one-hour sliding window, capped at 100 per user, ad and day."""
    return replay(jobs.CappedAdClicks(), spark, data_dir)


def ad_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for each user who clicks one ad more than 100 times in a day."""
    return run_once(jobs.AdBlacklist(), spark, data_dir)


def ad_click_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each click as passed or dropped by the daily cap."""
    return reports.verdicts(AD_CLICKS.load(spark, data_dir))


def ad_cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billable and dropped clicks per ad and day."""
    return reports.cap_impact(AD_CLICKS.load(spark, data_dir))


def ad_clicks_user_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily clicks per province as if blacklisted users were blocked from all ads."""
    return reports.clicks_with_users_blocked(AD_CLICKS.load(spark, data_dir))


def ad_preference_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five ads in each province by number of distinct users who clicked."""
    return reports.preferences_by_province(AD_CLICKS.load(spark, data_dir))


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the last ad clicked within a one-hour lookback window."""
    behavior = BEHAVIOR.load(spark, data_dir)
    clicks = AD_CLICKS.load(spark, data_dir)
    return reports.purchase_attribution(behavior, clicks)


def click_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a click anomaly score per user and day, including for users below the cap."""
    return run_once(ClickFraudScores(), spark, data_dir)


def ad_click_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed, capped and late clicks per province and window, classifying each on arrival."""
    return replay(AdClickLimiter(), spark, data_dir)
