"""Marketing analysis queries that run against the logs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.marketing import jobs, reports
from eventlens.sources.logs import BEHAVIOR, MARKETING
from eventlens.streaming.live import replay


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per channel and behavior in one-hour windows sliding every five seconds."""
    return replay(jobs.MarketingByChannel(), spark, data_dir)


def marketing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events across all channels in one-hour windows sliding every five seconds."""
    return replay(jobs.MarketingTotal(), spark, data_dir)


def marketing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users at each funnel step, per channel and overall."""
    return reports.build_funnel(MARKETING.load(spark, data_dir))


def channel_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report install-to-purchase conversions per acquisition channel."""
    return reports.channel_buyers(
        MARKETING.load(spark, data_dir), BEHAVIOR.load(spark, data_dir)
    )
