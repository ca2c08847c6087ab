"""Shopper queries that run against the logs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.job import run_once
from eventlens.plans.shoppers import jobs, reports
from eventlens.plans.shoppers.propensity import PurchasePropensity
from eventlens.plans.shoppers.recommendations import ItemRecommendations
from eventlens.plans.shoppers.segments import UserSegments
from eventlens.sources.logs import BEHAVIOR
from eventlens.streaming.live import replay


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each shopper's events using a 30-minute inactivity gap."""
    return replay(jobs.UserSessions(), spark, data_dir)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-category conversion funnel from view to cart or favourite to purchase."""
    return reports.purchase_funnel(BEHAVIOR.load(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cart additions that are not followed by a purchase within a day."""
    return reports.find_abandoned_carts(BEHAVIOR.load(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per shopper."""
    return reports.build_user_profiles(BEHAVIOR.load(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased items for each item."""
    return reports.find_copurchased_items(BEHAVIOR.load(spark, data_dir))


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new items per shopper, training on all but the last day."""
    return run_once(ItemRecommendations(), spark, data_dir)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known shopper's purchase probability for the last day and the actual outcome."""
    return run_once(PurchasePropensity(), spark, data_dir)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of four shopper segments."""
    return run_once(UserSegments(), spark, data_dir)
