"""Traffic queries that run on the logs in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventlens.job import run_once
from eventlens.plans.traffic import jobs, reports
from eventlens.plans.traffic.crawlers import CrawlerTraffic
from eventlens.plans.traffic.forecast import TrafficForecast
from eventlens.plans.traffic.ticker import ClosingVisitorBitmaps, VisitorTicker
from eventlens.sources.logs import (
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    MARKETING,
    ORDERS,
    RECEIPTS,
)
from eventlens.streaming.live import replay


def page_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour."""
    return replay(jobs.PageViews(), spark, data_dir)


def page_views_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour over the full log with a two-stage salted aggregation."""
    return reports.salted_page_views(BEHAVIOR.load(spark, data_dir))


def unique_visitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of distinct visitors per hour."""
    return replay(jobs.UniqueVisitors(), spark, data_dir)


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitors per hour with a bitmap of bounded size."""
    return replay(jobs.BitmapVisitors(), spark, data_dir)


def unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitors per hour with a HyperLogLog sketch of a few kilobytes."""
    return replay(jobs.SketchVisitors(), spark, data_dir)


def unique_visitors_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's running bitmap count, with one row per newly seen visitor."""
    return reports.running_visitors(BEHAVIOR.load(spark, data_dir))


def unique_visitors_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact visitor counts over a one-hour window sliding every five minutes."""
    return reports.sliding_visitors(BEHAVIOR.load(spark, data_dir))


def bitmap_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the visitor undercount from hash collisions at four bitmap sizes."""
    return reports.bitmap_size_audit(BEHAVIOR.load(spark, data_dir))


def traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views, visitors and first-time visitors per day."""
    return reports.daily_traffic(BEHAVIOR.load(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each cohort of first-time visitors."""
    return reports.compute_cohort_retention(BEHAVIOR.load(spark, data_dir))


def category_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitors per category and day, per category, per day and overall."""
    return run_once(jobs.CategoryReach(), spark, data_dir)


def new_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors and estimate first-time visitors per day, without storing past user IDs."""
    return run_once(
        jobs.NewVisitors(close_through=date.max.isoformat()), spark, data_dir
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly views per category for the last day."""
    return run_once(TrafficForecast(), spark, data_dir)


def shop_overview_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly dashboard metrics across all six logs."""
    logs = (BEHAVIOR, MARKETING, AD_CLICKS, LOGINS, ORDERS, RECEIPTS)
    return reports.hourly_overview(*(log.load(spark, data_dir) for log in logs))


def visitor_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's new visitors numbered in arrival order, plus any late views."""
    return replay(VisitorTicker(), spark, data_dir)


def unique_visitors_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's bitmap visitor count as of window close."""
    return replay(ClosingVisitorBitmaps(), spark, data_dir)


def crawler_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly views and users, split into crawler and non-crawler traffic."""
    return run_once(CrawlerTraffic(), spark, data_dir)
