"""Page analysis queries that run against the logs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.job import run_once
from eventlens.plans.pages import visits
from eventlens.plans.pages.accounted import AccountedPageCounts
from eventlens.plans.pages.updates import HotPageUpdates
from eventlens.sources.logs import ACCESS
from eventlens.streaming.backlog import replay_backlog
from eventlens.streaming.live import replay


def hot_pages_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pages per ten-minute sliding window, updated incrementally."""
    return replay(HotPageUpdates(), spark, data_dir)


def page_counts_accounted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counted and watermark-dropped requests per page and minute, over six batches."""
    return replay_backlog(AccountedPageCounts(), spark, data_dir, n_batches=6)


def page_visit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, exits, bounces and mean dwell time per page."""
    return visits.visit_stats(ACCESS.load(spark, data_dir))


def frequent_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent navigation paths of any length through the site."""
    return visits.mine_frequent_page_paths(ACCESS.load(spark, data_dir))
