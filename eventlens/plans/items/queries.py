"""Entry points that run the item analyses on the logs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.time import DAY
from eventlens.job import create_scratch_store
from eventlens.plans.items import jobs, reports
from eventlens.plans.items.closing import FinalizedHotItems
from eventlens.sinks.console import show_leaderboards
from eventlens.sources.logs import BEHAVIOR
from eventlens.streaming.live import replay


def hot_items_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the last hour's five most viewed items every five minutes, from queue messages."""
    return replay(jobs.HotItems(), spark, data_dir)


def hot_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most viewed items per sliding hour using SQL on the behavior stream."""
    return replay(jobs.HotItemsSql(), spark, data_dir)


def topn_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item leaderboard insertions and retractions between consecutive windows."""
    return replay(jobs.ItemChangelog(), spark, data_dir)


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item and sliding hour, and register the item_window_counts temp view."""
    counts = reports.view_counts(BEHAVIOR.load(spark, data_dir))
    counts.createOrReplaceTempView("item_window_counts")
    return spark.table("item_window_counts")


def hot_items_table_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views with the DataFrame API, then rank the top five items per sliding hour in SQL."""
    return reports.rank_items_sql(item_window_counts(spark, data_dir))


def hot_items_hopping_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and rank the top five items per sliding hour entirely in Spark SQL."""
    return reports.rank_items_sql(
        reports.count_views_sql(BEHAVIOR.load(spark, data_dir))
    )


def topn_report(
    spark: SparkSession, data_dir: str, console_label: str | None = None
) -> DataFrame:
    """Format an item leaderboard per window, and print the latest if ``console_label`` is set."""
    leaderboards = reports.item_leaderboards(BEHAVIOR.load(spark, data_dir))
    if console_label:
        show_leaderboards(leaderboards, console_label)
    return leaderboards


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per category and sliding hour."""
    return reports.hot_items_by_category(BEHAVIOR.load(spark, data_dir))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's five items with the largest increase in views."""
    return reports.trending_items(BEHAVIOR.load(spark, data_dir))


def hot_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's heavy-hitter items in bounded memory."""
    return reports.find_heavy_hitters(BEHAVIOR.load(spark, data_dir))


def item_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts per item after merging the log in three incremental loads."""
    job = jobs.ItemDailyCounts()
    store = create_scratch_store(job, spark, period_s=DAY)
    return job.run_in_loads(store, BEHAVIOR.load(spark, data_dir), n_loads=3)


def hot_items_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per sliding hour, as of each window's close."""
    return replay(FinalizedHotItems(), spark, data_dir)
