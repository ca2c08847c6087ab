"""Entry points that run the ingestion jobs on the logs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.job import run_once, create_scratch_store
from eventlens.plans.ingest import jobs, reports
from eventlens.plans.ingest.monitor import LogFilesMonitor
from eventlens.session import new_scratch_path
from eventlens.sinks.text import write_feeds
from eventlens.sources.logs import (
    ACCESS,
    AD_CLICKS,
    BEHAVIOR,
    LOG_LINES,
    LOGINS,
    ORDERS,
    RECEIPTS,
)
from eventlens.sources.text import stream_feeds
from eventlens.streaming.live import replay
from eventlens.streaming.text import TextInputAdapter


def ingest_behavior(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse valid behavior lines into a typed table."""
    return run_once(jobs.IngestLines("behavior", strict), spark, data_dir)


def ingest_access_log(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse valid access log lines into a typed table, applying their time zone offsets."""
    return run_once(jobs.IngestLines("access", strict), spark, data_dir)


def ingest_ad_clicks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse valid ad click lines into a typed table."""
    return run_once(jobs.IngestLines("ad_clicks", strict), spark, data_dir)


def ingest_logins(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse valid login lines into a typed table."""
    return run_once(jobs.IngestLines("logins", strict), spark, data_dir)


def ingest_orders(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse valid order lines into a typed table."""
    return run_once(jobs.IngestLines("orders", strict), spark, data_dir)


def ingest_receipts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse valid receipt lines into a typed table."""
    return run_once(jobs.IngestLines("receipts", strict), spark, data_dir)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid lines from all feeds with their rejection reasons."""
    return run_once(jobs.QuarantineLines(), spark, data_dir)


def ingest_behavior_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid queue messages into a typed table, deduplicating redeliveries."""
    return replay(jobs.IngestTopic(), spark, data_dir)


def behavior_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated behavior events."""
    return replay(jobs.DeduplicateBehavior(), spark, data_dir)


def publish_behavior_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the behavior log as messages for the item ranking's input topic."""
    return run_once(jobs.PublishBehavior(), spark, data_dir)


def arrival_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order events arrive in each log."""
    logs = (BEHAVIOR, ACCESS, AD_CLICKS, LOGINS, ORDERS, RECEIPTS)
    return reports.profile_arrival_lag(
        {log.name: log.load(spark, data_dir) for log in logs}
    )


def log_files_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream text files and report the counted, late and rejected lines per feed and hour."""
    log_dir = new_scratch_path(spark, "log-files")
    job = LogFilesMonitor()
    write_feeds(LOG_LINES.load(spark, data_dir), log_dir)
    store = create_scratch_store(job, spark)
    TextInputAdapter(job).catch_up(store, [stream_feeds(spark, log_dir)], final=True)
    return job.result(store)
