"""Login analysis queries that run against the logs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.logins import jobs, reports
from eventlens.plans.logins.patterns import LoginPatterns
from eventlens.sources.logs import LOGINS
from eventlens.streaming.live import replay


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two consecutive login failures within two seconds."""
    return replay(jobs.LoginFailPairs(), spark, data_dir)


def login_fail_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three consecutive login failures in under five seconds."""
    return replay(jobs.LoginFailRuns(), spark, data_dir)


def login_fail_runs_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three consecutive failures, allowing three seconds for out-of-order logins."""
    return replay(jobs.LoginFailRunsOnTime(), spark, data_dir)


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per two-second window with repeated failures and no other outcome."""
    return replay(jobs.LoginFailBursts(), spark, data_dir)


def login_fail_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failures immediately followed by another failure in under two seconds."""
    steps = [reports.is_failure(), reports.is_failure()]
    return reports.match_login_pattern(LOGINS.load(spark, data_dir), steps, within_s=2)


def login_takeover_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect successful logins that immediately follow consecutive failures."""
    return reports.detect_account_takeovers(LOGINS.load(spark, data_dir))


def login_ip_spray(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IP addresses with failed logins on ten or more accounts within an hour."""
    return reports.detect_ip_spraying(LOGINS.load(spark, data_dir))


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attacked accounts that are linked by failed logins from shared IP addresses."""
    return reports.detect_attack_rings(LOGINS.load(spark, data_dir))


def login_patterns_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failure pairs, runs and bursts in logins that arrive at most three seconds late."""
    return replay(LoginPatterns(), spark, data_dir)
