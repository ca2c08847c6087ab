"""Suspicious login detection. Any non-failure state, even an unknown one, breaks a sequence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import elapsed_seconds
from eventlens.operators.graphs import connected_components
from eventlens.operators.rows import filter_not_null, union_all
from eventlens.operators.sequences import (
    match_consecutive,
    find_streak_events,
    build_timer_windows,
)
from eventlens.operators.skew import Salting, salted_join
from eventlens.operators.timeline import EVENT_ORDER
from eventlens.operators.windows import LAST_HOUR, Windows, window_distinct_counts
from eventlens.session import checkpointed

# Message templates for login warnings.
PAIR_WARNING = "login fail 2 times in {within_s}s"
RUN_WARNING = "login fail {n} times"
BURST_WARNING = "login fail in {within_s}s for %s times"


def is_failure() -> Column:
    """Return a predicate that matches failed login attempts."""
    return F.col("login_state") == "fail"


def filter_valid_attempts(logins: DataFrame) -> DataFrame:
    """Keep login attempts with a non-null user ID and timestamp."""
    return filter_not_null(logins, "user_id", "epoch_s")


def to_login_warnings(matches: DataFrame, message: Column) -> DataFrame:
    """Project matches spanning ``first_s`` to ``last_s`` onto the shared login warning schema."""
    return matches.select(
        "seq",
        "user_id",
        F.col("first_s").alias("first_fail_s"),
        F.col("last_s").alias("last_fail_s"),
        message.alias("warning_msg"),
    )


def detect_failure_pairs(logins: DataFrame, within_s: int = 2) -> DataFrame:
    """Detect pairs of consecutive failures at most ``within_s`` seconds apart."""
    pairs = match_consecutive(
        filter_valid_attempts(logins),
        "user_id",
        [is_failure()] * 2,
        within_s,
        inclusive=True,
    )
    return to_login_warnings(pairs, F.lit(PAIR_WARNING.format(within_s=within_s)))


def match_login_pattern(
    logins: DataFrame, steps: Sequence[Column], within_s: int
) -> DataFrame:
    """Find consecutive attempts per user that match ``steps`` in under ``within_s`` seconds."""
    matches = match_consecutive(
        filter_valid_attempts(logins), "user_id", steps, within_s
    )
    return to_login_warnings(matches, F.lit(RUN_WARNING.format(n=len(steps))))


def detect_failure_runs(logins: DataFrame, n: int = 3, within_s: int = 5) -> DataFrame:
    """Detect ``n`` consecutive failures in under ``within_s`` seconds. Matches may overlap."""
    return match_login_pattern(logins, [is_failure()] * n, within_s)


def build_failure_windows(logins: DataFrame, within_s: int = 2) -> DataFrame:
    """Build per-user timer windows that a failure opens and any other outcome cancels."""
    return build_timer_windows(
        filter_valid_attempts(logins), "user_id", is_failure(), within_s
    )


def detect_failure_bursts(
    failure_windows: DataFrame, n: int = 2, within_s: int = 2
) -> DataFrame:
    """Return one warning per window that expired uncanceled with at least ``n`` failures."""
    bursts = failure_windows.filter(F.isnull("ended_s") & (F.col("n_events") >= n))
    message = F.format_string(BURST_WARNING.format(within_s=within_s), "n_events")
    return to_login_warnings(bursts.withColumnRenamed("start_s", "first_s"), message)


def detect_account_takeovers(
    logins: DataFrame, min_failures: int = 3, within_s: int = 5
) -> DataFrame:
    """Detect successful logins that end a failure streak, flagging IPs the user had used before."""
    logins = filter_valid_attempts(logins)
    suspects = (
        find_streak_events(logins, "user_id", is_failure(), ["ip", "login_state"])
        .filter(F.col("breaker.login_state") == "success")
        .select("user_id", F.col("epoch_s").alias("fail_s"), "breaker.*")
        .groupBy("seq", "user_id", "ip", "epoch_s")
        .agg(
            F.count("*").alias("n_fails"),
            F.min("fail_s").alias("first_fail_s"),
            F.max("fail_s").alias("last_fail_s"),
        )
        .filter(F.col("n_fails") >= min_failures)
        .filter(elapsed_seconds("last_fail_s", "epoch_s") < within_s)
        .drop("last_fail_s")
    )
    sort_key = F.struct(*EVENT_ORDER)
    successes = logins.filter(F.col("login_state") == "success")
    first_successes = successes.groupBy("user_id", "ip").agg(
        F.min(sort_key).alias("first_success")
    )
    known_ip = F.coalesce(F.col("first_success") < sort_key, F.lit(False)).alias(
        "known_ip"
    )
    joined = Salting(successes, ["user_id", "ip"], "seq").join(
        suspects, first_successes, "left"
    )
    return joined.select(*suspects.columns, known_ip)


def detect_ip_spraying(
    logins: DataFrame, windows: Windows = LAST_HOUR, min_users: int = 10
) -> DataFrame:
    """Return each IP address and window with failures on at least ``min_users`` accounts."""
    failures = filter_not_null(filter_valid_attempts(logins), "ip").filter(is_failure())
    counts = window_distinct_counts(failures, ["ip"], "user_id", windows)
    return counts.filter(F.col("members") >= min_users).select(
        "ip",
        "window_end",
        F.col("members").alias("n_users"),
        F.col("cnt").alias("n_fails"),
    )


def detect_attack_rings(logins: DataFrame) -> DataFrame:
    """Find connected components of two or more accounts linked by failures from shared IPs.

    Each IP's accounts are linked to its lowest user ID, avoiding all-pairs edges for hot IPs.
    """
    failures = filter_not_null(logins, "user_id").filter(
        is_failure() & (F.col("ip") != "")
    )
    ip_users = checkpointed(failures.select("ip", "user_id").distinct())
    min_user_per_ip = ip_users.groupBy("ip").agg(F.min("user_id").alias("node"))
    edges = salted_join(ip_users, min_user_per_ip, ["ip"], "user_id").select(
        "user_id", "node"
    )
    components = checkpointed(connected_components(edges.toDF("a", "b")))
    rings = (
        union_all([components, min_user_per_ip.join(components, "node")])
        .groupBy("component")
        .agg(
            F.min("node").alias("ring_id"),
            F.count_if(F.isnull("ip")).alias("n_users"),
            F.count("ip").alias("n_ips"),
        )
    )
    return salted_join(components, rings, ["component"], "node").select(
        F.col("node").alias("user_id"), "ring_id", "n_users", "n_ips"
    )
