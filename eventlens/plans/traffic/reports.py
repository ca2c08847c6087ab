"""Page view and visitor metrics from the behavior log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.bits import bitmap_position
from eventlens.functions.time import floor_div, local_day, window_end
from eventlens.operators.rows import add_counts, filter_not_null, union_all
from eventlens.operators.timeline import Timeline
from eventlens.operators.windows import LAST_HOUR, Windows, window_distinct_counts
from eventlens.plans.behavior import is_page_view, visits
from eventlens.session import checkpointed


def to_metric(counts: DataFrame, metric: str) -> DataFrame:
    """Label per-window counts as ``pv`` (page views) or ``uv`` (unique visitors)."""
    return counts.select(F.lit(metric).alias("metric"), "window_end", "cnt")


def salted_page_views(behavior: DataFrame, n_salts: int = 10) -> DataFrame:
    """Count page views per hour with a two-stage aggregation over ``n_salts`` salt values.

    Salting distributes the partial counts of a very large scan across tasks. The salt is a hash
    rather than a random number, so a retried task sends each row to the same partition.
    """
    salt = F.pmod(F.xxhash64("seq"), F.lit(n_salts)).alias("salt")
    views = filter_not_null(behavior.filter(is_page_view()), "epoch_s")
    partial_counts = views.groupBy(window_end(), salt).agg(F.count("*").alias("cnt"))
    return to_metric(add_counts(partial_counts.drop("salt")), "pv")


def sliding_visitors(behavior: DataFrame, windows: Windows = LAST_HOUR) -> DataFrame:
    """Compute the exact number of distinct visitors in each sliding window."""
    counts = window_distinct_counts(visits(behavior), [], "user_id", windows)
    return counts.select("window_end", F.col("members").alias("visitors"))


def running_visitors(behavior: DataFrame) -> DataFrame:
    """Return the views that set a new bit in their hour's visitor bitmap, with a running count."""
    first_views = (
        visits(behavior)
        .groupBy(window_end(), "user_id")
        .agg(F.min(F.struct("epoch_s", "seq", "user_id")).alias("view"))
        .withColumn("position", bitmap_position("user_id"))
        .groupBy("window_end", "position")
        .agg(F.min("view").alias("view"))
        .select("window_end", "view.*")
    )
    numbered = (
        Timeline.of(checkpointed(first_views), ["window_end"]).numbered("cnt").rows
    )
    return numbered.select("window_end", "cnt", "seq", "user_id", "epoch_s")


def bitmap_size_audit(
    behavior: DataFrame, sizes_log2: Sequence[int] = (10, 16, 22, 29)
) -> DataFrame:
    """Compute the fraction of visitors lost to hash collisions, per hour and bitmap size."""
    bitmap_size = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("size_log2")
    )
    return (
        visits(behavior)
        .select(window_end(), "user_id")
        .distinct()
        .select(
            "window_end", bitmap_position("user_id", max(sizes_log2)).alias("position")
        )
        .withColumn("size_log2", F.explode(F.lit(list(sizes_log2))))
        .groupBy("window_end", "size_log2", F.col("position") % bitmap_size)
        .agg(F.count("*").alias("visitors"))
        .groupBy("window_end", "size_log2")
        .agg(F.sum("visitors").alias("visitors"), F.count("*").alias("positions"))
        .withColumn(
            "undercount", (F.col("visitors") - F.col("positions")) / F.col("visitors")
        )
    )


def daily_traffic(behavior: DataFrame) -> DataFrame:
    """Count page views, visitors and first-time visitors per day."""
    is_new = F.isnotnull("user_id") & (F.col("day") == F.col("cohort_day"))
    return (
        _daily_views_with_cohort(
            filter_not_null(behavior.filter(is_page_view()), "epoch_s")
        )
        .groupBy("day")
        .agg(
            F.sum("views").alias("page_views"),
            F.count("user_id").alias("visitors"),
            F.count_if(is_new).alias("new_visitors"),
        )
    )


def compute_cohort_retention(behavior: DataFrame) -> DataFrame:
    """Compute daily active visitors and retention rate per first-visit cohort, from day 0."""
    days_later = F.datediff("day", "cohort_day").cast("bigint").alias("days_later")
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_day"))
    return (
        _daily_views_with_cohort(visits(behavior))
        .groupBy("cohort_day", days_later)
        .agg(F.count("*").alias("visitors"))
        .withColumn("share", F.col("visitors") / cohort_size)
    )


def hourly_overview(
    behavior: DataFrame,
    marketing: DataFrame,
    clicks: DataFrame,
    logins: DataFrame,
    orders: DataFrame,
    receipts: DataFrame,
) -> DataFrame:
    """Return one row of summary metrics for each hour that has an event in any of the logs."""

    def to_indicator(events: DataFrame, metric: str, condition: Column) -> DataFrame:
        return filter_not_null(events, "epoch_s").select(
            window_end(), condition.cast("bigint").alias(metric)
        )

    visitor_counts = (
        filter_not_null(behavior, "epoch_s")
        .groupBy(
            window_end(), F.when(is_page_view(), F.col("user_id")).alias("visitor")
        )
        .agg(F.count_if(is_page_view()).alias("page_views"))
        .select(
            "window_end",
            "page_views",
            F.isnotnull("visitor").cast("bigint").alias("visitors"),
        )
    )
    marketing = marketing.withColumn("epoch_s", floor_div("epoch_ms", 1000))
    partial_counts = union_all(
        [
            visitor_counts,
            to_indicator(marketing, "installs", F.col("behavior") == "INSTALL"),
            to_indicator(clicks, "n_ad_clicks", F.lit(True)),
            to_indicator(logins, "failed_logins", F.col("login_state") == "fail"),
            to_indicator(orders, "creates", F.col("event_type") == "create"),
            to_indicator(receipts, "receipts", F.lit(True)),
        ]
    )
    metric_cols = partial_counts.drop("window_end").columns
    return partial_counts.groupBy("window_end").agg(
        *(F.zeroifnull(F.sum(metric)).alias(metric) for metric in metric_cols)
    )


def _daily_views_with_cohort(views: DataFrame) -> DataFrame:
    """Count ``views`` per user and day, adding the user's first day as ``cohort_day``."""
    user_days = views.groupBy("user_id", local_day()).agg(F.count("*").alias("views"))
    return user_days.withColumn(
        "cohort_day", F.min("day").over(Window.partitionBy("user_id"))
    )
