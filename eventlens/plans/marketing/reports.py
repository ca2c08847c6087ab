"""Funnel and conversion reports by marketing channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import equals_ignore_case
from eventlens.functions.time import floor_div, saturating_add_seconds
from eventlens.operators.rows import filter_not_null
from eventlens.operators.skew import salted_join
from eventlens.plans.behavior import is_action

# Maps each funnel metric to the behavior it counts.
FUNNEL_STEPS = {
    "clickers": "CLICK",
    "downloaders": "DOWNLOAD",
    "installers": "INSTALL",
    "uninstallers": "UNINSTALL",
}
TOTAL = "total"


def build_funnel(marketing: DataFrame) -> DataFrame:
    """Compute distinct users at each funnel step and the install rate, per channel and overall."""
    step_flags = {
        metric: equals_ignore_case("behavior", step)
        for metric, step in FUNNEL_STEPS.items()
    }
    return (
        filter_not_null(marketing, "user_id")
        .withColumns(step_flags)
        .withColumn("is_total", F.explode(F.lit([False, True])))
        .withColumn(
            "channel", F.when(F.col("is_total"), TOTAL).otherwise(F.col("channel"))
        )
        .groupBy("is_total", "channel", "user_id")
        .agg(*(F.bool_or(metric).alias(metric) for metric in FUNNEL_STEPS))
        .groupBy("is_total", "channel")
        .agg(*(F.count_if(metric).alias(metric) for metric in FUNNEL_STEPS))
        .withColumn("install_rate", F.try_divide("installers", "clickers"))
    )


def channel_buyers(marketing: DataFrame, behavior: DataFrame) -> DataFrame:
    """Count installers, post-install buyers and their purchases by first-install channel."""
    is_install = equals_ignore_case("behavior", "INSTALL")
    installs = filter_not_null(marketing.filter(is_install), "user_id", "epoch_ms")
    first_installs = installs.groupBy("user_id").agg(
        F.min(F.struct("epoch_ms", F.isnull("channel"), "channel")).alias("install")
    )
    purchases = salted_join(
        behavior.filter(is_action("buy")), first_installs, ["user_id"], "seq"
    )
    is_after_install = F.col("epoch_s") > floor_div(
        saturating_add_seconds("install.epoch_ms", -1), 1000
    )
    buyers = purchases.filter(is_after_install).groupBy("user_id").count()
    return (
        first_installs.join(buyers, "user_id", "left")
        .groupBy("install.channel")
        .agg(
            F.count("*").alias("installers"),
            F.count("count").alias("buyers"),
            F.zeroifnull(F.sum("count")).alias("buys"),
        )
    )
