"""Ad click reports. A daily cap limits how many of a user's clicks on an ad are accepted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import HOUR, SHOP_ZONE, elapsed_seconds, local_day
from eventlens.operators.joins import as_of_join
from eventlens.operators.rows import filter_not_null, top_n
from eventlens.operators.skew import salted_join
from eventlens.operators.timeline import EVENT_ORDER, Timeline
from eventlens.plans.behavior import is_action

DAILY_CAP = 100
CAP_KEY = ("user_id", "ad_id", "day")

# Message template for blacklist warnings.
BLACKLIST_WARNING = "click over {cap}times."


def with_click_day(clicks: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Drop clicks with a null event time and add the local ``day`` column."""
    return filter_not_null(clicks, "epoch_s").select("*", local_day(zone=zone))


def to_blacklist_warnings(clicks: DataFrame, cap: int) -> DataFrame:
    """Format clicks as blacklist warnings. Expects the first click over the cap for each key."""
    message = F.lit(BLACKLIST_WARNING.format(cap=cap)).alias("warning_msg")
    return clicks.select(*CAP_KEY, "seq", "epoch_s", message)


def blacklist(
    clicks: DataFrame, cap: int = DAILY_CAP, zone: str = SHOP_ZONE
) -> DataFrame:
    """Return a warning for the first click that exceeds ``cap`` per user, ad and day."""
    first_clicks = top_n(
        filter_not_null(with_click_day(clicks, zone), "user_id", "ad_id"),
        CAP_KEY,
        EVENT_ORDER,
        cap + 1,
    )
    return to_blacklist_warnings(first_clicks.filter(F.col("row_num") > cap), cap)


def verdicts(
    clicks: DataFrame, cap: int = DAILY_CAP, zone: str = SHOP_ZONE
) -> DataFrame:
    """Number the clicks per user, ad and day, and flag whether each is within the cap.

    A click with a null user or ad gets a null ``click_no`` and always passes.
    """
    clicks = with_click_day(clicks, zone).select(
        "seq", "user_id", "ad_id", "epoch_s", "day"
    )
    has_user_and_ad = F.isnotnull("user_id") & F.isnotnull("ad_id")
    return (
        Timeline.of(clicks, CAP_KEY)
        .numbered("click_no")
        .rows.withColumn("click_no", F.when(has_user_and_ad, F.col("click_no")))
        .withColumn("passed", F.coalesce(F.col("click_no") <= cap, F.lit(True)))
    )


def daily_click_counts(clicks: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Count clicks per user, ad and day. Null ads are dropped and null users are kept."""
    ad_clicks = filter_not_null(with_click_day(clicks, zone), "ad_id")
    return ad_clicks.groupBy(*CAP_KEY).agg(F.count("*").alias("n_clicks"))


def cap_impact(
    clicks: DataFrame, cap: int = DAILY_CAP, zone: str = SHOP_ZONE
) -> DataFrame:
    """Count billable clicks and clicks dropped by the cap, per ad and day."""
    exceeds_cap = F.isnotnull("user_id") & (F.col("n_clicks") > cap)
    n_dropped = F.sum(F.when(exceeds_cap, F.col("n_clicks") - cap).otherwise(0))
    return (
        daily_click_counts(clicks, zone)
        .groupBy("ad_id", "day")
        .agg(
            F.sum("n_clicks").alias("n_clicks"),
            (F.sum("n_clicks") - n_dropped).alias("billable"),
            n_dropped.alias("dropped"),
            F.count_if(exceeds_cap).alias("blacklisted_users"),
        )
    )


def clicks_with_users_blocked(
    clicks: DataFrame, cap: int = DAILY_CAP, zone: str = SHOP_ZONE
) -> DataFrame:
    """Count clicks per day and province as if exceeding the cap blocked the user for the day.

    The block applies to all ads, starting at the user's first click over the cap.
    """
    sort_key = F.struct(*EVENT_ORDER)
    block_starts = (
        blacklist(clicks, cap, zone)
        .groupBy("user_id", "day")
        .agg(F.min(sort_key).alias("block"))
    )
    is_blocked = F.coalesce(sort_key >= F.col("block"), F.lit(False))
    return (
        salted_join(
            with_click_day(clicks, zone),
            block_starts,
            ["user_id", "day"],
            "seq",
            "left",
        )
        .groupBy("day", "province")
        .agg(
            F.count_if(~is_blocked).alias("passed"),
            F.count_if(is_blocked).alias("blocked"),
        )
    )


def preferences_by_province(clicks: DataFrame, n: int = 5) -> DataFrame:
    """Return each province's top ``n`` ads by distinct users, with provincial share and lift."""
    grouped_clicks = filter_not_null(clicks, "province", "ad_id", "user_id").groupBy(
        "province", "ad_id"
    )
    clickers = grouped_clicks.agg(F.count_distinct("user_id").alias("clickers"))
    share = F.col("clickers") / F.col("in_province")
    overall_share = F.col("of_ad") / clickers.agg(F.sum("clickers")).scalar()
    return (
        top_n(clickers, ["province"], [F.desc("clickers"), "ad_id"], n)
        .join(
            clickers.groupBy("province").agg(F.sum("clickers").alias("in_province")),
            "province",
        )
        .join(clickers.groupBy("ad_id").agg(F.sum("clickers").alias("of_ad")), "ad_id")
        .withColumns({"share": share, "lift": share / overall_share})
        .select("province", "row_num", "ad_id", "clickers", "share", "lift")
    )


def purchase_attribution(
    behavior: DataFrame, clicks: DataFrame, lookback_s: int = HOUR
) -> DataFrame:
    """Attribute each purchase to the buyer's last ad click within ``lookback_s``, if any."""
    purchases = filter_not_null(behavior.filter(is_action("buy")), "user_id", "epoch_s")
    purchases = purchases.select("seq", "user_id", "item_id", "epoch_s")
    ad_clicks = filter_not_null(clicks, "ad_id").select(
        "user_id", "seq", "epoch_s", "ad_id"
    )
    delay_s = elapsed_seconds("before.epoch_s", "epoch_s")
    attribution = {
        "click_seq": F.col("before.seq"),
        "ad_id": F.col("before.ad_id"),
        "delay_s": delay_s,
    }
    return as_of_join(purchases, ad_clicks, "user_id", F.col("epoch_s")).select(
        *purchases.columns,
        *(
            F.when(delay_s <= lookback_s, value).alias(name)
            for name, value in attribution.items()
        ),
    )
