"""Crawler detection based on each user's active hours per day."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import SHOP_ZONE, day_seconds, local_day, window_end
from eventlens.job import Job
from eventlens.operators.rows import filter_not_null
from eventlens.operators.skew import salted_join
from eventlens.plans.behavior import is_page_view
from eventlens.sinks.store import Commit
from eventlens.sources.logs import BEHAVIOR


@dataclass(frozen=True)
class CrawlerTraffic(Job):
    """Separate out views by crawlers: users active in at least min_hours distinct hours of a day.

    Each day is classified independently. Views with a null user ID count as non-crawler traffic.
    Tables: crawlers, kept_views, crawler_views, hours (hourly crawler and non-crawler traffic).
    """

    inputs = (BEHAVIOR,)
    result_table = "hours"

    min_hours: int = 20
    zone: str = SHOP_ZONE

    def prepare(self, behavior: DataFrame) -> DataFrame:
        views = filter_not_null(behavior.filter(is_page_view()), "epoch_s")
        return views.select("*", local_day(zone=self.zone))

    def update(self, df: DataFrame, commit: Commit) -> None:
        n_hours = F.count_distinct(window_end()).alias("n_hours")
        activity = filter_not_null(df, "user_id").groupBy("user_id", "day").agg(n_hours)
        crawlers = commit.table("crawlers", day_seconds())
        crawlers.replace(activity.filter(F.col("n_hours") >= self.min_hours))

        views = commit.cached(
            salted_join(df, crawlers.read(), ["user_id", "day"], "seq", "left")
        )
        is_crawler = F.isnotnull("n_hours")
        for table_name, condition in (
            ("crawler_views", is_crawler),
            ("kept_views", ~is_crawler),
        ):
            commit.table(table_name, "epoch_s").replace(
                views.filter(condition).select(*BEHAVIOR.types)
            )

        user_counts = views.groupBy(window_end(), "user_id", "n_hours").count()
        hourly_traffic = user_counts.groupBy("window_end").agg(
            F.sum(F.when(is_crawler, F.col("count")).otherwise(0)).alias(
                "crawler_views"
            ),
            F.count_if(is_crawler).alias("crawlers"),
            F.sum(F.when(is_crawler, 0).otherwise(F.col("count"))).alias("kept_views"),
            F.count_if(~is_crawler & F.isnotnull("user_id")).alias("kept_visitors"),
        )
        commit.table("hours", "window_end").replace(hourly_traffic)
