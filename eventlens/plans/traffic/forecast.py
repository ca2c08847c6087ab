"""A day-ahead forecast of each category's hourly page views.

The forecast blends two estimates: the category's median count for the hour, and its median daily
total distributed by the site-wide hourly profile. Higher-traffic categories give more weight to
their own hourly medians. Medians are taken over all earlier days, weighted by recency, and keep
outliers such as flash sales from carrying into the forecast.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import DAY, HOUR, floor_div, local_day, local_seconds
from eventlens.job import Job
from eventlens.operators.rows import filter_not_null
from eventlens.plans.behavior import is_page_view
from eventlens.sinks.store import Commit
from eventlens.sources.logs import BEHAVIOR

_HOURS = range(24)

# Daily view count at which the category and site-wide hourly profiles have equal weight.
_EVEN_BLEND_VIEWS = 5000
_NEWEST_DAY_WEIGHT = 1000


def hourly_views(behavior: DataFrame) -> DataFrame:
    """Count ``views`` per category, local ``day_no`` and ``hour`` of the day."""
    local_s = local_seconds("epoch_s")
    hour = floor_div(F.pmod(local_s, F.lit(DAY)), HOUR).cast("int").alias("hour")
    views = filter_not_null(
        behavior.filter(is_page_view() & local_day().isNotNull()), "category_id"
    )
    return views.groupBy(
        "category_id", floor_div(local_s, DAY).alias("day_no"), hour
    ).agg(F.count("*").alias("views"))


def fit_hourly_seasonality(
    history: DataFrame, train_days: list[int], half_weight_days: int
) -> DataFrame:
    """Fit a ``forecast`` per category and hour, using the ``train_days`` of ``history``."""
    age_days = max(train_days, default=0) - F.col("day_no")
    recency_weight = F.ceil(
        _NEWEST_DAY_WEIGHT * half_weight_days / (half_weight_days + age_days)
    )
    dense_history = (
        history.select("category_id")
        .distinct()
        .withColumn("day_no", F.explode(F.lit(train_days).cast("array<bigint>")))
        .withColumn("hour", F.explode(F.lit(list(_HOURS))))
        .join(history, ["category_id", "day_no", "hour"], "left")
        .fillna(0, "views")
    )

    def compute_weighted_median(output_col: str, *keys: str) -> DataFrame:
        daily = dense_history.groupBy(*keys, "day_no").agg(
            F.sum("views").alias("views")
        )
        return daily.groupBy(*keys).agg(
            F.percentile("views", 0.5, recency_weight).alias(output_col)
        )

    global_medians = dict(compute_weighted_median("views", "hour").collect())
    global_profile = F.lit(
        [
            global_medians.get(hour, 0.0) / (sum(global_medians.values()) or 1)
            for hour in _HOURS
        ]
    )
    category_weight = F.col("daily") / (F.col("daily") + _EVEN_BLEND_VIEWS)
    profile_estimate = F.col("daily") * F.get(global_profile, "hour")
    forecast = category_weight * F.col("own") + (1 - category_weight) * profile_estimate
    return (
        compute_weighted_median("own", "category_id", "hour")
        .join(compute_weighted_median("daily", "category_id"), "category_id")
        .select("category_id", "hour", forecast.alias("forecast"))
    )


@dataclass(frozen=True)
class TrafficForecast(Job):
    """Forecast the log's last day from the preceding days and report the mean absolute error.

    Training uses all earlier days. A day half_weight_days old has half the weight of the newest.
    Tables: forecasts, rhythms (the model), quality (vs. a naive previous-day baseline).
    """

    inputs = (BEHAVIOR,)
    result_table = "forecasts"
    report_table = "quality"

    half_weight_days: int = 14

    def update(self, df: DataFrame, commit: Commit) -> None:
        hourly = commit.cached(hourly_views(df))
        *train_days, test_day = sorted(
            hourly.agg(F.collect_set("day_no")).first()[0]
        ) or [0]
        history = hourly.filter(F.col("day_no") < test_day)
        seasonality = commit.table("rhythms")
        seasonality.replace(
            fit_hourly_seasonality(history, train_days, self.half_weight_days)
        )

        evaluation = seasonality.read()
        for col_name, day_no in (("actual", test_day), ("day_before", test_day - 1)):
            counts = hourly.filter(F.col("day_no") == day_no).withColumnRenamed(
                "views", col_name
            )
            evaluation = evaluation.join(
                counts.drop("day_no"), ["category_id", "hour"], "left"
            )
        evaluation = commit.cached(evaluation.fillna(0, ["actual", "day_before"]))

        local_end = (F.col("hour").cast("bigint") + 1) * HOUR + test_day * DAY
        hour_end = (local_end - local_seconds(F.lit(0))).alias("window_end")
        commit.table("forecasts").replace(
            evaluation.select("category_id", hour_end, "forecast", "actual")
        )
        commit.table("quality").replace(
            evaluation.agg(
                F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("error"),
                F.avg(F.abs(F.col("day_before") - F.col("actual"))).alias(
                    "baseline_error"
                ),
            )
        )
