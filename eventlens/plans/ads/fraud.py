"""Click fraud scoring: how far a user's daily click activity exceeds the baseline.

The baseline is the median and upper spread (p90 - p50) of each log-transformed signal, fitted on
user-days within the cap. Using medians keeps fraud in the training data from skewing the baseline.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import MINUTE, floor_div, local_day
from eventlens.job import Job
from eventlens.operators.rows import filter_not_null, union_all
from eventlens.plans.ads.reports import DAILY_CAP, with_click_day
from eventlens.sinks.store import Commit
from eventlens.sources.logs import AD_CLICKS, BEHAVIOR

SIGNALS = (
    "n_clicks",
    "top_ad_clicks",
    "top_minute_clicks",
    "n_provinces",
    "clicks_per_action",
)

# Lower bound on the spread. Most users click once or twice, so some signals have zero spread.
_MIN_SPREAD = 0.35


def compute_click_signals(clicks: DataFrame, behavior: DataFrame) -> DataFrame:
    """Compute ``SIGNALS`` for each user-day with a click. Each ``behavior`` row is one action."""
    dimensions = {
        "ad": F.col("ad_id"),
        "minute": floor_div("epoch_s", MINUTE),
        "province": F.xxhash64("province"),
    }
    dimension_map = F.map_from_arrays(
        F.lit(list(dimensions)), F.array(*dimensions.values())
    )
    unpivoted = union_all(
        [
            filter_not_null(with_click_day(clicks), "user_id").select(
                "user_id", "day", F.explode(dimension_map).alias("facet", "value")
            ),
            filter_not_null(behavior, "user_id", "epoch_s").select(
                "user_id", local_day(), F.lit("action").alias("facet")
            ),
        ]
    )
    counts = {
        name: F.when(F.col("facet") == name, F.col("count"))
        for name in [*dimensions, "action"]
    }
    n_clicks = F.sum(counts["ad"])
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("user_id", "day")
        .agg(
            n_clicks.alias("n_clicks"),
            F.max(counts["ad"]).alias("top_ad_clicks"),
            F.max(counts["minute"]).alias("top_minute_clicks"),
            F.count(counts["province"]).alias("n_provinces"),
            (n_clicks / (1 + F.zeroifnull(F.sum(counts["action"])))).alias(
                "clicks_per_action"
            ),
        )
        .filter(F.isnotnull("n_clicks"))
    )


def fit_baseline(signals: DataFrame) -> DataFrame:
    """Fit the baseline model: the ``median`` and ``spread`` of each log-transformed ``signal``."""
    quantiles = signals.agg(
        *(
            F.percentile_approx(F.log1p(signal), [0.5, 0.9]).alias(signal)
            for signal in SIGNALS
        )
    )
    median = F.col("quantiles")[0]
    p90 = F.col("quantiles")[1]
    return quantiles.unpivot([], list(SIGNALS), "signal", "quantiles").select(
        "signal",
        F.zeroifnull(median).alias("median"),
        F.greatest(p90 - median, F.lit(_MIN_SPREAD)).alias("spread"),
    )


def score(signals: DataFrame, model: DataFrame) -> DataFrame:
    """Add the anomaly ``score`` and its largest contributor, ``main_signal``.

    The score is the root mean square of the signals' robust z-scores, each floored at zero.
    """
    z_scores = {
        signal: F.greatest((F.log1p(signal) - median) / spread, F.lit(0.0))
        for signal, median, spread in model.collect()
    }
    top_signal = F.greatest(
        *(
            F.struct(z.alias("z"), F.lit(signal).alias("signal"))
            for signal, z in z_scores.items()
        )
    )
    return signals.withColumns(
        {
            "score": F.sqrt(sum(z * z for z in z_scores.values()) / len(z_scores)),
            "main_signal": F.when(top_signal["z"] > 0, top_signal["signal"]),
        }
    )


@dataclass(frozen=True)
class ClickFraudScores(Job):
    """Score each user and day, and flag the high scores that the cap wouldn't have caught.

    Tables: scores, model.
    """

    inputs = (AD_CLICKS, BEHAVIOR)
    result_table = "scores"

    cap: int = DAILY_CAP
    suspect_score: float = 2.0

    def prepare(self, clicks: DataFrame, behavior: DataFrame) -> DataFrame:
        return compute_click_signals(clicks, behavior)

    def update(self, rows: DataFrame, commit: Commit) -> None:
        signals = commit.cached(
            rows.withColumn("is_over_cap", F.col("top_ad_clicks") > self.cap)
        )
        model = commit.table("model")
        model.replace(fit_baseline(signals.filter(~F.col("is_over_cap"))))
        is_suspect = ~F.col("is_over_cap") & (F.col("score") >= self.suspect_score)
        scores = score(signals, model.read()).withColumn("is_suspect", is_suspect)
        commit.table("scores").replace(scores)
