"""Predict each known shopper's probability of buying on a given day with logistic regression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import local_day
from eventlens.job import Job
from eventlens.operators.rows import filter_not_null
from eventlens.plans.behavior import ACTIONS, action_counts
from eventlens.sinks.store import Commit, Store
from eventlens.sources.logs import BEHAVIOR

FEATURES = (
    *(f"past_{action}" for action in ACTIONS),
    "active_days",
    "days_away",
    "days_known",
)


def daily_activity(events: DataFrame) -> DataFrame:
    """Count actions per user and ``day_no``."""
    return events.groupBy("user_id", "day_no").agg(*action_counts())


def examples(activity: DataFrame, target_days: Sequence[int]) -> DataFrame:
    """Build ``features`` from prior days and a ``bought`` label per ``target_day`` and known user."""
    is_past = F.col("day_no") < F.col("target_day")
    days_ago = F.when(is_past, F.col("target_day").cast("bigint") - F.col("day_no"))
    return (
        activity.withColumn("target_day", F.explode(F.lit(list(target_days))))
        .filter(F.col("day_no") <= F.col("target_day"))
        .groupBy("user_id", "target_day")
        .agg(
            *(
                F.sum(F.when(is_past, F.col(action))).alias(f"past_{action}")
                for action in ACTIONS
            ),
            F.count_if(is_past).alias("active_days"),
            F.min(days_ago).alias("days_away"),
            F.max(days_ago).alias("days_known"),
            F.bool_or(~is_past & (F.col("buys") > 0)).alias("bought"),
        )
        .filter(F.col("active_days") > 0)
        .withColumn("features", array_to_vector(F.array(*map(F.log1p, FEATURES))))
    )


def build_midpoint_split_examples(history: DataFrame) -> DataFrame:
    """Build examples by splitting at the median event time, with the later half as the target day."""
    median_s = history.agg(F.percentile_approx("epoch_s", 0.5)).first()[0]
    split_events = history.withColumn(
        "day_no", (F.col("epoch_s") > median_s).cast("int")
    )
    return examples(daily_activity(split_events), [1])


def train_model(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression model, or return None if either class is missing."""
    if not _count_minority_class(labelled):
        return None
    train_df = labelled.select(
        "features", F.col("bought").cast("double").alias("label")
    )
    return LogisticRegression(regParam=1e-3, tol=1e-5).fit(train_df)


def score(model: LogisticRegressionModel | None, df: DataFrame) -> DataFrame:
    """Add the purchase probability as ``score`` to the output of ``examples``.

    Without a model, fall back to a Poisson estimate from each user's past daily purchase rate.
    """
    if model is None:
        return df.withColumn(
            "score", 1 - F.exp(-F.col("past_buys") / F.col("days_known"))
        )
    weights = zip(FEATURES, model.coefficients.toArray().tolist())
    log_odds = model.intercept + sum(
        F.log1p(feature) * weight for feature, weight in weights
    )
    return df.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def load_model(store: Store) -> LogisticRegressionModel:
    """Load the model most recently saved by ``PurchasePropensity``."""
    return LogisticRegressionModel.load((store.root / store.notes["model"]).path)


@dataclass(frozen=True)
class PurchasePropensity(Job):
    """Score each known shopper for the log's last day, using a model trained on earlier days.

    Each of the preceding training_days days yields one labelled example per previously seen user.
    This only limits the training set size: features still cover the user's full prior history.
    A single day of history has no next day to supply labels, so it is split in half instead.
    Tables: scores, quality (with ranking by past purchases as the baseline). The model is saved
    alongside them.
    """

    inputs = (BEHAVIOR,)
    result_table = "scores"
    report_table = "quality"

    training_days: int = 3

    def prepare(self, behavior: DataFrame) -> DataFrame:
        events = filter_not_null(behavior, "user_id", "epoch_s")
        return filter_not_null(
            events.withColumn("day_no", F.unix_date(local_day())), "day_no"
        )

    def update(self, events: DataFrame, commit: Commit) -> None:
        activity = commit.cached(daily_activity(events))
        days = sorted(activity.agg(F.collect_set("day_no")).first()[0]) or [0]
        labelled = commit.cached(examples(activity, days[-self.training_days - 1 :]))
        is_test = F.col("target_day") == days[-1]

        train_df = labelled.filter(~is_test)
        if len(days) == 2:
            train_df = commit.cached(
                build_midpoint_split_examples(events.filter(F.col("day_no") == days[0]))
            )
        if model := train_model(train_df):
            commit.notes["model"] = commit.new_folder("model")
            model.save((commit.root / commit.notes["model"]).path)
        scores_table = commit.table("scores")
        predictions = score(model, labelled.filter(is_test))
        scores_table.replace(
            predictions.select("user_id", "past_buys", "score", "bought")
        )
        commit.table("quality").replace(_evaluate_scores(scores_table.read()))


def _count_minority_class(labelled: DataFrame) -> int:
    return min(labelled.agg(F.count_if("bought"), F.count_if(~F.col("bought"))).first())


def _evaluate_scores(scores: DataFrame) -> DataFrame:
    numeric_scores = scores.select(
        *(F.col(name).cast("double") for name in scores.columns)
    )

    def compute_auc(prediction_col: str) -> float:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=prediction_col, labelCol="bought"
        )
        return evaluator.evaluate(numeric_scores)

    return numeric_scores.agg(
        F.lit(compute_auc("score")).alias("auc"),
        F.lit(compute_auc("past_buys")).alias("baseline_auc"),
        F.avg("score").alias("mean_score"),
        F.avg("bought").alias("share_bought"),
    )
