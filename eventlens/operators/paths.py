"""Mining of frequent contiguous paths of any length, in O(log length) passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.rows import union_all
from eventlens.operators.skew import salted_join
from eventlens.session import checkpointed

_STEP_KEY = ["trail", "step_no"]


def mine_frequent_paths(steps: DataFrame, min_trails: int) -> DataFrame:
    """Return each ``path`` (array of consecutive items) with support ``n_trails`` >= ``min_trails``.

    ``steps`` has a ``trail`` (sequence id), a gapless ``step_no`` and an ``item``. Every subpath of
    a frequent path is frequent, so only the longest frequent path starting at each position is
    kept. Each pass doubles it by appending the path that starts where it ends. No sequence is ever
    collected into a single task.
    """
    candidates = steps.select(*_STEP_KEY, F.array("item").alias("path"))
    longest = candidates.filter(F.lit(False))
    frequent_paths = []
    length = 0
    while not frequent_paths or not candidates.isEmpty():
        new_lengths = F.explode(F.sequence(F.lit(length + 1), F.size("path")))
        prefixes = candidates.withColumn("n", new_lengths).select(
            *_STEP_KEY,
            F.slice("path", 1, F.col("n")).alias("path"),
            F.xxhash64(*_STEP_KEY).alias("draw")
        )
        counts = prefixes.groupBy("path").agg(
            F.count_distinct("trail").alias("n_trails")
        )
        frequent_paths.append(
            checkpointed(counts.filter(F.col("n_trails") >= min_trails))
        )
        extended = salted_join(
            prefixes, frequent_paths[-1], ["path"], "draw", "left_semi"
        ).drop("draw")
        longest = (
            longest.unionByName(extended)
            .groupBy(*_STEP_KEY)
            .agg(F.max("path").alias("path"))
        )
        longest = checkpointed(longest)
        length = max(2 * length, 1)

        suffixes = longest.select("trail", F.col("step_no") - length, "path").toDF(
            *_STEP_KEY, "tail"
        )
        doubled = longest.filter(F.size("path") == length).join(suffixes, _STEP_KEY)
        candidates = checkpointed(
            doubled.select(*_STEP_KEY, F.concat("path", "tail").alias("path"))
        )
    return union_all(frequent_paths)
