"""Common DataFrame helpers shared across jobs."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.skew import salted_join


def filter_not_null(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a null in ``required_cols``. Unlike ``dropna``, this allows filter pushdown."""
    return df.filter(reduce(operator.and_, map(F.isnotnull, required_cols)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salted: bool = False
) -> DataFrame:
    """Return the ``left`` rows that match ``right`` on ``keys``, treating nulls as equal.

    For skewed data, set ``salted`` to scan ``left`` eagerly and salt its hot keys.
    """
    return _join_on_keys(left, right, keys, "left_semi", salted)


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salted: bool = False
) -> DataFrame:
    """Return the ``left`` rows that ``null_safe_semi_join`` excludes."""
    return _join_on_keys(left, right, keys, "left_anti", salted)


def sums(*measures: str) -> list[Column]:
    """Return a sum expression for each measure, aliased to its column name."""
    return [F.sum(measure).alias(measure) for measure in measures]


def add_counts(counts: DataFrame) -> DataFrame:
    """Sum ``cnt`` grouped by all other columns, dropping groups that sum to zero."""
    keys = [name for name in counts.columns if name != "cnt"]
    return counts.groupBy(*keys).agg(*sums("cnt")).filter(F.col("cnt") != 0)


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two row sets: ``is_add`` is true for rows only in ``new``, false if only in ``old``."""
    deltas = new.withColumn("_sign", F.lit(1)).unionByName(
        old.withColumn("_sign", F.lit(-1))
    )
    return net_changes(deltas)


def net_changes(deltas: DataFrame) -> DataFrame:
    """Return rows with a nonzero net ``_sign``, with ``is_add`` true where it is positive."""
    keys = deltas.drop("_sign").columns
    net = (
        deltas.groupBy(*keys)
        .agg(F.sum("_sign").alias("_sign"))
        .filter(F.col("_sign") != 0)
    )
    return net.select(*keys, (F.col("_sign") > 0).alias("is_add"))


def top_n(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 as ``row_num``.

    Each task keeps only its local top ``n`` rows per group before the shuffle, so large groups don't
    cause skew. Spark does this up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    row_num = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_df = df.withColumn("row_num", row_num).filter(F.col("row_num") <= n)
    return top_df.withColumn("row_num", F.col("row_num").cast("bigint"))


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, salted: bool
) -> DataFrame:
    join_key = F.struct(*keys).alias("_key")
    keyed_left = left.select("*", join_key)
    right_keys = right.select(join_key)
    if not salted:
        return keyed_left.join(right_keys, "_key", how).drop("_key")
    keyed_left = keyed_left.withColumn("_row", F.xxhash64(*left.columns))
    return salted_join(keyed_left, right_keys, ["_key"], "_row", how).drop(
        "_key", "_row"
    )
