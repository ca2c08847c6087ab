"""Hot key detection and salted joins. A hot key has too many rows for a single task.

Detection only affects how work is distributed. It never drops rows or changes results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import get_shuffle_partitions

# Session config key for the row count below which a key is never considered hot.
MIN_PART_ROWS = "spark.eventlens.minPartRows"

_DEFAULT_MIN_PART_ROWS = 20_000
_PARTS_PER_SHUFFLE_PARTITION = 4
_MAX_PARTS = 1 << 16
_PROBES_PER_PART = 32
_SALTS_PER_CUT = 4


@dataclass(frozen=True)
class HotKeySplits:
    """Split points that divide hot keys into task-sized sub-partitions (parts).

    ``cuts`` holds the split points as sorted, JSON-encoded values of ``position``. There are a few
    per shuffle partition, regardless of data size. ``most_cuts`` is the number for the hottest key.
    """

    is_hot: Column
    position: Column
    cuts: Sequence[str]
    most_cuts: int

    def with_part(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add each hot row's sub-partition index: the number of split points at or before it.

        Uses a binary search that computes one bit of the index per step.
        """
        position_type = rows.select(self.position).dtypes[0][1]
        position = F.when(self.is_hot, self.position.cast(position_type))
        rows = rows.withColumns({output_col: F.lit(0), "_position": position})
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = ",".join(self.cuts[(1 << bit) - 1 :: 2 << bit])
            midpoint = F.get(
                F.from_json(F.lit(f"[{midpoints}]"), f"array<{position_type}>"),
                output_col,
            )
            next_bit = F.when(F.col("_position") >= midpoint, 1).otherwise(0)
            rows = rows.withColumn(
                output_col, F.shiftleft(output_col, 1).bitwiseOR(next_bit)
            )
        return rows.drop("_position")


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n_rows: int | None = None,
    n_largest: int | None = None,
) -> HotKeySplits | None:
    """Return the split points for the hot keys, or None if no key is hot.

    Counts ``rows``, then samples a fixed number per sub-partition. Pass ``n_rows`` to skip the
    count. Pass ``n_largest``, the largest key's row count, to skip sampling unless that key needs
    splitting.
    """
    if n_rows is None:
        n_rows = rows.count()
    n_parts = min(
        _PARTS_PER_SHUFFLE_PARTITION * get_shuffle_partitions(rows), _MAX_PARTS
    )
    min_part_rows = int(
        rows.sparkSession.conf.get(MIN_PART_ROWS, str(_DEFAULT_MIN_PART_ROWS))
    )
    rows_per_part = max(min_part_rows if keys else 1, math.ceil(n_rows / n_parts))
    if (n_rows if n_largest is None else n_largest) <= rows_per_part:
        return None

    key_hash = F.xxhash64(F.lit(0), *keys)
    position = F.struct(key_hash.alias("key_hash"), *order)
    stride = min(_PROBES_PER_PART, rows_per_part)
    sample_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    splits_json = F.transform(
        F.sort_array(F.collect_list(position)), lambda point: F.to_json(point)
    )
    split_points, hot_hashes, max_samples = (
        rows.select(*keys, *order)
        .sample(stride / rows_per_part, seed=0)
        .withColumn("_probe_no", sample_num)
        .filter(F.col("_probe_no") % stride == 0)
        .agg(splits_json, F.collect_set(key_hash), F.max("_probe_no"))
        .first()
    )
    if not split_points:
        return None
    return HotKeySplits(
        key_hash.isin(hot_hashes), position, split_points, max_samples // stride
    )


class Salting:
    """Salted joins that distribute a hot key's rows by the hash of ``salt_by``.

    Hot keys are detected once, by eagerly reading ``rows``, and can be reused for any DataFrame
    with a similar key distribution. Spark's built-in skew join optimization doesn't apply when one
    side is aggregated by the join keys.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], salt_by: str):
        self._keys = [*keys]
        self._spread_by = salt_by
        self._hot = find_hot_keys(rows, keys, [salt_by])

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner or any left join, replicating a hot key's few ``lookup`` rows per salt."""
        if self._hot is None:
            return rows.join(lookup, self._keys, how)
        n_salts = F.when(
            self._hot.is_hot, _SALTS_PER_CUT * self._hot.most_cuts
        ).otherwise(1)
        salted = rows.withColumn("_salt", F.pmod(F.xxhash64(self._spread_by), n_salts))
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a one-off salted join. See ``Salting``."""
    return Salting(rows, keys, salt_by).join(rows, lookup, how)


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on either or both sides.

    Each hot key is salted over a square grid. A left row is replicated across one grid row and a
    right row across one grid column, each chosen by hashing all its values, so every pair matches
    in exactly one cell.
    """
    sides = [
        side.select(*keys, F.xxhash64(*side.columns).alias("_draw"))
        for side in (left, right)
    ]
    splits = find_hot_keys(sides[0].union(sides[1]).dropna(), keys, ["_draw"])
    if splits is None:
        return left.join(right, [*keys])
    grid_size = F.when(
        splits.is_hot, math.isqrt(_SALTS_PER_CUT * splits.most_cuts) + 1
    ).otherwise(1)

    def add_salts(rows: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        rows = rows.withColumn(
            hash_col, F.pmod(F.xxhash64(*rows.columns), grid_size).cast("int")
        )
        return rows.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), grid_size - 1))
        )

    salted_left = add_salts(left, "_line", "_column")
    salted_right = add_salts(right, "_column", "_line")
    return salted_left.join(salted_right, [*keys, "_line", "_column"]).drop(
        "_line", "_column"
    )


def with_group_total(
    rows: DataFrame, key: str, agg_expr: Column, salt_by: str
) -> DataFrame:
    """Add a per-key aggregate to every row, without shuffling a hot key into a single task."""
    return salted_join(rows, rows.groupBy(key).agg(agg_expr), [key], salt_by)
