"""Temporal joins of two event logs on a join key. Both inputs need ``epoch_s`` and ``seq``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div, saturating_add_seconds
from eventlens.operators.rows import filter_not_null, union_all
from eventlens.operators.skew import grid_join
from eventlens.operators.timeline import (
    Timeline,
    preceding_max,
    previous_non_null,
    total,
    next_non_null,
)

_BUCKET_WIDTH_IN_RANGES = 2


@dataclass(frozen=True)
class Tolerance:
    """Inclusive time bounds for a match: ``before_s`` before to ``after_s`` after the left row."""

    before_s: int
    after_s: int

    def __post_init__(self):
        if self.before_s < 0 or self.after_s < 0:
            raise ValueError("a tolerance can't be negative")

    @property
    def reach_s(self) -> int:
        return max(self.before_s, self.after_s)

    @property
    def mirrored(self) -> "Tolerance":
        """The equivalent tolerance with the left and right sides swapped."""
        return Tolerance(self.after_s, self.before_s)

    def fits(self, left_s: Column, right_s: Column) -> Column:
        return F.try_subtract(right_s, left_s).between(-self.before_s, self.after_s)


def interval_join(
    left: DataFrame, right: DataFrame, key: str, tolerance: Tolerance
) -> DataFrame:
    """Join on ``key`` within ``tolerance``, returning each pair as structs ``left`` and ``right``.

    Rows are joined on the key and a short time bucket, so a constantly active key is distributed
    across all tasks and only rows close in time are compared. A burst for one key within a bucket
    is split further, on whichever side is skewed.
    """
    width_s = _BUCKET_WIDTH_IN_RANGES * (tolerance.before_s + tolerance.after_s + 1)

    def to_bucket(offset_s: int) -> Column:
        return floor_div(saturating_add_seconds("epoch_s", offset_s), width_s)

    buckets = F.explode(
        F.sequence(to_bucket(-tolerance.before_s), to_bucket(tolerance.after_s))
    )
    left_bucketed = left.select(
        key, buckets.alias("_bucket"), _pack_non_key_columns(left, key, "left")
    )
    right_bucketed = right.select(
        key, to_bucket(0).alias("_bucket"), _pack_non_key_columns(right, key, "right")
    )
    in_range = tolerance.fits(F.col("left.epoch_s"), F.col("right.epoch_s"))
    return (
        grid_join(left_bucketed, right_bucketed, [key, "_bucket"])
        .filter(in_range)
        .drop("_bucket")
    )


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, as_of_s: Column
) -> DataFrame:
    """Add to each left row the nearest right rows for its key around ``as_of_s``, as structs.

    ``before`` is the last row at or before that time and ``after`` is the first row after it. Both
    logs are sorted together, so no pairs are generated, and an unused direction is not computed.
    """
    packed_right = filter_not_null(right, key, "epoch_s").select(
        key,
        "seq",
        F.col("epoch_s").alias("_at"),
        _pack_non_key_columns(right, key, "_right"),
    )
    combined = union_all(
        [
            left.withColumns({"_at": as_of_s, "_is_left": F.lit(True)}),
            packed_right.withColumn("_is_left", F.lit(False)),
        ]
    )
    timeline = Timeline.of(combined, [key], ["_at", "_is_left", "seq"])
    df = timeline.scan(
        before=previous_non_null(F.col("_right")), after=next_non_null(F.col("_right"))
    ).rows
    return df.filter("_is_left").select(*left.columns, "before", "after")


def with_first_match(
    left: DataFrame, right: DataFrame, key: str, tolerance: Tolerance
) -> DataFrame:
    """Add each left row's first matching right row as the struct ``fit``, or null if unmatched."""
    joined = as_of_join(
        left, right, key, saturating_add_seconds("epoch_s", -tolerance.before_s - 1)
    )
    first_match = F.when(
        tolerance.fits(F.col("epoch_s"), F.col("after.epoch_s")), F.col("after")
    )
    return joined.select(*left.columns, first_match.alias("fit"))


def interval_anti_join(
    left: DataFrame, right: DataFrame, key: str, tolerance: Tolerance
) -> DataFrame:
    """Return the left rows that have no matching right row within ``tolerance``."""
    return (
        with_first_match(left, right, key, tolerance)
        .filter(F.isnull("fit"))
        .drop("fit")
    )


def match_one_to_one(
    left: DataFrame, right: DataFrame, key: str, tolerance: Tolerance
) -> DataFrame:
    """Match rows one to one, returning ``key`` and structs ``left`` and ``right`` (one may be null).

    Each key's rows are sorted by time, with left rows first on ties. An unmatched row is greedily
    paired with the next row if that row is from the other side and within ``tolerance``. In a chain
    of such rows, the first pairs with the second, the third with the fourth and so on, so the
    parity of a row's position in its chain determines its match.
    """
    combined = union_all(
        side.select(
            key,
            "epoch_s",
            "seq",
            F.lit(name).alias("_side"),
            _pack_non_key_columns(side, key, name),
        )
        for name, side in (("left", left), ("right", right))
    )
    timeline = Timeline.of(combined, [key], ["epoch_s", "_side", "seq"]).scan(
        _next=next_non_null(F.struct("left", "right")), _index=total(F.lit(1))
    )
    pair = {side: F.coalesce(side, f"_next.{side}") for side in ("left", "right")}
    in_range = tolerance.fits(pair["left"]["epoch_s"], pair["right"]["epoch_s"])
    matches_next = F.coalesce(F.isnotnull(key) & in_range, F.lit(False))
    df = timeline.scan(
        _chain_start=preceding_max(F.when(~matches_next, F.col("_index") + 1))
    ).rows
    is_even_offset = (F.col("_index") - F.zeroifnull("_chain_start")).bitwiseAND(1) == 0
    return df.filter(is_even_offset).select(
        key,
        *(
            F.when(matches_next, pair[side]).otherwise(F.col(side)).alias(side)
            for side in pair
        ),
    )


def _pack_non_key_columns(df: DataFrame, key: str, name: str) -> Column:
    return F.struct(*df.drop(key).columns).alias(name)
