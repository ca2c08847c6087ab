"""Skew-tolerant window functions over the ordered rows of each key.

A plain ``Window.partitionBy(key)`` sorts all rows of a key in one task. A ``Timeline``
range-partitions hot keys into consecutive sub-partitions (parts). The window function runs within
each one, and one summary row per sub-partition (the carry) propagates the result between them.
Split points only affect task balance, never results. Other keys use a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.rows import top_n
from eventlens.operators.skew import find_hot_keys

EVENT_ORDER = ("epoch_s", "seq")

_HOT, _PART = "_hot", "_part"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over all preceding rows, or all following rows.

    ``over_rows`` aggregates sorted values. ``over_part`` computes the same aggregate for a whole
    sub-partition from unsorted values and their positions. ``with_carry`` merges a row's result
    within its sub-partition with the result carried over from the others.
    """

    value: Column
    over_rows: Callable[[Column], Column]
    over_part: Callable[[Column, Column], Column]
    with_carry: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def fold(
        self, value: Column, partition: Sequence[str], order: Sequence[str]
    ) -> Column:
        sort_cols = map(F.desc if self.looks_ahead else F.asc, order)
        window_spec = Window.partitionBy(*partition).orderBy(*sort_cols)
        return self.over_rows(value).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )


def previous_non_null(value: Column) -> RunningAggregate:
    """Find the last non-null ``value`` before each row."""
    return RunningAggregate(value, _last_non_null, _last_non_null_by, F.coalesce)


def next_non_null(value: Column) -> RunningAggregate:
    """Find the first non-null ``value`` after each row."""
    return RunningAggregate(
        value, _last_non_null, _first_non_null_by, F.coalesce, looks_ahead=True
    )


def preceding_max(value: Column) -> RunningAggregate:
    """Compute the maximum ``value`` over preceding rows, or null if there is none."""
    return RunningAggregate(value, F.max, lambda v, _: F.max(v), F.greatest)


def lowest(value: Column, looks_ahead: bool = False) -> RunningAggregate:
    """Compute the minimum ``value`` over preceding (or following) rows, or null if there is none."""
    return RunningAggregate(value, F.min, lambda v, _: F.min(v), F.least, looks_ahead)


def total(value: Column) -> RunningAggregate:
    """Compute the sum of ``value`` over preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda v, _: F.sum(v),
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows sorted by ``order`` within each key. The order must have no ties; ``keys`` may be empty."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = EVENT_ORDER,
        n_rows: int | None = None,
        n_largest: int | None = None,
    ) -> "Timeline":
        """Build a timeline, splitting hot keys. ``rows`` is read eagerly and should be cheap to scan.

        Pass ``n_rows`` or ``n_largest``, if known, to avoid extra scans; see ``find_hot_keys``.
        """
        splits = find_hot_keys(rows, keys, order, n_rows, n_largest)
        if splits is not None:
            rows = splits.with_part(rows.withColumn(_HOT, splits.is_hot), _PART)
        return cls(rows, keys, order, is_cut=splits is not None)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_HOT, _PART)

    def scan(self, **columns: RunningAggregate) -> "Timeline":
        """Add one column for each running aggregate."""
        frame = self.frame.withColumns(
            {
                name: agg.fold(agg.value, self._partition, self.order)
                for name, agg in columns.items()
            }
        )
        carries = dict.fromkeys(columns, F.lit(None))
        if self.is_cut:
            frame = self._join_carry(frame, self._carry_of_other_parts(columns))
            carries = {name: F.col("_carry")[name] for name in columns}
        merged = {
            name: columns[name].with_carry(F.col(name), carries[name])
            for name in columns
        }
        return replace(self, frame=frame.withColumns(merged).drop("_carry"))

    def numbered(self, name: str) -> "Timeline":
        """Add a 1-based row number within each key."""
        frame = self.scan(**{name: total(F.lit(1))}).frame
        return replace(self, frame=frame.withColumn(name, F.col(name) + 1))

    def lagged(self, value: Column, names: Sequence[str]) -> "Timeline":
        """Add one lag of ``value`` per column in ``names``, at offsets 1, 2 and so on."""
        window_spec = Window.partitionBy(*self._partition).orderBy(*self.order)
        offsets = {name: offset for offset, name in enumerate(names, start=1)}
        lags = {
            name: F.lag(value, offset).over(window_spec)
            for name, offset in offsets.items()
        }
        if not (self.is_cut and names):
            return replace(self, frame=self.frame.withColumns(lags))
        frame = self.frame.withColumns(
            {**lags, "_row": F.row_number().over(window_spec)}
        )
        merged = {
            name: F.when(F.col("_row") > offset, F.col(name)).otherwise(
                F.get("_carry", offset - F.col("_row"))
            )
            for name, offset in offsets.items()
        }
        frame = self._join_carry(frame, self._carry_of_last_rows(value, len(names)))
        return replace(self, frame=frame.withColumns(merged).drop("_carry", "_row"))

    @property
    def _partition(self) -> list[str]:
        return [*self.keys, _HOT, _PART] if self.is_cut else [*self.keys]

    def _carry_of_other_parts(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        position = F.struct(*self.order)
        summaries = (
            self.frame.filter(_HOT)
            .groupBy(*self.keys, _PART)
            .agg(
                *(
                    agg.over_part(agg.value, position).alias(name)
                    for name, agg in columns.items()
                )
            )
        )
        carry = (
            agg.fold(F.col(name), self.keys, [_PART]).alias(name)
            for name, agg in columns.items()
        )
        return summaries.withColumn("_carry", F.struct(*carry))

    def _carry_of_last_rows(self, value: Column, max_lag: int) -> DataFrame:
        desc_order = [F.desc(name) for name in self.order]
        last_rows = top_n(
            self.frame.filter(_HOT), [*self.keys, _PART], desc_order, max_lag
        )
        window_spec = Window.partitionBy(*self.keys).orderBy(*self.order)
        preceding = F.collect_list(F.struct(value.alias("v"))).over(
            window_spec.rowsBetween(-max_lag, -1)
        )
        is_new_part = F.lag(_PART).over(window_spec) != F.col(_PART)
        carry = last_rows.withColumns(
            {"_carry": F.reverse(preceding["v"]), "_opens_part": is_new_part}
        )
        return carry.filter("_opens_part")

    def _join_carry(self, frame: DataFrame, carry: DataFrame) -> DataFrame:
        # Safe to broadcast: one row per sub-partition, and their number doesn't grow with the data.
        part_key = F.struct(*self.keys, _PART)
        carry = F.broadcast(carry.select(part_key.alias("_carry_for"), "_carry"))
        join_condition = F.when(F.col(_HOT), part_key) == F.col("_carry_for")
        return frame.join(carry, join_condition, "left").drop("_carry_for")


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _last_non_null_by(value: Column, position: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), position))


def _first_non_null_by(value: Column, position: Column) -> Column:
    return F.min_by(value, F.when(value.isNotNull(), position))
