"""Event-time arithmetic on epoch seconds, independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

SHOP_ZONE = "+08:00"

# Bigint bounds. Arithmetic on corrupt timestamps saturates here instead of overflowing.
MAX_EPOCH_S = 2**63 - 1
MIN_EPOCH_S = -MAX_EPOCH_S - 1

_MAX_TIMESTAMP_S = 9 * 10**12
_FIXED_OFFSET = re.compile(r"([+-])(\d\d):(\d\d)")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. Return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``, towards negative infinity."""
    return as_column(value) - F.pmod(value, F.lit(step))


def floor_div(value: Column | str, step: int) -> Column:
    """Floor-divide ``value`` by ``step``. The result is exact over the full bigint range."""
    value = as_column(value)
    return F.call_function("div", value, F.lit(step)) - (value % step < 0).cast(
        "bigint"
    )


def saturating_add_seconds(epoch_s: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to ``epoch_s``, clamping to the bigint range on overflow."""
    epoch_s = as_column(epoch_s).cast("bigint")
    limit = F.when(epoch_s.isNotNull(), MAX_EPOCH_S if seconds > 0 else MIN_EPOCH_S)
    return F.coalesce(F.try_add(epoch_s, F.lit(seconds)), limit)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, saturating on bigint overflow."""
    start, end = as_column(start), as_column(end)
    limit = F.when(end > start, MAX_EPOCH_S).when(end < start, -MAX_EPOCH_S)
    return F.coalesce(F.try_subtract(end, start), limit)


def window_end(epoch_s: Column | str = "epoch_s", size_s: int = HOUR) -> Column:
    """Return the exclusive end of the tumbling window containing ``epoch_s``; null on overflow."""
    return F.try_add(epoch_s, size_s - F.pmod(epoch_s, F.lit(size_s))).alias(
        "window_end"
    )


def local_seconds(epoch_s: Column | str, zone: str = SHOP_ZONE) -> Column:
    """Convert ``epoch_s`` to wall-clock time in ``zone``, as seconds since local 1970-01-01 00:00.

    ``zone`` is an offset such as ``+08:00`` or a name such as ``Europe/Paris``.
    """
    if offset_match := _FIXED_OFFSET.fullmatch(zone):
        sign, hours, minutes = offset_match.groups()
        offset_s = int(sign + "1") * (int(hours) * HOUR + int(minutes) * MINUTE)
        return saturating_add_seconds(epoch_s, offset_s)
    return F.unix_seconds(F.from_utc_timestamp(try_timestamp(epoch_s), zone))


def try_timestamp(epoch_s: Column | str) -> Column:
    """Convert ``epoch_s`` to a timestamp, or null if out of range."""
    in_range = as_column(epoch_s).between(-_MAX_TIMESTAMP_S, _MAX_TIMESTAMP_S)
    return F.timestamp_seconds(F.when(in_range, as_column(epoch_s)))


def local_day(epoch_s: Column | str = "epoch_s", zone: str = SHOP_ZONE) -> Column:
    """Return the calendar date of ``epoch_s`` in ``zone``, or null if out of range."""
    days = floor_div(local_seconds(epoch_s, zone), DAY)
    return F.date_from_unix_date(days.try_cast("int")).alias("day")


def day_end(epoch_s: Column | str = "epoch_s", zone: str = SHOP_ZONE) -> Column:
    """Return the first midnight in ``zone`` after ``epoch_s``, or ``MAX_EPOCH_S`` on overflow."""
    local_s = local_seconds(epoch_s, zone)
    remaining_s = DAY - F.pmod(local_s, F.lit(DAY))
    if _FIXED_OFFSET.fullmatch(zone):
        midnight = F.try_add(epoch_s, remaining_s)
    else:
        midnight = F.unix_seconds(
            F.to_utc_timestamp(try_timestamp(local_s + remaining_s), zone)
        )
    return F.coalesce(midnight, F.when(F.isnotnull(epoch_s), MAX_EPOCH_S)).alias(
        "day_end"
    )


def day_seconds(day: Column | str = "day") -> Column:
    """Convert a date to epoch seconds at midnight UTC, for partitioning daily rows by time."""
    return F.unix_date(day).cast("bigint") * DAY


def local_time_text(epoch_s: Column | str, zone: str = SHOP_ZONE) -> Column:
    """Format ``epoch_s`` as ``yyyy-MM-dd HH:mm:ss`` in ``zone``, or as a number if out of range."""
    epoch_s = as_column(epoch_s)
    origin = F.lit("1970-01-01").cast("timestamp_ntz")
    local_ts = F.timestamp_add("SECOND", local_seconds(epoch_s, zone), origin)
    in_range = epoch_s.between(-_MAX_TIMESTAMP_S, _MAX_TIMESTAMP_S)
    return F.when(in_range, local_ts.cast("string")).otherwise(epoch_s.cast("string"))
