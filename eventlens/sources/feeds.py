"""Raw log line formats and parsers that convert them into typed rows.

Lines have no header and no quoting. Extra trailing fields are ignored, and empty strings become
null. An invalid line gets a rejection ``reason`` instead of failing the job.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import empty_to_null, parse_integer, parse_log_time
from eventlens.sources import logs


@dataclass(frozen=True)
class Feed:
    """A delimited line format with the columns of ``log`` in schema order, excluding ``seq``."""

    name: str
    log: logs.Log
    separator: str = ","
    unreadable: str = "bad number"

    @property
    def types(self) -> dict[str, str]:
        return {name: dtype for name, dtype in self.log.types.items() if name != "seq"}

    @property
    def n_fields(self) -> int:
        return len(self.types)

    def values(self, fields: Column) -> dict[str, Column]:
        """Return the typed value of each column, or null where a field can't be parsed."""
        values = {}
        for index, (name, dtype) in enumerate(self.types.items()):
            text = F.get(fields, index)
            values[name] = (
                empty_to_null(text) if dtype == "string" else parse_integer(text, dtype)
            )
        return values

    def reason(self, n_fields: Column, values: dict[str, Column]) -> Column:
        """Return a line's rejection reason, or null if it is valid."""
        failures = (
            values[name].isNull()
            for name, dtype in self.types.items()
            if dtype != "string"
        )
        too_few_fields = F.coalesce(n_fields, F.lit(0)) < self.n_fields
        return F.when(too_few_fields, "too few fields").when(
            reduce(operator.or_, failures), self.unreadable
        )


class AccessFeed(Feed):
    """Web access log format: ``ip user_id - dd/MM/yyyy:HH:mm:ss +HHMM http_method url``."""

    @property
    def n_fields(self) -> int:
        return 7

    def values(self, fields: Column) -> dict[str, Column]:
        ip, user_id, _, local_time, utc_offset, http_method, url = (
            F.get(fields, index) for index in range(self.n_fields)
        )
        return {
            "ip": empty_to_null(ip),
            "user_id": empty_to_null(user_id),
            "epoch_s": parse_log_time(local_time, utc_offset),
            "http_method": empty_to_null(http_method),
            "url": empty_to_null(url),
        }


FEEDS = {
    feed.name: feed
    for feed in (
        Feed("behavior", logs.BEHAVIOR),
        AccessFeed("access", logs.ACCESS, separator=" ", unreadable="bad time"),
        Feed("ad_clicks", logs.AD_CLICKS),
        Feed("logins", logs.LOGINS),
        Feed("orders", logs.ORDERS),
        Feed("receipts", logs.RECEIPTS),
    )
}


def get_feed(log: logs.Log) -> Feed:
    """Return the line format of ``log``."""
    for feed in FEEDS.values():
        if feed.log == log:
            return feed
    raise ValueError(f"{log.name} has no line format")


def parse(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``line``, adding the typed columns of ``feed`` and a rejection ``reason``."""
    fields = F.col("_fields")
    record = F.struct(
        *(value.alias(name) for name, value in feed.values(fields).items()),
        F.array_size(fields).alias("_n_fields"),
    )
    # Filters on a generator's output can't be pushed down, so each line is parsed only once.
    parsed = lines.withColumn("_fields", F.split("line", feed.separator)).select(
        *lines.columns, F.inline(F.array(record))
    )
    reason = feed.reason(F.col("_n_fields"), {name: F.col(name) for name in feed.types})
    return parsed.withColumn("reason", reason).drop("_n_fields")


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid lines as typed rows."""
    return parsed.filter(F.col("reason").isNull()).drop("feed", "line", "reason")


def rejected(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid lines unchanged, each with its rejection ``reason``."""
    return parsed.filter(F.col("reason").isNotNull()).drop(*feed.types)


def parse_valid_lines(log_lines: DataFrame, feed: Feed) -> DataFrame:
    """Filter mixed ``log_lines`` to one feed and return its valid lines as typed rows."""
    return accepted(parse(log_lines.filter(F.col("feed") == feed.name), feed))


def find_invalid_lines(log_lines: DataFrame) -> DataFrame:
    """Return the invalid lines of all feeds, each with its ``reason``, in a single scan."""
    return validate_lines(log_lines).filter(F.col("reason").isNotNull()).drop("epoch_s")


def validate_lines(log_lines: DataFrame) -> DataFrame:
    """Validate lines of all feeds, setting ``reason`` if invalid and ``epoch_s`` otherwise."""
    fields = F.lit(None)
    epoch_s = F.lit(None)
    reason = F.lit("unknown feed")
    for feed in FEEDS.values():
        in_feed = F.col("feed") == feed.name
        values = feed.values(F.col("_fields"))
        fields = F.when(in_feed, F.split("line", feed.separator)).otherwise(fields)
        epoch_s = F.when(in_feed, values["epoch_s"]).otherwise(epoch_s)
        reason = F.when(
            in_feed, feed.reason(F.array_size("_fields"), values)
        ).otherwise(reason)
    validation_result = F.struct(reason.alias("reason"), epoch_s.alias("epoch_s"))
    return (
        log_lines.withColumn("_fields", fields)
        .select(*log_lines.columns, F.inline(F.array(validation_result)))
        .withColumn("epoch_s", F.when(F.isnull("reason"), F.col("epoch_s")))
    )


def format_lines(df: DataFrame, feed: Feed) -> DataFrame:
    """Add each row's comma-separated ``line``, and a ``reason`` if it wouldn't round-trip."""
    reasons = [
        (
            F.when(F.col(name).rlike(r"[,\r\n]"), f"separator in {name}")
            if dtype == "string"
            else F.when(F.col(name).isNull(), f"missing {name}")
        )
        for name, dtype in feed.types.items()
    ]
    fields = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in feed.types)
    return df.withColumns(
        {"line": F.concat_ws(",", *fields), "reason": F.coalesce(*reasons)}
    )
