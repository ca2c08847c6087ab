"""String comparison and strict parsing of log fields. Values are never trimmed or unquoted."""

import re
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.time import DAY, HOUR, MINUTE, as_column

_MAX_ENUMERATED_WORD_LENGTH = 3
_INTEGER = r"\A[+-]?[0-9]+\z"
_LOCAL_TIME = (
    r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_OFFSET = r"\A[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)\z"


def equals_ignore_case(text: Column | str, word: str) -> Column:
    """Compare ``text`` to ``word``, ignoring ASCII case only (the Kelvin sign doesn't match K).

    Short words use an IN list of all case variants, which allows Parquet predicate pushdown.
    """
    if len(word) > _MAX_ENUMERATED_WORD_LENGTH:
        return as_column(text).rlike(rf"(?i)\A{re.escape(word)}\z")
    case_variants = {
        "".join(letters) for letters in product(*zip(word.lower(), word.upper()))
    }
    return as_column(text).isin(sorted(case_variants))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.when(as_column(text) != "", as_column(text))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed ASCII integer. Return null if malformed or out of range."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_log_time(local_time: Column, offset: Column) -> Column:
    """Parse ``dd/MM/yyyy:HH:mm:ss`` and ``+HHMM`` to epoch seconds; null if either is invalid."""

    def parse_two_digits(text: Column, start: int) -> Column:
        return text.substr(start, 2).try_cast("bigint")

    year = local_time.substr(7, 4)
    month = local_time.substr(4, 2)
    day = local_time.substr(1, 2)
    local_s = (
        F.unix_date(F.concat_ws("-", year, month, day).try_cast("date")).cast("bigint")
        * DAY
        + parse_two_digits(local_time, 12) * HOUR
        + parse_two_digits(local_time, 15) * MINUTE
        + parse_two_digits(local_time, 18)
    )
    sign = F.when(offset.startswith("-"), -1).otherwise(1)
    offset_s = sign * (
        parse_two_digits(offset, 2) * HOUR + parse_two_digits(offset, 4) * MINUTE
    )
    return F.when(
        local_time.rlike(_LOCAL_TIME) & offset.rlike(_OFFSET), local_s - offset_s
    )
