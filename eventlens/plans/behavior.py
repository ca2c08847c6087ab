"""Shared filters and aggregates for the behavior log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import equals_ignore_case
from eventlens.operators.rows import filter_not_null

# Maps each count column to its behavior code.
ACTIONS = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}


def is_action(*codes: str) -> Column:
    """Check whether the behavior exactly matches one of ``codes``."""
    return F.col("behavior").isin(*codes)


def action_counts() -> list[Column]:
    """Return a count aggregate for each entry in ``ACTIONS``."""
    return [F.count_if(is_action(code)).alias(name) for name, code in ACTIONS.items()]


def is_page_view() -> Column:
    """Match ``pv`` case-insensitively for traffic metrics. Item rankings use an exact match."""
    return equals_ignore_case("behavior", "pv")


def visits(behavior: DataFrame) -> DataFrame:
    """Return page views with a non-null user and event time."""
    return filter_not_null(behavior.filter(is_page_view()), "user_id", "epoch_s")
