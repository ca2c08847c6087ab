"""Data quality reports for the source logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import elapsed_seconds
from eventlens.operators.lateness import with_clock
from eventlens.operators.rows import filter_not_null, union_all

# Each metric counts rows whose lag exceeds this many seconds. The last three match the page window
# watermark delay, the login monitor delay, and the page window delay plus allowed lateness.
LAG_THRESHOLDS_S = {"n_behind": 0, "n_over_1s": 1, "n_over_3s": 3, "n_over_61s": 61}


def profile_arrival_lag(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize, per log, how far rows lag behind the maximum event time seen before them."""
    events = union_all(
        filter_not_null(log, "epoch_s").select(
            F.lit(log_no).alias("log_no"), "seq", "epoch_s"
        )
        for log_no, log in enumerate(logs.values())
    )
    lag_s = F.greatest(elapsed_seconds("epoch_s", "clock"), F.lit(0))
    return (
        with_clock(events, keys=["log_no"])
        .groupBy("log_no")
        .agg(
            F.get(F.lit(list(logs)), "log_no").alias("log_name"),
            F.count("*").alias("n_rows"),
            *(
                F.count_if(lag_s > threshold_s).alias(name)
                for name, threshold_s in LAG_THRESHOLDS_S.items()
            ),
            F.max(lag_s).alias("max_lag_s"),
        )
        .drop("log_no")
    )
