"""Payment outcomes from the order log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import (
    MINUTE,
    elapsed_seconds,
    local_day,
    saturating_add_seconds,
    window_end,
)
from eventlens.operators.rows import add_counts, filter_not_null
from eventlens.operators.sequences import with_is_followed, build_timer_windows
from eventlens.operators.windows import Windows, per_window

PAY_LIMIT_S = 15 * MINUTE

# Order outcome labels. TIMEOUT_AT is a prefix, followed by the deadline in epoch milliseconds.
PAID = "payed"
TIMEOUT_AT = "timeout "
PAID_IN_TIME = "payed successfully"
PAID_LATE = "payed but already timeout"
PAID_WITHOUT_CREATE = "payed but not found created log"
TIMEOUT = "timeout"


def is_create() -> Column:
    """Return a predicate that matches order creation events."""
    return F.col("event_type") == "create"


def is_pay() -> Column:
    """Return a predicate that matches order payment events."""
    return F.col("event_type") == "pay"


def filter_creates_and_pays(orders: DataFrame) -> DataFrame:
    """Keep create and pay events with a non-null order ID and timestamp."""
    return filter_not_null(orders, "order_id", "epoch_s").filter(is_create() | is_pay())


def check_pay_deadlines(orders: DataFrame, limit_s: int = PAY_LIMIT_S) -> DataFrame:
    """Return each create event's ``deadline_s`` and whether a payment followed before it."""
    events = filter_creates_and_pays(orders).select(
        "seq", "order_id", "event_type", "epoch_s"
    )
    return to_pay_checks(
        with_is_followed(events, ["order_id"], is_create(), is_pay(), limit_s), limit_s
    )


def to_pay_checks(create_events: DataFrame, limit_s: int) -> DataFrame:
    """Label each create event as paid or timed out based on its ``is_followed`` flag."""
    deadline_s = saturating_add_seconds("epoch_s", limit_s)
    deadline_ms = (F.col("epoch_s").cast("decimal(19)") + limit_s) * 1000
    timeout_label = F.concat(F.lit(TIMEOUT_AT), deadline_ms.cast("string"))
    result_state = F.when(F.col("is_followed"), PAID).otherwise(timeout_label)
    return create_events.select(
        "seq",
        "order_id",
        result_state.alias("result_state"),
        deadline_s.alias("deadline_s"),
    )


def get_order_milestones(orders: DataFrame) -> DataFrame:
    """Return each order's earliest ``create_s`` and earliest ``pay_s``; either may be null."""
    return (
        filter_creates_and_pays(orders)
        .groupBy("order_id")
        .agg(
            F.min(F.when(is_create(), F.col("epoch_s"))).alias("create_s"),
            F.min(F.when(is_pay(), F.col("epoch_s"))).alias("pay_s"),
        )
    )


def with_status(order_milestones: DataFrame, limit_s: int = PAY_LIMIT_S) -> DataFrame:
    """Add each order's ``result_state``. A payment logged before creation counts as on time."""
    result_state = (
        F.when(F.isnull("pay_s"), TIMEOUT)
        .when(F.isnull("create_s"), PAID_WITHOUT_CREATE)
        .when(elapsed_seconds("create_s", "pay_s") < limit_s, PAID_IN_TIME)
        .otherwise(PAID_LATE)
    )
    return order_milestones.withColumn("result_state", result_state)


def outcomes(orders: DataFrame, limit_s: int = PAY_LIMIT_S) -> DataFrame:
    """Compute outcomes in event-time order, without revising them based on later events.

    A create event starts a timer unless one is already running. The timer ends on payment or at the
    deadline, so a payment after the deadline yields TIMEOUT followed by PAID_WITHOUT_CREATE.
    ``first_s`` is the time of the create event that started the timer, or else the payment time.
    """
    events = filter_creates_and_pays(orders).select(
        "seq", "order_id", "event_type", "epoch_s"
    )
    create_first_ordering = ["epoch_s", "event_type", "seq"]
    deadlines = build_timer_windows(
        events, "order_id", is_create(), limit_s, create_first_ordering
    ).select(
        F.coalesce("ended_seq", "seq").alias("seq"),
        "order_id",
        "start_s",
        saturating_add_seconds("start_s", limit_s).alias("deadline_s"),
    )
    payments = events.filter(is_pay()).select(
        "seq", "order_id", F.col("epoch_s").alias("pay_s")
    )
    result_state = (
        F.when(F.isnull("pay_s"), TIMEOUT)
        .when(F.isnull("deadline_s"), PAID_WITHOUT_CREATE)
        .when(F.col("pay_s") < F.col("deadline_s"), PAID_IN_TIME)
        .otherwise(PAID_LATE)
    )
    return deadlines.join(payments, ["seq", "order_id"], "full").select(
        "seq",
        "order_id",
        F.coalesce("pay_s", "deadline_s").alias("decided_s"),
        result_state.alias("result_state"),
        F.coalesce("start_s", "pay_s").alias("first_s"),
    )


def hourly_outcomes(orders: DataFrame, limit_s: int = PAY_LIMIT_S) -> DataFrame:
    """Count orders paid on time, paid late and unpaid, by hour of creation."""
    metrics = {"paid_in_time": PAID_IN_TIME, "paid_late": PAID_LATE, "unpaid": TIMEOUT}
    return (
        with_status(filter_not_null(get_order_milestones(orders), "create_s"), limit_s)
        .groupBy(window_end("create_s"))
        .agg(
            F.count("*").alias("n_orders"),
            *(
                F.count_if(F.col("result_state") == state).alias(name)
                for name, state in metrics.items()
            ),
        )
        .withColumn(
            "timeout_rate", (F.col("paid_late") + F.col("unpaid")) / F.col("n_orders")
        )
    )


def open_orders_by_minute(orders: DataFrame, limit_s: int = PAY_LIMIT_S) -> DataFrame:
    """Count orders that are created, unpaid and not yet timed out at each minute boundary."""
    minute_windows = Windows(MINUTE, MINUTE)
    closed_s = F.least("pay_s", saturating_add_seconds("create_s", limit_s))
    spans = (
        filter_not_null(get_order_milestones(orders), "create_s")
        .groupBy(
            minute_windows.first_end(saturating_add_seconds("create_s", -1)).alias(
                "first_end"
            ),
            minute_windows.latest_end_by(saturating_add_seconds(closed_s, -1)).alias(
                "last_end"
            ),
        )
        .agg(F.count("*").alias("cnt"))
        .filter(F.col("first_end") <= F.col("last_end"))
    )
    return add_counts(per_window(spans, minute_windows)).toDF("minute_s", "open_orders")


def pay_delay_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate daily payment delay percentiles, with relative rank error up to ``1 / accuracy``."""
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    delay_s = elapsed_seconds("create_s", "pay_s")
    estimates = F.percentile_approx(delay_s, list(quantiles.values()), accuracy)
    return (
        get_order_milestones(orders)
        .filter(delay_s >= 0)
        .groupBy(local_day("create_s"))
        .agg(
            F.count("*").alias("n_orders"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
