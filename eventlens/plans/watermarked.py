"""Low-latency variants of the main live jobs.

They use Spark-managed state, are append-only, and suit trigger intervals of a few seconds. Unlike
the other live jobs, they drop rows that arrive more than ``delay_s`` out of order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import HOUR, MINUTE
from eventlens.operators.joins import Tolerance
from eventlens.operators.windows import Windows
from eventlens.plans.behavior import visits
from eventlens.plans.items import reports as items
from eventlens.plans.logins import reports as logins
from eventlens.plans.orders import reports as orders
from eventlens.plans.payments import reports as payments
from eventlens.plans.traffic.reports import to_metric
from eventlens.sinks.store import Commit
from eventlens.sources.logs import BEHAVIOR, LOGINS, ORDERS, RECEIPTS
from eventlens.streaming import stateful
from eventlens.streaming.watermarks import (
    WatermarkedJob,
    aggregate_closed_windows,
    outer_interval_join,
    with_watermark,
)


@dataclass(frozen=True)
class WatermarkedHotItems(WatermarkedJob):
    """Emit the most viewed items once per sliding window, when the watermark closes it.

    Tables: rankings.
    """

    inputs = (BEHAVIOR,)
    result_table = "rankings"

    window_s: int = items.LAST_HOUR.size_s
    slide_s: int = items.LAST_HOUR.slide_s
    n: int = items.TOP_ITEMS

    def prepare(self, behavior: DataFrame) -> DataFrame:
        views = with_watermark(items.filter_item_views(behavior), self.delay_s)
        return aggregate_closed_windows(
            views, ["item_id"], Windows(self.window_s, self.slide_s)
        )

    def update(self, df: DataFrame, commit: Commit) -> None:
        ranked = items.rank_items_sql(commit.cached(df), self.n)
        commit.table("rankings", "window_end").append(ranked)


@dataclass(frozen=True)
class WatermarkedVisitors(WatermarkedJob):
    """Emit the exact unique visitor count once per window, when the watermark closes it.

    Tables: counts.
    """

    inputs = (BEHAVIOR,)
    result_table = "counts"

    window_s: int = HOUR

    def prepare(self, behavior: DataFrame) -> DataFrame:
        views = with_watermark(visits(behavior), self.delay_s)
        return aggregate_closed_windows(
            views, ["user_id"], Windows(self.window_s, self.window_s)
        )

    def update(self, df: DataFrame, commit: Commit) -> None:
        counts = df.groupBy("window_end").agg(F.count("*").alias("cnt"))
        commit.table("counts", "window_end").append(to_metric(counts, "uv"))


@dataclass(frozen=True)
class WatermarkedLoginRuns(WatermarkedJob):
    """Warn when a user has n consecutive failed logins in less than the time limit.

    Tables: warnings.
    """

    inputs = (LOGINS,)
    result_table = "warnings"

    delay_s: int = 3
    within_s: int = 5
    n: int = 3
    slice_s: int = 10
    n_buckets: int = 256

    def prepare(self, login_log: DataFrame) -> DataFrame:
        attempts = with_watermark(logins.filter_valid_attempts(login_log), self.delay_s)
        steps = [logins.is_failure()] * self.n
        slice_spec = stateful.StateSliceSpec(self.slice_s, self.n_buckets)
        matches = stateful.consecutive(
            attempts, "user_id", steps, self.within_s, slice_spec
        )
        return logins.to_login_warnings(
            matches, F.lit(logins.RUN_WARNING.format(n=self.n))
        )

    def update(self, df: DataFrame, commit: Commit) -> None:
        commit.table("warnings", "last_fail_s").append(df)


@dataclass(frozen=True)
class WatermarkedPayChecks(WatermarkedJob):
    """Report each order create event as paid or timed out once its deadline has passed.

    Tables: checks.
    """

    inputs = (ORDERS,)
    result_table = "checks"

    limit_s: int = orders.PAY_LIMIT_S
    slice_s: int = 3 * MINUTE
    n_buckets: int = 256

    def prepare(self, order_log: DataFrame) -> DataFrame:
        events = with_watermark(orders.filter_creates_and_pays(order_log), self.delay_s)
        slice_spec = stateful.StateSliceSpec(self.slice_s, self.n_buckets)
        creates = stateful.followed_by(
            events,
            "order_id",
            orders.is_create(),
            orders.is_pay(),
            self.limit_s,
            slice_spec,
        )
        return orders.to_pay_checks(creates, self.limit_s)

    def update(self, df: DataFrame, commit: Commit) -> None:
        commit.table("checks", "deadline_s").append(df)


@dataclass(frozen=True)
class WatermarkedPaymentJoin(WatermarkedJob):
    """Interval-join payments and receipts, emitting matches at once and unmatched rows on timeout.

    Tables: results.
    """

    inputs = (ORDERS, RECEIPTS)
    result_table = "results"

    before_s: int = payments.RECEIPT_TOLERANCE.before_s
    after_s: int = payments.RECEIPT_TOLERANCE.after_s

    def prepare(self, order_log: DataFrame, receipts: DataFrame) -> DataFrame:
        joined = outer_interval_join(
            with_watermark(payments.filter_payments(order_log), self.delay_s),
            with_watermark(receipts, self.delay_s),
            "tx_id",
            Tolerance(self.before_s, self.after_s),
        )
        return payments.to_reconciliation(joined)

    def update(self, df: DataFrame, commit: Commit) -> None:
        commit.table("results", F.least("pay_s", "receipt_s")).append(df)
