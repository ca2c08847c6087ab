"""Final order outcomes from a per-order state machine with a deadline timer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import MINUTE, elapsed_seconds, saturating_add_seconds
from eventlens.plans.orders import reports
from eventlens.sinks.quarantine import quarantine_invalid_rows
from eventlens.sinks.store import Commit, Store
from eventlens.sources.logs import ORDERS
from eventlens.streaming.clocked import LATE_TABLE, ClockedJob
from eventlens.streaming.keyed import LEFT, RIGHT, TimeoutMatcher, bundle_stateless_keys
from eventlens.streaming.processors import TimeoutProcessor


@dataclass(frozen=True)
class OrderDeadlines(ClockedJob):
    """Emit each order's final outcome once, after waiting wait_s for out-of-order events.

    A create event starts a limit_s timer, which the next pay event cancels. Per-order state holds
    that create event and the last wait_s of events. It is cleared on payment, or when the timer
    fires and emits a timeout.
    Tables: successes, problems, late, rejects.
    """

    inputs = (ORDERS,)
    shown_tables = ("successes", "problems")
    admitted = f"order_id bigint, whole_key bigint, frontier bigint, {TimeoutProcessor.event_schema}"

    limit_s: int = reports.PAY_LIMIT_S
    wait_s: int = MINUTE

    @property
    def watermark_delay_s(self) -> int:
        return self.wait_s

    @property
    def deadlines(self) -> TimeoutMatcher:
        return TimeoutMatcher("order_id", self.limit_s)

    def admit(self, rows: DataFrame, commit: Commit) -> DataFrame:
        start_clock = self.clock(commit)
        deadline_s = F.try_add("epoch_s", F.lit(self.limit_s))
        valid_rows = quarantine_invalid_rows(
            self.clocked(rows, commit), commit, "order_id", "epoch_s", until=deadline_s
        )
        events = reports.filter_creates_and_pays(valid_rows)
        is_late = F.coalesce(
            elapsed_seconds("epoch_s", "clock") > self.wait_s, F.lit(False)
        )
        commit.table(LATE_TABLE, "clock").append(events.filter(is_late))

        side = F.when(reports.is_create(), LEFT).otherwise(RIGHT)
        on_time_events = events.filter(~is_late).withColumn("side", side)
        resolved, pending = self.deadlines.split(on_time_events, commit.cached)
        self.emit(commit.cached(resolved), commit)
        pending = pending.withColumn(
            "frontier", saturating_add_seconds(F.lit(self.clock(commit)), -self.wait_s)
        )
        return bundle_stateless_keys(
            pending, "order_id", self.deadlines.buffer, start_clock
        )

    def keep(self, events: DataFrame) -> DataFrame:
        return self.deadlines.outcomes(events)

    def emit(self, results: DataFrame, commit: Commit) -> None:
        deadline_s = F.col("opened_s") + self.limit_s
        result_state = (
            F.when(F.isnull("opened_s"), reports.PAID_WITHOUT_CREATE)
            .when(F.isnull("closed_s"), reports.TIMEOUT)
            .when(F.col("closed_s") < deadline_s, reports.PAID_IN_TIME)
            .otherwise(reports.PAID_LATE)
        )
        decided_s = F.coalesce("closed_s", deadline_s).alias("decided_s")
        outcomes = results.select(
            "seq", "order_id", decided_s, result_state.alias("result_state")
        )
        is_success = F.col("result_state") == reports.PAID_IN_TIME
        commit.table("successes", "decided_s").append(outcomes.filter(is_success))
        commit.table("problems", "decided_s").append(outcomes.filter(~is_success))

    def result(self, store: Store) -> DataFrame:
        return store.read("successes").unionByName(store.read("problems"))
