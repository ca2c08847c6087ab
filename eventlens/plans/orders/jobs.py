"""Streaming jobs that monitor order payments, driven by the order log's event time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import MINUTE, floor_div, saturating_add_seconds
from eventlens.plans.orders import reports
from eventlens.sinks.changelog import append_changes, compute_net_changes
from eventlens.sinks.quarantine import quarantine_invalid_rows
from eventlens.sinks.store import Commit, Store
from eventlens.sources.logs import ORDERS
from eventlens.streaming.live import LiveJob, advance_clock
from eventlens.streaming.revision import IncrementalRecompute, flush_pending_results

_N_PARTS = 1 << 15


@dataclass(frozen=True)
class _OrderMonitor(LiveJob):
    inputs = (ORDERS,)

    limit_s: int = reports.PAY_LIMIT_S

    def prepare(self, orders: DataFrame) -> DataFrame:
        return orders.drop("tx_id")


@dataclass(frozen=True)
class OrderPayChecks(_OrderMonitor):
    """Check that each create event is followed by a payment within the time limit.

    An unpaid order stays pending until its deadline, then times out. A late-arriving payment with
    an event time before the deadline moves the order to the paid table.
    Tables: paid, timeouts, timeouts_changes, timeouts_waiting, history, rejects.
    """

    alert_tables = ("timeouts",)
    shown_tables = ("paid", "timeouts")

    def update(self, rows: DataFrame, commit: Commit) -> None:
        events = reports.filter_creates_and_pays(
            quarantine_invalid_rows(rows, commit, "order_id", "epoch_s")
        )
        history = commit.table("history", "epoch_s")
        recompute = IncrementalRecompute(
            history, events, ["order_id"], back_s=self.limit_s
        )
        checks = commit.cached(
            reports.check_pay_deadlines(recompute.events, self.limit_s)
        )
        is_paid = F.col("result_state") == reports.PAID
        paid = commit.table("paid", "deadline_s")
        timeouts = commit.table("timeouts", "deadline_s")
        recompute.publish(paid, checks.filter(is_paid))
        _, clock = advance_clock(rows, commit)
        recompute.publish_when_due(
            timeouts, checks.filter(~is_paid), F.col("deadline_s") <= clock
        )

    def flush(self, commit: Commit) -> None:
        flush_pending_results(commit.table("timeouts", "deadline_s"))

    def result(self, store: Store) -> DataFrame:
        return store.read("paid").unionByName(store.read("timeouts")).drop("deadline_s")


@dataclass(frozen=True)
class OrderStatus(_OrderMonitor):
    """Upsert each order's status: paid on time, paid late, unpaid, or paid with no create event.

    An order has timeout status from creation until a payment arrives. Rows are partitioned into
    ranges of ids_per_part order IDs, so a batch reads and rewrites few partitions when IDs increase
    over time. Set ids_per_part to roughly the number of IDs per batch.
    Tables: status, successes and problems (the status rows split by outcome), rejects.
    """

    result_table = "status"
    rereads_batch = False

    ids_per_part: int = 1000

    def update(self, rows: DataFrame, commit: Commit) -> None:
        def merge_milestones(combined: DataFrame) -> DataFrame:
            min_timestamps = (F.min(name).alias(name) for name in ("create_s", "pay_s"))
            return reports.with_status(
                combined.groupBy("order_id").agg(*min_timestamps), self.limit_s
            )

        partition_expr = (
            F.pmod(floor_div("order_id", self.ids_per_part), F.lit(_N_PARTS))
            * commit.period_s
        )
        status_table = commit.table("status", partition_expr)
        new_milestones = reports.get_order_milestones(
            quarantine_invalid_rows(rows, commit, "order_id", "epoch_s")
        )
        status_table.merge(
            reports.with_status(new_milestones, self.limit_s), merge_milestones
        )
        changed_partitions = status_table.changed
        for name, outcomes in _split_by_success(
            status_table.read(changed_partitions)
        ).items():
            commit.table(name, partition_expr).replace(outcomes, changed_partitions)


@dataclass(frozen=True)
class OrderOutcomes(_OrderMonitor):
    """Emit outcomes as event time advances, and append corrections for late rows.

    Payments are emitted immediately, and timeouts once event time is wait_s past the deadline. The
    delay only reduces corrections: final outcomes are exact regardless of how late rows arrive.
    Tables: successes and problems (append-only, with is_add false for retractions), outcomes
    (current results), outcomes_waiting, history, rejects.
    """

    result_table = "outcomes"

    wait_s: int = MINUTE

    def update(self, rows: DataFrame, commit: Commit) -> None:
        deadline_s = F.try_add(
            "epoch_s", F.when(reports.is_create(), self.limit_s).otherwise(0)
        )
        valid_rows = quarantine_invalid_rows(
            rows, commit, "order_id", "epoch_s", until=deadline_s
        )
        history = commit.table("history", "epoch_s")
        outcomes_table = commit.table("outcomes", "first_s")
        recompute = IncrementalRecompute(
            history,
            reports.filter_creates_and_pays(valid_rows),
            ["order_id"],
            0,
            self.limit_s,
            chained=True,
        )
        events = recompute.events_resuming(
            outcomes_table,
            end_s=F.col("decided_s"),
            first_event={"event_type": F.lit("create"), "epoch_s": F.col("first_s")},
        )
        outcomes = commit.cached(reports.outcomes(events, self.limit_s))
        _, clock = advance_clock(rows, commit)
        is_timeout = F.col("result_state") == reports.TIMEOUT
        is_due = ~is_timeout | (
            saturating_add_seconds("decided_s", self.wait_s) < clock
        )
        recompute.publish_when_due(outcomes_table, outcomes, is_due)

    def flush(self, commit: Commit) -> None:
        flush_pending_results(commit.table("outcomes", "first_s"))

    def announce(self, commit: Commit) -> None:
        if (changes := commit.changes("outcomes")) is not None:
            # Drop first_s so an earlier create event emits no correction if the outcome is the same.
            for name, rows in _split_by_success(
                compute_net_changes(changes.drop("first_s"))
            ).items():
                append_changes(rows, commit, name)

    def result(self, store: Store) -> DataFrame:
        return super().result(store).drop("first_s")


def _split_by_success(outcomes: DataFrame) -> dict[str, DataFrame]:
    is_success = F.col("result_state") == reports.PAID_IN_TIME
    return {
        "successes": outcomes.filter(is_success),
        "problems": outcomes.filter(~is_success),
    }
