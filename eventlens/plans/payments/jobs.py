"""Jobs that match payments with receipts, which may arrive in any order and arbitrarily late."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import saturating_add_seconds
from eventlens.job import Job
from eventlens.operators.joins import Tolerance
from eventlens.operators.rows import union_all
from eventlens.plans.payments import reports
from eventlens.sinks.quarantine import parse_and_quarantine, quarantine_invalid_rows
from eventlens.sinks.store import Commit, Store, Table
from eventlens.sources.feeds import FEEDS
from eventlens.sources.logs import LOG_LINES, ORDERS, RECEIPTS
from eventlens.streaming.live import LiveJob, advance_clock
from eventlens.streaming.revision import IncrementalRecompute, flush_pending_results

_TABLE_BY_STATUS = {
    reports.MATCHED: "matches",
    reports.UNMATCHED_PAY: "unmatched_pays",
    reports.UNMATCHED_RECEIPT: "unmatched_receipts",
}


@dataclass(frozen=True)
class _Matching(Job):
    before_s: int = reports.RECEIPT_TOLERANCE.before_s
    after_s: int = reports.RECEIPT_TOLERANCE.after_s

    @property
    def tolerance(self) -> Tolerance:
        return Tolerance(self.before_s, self.after_s)


@dataclass(frozen=True)
class _StreamingMatching(_Matching, LiveJob):
    inputs = (ORDERS, RECEIPTS)

    def prepare(self, orders: DataFrame, receipts: DataFrame) -> DataFrame:
        return union_all(
            [ORDERS.tagged(reports.filter_payments(orders)), RECEIPTS.tagged(receipts)]
        )


@dataclass(frozen=True)
class PaymentPairs(_StreamingMatching):
    """Interval-join payments to receipts on transaction ID.

    The receipt time must fall between pay_s - before_s and pay_s + after_s. A pair is appended
    once both of its rows have arrived.
    Tables: pairs, history, rejects.
    """

    result_table = "pairs"

    def update(self, rows: DataFrame, commit: Commit) -> None:
        new_rows = quarantine_invalid_rows(rows, commit, "epoch_s")
        history = commit.table("history", "epoch_s")
        old_rows = history.near(new_rows, self.tolerance.reach_s)
        join_inputs = (
            [(new_rows, new_rows.unionByName(old_rows)), (old_rows, new_rows)]
            if history.periods
            else [(new_rows, new_rows)]
        )
        history.append(new_rows)
        pairs = union_all(
            reports.join_payments_to_receipts(
                ORDERS.among(payments), RECEIPTS.among(receipts), self.tolerance
            )
            for payments, receipts in join_inputs
        )
        commit.table("pairs", "pay_s").append(pairs)


@dataclass(frozen=True)
class ReconcilePayments(_StreamingMatching):
    """Match payments and receipts one-to-one.

    An unmatched row stays pending until the other log's event time passes its deadline. Late rows
    are reconciled in event-time order and may change existing matches.
    Tables: matches; unmatched_pays and unmatched_receipts, each with _changes and _waiting;
    history, rejects.
    """

    alert_tables = ("unmatched_pays", "unmatched_receipts")
    shown_tables = ("matches", *alert_tables)

    def update(self, rows: DataFrame, commit: Commit) -> None:
        matches = _get_status_table(reports.MATCHED, commit)
        recompute = IncrementalRecompute(
            commit.table("history", "epoch_s"),
            quarantine_invalid_rows(rows, commit, "epoch_s"),
            ["tx_id"],
            ahead_s=self.tolerance.reach_s,
            chained=True,
        )
        is_payment_first = F.col("pay_s") <= F.col("receipt_s")
        events = recompute.events_resuming(
            matches,
            end_s=F.greatest("pay_s", "receipt_s"),
            first_event={
                "log": F.when(is_payment_first, ORDERS.name).otherwise(RECEIPTS.name),
                "seq": F.when(is_payment_first, F.col("pay_seq")).otherwise(
                    F.col("receipt_seq")
                ),
                "epoch_s": F.least("pay_s", "receipt_s"),
            },
        )
        results = commit.cached(
            reports.reconcile(
                ORDERS.among(events), RECEIPTS.among(events), self.tolerance
            )
        )
        recompute.publish(matches, results.filter(F.col("status") == reports.MATCHED))
        for status, other_log, deadline_s in (
            (
                reports.UNMATCHED_PAY,
                RECEIPTS,
                saturating_add_seconds("pay_s", self.after_s),
            ),
            (
                reports.UNMATCHED_RECEIPT,
                ORDERS,
                saturating_add_seconds("receipt_s", self.before_s),
            ),
        ):
            _, clock = advance_clock(
                other_log.among(rows), commit, f"{other_log.name}_clock"
            )
            unmatched = results.filter(F.col("status") == status)
            recompute.publish_when_due(
                _get_status_table(status, commit), unmatched, deadline_s < clock
            )

    def flush(self, commit: Commit) -> None:
        flush_pending_results(_get_status_table(reports.UNMATCHED_PAY, commit))
        flush_pending_results(_get_status_table(reports.UNMATCHED_RECEIPT, commit))

    def result(self, store: Store) -> DataFrame:
        return union_all(map(store.read, _TABLE_BY_STATUS.values()))


@dataclass(frozen=True)
class MatchPaymentLines(_Matching):
    """Parse raw log lines and join payments to receipts. Reruns are idempotent.

    Tables: pairs, rejects.
    """

    inputs = (LOG_LINES,)
    result_table = "pairs"

    def update(self, rows: DataFrame, commit: Commit) -> None:
        orders = parse_and_quarantine(rows, commit, FEEDS["orders"])
        receipts = parse_and_quarantine(rows, commit, FEEDS["receipts"])
        pairs = reports.join_payments_to_receipts(
            orders, receipts, self.tolerance
        ).drop("event_type")
        commit.table("pairs", "pay_s").insert_new(pairs, ["pay_seq", "receipt_seq"])


def _get_status_table(status: str, commit: Commit) -> Table:
    return commit.table(_TABLE_BY_STATUS[status], F.least("pay_s", "receipt_s"))
