"""Assign a final status to each payment and receipt, keeping only pending rows in state."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import MIN_EPOCH_S, elapsed_seconds
from eventlens.operators.joins import Tolerance
from eventlens.operators.rows import filter_not_null, union_all
from eventlens.plans.payments.reports import (
    MATCHED,
    RECEIPT_TOLERANCE,
    UNMATCHED_PAY,
    UNMATCHED_RECEIPT,
    filter_payments,
)
from eventlens.sinks.quarantine import REJECTS_TABLE, quarantine
from eventlens.sinks.store import Commit, Store
from eventlens.sources.logs import ORDERS, RECEIPTS
from eventlens.streaming.clocked import ClockedJob
from eventlens.streaming.keyed import LEFT, RIGHT, Pairing, bundle_stateless_keys
from eventlens.streaming.processors import AdjacentPairProcessor

# Status values for quarantined rows.
NO_TIME = "no time"
TOO_LATE = "late"

_CLOCK_COLUMNS = ("pay_clock", "receipt_clock")
_TABLE_BY_STATUS = {
    MATCHED: "matches",
    UNMATCHED_PAY: "unmatched_pays",
    UNMATCHED_RECEIPT: "unmatched_receipts",
}


@dataclass(frozen=True)
class PaymentVerdicts(ClockedJob):
    """Match the payment and receipt streams one-to-one. Results are never retracted.

    Payments are buffered for after_s and receipts for before_s while awaiting a match. A row is late,
    and never matched, if its own stream's event time has already passed that interval. If one
    stream is idle, the other stream's rows stay buffered.
    Tables: matches, unmatched_pays, unmatched_receipts, and rejects (late or null-timestamp rows).
    """

    inputs = (ORDERS, RECEIPTS)
    shown_tables = (*_TABLE_BY_STATUS.values(), REJECTS_TABLE)
    admitted = f"tx_id string, whole_key string, frontier bigint, {AdjacentPairProcessor.event_schema}"

    before_s: int = RECEIPT_TOLERANCE.before_s
    after_s: int = RECEIPT_TOLERANCE.after_s

    @property
    def pairing(self) -> Pairing:
        return Pairing("tx_id", Tolerance(self.before_s, self.after_s))

    def prepare(self, orders: DataFrame, receipts: DataFrame) -> DataFrame:
        return union_all(
            df.select(F.lit(side).alias("side"), "seq", "tx_id", "epoch_s")
            for side, df in ((LEFT, orders), (RIGHT, receipts))
        )

    def clock(self, commit: Commit) -> int | None:
        """Return the watermark: the earliest event time that either stream still accepts."""
        clocks = [*map(commit.notes.get, _CLOCK_COLUMNS)]
        if None in clocks:
            return None
        return max(
            min(
                clock_s - wait_s
                for clock_s, wait_s in zip(clocks, self.pairing.waits_s)
            ),
            MIN_EPOCH_S,
        )

    def admit(self, batch: DataFrame, commit: Commit) -> DataFrame:
        max_clock_s = max(
            (ts for ts in map(commit.notes.get, _CLOCK_COLUMNS) if ts is not None),
            default=None,
        )
        orders, receipts = (
            self.clocked(
                batch.filter(F.col("side") == side), commit, _CLOCK_COLUMNS[side]
            )
            for side in (LEFT, RIGHT)
        )
        is_late = elapsed_seconds("epoch_s", "clock") > _choose_by_side(
            *self.pairing.waits_s
        )
        reject_reason = F.when(F.isnull("epoch_s"), NO_TIME).when(is_late, TOO_LATE)
        classified = (
            filter_payments(orders)
            .unionByName(receipts)
            .withColumn("status", reject_reason)
        )
        on_time = classified.filter(F.isnull("status")).drop("clock", "status")
        # Split first to materialize the caches. A concurrent write would recompute the same rows.
        unmatchable, candidates = self.pairing.split(
            on_time, F.col("tx_id") != "", commit.cached
        )

        null_partner = {"partner_seq": F.lit(None).cast("bigint")}
        quarantine(
            _to_verdicts(
                filter_not_null(classified, "status").withColumns(null_partner)
            ),
            commit,
        )
        self.emit(commit.cached(unmatchable).withColumns(null_partner), commit)
        events = candidates.withColumn(
            "frontier", F.lit(self.clock(commit)).cast("bigint")
        )
        return bundle_stateless_keys(events, "tx_id", self.pairing.buffer, max_clock_s)

    def keep(self, events: DataFrame) -> DataFrame:
        return self.pairing.verdicts(events)

    def emit(self, results: DataFrame, commit: Commit) -> None:
        unmatched_status = _choose_by_side(UNMATCHED_PAY, UNMATCHED_RECEIPT)
        status = F.when(F.isnull("partner_seq"), unmatched_status).otherwise(MATCHED)
        verdicts = _to_verdicts(results.withColumn("status", status))
        for status_value, table_name in _TABLE_BY_STATUS.items():
            commit.table(table_name, "epoch_s").append(
                verdicts.filter(F.col("status") == status_value)
            )

    def result(self, store: Store) -> DataFrame:
        return union_all(map(store.read, self.shown_tables))


def _choose_by_side(payment_value: object, receipt_value: object) -> Column:
    return F.when(F.col("side") == LEFT, payment_value).otherwise(receipt_value)


def _to_verdicts(df: DataFrame) -> DataFrame:
    side = _choose_by_side("pay", "receipt").alias("side")
    return df.select(side, "seq", "tx_id", "epoch_s", "status", "partner_seq")
