"""Streaming job that writes click, login and order alerts to a single table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import DAY, day_seconds
from eventlens.operators.rows import (
    add_counts,
    filter_not_null,
    union_all,
    null_safe_semi_join,
)
from eventlens.plans.ads.reports import CAP_KEY, DAILY_CAP, blacklist, with_click_day
from eventlens.plans.logins.reports import filter_valid_attempts, detect_failure_pairs
from eventlens.plans.orders.reports import (
    PAID,
    PAY_LIMIT_S,
    filter_creates_and_pays,
    check_pay_deadlines,
)
from eventlens.sinks.store import Commit
from eventlens.sources.logs import AD_CLICKS, LOGINS, ORDERS
from eventlens.streaming.live import LiveJob, advance_clock
from eventlens.streaming.revision import IncrementalRecompute, flush_pending_results

# Alert types.
BLACKLIST = "blacklist"
LOGIN_FAIL = "login-fail"
ORDER_TIMEOUT = "order-timeout"


@dataclass(frozen=True)
class RiskAlerts(LiveJob):
    """Publish click blacklist, rapid login failure and order timeout alerts to one feed.

    The three monitors share one streaming query, so they start, stop and resume together. Late
    events are applied in event-time order and may add or retract alerts.
    Tables: alerts, alerts_changes, alerts_waiting (unpaid orders before their deadline),
    click_counts, and one history table per alert type.
    """

    inputs = (AD_CLICKS, LOGINS, ORDERS)
    result_table = "alerts"
    alert_tables = ("alerts",)

    cap: int = DAILY_CAP
    fail_within_s: int = 2
    pay_limit_s: int = PAY_LIMIT_S

    def prepare(
        self, clicks: DataFrame, logins: DataFrame, orders: DataFrame
    ) -> DataFrame:
        clicks = filter_not_null(clicks, "user_id", "ad_id", "epoch_s")
        return union_all(
            [
                AD_CLICKS.tagged(clicks.drop("province", "city")),
                LOGINS.tagged(filter_valid_attempts(logins).drop("ip")),
                ORDERS.tagged(filter_creates_and_pays(orders).drop("tx_id")),
            ]
        )

    def update(self, batch: DataFrame, commit: Commit) -> None:
        self._watch_clicks(AD_CLICKS.among(batch), commit)
        self._watch_logins(LOGINS.among(batch), commit)
        self._watch_orders(ORDERS.among(batch), commit)

    def flush(self, commit: Commit) -> None:
        flush_pending_results(commit.table("alerts", "alert_s"))

    def _watch_clicks(self, clicks: DataFrame, commit: Commit) -> None:
        # Reread click history only for keys in this batch whose running total exceeds the cap.
        counts_table = commit.table("click_counts", day_seconds())
        aggregates = F.count("*").alias("cnt"), F.min("epoch_s").alias("epoch_s")
        batch_counts = commit.cached(
            with_click_day(clicks).groupBy(*CAP_KEY).agg(*aggregates)
        )
        counts_table.append(batch_counts.drop("epoch_s"), add_counts)
        totals = add_counts(
            null_safe_semi_join(
                counts_table.read(counts_table.changed), batch_counts, CAP_KEY
            )
        )
        over_cap = null_safe_semi_join(
            batch_counts, totals.filter(F.col("cnt") > self.cap), CAP_KEY
        )
        revision = _build_revision(
            commit, BLACKLIST, clicks, "user_id", DAY, commit.cached(over_cap)
        )
        alerts = _to_alerts(
            blacklist(revision.events, self.cap), BLACKLIST, "user_id", "epoch_s"
        )
        revision.publish(commit.table("alerts", "alert_s"), alerts)

    def _watch_logins(self, logins: DataFrame, commit: Commit) -> None:
        revision = _build_revision(
            commit, LOGIN_FAIL, logins, "user_id", back_s=self.fail_within_s
        )
        failure_pairs = detect_failure_pairs(revision.events, self.fail_within_s)
        alerts = _to_alerts(failure_pairs, LOGIN_FAIL, "user_id", "last_fail_s")
        revision.publish(commit.table("alerts", "alert_s"), alerts)

    def _watch_orders(self, orders: DataFrame, commit: Commit) -> None:
        _, clock = advance_clock(orders, commit)
        revision = _build_revision(
            commit, ORDER_TIMEOUT, orders, "order_id", back_s=self.pay_limit_s
        )
        unpaid = check_pay_deadlines(revision.events, self.pay_limit_s).filter(
            F.col("result_state") != PAID
        )
        alerts = commit.cached(
            _to_alerts(unpaid, ORDER_TIMEOUT, "order_id", "deadline_s")
        )
        is_due = F.col("alert_s") <= clock
        revision.publish_when_due(commit.table("alerts", "alert_s"), alerts, is_due)


def _build_revision(
    commit: Commit,
    kind: str,
    events: DataFrame,
    subject_col: str,
    back_s: int,
    trigger_rows: DataFrame | None = None,
) -> IncrementalRecompute:
    key_columns = {"kind": F.lit(kind), "subject_id": F.col(subject_col)}
    history = commit.table(f"{kind}-history", "epoch_s")
    trigger_rows = (
        None if trigger_rows is None else trigger_rows.withColumns(key_columns)
    )
    return IncrementalRecompute(
        history,
        events.withColumns(key_columns),
        list(key_columns),
        back_s,
        deciding=trigger_rows,
    )


def _to_alerts(df: DataFrame, kind: str, subject_col: str, time_col: str) -> DataFrame:
    return df.select(F.lit(kind), "seq", subject_col, time_col).toDF(
        "kind", "seq", "subject_id", "alert_s"
    )
