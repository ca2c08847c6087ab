"""Changelog of the risk alerts raised and retracted by each incoming event."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from eventlens.functions.time import day_end, saturating_add_seconds
from eventlens.operators.retractions import (
    kth_row_changelog,
    consecutive_pair_changelog,
    with_deadline_arrival,
    with_first_response,
)
from eventlens.operators.rows import (
    filter_not_null,
    top_n,
    union_all,
    null_safe_semi_join,
)
from eventlens.operators.timeline import EVENT_ORDER
from eventlens.plans.ads.reports import DAILY_CAP
from eventlens.plans.logins.reports import filter_valid_attempts, is_failure
from eventlens.plans.orders.reports import (
    PAY_LIMIT_S,
    filter_creates_and_pays,
    is_create,
    is_pay,
)
from eventlens.plans.risk.jobs import BLACKLIST, LOGIN_FAIL, ORDER_TIMEOUT
from eventlens.sinks.changelog import append_changes, compute_net_changes
from eventlens.sinks.console import print_added
from eventlens.sinks.store import Commit, Store, Table
from eventlens.sources.logs import AD_CLICKS, LOGINS, ORDERS
from eventlens.streaming.live import CommitCallback, LiveJob, advance_clock

CHANGES_TABLE = "changes"

_SCHEMA = "kind string, seq bigint, at_seq bigint, is_add boolean, subject_id bigint, alert_s bigint"
_CLICK_KEY = ("user_id", "ad_id", "day_end")


@dataclass(frozen=True)
class RiskAlertChanges(LiveJob):
    """Append and print a change whenever a click, login or order alert is raised or retracted.

    at_seq identifies the event that triggered the change (null at end of input), so the changelog
    is independent of batch boundaries. At most printed_rows rows are printed per batch.
    Tables: changes (tailed by `eventlens news`), plus the state tables first_clicks, login_edges,
    order_history and open_orders, which hold the rows needed to process later events.
    """

    inputs = (AD_CLICKS, LOGINS, ORDERS)
    result_table = CHANGES_TABLE
    shown_tables = ()

    cap: int = DAILY_CAP
    fail_within_s: int = 2
    pay_limit_s: int = PAY_LIMIT_S
    printed_rows: int = 10_000

    def prepare(
        self, clicks: DataFrame, logins: DataFrame, orders: DataFrame
    ) -> DataFrame:
        clicks = filter_not_null(clicks, "user_id", "ad_id", "epoch_s")
        return union_all(
            [
                AD_CLICKS.tagged(clicks.drop("province", "city")),
                LOGINS.tagged(filter_valid_attempts(logins).drop("ip")),
                ORDERS.tagged(
                    filter_not_null(orders, "order_id", "epoch_s").drop("tx_id")
                ),
            ]
        )

    def update(self, batch: DataFrame, commit: Commit) -> None:
        stats_by_log = _summarize_batch(batch)
        changes = [batch.sparkSession.createDataFrame([], _SCHEMA).filter(F.lit(False))]
        for log, handler in zip(
            self.inputs, (self._clicks, self._logins, self._orders)
        ):
            if batch_stats := stats_by_log.get(log.name):
                log_changes = handler(log.among(batch), commit, batch_stats)
                changes.append(
                    log_changes.filter(F.col("at_seq") >= batch_stats.first_seq)
                )
        append_changes(union_all(changes), commit, CHANGES_TABLE)

    def flush(self, commit: Commit) -> None:
        open_orders = commit.table("open_orders")
        if open_orders.periods:
            flush_columns = {
                "at_seq": F.lit(None).cast("bigint"),
                "is_add": F.lit(True),
            }
            append_changes(
                self._as_timeouts(open_orders.read().withColumns(flush_columns)),
                commit,
                CHANGES_TABLE,
            )
            open_orders.clear()

    def following(self, store: Store) -> AbstractContextManager[CommitCallback]:
        print_options = {
            "label": "kind",
            "order": ["at_seq", "is_add", "seq"],
            "n_rows": self.printed_rows,
        }
        return nullcontext(partial(print_added, table=CHANGES_TABLE, **print_options))

    def result(self, store: Store) -> DataFrame:
        return store.read(CHANGES_TABLE).drop("version")

    def _clicks(self, clicks: DataFrame, commit: Commit, batch_stats: Row) -> DataFrame:
        def keep_first_daily_clicks(df: DataFrame) -> DataFrame:
            return top_n(df, _CLICK_KEY, EVENT_ORDER, self.cap + 1).drop("row_num")

        clicks = clicks.select("*", day_end())
        history = commit.table("first_clicks", "day_end")
        events = _union_with_stored(clicks, history, _CLICK_KEY)
        n_events = None if history.periods else batch_stats.n_rows
        history.append(keep_first_daily_clicks(clicks), keep_first_daily_clicks)
        changes = kth_row_changelog(
            events, _CLICK_KEY, self.cap + 1, commit.cached, n_events
        )
        return _to_alert_changes(changes, BLACKLIST, "user_id", F.col("epoch_s"))

    def _logins(self, logins: DataFrame, commit: Commit, batch_stats: Row) -> DataFrame:
        def keep_first_and_last_per_second(df: DataFrame) -> DataFrame:
            attempt = F.struct("seq", "login_state")
            first_and_last = F.array_distinct(
                F.array(F.min(attempt), F.max(attempt))
            ).alias("ends")
            per_second = df.groupBy("user_id", "epoch_s").agg(first_and_last)
            return per_second.select("user_id", "epoch_s", F.inline("ends"))

        history = commit.table("login_edges", "epoch_s")
        events = _union_with_stored(logins, history, ["user_id"], self.fail_within_s)
        n_events = None if history.periods else batch_stats.n_rows
        history.append(
            keep_first_and_last_per_second(logins), keep_first_and_last_per_second
        )
        changes = consecutive_pair_changelog(
            events, "user_id", is_failure(), self.fail_within_s, n_events
        )
        return _to_alert_changes(changes, LOGIN_FAIL, "user_id", F.col("epoch_s"))

    def _orders(self, orders: DataFrame, commit: Commit, batch_stats: Row) -> DataFrame:
        # Pending create events stay in open_orders and move to order_history if they raise an alert.
        last_s = F.lit(batch_stats.last_s).cast("bigint").alias("epoch_s")
        max_time_df = orders.sparkSession.range(1, numPartitions=1).select(last_s)
        previous_clock, _ = advance_clock(max_time_df, commit)
        new_events = filter_creates_and_pays(orders)
        limit_s = self.pay_limit_s
        history = commit.table("order_history", "epoch_s")
        open_orders = commit.table("open_orders")
        events = _union_with_stored(new_events, history, ["order_id"], 2 * limit_s)
        events = events.unionByName(open_orders.read(like=new_events))
        counts = (
            ()
            if history.periods or open_orders.periods
            else (batch_stats.n_creates, batch_stats.n_pays)
        )
        creates = with_first_response(
            events, "order_id", is_create(), is_pay(), limit_s, *counts
        )
        deadline_s = saturating_add_seconds("epoch_s", limit_s)
        creates = with_deadline_arrival(creates, orders, deadline_s, commit.cached)

        was_due = deadline_s <= F.lit(previous_clock).cast("bigint")
        raised_seq = F.when(was_due, F.col("seq")).when(
            F.isnotnull("due_at"), F.greatest("seq", "due_at")
        )
        is_unpaid = F.isnull("answered_at")
        candidates = commit.cached(
            creates.filter(is_unpaid | (raised_seq < F.col("answered_at")))
        )
        open_orders.replace(
            candidates.filter(is_unpaid & raised_seq.isNull()).select(
                *new_events.columns
            )
        )
        # Wait for this write to materialize the cache. Concurrent writes would recompute the same rows.
        commit.wait_for_writes()
        new_timeouts = candidates.filter(
            is_unpaid & (raised_seq >= batch_stats.first_seq)
        )
        history.append(
            new_events.filter(is_pay()).unionByName(
                new_timeouts.select(*new_events.columns)
            )
        )

        change_columns = F.posexplode(F.array("answered_at", raised_seq)).alias(
            "is_add", "at_seq"
        )
        changes = candidates.select("*", change_columns).withColumn(
            "is_add", F.col("is_add").cast("boolean")
        )
        return self._as_timeouts(changes)

    def _as_timeouts(self, changes: DataFrame) -> DataFrame:
        return _to_alert_changes(
            changes,
            ORDER_TIMEOUT,
            "order_id",
            saturating_add_seconds("epoch_s", self.pay_limit_s),
        )


def get_active_alerts(changes: DataFrame) -> DataFrame:
    """Return the alerts that remain active after applying all ``changes``."""
    return compute_net_changes(changes.drop("at_seq")).drop("is_add")


def _summarize_batch(batch: DataFrame) -> dict[str, Row]:
    """Compute each log's first sequence number, latest event time and row counts in one pass."""
    log_stats = batch.groupBy("log").agg(
        F.min("seq").alias("first_seq"),
        F.max("epoch_s").alias("last_s"),
        F.count("*").alias("n_rows"),
        F.count_if(is_create()).alias("n_creates"),
        F.count_if(is_pay()).alias("n_pays"),
    )
    return {summary.log: summary for summary in log_stats.collect()}


def _union_with_stored(
    df: DataFrame, table: Table, keys: Sequence[str], margin_s: int = 0
) -> DataFrame:
    if not table.periods:
        return df
    stored = null_safe_semi_join(
        table.near(df, margin_s), df.select(*keys).distinct(), keys, salted=True
    )
    return table.commit.cached(df.unionByName(stored))


def _to_alert_changes(
    changes: DataFrame, kind: str, subject_col: str, alert_s: Column
) -> DataFrame:
    return changes.select(
        F.lit(kind).alias("kind"),
        "seq",
        "at_seq",
        "is_add",
        F.col(subject_col).alias("subject_id"),
        alert_s.alias("alert_s"),
    )
