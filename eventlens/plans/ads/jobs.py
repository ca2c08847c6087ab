"""Jobs that maintain the ad click counts and the blacklist."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import SHOP_ZONE, day_seconds
from eventlens.job import Job
from eventlens.operators.rows import top_n, union_all, null_safe_semi_join
from eventlens.operators.timeline import EVENT_ORDER
from eventlens.operators.windows import LAST_HOUR, Windows
from eventlens.plans.ads.reports import (
    CAP_KEY,
    DAILY_CAP,
    to_blacklist_warnings,
    blacklist,
    with_click_day,
)
from eventlens.sinks.quarantine import quarantine_invalid_rows
from eventlens.sinks.store import Commit, Table
from eventlens.sources.logs import AD_CLICKS
from eventlens.streaming.counts import COUNTS_TABLE, upsert_window_counts
from eventlens.streaming.live import LiveJob


@dataclass(frozen=True)
class AdClicksByProvince(LiveJob):
    """Count ad clicks per province and sliding window. Late clicks update their event-time windows.

    Tables: counts, rejects.
    """

    inputs = (AD_CLICKS,)
    result_table = COUNTS_TABLE
    rereads_batch = False

    window_s: int = LAST_HOUR.size_s
    slide_s: int = LAST_HOUR.slide_s

    @property
    def windows(self) -> Windows:
        return Windows(self.window_s, self.slide_s)

    def prepare(self, clicks: DataFrame) -> DataFrame:
        return clicks.select("seq", "province", "epoch_s")

    def update(self, rows: DataFrame, commit: Commit) -> None:
        upsert_window_counts(
            commit, self.usable(rows, commit), ["province"], self.windows
        )

    def usable(self, clicks: DataFrame, commit: Commit) -> DataFrame:
        return quarantine_invalid_rows(
            clicks, commit, "epoch_s", until=self.windows.last_end("epoch_s")
        )


@dataclass(frozen=True)
class CappedAdClicks(AdClicksByProvince):
    """Count ad clicks per province and sliding window, up to the daily cap per user and ad.

    Late clicks are ranked by event time. If one pushes an already counted click over the cap, that
    click is retracted from the counts and the warning is updated to refer to it.
    Tables: counts, blacklist, leading_clicks, rejects.
    """

    rereads_batch = True

    cap: int = DAILY_CAP
    zone: str = SHOP_ZONE

    def prepare(self, clicks: DataFrame) -> DataFrame:
        return clicks.drop("city")

    def update(self, rows: DataFrame, commit: Commit) -> None:
        clicks = with_click_day(self.usable(rows, commit), self.zone)
        has_cap_key = F.isnotnull("user_id") & F.isnotnull("ad_id")
        state_table = commit.table("leading_clicks", day_seconds())
        ranked = commit.cached(
            self._place_among(state_table, clicks.filter(has_cap_key))
        )
        state_table.append(ranked.filter("is_new").select(*clicks.columns))
        first_over_cap = ranked.filter(F.col("place") == self.cap + 1)
        _upsert_warnings(commit, to_blacklist_warnings(first_over_cap, self.cap))

        is_within_cap = F.col("place") <= self.cap
        was_counted = ~F.col("is_new") & (F.col("old_place") <= self.cap)
        deltas = union_all(
            [
                ranked.withColumn(
                    "change", is_within_cap.cast("bigint") - was_counted.cast("bigint")
                ),
                clicks.filter(~has_cap_key).withColumn("change", F.lit(1)),
            ]
        )
        deltas = deltas.filter(F.col("change") != 0)
        upsert_window_counts(
            commit, deltas, ["province"], self.windows, F.col("change")
        )

    def _place_among(self, state_table: Table, clicks: DataFrame) -> DataFrame:
        """Rank new ``clicks`` together with the stored clicks for the same keys.

        ``place`` is a click's rank within the day and ``old_place`` is its rank among stored clicks.
        Only the first ``cap + 1`` of either set matter, so bursts are truncated before any shuffle.
        """
        stored = null_safe_semi_join(
            state_table.near(clicks), clicks.select(*CAP_KEY).distinct(), CAP_KEY
        )
        new = top_n(clicks, CAP_KEY, EVENT_ORDER, self.cap + 1).drop("row_num")
        combined = union_all(
            [
                new.withColumn("is_new", F.lit(True)),
                stored.withColumn("is_new", F.lit(False)),
            ]
        )
        window_spec = Window.partitionBy(*CAP_KEY).orderBy(*EVENT_ORDER)
        ranked = combined.withColumns(
            {
                "place": F.row_number().over(window_spec),
                "old_place": F.count_if(~F.col("is_new")).over(window_spec),
            }
        )
        return ranked.filter(~F.col("is_new") | (F.col("place") <= self.cap + 1))


@dataclass(frozen=True)
class AdBlacklist(Job):
    """Upsert one warning per user, ad and day that exceeds the click cap. Reruns are idempotent.

    Tables: blacklist.
    """

    inputs = (AD_CLICKS,)
    result_table = "blacklist"

    cap: int = DAILY_CAP
    zone: str = SHOP_ZONE

    def update(self, rows: DataFrame, commit: Commit) -> None:
        _upsert_warnings(commit, blacklist(rows, self.cap, self.zone))


def _upsert_warnings(commit: Commit, warnings: DataFrame) -> None:
    commit.table("blacklist", day_seconds()).upsert(warnings, CAP_KEY)
