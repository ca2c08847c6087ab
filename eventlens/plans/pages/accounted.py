"""Page counts using Spark's native watermark, with dropped requests recorded for auditing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from eventlens.plans.pages.reports import PAGE_WINDOWS, page_requests
from eventlens.sources.logs import ACCESS
from eventlens.streaming.lagging import AuditedWindowCounts


@dataclass(frozen=True)
class AccountedPageCounts(AuditedWindowCounts):
    """Emit per-minute page counts as the watermark closes each window, and record dropped requests.

    Tables: counts, late (each row with its window_end and the event-time clock it lagged), rejects.
    """

    inputs = (ACCESS,)
    keys = ("url",)

    delay_s: int = PAGE_WINDOWS.patience_s

    def events(self, access_log: DataFrame) -> DataFrame:
        return page_requests(access_log)
