"""Tests that backlog items enter state only if they can reach the top N. All data is synthetic."""

from eventlens.functions.time import HOUR
from eventlens.plans.items.closing import FinalizedHotItems
from eventlens.sinks.store import ALL_TIME
from tests.streaming.test_clocked import read_job_state
from tests.support import MIDNIGHT, IncrementalJobRunner, assert_matches_sql, numbered


def test_only_open_windows_keep_all_items_in_state(spark, two_partitions, tmp_path):
    def make_views(hour: int, item_ids: list[int]) -> list[tuple]:
        return [(7, item_id, 1, "pv", MIDNIGHT + hour * HOUR) for item_id in item_ids]

    runner = IncrementalJobRunner(spark, tmp_path, FinalizedHotItems(), ALL_TIME)
    item_ids = [*range(100)]
    runner.deliver(numbered(make_views(0, item_ids) + make_views(3, item_ids)))
    state_rows = read_job_state(runner, "key.window_end", operatorId=2, batchId=0)
    assert (
        state_rows.count((MIDNIGHT + HOUR,)) == 5
        and state_rows.count((MIDNIGHT + 4 * HOUR,)) == 100
    )

    # The last item ranks first only if its views from both batches are summed.
    runner.deliver(
        numbered(
            make_views(3, [99]) + make_views(5, item_ids) + make_views(8, [1]), 1000
        ),
        final=True,
    )
    assert (MIDNIGHT + 4 * HOUR, 1, 99, 2) in runner.table("rankings")
    assert_matches_sql(runner.result(), "hot_items_on_time", runner.data_dir)
