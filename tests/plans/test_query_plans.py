"""Check the physical plan properties that determine whether a query scales."""

import re
from itertools import repeat

import pytest

from eventlens import catalog
from eventlens.functions.time import MIN_EPOCH_S, MAX_EPOCH_S
from eventlens.plans.ads.reports import blacklist
from eventlens.plans.items.reports import hot_items
from eventlens.sources.feeds import FEEDS, parse_valid_lines
from eventlens.sources.logs import AD_CLICKS, BEHAVIOR, LOG_LINES
from tests.support import MIDNIGHT, write_logs
from tests.tangled import tangled_logs

# Timestamps in the wrong unit (milliseconds, microseconds) and at both ends of the range.
INVALID_TIMESTAMPS = (
    MIDNIGHT * 10**3,
    MIDNIGHT * 10**6,
    MAX_EPOCH_S,
    MAX_EPOCH_S - 4000,
    MIN_EPOCH_S,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of_steps(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every write and checkpoint, including in micro-batches."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(method):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return method(df, *args)

        return wrapper

    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
    return plans


@pytest.fixture(scope="module")
def broken_clocks_dir(tmp_path_factory) -> str:
    """Write ``tangled_logs`` with every fourth timestamp corrupted, including in raw lines."""

    def corrupt_timestamp(column: str, value, timestamp: int):
        if column == "line" and value:
            return re.sub(r",\d{10}$", f",{timestamp}", value)
        return timestamp if column.startswith("epoch_") else value

    logs = {
        log: [
            (
                row
                if i % 4
                else tuple(
                    map(
                        corrupt_timestamp,
                        log.types,
                        row,
                        repeat(INVALID_TIMESTAMPS[i % 5]),
                    )
                )
            )
            for i, row in enumerate(dict.fromkeys(rows))
        ]
        for log, rows in tangled_logs().items()
    }
    return write_logs(tmp_path_factory.mktemp("broken-clocks"), logs)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, shop_dir, plan_of):
    plan = plan_of(hot_items(BEHAVIOR.load(spark, shop_dir)))
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,epoch_s:bigint>" in plan


def test_blacklist_applies_window_group_limit_before_shuffle(spark, shop_dir, plan_of):
    assert "row_number(), 101, Partial" in plan_of(
        blacklist(AD_CLICKS.load(spark, shop_dir))
    )


def test_line_is_split_only_once(spark, shop_dir, plan_of):
    orders = parse_valid_lines(LOG_LINES.load(spark, shop_dir), FEEDS["orders"])
    assert plan_of(orders).count("split(") == 1


@pytest.mark.parametrize("name", catalog.queries())
def test_query_tolerates_invalid_timestamps_and_batch_plans_avoid_cross_joins_and_python_udfs(
    spark, small_parts, broken_clocks_dir, plans_of_steps, name
):
    catalog.queries()[name](spark, broken_clocks_dir).write.format("noop").mode(
        "append"
    ).save()
    plans = "".join(plans_of_steps)
    assert plans and not re.findall(
        "Cartesian|NestedLoop|EvalPython|InArrow|InPandas", plans
    )
