"""Helpers for reading SQL metrics from an executed physical plan."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def execute_and_walk_plan(df: DataFrame) -> Iterator[JavaObject]:
    """Execute ``df`` and traverse its physical plan in pre-order."""
    df.collect()
    return walk_plan(df._jdf.queryExecution().executedPlan())


def walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from walk_plan(node.children().apply(i))


def metric(node: JavaObject, name: str) -> int:
    """Return the value of the named metric, or 0 if ``node`` has no such metric."""
    return node.metrics().apply(name).value() if node.metrics().contains(name) else 0
