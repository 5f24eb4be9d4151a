"""Helpers for inspecting a query's executed plan and metrics."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def executed_plan(df: DataFrame):
    """Run a query and return its physical plan. The session must have adaptive query execution disabled."""
    df.collect()
    return df._jdf.queryExecution().executedPlan()


def iter_plan_nodes(plan) -> Iterator:
    """Yield a plan's nodes, without descending into broadcast exchanges."""
    yield plan
    children = plan.children()
    for index in range(
        0 if plan.nodeName() == "BroadcastExchange" else children.size()
    ):
        yield from iter_plan_nodes(children.apply(index))


def find_scans(plan, table_name: str) -> list:
    return [
        node
        for node in iter_plan_nodes(plan)
        if node.nodeName().endswith(f".{table_name}")
    ]


def get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()
