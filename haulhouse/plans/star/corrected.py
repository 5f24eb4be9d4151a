"""Corrected fact tables, which include all dates, ages and tasks and count each amount exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.costs import Rates, fuel_cost
from haulhouse.plans import ledger
from haulhouse.plans.star.tables import FACT_MAINTENANCE_CORRECTED, FACT_TRIP_CORRECTED
from haulhouse.sources.fleet import ORDER_TASKS, Fleet


def trip_totals(fleet: Fleet, keys: Sequence[Column | str], rates: Rates) -> DataFrame:
    """Aggregate the additive trip measures by `keys`. The caller must filter out unknown trucks."""
    return (
        ledger.get_priced_trips(fleet)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("revenue").alias("revenue"),
            F.sum("driver_cost").alias("driver_cost"),
            fuel_cost(F.sum("fuel_used"), rates).alias("fuel_cost"),
        )
    )


def maintenance_totals(
    fleet: Fleet, keys: Sequence[Column | str], rates: Rates
) -> DataFrame:
    """Aggregate the additive maintenance measures by `keys`. The caller must filter out unknown trucks."""
    cost_sums = [F.sum(name).alias(name) for name in ("labour_cost", "material_cost")]
    return (
        ledger.get_priced_executions(fleet, rates)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("execution_count"),
            F.sum("deviation").alias("deviation_sum"),
            *cost_sums,
        )
        .withColumn("cost", F.expr("labour_cost + material_cost"))
    )


def account_totals(
    fleet: Fleet, keys: Sequence[Column | str], rates: Rates
) -> DataFrame:
    """Union the trip and maintenance totals, each grouped by `keys`, with `cost` renamed to `maintenance_cost`."""
    maintenance = maintenance_totals(fleet, keys, rates).withColumnRenamed(
        "cost", "maintenance_cost"
    )
    return trip_totals(fleet, keys, rates).unionByName(
        maintenance, allowMissingColumns=True
    )


def truck_downtimes(fleet: Fleet) -> DataFrame:
    """Compute the maximum order downtime per truck and period."""
    tasks = ledger.enrich_order_tasks(fleet.dated(ORDER_TASKS), fleet)
    return ledger.compute_max_downtime(
        ledger.compute_order_downtime(tasks, ledger.get_workshop_orders(fleet))
    )


def trip_fact(fleet: Fleet, rates: Rates) -> DataFrame:
    return ledger.with_model(
        trip_totals(fleet, FACT_TRIP_CORRECTED.key, rates), fleet, "left"
    )


def maintenance_fact(fleet: Fleet, rates: Rates) -> DataFrame:
    downtimes = ledger.with_model(truck_downtimes(fleet), fleet, "left")
    return maintenance_totals(fleet, FACT_MAINTENANCE_CORRECTED.key, rates).join(
        downtimes, ["truck_id", "period_id"]
    )
