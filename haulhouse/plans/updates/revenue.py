"""Update revenue in the stored trip fact without recomputing or reloading its costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.costs import STANDARD_RATES, Rates
from haulhouse.functions.periods import with_year_and_period
from haulhouse.operators.keyed_table import KeyedTable
from haulhouse.plans.star import booked
from haulhouse.plans.star.tables import FACT_TRIP
from haulhouse.sources.fleet import (
    EMPLOYEES,
    ROUTES,
    TRIPS,
    TRUCK_MODELS,
    TRUCKS,
    Fleet,
    FleetSource,
)
from haulhouse.sources.layer import Layer, WarehouseDir
from haulhouse.sources.scratch import materialize, release

TRIP_ACCOUNTS = "trip_accounts"

# Input tables that determine which fact rows exist and their costs.
_COST_INPUTS = (TRIPS, ROUTES, EMPLOYEES, TRUCKS, TRUCK_MODELS)


def update_trip_revenue(
    spark: SparkSession,
    source: FleetSource,
    warehouse_dir: WarehouseDir = None,
    rates: Rates = STANDARD_RATES,
) -> DataFrame:
    """Update the revenue of each stored row of the booked trip fact and return the rows with their `action`.

    Package lines are billed, corrected and returned long after their trip ends. The first run therefore loads the rows
    with their costs and zero revenue, and each run rewrites only the buckets containing a revenue change. Changed rows
    are marked 'updated' and the rest 'unchanged'.

    If the trips, their parent tables or the rates have changed, costs are compared too. New rows are then 'inserted'
    and rows without a trip are deleted in one atomic commit, so readers see either the old fact or the new one.
    """
    fleet = Fleet.open(spark, source)
    layer = Layer(spark, warehouse_dir, TRIP_ACCOUNTS)
    fact_df = booked.trip_fact(fleet, booked.periods_with_trips(fleet), rates)
    # Cluster rows by period, since most corrections affect only the last few periods.
    clustering_key = F.col("period_id") * 2**40 + F.pmod(
        F.xxhash64(*FACT_TRIP.key), F.lit(2**40)
    )
    fact = KeyedTable(layer, FACT_TRIP, address=clustering_key)
    cost_input_versions = {table.name: fleet.stamp(table) for table in _COST_INPUTS} | {
        "rates": str(rates)
    }
    if not layer.version:
        costs_df = materialize(fact_df.withColumn("revenue", F.lit(0)), "costs")
        layer.publish(*fact.load(costs_df), costed=cost_input_versions)
        release(costs_df)
    if cost_input_versions == layer.marks["costed"]:
        layer.publish(*fact.update_from(fact_df.select(*FACT_TRIP.key, "revenue")))
    else:
        layer.publish(*fact.sync(fact_df), costed=cost_input_versions)
    return with_year_and_period(fact.read_with_actions())
