"""Streaming trip aggregates. Each trip is joined to the trucks, drivers and routes that exist when it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.costs import (
    MONEY_TOTAL_TYPE,
    STANDARD_RATES,
    Rates,
    driver_cost,
    fuel_cost,
)
from haulhouse.functions.periods import period_of, year_and_period
from haulhouse.operators.keyed_table import KeyedTable
from haulhouse.operators.merging import StagedChange, MergedTable, make_aggregator
from haulhouse.plans.ledger import employees_keyed_by
from haulhouse.sources.fleet import TRIPS, DataDir, Fleet
from haulhouse.sources.layer import Layer, WarehouseDir
from haulhouse.sources.schema import TIME, Field, table
from haulhouse.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_table_stream,
    run_stream,
)

WINDOW_DAYS = 7

TRUCK_COSTS = table(
    "truck_costs",
    Field("truck_id", "bigint"),
    Field("period_id", "bigint"),
    Field("trip_count", "bigint"),
    Field("driver_cost", MONEY_TOTAL_TYPE),
    Field("fuel_cost", MONEY_TOTAL_TYPE),
    key_width=2,
)
ROUTE_TRAFFIC = table(
    "route_traffic",
    Field("route_id", "bigint"),
    Field("window_start", "date"),
    Field("trip_count", "bigint"),
    Field("route_charges", MONEY_TOTAL_TYPE),
    Field("fuel_used", "bigint"),
    key_width=2,
)
TRUCK_POSITIONS = table(
    "truck_positions",
    Field("truck_id", "bigint"),
    Field("last_trip_id", "bigint"),
    Field("last_ended_at", TIME),
    Field("city", "string"),
    Field("trip_count", "bigint"),
    Field("total_km", "bigint"),
)


def stream_trip_costs(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse_dir: WarehouseDir = None,
    pace: Pace = AVAILABLE_NOW,
    rates: Rates = STANDARD_RATES,
) -> DataFrame:
    """Incrementally aggregate driver and fuel costs per truck and period.

    A trip with a known truck and driver is added to the period in which it ends, no matter how late it arrives.
    """
    layer = Layer(spark, warehouse_dir, TRUCK_COSTS.name)
    costs_table = MergedTable(
        layer,
        TRUCK_COSTS,
        F.col("period_id"),
        make_aggregator(TRUCK_COSTS),
        pace.max_pieces,
    )

    def process_batch(batch_df: DataFrame) -> StagedChange:
        fleet = Fleet.open(spark, data_dir)
        return costs_table.upsert(
            batch_df.join(employees_keyed_by(fleet, "driver_id"), "driver_id")
            .groupBy("truck_id", period_of("ended_at").alias("period_id"))
            .agg(
                F.count("*").alias("trip_count"),
                F.sum(driver_cost()).alias("driver_cost"),
                fuel_cost(F.sum("fuel_used"), rates).alias("fuel_cost"),
            )
            .join(fleet.trucks, "truck_id", "left_semi")
        )

    trips_df = read_table_stream(spark, data_dir, TRIPS, pace)
    run_stream(
        trips_df.select("truck_id", "driver_id", "started_at", "ended_at", "fuel_used"),
        layer,
        process_batch,
        pace,
    )
    # Join plates at read time so that a truck whose plate changes still has a single row per period.
    enriched_df = costs_table.read().join(
        Fleet.open(spark, data_dir).trucks, "truck_id"
    )
    return enriched_df.select(
        "truck_id",
        *year_and_period(),
        "plate",
        "trip_count",
        "driver_cost",
        "fuel_cost",
    )


def stream_route_traffic(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse_dir: WarehouseDir = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate departures, route charges and fuel per route over a seven-day sliding window.

    A new window starts every midnight, so each departure falls into seven windows.
    """
    layer = Layer(spark, warehouse_dir, ROUTE_TRAFFIC.name)
    traffic_table = MergedTable(
        layer,
        ROUTE_TRAFFIC,
        period_of("window_start"),
        make_aggregator(ROUTE_TRAFFIC),
        pace.max_pieces,
    )

    def process_batch(batch_df: DataFrame) -> StagedChange:
        # Pre-aggregate so that daily totals, rather than individual trips, are exploded into seven windows.
        daily_df = traffic_table.combine(batch_df).withColumn(
            "back", F.expr(f"explode(sequence(0, {WINDOW_DAYS - 1}))")
        )
        return traffic_table.upsert(
            daily_df.withColumn("window_start", F.date_sub("window_start", "back"))
        )

    departures_df = (
        read_table_stream(spark, data_dir, TRIPS, pace)
        .filter("route_id IS NOT NULL")
        .selectExpr(
            "route_id",
            "date(started_at)",
            "1 AS trip_count",
            "route_price",
            "fuel_used",
        )
        .toDF(*ROUTE_TRAFFIC.columns)
    )
    run_stream(departures_df, layer, process_batch, pace)
    return traffic_table.read()


def stream_truck_position(
    spark: SparkSession,
    data_dir: DataDir,
    warehouse_dir: WarehouseDir = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track each truck's last known city and total distance. An out-of-order trip never overwrites a newer position.

    The latest trip is chosen by end time, with ties broken by the highest id. Trips on unknown routes are ignored.
    The data files store one row per truck.
    """
    layer = Layer(spark, warehouse_dir, TRUCK_POSITIONS.name)
    positions_table = KeyedTable(layer, TRUCK_POSITIONS)

    def process_batch(batch_df: DataFrame) -> StagedChange:
        enriched_df = batch_df.join(Fleet.open(spark, data_dir).routes, "route_id")
        arrivals_df = enriched_df.selectExpr(
            "truck_id",
            "trip_id",
            "ended_at",
            "destination_city",
            "1 AS trip_count",
            "km",
        )
        return positions_table.accumulate(
            arrivals_df.toDF(*TRUCK_POSITIONS.columns), _aggregate_positions
        )

    trips_df = read_table_stream(spark, data_dir, TRIPS, pace).filter(
        "truck_id IS NOT NULL"
    )
    run_stream(
        trips_df.select("truck_id", "trip_id", "ended_at", "route_id"),
        layer,
        process_batch,
        pace,
    )
    return positions_table.read()


def _aggregate_positions(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("truck_id")
        .agg(
            F.max(F.struct("last_ended_at", "last_trip_id", "city")).alias("last"),
            F.sum("trip_count").alias("trip_count"),
            F.sum("total_km").alias("total_km"),
        )
        .select("truck_id", "last.*", "trip_count", "total_km")
    )
