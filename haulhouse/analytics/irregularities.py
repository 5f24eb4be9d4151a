"""Anomaly detection for trip records."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.costs import money_total
from haulhouse.functions.durations import elapsed_seconds
from haulhouse.functions.rows import all_not_null
from haulhouse.operators.running import (
    max_before,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from haulhouse.operators.skew import splittable
from haulhouse.sources import master as m
from haulhouse.sources.fleet import Fleet, FleetSource
from haulhouse.sources.scratch import materialize

EXCESSIVE_FUEL_RATIO = Decimal("1.5")


def fuel_outliers(
    spark: SparkSession, source: FleetSource, factor: Decimal = EXCESSIVE_FUEL_RATIO
) -> DataFrame:
    """Find trips whose fuel consumption exceeds `factor` times the exact median for their truck model.

    Outliers suggest leaks, theft or data entry errors. Consumption is compared in whole millilitres per kilometre,
    using only trips with positive fuel and distance.
    """
    fleet = Fleet.open(spark, source)
    trips = (
        fleet.trips.filter("fuel_used > 0")
        .join(fleet.routes.filter("km > 0"), "route_id")
        .join(fleet.trucks.filter("model_id IS NOT NULL"), "truck_id")
        .selectExpr(
            "trip_id", "truck_id", "model_id", "(1000L * fuel_used) DIV km AS ml_per_km"
        )
    )
    histogram = materialize(
        trips.groupBy("model_id", "ml_per_km").agg(F.count("*").alias("trips")), "fuel"
    )
    cumulative = with_running_aggregates(
        histogram,
        "model_id",
        ["ml_per_km"],
        below=sum_before("trips"),
        above=sum_after("trips"),
    )
    # The lower median is the value with fewer than half of the trips below it and at most half above.
    medians = cumulative.fillna(0).filter(
        "below < trips + above AND above <= trips + below"
    )
    return (
        trips.join(
            splittable(medians).selectExpr("model_id", "ml_per_km AS median_ml_per_km"),
            "model_id",
        )
        .filter(F.col("ml_per_km") > F.col("median_ml_per_km") * factor)
        .select(*trips.columns, "median_ml_per_km")
    )


def trip_load_factor(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Compare each exported trip's maximum payload, based on package weight limits, with the truck's capacity.

    Trips are keyed by plate, start time and driver. `load_factor` and `overloaded` are null unless the capacity is
    positive.
    """
    package_lines = m.select_fields(
        Fleet.open(spark, source).master,
        m.TRIP_KEY,
        m.PACKAGE_LINE,
        max_weight=m.PACKAGE_TYPE["max_weight"],
        capacity=m.MODEL["load_capacity"],
    )
    payload = money_total(F.expr("sum(quantity * max_weight)"))
    return (
        package_lines.filter(all_not_null(m.TRIP_KEY))
        .groupBy(*m.TRIP_KEY)
        .agg(payload.alias("payload_kg"), F.max("capacity").alias("capacity_kg"))
        .selectExpr(
            "*",
            "IF(capacity_kg > 0, double(payload_kg) / capacity_kg, NULL) AS load_factor",
            "IF(capacity_kg > 0, payload_kg > capacity_kg, NULL) AS overloaded",
        )
    )


def driver_double_booking(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Find trips that overlap any earlier trip by the same driver, causing hours to be paid twice.

    `busy_until` is the latest end time of the driver's earlier trips, and `overlap_seconds` is how much of this trip
    falls before it. A trip that starts exactly when another ends does not overlap it.
    """
    trips = Fleet.open(spark, source).trips.select(
        "trip_id", "driver_id", "started_at", "ended_at"
    )
    valid_trips = trips.filter("driver_id IS NOT NULL AND ended_at > started_at")
    overlap = elapsed_seconds(F.col("started_at"), F.least("ended_at", "busy_until"))
    return (
        with_running_aggregates(
            valid_trips,
            "driver_id",
            ["started_at", "trip_id"],
            busy_until=max_before("ended_at"),
        )
        .filter("started_at < busy_until")
        .select("trip_id", "driver_id", "busy_until", overlap.alias("overlap_seconds"))
    )


def trips_during_repair(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Find trips recorded while their truck was under repair, with the number of overlapping tasks.

    The count is the tasks started before the trip ends minus those finished by the time it starts. Both are
    running counts over the truck's timeline, which avoids a range join between trips and tasks.
    """
    fleet = Fleet.open(spark, source)
    is_valid = "truck_id IS NOT NULL AND ended_at > started_at"
    tasks = fleet.order_tasks.join(fleet.work_orders, "order_id").filter(is_valid)
    tasks = materialize(
        tasks.select("truck_id", "order_task_id", "started_at", "ended_at"), "repairs"
    )
    # Events with the same timestamp sort in this order, so adjacent intervals don't count as overlapping.
    task_end, trip_start, trip_end, task_start = range(4)
    timeline = _unpivot_events(tasks, "order_task_id", task_start, task_end).union(
        _unpivot_events(fleet.trips.filter(is_valid), "trip_id", trip_start, trip_end)
    )
    event = F.col("event")
    running_counts = with_running_aggregates(
        timeline,
        "truck_id",
        ["time", "event", "id"],
        begun=sum_before((event == task_start).cast("int")),
        finished=sum_before((event == task_end).cast("int")),
    )
    return (
        running_counts.filter(event.isin(trip_start, trip_end))
        .groupBy(F.col("id").alias("trip_id"), "truck_id")
        .agg(
            F.expr(
                f"sum(IF(event = {trip_end}, begun, -finished)) AS overlapping_tasks"
            )
        )
        .filter("overlapping_tasks > 0")
    )


def _unpivot_events(
    intervals: DataFrame, id_column: str, start_code: int, end_code: int
) -> DataFrame:
    return intervals.selectExpr(
        "truck_id",
        f"{id_column} AS id",
        f"stack(2, started_at, {start_code}, ended_at, {end_code}) AS (time, event)",
    )
