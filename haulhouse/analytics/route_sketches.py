"""Approximate route statistics from fixed-size sketches, so memory per route is bounded regardless of trip volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.durations import elapsed_seconds
from haulhouse.functions.sketches import distinct_estimate, distinct_sketch
from haulhouse.sources.fleet import Fleet, FleetSource
from haulhouse.sources.layer import Layer, WarehouseDir
from haulhouse.sources.schema import Field, table

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)

ROUTE_SKETCHES = table(
    "route_sketches",
    Field("route_id", "bigint"),
    Field("year", "int"),
    Field("trip_count", "bigint"),
    Field("trucks", "binary"),
    Field("drivers", "binary"),
    key_width=2,
)


def sketch_routes(trips: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of trucks and drivers per route and trip end year."""
    return (
        trips.filter("route_id IS NOT NULL")
        .groupBy("route_id", F.year("ended_at").alias("year"))
        .agg(
            F.count("*").alias("trip_count"),
            distinct_sketch("truck_id").alias("trucks"),
            distinct_sketch("driver_id").alias("drivers"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any number of loads into distinct count estimates per route, by year and overall."""
    estimates = [
        distinct_estimate(name).alias(f"{name}_estimate")
        for name in ("trucks", "drivers")
    ]
    return (
        sketches.groupingSets([("route_id", "year"), ("route_id",)], "route_id", "year")
        .agg(F.sum("trip_count").alias("trip_count"), *estimates)
        .withColumn("year", F.expr("coalesce(string(year), 'all')"))
        .withColumnRenamed("year", "span")
    )


def approx_route_reach(
    spark: SparkSession, source: FleetSource, warehouse_dir: WarehouseDir = None
) -> DataFrame:
    """Estimate the distinct trucks and drivers on each route, per year and overall, and store the sketches.

    `span` is the trip end year, or 'all'. New trips can be added incrementally with `sketch_routes` and
    `estimate_reach`, without rescanning existing trips.
    """
    sketches = sketch_routes(Fleet.open(spark, source).trips)
    return estimate_reach(
        Layer(spark, warehouse_dir, "sketches").replace(ROUTE_SKETCHES, sketches)
    )


def approx_trip_duration(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each route's travel time, in seconds.

    Each value is a duration observed on the route, not interpolated. Trips without a positive duration are excluded.
    """
    duration = elapsed_seconds(F.col("started_at"), F.col("ended_at"))
    quantiles = F.percentile_approx(
        duration, [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        Fleet.open(spark, source)
        .trips.filter("route_id IS NOT NULL AND ended_at > started_at")
        .groupBy("route_id")
        .agg(F.count("*").alias("trip_count"), quantiles.alias("seconds"))
        .selectExpr(
            "route_id",
            "trip_count",
            *(f"seconds[{i}] AS p{p}_seconds" for i, p in enumerate(PERCENTILES)),
        )
    )
