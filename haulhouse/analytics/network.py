"""Graph analytics: truck entity resolution and connectivity between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.operators.graphs import connected_components, page_rank, shortest_paths
from haulhouse.operators.skew import with_group_totals
from haulhouse.sources import master as m
from haulhouse.sources.fleet import Fleet, FleetSource
from haulhouse.sources.scratch import materialize


def truck_identity(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Group plates linked by shared chassis or engine numbers, to track plate changes and engine swaps.

    Links are transitive. Each plate is labelled with the smallest plate in its connected component and the
    component's size; an unlinked plate forms its own component.
    """
    trucks = m.select_fields(Fleet.open(spark, source).master, m.TRUCK).drop(
        "registered_at"
    )
    trucks = materialize(trucks.filter("plate IS NOT NULL").distinct(), "trucks")
    part_numbers = trucks.unpivot(
        "plate", ["chassis_no", "engine_no"], "part", "number"
    ).filter("number IS NOT NULL")
    # Linking each plate only to the smallest plate with that part yields the same components as linking all pairs.
    edges = with_group_totals(
        part_numbers, ["part", "number"], ["plate"], first_plate=(F.min, "plate")
    )
    components = connected_components(edges.select("plate", "first_plate"))
    plate_groups = (
        trucks.selectExpr("plate AS node", "plate AS root")
        .union(components)
        .groupBy(F.col("node").alias("plate"))
        .agg(F.min("root").alias("group_plate"))
    )
    groups_with_size = with_group_totals(
        plate_groups, ["group_plate"], ["plate"], group_size=(F.sum, F.lit(1))
    )
    return groups_with_size.select("plate", "group_plate", "group_size")


def shortest_connections(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Compute all-pairs shortest paths between cities over routes with at least one trip.

    Routes are directed, and unreachable pairs are omitted. If `direct_km` exceeds `km`, a multi-leg path is shorter
    than the direct route.
    """
    fleet = Fleet.open(spark, source)
    used_routes = fleet.routes.filter("km > 0").join(
        fleet.trips.select("route_id").distinct(), "route_id", "left_semi"
    )
    city_pairs = used_routes.groupBy(
        F.col("origin_city").alias("source"), F.col("destination_city").alias("target")
    )
    edges = materialize(city_pairs.agg(F.min("km").alias("length")), "links")
    return (
        shortest_paths(edges)
        .join(
            edges.withColumnRenamed("length", "direct_km"), ["source", "target"], "left"
        )
        .toDF("origin_city", "destination_city", "km", "legs", "direct_km")
    )


def city_hub_rank(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Compute each city's departures, arrivals and PageRank, with routes weighted by trip count.

    A high score indicates heavy inbound traffic, directly or through other hubs, making the city a depot candidate.
    """
    fleet = Fleet.open(spark, source)
    edges = materialize(
        fleet.trips.groupBy("route_id")
        .count()
        .join(fleet.routes, "route_id")
        .groupBy(
            F.col("origin_city").alias("source"),
            F.col("destination_city").alias("target"),
        )
        .agg(F.sum("count").alias("weight")),
        "moves",
    )
    return (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (city, departures, arrivals)"
        )
        .groupBy("city")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
        .join(page_rank(edges).withColumnRenamed("node", "city"), "city")
    )
