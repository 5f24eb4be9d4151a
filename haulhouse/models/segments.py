"""Truck segmentation by usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from haulhouse.sources.fleet import Fleet, FleetSource
from haulhouse.sources.scratch import materialize_with_metrics

FEATURES = ("trip_count", "mean_km", "litres_per_100km")
SEED = 1


def truck_segments(
    spark: SparkSession, source: FleetSource, segments: int = 4
) -> DataFrame:
    """Cluster trucks with k-means on standardised trip count, trip length and fuel consumption.

    Segments separate long-haul from local trucks and high from low fuel consumption. Labels are 0-based and unordered.
    """
    fleet = Fleet.open(spark, source)
    usage = (
        fleet.trips.join(fleet.routes.filter("km > 0"), "route_id")
        .groupBy("truck_id")
        .agg(
            F.expr("count(*) AS trip_count"),
            F.expr("sum(km) / count(*) AS mean_km"),
            F.expr("100 * sum(fuel_used) / sum(km) AS litres_per_100km"),
        )
        .join(fleet.trucks, "truck_id", "left_semi")
    )
    stat_exprs = {
        name: F.expr(f"struct(avg({name}) AS mean, stddev_pop({name}) AS deviation)")
        for name in FEATURES
    }
    usage, stats = materialize_with_metrics(usage, "usage", **stat_exprs)
    if not any(stats[name].deviation for name in FEATURES):
        return usage.withColumn("segment", F.lit(0))
    standardised = F.array(*(_standardised(name, stats[name]) for name in FEATURES))
    features_df = usage.withColumn("features", array_to_vector(standardised))
    model = KMeans(k=segments, seed=SEED, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def _standardised(name: str, stats: Row) -> Column:
    return (
        (F.col(name) - stats.mean) / stats.deviation if stats.deviation else F.lit(0.0)
    )
