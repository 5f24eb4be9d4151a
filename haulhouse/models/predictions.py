"""Fuel consumption and repair overrun models that train on data before a cutoff date and score the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.costs import task_days
from haulhouse.models.effects import LINEAR, LOGISTIC, EffectsModel, aggregate_labels
from haulhouse.sources.fleet import Fleet, FleetSource
from haulhouse.sources.layer import Layer, WarehouseDir

TRAINING_CUTOFF_DATE = date(2023, 7, 1)
LOAD_CLASS_KG = 5000

# The target is log litres per kilometre, which makes effects multiplicative and dampens data entry errors. The load
# class is the fallback for truck models with no trip history.
FUEL_MODEL = EffectsModel(
    LINEAR, ("load_class", "model_id", "truck_id", "route_id"), prior_rows=2
)
OVERRUN_MODEL = EffectsModel(
    LOGISTIC, ("task_id", "workshop_id", "mechanic_id"), prior_rows=6
)


def _with_truck_and_km(trips: DataFrame, fleet: Fleet) -> DataFrame:
    models = fleet.truck_models.selectExpr(
        "model_id", f"load_capacity DIV {LOAD_CLASS_KG} AS load_class"
    )
    trucks = fleet.trucks.select("truck_id", "model_id").join(
        models, "model_id", "left"
    )
    return trips.join(
        fleet.routes.filter("km > 0").select("route_id", "km"), "route_id"
    ).join(trucks, "truck_id")


def _label_task_overruns(fleet: Fleet) -> DataFrame:
    orders = fleet.work_orders.select("order_id", "workshop_id")
    tasks = fleet.order_tasks.join(
        fleet.repair_tasks.select("task_id", "estimated_days"), "task_id"
    )
    return tasks.join(orders, "order_id").withColumn(
        "overran", task_days() > F.col("estimated_days")
    )


def score_trip_fuel(fleet: Fleet, model: Layer) -> DataFrame:
    """Compute `predicted_fuel` for the fleet's trips using a saved model."""
    scored = FUEL_MODEL.predict(_with_truck_and_km(fleet.trips, fleet), model)
    return scored.selectExpr(
        "trip_id", "fuel_used", "km * exp(prediction) AS predicted_fuel"
    )


def score_task_overrun(fleet: Fleet, model: Layer) -> DataFrame:
    """Compute `overrun_probability` for the fleet's order tasks using a saved model."""
    scored = OVERRUN_MODEL.predict(_label_task_overruns(fleet), model)
    return scored.selectExpr(
        "order_task_id", "overran", "prediction AS overrun_probability"
    )


def predict_trip_fuel(
    spark: SparkSession,
    source: FleetSource,
    warehouse_dir: WarehouseDir = None,
    cutoff: date = TRAINING_CUTOFF_DATE,
) -> DataFrame:
    """Fit fuel consumption by truck and route on trips started before `cutoff`, and score the remaining trips.

    Only trips with positive fuel and distance on a known truck are used. The model is saved for `score_trip_fuel`.
    """
    fleet = Fleet.open(spark, source)
    model = Layer(spark, warehouse_dir, "fuel_model")
    valid_trips = fleet.trips.filter("fuel_used > 0")
    before_cutoff = F.col("started_at") < cutoff
    label_stats = aggregate_labels(
        valid_trips.filter(before_cutoff), F.ln("fuel_used"), "truck_id", "route_id"
    )
    FUEL_MODEL.fit(
        _with_truck_and_km(label_stats, fleet).withColumn(
            "total", F.expr("total - rows * ln(km)")
        ),
        model,
    )
    return score_trip_fuel(
        fleet.replacing(trips=valid_trips.filter(~before_cutoff)), model
    )


def predict_task_overrun(
    spark: SparkSession,
    source: FleetSource,
    warehouse_dir: WarehouseDir = None,
    cutoff: date = TRAINING_CUTOFF_DATE,
) -> DataFrame:
    """Fit overrun probability by task, workshop and mechanic, and score tasks planned on or after `cutoff`.

    To avoid label leakage, training uses only tasks that were both planned and completed before the cutoff.
    """
    fleet = Fleet.open(spark, source)
    model = Layer(spark, warehouse_dir, "overrun_model")
    before_cutoff = F.col("planned_at") < cutoff
    train_df = _label_task_overruns(fleet).filter(
        before_cutoff & (F.col("ended_at") < cutoff)
    )
    OVERRUN_MODEL.fit(
        aggregate_labels(
            train_df, F.col("overran").cast("int"), *OVERRUN_MODEL.factors
        ),
        model,
    )
    return score_task_overrun(
        fleet.replacing(order_tasks=fleet.order_tasks.filter(~before_cutoff)), model
    )
