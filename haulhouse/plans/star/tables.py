"""Star schema definitions for the eight dimensions and the fact tables. Brand and age band use natural keys."""

from haulhouse.functions.costs import MONEY_TYPE
from haulhouse.sources.schema import Field, foreign_key, optional, table

DIM_TASK = table("dim_task", Field("task_id", "bigint"), Field("name", "string"))
DIM_ROUTE = table(
    "dim_route",
    Field("route_id", "bigint"),
    Field("origin_city", "string"),
    Field("destination_city", "string"),
)
DIM_WORKSHOP = table(
    "dim_workshop", Field("workshop_id", "bigint"), Field("name", "string")
)
DIM_BRAND = table("dim_brand", Field("brand", "string"))
DIM_MODEL = table("dim_model", Field("model_id", "bigint"), Field("name", "string"))
DIM_TRUCK = table("dim_truck", Field("truck_id", "bigint"), Field("plate", "string"))
DIM_PERIOD = table(
    "dim_period",
    Field("period_id", "bigint"),
    Field("year", "int"),
    Field("period", "string"),
    Field("starts_on", "date"),
    Field("ends_on", "date"),
)
DIM_AGE_BAND = table(
    "dim_age_band",
    Field("age_band", "string"),
    optional("min_age", "int"),
    optional("max_age", "int"),
)

# `downtime_days` is non-additive: it is the truck's maximum for the period, repeated on each of its rows.
FACT_MAINTENANCE = table(
    "fact_maintenance",
    foreign_key("period_id", DIM_PERIOD, required=True),
    foreign_key("workshop_id", DIM_WORKSHOP, required=True),
    foreign_key("task_id", DIM_TASK, required=True),
    foreign_key("truck_id", DIM_TRUCK, required=True),
    foreign_key("model_id", DIM_MODEL, required=True),
    foreign_key("brand", DIM_BRAND, required=True),
    Field("downtime_days", "int"),
    Field("cost", MONEY_TYPE),
    Field("avg_deviation", "decimal(12,2)"),
    key_width=4,
)
FACT_TRIP = table(
    "fact_trip",
    foreign_key("period_id", DIM_PERIOD, required=True),
    foreign_key("truck_id", DIM_TRUCK, required=True),
    foreign_key("route_id", DIM_ROUTE, required=True),
    foreign_key("age_band", DIM_AGE_BAND, required=True),
    foreign_key("model_id", DIM_MODEL, required=True),
    foreign_key("brand", DIM_BRAND, required=True),
    Field("revenue", MONEY_TYPE),
    Field("driver_cost", MONEY_TYPE),
    Field("fuel_cost", MONEY_TYPE),
    key_width=4,
)

FACT_MAINTENANCE_CORRECTED = table(
    "fact_maintenance_corrected",
    Field("period_id", "bigint"),
    Field("workshop_id", "bigint"),
    Field("task_id", "bigint"),
    Field("truck_id", "bigint"),
    optional("model_id", "bigint"),
    optional("brand", "string"),
    Field("execution_count", "bigint"),
    Field("cost", MONEY_TYPE),
    Field("deviation_sum", "bigint"),
    Field("downtime_days", "int"),
    key_width=4,
)
FACT_TRIP_CORRECTED = table(
    "fact_trip_corrected",
    Field("period_id", "bigint"),
    Field("truck_id", "bigint"),
    Field("route_id", "bigint"),
    Field("age_band", "string"),
    optional("model_id", "bigint"),
    optional("brand", "string"),
    Field("trip_count", "bigint"),
    Field("revenue", MONEY_TYPE),
    Field("driver_cost", MONEY_TYPE),
    Field("fuel_cost", MONEY_TYPE),
    key_width=4,
)
