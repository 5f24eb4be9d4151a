"""The 17 normalised tables."""

from haulhouse.functions.costs import MONEY_TYPE
from haulhouse.sources.schema import (
    CODE_LENGTH,
    LONG_NUMBER,
    TIME,
    Field,
    foreign_key,
    optional,
    table,
    text,
)

BRAND = table("brand", Field("brand_id", "bigint"), text("name"))
EMPLOYEE_TYPE = table(
    "employee_type", Field("employee_type_id", "bigint"), text("name")
)
ORDER_STATUS = table("order_status", Field("status_id", "bigint"), text("name"))
TASK_TYPE = table("task_type", Field("task_type_id", "bigint"), text("name"))
LABELS = (BRAND, ORDER_STATUS, TASK_TYPE, EMPLOYEE_TYPE)

ROUTE = table(
    "route",
    Field("route_id", "bigint"),
    text("origin_city"),
    text("destination_city"),
    Field("price", MONEY_TYPE),
    Field("km", "int"),
)
PACKAGE_TYPE = table(
    "package_type",
    Field("package_type_id", "bigint"),
    text("name"),
    Field("max_weight", MONEY_TYPE),
    Field("max_height", MONEY_TYPE),
    Field("max_width", MONEY_TYPE),
    Field("max_length", MONEY_TYPE),
    Field("price", MONEY_TYPE),
)
MATERIAL = table(
    "material",
    Field("material_id", "bigint"),
    text("code", CODE_LENGTH),
    text("name"),
    Field("price", MONEY_TYPE),
)
TRUCK_MODEL = table(
    "truck_model",
    Field("model_id", "bigint"),
    text("name"),
    Field("tank_capacity", "int"),
    Field("load_capacity", "int"),
    Field("max_speed", "int"),
    foreign_key("brand_id", BRAND),
)
TRUCK = table(
    "truck",
    Field("truck_id", "bigint"),
    text("chassis_no"),
    text("engine_no"),
    Field("registered_at", TIME),
    text("plate"),
    foreign_key("model_id", TRUCK_MODEL),
)
WORKSHOP = table(
    "workshop",
    Field("workshop_id", "bigint"),
    text("name"),
    text("address"),
    text("city"),
    text("email"),
    Field("phone", LONG_NUMBER),
)
EMPLOYEE = table(
    "employee",
    Field("employee_id", "bigint"),
    text("first_name"),
    text("last_name"),
    Field("national_id", LONG_NUMBER),
    text("address"),
    Field("phone", "int"),
    text("email"),
    Field("born_at", TIME),
    Field("hourly_rate", MONEY_TYPE),
    foreign_key("employee_type_id", EMPLOYEE_TYPE),
)
TASK = table(
    "task",
    Field("task_id", "bigint"),
    text("name"),
    Field("estimated_days", "int"),
    foreign_key("task_type_id", TASK_TYPE),
)
TASK_MATERIAL = table(
    "task_material",
    Field("task_material_id", "bigint"),
    optional("quantity", "int"),
    foreign_key("material_id", MATERIAL),
    foreign_key("task_id", TASK),
)
TRIP = table(
    "trip",
    Field("trip_id", "bigint"),
    Field("started_at", TIME),
    Field("ended_at", TIME),
    Field("fuel_used", "int"),
    Field("route_price", MONEY_TYPE),
    foreign_key("driver_id", EMPLOYEE),
    foreign_key("route_id", ROUTE),
    foreign_key("truck_id", TRUCK),
)
TRIP_PACKAGE = table(
    "trip_package",
    Field("trip_package_id", "bigint"),
    Field("quantity", "int"),
    Field("unit_price", MONEY_TYPE),
    foreign_key("package_type_id", PACKAGE_TYPE),
    foreign_key("trip_id", TRIP),
)
WORK_ORDER = table(
    "work_order",
    Field("order_id", "bigint"),
    Field("ordered_at", TIME),
    foreign_key("truck_id", TRUCK),
    foreign_key("workshop_id", WORKSHOP),
    foreign_key("status_id", ORDER_STATUS),
)
ORDER_TASK = table(
    "order_task",
    Field("order_task_id", "bigint"),
    Field("planned_at", TIME),
    Field("started_at", TIME),
    Field("ended_at", TIME),
    foreign_key("order_id", WORK_ORDER),
    foreign_key("task_id", TASK),
    foreign_key("mechanic_id", EMPLOYEE),
)
