"""Schema of the wide export, `fleet_master`: 58 nullable columns and no primary key.

Each row is either one package line of a trip or one material of a repair task, denormalized with all related
truck, employee and reference data. The export's column names are Spanish; the field groups below map warehouse
column names to them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.costs import MONEY_TYPE
from haulhouse.sources.schema import (
    CODE_LENGTH,
    LONG_NUMBER,
    TIME,
    Field,
    optional,
    table,
    text,
)

FieldGroup = Mapping[str, Field]

# The two employee types.
DRIVER_TYPE = "CHOFER"
MECHANIC_TYPE = "MECANICO"


def _optional_text(name: str) -> Field:
    return text(name, required=False)


def _person_fields(role: str) -> FieldGroup:
    return {
        "employee_id": optional(f"{role}_nro_legajo", "bigint"),
        "first_name": _optional_text(f"{role}_nombre"),
        "last_name": _optional_text(f"{role}_apellido"),
        "national_id": optional(f"{role}_dni", LONG_NUMBER),
        "address": _optional_text(f"{role}_direccion"),
        "phone": optional(f"{role}_telefono", "int"),
        "email": _optional_text(f"{role}_mail"),
        "born_at": optional(f"{role}_fecha_nac", TIME),
        "hourly_rate": optional(f"{role}_costo_hora", MONEY_TYPE),
    }


TRUCK = {
    "plate": _optional_text("camion_patente"),
    "chassis_no": _optional_text("camion_nro_chasis"),
    "engine_no": _optional_text("camion_nro_motor"),
    "registered_at": optional("camion_fecha_alta", TIME),
}
BRAND = {"brand": _optional_text("marca_camion_marca")}
MODEL = {
    "name": _optional_text("modelo_camion"),
    "tank_capacity": optional("modelo_capacidad_tanque", "int"),
    "load_capacity": optional("modelo_capacidad_carga", "int"),
    "max_speed": optional("modelo_velocidad_max", "int"),
}
ROUTE = {
    "origin_city": _optional_text("recorrido_ciudad_origen"),
    "destination_city": _optional_text("recorrido_ciudad_destino"),
    "price": optional("recorrido_precio", MONEY_TYPE),
    "km": optional("recorrido_km", "int"),
}
TRIP = {
    "started_at": optional("viaje_fecha_inicio", TIME),
    "ended_at": optional("viaje_fecha_fin", TIME),
    "fuel_used": optional("viaje_consumo_combustible", MONEY_TYPE),
}
PACKAGE_TYPE = {
    "name": _optional_text("paquete_descripcion"),
    "max_weight": optional("paquete_peso_max", MONEY_TYPE),
    "max_height": optional("paquete_alto_max", MONEY_TYPE),
    "max_width": optional("paquete_ancho_max", MONEY_TYPE),
    "max_length": optional("paquete_largo_max", MONEY_TYPE),
    "price": optional("paquete_precio", MONEY_TYPE),
}
PACKAGE_LINE = {"quantity": optional("paquete_cantidad", "int")}
DRIVER = _person_fields("chofer")
WORKSHOP = {
    "name": _optional_text("taller_nombre"),
    "address": _optional_text("taller_direccion"),
    "city": _optional_text("taller_ciudad"),
    "email": _optional_text("taller_mail"),
    "phone": optional("taller_telefono", LONG_NUMBER),
}
ORDER = {
    "ordered_at": optional("orden_trabajo_fecha", TIME),
    "status": _optional_text("orden_trabajo_estado"),
}
TASK = {
    "task_id": optional("tarea_codigo", "bigint"),
    "name": _optional_text("tarea_descripcion"),
    "task_type": _optional_text("tipo_tarea"),
    "estimated_days": optional("tarea_tiempo_estimado", "int"),
}
EXECUTION = {
    "planned_at": optional("tarea_fecha_inicio_planificado", TIME),
    "started_at": optional("tarea_fecha_inicio", TIME),
    "ended_at": optional("tarea_fecha_fin", TIME),
}
MECHANIC = _person_fields("mecanico")
MATERIAL = {
    "code": text("material_cod", CODE_LENGTH, required=False),
    "name": _optional_text("material_descripcion"),
    "price": optional("material_precio", MONEY_TYPE),
}

ROLES = {DRIVER_TYPE: DRIVER, MECHANIC_TYPE: MECHANIC}

# Field groups in column order. The columns in a group are either all populated or all null.
FIELD_GROUPS = (
    TRUCK,
    BRAND | MODEL,
    ROUTE,
    TRIP,
    PACKAGE_TYPE | PACKAGE_LINE,
    DRIVER,
    WORKSHOP,
    ORDER,
    TASK | EXECUTION,
    MECHANIC,
    MATERIAL,
)
MASTER = table(
    "fleet_master",
    *(field for group in FIELD_GROUPS for field in group.values()),
    key_width=0,
)

# The columns that identify a row's truck, employees, trip, workshop, task and package.
PLATE = {"plate": TRUCK["plate"]}
DRIVER_ID = {"driver_id": DRIVER["employee_id"]}
MECHANIC_ID = {"mechanic_id": MECHANIC["employee_id"]}
TRIP_KEY = {**PLATE, "started_at": TRIP["started_at"], **DRIVER_ID}
TASK_ID = {"task_id": TASK["task_id"]}
WORKSHOP_KEY = {"email": WORKSHOP["email"], "address": WORKSHOP["address"]}
PACKAGE = {
    "package_type": PACKAGE_TYPE["name"],
    "unit_price": PACKAGE_TYPE["price"],
    **PACKAGE_LINE,
}


def select_fields(
    master: DataFrame, *groups: FieldGroup, **columns: Field
) -> DataFrame:
    """Select field groups and individual columns from the export, aliased to their warehouse names."""
    aliased_fields = [pair for group in (*groups, columns) for pair in group.items()]
    return master.selectExpr(
        *(f"{field.name} AS {name}" for name, field in aliased_fields)
    )


def classify_row() -> Column:
    """Return an expression that classifies each export row as trip, maintenance or other."""
    has_trip, has_order = (
        F.col(field.name).isNotNull()
        for field in (TRIP["started_at"], ORDER["ordered_at"])
    )
    return F.when(has_trip, "trip").when(has_order, "maintenance").otherwise("other")
