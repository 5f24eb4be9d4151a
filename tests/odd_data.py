"""Synthetic edge-case tables for the tests.

Values come from small pools, so that ties, adjacent intervals, boundary timestamps and ambiguous keys are common.
Join keys are skewed: a third of the rows of each table share one truck, driver, route, order or trip.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from haulhouse.sources import master as m
from tests.builders import columns, make_repair_row, make_trip_row, write_tables

INT_MAX = 2**31 - 1
MICROSECOND = timedelta(microseconds=1)

# Period ends, a leap day, a DST gap, a DST overlap, and a timestamp just before the Unix epoch.
BASE_TIMESTAMPS = [
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 4, 30),
    datetime(2021, 8, 31),
    datetime(2021, 11, 7, 1, 30),
    datetime(2021, 12, 31, 23, 59),
    datetime(2023, 7, 1),
    datetime(2024, 2, 28, 10, 59),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
]
TIME_OFFSETS = [timedelta(hours=hours) for hours in (0, 0, 1, 24, 72, 336, 720)] + [
    MICROSECOND,
    -MICROSECOND,
    timedelta(minutes=2),
]
DURATIONS = [*TIME_OFFSETS, timedelta(hours=-30), timedelta(days=140)]

# Values that differ by case, whitespace or accents, and two that sort differently by code point than in UTF-16.
PLATES = [
    "A",
    "a",
    "A ",
    " A",
    "Á",
    "",
    "B",
    "C",
    "D",
    "～",
    "\U0001f69a",
    "\U0001f69a" * 200,
    "P" * 256,
]
MATERIAL_NAMES = [
    "Oil",
    "Oil1",
    "Oil12",
    "Oil 1",
    "Oil$",
    "Oil1\n",
    "7",
    "",
    "Oil٣",
    "é" * 255 + "1",
    "é" * 256,
]


class _EdgeCaseRandom(Random):
    def time(self) -> datetime:
        return (
            self.choice(BASE_TIMESTAMPS)
            + self.choice(TIME_OFFSETS)
            + self.choice(TIME_OFFSETS)
        )

    def span(self) -> dict:
        start = self.time()
        return {"started_at": start, "ended_at": start + self.choice(DURATIONS)}

    def pointer(self, parent_count: int) -> int | None:
        """Return a foreign key that is skewed towards the first parent and occasionally null or orphaned."""
        return self.choices(
            [1, self.randint(1, parent_count), None, parent_count + self.randint(1, 2)],
            [30, 60, 4, 6],
        )[0]

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.85 else self.choice(edge_cases)


def write_edge_case_tables(output_dir: Path, seed: int) -> Path:
    rng = _EdgeCaseRandom(seed)
    tables = {
        "fleet_master": _export(rng),
        **_generate_reference_tables(rng),
        **_generate_transaction_tables(rng),
    }
    materials = [
        {"code": code, "price": price}
        for price, code in enumerate(["M1", "M1", "m2", "M3 ", "M4", "M5"])
    ]
    return write_tables(
        output_dir,
        **tables,
        materials=materials,
        fleet_followup=_generate_followup(rng, tables["fleet_master"]),
    )


def _generate_followup(rng: _EdgeCaseRandom, initial_rows: list[dict]) -> list[dict]:
    """Return half of the initial export plus new rows, with employee number 20 reassigned to another person."""
    rows = initial_rows[::2] + _export(rng)[::2]
    return [
        row | {"chofer_dni": 5} if row.get("chofer_nro_legajo") == 20 else row
        for row in rows
    ]


def _generate_reference_tables(rng: _EdgeCaseRandom) -> dict[str, list[dict]]:
    cities = ["North", "north", "South", "East", "West", "Ñu", "", "Port"]
    ages = [30, 17, 18, 31, 50, 51, 25, 40]
    return {
        "truck_models": [
            {
                "name": f"M{n % 3}",
                "tank_capacity": 300,
                "load_capacity": 9000,
                "max_speed": 100,
                "brand": brand,
            }
            for n, brand in enumerate(["B1", "B1", "b1", None, ""])
        ],
        "trucks": [
            {
                "plate": plate,
                "chassis_no": f"chassis {plate}",
                "engine_no": f"engine {plate}",
            }
            | {"registered_at": "2010-01-01", "model_id": model_id}
            for plate, model_id in zip(
                ["A", "B", "A", "a", "C", "D", "E", "F", "G"],
                [1, 2, 2, 3, 4, 5, 99, None, 1],
            )
        ],
        "employees": [
            {
                "born_at": f"{2021 - age}-12-31",
                "hourly_rate": rng.choice([10.01, 333.33]),
                "employee_type": employee_type,
            }
            | {"national_id": 1 if n == 4 else 1000 + n}
            for n, (age, employee_type) in enumerate(
                zip(ages, ["CHOFER", "MECANICO", None, "CHOFER"] * 2), 1
            )
        ],
        "routes": [
            {
                "origin_city": rng.choice(cities[:-1]),
                "destination_city": rng.choice(cities),
            }
            | {
                "km": (
                    rng.mostly(rng.choice([100, 200, 300]), 0, -5, INT_MAX)
                    if n
                    else 100
                )
            }
            for n in range(16)
        ],
        "workshops": [{"name": name} for name in ["W1", "W2", "W1", "w2"]],
        "repair_tasks": [
            {"name": f"T{n % 7}", "estimated_days": n % 4} for n in range(9)
        ],
        "task_materials": [
            {
                "task_id": rng.pointer(6),
                "material_id": rng.mostly(rng.randint(1, 14), None),
            }
            | {
                "quantity": rng.choice([None, 1, 2, 0, -1]),
                "material_price": rng.choice([None, 0.01, 19.99]),
            }
            for _ in range(36)
        ],
    }


def _generate_transaction_tables(rng: _EdgeCaseRandom) -> dict[str, list[dict]]:
    tables = {
        "trips": [
            rng.span()
            | {"fuel_used": rng.mostly(rng.randint(20, 26), 0, -3, 90, INT_MAX)}
            | {"route_price": rng.mostly(1000, 999.99, 1200, -5)}
            | {
                "driver_id": rng.pointer(8),
                "route_id": rng.pointer(16),
                "truck_id": rng.pointer(9),
            }
            for _ in range(500)
        ],
        "trip_packages": [
            {
                "quantity": rng.mostly(rng.randint(-2, 3), INT_MAX),
                "unit_price": rng.choice([0, 10.05]),
            }
            | {"trip_id": rng.pointer(520)}
            for _ in range(900)
        ],
        "work_orders": [
            {
                "ordered_at": rng.time(),
                "truck_id": rng.pointer(9),
                "workshop_id": rng.pointer(4),
            }
            for _ in range(120)
        ],
        "order_tasks": [
            rng.span()
            | {"planned_at": rng.time(), "order_id": rng.pointer(140)}
            | {"task_id": rng.pointer(9), "mechanic_id": rng.pointer(8)}
            for _ in range(500)
        ],
    }
    return {name: rows + rng.sample(rows, 20) for name, rows in tables.items()}


def _export(rng: _EdgeCaseRandom) -> list[dict]:
    rows = []
    for _ in range(120):
        plate, fuel = rng.choice(["A", rng.choice(PLATES)]), rng.mostly(
            12, 12.9, -0.5, INT_MAX + 0.5, INT_MAX + 1
        )
        driver = rng.mostly(
            (rng.randint(1, 4),),
            (None,),
            (7,),
            (20, 1950),
            (21, 1990, rng.choice([1, 2])),
        )
        route = columns(
            m.ROUTE,
            rng.choice(["North", "north ", "East"]),
            "South",
            rng.mostly(1000, 1200),
            200,
        )
        start, end = rng.span().values()
        for _ in range(rng.randint(1, 4)):
            package = rng.mostly(
                rng.choice([("S", 10), ("L", 50)]), None, ("L", 55), ("X" * 256, 1)
            )
            quantity = rng.mostly(rng.randint(-1, 900), INT_MAX, None)
            rows.append(
                make_trip_row(
                    start, end, rng.mostly(fuel, 12.5), package, quantity, plate, driver
                )
                | route
            )
    for _ in range(60):
        plate, ordered_at = rng.choice(["A", rng.choice(PLATES)]), rng.time()
        for _ in range(rng.randint(1, 6)):
            code = rng.randint(1, 5)
            task = rng.mostly(
                (code, f"T{code % 4}", code),
                (6, "T6", rng.randint(1, 2)),
                (7, "T" * 256, 1),
            )
            material = rng.mostly(
                (f"M{rng.randint(1, 6)}", "Bolt", 5),
                ("MX", rng.choice(MATERIAL_NAMES), 2),
            )
            material = rng.mostly(material, None, ("M" * 101, "Nut", 1))
            workshop = rng.mostly("W1", "w1", "W2")
            mechanic = (rng.mostly(9, 7, 10, None),)
            rows.append(
                make_repair_row(
                    ordered_at,
                    task,
                    *rng.span().values(),
                    material,
                    plate,
                    workshop,
                    mechanic,
                )
            )
    rows += [{}, rows[0] | rows[-1], rows[1] | {"marca_camion_marca": "B2"}]
    rows += [
        make_trip_row(plate=plate) | {"camion_nro_motor": "moved"}
        for plate in ("B", "C")
    ]
    rows_with_nulls = [
        {column: value for column, value in row.items() if rng.random() > 0.01}
        for row in rows
    ]
    return (
        rows_with_nulls + rng.choices(rows_with_nulls, k=40) + [make_trip_row()] * 150
    )
