"""Extract timestamped entity observations from the master export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.versions import DATED_AT
from haulhouse.sources import master as m


def extract_observations(master: DataFrame, *groups: m.FieldGroup) -> DataFrame:
    """Select field groups from the export, timestamped by trip start time or, if null, by work order time."""
    selected_df = m.select_fields(
        master, *groups, _trip=m.TRIP["started_at"], _order=m.ORDER["ordered_at"]
    )
    return selected_df.withColumn(DATED_AT, F.coalesce("_trip", "_order")).drop(
        "_trip", "_order"
    )


def extract_staff_observations(master: DataFrame) -> DataFrame:
    """Extract drivers timestamped by trip start time and mechanics timestamped by work order time."""
    timestamp_fields = {
        m.DRIVER_TYPE: m.TRIP["started_at"],
        m.MECHANIC_TYPE: m.ORDER["ordered_at"],
    }
    role_dfs = [
        m.select_fields(master, group, {DATED_AT: timestamp_fields[role]}).withColumn(
            "employee_type", F.lit(role)
        )
        for role, group in m.ROLES.items()
    ]
    return reduce(DataFrame.union, role_dfs).filter("employee_id IS NOT NULL")
