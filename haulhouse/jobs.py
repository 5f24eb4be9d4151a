"""Registry of jobs that can be run by name. Each takes a SparkSession and the input tables, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from haulhouse.analytics import (
    earnings,
    irregularities,
    maintenance,
    network,
    route_sketches,
)
from haulhouse.models import forecast, predictions, segments
from haulhouse.plans import catalog, colocation, warehouse
from haulhouse.plans.normalize import extracts
from haulhouse.plans.normalize import job as normalization
from haulhouse.plans.star import corrected_reports, period_accounts, reports, workings
from haulhouse.plans.star import job as star
from haulhouse.plans.updates import (
    double_entries,
    export_merge,
    facts,
    growth,
    revenue,
    upserts,
)
from haulhouse.quality import export_checks, export_profile, integrity, reconciliation
from haulhouse.streaming import export as export_streams
from haulhouse.streaming import orders as order_streams
from haulhouse.streaming import trips as trip_streams

_ALL_JOBS = (
    normalization.normalize_master,
    normalization.normalize_master_strict,
    normalization.normalize_padded_text,
    normalization.resume_normalization,
    extracts.load_labels,
    extracts.load_route,
    extracts.load_package_type,
    extracts.load_material,
    extracts.load_truck_model,
    extracts.load_truck,
    extracts.load_workshop,
    extracts.load_employee,
    extracts.load_task,
    extracts.load_task_material,
    extracts.load_trip,
    extracts.load_trip_package,
    extracts.load_work_order,
    extracts.load_order_task,
    extracts.number_trips,
    star.build_star,
    star.star_dimensions,
    star.dim_period,
    star.fact_maintenance,
    star.fact_trip,
    star.fact_maintenance_corrected,
    star.fact_trip_corrected,
    workings.order_downtime,
    workings.trip_costs,
    workings.trip_revenue,
    workings.restatement,
    period_accounts.period_accounts,
    reports.report_max_downtime,
    reports.report_maintenance_cost,
    reports.report_task_deviation,
    reports.report_top_tasks,
    reports.report_top_materials,
    reports.nth_material,
    reports.report_truck_profit,
    corrected_reports.report_max_downtime_corrected,
    corrected_reports.report_maintenance_cost_corrected,
    corrected_reports.report_task_deviation_corrected,
    corrected_reports.report_top_tasks_corrected,
    corrected_reports.report_top_materials_corrected,
    corrected_reports.report_truck_profit_corrected,
    corrected_reports.fleet_rollup,
    warehouse.refresh_warehouse,
    catalog.publish_warehouse,
    catalog.publish_master_tables,
    catalog.publish_material_lookup,
    colocation.colocate_tables,
    growth.detect_input_changes,
    double_entries.remove_double_entries,
    export_merge.merge_master_into_tables,
    export_merge.merge_followup_into_tables,
    upserts.upsert_employees,
    upserts.upsert_trucks,
    revenue.update_trip_revenue,
    facts.merge_trip_fact,
    facts.refresh_maintenance_fact,
    export_checks.check_columns,
    export_checks.check_primary_keys,
    export_checks.check_lookup_keys,
    export_checks.check_repeated_rows,
    export_checks.check_spelling_variants,
    integrity.check_foreign_keys,
    integrity.check_table_rules,
    reconciliation.load_rejections,
    reconciliation.reconcile_package_quantity,
    reconciliation.master_coverage,
    reconciliation.star_coverage,
    export_profile.approx_master_profile,
    export_profile.approx_hot_keys,
    earnings.trip_margin,
    earnings.route_revenue,
    earnings.route_price_history,
    earnings.age_band_cost,
    earnings.labour_cost_by_month,
    irregularities.fuel_outliers,
    irregularities.trip_load_factor,
    irregularities.driver_double_booking,
    irregularities.trips_during_repair,
    maintenance.truck_availability,
    maintenance.workshop_daily_load,
    maintenance.km_between_orders,
    maintenance.repeat_repairs,
    maintenance.start_delay,
    maintenance.task_bundles,
    network.truck_identity,
    network.shortest_connections,
    network.city_hub_rank,
    route_sketches.approx_route_reach,
    route_sketches.approx_trip_duration,
    predictions.predict_trip_fuel,
    predictions.predict_task_overrun,
    segments.truck_segments,
    forecast.forecast_city_departures,
    export_streams.stream_master_trips,
    export_streams.stream_master_tasks,
    trip_streams.stream_trip_costs,
    trip_streams.stream_route_traffic,
    trip_streams.stream_truck_position,
    order_streams.stream_repair_spells,
    order_streams.stream_order_progress,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _ALL_JOBS}
