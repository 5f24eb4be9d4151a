"""Maintenance metrics for trucks and workshops. Ids are included even if missing from their reference tables."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulhouse.functions.durations import days_crossed, hours_interval, time_bucket
from haulhouse.functions.periods import (
    period_end,
    period_of,
    period_start,
    with_year_and_period,
    year_and_period,
)
from haulhouse.operators.day_masks import explode_day_mask, with_day_masks
from haulhouse.operators.numbering import with_unique_ids
from haulhouse.operators.running import max_before, with_running_aggregates
from haulhouse.operators.skew import detect_hot_keys, splittable
from haulhouse.sources.fleet import Fleet, FleetSource
from haulhouse.sources.schema import create_local_df
from haulhouse.sources.scratch import materialize, materialize_with_metrics

REPEAT_WINDOW_HOURS = 30 * 24


def _filter_tasks_by_order_column(fleet: Fleet, order_column: str) -> DataFrame:
    """Join order tasks to their work orders, keeping rows where `order_column` is not null."""
    return fleet.order_tasks.join(
        fleet.work_orders.filter(f"{order_column} IS NOT NULL"), "order_id"
    )


def truck_availability(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Compute the fraction of days per period that each truck was not under repair, counting overlaps once.

    Unlike downtime, this counts only the dates on which a task was active (start and end inclusive), attributing each
    date to its own period. Periods without repairs are omitted.
    """
    tasks = _filter_tasks_by_order_column(Fleet.open(spark, source), "truck_id")
    period_id = F.col("period_id")
    period_days = days_crossed(period_start(period_id), period_end(period_id)) + 1
    return (
        with_day_masks(tasks, "started_at", "ended_at")
        .groupBy("truck_id", "month")
        .agg(F.bit_count(F.bit_or("days")).alias("down_days"))
        .groupBy("truck_id", period_of("month").alias("period_id"))
        .agg(F.sum("down_days").cast("int").alias("down_days"))
        .select(
            "truck_id",
            *year_and_period(),
            "down_days",
            period_days.alias("period_days"),
        )
        .withColumn("availability", F.expr("(period_days - down_days) / period_days"))
    )


def workshop_daily_load(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Count active tasks, distinct trucks and distinct mechanics per workshop and day.

    Intended for bay and staff planning. A task is active from its start date through its end date, on which it also
    counts as finished.
    """
    tasks = _filter_tasks_by_order_column(Fleet.open(spark, source), "workshop_id")
    task_months = with_day_masks(tasks, "started_at", "ended_at").withColumns(
        {"task_days": F.col("days"), "ended_on": F.col("ended_at").cast("date")}
    )
    # One row per month for each truck, each mechanic and each set of tasks that run on the same days.
    keys = ("workshop_id", "month")
    grouping_sets = [
        (*keys, "truck_id"),
        (*keys, "mechanic_id"),
        (*keys, "task_days", "ended_on"),
    ]
    activity = task_months.groupingSets(
        grouping_sets, *keys, "truck_id", "mechanic_id", "task_days", "ended_on"
    ).agg(F.bit_or("days").alias("present_days"), F.count("*").alias("tasks"))
    return (
        explode_day_mask(activity, "present_days", "work_date")
        .groupBy("workshop_id", "work_date")
        .agg(
            F.expr("sum(IF(ended_on IS NOT NULL, tasks, 0)) AS active_tasks"),
            F.expr("sum(IF(ended_on = work_date, tasks, 0)) AS finished_tasks"),
            F.count("truck_id").alias("trucks"),
            F.count("mechanic_id").alias("mechanics"),
        )
    )


def km_between_orders(spark: SparkSession, source: FleetSource) -> DataFrame:
    """For each work order, compute the truck's trip count and kilometres since its previous order.

    On the truck's timeline, an order and the trips leading up to it share the same previous order, so that is used
    as the grouping key.
    """
    fleet = Fleet.open(spark, source)
    trips = fleet.trips.join(fleet.routes, "route_id", "left")
    timeline = (
        trips.selectExpr(
            "truck_id", "ended_at AS time", "false AS is_order", "trip_id AS id", "km"
        )
        .union(
            fleet.work_orders.selectExpr(
                "truck_id", "ordered_at", "true", "order_id", "NULL"
            )
        )
        .filter("truck_id IS NOT NULL")
    )
    last_order = max_before(F.when(F.col("is_order"), F.struct("time", "id")))
    return (
        with_running_aggregates(
            timeline, "truck_id", ["time", "is_order", "id"], last_order=last_order
        )
        .groupBy("truck_id", F.col("last_order.id").alias("previous_order_id"))
        .agg(
            F.expr("max(IF(is_order, id, NULL)) AS order_id"),
            F.expr("count_if(NOT is_order) AS trip_count"),
            F.expr("coalesce(sum(km), 0) AS km"),
        )
        .filter("order_id IS NOT NULL")
        .select("order_id", "truck_id", "previous_order_id", "trip_count", "km")
    )


def repeat_repairs(
    spark: SparkSession, source: FleetSource, within_hours: int = REPEAT_WINDOW_HOURS
) -> DataFrame:
    """Compute the repeat repair rate per workshop and task.

    A repair is repeated if another order starts the same task on the same truck within `within_hours` (default: 30
    days) of its end. Repairs are compared in a window per truck and task, which needs one shuffle. Hot keys too large
    for one Spark task use time buckets instead, which needs several shuffles but avoids skewed partitions.
    """
    fleet = Fleet.open(spark, source)
    tasks = fleet.order_tasks.filter("task_id IS NOT NULL")
    orders = fleet.work_orders.filter(
        "truck_id IS NOT NULL AND workshop_id IS NOT NULL"
    )
    repairs = tasks.join(orders, "order_id")
    is_hot = detect_hot_keys(repairs, F.struct("truck_id", "task_id"))
    is_hot = F.lit(False) if is_hot is None else is_hot
    # As in the bucketed path, each work order row is treated as a separate order, even if its id is duplicated.
    non_hot_repairs = tasks.join(
        with_unique_ids(orders, "order_row"), "order_id"
    ).filter(~is_hot)
    hot_starts = _get_bucket_boundary_starts(tasks, orders, within_hours).filter(is_hot)
    return (
        _flag_repeats_by_timeline(non_hot_repairs, within_hours)
        .union(
            _flag_repeats_by_bucket(repairs.filter(is_hot), hot_starts, within_hours)
        )
        .groupBy("workshop_id", "task_id")
        .agg(
            F.count("*").alias("execution_count"),
            F.count_if("repeated").alias("repeated_count"),
        )
        .withColumn("repeat_rate", F.expr("repeated_count / execution_count"))
    )


def _flag_repeats_by_timeline(repairs: DataFrame, within_hours: int) -> DataFrame:
    """Compute each repair's `repeated` flag from the first start after its end that belongs to another order."""
    partition_cols = ["truck_id", "task_id"]
    # Unpivot into start and end events after repartitioning, so each repair is shuffled as a single row.
    events = repairs.repartition(*partition_cols).selectExpr(
        *partition_cols,
        "workshop_id",
        "order_row",
        "stack(2, true, ended_at, false, started_at) AS (is_end, time)",
    )
    # Sort by time descending so last() returns the next value. An end event's frame excludes starts at the same time.
    desc_window = Window.partitionBy(partition_cols).orderBy(
        F.desc("time"), F.desc("is_end"), "order_row"
    )
    lookahead_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_next_start_value(sql_expr: str) -> Column:
        return F.last(F.expr(f"IF(is_end, NULL, {sql_expr})"), ignorenulls=True).over(
            lookahead_window
        )

    next_other_start = F.expr(
        "IF(next_order = order_row, start_after_that_order, next_start)"
    )
    is_repeated = next_other_start <= F.col("time") + hours_interval(within_hours)
    return (
        events.withColumns(
            {
                "next_start": get_next_start_value("time"),
                "next_order": get_next_start_value("order_row"),
            }
        )
        .withColumn(
            "start_after_that_order",
            get_next_start_value("IF(next_order = order_row, NULL, next_start)"),
        )
        .filter("is_end")
        .select("workshop_id", "task_id", is_repeated.alias("repeated"))
    )


def _flag_repeats_by_bucket(
    repairs: DataFrame, boundary_starts: DataFrame, within_hours: int
) -> DataFrame:
    """Compute each repair's `repeated` flag from the `_get_bucket_boundary_starts` row for its end time's bucket.

    Buckets are as wide as the repeat window, so a repair's window covers the rest of the bucket in which it ends and
    the beginning of the next. Only the last start in that bucket and the first in the next need to be checked.
    """
    ended_at = F.col("ended_at")
    last_start = F.expr("IF(last_order = order_id, last_other_start, last_start)")
    first_start = F.expr("IF(first_order = order_id, first_other_start, first_start)")
    is_repeated = (last_start > ended_at) | (
        first_start <= ended_at + hours_interval(within_hours)
    )
    return (
        repairs.withColumn("bucket", time_bucket(ended_at, within_hours))
        .join(splittable(boundary_starts), ["truck_id", "task_id", "bucket"], "left")
        .select("workshop_id", "task_id", is_repeated.alias("repeated"))
    )


def _get_bucket_boundary_starts(
    tasks: DataFrame, orders: DataFrame, bucket_hours: int
) -> DataFrame:
    """Return each bucket's `last_start` and the next bucket's `first_start`, per truck and task.

    Each includes its order id and a fallback start from another order, for when it belongs to the repair's own order.
    """
    bucket_keys = ["truck_id", "task_id", "bucket"]
    starts = (
        tasks.groupBy(
            "order_id",
            "task_id",
            time_bucket(F.col("started_at"), bucket_hours).alias("own"),
        )
        .agg(F.min("started_at").alias("earliest"), F.max("started_at").alias("latest"))
        .join(orders, "order_id")
        .selectExpr(
            "*",
            "stack(2, 'last', own, latest, 'first', own - 1, earliest) AS (side, bucket, start)",
        )
    )
    sort_exprs = F.expr("IF(side = 'first', start, NULL)").asc(), F.desc("start")
    row_number = F.row_number().over(
        Window.partitionBy(*bucket_keys, "side").orderBy(*sort_exprs)
    )
    agg_exprs = [
        F.expr(
            f"max(IF(side = '{side}' AND place = {rank}, {column}, NULL)) AS {side}_{suffix}"
        )
        for side in ("last", "first")
        for rank, column, suffix in [
            (1, "start", "start"),
            (1, "order_id", "order"),
            (2, "start", "other_start"),
        ]
    ]
    return (
        starts.withColumn("place", row_number)
        .filter("place <= 2")
        .groupBy(bucket_keys)
        .agg(*agg_exprs)
    )


def start_delay(spark: SparkSession, source: FleetSource) -> DataFrame:
    """Summarise task start delays in days per workshop and period, including the exact 90th percentile.

    Tasks are attributed to the period of their planned start. An early start is a negative delay.
    """
    group_cols = ["workshop_id", "period_id"]
    # Pre-aggregate so the windows process one row per delay value, regardless of a workshop's task count.
    histogram = (
        _filter_tasks_by_order_column(Fleet.open(spark, source), "workshop_id")
        .withColumns(
            {
                "period_id": period_of("planned_at"),
                "delay": days_crossed("planned_at", "started_at"),
            }
        )
        .groupBy(*group_cols, "delay")
        .agg(F.count("*").alias("tasks"))
    )
    window = Window.partitionBy(group_cols)
    covers_p90 = (
        F.sum("tasks").over(window.orderBy("delay")) * 10
        >= F.sum("tasks").over(window) * 9
    )
    totals = (
        histogram.withColumn("covers_p90", covers_p90)
        .groupBy(group_cols)
        .agg(
            F.expr("sum(tasks) AS execution_count"),
            F.expr("sum(IF(delay > 0, tasks, 0)) AS late_count"),
            F.expr("sum(delay * tasks) / sum(tasks) AS mean_delay_days"),
            F.expr("min(IF(covers_p90, delay, NULL)) AS p90_delay_days"),
        )
    )
    return with_year_and_period(totals)


def task_bundles(
    spark: SparkSession, source: FleetSource, min_percent: int = 1
) -> DataFrame:
    """Mine frequent itemsets of two or more tasks as candidates for service packages.

    An itemset must occur in at least `min_percent` percent of orders, and in at least two. `support` is the fraction
    of all orders with tasks that contain the whole itemset.
    """
    items = Fleet.open(spark, source).order_tasks.filter(
        "order_id IS NOT NULL AND task_id IS NOT NULL"
    )
    order_count = items.select("order_id").distinct().count()
    min_orders = max(2, math.ceil(order_count * min_percent / 100))
    # Infrequent tasks cannot be in a frequent itemset. Pruning them keeps baskets small even for large orders.
    frequent_tasks = materialize(
        items.groupBy("task_id").count().filter(F.col("count") >= min_orders),
        "common-tasks",
    )
    orders = items.join(frequent_tasks, "task_id", "left_semi").groupBy("order_id")
    baskets = (
        orders.agg(F.collect_set("task_id").alias("items"))
        .select("items")
        .filter("size(items) > 1")
    )
    baskets, metrics = materialize_with_metrics(baskets, "baskets", count=F.count("*"))
    if metrics["count"] < min_orders:
        bundles = create_local_df(spark, [], "items array<bigint>, freq bigint")
    else:
        # FPGrowth uses ceil(minSupport * basket count); subtracting 0.5 makes that round to exactly min_orders.
        bundles = (
            FPGrowth(minSupport=(min_orders - 0.5) / metrics["count"])
            .fit(baskets)
            .freqItemsets
        )
    return bundles.filter("size(items) > 1").selectExpr(
        "array_join(CAST(array_sort(items) AS array<string>), ',') AS task_ids",
        "size(items) AS task_count",
        "freq AS order_count",
        f"freq / {order_count} AS support",
    )
