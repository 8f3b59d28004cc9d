"""Route popularity, hourly demand and trip durations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.dates import (
    DAY_TYPES,
    day_type,
    elapsed,
    is_recent,
    month_start,
    time_period,
    whole_seconds,
)
from fareline.functions.money import or_zero, ratio
from fareline.operators.quantiles import percentiles
from fareline.plans.building_blocks import (
    STATION_PAIR,
    filter_inter_station_trips,
    aggregate_with_routes,
    aggregate_trips,
    with_tariffs,
)
from fareline.settings import REPORT_MONTHS, RUN_DATE
from fareline.sources.schemas import MODES, ROUTES, TRIPS
from fareline.sources.tables import read_table, read_tables


def top_routes(
    trips: DataFrame, routes: DataFrame, modes: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top `count` routes by trip count per mode and month, breaking ties by lowest `route_id`."""
    trips_with_month = trips.withColumn("month", month_start("trip_date"))
    route_totals = with_tariffs(
        aggregate_with_routes(trips_with_month, routes, "month"), modes
    )
    group_cols = ["month", "mode_id"]
    # Compute mode totals outside the window so Spark can apply the top-N limit in each task before the shuffle.
    mode_totals = route_totals.groupBy(group_cols).agg(
        F.sum("total_trips").alias("mode_trips")
    )
    rank_window = Window.partitionBy(group_cols).orderBy(
        F.desc("total_trips"), "route_id"
    )
    return (
        route_totals.withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= count)
        .join(mode_totals, group_cols)
        .withColumn("mode_share", ratio("total_trips", "mode_trips"))
        .select(
            *group_cols,
            "route_rank",
            "route_id",
            "route_name",
            "total_trips",
            "total_revenue",
            "mode_share"
        )
    )


def popular_routes(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Report the routes with the most trips per mode and month."""
    return top_routes(*read_tables(spark, data_dir, TRIPS, ROUTES, MODES), count)


def build_route_hour_grid(
    trips: DataFrame, as_of: date, months: int = REPORT_MONTHS
) -> DataFrame:
    """Build a zero-filled grid of all 48 day type and start hour combinations for each route with recent trips."""
    recent_trips = trips.filter(is_recent("trip_date", as_of, months))
    hourly_totals = aggregate_trips(
        recent_trips,
        "route_id",
        day_type("trip_date").alias("day_type"),
        F.hour("start_time").alias("hour_of_day"),
    )
    cell_key = F.struct("day_type", "hour_of_day")
    per_route = hourly_totals.groupBy("route_id").agg(
        F.map_from_entries(
            F.collect_list(F.struct(cell_key, F.struct("total_trips", "total_revenue")))
        ).alias("cells"),
        F.sum("total_trips").alias("route_trips"),
    )
    return (
        per_route.withColumn("day_type", F.explode(F.lit(list(DAY_TYPES))))
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("cell", F.try_element_at("cells", cell_key))
        .select(
            "route_id",
            "day_type",
            "hour_of_day",
            or_zero("cell.total_trips").alias("trip_count"),
            or_zero("cell.total_revenue").alias("total_revenue"),
            ratio(or_zero("cell.total_trips"), "route_trips").alias("route_share"),
        )
    )


def route_heatmap(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """Report each route's demand by day type (weekday or weekend) and hour over recent months."""
    return build_route_hour_grid(read_table(spark, data_dir, TRIPS), as_of, months)


def with_ride_duration(trips: DataFrame) -> DataFrame:
    """Keep inter-station trips that end after they start, and add their duration in whole `seconds`."""
    valid_trips = filter_inter_station_trips(trips).filter(
        F.col("end_time") > F.col("start_time")
    )
    return valid_trips.withColumn(
        "seconds", whole_seconds(elapsed("start_time", "end_time"))
    )


def compute_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile duration per route, station pair and time period."""
    timed_trips = with_ride_duration(trips).withColumn(
        "time_period", time_period("start_time")
    )
    group_cols = ["route_id", *STATION_PAIR, "time_period"]
    duration_stats = percentiles(
        timed_trips, group_cols, "seconds", {"median_seconds": 50, "p90_seconds": 90}
    )
    return duration_stats.withColumnRenamed("observations", "timed_trips")


def travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and p90 travel times between stations, per route, for peak and off-peak periods."""
    return compute_duration_percentiles(read_table(spark, data_dir, TRIPS))
