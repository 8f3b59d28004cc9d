"""The eight standard reports that feed the dashboards.

Reports do not filter on trip status: cancelled trips, refunds and double taps are all included. Filter the input to
exclude them. Each report is a DataFrame transformation, followed by a query that runs it on a source directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.bands import usage_category, user_segment
from fareline.functions.dates import (
    day_name,
    day_of_week,
    day_type,
    is_recent,
    month_start,
    time_period,
)
from fareline.functions.money import or_zero, ratio
from fareline.operators.joins import Lookup, look_up, will_be_broadcast
from fareline.plans.building_blocks import (
    pre_aggregate_trips,
    roll_up,
    aggregate_trips,
    with_tariffs,
)
from fareline.plans.summaries import summarize_rider_months, summarize_routes
from fareline.settings import REPORT_MONTHS, RUN_DATE
from fareline.sources.schemas import (
    MODES,
    MONTHLY_SUMMARIES,
    ROUTE_ANALYTICS,
    ROUTES,
    STATIONS,
    TRIPS,
    USERS,
)
from fareline.sources.store import Store
from fareline.sources.tables import read_table, read_tables


def report_monthly_spending(rider_months: DataFrame, users: DataFrame) -> DataFrame:
    """Join usernames to the rider-month summary and sort by month and spending, both descending."""
    return (
        rider_months.join(users.select("user_id", "username"), "user_id")
        .select(
            "user_id",
            "username",
            "year",
            "month",
            "total_trips",
            "total_spent",
            "total_distance",
            "avg_trip_cost",
            "most_used_mode",
        )
        .orderBy(F.desc("year"), F.desc("month"), F.desc("total_spent"), "user_id")
    )


def monthly_user_spending(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report trip count, spending, distance and most used mode per rider and month.

    If `store_dir` is given, read the stored summary from that warehouse instead of scanning trips.
    """
    if store_dir:
        read = Store(spark, store_dir).snapshot().read
        return report_monthly_spending(read(MONTHLY_SUMMARIES.name), read(USERS.name))
    trips, users, routes, modes = read_tables(
        spark, data_dir, TRIPS, USERS, ROUTES, MODES
    )
    return report_monthly_spending(summarize_rider_months(trips, routes, modes), users)


def aggregate_by_mode_and_rider(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the `aggregate_trips` metrics per mode and rider. A mode's row count is its distinct rider count."""
    mode_ids = routes.select("route_id", "mode_id").filter(F.col("mode_id").isNotNull())
    return roll_up(
        pre_aggregate_trips(trips, mode_ids, "user_id"), "mode_id", "user_id"
    )


def report_modes(mode_totals: DataFrame, modes: DataFrame) -> DataFrame:
    """Add names and averages to per-mode totals, which must include `unique_users`. Sort by trip count descending."""
    return (
        with_tariffs(mode_totals, modes)
        .select(
            "mode_id",
            "mode_name",
            "total_trips",
            "total_revenue",
            ratio("total_revenue", "total_trips").alias("avg_fare"),
            ratio("total_distance", "measured_trips").alias("avg_distance"),
            "unique_users",
            "last_trip_date",
        )
        .orderBy(F.desc("total_trips"), "mode_id")
    )


def compare_modes(trips: DataFrame, routes: DataFrame, modes: DataFrame) -> DataFrame:
    """Aggregate trips by the mode of their route, excluding trips whose mode is unknown."""
    return report_modes(
        roll_up(
            aggregate_by_mode_and_rider(trips, routes),
            "mode_id",
            unique_users=F.count("*"),
        ),
        modes,
    )


def mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip count, revenue, average fare, average distance and distinct riders per mode."""
    return compare_modes(*read_tables(spark, data_dir, TRIPS, ROUTES, MODES))


def rank_routes(
    route_summary: DataFrame, routes: DataFrame, modes: DataFrame
) -> DataFrame:
    """Rank routes with a known mode by revenue, descending. Routes without trips have null metrics and sort last.

    Revenue per mile is based on route length, not distance traveled.
    """
    return (
        with_tariffs(routes, modes)
        .join(route_summary, "route_id", "left")
        .select(
            "route_id",
            "route_name",
            "mode_name",
            "total_trips",
            "total_revenue",
            "avg_trips_per_day",
            "distance_miles",
            ratio("total_revenue", "total_trips").alias("avg_revenue_per_trip"),
            ratio("total_revenue", "distance_miles").alias("revenue_per_mile"),
            usage_category(F.col("total_trips")).alias("usage_category"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), "route_id")
    )


def route_optimization(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank routes by revenue, with revenue per trip, revenue per mile and a usage category.

    If `store_dir` is given, read the stored summary from that warehouse instead of scanning trips.
    """
    if store_dir:
        read = Store(spark, store_dir).snapshot().read
        return rank_routes(
            read(ROUTE_ANALYTICS.name), read(ROUTES.name), read(MODES.name)
        )
    trips, routes, modes = read_tables(spark, data_dir, TRIPS, ROUTES, MODES)
    return rank_routes(summarize_routes(trips), routes, modes)


def usage_by_hour(
    trips: DataFrame, as_of: date, months: int = REPORT_MONTHS
) -> DataFrame:
    """Aggregate recent trips by start hour and weekday of the service day, sorted by trip count descending."""
    recent_trips = trips.filter(is_recent("trip_date", as_of, months))
    return (
        aggregate_trips(
            recent_trips,
            F.hour("start_time").alias("hour_of_day"),
            day_of_week("trip_date").alias("day_of_week"),
        )
        .select(
            "hour_of_day",
            "day_of_week",
            F.col("total_trips").alias("trip_count"),
            ratio("total_revenue", "total_trips").alias("avg_fare"),
            "total_revenue",
            day_name("day_of_week").alias("day_name"),
        )
        .orderBy(F.desc("trip_count"), "hour_of_day", "day_of_week")
    )


def peak_usage(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """Report demand and revenue by hour of day and weekday over recent months."""
    return usage_by_hour(read_table(spark, data_dir, TRIPS), as_of, months)


def segment_riders(users: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Build lifetime rider profiles, most trips first. Riders without trips get zero counts and null amounts."""
    trips_with_month = trips.withColumn("month", month_start("trip_date"))
    monthly = pre_aggregate_trips(
        trips_with_month,
        routes.select("route_id", "mode_id"),
        "user_id",
        "month",
        how="left",
    )
    # The collected sets are bounded by the number of modes and months, regardless of a rider's trip count.
    profiles = roll_up(
        roll_up(monthly, "user_id", "mode_id", "month"),
        "user_id",
        modes_used=F.size(F.collect_set("mode_id")).cast("bigint"),
        active_months=F.size(F.collect_set("month")).cast("bigint"),
    )
    return (
        users.join(profiles, "user_id", "left")
        .select(
            "user_id",
            "username",
            "preferred_payment_method",
            or_zero("total_trips").alias("total_trips"),
            F.col("total_revenue").alias("total_spent"),
            ratio("total_revenue", "total_trips").alias("avg_trip_cost"),
            or_zero("modes_used").alias("modes_used"),
            or_zero("active_months").alias("active_months"),
            user_segment(F.col("total_trips")).alias("user_segment"),
        )
        .orderBy(F.desc("total_trips"), "user_id")
    )


def user_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rider's lifetime profile and usage segment."""
    return segment_riders(*read_tables(spark, data_dir, USERS, TRIPS, ROUTES))


def revenue_by_month(
    trips: DataFrame, as_of: date, months: int = REPORT_MONTHS
) -> DataFrame:
    """Aggregate recent trips by month, in order. The cutoff can be mid-month, so the first month is usually partial."""
    recent_trips = trips.filter(is_recent("trip_date", as_of, months))
    rider_totals = aggregate_trips(
        recent_trips, month_start("trip_date").alias("month"), "user_id"
    )
    return (
        roll_up(rider_totals, "month", unique_users=F.count("*"))
        .withColumn("avg_fare", ratio("total_revenue", "total_trips"))
        .select(
            "month",
            "total_trips",
            "total_revenue",
            "avg_fare",
            "unique_users",
            "total_distance",
        )
        .orderBy("month")
    )


def revenue_trends(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """Report monthly trip count, revenue, distinct riders and distance over recent months."""
    return revenue_by_month(read_table(spark, data_dir, TRIPS), as_of, months)


def enrich_trips(
    trips: DataFrame,
    users: DataFrame,
    routes: DataFrame,
    modes: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    """Denormalize trips with a known rider, route and mode. Unmatched stations get a null name and city."""
    station_lookup = stations.select("station_id", "station_name", "city")
    joined = look_up(
        trips,
        Lookup(
            users.select("user_id", "username", "preferred_payment_method"), "user_id"
        ),
        Lookup(routes, "route_id"),
        Lookup(
            station_lookup.toDF("start_station_id", "start_station", "start_city"),
            "start_station_id",
            "left",
        ),
        Lookup(
            station_lookup.toDF("end_station_id", "end_station", "end_city"),
            "end_station_id",
            "left",
        ),
        spread_by=["trip_id"],
    )
    return with_tariffs(joined, modes).select(
        "trip_id",
        "user_id",
        "username",
        "preferred_payment_method",
        "route_name",
        F.col("mode_name").alias("transportation_mode"),
        "start_station",
        "end_station",
        "start_city",
        "end_city",
        "trip_date",
        F.year("trip_date").alias("year"),
        F.month("trip_date").alias("month"),
        day_of_week("trip_date").alias("day_of_week"),
        F.hour("start_time").alias("hour"),
        "fare_paid",
        "distance_traveled",
        "payment_method",
        F.col("distance_miles").alias("route_distance"),
        "estimated_duration_minutes",
        day_type("trip_date").alias("day_type"),
        time_period("start_time").alias("time_period"),
    )


def trip_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main dashboard dataset: trips enriched with rider, route, mode, station and time attributes."""
    return enrich_trips(
        *read_tables(spark, data_dir, TRIPS, USERS, ROUTES, MODES, STATIONS)
    )


def headline_figures(
    trips: DataFrame, users: DataFrame, routes: DataFrame, modes: DataFrame
) -> DataFrame:
    """Compute exactly one row of KPIs over the trips that `enrich_trips` keeps. Routes are counted by distinct name."""
    group_keys = ("user_id", "route_id")
    totals = aggregate_trips(trips, *group_keys)
    user_ids = users.select("user_id")
    route_lookup = routes.select("route_id", "route_name", "mode_id")
    if will_be_broadcast(route_lookup):
        # Each rider has at most one row per route after aggregation, so there is no need to sample trips for skew.
        matched = totals.join(user_ids, "user_id", "left_semi").join(
            route_lookup, "route_id"
        )
    else:
        lookups = (
            Lookup(user_ids, "user_id", "left_semi"),
            Lookup(route_lookup, "route_id"),
        )
        matched = look_up(totals, *lookups, spread_by=group_keys, like=trips)
    return roll_up(
        with_tariffs(matched, modes),
        total_users=F.count_distinct("user_id"),
        active_routes=F.count_distinct("route_name"),
        active_modes=F.count_distinct("mode_name"),
    ).select(
        "total_users",
        or_zero("total_trips").alias("total_trips"),
        "total_revenue",
        ratio("total_revenue", "total_trips").alias("avg_fare"),
        "active_routes",
        "active_modes",
        F.col("first_trip_date").alias("data_start_date"),
        F.col("last_trip_date").alias("data_end_date"),
        "total_distance",
        ratio("total_distance", "measured_trips").alias("avg_distance"),
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report network-wide KPIs in a single row."""
    return headline_figures(*read_tables(spark, data_dir, TRIPS, USERS, ROUTES, MODES))
