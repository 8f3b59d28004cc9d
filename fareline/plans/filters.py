"""Filtered dashboard KPIs, computed on demand or precomputed as a cube."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.bands import user_segment
from fareline.functions.dates import month_start
from fareline.functions.money import or_zero, ratio, total
from fareline.operators.joins import join_key_aggregates
from fareline.plans.building_blocks import (
    pre_aggregate_trips,
    roll_up,
    aggregate_trips,
    with_tariffs,
)
from fareline.plans.reports import headline_figures
from fareline.sources.schemas import MODES, ROUTES, TRIPS, USERS
from fareline.sources.tables import read_tables


def assign_rider_segments(users: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each rider's `user_segment` and `aggregate_trips` totals. Totals are null for riders with no trips."""
    totals = users.select("user_id").join(
        aggregate_trips(trips, "user_id"), "user_id", "left"
    )
    return totals.withColumn("user_segment", user_segment(F.col("total_trips")))


def compute_filtered_kpis(
    trips: DataFrame,
    users: DataFrame,
    routes: DataFrame,
    modes: DataFrame,
    *,
    start: date | None = None,
    end: date | None = None,
    mode_names: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
    route_words: Sequence[str] | None = None,
    payment_methods: Sequence[str] | None = None,
) -> DataFrame:
    """Compute `headline_figures` for the trips that match all filters. Pass None to disable a filter.

    The date range is inclusive. A route matches if its name contains any of `route_words`. Rider segments are
    assigned from all trips, before filtering. String comparisons are exact.
    """
    if segments is not None:
        users = assign_rider_segments(users, trips).filter(
            F.col("user_segment").isin(*segments)
        )
    if start is not None:
        trips = trips.filter(F.col("trip_date") >= start)
    if end is not None:
        trips = trips.filter(F.col("trip_date") <= end)
    if payment_methods is not None:
        trips = trips.filter(F.col("payment_method").isin(*payment_methods))
    if mode_names is not None:
        modes = modes.filter(F.col("mode_name").isin(*mode_names))
    if route_words is not None:
        routes = routes.filter(
            reduce(
                or_,
                (F.col("route_name").contains(word) for word in route_words),
                F.lit(False),
            )
        )
    return headline_figures(trips, users, routes, modes)


def filtered_kpis(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2024, 1, 1),
    end: date | None = date(2024, 6, 30),
    mode_names: Sequence[str] | None = ("Metro", "Tramway", "Motorbus"),
    segments: Sequence[str] | None = ("Heavy User", "Regular User"),
    route_words: Sequence[str] | None = ("Line", "Service"),
    payment_methods: Sequence[str] | None = ("card", "mobile"),
) -> DataFrame:
    """Report headline KPIs filtered by date range, mode, rider segment, route and payment method.

    The defaults select cashless city trips by frequent riders in the first half of 2024.
    """
    return compute_filtered_kpis(
        *read_tables(spark, data_dir, TRIPS, USERS, ROUTES, MODES),
        start=start,
        end=end,
        mode_names=mode_names,
        segments=segments,
        route_words=route_words,
        payment_methods=payment_methods,
    )


def build_cube(
    trips: DataFrame, users: DataFrame, routes: DataFrame, modes: DataFrame
) -> DataFrame:
    """Compute trips, revenue and exact rider counts for all 16 groupings of month, mode, segment and payment method.

    A rolled-up dimension is null and sets its bit in the `rolled_up` grouping id: 8, 4, 2 or 1, in the order above.
    This distinguishes a rolled-up payment method from one that is null in the source data.
    """
    trips_with_month = trips.withColumn("month", month_start("trip_date"))
    partials = with_tariffs(
        pre_aggregate_trips(
            trips_with_month, routes, "user_id", "month", "payment_method"
        ),
        modes,
    )
    non_additive_dims = ("month", "mode_name", "payment_method")
    segments = assign_rider_segments(users, trips).select("user_id", "user_segment")
    rider_totals = join_key_aggregates(
        roll_up(partials, "user_id", *non_additive_dims), segments, ["user_id"]
    )
    sum_aggs = [
        F.sum("total_trips").alias("total_trips"),
        total("total_revenue").alias("total_revenue"),
    ]
    dimensions = ("month", "mode_name", "user_segment", "payment_method")

    # Each rider has one segment, so rider counts are additive across segments and only 8 of the 16 grouping sets
    # need a distinct count.
    grouping_sets = [
        ["user_segment", *dims]
        for size in range(4)
        for dims in combinations(non_additive_dims, size)
    ]
    per_segment = rider_totals.groupingSets(grouping_sets, *dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *sum_aggs,
        F.count_distinct("user_id").alias("unique_users"),
    )
    segment_by_grouping_id = F.create_map(
        "rolled_up", "user_segment", F.col("rolled_up") + 2, F.lit(None)
    )
    return (
        per_segment.select(
            F.explode(segment_by_grouping_id).alias("rolled_up", "user_segment"),
            *per_segment.drop("rolled_up", "user_segment").columns,
        )
        .groupBy("rolled_up", *dimensions)
        .agg(*sum_aggs, F.sum("unique_users").alias("unique_users"))
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, revenue and riders for every combination of the month, mode, segment and payment filters."""
    return build_cube(*read_tables(spark, data_dir, TRIPS, USERS, ROUTES, MODES))


def aggregate_by_segment(users: DataFrame, trips: DataFrame) -> DataFrame:
    """Aggregate riders, trips and revenue per non-empty segment, excluding trips by unknown riders."""
    global_window = Window.partitionBy()  # At most four rows, one per segment.
    return roll_up(
        assign_rider_segments(users, trips), "user_segment", riders=F.count("*")
    ).select(
        "user_segment",
        "riders",
        or_zero("total_trips").alias("total_trips"),
        or_zero("total_revenue").alias("total_revenue"),
        ratio("riders", F.sum("riders").over(global_window)).alias("rider_share"),
        ratio(
            or_zero("total_revenue"), F.sum("total_revenue").over(global_window)
        ).alias("revenue_share"),
    )


def segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the breakdown of riders, trips and revenue across the four usage segments."""
    return aggregate_by_segment(*read_tables(spark, data_dir, USERS, TRIPS))
