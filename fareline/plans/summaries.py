"""The rider-month and route summary tables that reports read instead of scanning trips.

Every column is either mergeable or derived from mergeable columns, so a stored summary can be updated incrementally
from a batch of new trips without rereading historical trips, which retention may have deleted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.money import or_zero
from fareline.functions.tallies import count_values, collect_value_counts
from fareline.functions.totals import merge_partial_totals, add_derived_columns
from fareline.plans.building_blocks import (
    pre_aggregate_trips,
    roll_up,
    aggregate_trips,
    with_tariffs,
)

RIDER_MONTH = ("user_id", "year", "month")


def rider_month_keys() -> list[Column]:
    """Return the `RIDER_MONTH` key expressions. The month comes from the service day, even for late-arriving trips."""
    return [
        F.col("user_id"),
        F.year("trip_date").alias("year"),
        F.month("trip_date").alias("month"),
    ]


def _to_spending_summary(totals: DataFrame, *extra_cols: str) -> DataFrame:
    spent = F.col("total_revenue").alias("total_spent")
    miles = or_zero("total_distance").alias("total_distance")
    return add_derived_columns(
        totals.select(*RIDER_MONTH, "total_trips", spent, miles, *extra_cols),
        "avg_trip_cost",
    )


def rider_month_totals(trips: DataFrame) -> DataFrame:
    """Compute trip count, spending, distance (null as 0) and average cost per rider and month, across all statuses."""
    return _to_spending_summary(aggregate_trips(trips, *rider_month_keys()))


def summarize_rider_months(
    trips: DataFrame, routes: DataFrame, modes: DataFrame
) -> DataFrame:
    """Compute `rider_month_totals` plus the most used mode. Trips with an unknown mode count only toward the totals."""
    keyed_trips = trips.withColumns(dict(zip(RIDER_MONTH, rider_month_keys())))
    mode_ids = routes.select("route_id", "mode_id")
    partial_totals = with_tariffs(
        pre_aggregate_trips(keyed_trips, mode_ids, *RIDER_MONTH, how="left"),
        modes,
        "left",
    )
    mode_totals = roll_up(partial_totals, *RIDER_MONTH, "mode_name")
    totals = roll_up(
        mode_totals,
        *RIDER_MONTH,
        trips_by_mode=collect_value_counts("mode_name", "total_trips")
    )
    return add_derived_columns(
        _to_spending_summary(totals, "trips_by_mode"), "most_used_mode"
    )


def route_totals(trips: DataFrame) -> DataFrame:
    """Compute trip count and revenue for each route with trips, across all statuses."""
    return aggregate_trips(trips, "route_id").select(
        "route_id", "total_trips", "total_revenue"
    )


def summarize_routes(trips: DataFrame) -> DataFrame:
    """Summarize trips by route: count, revenue, daily average between the first and last trip, and peak start hour."""
    trips_with_hour = trips.withColumn("hour", F.hour("start_time"))
    totals = aggregate_trips(
        trips_with_hour,
        "route_id",
        trips_by_hour=count_values(F.col("hour"), range(24), "int"),
    )
    return add_derived_columns(
        totals.drop("total_distance", "measured_trips"),
        "avg_trips_per_day",
        "peak_usage_hour",
    )


def merge_summaries(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two summaries of the same type. The result is equivalent to summarizing their combined trips."""
    return merge_partial_totals(stored.unionByName(incoming))
