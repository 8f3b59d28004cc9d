"""Transfer detection and trip sessionization. A shared account counts as one rider, regardless of its trip count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.dates import elapsed, exact_seconds, interval_seconds
from fareline.functions.money import ratio, total
from fareline.operators.ordering import POSITION, Ordering
from fareline.plans.building_blocks import STATION_PAIR, with_routes
from fareline.sources.schemas import ROUTES, TRIPS
from fareline.sources.tables import read_table, read_tables

MAX_WAIT_MINUTES = 30
_TRIP_ORDER_COLUMNS = ("start_time", "trip_id")


def find_transfers(
    trips: DataFrame, max_wait_minutes: int = MAX_WAIT_MINUTES
) -> DataFrame:
    """Return trips that start where the rider's previous trip ended, on another route and within `max_wait_minutes`.

    Each row includes the `wait` and the previous trip's route and stations.
    """
    lag_cols = ["route_id", *STATION_PAIR, "end_time"]
    legs = trips.select("user_id", *_TRIP_ORDER_COLUMNS, *lag_cols)
    return (
        Ordering(legs, _TRIP_ORDER_COLUMNS, group=["user_id"])
        .with_previous(legs, *lag_cols)
        .withColumn("wait", elapsed("previous_end_time", "start_time"))
        .filter(F.col("route_id") != F.col("previous_route_id"))
        .filter(F.col("start_station_id") == F.col("previous_end_station_id"))
        .filter(
            F.col("wait").between(
                interval_seconds(0), interval_seconds(60 * max_wait_minutes)
            )
        )
    )


def count_transfers(
    trips: DataFrame, max_wait_minutes: int = MAX_WAIT_MINUTES
) -> DataFrame:
    """Compute the transfer count, distinct riders and mean wait per station and route pair."""
    return (
        find_transfers(trips, max_wait_minutes)
        .groupBy(
            F.col("start_station_id").alias("station_id"),
            F.col("previous_route_id").alias("from_route_id"),
            F.col("route_id").alias("to_route_id"),
        )
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("user_id").alias("unique_users"),
            ratio(F.sum(exact_seconds(F.col("wait"))), F.count("*")).alias(
                "avg_wait_seconds"
            ),
        )
    )


def route_transfers(
    spark: SparkSession, data_dir: str, max_wait_minutes: int = MAX_WAIT_MINUTES
) -> DataFrame:
    """Report where riders transfer between routes and how long they wait."""
    return count_transfers(read_table(spark, data_dir, TRIPS), max_wait_minutes)


def sessionize_journeys(
    trips: DataFrame, routes: DataFrame, max_wait_minutes: int = MAX_WAIT_MINUTES
) -> DataFrame:
    """Sessionize each rider's trips and return one row per journey.

    A trip continues a journey if it starts at most `max_wait_minutes` after the previous trip ended. An end time that
    is null or before the start time is replaced with the start time. `journey_id` is the id of the journey's first
    trip, and every trip belongs to exactly one journey.
    """
    legs = with_routes(trips, routes, "left").withColumn(
        "end_time", F.greatest("start_time", "end_time")
    )
    journeys = Ordering(trips, _TRIP_ORDER_COLUMNS, group=["user_id"]).sessions(
        legs,
        ["end_time"],
        elapsed("previous_end_time", "start_time")
        <= interval_seconds(60 * max_wait_minutes),
        F.min_by("trip_id", POSITION).alias("journey_id"),
        F.min("start_time").alias("start_time"),
        F.max_by("end_time", POSITION).alias("end_time"),
        F.min_by("start_station_id", POSITION).alias("start_station_id"),
        F.max_by("end_station_id", POSITION).alias("end_station_id"),
        F.count("*").alias("legs"),
        total("fare_paid").alias("total_fare"),
        F.size(F.collect_set("mode_id")).cast("bigint").alias("modes_used"),
    )
    return journeys.select("journey_id", *journeys.drop("journey_id").columns)


def linked_journeys(
    spark: SparkSession, data_dir: str, max_wait_minutes: int = MAX_WAIT_MINUTES
) -> DataFrame:
    """Group each rider's consecutive trips into multimodal journeys, with their total fare."""
    return sessionize_journeys(
        *read_tables(spark, data_dir, TRIPS, ROUTES), max_wait_minutes
    )
