"""Trip-level queries: sequential numbering, sampling and end time imputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.ordering import add_row_numbers
from fareline.operators.sampling import sample_exact
from fareline.plans.building_blocks import with_routes
from fareline.sources.schemas import ROUTES, TRIPS
from fareline.sources.tables import read_table, read_tables


def assign_trip_numbers(
    spark: SparkSession, data_dir: str, first: int = 1_000_000
) -> DataFrame:
    """Assign consecutive numbers to trips, ordered by service day, start time and trip ID."""
    trips = read_table(spark, data_dir, TRIPS)
    numbered = add_row_numbers(
        trips, "trip_number", by=["trip_date", "start_time", "trip_id"], first=first
    )
    return numbered.select("trip_id", "trip_number")


def sample_trips(
    spark: SparkSession, data_dir: str, size: int = 12_000, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of trips without replacement, numbered in sampling order."""
    trips = read_table(spark, data_dir, TRIPS).select(
        "trip_id", "user_id", "route_id", "trip_date", "fare_paid"
    )
    return sample_exact(trips, size, key="trip_id", seed=seed)


def fill_end_times(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each trip's end time and its source: 'recorded', 'estimated' from the route's schedule, or 'unknown'."""
    scheduled_end = F.col("start_time") + F.make_dt_interval(
        mins="estimated_duration_minutes"
    )
    source = (
        F.when(F.col("end_time").isNotNull(), "recorded")
        .when(scheduled_end.isNotNull(), "estimated")
        .otherwise("unknown")
    )
    # Most trips already have an end time, so join routes only to those that do not.
    trips_missing_end = with_routes(
        trips.filter(F.col("end_time").isNull()), routes, "left"
    )
    return (
        trips.filter(F.col("end_time").isNotNull())
        .unionByName(trips_missing_end, allowMissingColumns=True)
        .select(
            "trip_id",
            F.coalesce("end_time", scheduled_end).alias("end_time"),
            source.alias("end_source"),
        )
    )


def estimate_end_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip end times, imputing missing values from the route's scheduled duration."""
    return fill_end_times(*read_tables(spark, data_dir, TRIPS, ROUTES))
