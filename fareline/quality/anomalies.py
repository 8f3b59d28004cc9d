"""Anomaly detection for stored trips that pass all constraint checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.dates import elapsed, interval_seconds, whole_seconds
from fareline.functions.money import FARE_CAP
from fareline.network.stops import find_off_route_visits
from fareline.operators.joins import Lookup, look_up
from fareline.operators.ordering import Ordering
from fareline.plans.building_blocks import STATION_PAIR, with_tariffs
from fareline.settings import RUN_DATE
from fareline.sources.schemas import MODES, ROUTE_STATIONS, ROUTES, TRIPS
from fareline.sources.scratch import Materialized
from fareline.sources.tables import read_table, read_tables

DOUBLE_TAP_SECONDS = 120


def find_double_taps(
    trips: DataFrame, within_seconds: int = DOUBLE_TAP_SECONDS
) -> DataFrame:
    """Find trips that start at most `within_seconds` after the previous trip with the same key.

    The key is the rider, route and start station. Null key values are treated as equal.
    """
    ordering = Ordering(
        trips,
        by=["start_time", "trip_id"],
        group=["user_id", "route_id", "start_station_id"],
    )
    gap = elapsed("previous_start_time", "start_time")
    return (
        ordering.with_previous(trips, "trip_id", "start_time")
        .filter(gap <= interval_seconds(within_seconds))
        .select(
            "trip_id",
            "user_id",
            "previous_trip_id",
            whole_seconds(gap).alias("gap_seconds"),
            "fare_paid",
        )
    )


def duplicate_trips(
    spark: SparkSession, data_dir: str, within_seconds: int = DOUBLE_TAP_SECONDS
) -> DataFrame:
    """Report double taps: duplicate trips recorded and charged under a new trip ID."""
    return find_double_taps(read_table(spark, data_dir, TRIPS), within_seconds)


def find_implausible_trips(
    trips: DataFrame, stops: DataFrame, routes: DataFrame, modes: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per trip and issue. A check is skipped if a value, route or mode it needs is missing."""
    checks = {
        "below_base_fare": F.col("fare_paid") < F.col("base_fare"),
        "above_fare_cap": F.col("fare_paid") > FARE_CAP,
        "same_station": F.col("start_station_id") == F.col("end_station_id"),
        "ends_before_start": F.col("end_time") < F.col("start_time"),
        "date_mismatch": F.abs(
            F.datediff("trip_date", F.col("start_time").cast("date"))
        )
        > 1,
        "future_date": F.col("trip_date") > as_of,
        "off_route": F.col("strays"),
    }
    # Compute the small set of off-route keys first to avoid joining trips to the full stops table.
    key_cols = ["route_id", *STATION_PAIR]
    visits = (
        trips.select(key_cols)
        .distinct()
        .withColumn("station_id", F.explode(F.array(*STATION_PAIR)))
    )
    off_route_keys = (
        find_off_route_visits(visits.dropna(subset="station_id"), stops)
        .select(F.struct(key_cols), F.lit(True))
        .distinct()
    )
    flagged = look_up(
        trips.withColumn("ride", F.struct(key_cols)),
        Lookup(routes, "route_id", "left"),
        Lookup(
            Materialized(off_route_keys.toDF("ride", "strays")).rows, "ride", "left"
        ),
        spread_by=["trip_id"],
    )
    issues = F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    return (
        with_tariffs(flagged, modes, "left")
        .select("trip_id", F.explode(issues).alias("issue"))
        .dropna()
    )


def implausible_trips(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Report trips that are internally inconsistent or conflict with the tariff or route network."""
    return find_implausible_trips(
        *read_tables(spark, data_dir, TRIPS, ROUTE_STATIONS, ROUTES, MODES), as_of
    )
