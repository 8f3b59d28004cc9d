"""Infer trip destinations from each rider's next boarding (trip chaining)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.geo import (
    great_circle_miles,
    has_valid_coordinates,
    cartesian_position,
)
from fareline.network.geography import WALKING_MILES
from fareline.operators.joins import Lookup, look_up, tiled_join
from fareline.operators.ordering import Ordering
from fareline.sources.schemas import ROUTE_STATIONS, STATIONS, TRIPS
from fareline.sources.scratch import Materialized
from fareline.sources.tables import read_tables

_RIDER_DAY_KEY = ["user_id", "trip_date"]
_TRIP_ORDER = ["start_time", "trip_id"]
_NEXT_BOARDING_KEY = ["route_id", "next_boarding_id"]
# Rank walking distances (in miles) at this many decimal places so floating-point error does not break ties.
_TIE_DECIMALS = 10


def with_next_boarding(trips: DataFrame) -> DataFrame:
    """Add `next_boarding_id`, the start station of the rider's next trip that service day (null on single-trip days).

    The last trip wraps around to the first. A copy of the first trip is appended so one pass handles both cases.
    """
    first_station = F.min_by("start_station_id", F.struct(*_TRIP_ORDER)).alias(
        "start_station_id"
    )
    wraparound_rows = (
        trips.groupBy(_RIDER_DAY_KEY)
        .agg(first_station, (F.count("*") > 1).alias("is_copy"))
        .filter("is_copy")
    )
    original_trips = trips.withColumn("is_copy", F.lit(False))
    ordering = Ordering(original_trips, ["is_copy", *_TRIP_ORDER], group=_RIDER_DAY_KEY)
    chained = ordering.with_next(
        original_trips.unionByName(wraparound_rows, allowMissingColumns=True),
        "start_station_id",
    )
    next_boarding = F.col("next_start_station_id").alias("next_boarding_id")
    return chained.filter(~F.col("is_copy")).select(*trips.columns, next_boarding)


def _find_nearest_stops(
    next_boardings: DataFrame, stops: DataFrame, stations: DataFrame, max_miles: float
) -> DataFrame:
    """Return the two nearest stops per route and next boarding as `exits`, since one may be the trip's own origin."""
    station_positions = stations.filter(has_valid_coordinates()).select(
        "station_id", cartesian_position().alias("here")
    )
    candidate_stops = look_up(
        stops, Lookup(station_positions, "station_id", "left"), spread_by=["route_id"]
    )
    boarding_lookup = Lookup(
        station_positions.toDF("next_boarding_id", "there"), "next_boarding_id", "left"
    )
    is_different_station = F.col("station_id") != F.col("next_boarding_id")
    rank_window = Window.partitionBy(_NEXT_BOARDING_KEY).orderBy(
        is_different_station, F.round("miles", _TIE_DECIMALS), "station_id"
    )
    return (
        tiled_join(
            look_up(next_boardings, boarding_lookup, spread_by=["route_id"]),
            candidate_stops,
            ["route_id"],
        )
        .withColumn(
            "miles",
            F.when(
                is_different_station, great_circle_miles(F.col("here"), F.col("there"))
            ).otherwise(0.0),
        )
        .filter(F.col("miles") <= max_miles)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= 2)
        .groupBy(_NEXT_BOARDING_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "station_id", "miles"))).alias(
                "exits"
            )
        )
    )


def infer_destinations(
    trips: DataFrame,
    stops: DataFrame,
    stations: DataFrame,
    max_miles: float = WALKING_MILES,
) -> DataFrame:
    """Infer each trip's destination as the stop on its route nearest the rider's next boarding, excluding its origin.

    Only stops within `max_miles` of the next boarding qualify, and ties are broken by lowest id. Inference ignores the
    recorded destination; `end_station_id` keeps the recorded value and falls back to the inferred one.
    """
    legs = trips.select(
        *_RIDER_DAY_KEY, *_TRIP_ORDER, "route_id", "start_station_id", "end_station_id"
    )
    chained = Materialized(
        with_next_boarding(legs).drop(*_RIDER_DAY_KEY, "start_time")
    ).rows
    with Materialized(
        chained.select(_NEXT_BOARDING_KEY).dropna().distinct()
    ) as next_boardings:
        nearest_stops = Materialized(
            _find_nearest_stops(next_boardings.rows, stops, stations, max_miles)
        ).rows
    inferred_stop = F.get(
        F.filter(
            "exits",
            lambda stop: ~stop["station_id"].eqNullSafe(F.col("start_station_id")),
        ),
        0,
    )
    return look_up(
        chained,
        Lookup(nearest_stops, _NEXT_BOARDING_KEY, "left"),
        spread_by=["trip_id"],
    ).select(
        "trip_id",
        "next_boarding_id",
        inferred_stop["station_id"].alias("inferred_station_id"),
        inferred_stop["miles"].alias("walk_miles"),
        F.coalesce("end_station_id", inferred_stop["station_id"]).alias(
            "end_station_id"
        ),
    )


def infer_end_stations(
    spark: SparkSession, data_dir: str, max_miles: float = WALKING_MILES
) -> DataFrame:
    """Infer each trip's end station from the rider's next boarding, and use it to fill in missing end stations."""
    return infer_destinations(
        *read_tables(spark, data_dir, TRIPS, ROUTE_STATIONS, STATIONS), max_miles
    )
