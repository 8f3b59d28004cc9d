"""Geospatial analysis of stations and routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.geo import (
    AXES,
    great_circle_miles,
    has_valid_coordinates,
    cartesian_position,
)
from fareline.functions.money import or_zero
from fareline.network.stops import STOP_ORDER
from fareline.operators.joins import Lookup, look_up, tiled_join
from fareline.plans.building_blocks import aggregate_trips
from fareline.sources.schemas import ROUTE_STATIONS, ROUTES, STATIONS, TRIPS
from fareline.sources.tables import read_table, read_tables

WALKING_MILES = 0.25


def boardings_in_box(
    stations: DataFrame,
    trips: DataFrame,
    south: float,
    north: float,
    west: float,
    east: float,
) -> DataFrame:
    """Return boardings and revenue (0 if none) for each station in an inclusive bounding box given in degrees."""
    boardings = aggregate_trips(trips, F.col("start_station_id").alias("station_id"))
    return (
        stations.filter(
            F.col("latitude").between(south, north)
            & F.col("longitude").between(west, east)
        )
        .join(boardings, "station_id", "left")
        .select(
            "station_id",
            "station_name",
            "latitude",
            "longitude",
            or_zero("total_trips").alias("boardings"),
            or_zero("total_revenue").alias("total_revenue"),
        )
    )


def station_activity_in_area(
    spark: SparkSession,
    data_dir: str,
    south: float = 0,
    north: float = 40.02,
    west: float = -100,
    east: float = 100,
) -> DataFrame:
    """Return boardings and revenue for every station inside a bounding box."""
    return boardings_in_box(
        *read_tables(spark, data_dir, STATIONS, TRIPS), south, north, west, east
    )


def build_route_geometries(
    routes: DataFrame, stops: DataFrame, stations: DataFrame, trips: DataFrame
) -> DataFrame:
    """Build each route's polyline from its stops with valid coordinates, and add its length and trip count."""
    point = F.struct(
        *STOP_ORDER, "latitude", "longitude", cartesian_position().alias("position")
    )
    polylines = (
        look_up(
            stops,
            Lookup(stations.filter(has_valid_coordinates()), "station_id"),
            spread_by=["route_id"],
        )
        .groupBy("route_id")
        .agg(F.sort_array(F.collect_list(point)).alias("line"))
    )
    positions = F.col("line.position")
    segment_miles = F.zip_with(
        positions, F.slice(positions, 2, F.size("line")), great_circle_miles
    )
    return (
        routes.join(polylines, "route_id", "left")
        .join(aggregate_trips(trips, "route_id"), "route_id", "left")
        .withColumn("line", F.coalesce("line", F.array()))
        .select(
            "route_id",
            "route_name",
            F.col("line.station_id").alias("station_ids"),
            F.col("line.latitude").alias("latitudes"),
            F.col("line.longitude").alias("longitudes"),
            F.aggregate(
                segment_miles, F.lit(0.0), lambda acc, miles: acc + or_zero(miles)
            ).alias("mapped_miles"),
            or_zero("total_trips").alias("total_trips"),
        )
    )


def route_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's polyline, length and ridership for plotting on a map."""
    return build_route_geometries(
        *read_tables(spark, data_dir, ROUTES, ROUTE_STATIONS, STATIONS, TRIPS)
    )


def pair_nearby_stations(
    stations: DataFrame, max_miles: float = WALKING_MILES
) -> DataFrame:
    """Return all pairs of stations with valid coordinates at most `max_miles` apart, lower id first.

    Stations are bucketed into a 3D grid, and each is compared only with those in the cells (at most eight) that its
    search radius overlaps. Chord distance never exceeds great-circle distance, so no pair is missed at any location.
    """
    # Add a small tolerance for floating-point error at the radius boundary.
    search_radius = max_miles + 1e-6
    cell_size = 3 * search_radius
    station_positions = stations.filter(has_valid_coordinates()).select(
        "station_id", cartesian_position().alias("here")
    )
    cell_indices = {axis: F.floor(F.col("there")[axis] / cell_size) for axis in AXES}
    indexed_stations = station_positions.toDF("other_station_id", "there").withColumns(
        cell_indices
    )
    probe_stations = station_positions
    for axis in AXES:
        coord = F.col("here")[axis]
        probe_stations = probe_stations.withColumn(
            axis,
            F.explode(
                F.sequence(
                    F.floor((coord - search_radius) / cell_size),
                    F.floor((coord + search_radius) / cell_size),
                )
            ),
        )
    return (
        tiled_join(probe_stations, indexed_stations, AXES)
        .filter(F.col("station_id") < F.col("other_station_id"))
        .select(
            "station_id",
            "other_station_id",
            great_circle_miles(F.col("here"), F.col("there")).alias("miles"),
        )
        .filter(F.col("miles") <= max_miles)
    )


def nearby_stations(
    spark: SparkSession, data_dir: str, max_miles: float = WALKING_MILES
) -> DataFrame:
    """Find all station pairs within walking distance, as candidate transfer points."""
    return pair_nearby_stations(read_table(spark, data_dir, STATIONS), max_miles)
