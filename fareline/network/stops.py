"""Route stop sequences and passenger loads between consecutive stops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.dates import is_evening_rush, is_morning_rush
from fareline.functions.money import or_zero
from fareline.operators.joins import Lookup, join_key_aggregates, look_up, tiled_join
from fareline.operators.ordering import Ordering
from fareline.plans.building_blocks import STATION_PAIR, filter_inter_station_trips
from fareline.sources.schemas import ROUTE_STATIONS, STATIONS, TRIPS
from fareline.sources.scratch import Materialized
from fareline.sources.tables import read_tables

# `stop_order` has gaps and ties, so the station id is used as a tiebreaker.
STOP_ORDER = ("stop_order", "station_id")


def route_stop_ordering(stops: DataFrame) -> Ordering:
    """Return the ordering of stops within each route."""
    return Ordering(stops, STOP_ORDER, group=["route_id"])


def common_routes(pairs: DataFrame, stops: DataFrame) -> DataFrame:
    """Join distinct station pairs to every `route_id` that serves both stations.

    The join starts from the station with fewer routes, so a hub only fans out when both stations are hubs.
    """
    left_col, right_col = pairs.columns
    route_stations = stops.select("route_id", "station_id")
    route_counts = Materialized(route_stations.groupBy("station_id").count()).rows
    lookups = (
        Lookup(route_counts.toDF(left_col, "routes"), left_col),
        Lookup(route_counts.toDF(right_col, "other_routes"), right_col),
    )
    should_swap = F.col("routes") > F.col("other_routes")
    near, far = (
        F.when(should_swap, F.col(a)).otherwise(F.col(b))
        for a, b in ((right_col, left_col), (left_col, right_col))
    )
    oriented = Materialized(
        look_up(pairs, *lookups, spread_by=pairs.columns).withColumns(
            {"near": near, "far": far}
        )
    ).rows
    candidates = tiled_join(oriented, route_stations.toDF("route_id", "near"), ["near"])
    return candidates.join(
        route_stations.toDF("route_id", "far"), ["route_id", "far"], "left_semi"
    ).select(left_col, right_col, "route_id")


def find_off_route_visits(visits: DataFrame, stops: DataFrame) -> DataFrame:
    """Return visits whose `station_id` is not a stop on their `route_id`, ignoring routes with no stops."""
    unmatched = look_up(
        visits, Lookup(stops, ROUTE_STATIONS.key, "left_anti"), spread_by=visits.columns
    )
    return join_key_aggregates(
        unmatched, stops.select("route_id").distinct(), ["route_id"], "left_semi"
    )


def list_itineraries(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each stop with its sequence number, station name and coordinates (if known), and next station."""
    ordering = route_stop_ordering(stops)
    sequenced_stops = ordering.with_next(
        ordering.numbered(stops, "stop_number"), "station_id"
    )
    return look_up(
        sequenced_stops,
        Lookup(stations, "station_id", "left"),
        spread_by=["route_id"],
        like=stops,
    ).select(
        "route_id",
        "station_id",
        "stop_order",
        F.col("stop_number").cast("int"),
        "station_name",
        "latitude",
        "longitude",
        "next_station_id",
    )


def route_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each route's stops in order, with coordinates and the next stop."""
    return list_itineraries(*read_tables(spark, data_dir, ROUTE_STATIONS, STATIONS))


def count_link_loads(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Count total and rush-hour passengers between consecutive stops in each direction.

    Only trips that start and end at stops on their own route are counted. Instead of being exploded into links, each
    trip contributes +1 at its earlier stop and -1 at its later stop. A running total along the route gives the loads.
    """
    is_rush_hour = is_morning_rush("start_time") | is_evening_rush("start_time")
    stop_positions = stops.select("route_id", "station_id", F.struct(*STOP_ORDER))
    grouped_trips = filter_inter_station_trips(trips).groupBy("route_id", *STATION_PAIR)
    trip_counts = grouped_trips.agg(
        F.count("*").alias("all"), F.count_if(is_rush_hour).alias("rush")
    )
    stop_lookups = (
        Lookup(
            stop_positions.toDF("route_id", f"{endpoint}_station_id", endpoint),
            ["route_id", f"{endpoint}_station_id"],
        )
        for endpoint in ("start", "end")
    )
    on_route_counts = look_up(
        trip_counts, *stop_lookups, spread_by=STATION_PAIR, like=trips
    )
    directions = {
        "up": F.col("start") < F.col("end"),
        "down": F.col("start") > F.col("end"),
    }
    delta_exprs = {
        f"{direction}_{period}": F.sum(F.when(condition, F.col("sign") * F.col(period)))
        for direction, condition in directions.items()
        for period in ("all", "rush")
    }
    stops_by_sign = F.create_map(
        F.lit(1), F.least("start", "end"), F.lit(-1), F.greatest("start", "end")
    )
    deltas = (
        on_route_counts.select("*", F.explode(stops_by_sign).alias("sign", "stop"))
        .groupBy("route_id", "stop.station_id")
        .agg(*(expr.alias(name) for name, expr in delta_exprs.items()))
    )
    stop_deltas = stops.join(deltas, ["route_id", "station_id"], "left").withColumns(
        {n: or_zero(n) for n in delta_exprs}
    )
    ordering = route_stop_ordering(stops)
    loads = ordering.with_next(
        ordering.running_totals(stop_deltas, *delta_exprs), "station_id"
    )

    def build_link(origin: str, destination: str, direction: str) -> Column:
        return F.struct(
            F.col(origin).alias("from_station_id"),
            F.col(destination).alias("to_station_id"),
            F.col(f"{direction}_all").alias("passengers"),
            F.col(f"{direction}_rush").alias("rush_passengers"),
        )

    links = F.array(
        build_link("station_id", "next_station_id", "up"),
        build_link("next_station_id", "station_id", "down"),
    )
    return loads.filter(F.col("next_station_id").isNotNull()).select(
        "route_id", F.inline(links)
    )


def link_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers between consecutive stops on each route to identify crowded and empty segments."""
    return count_link_loads(*read_tables(spark, data_dir, TRIPS, ROUTE_STATIONS))
