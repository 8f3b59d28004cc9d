"""Impact analysis for single-route closures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.money import or_zero, total
from fareline.network.stops import common_routes
from fareline.operators.cuts import find_separating_groups
from fareline.operators.joins import Lookup, join_key_aggregates, look_up, tiled_join
from fareline.plans.building_blocks import (
    STATION_PAIR,
    filter_inter_station_trips,
    aggregate_trips,
)
from fareline.sources.schemas import ROUTE_STATIONS, TRIPS
from fareline.sources.scratch import Materialized
from fareline.sources.tables import read_tables

_PAIR_KEY = ["src", "dst"]


def assess_closures(stops: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute the impact of closing each route that has stops, assuming all other routes stay open.

    `stranded_stations` counts stations served by no other route. `cut_trips`, `cut_riders` and `cut_revenue` cover trips
    between stations that would become disconnected, regardless of the route taken. `diverted_trips` counts trips that
    would lose their only direct route but remain possible with a transfer.
    """
    endpoints = (
        F.least(*STATION_PAIR).alias("src"),
        F.greatest(*STATION_PAIR).alias("dst"),
    )
    totals = aggregate_trips(filter_inter_station_trips(trips), *endpoints, "user_id")
    rider_demand = Materialized(
        totals.select(*_PAIR_KEY, "user_id", "total_trips", "total_revenue")
    ).rows
    pair_demand = Materialized(
        rider_demand.groupBy(_PAIR_KEY).agg(F.sum("total_trips").alias("total_trips"))
    ).rows

    # Linking each stop to one anchor stop per route gives the same connectivity as linking all pairs.
    anchors = stops.groupBy("route_id").agg(F.min("station_id").alias("src"))
    star_edges = (
        join_key_aggregates(stops, anchors, ["route_id"])
        .select("route_id", "src", "station_id")
        .toDF("group", *_PAIR_KEY)
    )
    with Materialized(star_edges) as edges:
        disconnected_pairs = Materialized(
            find_separating_groups(edges.rows, pair_demand).toDF(*_PAIR_KEY, "route_id")
        ).rows

    lost_demand = (
        tiled_join(rider_demand, disconnected_pairs, _PAIR_KEY)
        .groupBy("route_id")
        .agg(
            F.sum("total_trips").alias("cut_trips"),
            F.count_distinct("user_id").alias("cut_riders"),
            total("total_revenue").alias("cut_revenue"),
        )
    )
    diverted_demand = (
        common_routes(pair_demand.select(_PAIR_KEY), stops)
        .groupBy(_PAIR_KEY)
        .agg(F.min("route_id").alias("route_id"), F.count("*").alias("routes"))
        .filter(F.col("routes") == 1)
        .join(pair_demand, _PAIR_KEY)
        .join(disconnected_pairs, [*_PAIR_KEY, "route_id"], "left_anti")
        .groupBy("route_id")
        .agg(F.sum("total_trips").alias("diverted_trips"))
    )
    return (
        look_up(
            stops,
            Lookup(stops.groupBy("station_id").count(), "station_id"),
            spread_by=["route_id"],
        )
        .groupBy("route_id")
        .agg(
            F.count("*").alias("stops"),
            F.count_if(F.col("count") == 1).alias("stranded_stations"),
        )
        .join(lost_demand, "route_id", "left")
        .join(diverted_demand, "route_id", "left")
        .withColumns(
            {
                name: or_zero(name)
                for name in ("cut_trips", "cut_riders", "cut_revenue", "diverted_trips")
            }
        )
    )


def route_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations left unserved and the trips made impossible by closing each route individually."""
    return assess_closures(*read_tables(spark, data_dir, ROUTE_STATIONS, TRIPS))
