"""Network connectivity and shortest paths by transfer count, travel time and fare."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.money import FARE, TOTAL
from fareline.operators.components import connected_components
from fareline.operators.joins import Lookup, join_key_aggregates, look_up
from fareline.operators.paths import shortest_detours, shortest_paths
from fareline.operators.quantiles import percentiles
from fareline.plans.building_blocks import STATION_PAIR, filter_inter_station_trips
from fareline.plans.demand import with_ride_duration
from fareline.sources.schemas import ROUTE_STATIONS, STATIONS, TRIPS
from fareline.sources.scratch import Materialized
from fareline.sources.tables import read_table, read_tables

MIN_HUB_ROUTES = 5


def group_into_networks(stations: DataFrame, stops: DataFrame) -> DataFrame:
    """Label each station with its connected component's lowest station id and size. Unserved stations are singletons."""
    valid_stops = look_up(
        stops, Lookup(stations, "station_id", "left_semi"), spread_by=["route_id"]
    )
    # Linking each stop to one anchor stop per route gives the same connectivity as linking all pairs.
    anchors = valid_stops.groupBy("route_id").agg(F.min("station_id").alias("src"))
    star_edges = join_key_aggregates(valid_stops, anchors, ["route_id"]).select(
        "src", F.col("station_id").alias("dst")
    )
    with Materialized(star_edges) as edges:
        station_components = connected_components(edges).withColumnRenamed(
            "node", "station_id"
        )
    networks = station_components.groupBy("component").agg(
        F.min("station_id").alias("lowest"), F.count("*").alias("size")
    )
    return stations.join(
        join_key_aggregates(station_components, networks, ["component"]),
        "station_id",
        "left",
    ).select(
        "station_id",
        F.coalesce("lowest", "station_id").alias("network_id"),
        F.coalesce("size", F.lit(1)).alias("network_stations"),
    )


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into connected components to identify isolated subnetworks and unserved stations."""
    return group_into_networks(*read_tables(spark, data_dir, STATIONS, ROUTE_STATIONS))


def count_fewest_transfers(stops: DataFrame) -> DataFrame:
    """Return the minimum transfer count for each ordered pair of distinct routes connected through shared stations.

    The search runs on a bipartite graph in which routes and stations each get their own node ids. A hub with k routes
    then needs k edges instead of the k * k required to link routes directly.
    """
    interchanges = (
        stops.groupBy("station_id")
        .count()
        .filter(F.col("count") > 1)
        .select("station_id")
    )
    node_keys = (
        stops.select("route_id")
        .distinct()
        .unionByName(interchanges, allowMissingColumns=True)
    )
    nodes = Materialized(
        node_keys.withColumn("node", F.monotonically_increasing_id())
    ).rows
    route_nodes, station_nodes = (
        nodes.select(name, "node").dropna() for name in ("route_id", "station_id")
    )

    node_lookups = (
        Lookup(route_nodes.toDF("route_id", "route"), "route_id"),
        Lookup(station_nodes, "station_id"),
    )
    edges = look_up(stops, *node_lookups, spread_by=ROUTE_STATIONS.key).select(
        F.explode(F.create_map("route", "node", "node", "route")).alias("src", "dst"),
        F.lit(1).cast("bigint").alias("cost"),
    )
    return (
        shortest_paths(
            Materialized(edges), route_nodes.select(F.col("node").alias("origin"))
        )
        .join(route_nodes.toDF("to_route_id", "node"), "node")
        .join(route_nodes.toDF("from_route_id", "origin"), "origin")
        .select(
            "from_route_id", "to_route_id", F.shiftright("hops", 1).alias("transfers")
        )
    )


def fewest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of transfers from each route to every reachable route."""
    return count_fewest_transfers(read_table(spark, data_dir, ROUTE_STATIONS))


def _build_median_cost_links(trips: DataFrame, cost_col: str) -> Materialized:
    """Build a directed edge per station pair with trips, weighted by the lower median of the bigint `cost_col`."""
    medians = percentiles(trips, STATION_PAIR, cost_col, {"cost": 50})
    return Materialized(
        medians.select(*STATION_PAIR, "cost").toDF("src", "dst", "cost")
    )


def find_fastest_paths(
    trips: DataFrame, stops: DataFrame, hub_routes: int = MIN_HUB_ROUTES
) -> DataFrame:
    """Find shortest paths by median trip duration from each station served by at least `hub_routes` routes.

    Transfer time is ignored. Follow `previous_station_id` back from a destination to reconstruct the full path.
    """
    edges = _build_median_cost_links(
        with_ride_duration(trips).filter(F.col("seconds") >= 1), "seconds"
    )
    hubs = (
        stops.groupBy(F.col("station_id").alias("origin"))
        .count()
        .filter(F.col("count") >= hub_routes)
    )
    paths = shortest_paths(edges, hubs)
    return paths.toDF(
        "hub_station_id", "station_id", "total_seconds", "rides", "previous_station_id"
    )


def fastest_paths(
    spark: SparkSession, data_dir: str, hub_routes: int = MIN_HUB_ROUTES
) -> DataFrame:
    """Find the fastest path from each hub to every reachable station, using historical trip durations."""
    return find_fastest_paths(
        *read_tables(spark, data_dir, TRIPS, ROUTE_STATIONS), hub_routes
    )


def find_cheapest_paths(trips: DataFrame) -> DataFrame:
    """Return the median direct fare and the cheapest path per station pair, using only trips with a positive fare."""
    paid_trips = filter_inter_station_trips(trips).filter(F.col("fare_paid") > 0)
    edges = _build_median_cost_links(
        paid_trips.withColumn("cents", (F.col("fare_paid") * 100).cast("bigint")),
        "cents",
    )
    fares = {
        "direct_fare": F.col("direct"),
        "cheapest_fare": F.col("cost"),
        "saving": F.col("direct") - F.col("cost"),
    }
    return (
        edges.rows.withColumnRenamed("cost", "direct")
        .join(shortest_detours(edges), ["src", "dst"])
        .withColumns(
            {
                name: (cents.cast(TOTAL) / 100).cast(FARE)
                for name, cents in fares.items()
            }
        )
        .withColumnsRenamed(
            {"src": "start_station_id", "dst": "end_station_id", "hops": "rides"}
        )
        .select(*STATION_PAIR, "direct_fare", "cheapest_fare", "rides", "saving")
    )


def cheapest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station pair's direct fare with its cheapest path, using historical fares."""
    return find_cheapest_paths(read_table(spark, data_dir, TRIPS))
