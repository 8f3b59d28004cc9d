"""Passenger flows between stations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.money import or_zero, ratio
from fareline.operators.joins import join_key_aggregates
from fareline.operators.pagerank import pagerank
from fareline.plans.building_blocks import (
    STATION_PAIR,
    filter_inter_station_trips,
    roll_up,
    aggregate_trips,
)
from fareline.sources.schemas import TRIPS
from fareline.sources.scratch import Materialized
from fareline.sources.tables import read_table


def demand_matrix(trips: DataFrame) -> DataFrame:
    """Aggregate inter-station trips per origin-destination pair, with reverse trips and share of origin departures."""
    inter_station_trips = filter_inter_station_trips(trips)
    flows = roll_up(
        aggregate_trips(inter_station_trips, *STATION_PAIR, "user_id"),
        *STATION_PAIR,
        unique_users=F.count("*")
    )
    undirected_pair_window = Window.partitionBy(
        F.least(*STATION_PAIR), F.greatest(*STATION_PAIR)
    )
    # Join the origin totals instead of using a window, since a hub's partition could be arbitrarily large.
    departures = inter_station_trips.groupBy("start_station_id").agg(
        F.count("*").alias("departures")
    )
    return (
        join_key_aggregates(flows, departures, ["start_station_id"])
        .withColumn(
            "reverse_trips",
            F.sum("total_trips").over(undirected_pair_window) - F.col("total_trips"),
        )
        .withColumn("origin_share", ratio("total_trips", "departures"))
        .select(
            *STATION_PAIR,
            "total_trips",
            "unique_users",
            "total_revenue",
            "reverse_trips",
            "origin_share"
        )
    )


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination demand matrix, with riders, revenue and reverse flow."""
    return demand_matrix(read_table(spark, data_dir, TRIPS))


def rank_stations(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute arrivals and trip-weighted PageRank, normalized to a mean of 1, for each station in the trip graph."""
    edges = Materialized(
        filter_inter_station_trips(trips)
        .groupBy(*STATION_PAIR)
        .count()
        .toDF("src", "dst", "weight")
    )
    arrivals = edges.rows.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("arrivals")
    )
    ranked = pagerank(edges, damping).join(arrivals, "node", "left")
    return ranked.select("node", or_zero("arrivals"), "rank").toDF(
        "station_id", "arrivals", "importance"
    )


def station_importance(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Rank stations by their centrality in passenger flows."""
    return rank_stations(read_table(spark, data_dir, TRIPS), damping)
