"""Recommend routes that a rider has not used yet.

Two routes are related when one is a rider's most used (`home`) route and that rider also uses the other. This yields
one pair per rider and route. Full co-occurrence would be quadratic per rider, and a shared account can use every route.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.operators.joins import Lookup, look_up
from fareline.operators.ordering import add_row_numbers
from fareline.plans.building_blocks import top_by
from fareline.settings import SLICE_ROWS, shuffle_partitions
from fareline.sources.schemas import TRIPS
from fareline.sources.scratch import Materialized
from fareline.sources.tables import read_table


def _rank_candidate_routes(rider_routes: DataFrame, riders: DataFrame) -> DataFrame:
    """Rank related routes per `home` route, and all routes by rider count under a null `home`, into `position`.

    Related routes score above 1 and popularity fallbacks below 1. Riders who use more routes carry less weight.
    """
    home_route = F.col("home")
    route = F.col("route_id")
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    rider_weight = (1 / F.sqrt("routes")).cast("decimal(9,8)")
    related = (
        look_up(rider_routes, Lookup(riders, "user_id"), spread_by=["route_id"])
        .filter(home_route != route)
        .select(
            F.explode(F.create_map(home_route, route, route, home_route)).alias(
                "home", "route_id"
            ),
            "routes",
        )
        .groupBy("home", "route_id")
        .agg((1 + F.sum(rider_weight)).cast("double").alias("score"))
    )
    popular = rider_routes.groupBy("route_id").agg(
        (1 - 1 / (F.count("*") + 1)).alias("score")
    )
    scored = Materialized(related.unionByName(popular, allowMissingColumns=True)).rows
    ranked = add_row_numbers(
        scored.withColumn("loss", -F.col("score")),
        "position",
        ["loss", "route_id"],
        group=["home"],
    )
    return Materialized(ranked.drop("loss")).rows


def _candidate_positions(riders: DataFrame, count: int) -> DataFrame:
    """Generate the rank positions to look up per rider: `count`, plus one for each route they already use."""
    spark = riders.sparkSession
    max_position = F.col("routes") + count
    chunk_size = SLICE_ROWS.of(spark)
    # Explode in two stages to spread a shared account's long position list across many tasks.
    return (
        riders.withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_position, F.lit(chunk_size)))
        )
        .repartition(shuffle_partitions(spark), "user_id", "first")
        .withColumn(
            "position",
            F.explode(
                F.sequence(
                    "first", F.least(F.col("first") + chunk_size - 1, max_position)
                )
            ),
        )
        .select("user_id", "home", "position")
    )


def look_up_candidate_routes(
    positions: DataFrame, rankings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the related and popular routes at `positions`, salting the joins because the top ranks are hot keys."""
    related = Lookup(rankings, ["home", "position"])
    popular = Lookup(rankings.filter(F.isnull("home")).drop("home"), "position")
    return look_up(positions, related, spread_by=["user_id"]), look_up(
        positions, popular, spread_by=["user_id"]
    )


def recommend_routes(history: DataFrame, count: int = 3) -> DataFrame:
    """Return the `count` new routes most related to each rider's most used route, falling back to popular routes."""
    rider_routes = Materialized(history.groupBy("user_id", "route_id").count()).rows
    home_route = top_by("count", "route_id")["route_id"].alias("home")
    riders = Materialized(
        rider_routes.groupBy("user_id").agg(home_route, F.count("*").alias("routes"))
    ).rows
    related, popular = look_up_candidate_routes(
        _candidate_positions(riders, count),
        _rank_candidate_routes(rider_routes, riders),
    )
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "route_id")
    return (
        related.unionByName(popular)
        .groupBy("user_id", "route_id")
        .agg(F.max("score").alias("score"))
        .join(rider_routes, ["user_id", "route_id"], "left_anti")
        .select(
            "user_id",
            F.row_number().over(rank_window).alias("suggestion_rank"),
            "route_id",
            "score",
        )
        .filter(F.col("suggestion_rank") <= count)
    )


def route_recommendations(
    spark: SparkSession,
    data_dir: str,
    learn_before: date = date(2024, 5, 1),
    count: int = 3,
) -> DataFrame:
    """Recommend new routes to each rider, based on similar riders' trips before `learn_before`."""
    return recommend_routes(
        read_table(spark, data_dir, TRIPS).filter(F.col("trip_date") < learn_before),
        count,
    )
