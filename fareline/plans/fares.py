"""Tariff pricing, payment method breakdowns and potential savings from cheaper modes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.dates import months_before
from fareline.functions.money import TOTAL, mean_fare, ratio, tariff_fare, total
from fareline.operators.joins import Lookup, look_up, tiled_join
from fareline.plans.building_blocks import (
    STATION_PAIR,
    filter_inter_station_trips,
    roll_up,
    aggregate_with_routes,
    aggregate_trips,
    with_modes,
    with_tariffs,
)
from fareline.settings import REPORT_MONTHS, RUN_DATE
from fareline.sources.schemas import MODES, ROUTE_STATIONS, ROUTES, TRIPS
from fareline.sources.tables import read_table, read_tables


def price_trips(trips: DataFrame, routes: DataFrame, modes: DataFrame) -> DataFrame:
    """Compute the tariff fare and overpayment for each trip with a known mode.

    Charged miles are clamped between 0 and the route length; a trip with a null distance is charged the full route.
    """
    route_miles = F.col("distance_miles")
    charged_miles = F.when(
        route_miles.isNotNull(),
        F.greatest(F.least("distance_traveled", route_miles), F.lit(0)),
    )
    return (
        with_modes(trips, routes, modes)
        .select("trip_id", "fare_paid", tariff_fare(charged_miles).alias("tariff_fare"))
        .withColumn("overpaid", (F.col("fare_paid") - F.col("tariff_fare")).cast(TOTAL))
    )


def price_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every trip using its mode's capped tariff and compare it with the fare paid."""
    return price_trips(*read_tables(spark, data_dir, TRIPS, ROUTES, MODES))


def build_fare_table(
    stops: DataFrame, routes: DataFrame, modes: DataFrame
) -> DataFrame:
    """Build the fare table for every ordered pair of stops on each route with a known mode.

    `min_fare` is the fare for zero miles and `max_fare` is the fare for the full route length.
    """
    route_miles = F.col("distance_miles")
    origins = with_tariffs(
        look_up(stops, Lookup(routes, "route_id"), spread_by=["station_id"]), modes
    ).select(
        "route_id",
        F.col("station_id").alias("start_station_id"),
        tariff_fare(route_miles * 0).alias("min_fare"),
        tariff_fare(route_miles).alias("max_fare"),
    )
    pairs = tiled_join(
        origins,
        stops.select("route_id", F.col("station_id").alias("end_station_id")),
        ["route_id"],
    )
    return filter_inter_station_trips(pairs).select(
        "route_id", *STATION_PAIR, "min_fare", "max_fare"
    )


def journey_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every origin-destination pair on each route, with its fare range."""
    return build_fare_table(
        *read_tables(spark, data_dir, ROUTE_STATIONS, ROUTES, MODES)
    )


def aggregate_by_payment_method(trips: DataFrame, start: date, end: date) -> DataFrame:
    """Aggregate trips from `start` to `end` inclusive by raw payment method, keeping null as its own group."""
    trips_in_range = trips.filter(F.col("trip_date").between(start, end))
    # Payment method is free text, so its cardinality may be too high for an unpartitioned window.
    total_trip_count = trips_in_range.agg(F.count("*")).scalar()
    return aggregate_trips(trips_in_range, "payment_method").select(
        "payment_method",
        "total_trips",
        "total_revenue",
        ratio("total_trips", total_trip_count).alias("trip_share"),
    )


def payment_mix(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Report trips and revenue by payment method from `start` (default: six months before `as_of`) to `as_of`."""
    start = start or months_before(as_of, REPORT_MONTHS)
    return aggregate_by_payment_method(read_table(spark, data_dir, TRIPS), start, as_of)


def _pair_totals_with_modes(
    trips: DataFrame, routes: DataFrame, modes: DataFrame, *keys: str
) -> DataFrame:
    return with_tariffs(
        aggregate_with_routes(
            filter_inter_station_trips(trips), routes, *STATION_PAIR, *keys
        ),
        modes,
    )


def compare_pair_fares(
    trips: DataFrame, routes: DataFrame, modes: DataFrame
) -> DataFrame:
    """Compute the mean fare, to the cent, per ordered station pair and mode, and its excess over the cheapest mode."""
    return (
        roll_up(
            _pair_totals_with_modes(trips, routes, modes),
            *STATION_PAIR,
            "mode_id",
            "mode_name"
        )
        .withColumn("avg_fare", mean_fare("total_revenue", "total_trips"))
        .select(*STATION_PAIR, "mode_id", "mode_name", "total_trips", "avg_fare")
        .withColumn(
            "cheapest_avg_fare",
            F.min("avg_fare").over(Window.partitionBy(*STATION_PAIR)),
        )
        .withColumn(
            "saving", (F.col("avg_fare") - F.col("cheapest_avg_fare")).cast(TOTAL)
        )
    )


def mode_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much more each mode costs than the cheapest mode used between the same stations."""
    return compare_pair_fares(*read_tables(spark, data_dir, TRIPS, ROUTES, MODES))


def sum_potential_savings(
    trips: DataFrame, routes: DataFrame, modes: DataFrame
) -> DataFrame:
    """Sum the savings from `compare_pair_fares` over each rider's trips."""
    costlier_modes = compare_pair_fares(trips, routes, modes).filter(
        F.col("saving") > 0
    )
    savings_by_mode = F.map_from_entries(
        F.collect_list(F.struct("mode_id", "saving"))
    ).alias("savings")
    savings = Lookup(
        costlier_modes.groupBy(*STATION_PAIR).agg(savings_by_mode), STATION_PAIR, "left"
    )
    return (
        look_up(
            _pair_totals_with_modes(trips, routes, modes, "user_id"),
            savings,
            spread_by=["user_id"],
            like=trips,
        )
        .withColumn("saving", F.col("savings")[F.col("mode_id")])
        .groupBy("user_id")
        .agg(
            F.sum("total_trips").alias("compared_trips"),
            total("total_revenue").alias("total_spent"),
            F.sum(F.when(F.col("saving") > 0, F.col("total_trips")).otherwise(0)).alias(
                "dearer_trips"
            ),
            total(F.coalesce(F.col("saving") * F.col("total_trips"), F.lit(0))).alias(
                "possible_saving"
            ),
        )
    )


def rider_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each rider could have saved by taking the cheapest mode between the same stations."""
    return sum_potential_savings(*read_tables(spark, data_dir, TRIPS, ROUTES, MODES))
