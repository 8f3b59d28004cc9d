"""Distinct rider counts and fare distributions computed from bounded-size sketches and histograms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.dates import month_start
from fareline.operators.quantiles import percentiles
from fareline.plans.building_blocks import aggregate_with_routes, with_tariffs
from fareline.sources.schemas import MODES, ROUTES, TRIPS
from fareline.sources.store import Table, store_table
from fareline.sources.tables import read_tables

# 2 ** 14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14

RIDER_SKETCHES = Table("rider_sketches")


def _aggregate_monthly(
    trips: DataFrame, routes: DataFrame, modes: DataFrame, group_col: str
) -> DataFrame:
    trips_with_month = trips.withColumn("month", month_start("trip_date"))
    return with_tariffs(
        aggregate_with_routes(trips_with_month, routes, "month", group_col), modes
    )


def build_rider_sketches(
    trips: DataFrame, routes: DataFrame, modes: DataFrame
) -> DataFrame:
    """Compute the trip count and a storable HyperLogLog sketch of riders per month and known mode."""
    return (
        _aggregate_monthly(trips, routes, modes, "user_id")
        .groupBy("month", "mode_id")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("riders"),
        )
    )


def combine_rider_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct riders over a cube of month and mode. Null keys mark subtotals and totals."""
    return sketches.cube("month", "mode_id").agg(
        F.sum("total_trips").alias("total_trips"),
        F.hll_sketch_estimate(F.hll_union_agg("riders")).alias("approx_users"),
    )


def approx_unique_riders(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Estimate distinct riders per month and mode by merging stored HyperLogLog sketches."""
    sketches = build_rider_sketches(*read_tables(spark, data_dir, TRIPS, ROUTES, MODES))
    return combine_rider_sketches(store_table(sketches, RIDER_SKETCHES, target_dir))


def fare_distribution(
    trips: DataFrame, routes: DataFrame, modes: DataFrame
) -> DataFrame:
    """Compute the minimum, median, p90, p99 and maximum fare per month and known mode.

    Fares are whole cents within a fixed range, so a histogram is bounded in size like a sketch but gives exact results.
    """
    percentile_levels = {
        "min_fare": 0,
        "p50_fare": 50,
        "p90_fare": 90,
        "p99_fare": 99,
        "max_fare": 100,
    }
    histogram = _aggregate_monthly(trips, routes, modes, "fare_paid")
    quantiles = percentiles(
        histogram,
        ["month", "mode_id"],
        "fare_paid",
        percentile_levels,
        weight="total_trips",
    )
    return quantiles.withColumnRenamed("observations", "total_trips")


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fare distribution per mode and month, since refunds and outliers distort the mean."""
    return fare_distribution(*read_tables(spark, data_dir, TRIPS, ROUTES, MODES))
