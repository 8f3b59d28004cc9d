"""Reconcile stored summaries against their source trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.money import mean_fare, or_zero, total
from fareline.plans.summaries import (
    RIDER_MONTH,
    rider_month_keys,
    rider_month_totals,
    route_totals,
)
from fareline.sources.schemas import TRIPS
from fareline.sources.tables import read_table


def find_stale_summaries(
    rider_months: DataFrame, route_summary: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return one row per summary key whose stored count or fare sum differs from `trips`. A missing side counts as 0.

    Differences caused by retention are expected: route totals and the cutoff month still include deleted trips.
    """
    period = F.format_string("%04d-%02d", "year", "month")
    rider_diffs = _diff_summary(
        rider_months,
        rider_month_totals(trips),
        RIDER_MONTH,
        "total_spent",
        "rider_month",
        period,
    )
    route_diffs = _diff_summary(
        route_summary,
        route_totals(trips),
        ("route_id",),
        "total_revenue",
        "route",
        F.lit("all"),
    )
    return rider_diffs.unionByName(route_diffs)


def _diff_summary(
    stored: DataFrame,
    actual: DataFrame,
    key: tuple[str, ...],
    fare_col: str,
    summary_name: str,
    period: Column,
) -> DataFrame:
    def select_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *key,
            F.col("total_trips").alias(f"{prefix}_trips"),
            F.col(fare_col).alias(f"{prefix}_fare"),
        )

    metric_cols = ("stored_trips", "actual_trips", "stored_fare", "actual_fare")
    return (
        select_metrics(stored, "stored")
        .join(select_metrics(actual, "actual"), list(key), "full")
        .select(
            F.lit(summary_name).alias("summary"),
            F.col(key[0]).alias("entity_id"),
            period.alias("period"),
            *(or_zero(name).alias(name) for name in metric_cols),
        )
        .filter(
            (F.col("stored_trips") != F.col("actual_trips"))
            | (F.col("stored_fare") != F.col("actual_fare"))
        )
    )


def compare_lagged_means(trips: DataFrame) -> DataFrame:
    """Compute the average fare per rider and month, with and without the last recorded trip.

    The lagged average is null for a single trip. It is the value stored by a database that refreshes its average
    before each insert. When migrating such a database, use it to distinguish that known lag from real data loss.
    """
    total_spent = total("fare_paid")
    trip_count = F.count("*")
    return trips.groupBy(*rider_month_keys()).agg(
        trip_count.alias("total_trips"),
        mean_fare(total_spent, trip_count).alias("avg_trip_cost"),
        mean_fare(total_spent - F.max_by("fare_paid", "trip_id"), trip_count - 1).alias(
            "lagged_avg_trip_cost"
        ),
    )


def lagged_trip_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the actual average trip cost and the average lagged by one insert, for migration validation."""
    return compare_lagged_means(read_table(spark, data_dir, TRIPS))
