"""Rider retention, churn and reactivation.

Trips are first reduced to one row per rider and active day or month, so every window partition is bounded by the
number of periods. This includes the unpartitioned windows, which only process one row per period.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.dates import month_from_index, month_index
from fareline.functions.money import or_zero, ratio, total
from fareline.operators.series import fill_gaps
from fareline.plans.building_blocks import aggregate_trips
from fareline.sources.schemas import TRIPS
from fareline.sources.tables import read_table


def _active_months(trips: DataFrame) -> DataFrame:
    return trips.select("user_id", month_index("trip_date").alias("period")).distinct()


def compute_cohort_retention(trips: DataFrame) -> DataFrame:
    """Compute the share of each first-trip cohort that is active in each month, through the last month in the data."""
    active_counts = (
        _active_months(trips)
        .withColumn("cohort", F.min("period").over(Window.partitionBy("user_id")))
        .groupBy("cohort", "period")
        .count()
    )
    cohorts = active_counts.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "count"))).alias("riders"),
        F.max("period").alias("last"),
    )
    cohort_months = cohorts.withColumn(
        "last", F.max("last").over(Window.partitionBy())
    ).withColumn(
        "months_since", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("cohort")))
    )
    cohort_size = F.try_element_at("riders", "cohort")
    active_riders = or_zero(
        F.try_element_at("riders", F.col("cohort") + F.col("months_since"))
    )
    return cohort_months.select(
        month_from_index("cohort").alias("cohort_month"),
        "months_since",
        cohort_size.alias("cohort_size"),
        active_riders.alias("active_riders"),
        ratio(active_riders, cohort_size).alias("retention_rate"),
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rider retention rates by month of first trip."""
    return compute_cohort_retention(read_table(spark, data_dir, TRIPS))


def compute_monthly_retention(trips: DataFrame) -> DataFrame:
    """Compute month-over-month retention from the first month to the last, including months with no trips.

    A rider is retained if they were also active in the previous month.
    """
    months_since_active = F.col("period") - F.lag("period").over(
        Window.partitionBy("user_id").orderBy("period")
    )
    monthly = (
        _active_months(trips)
        .withColumn("away", months_since_active)
        .groupBy("period")
        .agg(
            F.count("*").alias("active_riders"),
            F.count_if(F.col("away").isNull()).alias("new_riders"),
            F.count_if(F.col("away") == 1).alias("retained_riders"),
            F.count_if(F.col("away") > 1).alias("returning_riders"),
        )
    )
    previous_active_riders = F.lag("active_riders", default=0).over(
        Window.orderBy("period")
    )
    return fill_gaps(monthly, "period").select(
        month_from_index("period").alias("month"),
        *monthly.drop("period").columns,
        (previous_active_riders - F.col("retained_riders")).alias("lapsed_riders"),
        ratio("retained_riders", previous_active_riders).alias("retention_rate"),
    )


def monthly_rider_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, retained, returning and lapsed riders per month."""
    return compute_monthly_retention(read_table(spark, data_dir, TRIPS))


def count_active_riders(
    trips: DataFrame, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute daily trips, revenue and `riders_<n>d`, the exact distinct riders in the n-day window ending that day.

    A rider is counted on their first active day in each rolling window: the day whose previous active day falls
    before the window. Riders can therefore be aggregated by day and days since last activity, and only these counts
    are exploded across the windows.
    """
    max_span = max(spans)
    days_since_active = F.col("day") - F.lag("day").over(
        Window.partitionBy("user_id").orderBy("day")
    )
    totals_by_gap = (
        aggregate_trips(trips, "user_id", F.unix_date("trip_date").alias("day"))
        .withColumn("away", F.least(days_since_active, F.lit(max_span)))
        .groupBy("day", "away")
        .agg(
            F.count("*").alias("riders"),
            F.sum("total_trips").alias("trips"),
            total("total_revenue").alias("revenue"),
        )
    )
    day_offset = F.col("later")
    is_same_day = F.col("later") == 0

    def count_riders_in_span(span: int) -> Column:
        is_first_in_span = day_offset.between(span - F.col("away"), span - 1)
        return F.sum(F.when(is_first_in_span, F.col("riders")).otherwise(0)).alias(
            f"riders_{span}d"
        )

    daily = (
        totals_by_gap.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(max_span - 1)))
        )
        .groupBy((F.col("day") + day_offset).alias("day"))
        .agg(
            F.sum(F.when(is_same_day, F.col("trips")).otherwise(0)).alias(
                "total_trips"
            ),
            total(F.when(is_same_day, F.col("revenue")).otherwise(0)).alias(
                "total_revenue"
            ),
            *map(count_riders_in_span, spans),
        )
    )
    last_trip_day = F.max(F.when(F.col("total_trips") > 0, F.col("day"))).over(
        Window.partitionBy()
    )
    return (
        fill_gaps(daily, "day")
        .withColumn("last_day", last_trip_day)
        .filter(F.col("day") <= F.col("last_day"))
        .select(
            F.date_from_unix_date("day").alias("trip_date"), *daily.drop("day").columns
        )
    )


def rolling_active_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily trips and revenue with exact daily, 7-day and 30-day active rider counts."""
    return count_active_riders(read_table(spark, data_dir, TRIPS))
