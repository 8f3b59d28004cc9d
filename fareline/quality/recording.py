"""Metrics on incomplete and late-arriving trips, which affect report reliability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.dates import month_index, month_start
from fareline.functions.money import or_zero, ratio, total
from fareline.plans.building_blocks import aggregate_trips
from fareline.sources.schemas import TRIPS
from fareline.sources.tables import read_table


def count_unfinished_trips(trips: DataFrame) -> DataFrame:
    """Count cancelled and in-progress trips and sum their fares for each route with trips. Reports include them all."""
    status = F.col("trip_status")
    metrics = {
        "cancelled_trips": F.count_if(status == "cancelled"),
        "open_trips": F.count_if(status == "in_progress"),
        "unfinished_revenue": or_zero(
            total(F.when(status.isin("cancelled", "in_progress"), F.col("fare_paid")))
        ),
    }
    share = ratio(F.col("cancelled_trips") + F.col("open_trips"), "total_trips").alias(
        "unfinished_share"
    )
    return aggregate_trips(trips, "route_id", **metrics).select(
        "route_id", "total_trips", "total_revenue", *metrics, share
    )


def unfinished_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each route's trip count and revenue comes from trips that were not completed."""
    return count_unfinished_trips(read_table(spark, data_dir, TRIPS))


def count_by_delay(trips: DataFrame) -> DataFrame:
    """Aggregate trips by service month and recording delay, in calendar months until `created_at`.

    Negative delays are clamped to 0. The delay is null if `created_at` is null.
    """
    delay = month_index("created_at") - month_index("trip_date")
    months_late = F.when(delay < 0, 0).otherwise(delay).alias("months_late")
    totals = aggregate_trips(
        trips, month_start("trip_date").alias("month"), months_late
    )
    return totals.select("month", "months_late", "total_trips", "total_revenue")


def recording_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long late-arriving trips keep changing each month's totals."""
    return count_by_delay(read_table(spark, data_dir, TRIPS))
