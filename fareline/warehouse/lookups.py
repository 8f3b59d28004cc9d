"""A clustered file layout for index-like trip lookups, using partition pruning and data skipping."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.dates import month_start
from fareline.functions.money import total
from fareline.sources.schemas import TRIPS
from fareline.sources.store import Snapshot, Table, store_table
from fareline.sources.tables import read_table
from fareline.warehouse.layout import ROW_GROUP_ROWS, build_trips_layout

# A small table gets smaller row groups, so that a lookup still skips most of it.
_MIN_ROW_GROUPS = 200
_MIN_ROW_GROUP_ROWS = 100


def build_lookup_layout(trips: DataFrame, lookup_column: str = "user_id") -> Table:
    """Build a layout partitioned by month and clustered by `lookup_column`, with row groups sized for `trips`."""
    rows_per_group = min(
        max(trips.count() // _MIN_ROW_GROUPS, _MIN_ROW_GROUP_ROWS), ROW_GROUP_ROWS
    )
    return build_trips_layout(lookup_column, rows_per_group)


def look_up_trips(
    snapshot: Snapshot, start: date = date.min, end: date = date.max, **filters: object
) -> DataFrame:
    """Return trips in an inclusive date range that match equality filters, e.g. `look_up_trips(snapshot, user_id=7)`.

    Other month partitions are pruned before file listing, and Parquet statistics skip non-matching row groups.
    """
    trips = snapshot.read(
        TRIPS.name, lambda month: start.replace(day=1) <= month <= end
    )
    for name, value in filters.items():
        trips = trips.filter(F.col(name) == value)
    return trips.filter(F.col("trip_date").between(start, end))


def cluster_trips(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    lookup_column: str = "user_id",
) -> DataFrame:
    """Write trips clustered for lookups by date and by rider or route, and return stats for each stored month."""
    trips = read_table(spark, data_dir, TRIPS)
    return (
        store_table(trips, build_lookup_layout(trips, lookup_column), target_dir)
        .groupBy(month_start("trip_date").alias("trip_month"))
        .agg(
            F.count("*").alias("total_trips"),
            F.count_distinct("user_id").alias("unique_users"),
            F.count_distinct("route_id").alias("unique_routes"),
            total("fare_paid").alias("total_revenue"),
            F.max("created_at").alias("last_created_at"),
        )
    )
