"""Void trips by deleting them from the warehouse and subtracting them from the summary tables."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.settings import RUN_DATE
from fareline.sources.schemas import TRIPS
from fareline.sources.store import Snapshot, Store
from fareline.warehouse.build import open_warehouse
from fareline.warehouse.layout import RIDER_MONTHS, ROUTE_SUMMARY, build_trips_layout
from fareline.warehouse.summaries import subtract_from_summaries


def remove_trips(store: Store, trips_to_void: DataFrame, now: datetime) -> int:
    """Atomically delete stored trips that match `trips_to_void` on `trip_id` and subtract them from both summaries.

    Returns the number of trips deleted. Unknown IDs are ignored, so the operation is idempotent. Only the affected
    month partitions are rewritten. A route's first and last trip dates are not recomputed.
    """
    table = build_trips_layout()
    with store.transaction() as transaction:
        ids = transaction.materialize(trips_to_void.select("trip_id").distinct()).rows
        matched_trips = transaction.read(table.name).join(ids, "trip_id", "left_semi")
        voided = transaction.materialize(
            matched_trips, months=F.collect_set(table.month().cast("string"))
        )
        if voided.count:
            months = {
                date.fromisoformat(month) for month in voided.measures["months"]
            }.__contains__
            transaction.replace(
                table,
                transaction.read(table.name, months).join(ids, "trip_id", "left_anti"),
                months,
            )
            subtract_from_summaries(transaction, voided.rows, transaction.read, now)
    return voided.count


def list_summaries(snapshot: Snapshot) -> DataFrame:
    """Return the union of the stored rider-month and route totals."""
    rider_totals = snapshot.read(RIDER_MONTHS.name).select(
        F.lit("rider_month").alias("summary"),
        F.col("user_id").alias("entity_id"),
        RIDER_MONTHS.month().alias("month"),
        "total_trips",
        F.col("total_spent").alias("total_fare"),
        *("total_distance", "avg_trip_cost", "last_updated"),
    )
    route_totals = snapshot.read(ROUTE_SUMMARY.name).selectExpr(
        "'route' AS summary",
        "route_id AS entity_id",
        "total_trips",
        "total_revenue AS total_fare",
        "last_updated",
    )
    return rider_totals.unionByName(route_totals, allowMissingColumns=True)


def void_trips(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    status: str = "cancelled",
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Void all trips with `status`, timestamped at the midnight after `as_of`, and return both updated summaries."""
    store = open_warehouse(spark, data_dir, store_dir, needs=[TRIPS], as_of=as_of)
    trips_to_void = store.read(TRIPS.name).filter(F.col("trip_status") == status)
    remove_trips(
        store, trips_to_void, datetime.combine(as_of + timedelta(days=1), time())
    )
    return list_summaries(store.snapshot())
