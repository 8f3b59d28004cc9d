"""Write the summary tables and update them incrementally.

Each batch's totals are appended as a small delta, which the store aggregates with the existing ones. The cost of a
load therefore depends only on the batch, even when late-arriving trips belong to old months.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fareline.functions.dates import timestamp_ntz_literal
from fareline.functions.totals import negate_totals
from fareline.plans.summaries import summarize_rider_months, summarize_routes
from fareline.sources.schemas import MODES, ROUTES, TRIPS
from fareline.sources.store import Store, Table, Transaction, store_table
from fareline.sources.tables import TableReader, read_table, read_tables
from fareline.warehouse.layout import RIDER_MONTHS, ROUTE_SUMMARY


def _build_timestamped_totals(
    trips: DataFrame, read: TableReader, now: datetime | None
) -> dict[Table, DataFrame]:
    rider_months = summarize_rider_months(trips, read(ROUTES.name), read(MODES.name))
    totals = {RIDER_MONTHS: rider_months, ROUTE_SUMMARY: summarize_routes(trips)}
    return {
        table: df.withColumn("last_updated", timestamp_ntz_literal(now))
        for table, df in totals.items()
    }


def add_to_summaries(
    transaction: Transaction, trips: DataFrame, read: TableReader, now: datetime | None
) -> None:
    """Add new trips to both summary tables, setting `last_updated` to `now` on the affected rows."""
    for table, totals in _build_timestamped_totals(trips, read, now).items():
        transaction.append(table, totals)


def subtract_from_summaries(
    transaction: Transaction, trips: DataFrame, read: TableReader, now: datetime
) -> None:
    """Reverse `add_to_summaries` for the given trips. Rows with no remaining trips are kept with totals of 0."""
    for table, totals in _build_timestamped_totals(trips, read, now).items():
        transaction.append(table, negate_totals(totals))


def merge_batch(
    store: Store, table: Table, totals: DataFrame, batch_id: int, now: datetime
) -> bool:
    """Upsert a batch's totals into a standalone summary table, setting `last_updated` to `now` on the affected rows.

    Batch IDs must be increasing. Returns False without making changes if the batch was already merged, so an
    interrupted job is safe to rerun.
    """
    with store.transaction() as transaction:
        if transaction.has_batch(table.name, batch_id):
            return False
        transaction.append(
            table, totals.withColumn("last_updated", timestamp_ntz_literal(now))
        )
        transaction.record_batch(table.name, batch_id)
    return True


def monthly_summaries(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write and return the trip count, spending, miles, average cost and most used mode per rider and month."""
    summary = summarize_rider_months(
        *read_tables(spark, data_dir, TRIPS, ROUTES, MODES)
    )
    return store_table(summary, RIDER_MONTHS, target_dir).drop("trips_by_mode")


def route_analytics(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write and return the all-time trip count, revenue, average daily trips and peak hour per route."""
    summary = store_table(
        summarize_routes(read_table(spark, data_dir, TRIPS)), ROUTE_SUMMARY, target_dir
    )
    return summary.select(
        "route_id",
        "total_trips",
        "total_revenue",
        "avg_trips_per_day",
        "peak_usage_hour",
    )
