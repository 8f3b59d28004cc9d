"""Trip ingestion. Trips, both summaries, receipts and quarantine are always updated in one transaction.

The queries read the feed from a directory; without `store_dir` they do a dry run against a scratch warehouse.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.claims import find_existing_keys
from fareline.quality.constraints import cast_to_schema, check_unique, is_valid
from fareline.quality.violations import check_trips
from fareline.sources.schemas import TRIP_FEED, TRIPS
from fareline.sources.store import Store, Transaction
from fareline.sources.tables import read_table
from fareline.warehouse.build import TRIP_TOTAL_EXPRS, open_warehouse
from fareline.warehouse.intake import (
    LoadReport,
    materialize_checks,
    filter_new_messages,
    append_or_quarantine,
)
from fareline.warehouse.layout import ROUTE_SUMMARY, list_history_tables
from fareline.warehouse.summaries import add_to_summaries


def store_checked_trips(transaction: Transaction, checked: DataFrame) -> LoadReport:
    """Append or quarantine fully checked trips, and update the summaries, timestamped with the latest `received_at`."""
    check_results = materialize_checks(
        transaction, checked, now=F.max("received_at").cast("string")
    )
    report = append_or_quarantine(transaction, TRIP_FEED, TRIPS, check_results)
    if report.accepted:
        accepted = cast_to_schema(check_results.rows.filter(is_valid()), TRIPS)
        add_to_summaries(
            transaction,
            accepted,
            transaction.read,
            datetime.fromisoformat(check_results.measures["now"]),
        )
    return report


def record_trips(transaction: Transaction, messages: DataFrame) -> LoadReport:
    """Validate and load trips as `add_trips` does, within an existing transaction."""
    new_messages = filter_new_messages(messages, TRIP_FEED, transaction)
    # Materialize because the uniqueness check reads its input twice, which would rerun all upstream lookups.
    checked = transaction.materialize(check_trips(new_messages, transaction.read)).rows
    existing_keys = find_existing_keys(
        checked, transaction.read(TRIPS.name), TRIPS.key, rising=True
    )
    return store_checked_trips(transaction, check_unique(checked, [existing_keys]))


def add_trips(store: Store, messages: DataFrame) -> LoadReport:
    """Accept the valid message with the lowest `feed_id` for each new `trip_id`, and quarantine the rest.

    There is no cutoff for late-arriving trips: each one updates the summary for the month it took place in.
    """
    with store.transaction() as transaction:
        return record_trips(transaction, messages)


def ingest_trips(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Enrich, validate and store new trips, update both summaries, and return the accepted trips."""
    store = open_warehouse(spark, data_dir, store_dir, needs=TRIPS.with_parents)
    report = add_trips(store, read_table(spark, data_dir, TRIP_FEED))
    return store.snapshot().read(TRIPS.name, added_after=report.added_after)


def reload_trips(store: Store, messages: DataFrame) -> LoadReport:
    """Truncate the trips, their summaries and their load history, then reload from `messages`.

    Readers see the old data until the transaction commits.
    """
    with store.transaction() as transaction:
        transaction.truncate(*TRIP_TOTAL_EXPRS, *list_history_tables(TRIP_FEED))
        return record_trips(transaction, messages)


def replace_trips(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replace all stored trips with those in the feed, rebuild the summaries, and return the route totals."""
    store = open_warehouse(spark, data_dir, store_dir, needs=TRIPS.with_parents)
    reload_trips(store, read_table(spark, data_dir, TRIP_FEED))
    return store.read(ROUTE_SUMMARY.name).select(
        "route_id", "total_trips", "total_revenue"
    )
