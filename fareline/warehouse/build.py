"""Warehouse setup: six base tables and two summary tables in one store."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.money import TOTAL, or_zero, total
from fareline.quality.violations import audit_tables
from fareline.settings import RUN_DATE
from fareline.sources.files import Location
from fareline.sources.schemas import BASE_TABLES, FEEDS, TRIPS, Schema
from fareline.sources.store import Snapshot, Store
from fareline.sources.tables import table_path, table_reader
from fareline.warehouse.layout import (
    RIDER_MONTHS,
    ROUTE_SUMMARY,
    VIOLATIONS,
    get_base_layout,
    list_history_tables,
)
from fareline.warehouse.publishing import register_reports
from fareline.warehouse.summaries import add_to_summaries

logger = logging.getLogger(__name__)

# SQL expressions for one row's (trip count, fare amount), for each table that stores or aggregates trips.
TRIP_TOTAL_EXPRS = {
    TRIPS.name: ("1", "fare_paid"),
    RIDER_MONTHS.name: ("total_trips", "total_spent"),
    ROUTE_SUMMARY.name: ("total_trips", "total_revenue"),
}


def compute_table_stats(snapshot: Snapshot, table_names: Iterable[str]) -> DataFrame:
    """Return each table's row count, plus trip and fare totals for the tables in `TRIP_TOTAL_EXPRS`."""

    def compute_stats(name: str) -> DataFrame:
        total_trips = F.lit(None).cast("bigint")
        total_fare = F.lit(None).cast(TOTAL)
        if name in TRIP_TOTAL_EXPRS:
            trip_count, fare = map(F.expr, TRIP_TOTAL_EXPRS[name])
            total_trips = or_zero(F.sum(trip_count))
            total_fare = or_zero(total(fare))
        stats = snapshot.read(name).agg(
            F.lit(name), F.count("*"), total_trips, total_fare
        )
        return stats.toDF("table_name", "row_count", "total_trips", "total_fare")

    return reduce(DataFrame.union, map(compute_stats, table_names))


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Build the warehouse from source files, register its reports in SQL, and return stats for its eight tables.

    No source row is dropped or changed; constraint violations are recorded in `source_violations`. The build commits
    atomically and replaces any previous build, so an interrupted build is safe to rerun.
    """
    store = Store(spark, store_dir)
    read = table_reader(spark, data_dir)
    with store.transaction() as transaction:
        transaction.truncate(
            RIDER_MONTHS.name, ROUTE_SUMMARY.name, *list_history_tables(*FEEDS)
        )
        transaction.replace(VIOLATIONS, audit_tables(read))
        for schema in BASE_TABLES:
            transaction.replace(get_base_layout(schema), read(schema.name))
        add_to_summaries(
            transaction, read(TRIPS.name), read, datetime.combine(as_of, time())
        )

    snapshot = store.snapshot()
    if violation_count := snapshot.read(VIOLATIONS.name).count():
        logger.warning(
            "%d constraint violations in %s; see the table %s",
            violation_count,
            data_dir,
            VIOLATIONS.name,
        )
    register_reports(snapshot, as_of)
    return compute_table_stats(
        snapshot,
        [
            *(schema.name for schema in BASE_TABLES),
            RIDER_MONTHS.name,
            ROUTE_SUMMARY.name,
        ],
    )


def open_warehouse(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    needs: Sequence[Schema] = BASE_TABLES,
    as_of: date | None = None,
) -> Store:
    """Open the warehouse in `store_dir`, or a scratch one, and attach any missing required tables from `data_dir`.

    Attached files are read in place, so a job can run on existing history without copying it first. Attaching trips
    also builds their summaries and attaches all other base tables; those that are not required and have no source
    files start empty. Summary rows are timestamped with `as_of`; if it is omitted, a row's timestamp stays null until
    a load updates the row.
    """
    store = Store(spark, store_dir)
    with store.transaction() as transaction:
        missing = [
            schema
            for schema in (BASE_TABLES if TRIPS in needs else needs)
            if schema.name not in transaction
        ]
        for schema in missing:
            path = table_path(data_dir, schema)
            if schema in needs or Location(spark, path).exists():
                transaction.attach(schema.name, schema.ddl, path)
            else:
                transaction.attach(schema.name, schema.ddl)
        if TRIPS in missing:
            updated_at = datetime.combine(as_of, time()) if as_of else None
            add_to_summaries(
                transaction, transaction.read(TRIPS.name), transaction.read, updated_at
            )
    return store
