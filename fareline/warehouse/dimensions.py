"""Dimension loads for the rider, station, route and stop feeds.

Each `add_*` function loads a DataFrame of messages into a store. The matching `load_*` query reads the feed from a
directory and returns the outcome; without `store_dir` it does a dry run against a scratch warehouse.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.records import csv_fields, decimal_number, iso_date, json_fields
from fareline.operators.claims import find_existing_keys
from fareline.quality.constraints import (
    apply_defaults,
    has_violation,
    check_rows,
    check_unique,
    flag_violations,
)
from fareline.sources.schemas import (
    ROUTE_FEED,
    ROUTE_STATIONS,
    ROUTES,
    STATION_FEED,
    STATIONS,
    STOP_FEED,
    USER_FEED,
    USERS,
    Field,
)
from fareline.sources.store import Store
from fareline.sources.tables import read_table
from fareline.warehouse.build import open_warehouse
from fareline.warehouse.intake import (
    LoadReport,
    materialize_checks,
    filter_new_messages,
    read_accepted,
    read_rejected,
    append_or_quarantine,
)


def _parse_text_fields(
    records: DataFrame, raw_columns: dict[Field, Column]
) -> DataFrame:
    """Add a typed column for each field, and flag values that cannot be parsed as that type."""
    parsed_columns, format_violations = {}, {}
    for field, text in raw_columns.items():
        parsed_columns[field.name] = text
        if field.type != "string":
            parsed_columns[field.name] = (
                iso_date(text)
                if field.type == "date"
                else decimal_number(text, field.type)
            )
            format_violations["format", field.name] = (
                text.isNotNull() & F.col(field.name).isNull()
            )
    return flag_violations(records.withColumns(parsed_columns), format_violations)


def _flag_malformed_payloads(checked: DataFrame, is_well_formed: Column) -> DataFrame:
    """Replace the per-field reasons of a malformed payload with the single reason 'format:payload'."""
    return checked.withColumn(
        "reasons",
        F.when(is_well_formed, F.col("reasons")).otherwise(F.lit(["format:payload"])),
    )


def add_users(store: Store, messages: DataFrame) -> LoadReport:
    """Load JSON sign-ups. Missing fields get their defaults; unknown fields and any `user_id` are ignored.

    A sign-up is rejected if its username or email already exists, or is in any valid sign-up with a lower `feed_id`.
    """
    with store.transaction() as transaction:
        records = filter_new_messages(messages, USER_FEED, transaction).withColumn(
            "record", json_fields(F.col("payload"))
        )
        parsed = _parse_text_fields(
            records, {field: F.col("record")[field.name] for field in USERS.attributes}
        )
        with_defaults = apply_defaults(
            parsed, USERS.attributes, lambda name: ~F.map_contains_key("record", name)
        )
        checked = _flag_malformed_payloads(
            check_rows(with_defaults, USERS.attributes, transaction.read),
            F.isnotnull("record"),
        )
        materialized = transaction.materialize(checked.drop("record")).rows
        existing_keys = [
            find_existing_keys(materialized, transaction.read(USERS.name), [name])
            for name in USERS.unique
        ]
        return append_or_quarantine(
            transaction,
            USER_FEED,
            USERS,
            materialize_checks(transaction, check_unique(materialized, existing_keys)),
        )


def load_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load raw JSON sign-ups into the rider table, and return the accepted riders with their new ids."""
    store = open_warehouse(spark, data_dir, store_dir, needs=USERS.with_parents)
    report = add_users(store, read_table(spark, data_dir, USER_FEED))
    return read_accepted(store.snapshot(), USER_FEED, USERS, report)


def add_stations(store: Store, messages: DataFrame) -> LoadReport:
    """Load CSV records with exactly the non-key station columns. Duplicate names and locations are allowed."""
    fields = STATIONS.attributes
    with store.transaction() as transaction:
        records = filter_new_messages(messages, STATION_FEED, transaction).withColumn(
            "record", csv_fields(F.col("payload"))
        )
        parsed = _parse_text_fields(
            records,
            {field: F.get("record", index) for index, field in enumerate(fields)},
        )
        checked = _flag_malformed_payloads(
            check_rows(parsed, fields, transaction.read),
            F.size("record") == len(fields),
        )
        return append_or_quarantine(
            transaction,
            STATION_FEED,
            STATIONS,
            materialize_checks(transaction, checked.drop("record")),
        )


def load_stations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load raw CSV records into the station table, and return the accepted stations with their new ids."""
    store = open_warehouse(spark, data_dir, store_dir, needs=STATIONS.with_parents)
    report = add_stations(store, read_table(spark, data_dir, STATION_FEED))
    return read_accepted(store.snapshot(), STATION_FEED, STATIONS, report)


def add_routes(store: Store, messages: DataFrame) -> LoadReport:
    """Load new routes. Duplicate names are allowed."""
    with store.transaction() as transaction:
        with_defaults = apply_defaults(
            filter_new_messages(messages, ROUTE_FEED, transaction), ROUTES.attributes
        )
        checked = check_rows(with_defaults, ROUTES.attributes, transaction.read)
        return append_or_quarantine(
            transaction, ROUTE_FEED, ROUTES, materialize_checks(transaction, checked)
        )


def load_routes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load new routes into the route table, and return the accepted routes with their new ids."""
    store = open_warehouse(spark, data_dir, store_dir, needs=ROUTES.with_parents)
    report = add_routes(store, read_table(spark, data_dir, ROUTE_FEED))
    return read_accepted(store.snapshot(), ROUTE_FEED, ROUTES, report)


def add_stops(store: Store, messages: DataFrame) -> LoadReport:
    """Add stops to existing routes. Stored stops are never updated, and the earliest valid message per key is kept."""
    with store.transaction() as transaction:
        checked = check_rows(
            filter_new_messages(messages, STOP_FEED, transaction),
            ROUTE_STATIONS.fields,
            transaction.read,
        )
        existing_keys = find_existing_keys(
            messages, transaction.read(ROUTE_STATIONS.name), ROUTE_STATIONS.key
        )
        return append_or_quarantine(
            transaction,
            STOP_FEED,
            ROUTE_STATIONS,
            materialize_checks(transaction, check_unique(checked, [existing_keys])),
        )


def load_route_stops(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add stops to routes, and return each message with its outcome: 'accepted' or the first rejection reason."""
    store = open_warehouse(
        spark, data_dir, store_dir, needs=ROUTE_STATIONS.with_parents
    )
    report = add_stops(store, read_table(spark, data_dir, STOP_FEED))
    snapshot = store.snapshot()
    first_reason = (
        F.when(
            F.exists("reasons", lambda reason: reason.startswith("not_null:")),
            "missing_value",
        )
        .when(has_violation("foreign_key", "route_id"), "unknown_route")
        .when(has_violation("foreign_key", "station_id"), "unknown_station")
        .otherwise("duplicate")
    )
    rejected = read_rejected(snapshot, STOP_FEED, report)
    accepted = read_accepted(snapshot, STOP_FEED, ROUTE_STATIONS, report).withColumn(
        "outcome", F.lit("accepted")
    )
    return accepted.unionByName(
        rejected.select(*STOP_FEED.columns, first_reason.alias("outcome"))
    )
