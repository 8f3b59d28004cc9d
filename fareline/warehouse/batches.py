"""Atomic batch loading for trips: like a SQL INSERT, each batch is either fully committed or fully rejected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.claims import find_existing_keys, find_rejected_claims
from fareline.operators.joins import Lookup, look_up
from fareline.quality.constraints import flag_violations, is_valid
from fareline.quality.violations import check_trips
from fareline.sources.schemas import TRIP_FEED, TRIPS
from fareline.sources.store import Snapshot, Store
from fareline.sources.tables import read_table
from fareline.warehouse.build import open_warehouse
from fareline.warehouse.ingest import store_checked_trips
from fareline.warehouse.intake import (
    LoadReport,
    filter_new_messages,
    read_receipts,
    read_rejected,
)

_BATCH_TRIP_KEY = ("batch_id", "trip_id")
_DUPLICATE_ID_REASON = ("unique", "trip_id")
_FAILED_BATCH_REASON = ("batch", "batch_id")


def add_trip_batches(store: Store, messages: DataFrame) -> LoadReport:
    """Load trip batches in `batch_id` order. All messages of a batch must be passed in the same call.

    A batch fails if it has an invalid row, or a `trip_id` that is duplicated within the batch, already stored, or used
    by an earlier committed batch. All rows of a failed batch are quarantined: violating rows with their own reasons,
    the rest with 'batch:batch_id'.
    """
    with store.transaction() as transaction:
        new_messages = filter_new_messages(messages, TRIP_FEED, transaction)
        row_checks = transaction.materialize(
            check_trips(new_messages, transaction.read)
        )
        checked = transaction.materialize(
            _flag_duplicate_ids(row_checks.rows, transaction)
        ).rows

        # Resolve trip id conflicts between the batches that passed validation on their own.
        failed_batches = checked.filter(~is_valid()).select("batch_id").distinct()
        candidates = look_up(
            checked,
            Lookup(failed_batches, "batch_id", "left_anti"),
            spread_by=TRIP_FEED.key,
        )
        with find_rejected_claims(
            candidates.select(*_BATCH_TRIP_KEY).toDF("claimant", "item")
        ) as conflicts:
            return store_checked_trips(
                transaction,
                _flag_failed_batches(
                    checked, failed_batches, conflicts.rows.toDF(*_BATCH_TRIP_KEY)
                ),
            )


def _flag_duplicate_ids(messages: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Flag rows whose `trip_id` is already stored or is duplicated within their batch."""
    existing_keys = find_existing_keys(
        messages, snapshot.read(TRIPS.name), TRIPS.key, rising=True
    )
    duplicate_keys = (
        messages.dropna(subset=_BATCH_TRIP_KEY)
        .groupBy(*_BATCH_TRIP_KEY)
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    flagged = _add_key_match_flags(
        messages, stored=existing_keys, doubled=duplicate_keys
    )
    return flag_violations(
        flagged, {_DUPLICATE_ID_REASON: F.col("stored") | F.col("doubled")}
    ).drop("stored", "doubled")


def _flag_failed_batches(
    checked: DataFrame, failed_batches: DataFrame, conflicts: DataFrame
) -> DataFrame:
    """Flag rows whose `trip_id` conflicts with an earlier batch, then the remaining valid rows of each failed batch."""
    flagged = _add_key_match_flags(
        checked,
        lost=conflicts,
        failed=failed_batches.union(conflicts.select("batch_id").distinct()),
    )
    return flag_violations(
        flag_violations(flagged, {_DUPLICATE_ID_REASON: F.col("lost")}),
        {_FAILED_BATCH_REASON: is_valid() & F.col("failed")},
    )


def _add_key_match_flags(messages: DataFrame, **key_sets: DataFrame) -> DataFrame:
    """Add a flag column per set of distinct keys: true if the message matches a key in the set, otherwise null."""
    lookups = [
        Lookup(keys.withColumn(name, F.lit(True)), keys.columns, "left")
        for name, keys in key_sets.items()
    ]
    return look_up(messages, *lookups, spread_by=TRIP_FEED.key)


def describe_batches(snapshot: Snapshot, report: LoadReport) -> DataFrame:
    """Summarize a load by batch: row count, outcome ('committed', 'invalid' or 'duplicate') and stored trip count."""
    rejected = read_rejected(snapshot, TRIP_FEED, report)
    messages = rejected.unionByName(
        read_receipts(snapshot, TRIP_FEED, report), allowMissingColumns=True
    )
    validation_errors = F.array_except(
        "reasons",
        F.lit([":".join(_DUPLICATE_ID_REASON), ":".join(_FAILED_BATCH_REASON)]),
    )
    stored_trips = F.count_if(F.isnull("reasons"))
    outcome = F.when(stored_trips > 0, "committed").when(
        F.bool_or(F.size(validation_errors) > 0), "invalid"
    )
    return messages.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        outcome.otherwise("duplicate").alias("outcome"),
        stored_trips.alias("stored_trips"),
    )


def ingest_trip_batches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load trips in atomic batches, and return the outcome of each batch."""
    store = open_warehouse(spark, data_dir, store_dir, needs=TRIPS.with_parents)
    report = add_trip_batches(store, read_table(spark, data_dir, TRIP_FEED))
    return describe_batches(store.snapshot(), report)
