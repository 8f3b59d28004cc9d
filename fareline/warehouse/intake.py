"""Shared load helpers. Each message is processed once, and is either appended to its target table or quarantined.

Messages are deduplicated by `feed_id` and a content fingerprint. Loads are therefore idempotent: duplicate messages
and replayed feeds have no effect, even after retention has deleted the rows they originally added.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.operators.claims import find_existing_keys
from fareline.operators.joins import join_key_aggregates
from fareline.operators.ordering import add_row_numbers
from fareline.quality.constraints import cast_to_schema, is_valid
from fareline.sources.schemas import Schema
from fareline.sources.scratch import Materialized
from fareline.sources.store import Snapshot, Store, Transaction
from fareline.warehouse.layout import (
    get_base_layout,
    list_history_tables,
    quarantine,
    receipts,
)

logger = logging.getLogger(__name__)

_MESSAGE_KEY = ("feed_id", "fingerprint")


@dataclass(frozen=True)
class LoadReport:
    """Counts of the new messages a load accepted and rejected. Its writes are newer than version `added_after`."""

    accepted: int
    rejected: int
    added_after: int


def filter_new_messages(
    messages: DataFrame, feed: Schema, snapshot: Snapshot
) -> DataFrame:
    """Add a `fingerprint` to each message, deduplicate, and drop messages that have already been processed."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    fingerprint = F.xxhash64(*feed.columns, *(F.isnull(name) for name in feed.columns))
    if "fingerprint" in messages.columns:
        # A message released from quarantine keeps its original fingerprint, even if it has been corrected.
        fingerprint = F.coalesce("fingerprint", fingerprint)
    deduplicated = messages.select(
        *feed.columns, fingerprint.alias("fingerprint")
    ).distinct()
    if receipts(feed).name not in snapshot:
        return deduplicated

    accepted, rejected = (
        snapshot.read(name).select(*_MESSAGE_KEY) for name in list_history_tables(feed)
    )
    processed_keys = find_existing_keys(
        deduplicated, accepted.union(rejected), _MESSAGE_KEY, rising=True
    )
    return join_key_aggregates(deduplicated, processed_keys, _MESSAGE_KEY, "left_anti")


def assign_surrogate_keys(
    df: DataFrame, target: Schema, snapshot: Snapshot, order: str
) -> DataFrame:
    """If `df` has no key column, assign gapless ids after the stored maximum, sorted by the unique column `order`."""
    if set(target.key) <= set(df.columns):
        return df
    (key,) = target.key
    (max_id,) = snapshot.read(target.name).agg(F.max(key)).first()
    return add_row_numbers(df, key, by=[order], first=(max_id or 0) + 1)


def materialize_checks(
    transaction: Transaction, checked: DataFrame, **measures: Column
) -> Materialized:
    """Materialize the check results so that they are computed once for all downstream writes."""
    return transaction.materialize(checked, accepted=F.count_if(is_valid()), **measures)


def append_or_quarantine(
    transaction: Transaction, feed: Schema, target: Schema, check_results: Materialized
) -> LoadReport:
    """Append valid messages to the target table, write their receipts, and quarantine the rest."""
    accepted_count = check_results.measures["accepted"]
    report = LoadReport(
        accepted=accepted_count,
        rejected=check_results.count - accepted_count,
        added_after=transaction.version,
    )
    logger.info(
        "%s: %d accepted, %d rejected", feed.name, report.accepted, report.rejected
    )
    if check_results.count == 0 and receipts(feed).name in transaction:
        return report

    accepted = assign_surrogate_keys(
        check_results.rows.filter(is_valid()), target, transaction, order="feed_id"
    )
    rejected = check_results.rows.filter(~is_valid())
    transaction.append(get_base_layout(target), cast_to_schema(accepted, target))
    transaction.append(
        receipts(feed), accepted.select(*feed.required, "fingerprint", *target.key)
    )
    transaction.append(
        quarantine(feed), rejected.select(*feed.columns, "fingerprint", "reasons")
    )
    return report


def release_quarantine(store: Store, feed: Schema, target_dir: str) -> None:
    """Move a feed's quarantined messages to a new Parquet directory for reprocessing.

    Use this to retry valid messages that arrived before their dependencies, such as trips whose rider was loaded later.
    """
    with store.transaction() as transaction:
        transaction.read(quarantine(feed).name).write.parquet(target_dir)
        transaction.truncate(quarantine(feed).name)


def read_receipts(snapshot: Snapshot, feed: Schema, report: LoadReport) -> DataFrame:
    """Return the receipts for the messages that a load accepted."""
    return snapshot.read(receipts(feed).name, added_after=report.added_after)


def read_rejected(snapshot: Snapshot, feed: Schema, report: LoadReport) -> DataFrame:
    """Return the messages that a load quarantined."""
    return snapshot.read(quarantine(feed).name, added_after=report.added_after)


def read_accepted(
    snapshot: Snapshot, feed: Schema, target: Schema, report: LoadReport
) -> DataFrame:
    """Return the rows that a load inserted, as stored, with the source `feed_id` as the first column."""
    inserted = snapshot.read(target.name, added_after=report.added_after)
    return (
        read_receipts(snapshot, feed, report)
        .join(inserted, list(target.key))
        .select("feed_id", *target.columns)
    )
