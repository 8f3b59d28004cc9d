"""Warehouse maintenance: retention, compaction, and the scheduled refresh that runs ingestion and retention."""

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.dates import months_before
from fareline.functions.money import or_zero
from fareline.settings import MONTHS_TO_KEEP, RUN_DATE
from fareline.sources.schemas import TRIP_FEED, TRIPS
from fareline.sources.store import Snapshot, Store
from fareline.sources.tables import read_table
from fareline.warehouse.build import (
    TRIP_TOTAL_EXPRS,
    open_warehouse,
    compute_table_stats,
)
from fareline.warehouse.ingest import add_trips
from fareline.warehouse.layout import (
    RIDER_MONTHS,
    get_table_layout,
    receipts,
    build_trips_layout,
)
from fareline.warehouse.lookups import build_lookup_layout

logger = logging.getLogger(__name__)


def purge_expired(
    store: Store, as_of: date | None = None, months_to_keep: int = MONTHS_TO_KEEP
) -> int:
    """Atomically delete trips dated before the retention cutoff and rider summaries before the cutoff month.

    Returns the number of trips deleted. Route totals and the cutoff month's rider summaries still include them.
    The cutoff is `months_to_keep` months before `as_of` (default: today). Receipts for trip messages received before
    the cutoff month are also deleted, so those messages must not be redelivered. Fully expired month partitions are
    dropped without a rewrite; see `Store.unreferenced` for reclaiming their files.
    """
    if months_to_keep < 0:
        raise ValueError("months_to_keep must not be negative")
    cutoff = months_before(as_of or date.today(), months_to_keep)
    cutoff_month = cutoff.replace(day=1)

    def starts_before_cutoff(month: date) -> bool:
        return month < cutoff

    with store.transaction() as transaction:
        candidate_trips = transaction.read(TRIPS.name, starts_before_cutoff)
        is_expired = F.isnotnull("trip_date") & (F.col("trip_date") < cutoff)
        deleted_count = candidate_trips.filter(is_expired).count()
        if deleted_count:
            transaction.replace(
                build_trips_layout(),
                candidate_trips.filter(~is_expired),
                starts_before_cutoff,
            )
        transaction.truncate(
            RIDER_MONTHS.name,
            receipts(TRIP_FEED).name,
            months=lambda month: month < cutoff_month,
        )
    logger.info("%d trips before %s deleted", deleted_count, cutoff)
    return deleted_count


def describe_purge(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return monthly counts of the trips and summary rows deleted and retained between two snapshots."""

    def count_by_month(snapshot: Snapshot, suffix: str) -> list[DataFrame]:
        trips = snapshot.read(TRIPS.name).groupBy(
            build_trips_layout().month().alias("month")
        )
        summaries = snapshot.read(RIDER_MONTHS.name).groupBy(
            RIDER_MONTHS.month().alias("month")
        )
        return [
            trips.agg(F.count("*").alias(f"trips_{suffix}")),
            summaries.agg(
                F.count("*").alias(f"summaries_{suffix}"),
                F.sum("total_trips").alias(f"covered_{suffix}"),
            ),
        ]

    count_dfs = count_by_month(before, "before") + count_by_month(after, "kept")
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    monthly = combined.groupBy("month").agg(
        *(or_zero(F.sum(name)).alias(name) for name in combined.columns[1:])
    )
    return monthly.select(
        "month",
        (F.col("trips_before") - F.col("trips_kept")).alias("trips_deleted"),
        "trips_kept",
        (F.col("summaries_before") - F.col("summaries_kept")).alias(
            "summaries_deleted"
        ),
        "summaries_kept",
        F.col("covered_kept").alias("summary_trips"),
    )


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = RUN_DATE,
    months_to_keep: int = MONTHS_TO_KEEP,
) -> DataFrame:
    """Delete expired trips and monthly summaries, and return deleted and retained counts per month."""
    store = open_warehouse(spark, data_dir, store_dir, needs=[TRIPS], as_of=as_of)
    before = store.snapshot()
    purge_expired(store, as_of, months_to_keep)
    return describe_purge(before, store.snapshot())


def compact(store: Store, lookup_column: str = "user_id") -> None:
    """Compact each fragmented month partition or unpartitioned table into one directory, merging summary deltas.

    Other partitions are left untouched. Attached trips are copied into the store, and rewritten trips use a layout
    optimized for lookups by `lookup_column`.
    """
    with store.transaction() as transaction:
        for name, segments in list(transaction.segments.items()):
            segment_counts = Counter(segment.month for segment in segments)
            months_to_compact = {
                month for month, count in segment_counts.items() if count > 1
            }
            if name == TRIPS.name and any(segment.is_attached for segment in segments):
                months_to_compact = set(segment_counts)
            if not months_to_compact:
                continue
            month_filter = {
                date.fromisoformat(month) for month in months_to_compact - {None}
            }.__contains__
            df = transaction.read(name, month_filter)
            table = (
                build_lookup_layout(df, lookup_column)
                if name == TRIPS.name
                else get_table_layout(name)
            )
            transaction.replace(
                table, df if table.dated_by else df.hint("rebalance"), month_filter
            )


@dataclass(frozen=True)
class RefreshReport:
    """Counts of the trips accepted, rejected and deleted by a scheduled refresh."""

    accepted: int
    rejected: int
    deleted: int


def refresh(
    store: Store,
    messages: DataFrame,
    as_of: date | None = None,
    months_to_keep: int = MONTHS_TO_KEEP,
) -> RefreshReport:
    """Ingest trips, then apply retention. Both steps are idempotent, so an interrupted run is safe to retry."""
    load_result = add_trips(store, messages)
    return RefreshReport(
        load_result.accepted,
        load_result.rejected,
        purge_expired(store, as_of, months_to_keep),
    )


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = date(2024, 9, 30),
    months_to_keep: int = MONTHS_TO_KEEP,
) -> DataFrame:
    """Run the scheduled refresh on the trip feed and return statistics for the trips table and both summaries."""
    store = open_warehouse(spark, data_dir, store_dir, needs=TRIPS.with_parents)
    refresh(store, read_table(spark, data_dir, TRIP_FEED), as_of, months_to_keep)
    return compute_table_stats(store.snapshot(), TRIP_TOTAL_EXPRS)
