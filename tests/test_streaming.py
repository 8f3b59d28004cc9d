"""Tests that streams update their tables every micro-batch and recover from failures before or after a commit."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fareline.sources.files import Location
from fareline.sources.schemas import TRIP_FEED, TRIPS
from fareline.sources.store import Store, Table
from fareline.sources.tables import read_table, table_path, table_reader
from fareline.streaming import totals
from fareline.streaming.runner import (
    CheckpointMismatch,
    replay,
    start_stream,
    read_file_stream,
)
from fareline.streaming.trips import ingest_continuously, maintain_trip_master
from fareline.warehouse.build import open_warehouse
from tests.builders import (
    to_dataframe,
    make_message,
    sorted_values,
    to_arrow,
    make_trip,
)

FIRST_BATCH = [make_trip(1, "2024-08-05 08:10")]
SECOND_BATCH = [
    make_trip(2, "2024-08-05 08:59"),
    make_trip(3, "2020-03-08 02:30", user_id=2),
]
OLD_TIMESTAMP = 1_000_000_000

# Per output table: the function that starts its job, the columns to check, and the expected rows after each batch.
JOBS = {
    "rider_month_totals": (
        lambda trips, read, store: totals.maintain_rider_months(trips, store),
        "user_id year total_trips",
        [(1, 2024, 1)],
        [(1, 2024, 2), (2, 2020, 1)],
    ),
    "route_totals": (
        lambda trips, read, store: totals.maintain_route_totals(trips, store),
        "route_id total_revenue",
        [(1, "2.00")],
        [(1, "6.00")],
    ),
    "hourly_demand": (
        totals.maintain_hourly_demand,
        "window_start boardings",
        [("2024-08-05 08:00:00", 1)],
        [("2020-03-08 02:00:00", 1), ("2024-08-05 08:00:00", 2)],
    ),
    "mode_comparison": (
        totals.maintain_mode_comparison,
        "mode_name total_trips unique_users",
        [("Tram", 1, 1)],
        [("Tram", 3, 2)],
    ),
    "trip_master": (
        maintain_trip_master,
        "trip_id username",
        [(1, "rider1")],
        [(1, "rider1"), (2, "rider1"), (3, "rider2")],
    ),
}


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def crash_at_commit(monkeypatch, run_stream, published: bool):
    """Run a stream and inject a failure just after its batch commits if `published`, otherwise just before."""
    original_create_text = Location.create_text

    def inject_failure(manifest, text):
        if published:
            original_create_text(manifest, text)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Location, "create_text", inject_failure)
        run_stream()


@pytest.mark.parametrize("table", JOBS)
def test_counts_trips_exactly_once_with_late_data_failures_and_replays(
    spark, monkeypatch, small_dir, landing, table
):
    start_job, columns, expected_after_first, expected_after_second = JOBS[table]
    store = Store(spark)

    def run_stream():
        start_job(
            read_file_stream(spark, str(landing), TRIPS),
            table_reader(spark, small_dir),
            store,
        ).awaitTermination()
        return sorted_values(store.read(table), *columns.split())

    pq.write_table(to_arrow(TRIPS, FIRST_BATCH), landing / "first.parquet")
    assert run_stream() == expected_after_first
    pq.write_table(to_arrow(TRIPS, SECOND_BATCH), landing / "second.parquet")
    os.utime(landing / "second.parquet", (OLD_TIMESTAMP, OLD_TIMESTAMP))
    crash_at_commit(monkeypatch, run_stream, published=False)
    assert store.version() == 1
    crash_at_commit(monkeypatch, run_stream, published=True)
    assert run_stream() == expected_after_second
    assert store.version() == 2


def test_ingest_deduplicates_redelivered_messages_and_quarantines_reused_ids(
    spark, monkeypatch, small_dir, landing
):
    store = open_warehouse(spark, small_dir)

    def run_stream():
        ingest_continuously(
            read_file_stream(spark, str(landing), TRIP_FEED), store
        ).awaitTermination()

    pq.write_table(
        to_arrow(TRIP_FEED, [make_message(1, 20)]), landing / "first.parquet"
    )
    crash_at_commit(monkeypatch, run_stream, published=True)
    pq.write_table(
        to_arrow(
            TRIP_FEED, [make_message(1, 20), make_message(2, 20), make_message(3, 21)]
        ),
        landing / "second.parquet",
    )
    run_stream()
    assert sorted_values(store.read("trips").filter("trip_id > 8"), "trip_id") == [
        (20,),
        (21,),
    ]
    assert sorted_values(store.read("trip_feed_quarantine"), "feed_id") == [(2,)]
    assert sorted_values(store.read("route_analytics"), "route_id", "total_trips")[
        0
    ] == (1, 6)


def test_multi_file_table_is_replayed_in_multiple_batches(spark, small_dir, tmp_path):
    read_table(spark, small_dir, TRIPS).write.option("maxRecordsPerFile", 1).parquet(
        table_path(str(tmp_path), TRIPS)
    )
    store = Store(spark)
    replay(
        spark,
        str(tmp_path),
        TRIPS,
        lambda trips: totals.maintain_route_totals(trips, store),
    )
    assert store.version() == 3
    assert sorted_values(store.read("route_totals"), "route_id", "total_trips") == [
        (1, 4),
        (2, 2),
        (3, 1),
        (5, 1),
    ]


def test_file_stream_supports_arbitrary_partition_columns(spark, tmp_path):
    methods = ["card", "a+b c/d=%41:", None]
    trips = to_dataframe(
        spark,
        TRIPS,
        [
            make_trip(n, f"2024-0{n + 1}-05 08:00", payment_method=m)
            for n, m in enumerate(methods)
        ],
    )
    trips.write.partitionBy("trip_date", "payment_method").parquet(str(tmp_path / "in"))
    store = Store(spark)
    stream = read_file_stream(spark, str(tmp_path / "in"), TRIPS, files_per_batch=2)
    start_stream(
        stream, store, "copy", lambda txn, batch_df: txn.append(Table("copy"), batch_df)
    ).awaitTermination()
    assert (store.version(), sorted_values(store.read("copy"))) == (
        2,
        sorted_values(trips),
    )


def test_restart_fails_with_missing_or_mismatched_checkpoint(spark, landing, tmp_path):
    def run_stream(store_name):
        store = Store(spark, str(tmp_path / store_name))
        totals.maintain_route_totals(
            read_file_stream(spark, str(landing), TRIPS), store
        ).awaitTermination()

    pq.write_table(to_arrow(TRIPS, FIRST_BATCH), landing / "first.parquet")
    run_stream("original")
    shutil.copytree(
        tmp_path / "original",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_checkpoints"),
    )
    with pytest.raises(CheckpointMismatch):
        run_stream("copy")
    run_stream("stranger")
    shutil.copytree(tmp_path / "stranger/_checkpoints", tmp_path / "copy/_checkpoints")
    with pytest.raises(CheckpointMismatch):
        run_stream("copy")


def test_stream_with_trigger_interval_stays_active(spark, landing):
    store = Store(spark)
    query = totals.maintain_rider_months(
        read_file_stream(spark, str(landing), TRIPS), store, interval="100 milliseconds"
    )
    try:
        for batch_number, trips in enumerate((FIRST_BATCH, SECOND_BATCH), start=1):
            pq.write_table(to_arrow(TRIPS, trips), landing / "_arriving")
            (landing / "_arriving").rename(landing / f"{batch_number}.parquet")
            query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive
        assert sorted_values(
            store.read("rider_month_totals"), "user_id", "total_trips"
        ) == [(1, 2), (2, 1)]
    finally:
        query.stop()
