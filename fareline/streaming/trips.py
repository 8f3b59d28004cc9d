"""Streaming jobs that ingest raw trips into the warehouse and append enriched trips to the dashboard's main table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareline.plans.reports import enrich_trips
from fareline.plans.summaries import RIDER_MONTH
from fareline.sources.schemas import MODES, ROUTES, STATIONS, TRIP_FEED, TRIPS, USERS
from fareline.sources.store import Store, Table, Transaction
from fareline.sources.tables import TableReader, table_reader
from fareline.streaming.runner import replay, start_stream
from fareline.warehouse.build import open_warehouse
from fareline.warehouse.ingest import record_trips
from fareline.warehouse.layout import RIDER_MONTHS

TRIP_MASTER = Table("trip_master")


def ingest_continuously(
    feed_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Run `record_trips` on each micro-batch of the trip feed.

    If messages arrive in `feed_id` order, the final warehouse state matches that of a single batch load.
    """
    return start_stream(feed_df, store, TRIP_FEED.name, record_trips, interval)


def stream_ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trip feed as a stream into a warehouse and return the resulting rider-month summary."""
    store = open_warehouse(spark, data_dir, needs=TRIPS.with_parents)
    replay(
        spark, data_dir, TRIP_FEED, lambda feed_df: ingest_continuously(feed_df, store)
    )
    return store.read(RIDER_MONTHS.name).select(
        *RIDER_MONTH, "total_trips", "total_spent", "total_distance"
    )


def maintain_trip_master(
    trips: DataFrame, read: TableReader, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Enrich incoming trips and append them to `trip_master`. `read` reloads the dimension tables for every batch."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        dimension_dfs = (
            read(schema.name) for schema in (USERS, ROUTES, MODES, STATIONS)
        )
        transaction.append(TRIP_MASTER, enrich_trips(batch_df, *dimension_dfs))

    return start_stream(trips, store, TRIP_MASTER.name, process_batch, interval)


def stream_trip_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay trips as a stream and return `trip_master`, the dashboard's main table."""
    store = Store(spark)
    read = table_reader(spark, data_dir)
    replay(
        spark, data_dir, TRIPS, lambda trips: maintain_trip_master(trips, read, store)
    )
    return store.read(TRIP_MASTER.name)
