"""Incremental aggregations over a stream of trips.

Trips can arrive arbitrarily late, so there is no watermark and Spark's state store could never evict a key. State is
therefore kept in the result tables themselves, and each batch appends only its own partial aggregates.

Each `maintain_*` function starts a job on any stream of trips; `read` reloads the dimension tables for every batch.
The matching `stream_*` function replays a source directory's trips through that job and returns the final table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.dates import hour_start
from fareline.operators.claims import find_existing_keys
from fareline.operators.merging import add, merge_totals
from fareline.plans.building_blocks import pre_aggregate_trips, roll_up
from fareline.plans.reports import aggregate_by_mode_and_rider, report_modes
from fareline.plans.summaries import rider_month_totals, route_totals
from fareline.sources.schemas import MODES, ROUTES, TRIPS
from fareline.sources.store import Store, Table, Transaction
from fareline.sources.tables import TableReader, table_reader
from fareline.streaming.runner import replay, start_stream
from fareline.warehouse.layout import HOURLY_DEMAND, RIDER_TOTALS, ROUTE_TOTALS

MODE_RIDERS = Table("mode_riders")
MODE_TOTALS = Table("mode_totals")
MODE_COMPARISON = Table("mode_comparison")


def maintain_rider_months(
    trips: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `rider_month_totals`. A late-arriving trip updates the month in which it occurred."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.append(RIDER_TOTALS, rider_month_totals(batch_df))

    return start_stream(trips, store, RIDER_TOTALS.name, process_batch, interval)


def stream_monthly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay trips as a stream and return each rider's monthly trip count, spend, miles and average cost."""
    store = Store(spark)
    replay(spark, data_dir, TRIPS, lambda trips: maintain_rider_months(trips, store))
    return store.read(RIDER_TOTALS.name)


def maintain_route_totals(
    trips: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `route_totals`."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.append(ROUTE_TOTALS, route_totals(batch_df))

    return start_stream(trips, store, ROUTE_TOTALS.name, process_batch, interval)


def stream_route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay trips as a stream and return the all-time trip count and revenue per route."""
    store = Store(spark)
    replay(spark, data_dir, TRIPS, lambda trips: maintain_route_totals(trips, store))
    return store.read(ROUTE_TOTALS.name)


def maintain_hourly_demand(
    trips: DataFrame, read: TableReader, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `hourly_demand`: boardings and revenue by trip start hour and route mode."""
    group_keys = ["window_start", "mode_id"]

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        route_modes_df = read(ROUTES.name).select("route_id", "mode_id").dropna()
        windowed_df = batch_df.withColumn("window_start", hour_start("start_time"))
        hourly_df = roll_up(
            pre_aggregate_trips(windowed_df, route_modes_df, "window_start"),
            *group_keys
        )
        demand_df = hourly_df.select(
            *group_keys, F.col("total_trips").alias("boardings"), "total_revenue"
        )
        transaction.append(HOURLY_DEMAND, demand_df)

    return start_stream(trips, store, HOURLY_DEMAND.name, process_batch, interval)


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay trips as a stream and return boardings and revenue per mode in hourly event-time windows."""
    store = Store(spark)
    read = table_reader(spark, data_dir)
    replay(
        spark, data_dir, TRIPS, lambda trips: maintain_hourly_demand(trips, read, store)
    )
    return store.read(HOURLY_DEMAND.name)


def maintain_mode_comparison(
    trips: DataFrame, read: TableReader, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `mode_comparison`, with exact distinct rider counts.

    `mode_riders` stores the (mode, rider) pairs seen so far. Only new pairs are appended and added to the count.
    """
    keys = ["mode_id", "user_id"]
    sum_fns = dict.fromkeys(
        (
            "total_trips",
            "total_revenue",
            "total_distance",
            "measured_trips",
            "unique_users",
        ),
        add,
    )
    merge_fns = {**sum_fns, "last_trip_date": F.greatest}

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        riders_df = aggregate_by_mode_and_rider(batch_df, read(ROUTES.name)).withColumn(
            "first_time", F.lit(True)
        )
        if MODE_RIDERS.name in transaction:
            seen_df = find_existing_keys(
                riders_df, transaction.read(MODE_RIDERS.name), keys
            ).withColumn("known", F.lit(True))
            riders_df = riders_df.join(seen_df, keys, "left").withColumn(
                "first_time", F.isnull("known")
            )
        riders_df = transaction.materialize(riders_df).rows
        totals_df = roll_up(
            riders_df, "mode_id", unique_users=F.count_if("first_time")
        ).select("mode_id", *merge_fns)
        if MODE_TOTALS.name in transaction:
            totals_df = merge_totals(
                transaction.read(MODE_TOTALS.name), totals_df, ["mode_id"], merge_fns
            )
        transaction.append(MODE_RIDERS, riders_df.filter("first_time").select(keys))
        transaction.replace(MODE_TOTALS, totals_df)
        transaction.replace(MODE_COMPARISON, report_modes(totals_df, read(MODES.name)))

    return start_stream(trips, store, MODE_COMPARISON.name, process_batch, interval)


def stream_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay trips as a stream and return the mode comparison report, with exact distinct rider counts."""
    store = Store(spark)
    read = table_reader(spark, data_dir)
    replay(
        spark,
        data_dir,
        TRIPS,
        lambda trips: maintain_mode_comparison(trips, read, store),
    )
    return store.read(MODE_COMPARISON.name)
