"""The personal dashboard: a rider's current month, favourite route and lifetime totals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.dates import month_start
from fareline.plans.building_blocks import (
    roll_up,
    top_by,
    aggregate_with_routes,
    aggregate_trips,
)
from fareline.plans.summaries import rider_month_totals
from fareline.settings import RUN_DATE
from fareline.sources.schemas import MONTHLY_SUMMARIES, ROUTES, TRIPS
from fareline.sources.store import Store
from fareline.sources.tables import read_tables


def rider_dashboards(
    rider_months: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    as_of: date,
    for_one_rider: bool = False,
) -> DataFrame:
    """Return one row per rider who was active in the month of `as_of` and has ever ridden a known route.

    Monthly metrics come from `rider_months` and lifetime metrics from `trips`, so the latter exclude trips purged by
    data retention. The favourite is the known route with the most trips, with ties broken by lowest `route_id`. Set
    `for_one_rider` if the result will be filtered to a single rider: the route join is not skewed in that case, so
    sampling all trips for hot keys is skipped.
    """
    current_month = rider_months.filter(
        (F.col("year") == as_of.year) & (F.col("month") == as_of.month)
    ).select(
        "user_id",
        F.col("total_trips").alias("current_month_trips"),
        F.col("total_spent").alias("current_month_spending"),
    )
    if for_one_rider:
        totals = aggregate_trips(trips, "user_id", "route_id").join(
            routes, "route_id", "left"
        )
    else:
        totals = aggregate_with_routes(trips, routes, "user_id", how="left")
    per_route = totals.withColumn(
        "known_trips",
        F.when(F.isnotnull("route_name"), F.col("total_trips")).otherwise(0),
    )
    lifetime = roll_up(
        per_route, "user_id", favorite=top_by("known_trips", "route_id", "route_name")
    ).select(
        "user_id",
        F.col("favorite.route_name").alias("favorite_route"),
        F.col("total_trips").alias("total_lifetime_trips"),
        F.col("total_revenue").alias("total_lifetime_spending"),
    )
    return current_month.join(
        lifetime.filter(F.col("favorite_route").isNotNull()), "user_id"
    )


def register_dashboard_function(
    rider_months: DataFrame, trips: DataFrame, routes: DataFrame, as_of: date
) -> None:
    """Register `rider_dashboards` as the SQL view `all_user_dashboards` and the table function `user_dashboard`.

    Call the function as `SELECT * FROM user_dashboard(42)`. Spark inlines it, so the rider id predicate is pushed
    down to the Parquet scans.
    """
    for view, for_one_rider in (
        ("all_user_dashboards", False),
        ("_single_dashboards", True),
    ):
        rider_dashboards(
            rider_months, trips, routes, as_of, for_one_rider
        ).createOrReplaceTempView(view)
    trips.sparkSession.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION user_dashboard(rider_id BIGINT) RETURNS TABLE
        RETURN SELECT * FROM _single_dashboards WHERE user_id = rider_id
        """)


def _read_dashboard_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> list[DataFrame]:
    """Load the rider-month summary, trips and routes from the warehouse at `store_dir` if set, else from `data_dir`."""
    if store_dir:
        snapshot = Store(spark, store_dir).snapshot()
        return [
            snapshot.read(schema.name) for schema in (MONTHLY_SUMMARIES, TRIPS, ROUTES)
        ]
    trips, routes = read_tables(spark, data_dir, TRIPS, ROUTES)
    return [rider_month_totals(trips), trips, routes]


def all_user_dashboards(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the personal dashboard of every rider who is active this month."""
    return rider_dashboards(*_read_dashboard_tables(spark, data_dir, store_dir), as_of)


def user_dashboard(
    spark: SparkSession,
    data_dir: str,
    user_id: int | None = None,
    as_of: date = RUN_DATE,
    store_dir: str | None = None,
) -> DataFrame:
    """Query one rider's dashboard through the SQL table function.

    `user_id` defaults to the newest account (highest id) that is active this month.
    """
    rider_months, trips, routes = _read_dashboard_tables(spark, data_dir, store_dir)
    register_dashboard_function(rider_months, trips, routes, as_of)
    if user_id is None:
        user_id = (
            trips.filter(month_start("trip_date") == as_of.replace(day=1))
            .agg(F.max("user_id"))
            .first()[0]
        )
    return spark.sql(
        "SELECT * FROM user_dashboard(CAST(:rider AS BIGINT))", args={"rider": user_id}
    )
