"""Serve summary-backed reports after retention has deleted trips that the summaries still include."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.money import TOTAL
from fareline.settings import MONTHS_TO_KEEP, RUN_DATE
from fareline.sources.schemas import MODES, ROUTES, TRIPS, USERS
from fareline.sources.store import Store
from fareline.warehouse.build import open_warehouse
from fareline.warehouse.publishing import serve_report
from fareline.warehouse.upkeep import purge_expired

_COLUMNS = (
    "report",
    "entity_id",
    "month",
    "name",
    "total_trips",
    "total_fare",
    "lifetime_trips",
    "lifetime_fare",
)


def list_stored_totals(store: Store, as_of: date) -> DataFrame:
    """Return the union of the three summary-backed reports. Lifetime totals cover retained trips only."""
    null_lifetime = (F.lit(None).cast("bigint"), F.lit(None).cast(TOTAL))
    row_month = F.make_date("year", "month", F.lit(1))
    as_of_month = F.lit(as_of.replace(day=1))
    projections = {
        "monthly_user_spending": (
            "user_id",
            row_month,
            "username",
            "total_trips",
            "total_spent",
            *null_lifetime,
        ),
        "route_optimization": (
            "route_id",
            F.lit(None),
            "route_name",
            "total_trips",
            "total_revenue",
            *null_lifetime,
        ),
        "all_user_dashboards": (
            *(
                "user_id",
                as_of_month,
                "favorite_route",
                "current_month_trips",
                "current_month_spending",
            ),
            *("total_lifetime_trips", "total_lifetime_spending"),
        ),
    }
    report_dfs = (
        serve_report(store, name, as_of).select(F.lit(name), *cols)
        for name, cols in projections.items()
    )
    return reduce(DataFrame.union, report_dfs).toDF(*_COLUMNS)


def serve_stored_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    months_to_keep: int = MONTHS_TO_KEEP,
) -> DataFrame:
    """Apply retention to a scratch warehouse and return its spending, route and dashboard totals."""
    store = open_warehouse(
        spark, data_dir, needs=[TRIPS, USERS, ROUTES, MODES], as_of=as_of
    )
    purge_expired(store, as_of, months_to_keep)
    return list_stored_totals(store, as_of)
