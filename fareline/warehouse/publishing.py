"""Publish the standard reports for SQL users and dashboard tools."""

from collections.abc import Callable
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.dates import months_before
from fareline.functions.money import or_zero
from fareline.plans import reports
from fareline.plans.dashboards import register_dashboard_function, rider_dashboards
from fareline.plans.summaries import summarize_rider_months, summarize_routes
from fareline.settings import REPORT_MONTHS, RUN_DATE
from fareline.sources.extracts import FORMATS, read_extract, write_extracts
from fareline.sources.schemas import MODES, ROUTES, STATIONS, TRIPS, USERS
from fareline.sources.scratch import create_scratch_dir
from fareline.sources.store import Snapshot, Store
from fareline.sources.tables import TableReader, read_table
from fareline.warehouse.layout import RIDER_MONTHS, ROUTE_SUMMARY

_RECENT_TRIPS = "recent_trips"
_DASHBOARDS = "all_user_dashboards"

# Maps each report name to its builder and input tables. Builders of date-dependent reports also take the run date.
REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "monthly_user_spending": (
        reports.report_monthly_spending,
        (RIDER_MONTHS.name, USERS.name),
    ),
    "mode_comparison": (reports.compare_modes, (TRIPS.name, ROUTES.name, MODES.name)),
    "route_optimization": (
        reports.rank_routes,
        (ROUTE_SUMMARY.name, ROUTES.name, MODES.name),
    ),
    "peak_usage": (reports.usage_by_hour, (_RECENT_TRIPS,)),
    "user_segmentation": (
        reports.segment_riders,
        (USERS.name, TRIPS.name, ROUTES.name),
    ),
    "revenue_trends": (reports.revenue_by_month, (_RECENT_TRIPS,)),
    "trip_master": (
        reports.enrich_trips,
        (TRIPS.name, USERS.name, ROUTES.name, MODES.name, STATIONS.name),
    ),
    "kpi_summary": (
        reports.headline_figures,
        (TRIPS.name, USERS.name, ROUTES.name, MODES.name),
    ),
    _DASHBOARDS: (rider_dashboards, (RIDER_MONTHS.name, TRIPS.name, ROUTES.name)),
}


def _build_report(
    name: str, read: TableReader, as_of: date, **options: object
) -> DataFrame:
    builder, table_names = REPORTS[name]
    if name == _DASHBOARDS or _RECENT_TRIPS in table_names:
        options["as_of"] = as_of
    return builder(*map(read, table_names), **options)


def _make_warehouse_reader(snapshot: Snapshot, as_of: date) -> TableReader:
    first_month = months_before(as_of, REPORT_MONTHS).replace(day=1)

    @cache
    def read(name: str) -> DataFrame:
        if name == _RECENT_TRIPS:
            return snapshot.read(TRIPS.name, lambda month: month >= first_month)
        return snapshot.read(name)

    return read


def _create_views(read: TableReader, as_of: date) -> dict[str, DataFrame]:
    views = {
        name: _build_report(name, read, as_of)
        for name in REPORTS
        if name != _DASHBOARDS
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def serve_report(
    store: Store, name: str, as_of: date | None = None, user_id: int | None = None
) -> DataFrame:
    """Return one of the `REPORTS` from the latest snapshot for `as_of` (default: today), without writing anything.

    Only the report's input tables are read. Spending and route rankings come from the stored summaries, which still
    include trips deleted by retention. `user_id` filters the dashboard report to a single rider.
    """
    if name not in REPORTS:
        raise LookupError(
            f"there is no report {name}; choose from {', '.join(REPORTS)}"
        )
    as_of = as_of or date.today()
    read = _make_warehouse_reader(store.snapshot(), as_of)
    if user_id is None:
        return _build_report(name, read, as_of)
    if name != _DASHBOARDS:
        raise ValueError(f"only {_DASHBOARDS} takes a user_id")
    return _build_report(name, read, as_of, for_one_rider=True).filter(
        F.col("user_id") == user_id
    )


def register_reports(
    snapshot: Snapshot, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Register the eight reports as temp views and `user_dashboard` as a SQL function over a warehouse snapshot.

    `as_of` is the report date and defaults to today. Call again after a load to point them at the new snapshot.
    """
    as_of = as_of or date.today()
    read = _make_warehouse_reader(snapshot, as_of)
    register_dashboard_function(
        read(RIDER_MONTHS.name), read(TRIPS.name), read(ROUTES.name), as_of
    )
    return _create_views(read, as_of)


def _build_extract_metrics(extract: DataFrame) -> list[Column]:
    trips = next(
        (
            F.col(column)
            for column in ("total_trips", "trip_count")
            if column in extract.columns
        ),
        F.lit(1),
    )
    return [
        F.count("*").alias("row_count"),
        or_zero(F.sum(trips)).alias("trips_covered"),
    ]


def export_reports(
    spark: SparkSession, views: dict[str, DataFrame], target_dir: str
) -> DataFrame:
    """Write the views as extracts and return the row and trip counts of each written extract."""
    parquet_metrics = write_extracts(spark, views, target_dir, _build_extract_metrics)

    def get_stats(name: str, file_format: str) -> DataFrame:
        labels = (F.lit(name).alias("report"), F.lit(file_format).alias("format"))
        if file_format == "parquet":
            metrics = (
                F.lit(value).cast("bigint").alias(column)
                for column, value in parquet_metrics[name].items()
            )
            return spark.range(0, 1, numPartitions=1).select(*labels, *metrics)
        extract = read_extract(
            spark, target_dir, name, file_format, views[name].schema.toDDL()
        )
        return extract.agg(*labels, *_build_extract_metrics(extract))

    return reduce(
        DataFrame.unionByName,
        (get_stats(name, file_format) for name in views for file_format in FORMATS),
    )


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Register the eight reports as temp views, export them as Parquet and CSV, and return per-extract counts."""
    tables = {
        schema.name: read_table(spark, data_dir, schema)
        for schema in (TRIPS, ROUTES, MODES, USERS, STATIONS)
    }
    trips = tables[_RECENT_TRIPS] = tables[TRIPS.name]
    tables[RIDER_MONTHS.name] = summarize_rider_months(
        trips, tables[ROUTES.name], tables[MODES.name]
    )
    tables[ROUTE_SUMMARY.name] = summarize_routes(trips)
    views = _create_views(tables.__getitem__, as_of)
    return export_reports(
        spark, views, target_dir or create_scratch_dir(spark, "extracts").uri
    )
