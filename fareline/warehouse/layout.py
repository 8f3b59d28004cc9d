"""Warehouse table definitions and their file layouts."""

from dataclasses import replace

from fareline.sources.schemas import (
    FEEDS,
    MONTHLY_SUMMARIES,
    ROUTE_ANALYTICS,
    TRIP_FEED,
    TRIPS,
    Schema,
)
from fareline.sources.store import Table

ROW_GROUP_ROWS = 250_000

RIDER_MONTHS = Table(
    MONTHLY_SUMMARIES.name,
    dated_by="make_date(year, month, 1)",
    sort_by=("user_id",),
    additive=True,
)
ROUTE_SUMMARY = Table(ROUTE_ANALYTICS.name, additive=True)
VIOLATIONS = Table("source_violations")

# Sum-only versions of each summary, plus hourly demand, for jobs that maintain them from trips alone.
RIDER_TOTALS = replace(RIDER_MONTHS, name="rider_month_totals")
ROUTE_TOTALS = replace(ROUTE_SUMMARY, name="route_totals")
HOURLY_DEMAND = Table(
    "hourly_demand",
    dated_by="cast(window_start as date)",
    sort_by=("window_start",),
    additive=True,
)


def build_trips_layout(
    lookup_column: str = "user_id", lookup_rows: int = ROW_GROUP_ROWS
) -> Table:
    """Build the trips layout: partitioned by month and sorted by `lookup_column`.

    Using `trip_id` as the last sort key lets a high-volume rider or route span multiple files.
    """
    return Table(
        TRIPS.name,
        dated_by="trip_date",
        sort_by=(lookup_column, "trip_id"),
        lookup_rows=lookup_rows,
    )


def get_base_layout(schema: Schema) -> Table:
    """Return the layout of a base table. Only trips are partitioned by month."""
    return build_trips_layout() if schema is TRIPS else Table(schema.name)


def quarantine(feed: Schema) -> Table:
    """Return the table that holds a feed's rejected messages and their `reasons`."""
    return Table(f"{feed.name}_quarantine")


def receipts(feed: Schema) -> Table:
    """Return the table that maps a feed's accepted messages to their stored row keys. Trip receipts expire by month."""
    return Table(
        f"{feed.name}_receipts",
        dated_by="cast(received_at as date)" if feed is TRIP_FEED else None,
    )


def list_history_tables(*feeds: Schema) -> list[str]:
    """Return the names of the receipt and quarantine tables that track these feeds' processed messages."""
    return [
        get_layout(feed).name for feed in feeds for get_layout in (receipts, quarantine)
    ]


def get_table_layout(name: str) -> Table:
    """Return the layout of any stored table by name."""
    known_layouts = (
        build_trips_layout(),
        RIDER_MONTHS,
        ROUTE_SUMMARY,
        RIDER_TOTALS,
        ROUTE_TOTALS,
        HOURLY_DEMAND,
    )
    return next(
        (
            table
            for table in (*known_layouts, *map(receipts, FEEDS))
            if table.name == name
        ),
        Table(name),
    )
