"""Registry of named queries. Each takes a Spark session, a directory of source tables, and optional parameters.

Most have a DuckDB reference query in the `sql` directory next to their module, which the tests compare against.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from fareline.models.churn import rider_churn
from fareline.models.clusters import rider_clusters
from fareline.models.durations import trip_duration_model
from fareline.models.forecast import demand_forecast
from fareline.models.recommendations import route_recommendations
from fareline.network.closures import route_closure_impact
from fareline.network.connections import (
    cheapest_paths,
    fastest_paths,
    fewest_transfers,
    network_components,
)
from fareline.network.destinations import infer_end_stations
from fareline.network.flows import origin_destination_flows, station_importance
from fareline.network.geography import (
    nearby_stations,
    route_map,
    station_activity_in_area,
)
from fareline.network.redesign import route_plan_redesign
from fareline.network.stops import link_loads, route_itineraries
from fareline.plans.dashboards import all_user_dashboards, user_dashboard
from fareline.plans.demand import popular_routes, route_heatmap, travel_times
from fareline.plans.fares import (
    journey_candidates,
    mode_savings,
    payment_mix,
    price_journeys,
    rider_savings,
)
from fareline.plans.filters import dashboard_cube, filtered_kpis, segment_mix
from fareline.plans.journeys import linked_journeys, route_transfers
from fareline.plans.loyalty import (
    monthly_rider_retention,
    retention_cohorts,
    rolling_active_riders,
)
from fareline.plans.reports import (
    kpi_summary,
    mode_comparison,
    monthly_user_spending,
    peak_usage,
    revenue_trends,
    route_optimization,
    trip_master,
    user_segmentation,
)
from fareline.plans.riders import (
    commute_habits,
    mode_preferences,
    rider_identifiers,
    spending_trends,
)
from fareline.plans.sketches import approx_fare_quantiles, approx_unique_riders
from fareline.plans.trips import assign_trip_numbers, estimate_end_times, sample_trips
from fareline.quality.anomalies import duplicate_trips, implausible_trips
from fareline.quality.reconciliation import lagged_trip_cost
from fareline.quality.recording import recording_delays, unfinished_trips
from fareline.quality.violations import constraint_audit, trip_feed_violations
from fareline.streaming.totals import (
    stream_hourly_demand,
    stream_mode_comparison,
    stream_monthly_summaries,
    stream_route_totals,
)
from fareline.streaming.trips import stream_ingest_trips, stream_trip_master
from fareline.warehouse.batches import ingest_trip_batches
from fareline.warehouse.build import build_warehouse
from fareline.warehouse.dimensions import (
    load_route_stops,
    load_routes,
    load_stations,
    load_users,
)
from fareline.warehouse.ingest import ingest_trips, replace_trips
from fareline.warehouse.insert_feed import insert_rows
from fareline.warehouse.lookups import cluster_trips
from fareline.warehouse.publishing import publish_reports
from fareline.warehouse.serving import serve_stored_reports
from fareline.warehouse.summaries import monthly_summaries, route_analytics
from fareline.warehouse.upkeep import apply_retention, refresh_warehouse
from fareline.warehouse.voiding import void_trips

Query = Callable[..., DataFrame]

_ALL: tuple[Query, ...] = (
    monthly_user_spending,
    mode_comparison,
    route_optimization,
    peak_usage,
    user_segmentation,
    revenue_trends,
    trip_master,
    kpi_summary,
    all_user_dashboards,
    user_dashboard,
    popular_routes,
    route_heatmap,
    travel_times,
    price_journeys,
    journey_candidates,
    payment_mix,
    mode_savings,
    rider_savings,
    route_transfers,
    linked_journeys,
    retention_cohorts,
    monthly_rider_retention,
    rolling_active_riders,
    rider_identifiers,
    spending_trends,
    mode_preferences,
    commute_habits,
    approx_unique_riders,
    approx_fare_quantiles,
    filtered_kpis,
    dashboard_cube,
    segment_mix,
    assign_trip_numbers,
    sample_trips,
    estimate_end_times,
    network_components,
    fewest_transfers,
    fastest_paths,
    cheapest_paths,
    origin_destination_flows,
    station_importance,
    station_activity_in_area,
    route_map,
    nearby_stations,
    route_plan_redesign,
    route_itineraries,
    link_loads,
    route_closure_impact,
    infer_end_stations,
    duplicate_trips,
    implausible_trips,
    lagged_trip_cost,
    trip_feed_violations,
    constraint_audit,
    unfinished_trips,
    recording_delays,
    build_warehouse,
    load_users,
    load_stations,
    load_routes,
    load_route_stops,
    ingest_trips,
    replace_trips,
    ingest_trip_batches,
    cluster_trips,
    publish_reports,
    monthly_summaries,
    route_analytics,
    apply_retention,
    refresh_warehouse,
    insert_rows,
    void_trips,
    serve_stored_reports,
    stream_monthly_summaries,
    stream_route_totals,
    stream_hourly_demand,
    stream_mode_comparison,
    stream_ingest_trips,
    stream_trip_master,
    rider_churn,
    rider_clusters,
    trip_duration_model,
    demand_forecast,
    route_recommendations,
)

QUERIES: dict[str, Query] = {query.__name__: query for query in _ALL}


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query with default parameters, or None if it has no unique correct result.

    A `{package/name}` placeholder in the SQL expands to the contents of that SQL file.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _read_sql(path) if path.exists() else None


def _read_sql(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        return _read_sql(Path(__file__).parent / match[1] / "sql" / f"{match[2]}.sql")

    return re.sub(r"\{(\w+)/(\w+)\}", resolve_include, path.read_text(encoding="utf-8"))
