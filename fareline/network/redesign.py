"""Propose route plan changes, each with the number of recent trips it would help or hurt.

    add_route    add a direct route between two stations that riders often travel between with a transfer
    add_stop     add a station where a route's riders often board or alight but that is not a listed stop
    remove_stop  remove a terminal stop with very low ridership
    drop_route   drop a route that is past its grace period and has too few recent trips

Even when applied together, the proposals never leave an active station without service. They are a shortlist for
planners: the data has no costs, vehicles or timetables to optimize against.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.geo import (
    great_circle_miles,
    has_valid_coordinates,
    cartesian_position,
)
from fareline.functions.money import or_zero
from fareline.network.stops import (
    STOP_ORDER,
    route_stop_ordering,
    common_routes,
    find_off_route_visits,
)
from fareline.operators.joins import Lookup, look_up, tiled_join
from fareline.plans.building_blocks import (
    STATION_PAIR,
    top_by,
    aggregate_trips,
    with_tariffs,
)
from fareline.plans.journeys import find_transfers
from fareline.settings import RUN_DATE
from fareline.sources.schemas import MODES, ROUTE_STATIONS, ROUTES, STATIONS, TRIPS
from fareline.sources.scratch import Materialized
from fareline.sources.tables import read_tables

_STOP_KEY = ["route_id", "station_id"]


@dataclass(frozen=True)
class ProposalCriteria:
    """Thresholds that a proposal must meet."""

    # Lookback window for measuring demand, in days ending on the run date.
    recent_days: int = 180
    # Minimum recent trips that a new route or stop must help. Existing routes with fewer are dropped.
    min_trips: int = 5
    # Minimum distinct riders for a new route, so that a single commuter cannot justify one.
    min_riders: int = 2
    # Routes whose first trip falls within this many days are too new to assess.
    grace_days: int = 90
    # A terminal stop is removed if less than this share of the route's recent trips use it.
    min_end_share: float = 0.01

    def is_recent(self, as_of: date) -> Column:
        return F.col("trip_date").between(
            as_of - timedelta(days=self.recent_days - 1), as_of
        )


def _assess_routes(
    trips: DataFrame, routes: DataFrame, as_of: date, criteria: ProposalCriteria
) -> DataFrame:
    """Return each non-discontinued route with its recent trip count (`route_trips`) and an `idle` flag."""
    in_grace_period = F.col("first_trip_date") > as_of - timedelta(
        days=criteria.grace_days
    )
    should_keep = in_grace_period | (F.col("route_trips") >= criteria.min_trips)
    return (
        routes.filter(~F.col("status").eqNullSafe("discontinued"))
        .join(
            aggregate_trips(
                trips, "route_id", route_trips=F.count_if(criteria.is_recent(as_of))
            ),
            "route_id",
            "left",
        )
        .select(
            "route_id",
            or_zero("route_trips").alias("route_trips"),
            (~should_keep.eqNullSafe(True)).alias("idle"),
        )
    )


def _plan_removals(
    stops: DataFrame,
    current_routes: DataFrame,
    stop_usage: DataFrame,
    criteria: ProposalCriteria,
) -> tuple[DataFrame, ...]:
    """Return the routes to drop and terminal stops to remove, excluding any needed to keep an active station served.

    If an active station would lose all its stops, the stop on the route with the most trips is retained. A terminal is
    removed only if its route would still have two stops after losing both terminals.
    """
    sort_key = F.struct(*STOP_ORDER)
    terminals = F.when(
        F.count("*") >= 4, F.array(F.min(sort_key), F.max(sort_key))["station_id"]
    ).alias("ends")
    route_terminals = current_routes.join(
        stops.groupBy("route_id").agg(terminals), "route_id"
    )
    is_underused = or_zero("trips") < criteria.min_end_share * F.col("route_trips")
    is_underused_terminal = (
        ~F.col("idle") & F.array_contains("ends", F.col("station_id")) & is_underused
    ).eqNullSafe(True)
    served_stops = look_up(
        stops, Lookup(route_terminals, "route_id"), spread_by=["station_id"]
    ).join(stop_usage, _STOP_KEY, "left")
    served_stops = Materialized(
        served_stops.withColumn("quiet_end", is_underused_terminal)
    ).rows

    protected_stops = (
        served_stops.groupBy("station_id")
        .agg(
            F.expr("every(idle OR quiet_end) AS stranded"),
            top_by("route_trips", "route_id").alias("top"),
        )
        .filter("stranded")
        .join(stop_usage.select("station_id").distinct(), "station_id")
        .select("top.route_id", "station_id")
    )
    dropped_routes = current_routes.filter("idle").join(
        protected_stops.select("route_id").distinct(), "route_id", "left_anti"
    )
    removed_stops = served_stops.filter("quiet_end").join(
        protected_stops, _STOP_KEY, "left_anti"
    )
    return (
        Materialized(
            dropped_routes.select("route_id", F.col("route_trips").alias("trips_hurt"))
        ).rows,
        Materialized(
            removed_stops.select(*_STOP_KEY, or_zero("trips").alias("trips_hurt"))
        ).rows,
    )


def _find_insertion_points(
    new_stops: DataFrame, stops: DataFrame, stations: DataFrame
) -> DataFrame:
    """Find the insertion point that adds the fewest `miles` for each new stop, given as its two neighboring stations.

    One neighbor is null at either end of the route. If coordinates are unavailable, the stop is appended to the route.
    """
    neighbor_cols = ["after_station_id", "before_station_id"]
    slots_after_stop = (
        route_stop_ordering(stops)
        .with_next(stops, "station_id")
        .select("route_id", "station_id", "next_station_id")
    )
    slots_before_first = stops.groupBy("route_id").agg(
        F.lit(None), F.min(F.struct(*STOP_ORDER))["station_id"]
    )
    insertion_slots = Materialized(
        slots_after_stop.union(slots_before_first).toDF("route_id", *neighbor_cols)
    ).rows

    station_positions = stations.filter(has_valid_coordinates()).select(
        "station_id", cartesian_position()
    )
    position_cols = dict(
        zip(["station_id", *neighbor_cols], ("here", "after", "before"))
    )
    lookups = (
        Lookup(station_positions.toDF(id_col, position_col), id_col, "left")
        for id_col, position_col in position_cols.items()
    )
    new_position, prev_position, next_position = map(F.col, position_cols.values())
    miles_from_prev = great_circle_miles(prev_position, new_position)
    miles_to_next = great_circle_miles(new_position, next_position)
    detour_miles = (
        F.when(F.isnull("after_station_id"), miles_to_next)
        .when(F.isnull("before_station_id"), miles_from_prev)
        .otherwise(
            miles_from_prev
            + miles_to_next
            - great_circle_miles(prev_position, next_position)
        )
    )
    sort_key = F.struct(F.isnull("miles"), "miles", "before_station_id")
    return (
        look_up(
            tiled_join(new_stops, insertion_slots, ["route_id"]),
            *lookups,
            spread_by=[*_STOP_KEY, *neighbor_cols]
        )
        .withColumn("miles", detour_miles)
        .groupBy(new_stops.columns)
        .agg(F.min_by(F.struct(*neighbor_cols, "miles"), sort_key).alias("gap"))
        .select(*new_stops.columns, "gap.*")
    )


def _find_missing_links(
    trips: DataFrame, planned_stops: DataFrame, criteria: ProposalCriteria
) -> DataFrame:
    """Find station pairs with frequent two-leg journeys and no direct route, with their most common second-leg route."""
    endpoint_cols = ("previous_start_station_id", "end_station_id")
    pair_key = ["station_id", "other_station_id"]
    journeys = Materialized(
        find_transfers(trips)
        .filter(F.col(endpoint_cols[0]) != F.col(endpoint_cols[1]))
        .select(
            F.least(*endpoint_cols).alias(pair_key[0]),
            F.greatest(*endpoint_cols).alias(pair_key[1]),
            "user_id",
            "route_id",
        )
    ).rows
    candidate_pairs = (
        journeys.groupBy(pair_key)
        .agg(
            F.count("*").alias("trips_helped"),
            F.count_distinct("user_id").alias("riders"),
        )
        .filter(
            (F.col("trips_helped") >= criteria.min_trips)
            & (F.col("riders") >= criteria.min_riders)
        )
    )
    top_routes = (
        journeys.groupBy(*pair_key, "route_id")
        .count()
        .groupBy(pair_key)
        .agg(top_by("count", "route_id").alias("top"))
    )
    return (
        candidate_pairs.join(
            common_routes(candidate_pairs.select(pair_key), planned_stops),
            pair_key,
            "left_anti",
        )
        .join(top_routes, pair_key)
        .select(*pair_key, "trips_helped", F.col("top.route_id").alias("like_route_id"))
    )


def propose_changes(
    trips: DataFrame,
    routes: DataFrame,
    stops: DataFrame,
    stations: DataFrame,
    modes: DataFrame,
    as_of: date,
    criteria: ProposalCriteria = ProposalCriteria(),
) -> DataFrame:
    """Return one row per proposal, ordered by descending net benefit.

    `trips_helped` counts trips that would gain direct service between listed stops; `trips_hurt` counts those that would
    lose it. New routes are evaluated after applying the other changes, and include their straight-line `miles` and
    their riders' most common current arrival mode. New stops include their neighboring stations and added `miles`.
    """
    recent_trips = trips.filter(criteria.is_recent(as_of))
    current_routes = Materialized(_assess_routes(trips, routes, as_of, criteria)).rows
    trip_endpoints = recent_trips.select(
        "route_id",
        F.explode(F.array_distinct(F.array(*STATION_PAIR))).alias("station_id"),
    )
    stop_usage = Materialized(
        trip_endpoints.dropna().groupBy(_STOP_KEY).agg(F.count("*").alias("trips"))
    ).rows
    dropped_routes, removed_stops = _plan_removals(
        stops, current_routes, stop_usage, criteria
    )

    retained_routes = Lookup(
        current_routes.join(dropped_routes, "route_id", "left_anti"),
        "route_id",
        "left_semi",
    )
    retained_route_stops = look_up(stops, retained_routes, spread_by=["station_id"])
    unlisted_stops = find_off_route_visits(
        stop_usage.filter(F.col("trips") >= criteria.min_trips), retained_route_stops
    )
    valid_unlisted_stops = look_up(
        unlisted_stops,
        Lookup(stations, "station_id", "left_semi"),
        spread_by=["route_id"],
        like=stop_usage,
    )
    added_stops = Materialized(
        valid_unlisted_stops.withColumnRenamed("trips", "trips_helped")
    ).rows
    remaining_stops = Materialized(
        retained_route_stops.join(removed_stops, _STOP_KEY, "left_anti")
    ).rows

    proposals = _union_proposals(
        drop_route=dropped_routes,
        remove_stop=removed_stops,
        add_stop=_find_insertion_points(added_stops, remaining_stops, stations),
        add_route=_find_missing_links(
            recent_trips,
            remaining_stops.select(_STOP_KEY).union(added_stops.select(_STOP_KEY)),
            criteria,
        ),
    )
    return _enrich_proposals(proposals, routes, stations, modes)


def _union_proposals(**proposals_by_action: DataFrame) -> DataFrame:
    labeled = (
        df.withColumn("action", F.lit(action))
        for action, df in proposals_by_action.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled
    )


def _enrich_proposals(
    proposals: DataFrame, routes: DataFrame, stations: DataFrame, modes: DataFrame
) -> DataFrame:
    station_details = stations.select(
        "station_id",
        "station_name",
        F.when(has_valid_coordinates(), cartesian_position()).alias("here"),
    )
    route_details = with_tariffs(routes, modes, "left").select(
        F.col("route_id").alias("line"), "route_name", "mode_name"
    )
    lookups = (
        Lookup(route_details, "line", "left"),
        Lookup(station_details, "station_id", "left"),
        Lookup(
            station_details.toDF("other_station_id", "other_station_name", "there"),
            "other_station_id",
            "left",
        ),
    )
    keyed_proposals = Materialized(
        proposals.withColumn("line", F.coalesce("route_id", "like_route_id"))
    ).rows
    return (
        look_up(keyed_proposals, *lookups, spread_by=[*_STOP_KEY, "other_station_id"])
        .select(
            "action",
            "route_id",
            F.when(F.isnotnull("route_id"), F.col("route_name")).alias("route_name"),
            "mode_name",
            "station_id",
            "station_name",
            "other_station_id",
            "other_station_name",
            "after_station_id",
            "before_station_id",
            F.coalesce(
                "miles", great_circle_miles(F.col("here"), F.col("there"))
            ).alias("miles"),
            or_zero("trips_helped").alias("trips_helped"),
            or_zero("trips_hurt").alias("trips_hurt"),
        )
        .orderBy(
            F.col("trips_hurt") - F.col("trips_helped"),
            "action",
            "route_id",
            "station_id",
            "other_station_id",
        )
    )


def route_plan_redesign(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    recent_days: int = ProposalCriteria.recent_days,
    min_trips: int = ProposalCriteria.min_trips,
    min_riders: int = ProposalCriteria.min_riders,
    grace_days: int = ProposalCriteria.grace_days,
    min_end_share: float = ProposalCriteria.min_end_share,
) -> DataFrame:
    """Propose routes to add, modify or drop so that the network better serves recent demand."""
    criteria = ProposalCriteria(
        recent_days, min_trips, min_riders, grace_days, min_end_share
    )
    tables = read_tables(
        spark, data_dir, TRIPS, ROUTES, ROUTE_STATIONS, STATIONS, MODES
    )
    return propose_changes(*tables, as_of, criteria)
