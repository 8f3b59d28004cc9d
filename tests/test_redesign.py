"""Tests for route change proposals, using hand-built networks and a backtest against later demand."""

from collections import defaultdict
from datetime import date
from itertools import count

import pytest
from pyspark.sql import functions as F

from fareline.network.redesign import (
    ProposalCriteria,
    propose_changes,
    route_plan_redesign,
)
from fareline.plans.building_blocks import STATION_PAIR
from fareline.plans.journeys import sessionize_journeys
from fareline.sources.schemas import MODES, ROUTE_STATIONS, ROUTES, STATIONS, TRIPS
from fareline.sources.tables import read_tables
from tests.builders import to_dataframe, make_records, sorted_values, make_trip, values


def test_generates_each_proposal_type(spark):
    ids = count()

    def make_leg(route, start, end, rider, day="2024-01-08", minute=0):
        times = {
            "start_time": f"{day} 08:{minute:02d}",
            "end_time": f"{day} 08:{minute + 10}",
        }
        return make_trip(
            next(ids),
            user_id=rider,
            route_id=route,
            start_station_id=start,
            end_station_id=end,
            **times,
        )

    trips = [
        leg
        for rider in range(4)
        for leg in (make_leg(1, 1, 3, rider), make_leg(2, 3, 5, rider, minute=15))
    ]
    trips += [make_leg(2, 5, 6, rider) for rider in range(10, 13)]
    trips += [
        make_leg(3, 7, 8, rider=20),
        make_leg(4, 7, 8, rider=21, day="2024-08-01"),
    ]
    commute = [(2, 5, 3, 0), (1, 3, 2, 15)]
    trips += [
        make_leg(r, a, b, 30, f"2024-02-0{day}", minute)
        for day in range(1, 6)
        for r, a, b, minute in commute
    ]
    route_stops = {1: [1, 2, 3, 4], 2: [3, 5], 3: [7, 8], 4: [7, 8], 5: [1, 5]}
    routes = [
        {"route_id": r, "mode_id": r, "status": "discontinued" if r == 5 else None}
        for r in route_stops
    ]
    stops = [
        {"route_id": r, "station_id": s, "stop_order": s}
        for r in route_stops
        for s in route_stops[r]
    ]

    proposals = propose_changes(
        to_dataframe(spark, TRIPS, trips),
        to_dataframe(spark, ROUTES, routes),
        to_dataframe(spark, ROUTE_STATIONS, stops),
        to_dataframe(
            spark,
            STATIONS,
            [
                {"station_id": s, "latitude": f"0.0{s}", "longitude": "0"}
                for s in range(1, 9)
            ],
        ),
        to_dataframe(
            spark, MODES, make_records("mode_id mode_name", (1, "Tram"), (2, "Metro"))
        ),
        date(2024, 8, 24),
        ProposalCriteria(recent_days=365, min_trips=3),
    )
    columns = (
        "action",
        "route_id",
        "mode_name",
        "station_id",
        "other_station_id",
        "trips_helped",
        "trips_hurt",
    )
    assert values(proposals, *columns, "miles") == [
        ("add_route", None, "Metro", 1, 5, 4, 0, pytest.approx(2.76, abs=0.01)),
        ("add_stop", 2, "Metro", 6, None, 3, 0, pytest.approx(0.69, abs=0.01)),
        ("remove_stop", 1, "Tram", 4, None, 0, 0, None),
        ("drop_route", 3, None, None, None, 0, 1, None),
    ]


def build_proposals(spark, route_stops, demand):
    """Return proposals for collinear stations, given demand as (route, start, end, date, trip count) tuples."""
    legs = make_records(
        "route_id start_station_id end_station_id trip_date",
        *(leg for *leg, n in demand for _ in range(n)),
    )
    stops = [
        {"route_id": r, "station_id": s, "stop_order": s}
        for r in route_stops
        for s in route_stops[r]
    ]
    stations = [
        {"station_id": s, "latitude": f"0.0{s}" if s else None, "longitude": "0"}
        for s in range(10)
    ]
    proposals = propose_changes(
        to_dataframe(
            spark,
            TRIPS,
            [make_trip(trip_id, **leg) for trip_id, leg in enumerate(legs)],
        ),
        to_dataframe(spark, ROUTES, [{"route_id": route} for route in route_stops]),
        to_dataframe(spark, ROUTE_STATIONS, stops),
        to_dataframe(spark, STATIONS, stations),
        to_dataframe(spark, MODES, []),
        date(2024, 8, 24),
        ProposalCriteria(recent_days=30, min_trips=3, grace_days=10, min_end_share=0.1),
    )
    return sorted_values(
        proposals,
        "action",
        "route_id",
        "station_id",
        "after_station_id",
        "before_station_id",
    )


def test_drops_low_demand_route_unless_active_station_depends_on_it(spark):
    route_stops = {1: [1, 2, 3, 4], 2: [2, 3], 3: [3, 7], 4: [3, 7], 5: [8, 9]}
    demand = [
        (1, 2, 3, "2024-07-26", 20),
        (1, 3, 4, "2024-08-01", 1),
        (2, 2, 3, "2024-07-25", 50),
    ]
    demand += [(3, 3, 7, "2024-08-01", 1), (4, 3, 7, "2024-08-01", 2)]
    assert [row[:3] for row in build_proposals(spark, route_stops, demand)] == [
        *(("drop_route", route, None) for route in (2, 3, 5)),
        ("remove_stop", 1, 1),
    ]


def test_new_stop_position_minimizes_added_distance(spark):
    demand = [(1, 4, station, "2024-08-01", 3) for station in (0, 1, 5, 9)]
    assert [row[2:] for row in build_proposals(spark, {1: [2, 4, 6]}, demand)] == [
        (0, 6, None),
        (1, None, 2),
        (5, 4, 6),
        (9, 6, None),
    ]


def test_proposals_increase_direct_journeys_in_holdout_year(spark, region_dir):
    trips, routes, stops, *dimensions = read_tables(
        spark, region_dir, TRIPS, ROUTES, ROUTE_STATIONS, STATIONS, MODES
    )
    is_training = F.col("trip_date") < date(2024, 1, 1)
    holdout_journeys = values(
        sessionize_journeys(trips.filter(~is_training), routes).dropna(), *STATION_PAIR
    )
    route_stops = defaultdict(set)
    for route, station in values(stops, "route_id", "station_id"):
        route_stops[route].add(station)

    def count_direct_journeys():
        return sum(
            any(start in ids and end in ids for ids in route_stops.values())
            for start, end in holdout_journeys
        )

    baseline = count_direct_journeys()
    for change in propose_changes(
        trips.filter(is_training), routes, stops, *dimensions, date(2023, 12, 31)
    ).collect():
        match change.action:
            case "add_route":
                route_stops[change.station_id, change.other_station_id] = {
                    change.station_id,
                    change.other_station_id,
                }
            case "add_stop":
                route_stops[change.route_id].add(change.station_id)
            case "remove_stop":
                route_stops[change.route_id].remove(change.station_id)
            case "drop_route":
                route_stops[change.route_id].clear()
    # Net of losses from removed stops and routes, at least 4% of holdout journeys with no direct route must gain one.
    assert count_direct_journeys() - baseline >= 0.04 * (
        len(holdout_journeys) - baseline
    )


def test_edge_case_data_produces_no_duplicate_proposals(spark, awkward_dir):
    proposals = values(
        route_plan_redesign(spark, awkward_dir),
        "route_id",
        "station_id",
        "other_station_id",
    )
    assert proposals and len(set(proposals)) == len(proposals)
