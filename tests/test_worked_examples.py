"""Query tests on small synthetic datasets with hand-computed results, covering ties, nulls and boundary values."""

import pytest
from pytest import approx

from fareline.catalog import QUERIES
from fareline.sources.schemas import (
    ROUTE_STATIONS,
    ROUTES,
    STATIONS,
    TRIP_FEED,
    TRIPS,
    USERS,
)
from tests.builders import (
    make_message,
    make_records,
    sorted_values,
    make_trip,
    write_source,
)
from tests.datasets import small_tables

MILES_PER_DEGREE = 69.0941
STATION_COLUMNS = "station_id latitude longitude"
ROUTE_STATION_COLUMNS = "route_id station_id stop_order"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the small dataset with the given trips (IDs from 1) and table overrides.

    In that dataset, route 1 is a Tram, 2 and 3 are Metros, 4 is a Boat and 5 has no mode. 2024-08-05 is a Monday.
    """

    def run_query(name, trips=(), tables=None):
        trips_with_ids = [
            row | {"trip_id": trip_id} for trip_id, row in enumerate(trips, start=1)
        ]
        source_dir = write_source(
            tmp_path, small_tables() | {TRIPS: trips_with_ids} | (tables or {})
        )
        return sorted_values(QUERIES[name](spark, source_dir))

    return run_query


def make_ride(
    origin=1,
    destination=2,
    at="08:00",
    until=None,
    day="2024-08-05",
    rider=1,
    route=1,
    fare="2.00",
    **overrides,
):
    trip_fields = {
        "start_station_id": origin,
        "end_station_id": destination,
        "end_time": until and f"{day} {until}",
    }
    return make_trip(
        None,
        f"{day} {at}",
        user_id=rider,
        route_id=route,
        fare_paid=fare,
        **trip_fields,
        **overrides,
    )


def approx_miles(degrees):
    return approx(degrees * MILES_PER_DEGREE, rel=1e-5)


def test_commute_habits(run):
    monday_trips = [
        make_ride(at="07:00"),
        make_ride(at="09:59:59"),
        make_ride(2, 1, at="07:00:01", route=2),
    ]
    tuesday_trips = [
        make_ride(day="2024-08-06"),
        make_ride(2, 1, day="2024-08-06"),
        make_ride(2, 1, at="07:30", day="2024-08-06"),
    ]
    excluded_trips = [
        make_ride(at="06:59:59"),
        make_ride(at="10:00"),
        make_ride(day="2024-08-10"),
        make_ride(1, 1),
        make_ride(1, None, rider=2),
    ]
    assert run("commute_habits", monday_trips + tuesday_trips + excluded_trips) == [
        (1, 6, 1, 2, 2, 1)
    ]


def test_dashboard_cube(run):
    trips = [
        make_ride(payment_method="card"),
        make_ride(route=2, fare="3.00"),
        make_ride(rider=2, day="2024-07-31"),
    ]
    cube = run("dashboard_cube", [*trips, make_ride(rider=9), make_ride(route=5)])
    assert len(cube) == 38
    assert [row for row in cube if row[0] in (0, 14, 15)] == [
        (0, "2024-07-01", "Tram", "Light User", None, 1, "2.00", 1),
        (0, "2024-08-01", "Metro", "Light User", None, 1, "3.00", 1),
        (0, "2024-08-01", "Tram", "Light User", "card", 1, "2.00", 1),
        (14, None, None, None, None, 2, "5.00", 2),
        (14, None, None, None, "card", 1, "2.00", 1),
        (15, None, None, None, None, 3, "7.00", 2),
    ]


def test_duplicate_trips(run):
    consecutive_trips = [
        make_ride(),
        make_ride(),
        make_ride(at="08:02"),
        make_ride(at="08:04:00.000001"),
    ]
    other_trips = [
        make_ride(None),
        make_ride(None, at="08:00:01.9", fare="-1.00"),
        make_ride(route=2),
        make_ride(rider=2),
        make_ride(3),
    ]
    assert run("duplicate_trips", consecutive_trips + other_trips) == [
        (2, 1, 1, 0, "2.00"),
        (3, 1, 2, 120, "2.00"),
        (6, 1, 5, 1, "-1.00"),
    ]


def test_estimate_end_times(run):
    routes = make_records(
        "route_id estimated_duration_minutes", (1, 45), (2, 0), (3, None)
    )
    trips = [
        make_ride(until="07:00"),
        make_ride(at="01:30", day="2024-03-10"),
        make_ride(route=2),
        make_ride(route=3),
        make_ride(route=9),
    ]
    assert run("estimate_end_times", trips, {ROUTES: routes}) == [
        (1, "2024-08-05 07:00:00", "recorded"),
        (2, "2024-03-10 02:15:00", "estimated"),
        (3, "2024-08-05 08:00:00", "estimated"),
        (4, None, "unknown"),
        (5, None, "unknown"),
    ]


def test_implausible_trips(run):
    implausible_trips = [
        make_ride(fare="1.99"),
        make_ride(3, 3, fare="15.01"),
        make_ride(until="07:59"),
        make_ride(trip_date="2024-08-07"),
    ]
    valid_trips = [
        make_ride(fare="15.00", until="08:00", trip_date="2024-08-04"),
        make_ride(None, None, day="2024-08-24"),
    ]
    assert run(
        "implausible_trips",
        [
            *implausible_trips,
            make_ride(day="2024-08-25"),
            *valid_trips,
            make_ride(3, 9, route=5, fare="0.00"),
        ],
    ) == [
        (1, "below_base_fare"),
        (2, "above_fare_cap"),
        (2, "off_route"),
        (2, "same_station"),
        (3, "ends_before_start"),
        (4, "date_mismatch"),
        (5, "future_date"),
    ]


def test_infer_end_stations(run):
    stations = make_records(
        STATION_COLUMNS,
        (1, "0", "0"),
        (2, "0.003", "0"),
        (3, "-0.003", "0"),
        (4, None, None),
        (5, "0.007", "0"),
    )
    stops = make_records(
        ROUTE_STATION_COLUMNS, *((1, station, 0) for station in (1, 2, 3, 4))
    )
    same_day_trips = [
        make_ride(1, None),
        make_ride(1, 3),
        make_ride(4, None, at="09:00"),
        make_ride(5, None, at="10:00"),
        make_ride(None, None, "11:00"),
    ]
    assert run(
        "infer_end_stations",
        [*same_day_trips, make_ride(day="2024-08-06")],
        {STATIONS: stations, ROUTE_STATIONS: stops},
    ) == [
        (1, 1, 2, approx_miles(0.003), 2),
        (2, 4, 4, 0, 3),
        (3, 5, None, None, None),
        (4, None, None, None, None),
        (5, 1, 1, 0, 1),
        (6, None, None, None, 2),
    ]


def test_link_loads(run):
    stops = make_records(
        ROUTE_STATION_COLUMNS, (1, 3, 5), (1, 1, 9), (1, 2, 9), (2, 1, 1)
    )
    trips = [
        make_ride(3, 2, at="09:59"),
        make_ride(1, 2, at="10:00"),
        make_ride(2, 1, at="17:00"),
        make_ride(3, 9),
        make_ride(3, None),
    ]
    assert run("link_loads", trips, {ROUTE_STATIONS: stops}) == [
        (1, 1, 2, 2, 1),
        (1, 1, 3, 0, 0),
        (1, 2, 1, 1, 1),
        (1, 3, 1, 1, 1),
    ]


def test_mode_preferences(run):
    trips = [make_ride(route=route) for route in (1, 1, 2, 3, 4, 5, 9)] + [
        make_ride(rider=2, route=5)
    ]
    assert run("mode_preferences", trips) == [
        (1, 1, "Tram", 2, "4.00", 0.4, 2),
        (1, 2, "Metro", 2, "4.00", 0.4, 1),
        (1, 3, "Boat", 1, "2.00", 0.2, 3),
    ]


FARE_COMPARISON_TRIPS = [
    *(make_ride(fare=fare) for fare in ("2.00", "2.01")),
    *(
        make_ride(rider=rider, route=route, fare="3.00")
        for rider, route in ((1, 2), (2, 2), (2, 3))
    ),
    make_ride(2, 1, rider=3, route=2, fare="-1.00"),
    *(
        make_ride(*station_ids, rider=4, route=route, fare="0.10")
        for *station_ids, route in ((1, 2, 5), (1, 1, 1), (None, 2, 1))
    ),
]


def test_mode_savings(run):
    assert run("mode_savings", FARE_COMPARISON_TRIPS) == [
        (1, 2, 1, "Tram", 2, "2.01", "2.01", "0.00"),
        (1, 2, 2, "Metro", 3, "3.00", "2.01", "0.99"),
        (2, 1, 2, "Metro", 1, "-1.00", "-1.00", "0.00"),
    ]


def test_rider_savings(run):
    assert run("rider_savings", FARE_COMPARISON_TRIPS) == [
        (1, 3, "7.01", 1, "0.99"),
        (2, 2, "6.00", 2, "1.98"),
        (3, 1, "-1.00", 0, "0.00"),
    ]


ACTIVE_DAYS_BY_RIDER = {
    1: ["2023-12-01", "2023-12-31", "2024-01-01"],
    2: ["2023-12-15", "2024-03-31"],
    3: ["2024-01-31"],
}
RIDER_RETENTION_TRIPS = [
    make_ride(rider=rider, day=day)
    for rider, days in ACTIVE_DAYS_BY_RIDER.items()
    for day in days
]


def test_monthly_rider_retention(run):
    assert run("monthly_rider_retention", RIDER_RETENTION_TRIPS) == [
        ("2023-12-01", 2, 2, 0, 0, 0, None),
        ("2024-01-01", 2, 1, 1, 0, 1, 0.5),
        ("2024-02-01", 0, 0, 0, 0, 2, 0),
        ("2024-03-01", 1, 0, 0, 1, 0, None),
    ]


def test_retention_cohorts(run):
    assert run("retention_cohorts", RIDER_RETENTION_TRIPS) == [
        ("2023-12-01", 0, 2, 2, 1),
        ("2023-12-01", 1, 2, 1, 0.5),
        ("2023-12-01", 2, 2, 0, 0),
        ("2023-12-01", 3, 2, 1, 0.5),
        ("2024-01-01", 0, 1, 1, 1),
        ("2024-01-01", 1, 1, 0, 0),
        ("2024-01-01", 2, 1, 0, 0),
    ]


def test_spending_trends(run):
    assert run(
        "spending_trends",
        [*RIDER_RETENTION_TRIPS, make_ride(rider=3, day="2024-01-02", fare="-2.50")],
    ) == [
        (1, "2023-12-01", 2, "4.00", None, "4.00"),
        (1, "2024-01-01", 1, "2.00", "-2.00", "6.00"),
        (2, "2023-12-01", 1, "2.00", None, "2.00"),
        (2, "2024-01-01", 0, "0.00", "-2.00", "2.00"),
        (2, "2024-02-01", 0, "0.00", "0.00", "2.00"),
        (2, "2024-03-01", 1, "2.00", "2.00", "4.00"),
        (3, "2024-01-01", 2, "-0.50", None, "-0.50"),
    ]


def test_nearby_stations(run):
    equator_stations = [
        (1, "0", "0"),
        (2, "0", "0"),
        (3, "0.0036", "0"),
        (4, "-0.0037", "0"),
    ]
    antimeridian_and_polar_stations = [
        (5, "0", "179.999"),
        (6, "0", "-179.999"),
        (7, "89.999", "0"),
        (8, "89.999", "180"),
    ]
    stations = make_records(
        STATION_COLUMNS,
        *equator_stations,
        *antimeridian_and_polar_stations,
        (9, "90.001", "0"),
        (10, "0", None),
    )
    assert run("nearby_stations", tables={STATIONS: stations}) == [
        (1, 2, 0),
        (1, 3, approx_miles(0.0036)),
        (2, 3, approx_miles(0.0036)),
        (5, 6, approx_miles(0.002)),
        (7, 8, approx_miles(0.002)),
    ]


def test_origin_destination_flows(run):
    trips = [
        make_ride(),
        make_ride(),
        make_ride(rider=2, fare="-0.50"),
        make_ride(1, 3),
        make_ride(2, 1),
        make_ride(1, 1),
        make_ride(1, None),
    ]
    assert run("origin_destination_flows", trips) == [
        (1, 2, 3, 2, "3.50", 1, 0.75),
        (1, 3, 1, 1, "2.00", 0, 0.25),
        (2, 1, 1, 1, "2.00", 3, 1),
    ]


def test_payment_mix(run):
    in_window_trips = [
        make_ride(payment_method=method) for method in (None, "", " card")
    ]
    boundary_trips = [
        make_ride(day=f"2024-{day}", payment_method="card")
        for day in ("02-23", "02-24", "08-24", "08-25")
    ]
    assert run("payment_mix", in_window_trips + boundary_trips) == [
        (None, 1, "2.00", 0.2),
        ("", 1, "2.00", 0.2),
        (" card", 1, "2.00", 0.2),
        ("card", 2, "4.00", 0.4),
    ]


def test_popular_routes(run):
    routes = [
        {"route_id": route, "route_name": "Loop", "mode_id": 1 if route < 13 else 9}
        for route in range(1, 14)
    ]
    trips = [make_ride(route=route) for route in (*range(1, 14), 12, 12, 12, 12)] + [
        make_ride(route=11, day="2024-07-31")
    ]
    assert run("popular_routes", trips, {ROUTES: routes}) == [
        ("2024-07-01", 1, 1, 11, "Loop", 1, "2.00", 1),
        ("2024-08-01", 1, 1, 12, "Loop", 5, "10.00", 0.3125),
        *(
            ("2024-08-01", 1, route + 1, route, "Loop", 1, "2.00", 0.0625)
            for route in range(1, 10)
        ),
    ]


def test_recording_delays(run):
    creation_times = [
        None,
        "2023-11-30 10:00",
        "2023-12-31 23:59",
        "2024-01-01 00:00",
        "2025-02-01 00:00",
    ]
    assert run(
        "recording_delays",
        [
            make_ride(day="2023-12-31", created_at=timestamp)
            for timestamp in creation_times
        ],
    ) == [
        ("2023-12-01", None, 1, "2.00"),
        ("2023-12-01", 0, 2, "4.00"),
        ("2023-12-01", 1, 1, "2.00"),
        ("2023-12-01", 14, 1, "2.00"),
    ]


def test_rider_identifiers(run):
    assert run(
        "rider_identifiers",
        tables={USERS: make_records("user_id", (0,), (42,), (1234,), (12345,))},
    ) == [
        (0, "user_0", "user0@riders.example", "555-000000"),
        (42, "user_42", "user42@riders.example", "555-004200"),
        (1234, "user_1234", "user1234@riders.example", "555-123400"),
        (12345, "user_12345", "user12345@riders.example", "555-123400"),
    ]


def test_route_closure_impact(run):
    stations_by_route = {
        1: [1, 2, 3],
        2: [3, 4],
        3: [4, 2],
        4: [2, 3],
        5: [4, 5],
        6: [8, 9],
        7: [7],
    }
    stops = make_records(
        ROUTE_STATION_COLUMNS,
        *(
            (route, station, 0)
            for route in stations_by_route
            for station in stations_by_route[route]
        ),
    )
    trips = [
        make_ride(1, 5),
        make_ride(5, 1, route=9),
        make_ride(1, 2, rider=2, fare="-0.50"),
        make_ride(3, 4),
        make_ride(2, 3),
    ]
    assert run(
        "route_closure_impact",
        [*trips, make_ride(1, 8), make_ride(5, 5), make_ride(5, None)],
        {ROUTE_STATIONS: stops},
    ) == [
        (1, 3, 1, 3, 2, "3.50", 0),
        (2, 2, 0, 0, 0, "0.00", 1),
        (3, 2, 0, 0, 0, "0.00", 0),
        (4, 2, 0, 0, 0, "0.00", 0),
        (5, 2, 1, 2, 1, "4.00", 0),
        (6, 2, 2, 0, 0, "0.00", 0),
        (7, 1, 1, 0, 0, "0.00", 0),
    ]


def test_route_heatmap(run):
    trips = [
        make_ride(at="00:00", day="2024-02-24"),
        make_ride(at="23:59", day="2025-01-01"),
        make_ride(),
        make_ride(at="08:59"),
    ]
    cells = run("route_heatmap", [*trips, make_ride(route=2, day="2024-02-23")])
    assert [cell[:3] for cell in cells] == [
        (1, day_type, hour) for day_type in ("Weekday", "Weekend") for hour in range(24)
    ]
    assert [cell for cell in cells if cell[3:] != (0, "0.00", 0)] == [
        (1, "Weekday", 8, 2, "4.00", 0.5),
        (1, "Weekday", 23, 1, "2.00", 0.25),
        (1, "Weekend", 0, 1, "2.00", 0.25),
    ]


IRREGULAR_ROUTE_TABLES = {
    ROUTE_STATIONS: make_records(
        ROUTE_STATION_COLUMNS, (1, 3, -5), (1, 9, 10), (1, 2, 10), (1, 1, 40), (2, 1, 7)
    ),
    STATIONS: make_records(
        f"{STATION_COLUMNS} station_name",
        (1, "1", "5", "Quay"),
        (2, "99", None, "Lost"),
        (3, "3", "5", "Hill"),
    ),
}


def test_route_itineraries(run):
    assert run("route_itineraries", tables=IRREGULAR_ROUTE_TABLES) == [
        (1, 1, 40, 4, "Quay", "1.00000000", "5.00000000", None),
        (1, 2, 10, 2, "Lost", "99.00000000", None, 9),
        (1, 3, -5, 1, "Hill", "3.00000000", "5.00000000", 2),
        (1, 9, 10, 3, None, None, None, 1),
        (2, 1, 7, 1, "Quay", "1.00000000", "5.00000000", None),
    ]


def test_route_map(run):
    assert run(
        "route_map",
        [make_ride(), make_ride(), make_ride(route=3)],
        IRREGULAR_ROUTE_TABLES,
    )[:3] == [
        (1, "Loop", [3, 1], [3, 1], [5, 5], approx_miles(2), 2),
        (2, "Cross", [1], [1], [5], 0, 0),
        (3, "Loop", [], [], [], 0, 1),
    ]


def test_route_transfers(run):
    next_start_by_rider = {1: "08:10", 2: "08:40", 3: "08:40:00.000001", 4: "08:09:59"}
    trips = [make_ride(until="08:10", rider=rider) for rider in next_start_by_rider]
    trips += [
        make_ride(2, 3, start_time, rider=rider, route=2)
        for rider, start_time in next_start_by_rider.items()
    ]
    trips += [make_ride(at="12:00", until="12:00"), make_ride(2, 3, "12:00", route=2)]
    for rider, (end_time, origin, route) in enumerate(
        [(None, 2, 2), ("08:10", 3, 2), ("08:10", 2, 1)], start=5
    ):
        trips += [
            make_ride(until=end_time, rider=rider),
            make_ride(origin, 1, "08:15", rider=rider, route=route),
        ]
    assert run("route_transfers", trips) == [(2, 1, 2, 3, 2, 600)]


def test_segment_mix(run):
    trips = (
        [make_ride()] * 101
        + [make_ride(rider=2, fare="0.00")] * 11
        + [make_ride(rider=3, fare="-0.20")] * 10
        + [make_ride(rider=9)]
    )
    assert run("segment_mix", trips) == [
        ("Heavy User", 1, 101, "202.00", 0.25, 1.01),
        ("Light User", 2, 10, "-2.00", 0.5, -0.01),
        ("Occasional User", 1, 11, "0.00", 0.25, 0),
    ]


def test_station_activity_in_area(run):
    station_rows = [
        (1, "40.02", "-100"),
        (2, "1", "100"),
        (3, "40.02000001", "0"),
        (4, "-0.00000001", "0"),
        (5, "1", None),
    ]
    trips = [make_ride(), make_ride(fare="-0.50"), make_ride(3), make_ride(None)]
    assert run(
        "station_activity_in_area",
        trips,
        {STATIONS: make_records(STATION_COLUMNS, *station_rows)},
    ) == [
        (1, None, "40.02000000", "-100.00000000", 2, "1.50"),
        (2, None, "1.00000000", "100.00000000", 0, "0.00"),
    ]


def test_travel_times(run):
    morning_trips = [
        make_ride(at="07:00", until=f"07:{minute:02d}:00.9") for minute in range(1, 11)
    ]
    boundary_trips = [
        make_ride(at="19:59:59", until="19:59:59.5"),
        make_ride(at="20:00", until="23:00"),
    ]
    excluded_trips = [
        make_ride(),
        make_ride(until="08:00"),
        make_ride(until="07:00"),
        *(make_ride(1, destination, until="09:00") for destination in (1, None)),
    ]
    assert run("travel_times", morning_trips + boundary_trips + excluded_trips) == [
        (1, 1, 2, "Evening Rush", 1, 0, 0),
        (1, 1, 2, "Morning Rush", 10, 300, 540),
        (1, 1, 2, "Off Peak", 1, 10800, 10800),
    ]


def test_trip_feed_violations(run):
    valid_message = make_message(
        1, 20, fare_paid="-9999.994", start_time=None, omitted="trip_date start_time"
    )
    messages = [
        *[valid_message] * 2,
        make_message(2, 1, trip_status="Completed", payment_method="é" * 20),
        make_message(3, 21, fare_paid="9999.995", payment_method="é" * 21),
        make_message(4, 21, user_id=9, end_station_id=9),
        *(make_message(feed_id, None, trip_date=None) for feed_id in (5, 6)),
    ]
    assert run("trip_feed_violations", [make_ride()], {TRIP_FEED: messages}) == [
        (2, "domain", "trip_status"),
        (2, "unique", "trip_id"),
        (3, "bounds", "fare_paid"),
        (3, "bounds", "payment_method"),
        (3, "unique", "trip_id"),
        (4, "foreign_key", "end_station_id"),
        (4, "foreign_key", "user_id"),
        (4, "unique", "trip_id"),
        *(
            (feed_id, "not_null", column)
            for feed_id in (5, 6)
            for column in ("trip_date", "trip_id")
        ),
    ]


def test_unfinished_trips(run):
    statuses = ["cancelled", "in_progress", "Cancelled", "completed", None]
    assert run(
        "unfinished_trips",
        [*(make_ride(trip_status=status) for status in statuses), make_ride(route=9)],
    ) == [
        (1, 5, "10.00", 1, 1, "4.00", 0.4),
        (9, 1, "2.00", 0, 0, "0.00", 0),
    ]
