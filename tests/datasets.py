"""Source tables for tests. All names, addresses and malformed records are synthetic."""

import json
import random
from datetime import datetime, timedelta

from fareline.sources.schemas import (
    MODES,
    ROUTE_FEED,
    ROUTE_STATIONS,
    ROUTES,
    STATION_FEED,
    STATIONS,
    STOP_FEED,
    TRIP_FEED,
    TRIPS,
    USER_FEED,
    USERS,
    Schema,
)
from tests.builders import make_records

Tables = dict[Schema, list[dict]]


def _make_riders(ids: list[int]) -> list[dict]:
    return [
        {
            "user_id": i,
            "username": f"rider{i}",
            "email": f"rider{i}@mail.example",
            "registration_date": "2023-01-01",
        }
        for i in ids
    ]


def small_tables() -> Tables:
    """Build an eight-trip dataset for checking reports by hand. Trip 2 is deliberately dated months after its start."""
    routes = make_records(
        "route_id route_name mode_id distance_miles",
        (1, "Loop", 1, "4.00"),
        (2, "Cross", 2, "30.00"),
        (3, "Loop", 2, "0.00"),
        (4, "Harbour", 3, "2.00"),
        (5, "Orphan", None, "1.00"),
    )
    return {
        MODES: make_records(
            "mode_id mode_name base_fare fare_per_mile",
            (1, "Tram", "2.00", "0.10"),
            (2, "Metro", "3.00", "0.50"),
            (3, "Boat", "5.00", None),
        ),
        STATIONS: make_records(
            "station_id station_name", (1, "Quay"), (2, "Market"), (3, "Hill")
        ),
        ROUTES: [
            route | {"start_location": "here", "end_location": "there"}
            for route in routes
        ],
        ROUTE_STATIONS: make_records(
            "route_id station_id stop_order",
            (1, 1, 10),
            (1, 2, 20),
            (4, 2, 1),
            (4, 3, 1),
        ),
        USERS: _make_riders([1, 2, 3, 4]),
        TRIPS: make_records(
            "trip_id user_id route_id start_station_id end_station_id trip_date start_time fare_paid "
            "distance_traveled trip_status",
            (
                1,
                1,
                1,
                1,
                2,
                "2024-08-04",
                "2024-08-04 07:00:00",
                "2.00",
                "1.00",
                "completed",
            ),
            (
                2,
                1,
                2,
                2,
                1,
                "2024-08-05",
                "2024-06-01 09:59:59",
                "3.00",
                None,
                "completed",
            ),
            (
                3,
                1,
                2,
                1,
                3,
                "2024-08-31",
                "2024-08-31 10:00:00",
                "7.00",
                "5.00",
                "cancelled",
            ),
            (
                4,
                1,
                1,
                None,
                2,
                "2024-02-29",
                "2024-02-29 19:59:59",
                "2.50",
                "2.00",
                "completed",
            ),
            (
                5,
                2,
                3,
                3,
                None,
                "2024-02-28",
                "2024-02-28 20:00:00",
                "4.00",
                "3.00",
                "completed",
            ),
            (
                6,
                2,
                1,
                1,
                2,
                "2023-08-30",
                "2023-08-30 06:59:59",
                "2.25",
                None,
                "completed",
            ),
            (
                7,
                2,
                1,
                2,
                1,
                "2023-07-31",
                "2023-07-31 17:00:00",
                "2.75",
                "4.00",
                "completed",
            ),
            (
                8,
                3,
                5,
                1,
                2,
                "2024-08-10",
                "2024-08-10 12:00:00",
                "1.00",
                "1.00",
                "in_progress",
            ),
        ),
    }


def edge_case_tables(seed: int) -> Tables:
    """Generate random tables that satisfy only their unique key and not-null constraints.

    The data includes orphaned foreign keys, negative IDs, ties, boundary values, timestamps in a DST gap,
    polar coordinates, and skew from one rider with a third of the trips.
    """
    rng = random.Random(seed)
    tables = _edge_case_network(rng)
    riders = _make_riders([*_RIDERS, 12345])
    tables[USERS] = [
        rider | {"preferred_payment_method": rng.choice(_PAYMENTS)} for rider in riders
    ]
    tables[TRIPS] = _edge_case_trips(rng, rng.sample(range(-50, 2000), 900))
    feeds = {TRIP_FEED: _edge_case_trip_feed(rng), **_edge_case_dimension_feeds(rng)}
    for feed, messages in feeds.items():
        messages_with_ids = [
            message | {"feed_id": 3 * i - 7} for i, message in enumerate(messages)
        ]
        tables[feed] = messages_with_ids + rng.choices(messages_with_ids, k=15)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


_RIDERS = list(range(-2, 22))
_ROUTES = list(range(-2, 14))
_STATIONS = list(range(-3, 24))
_PAYMENTS = ["card", "card", "mobile", "Card", " card", "", "móvil", None]
_FARES = [
    "2.00",
    "2.01",
    "2.01",
    "0.00",
    "-2.00",
    "-2.01",
    "0.35",
    "15.00",
    "15.01",
    "9999.99",
]
_COORDINATES = [
    ("0", "0"),
    ("0", "0.0036"),
    ("0", "0.0037"),
    ("90", "10"),
    ("89.999", "-170"),
    ("-5", "180"),
    ("-5", "-179.999"),
    ("40.02", "100"),
    ("40.02000001", "-100"),
    ("99", "0"),
    ("1", None),
    (None, None),
]


def _edge_case_network(rng: random.Random) -> Tables:
    pick = rng.choice
    modes = make_records(
        "mode_id mode_name base_fare fare_per_mile",
        (0, "Metro", "2.01", "0.15"),
        (1, "Tramway", "0.00", "0.00"),
        (2, "Metro", "20.00", "-0.50"),
        (3, "Éole", "1.00", None),
        (4, "metro", "2.00", "99.99"),
    )
    stations = [
        {
            "station_id": i,
            "station_name": pick(["Quay", ' "Hill", top ', "", "a\r\nb"]),
            "city": pick(["Ox", "", None]),
        }
        | dict(zip(("latitude", "longitude"), _COORDINATES[i % len(_COORDINATES)]))
        for i in _STATIONS
    ]
    routes = [
        {
            "route_id": i,
            "route_name": pick(["Red Line", "red line", "Service 1", "", "Line\n2"]),
            "mode_id": pick([0, 0, 0, 1, 1, 2, 3, 4, 99, None]),
            "start_location": "",
            "end_location": "",
            "distance_miles": pick(["0.00", "0.10", "3.30", "-1.00", "9999.99", None]),
            "estimated_duration_minutes": pick([0, 45, -5, None]),
        }
        for i in _ROUTES
    ]
    stops = [
        {
            "route_id": route_id,
            "station_id": station_id,
            "stop_order": pick([-1, 0, 10, 10, 20]),
        }
        for route_id in _ROUTES[1:] + [77]
        for station_id in _stations_near(rng, route_id, pick([1, 3, 6]))
    ]
    return {MODES: modes, STATIONS: stations, ROUTES: routes, ROUTE_STATIONS: stops}


def _stations_near(rng: random.Random, route_id: int, count: int) -> list[int]:
    """Sample station IDs for a route.

    Routes with IDs below 8 share a hub in one town; the rest serve a second town. Stations 88 and 99 do not exist.
    """
    if route_id < 8:
        return [0, *rng.sample([-3, -1, 1, 2, 3, 4, 5, 6, 88], count - 1)]
    return rng.sample([*range(10, 20), 99], count)


def _edge_case_trips(rng: random.Random, ids: list[int]) -> list[dict]:
    pick = rng.choice
    days = [
        "2023-07-31",
        "2023-08-23",
        "2023-08-24",
        "2023-09-29",
        "2023-09-30",
        "2023-11-05",
        "2024-01-01",
    ]
    days += [
        "2024-02-23",
        "2024-02-24",
        "2024-03-10",
        "2024-06-30",
        "2024-08-05",
        "2024-08-24",
        "2024-08-25",
    ]
    gap_seconds = [
        0,
        0,
        0.5,
        119.999999,
        120,
        120.000001,
        600,
        1800,
        1800.000001,
        30000,
    ]
    trips: list[dict] = []
    for trip_id in ids:
        user_id = pick(_RIDERS[:8] + _RIDERS + [555]) if rng.random() > 1 / 3 else 1
        route_id = pick(_ROUTES[:-1] + [0, 0, 0, 66])
        start_station, end_station = rng.sample(_stations_near(rng, route_id, 4), 2)
        start = datetime.fromisoformat(pick(days)) + timedelta(
            hours=pick([0, 1.5, 2.5, 7, 7, 9.99, 10, 17, 20, 23.9])
        )
        if trips and rng.random() < 0.5:
            prev_trip = trips[-1]
            user_id = prev_trip["user_id"]
            start = pick(
                [prev_trip["start_time"], prev_trip["end_time"] or start]
            ) + timedelta(seconds=pick(gap_seconds))
            route_id, start_station, end_station = pick(
                [
                    (
                        prev_trip["route_id"],
                        prev_trip["start_station_id"],
                        prev_trip["end_station_id"],
                    ),
                    (
                        route_id,
                        prev_trip["end_station_id"],
                        prev_trip["start_station_id"],
                    ),
                ]
            )
        duration = pick([-60, 0, 0.4, 60, 60, 120.9, 180, 900, 4000, None])
        trips.append(
            {
                "trip_id": trip_id,
                "user_id": user_id,
                "route_id": route_id,
                "start_station_id": pick([start_station] * 12 + [None]),
                "end_station_id": pick([end_station] * 12 + [start_station, None]),
                "trip_date": start.date()
                + timedelta(days=pick([0] * 12 + [-1, 2, 70])),
                "start_time": start,
                "end_time": (
                    None if duration is None else start + timedelta(seconds=duration)
                ),
                "fare_paid": pick(_FARES),
                "payment_method": pick(_PAYMENTS),
                "trip_status": pick(["completed", "cancelled", "in_progress", None]),
                "distance_traveled": pick(
                    ["0.00", "0.10", "1.70", "-3.00", "9999.99", None]
                ),
                "created_at": pick(
                    [start, None, "2024-07-15 00:00", "2024-08-20 00:00"]
                ),
            }
        )
    return trips


def _edge_case_trip_feed(rng: random.Random) -> list[dict]:
    """Generate small batches with overlapping trip IDs, so that key conflicts chain across batches."""
    pick = rng.choice
    edge_cases = [
        {"trip_id": None},
        {"trip_id": pick(range(2000))},
        {"user_id": 555},
        {"route_id": None},
        {"end_station_id": 88},
        {"trip_date": None, "start_time": None, "omitted": ["trip_date", "start_time"]},
        {"trip_date": None, "omitted": None},
        {
            "payment_method": None,
            "trip_status": None,
            "omitted": [None, "payment_method"],
        },
        {
            "trip_status": "cancelled",
            "fare_paid": None,
            "omitted": ["trip_status", "fare_paid"],
        },
        {"trip_status": "completed "},
        {"trip_status": "x" * 21},
        {"payment_method": "🚋" * 20},
        {"payment_method": "🚋" * 21},
        {"fare_paid": "9999.994", "distance_traveled": "-0.005"},
        {"fare_paid": "-9999.995"},
        {"distance_traveled": "999999999.999"},
    ]
    messages = []
    for i, trip in enumerate(
        _edge_case_trips(rng, [3000 + n // 2 + pick(range(8)) for n in range(240)])
    ):
        valid_fks = {
            "user_id": pick(_RIDERS),
            "route_id": pick(_ROUTES),
            "start_station_id": 0,
            "end_station_id": None,
        }
        received_at = pick(["2024-03-10 02:30", "2024-09-30"])
        metadata = {
            "batch_id": i // 2 + pick([0, 0, 0, -9]),
            "received_at": received_at,
        }
        del trip["created_at"]
        messages.append(
            trip
            | valid_fks
            | metadata
            | (edge_cases[i // 5 % len(edge_cases)] if i % 5 == 0 else {})
        )
    return messages


def _edge_case_dimension_feeds(rng: random.Random) -> Tables:
    pick = rng.choice
    user_edge_cases = [
        {"registration_date": None},
        {"registration_date": "2024-02-29", "date_of_birth": "1500-03-01"},
        {"date_of_birth": "2023-02-29"},
        {"date_of_birth": "1990-1-1"},
        {"registration_date": "2024-01-01 "},
        {"status": None, "preferred_payment_method": None, "user_id": "5"},
        {"status": "Active"},
        {"Status": "lost", "phone": "🚋" * 15},
        {"phone": "0" * 16},
        {"username": ""},
        {"username": "rider1"},
        {"email": None},
        *[{}] * 8,
    ]
    user_payloads = [
        json.dumps(
            {
                "username": f"new{pick(range(70))}",
                "email": f"{pick(range(70))}@mail.example",
            }
            | overrides
        )
        for overrides in user_edge_cases * 3
    ]
    valid = '{"username": "cut", "email": "cut@mail.example"}'
    user_payloads += [
        None,
        "",
        "null",
        valid[:-1],
        f"[{valid}]",
        valid + valid,
        f"{valid},{{}}",
        valid.replace('"', "'"),
    ]
    station_payloads = [
        "Plain,1.5,-2,1 Lane,Ox,Fen,007",
        '" A, ""b""\r\nc ",,"",,"",,',
        "#1,99.999999994,-999.999999994,\\,,,",
        "Tie,0.000000005,-.000000005,,,,\r\n",
        "Over,99.999999995,0,,,,",
        "Spaced, 1,2,,,,",
        "Word,NaN,2,,,,",
        'Stray"quote,1,2,,,,',
        '"Open,1,2,,,,',
        '"Closed"early,1,2,,,,',
        "Two,1,2,,,,\nRows,1,2,,,,",
        "Short,1,2,,,",
        "Long,1,2,,,,,",
        '"",1,2,,,,',
        "🚋" * 100 + ",,,,,,",
        "Zip,,,,,,12345678901",
        "station_name,latitude,longitude,address,city,state,zip_code",
        "",
        None,
    ]
    routes = [
        {
            "route_name": pick(["", "Red Line", "é" * 100] * 3 + ["é" * 101, None]),
            "mode_id": pick([0, 1, 4, None, 99]),
            "start_location": pick([" a "] * 9 + [None]),
            "end_location": "",
            "distance_miles": pick(["1.005", "-1.005", "9999.994", "-9999.995", None]),
            "status": pick(["maintenance", None, None, None, "ACTIVE"]),
            "omitted": pick([None, [], ["status"], ["status", "route_name", None]]),
        }
        for _ in range(60)
    ]
    stops = [
        {
            "route_id": pick([0, 1, 9] * 3 + [77, None]),
            "station_id": pick([0, 1, 2, 7, 8, 88, None]),
            "stop_order": pick([-1, 5, 5, 5, None]),
        }
        for _ in range(60)
    ]
    return {
        USER_FEED: [
            {"received_at": "2024-09-01 23:59:59", "payload": payload}
            for payload in user_payloads
        ],
        STATION_FEED: [{"payload": payload} for payload in station_payloads],
        ROUTE_FEED: routes,
        STOP_FEED: stops,
    }
