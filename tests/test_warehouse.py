"""Tests for warehouse builds, loads and retention, including failure recovery and idempotency."""

import json
from datetime import date, datetime

import pytest

from fareline.plans.dashboards import user_dashboard
from fareline.plans.reports import monthly_user_spending, route_optimization
from fareline.plans.summaries import (
    merge_summaries,
    route_totals,
    summarize_rider_months,
    summarize_routes,
)
from fareline.quality.reconciliation import find_stale_summaries
from fareline.quality.violations import constraint_audit, list_summary_violations
from fareline.sources.files import Location
from fareline.sources.schemas import (
    BASE_TABLES,
    MODES,
    ROUTE_FEED,
    ROUTES,
    STATION_FEED,
    STOP_FEED,
    TRIP_FEED,
    TRIPS,
    USER_FEED,
    USERS,
)
from fareline.sources.store import Store, Table
from fareline.sources.tables import read_table, read_tables
from fareline.warehouse.batches import add_trip_batches
from fareline.warehouse.build import (
    TRIP_TOTAL_EXPRS,
    build_warehouse,
    open_warehouse,
    compute_table_stats,
)
from fareline.warehouse.dimensions import add_routes, add_stations, add_stops, add_users
from fareline.warehouse.ingest import add_trips, reload_trips
from fareline.warehouse.inserts import ConstraintError, insert_into
from fareline.warehouse.intake import release_quarantine
from fareline.warehouse.layout import ROUTE_TOTALS
from fareline.warehouse.publishing import serve_report
from fareline.warehouse.summaries import merge_batch
from fareline.warehouse.upkeep import RefreshReport, compact, purge_expired, refresh
from fareline.warehouse.voiding import remove_trips
from tests.builders import (
    to_dataframe,
    make_message,
    make_records,
    sorted_values,
    make_trip,
    values,
    write_source,
)
from tests.comparison import assert_same_result
from tests.datasets import small_tables

AS_OF = date(2024, 8, 31)
INITIAL_TABLE_STATS = [
    ("route_analytics", 4, 8, "24.50"),
    ("trips", 8, 8, "24.50"),
    ("user_monthly_summaries", 6, 8, "24.50"),
]


@pytest.fixture
def warehouse(spark, small_dir, tmp_path):
    return open_warehouse(spark, small_dir, str(tmp_path), as_of=date(2024, 8, 24))


def collect_table_stats(store):
    return sorted_values(compute_table_stats(store.snapshot(), TRIP_TOTAL_EXPRS))


def collect_stale_rows(store):
    return sorted_values(
        find_stale_summaries(
            *map(store.read, ("user_monthly_summaries", "route_analytics", "trips"))
        )
    )


def reasons(store, feed):
    return dict(values(store.read(f"{feed.name}_quarantine"), "feed_id", "reasons"))


def counts(report):
    return report.accepted, report.rejected


def stopped(*_):
    raise OSError("stopped")


def test_build_reports_violations_without_dropping_rows(spark, tmp_path):
    tables = small_tables()
    tables[USERS].append(
        tables[USERS][0] | {"user_id": 5, "username": "x" * 51, "status": "lost"}
    )
    tables[TRIPS] += [
        make_trip(8, user_id=77),
        make_trip(9, user_id=77, fare_paid=None),
        make_trip(10, trip_date=None),
    ]
    source = write_source(tmp_path, tables)
    target = str(tmp_path / "warehouse")
    first_result = sorted_values(build_warehouse(spark, source, target, AS_OF))

    store = Store(spark, target)
    assert sorted_values(store.read("source_violations")) == [
        ("trips", "foreign_key", "user_id", "77", 2),
        ("trips", "not_null", "fare_paid", "9", 1),
        ("trips", "not_null", "trip_date", "10", 1),
        ("trips", "unique", "trip_id", "8", 2),
        ("users", "bounds", "username", "5", 1),
        ("users", "domain", "status", "5", 1),
        ("users", "unique", "email", "rider1@mail.example", 2),
    ]
    violation_counts = {
        row[:3]: row.violating_rows for row in constraint_audit(spark, source).collect()
    }
    assert (
        violation_counts["trips", "unique", "trip_id"],
        violation_counts["routes", "foreign_key", "mode_id"],
    ) == (2, 0)
    assert sum(violation_counts.values()) == 10
    for schema in BASE_TABLES:
        assert_same_result(
            store.read(schema.name), read_table(spark, source, schema).toArrow()
        )
    assert values(spark.sql("SELECT month, total_trips FROM revenue_trends")) == [
        ("2024-02-01", 1),
        ("2024-08-01", 6),
    ]
    assert values(spark.sql("SELECT favorite_route FROM user_dashboard(3)")) == [
        ("Orphan",)
    ]
    assert sorted_values(build_warehouse(spark, source, target, AS_OF)) == first_result


def test_ingest_applies_defaults_quarantines_invalid_rows_and_updates_summaries(
    spark, warehouse
):
    messages = [
        make_message(
            1,
            20,
            start_time=None,
            omitted="trip_date start_time payment_method",
            fare_paid="1.005",
        ),
        make_message(2, 21, start_time="2024-02-01 09:10", route_id=2),
        make_message(3, 22, start_time="2024-02-02 09:20", route_id=2),
        make_message(4, 23, user_id=99, trip_status="lost"),
        make_message(5, 21),
        make_message(6, 8),
    ]
    assert counts(
        add_trips(warehouse, to_dataframe(spark, TRIP_FEED, messages + messages[:2]))
    ) == (3, 3)

    defaulted_df = warehouse.read("trips").filter("trip_id = 20")
    assert values(
        defaulted_df,
        "trip_date",
        "start_time",
        "fare_paid",
        "payment_method",
        "trip_status",
    ) == [("2024-09-02", "2024-09-02 10:00:00", "1.01", "card", None)]
    assert reasons(warehouse, TRIP_FEED) == {
        4: ["domain:trip_status", "foreign_key:user_id"],
        5: ["unique:trip_id"],
        6: ["unique:trip_id"],
    }
    assert collect_stale_rows(warehouse) == []
    monthly_df = warehouse.read("user_monthly_summaries").filter("user_id = 1")
    assert sorted_values(
        monthly_df, "month", "avg_trip_cost", "most_used_mode", "last_updated"
    ) == [
        (2, "2.17", "Metro", "2024-09-02 10:00:00"),
        (8, "4.00", "Metro", "2024-08-24 00:00:00"),
        (9, "1.01", "Tram", "2024-09-02 10:00:00"),
    ]


@pytest.mark.parametrize("load", [add_trips, add_trip_batches, reload_trips])
def test_failed_load_commits_nothing_and_can_be_retried(
    spark, monkeypatch, warehouse, load
):
    feed_df = to_dataframe(
        spark, TRIP_FEED, [make_message(1, 20), make_message(2, None)]
    )
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(Location, "create_text", stopped)
        load(warehouse, feed_df)
    assert collect_table_stats(warehouse) == INITIAL_TABLE_STATS
    assert counts(load(warehouse, feed_df)) == (1, 1)
    assert collect_stale_rows(warehouse) == []


def test_every_message_is_either_accepted_or_quarantined(spark, awkward_dir):
    store = open_warehouse(spark, awkward_dir)
    feed_df = read_table(spark, awkward_dir, TRIP_FEED)
    add_trips(store, feed_df)
    accepted, rejected = (
        values(store.read(f"trip_feed_{name}"), "feed_id")
        for name in ("receipts", "quarantine")
    )
    assert sorted(accepted + rejected) == sorted(set(values(feed_df, "feed_id")))
    assert collect_stale_rows(store) == []


def test_refresh_joins_feed_to_users_once(spark, materialized_plans, warehouse):
    refresh(
        warehouse,
        to_dataframe(spark, TRIP_FEED, [make_message(1, 20), make_message(2, 8)]),
        AS_OF,
    )
    assert "".join(materialized_plans).count("Join [user_id") == 1


def test_refresh_handles_null_and_duplicate_ids(spark, warehouse):
    # Synthetic errors: a null trip_id, an existing trip_id, a trip whose first message is invalid, and a null feed_id.
    messages = [
        make_message(1, None),
        make_message(2, 8),
        make_message(3, 20, user_id=None),
        make_message(4, 20),
        make_message(5, 20),
    ]
    messages += [*messages, make_message(None, 21)]
    assert refresh(
        warehouse, to_dataframe(spark, TRIP_FEED, messages), AS_OF
    ) == RefreshReport(accepted=1, rejected=5, deleted=2)
    assert reasons(warehouse, TRIP_FEED) == {
        1: ["not_null:trip_id"],
        3: ["not_null:user_id"],
        **dict.fromkeys([2, 5, None], ["unique:trip_id"]),
    }


def test_replayed_feed_loads_only_new_messages(spark, warehouse):
    messages = [make_message(1, 20), make_message(2, None)]
    add_trips(warehouse, to_dataframe(spark, TRIP_FEED, messages))
    version = warehouse.version()
    assert counts(add_trips(warehouse, to_dataframe(spark, TRIP_FEED, messages))) == (
        0,
        0,
    )
    assert warehouse.version() == version
    assert counts(
        add_trips(
            warehouse, to_dataframe(spark, TRIP_FEED, [*messages, make_message(1, 21)])
        )
    ) == (1, 0)


def test_trip_released_from_quarantine_is_accepted_once_user_exists(
    spark, warehouse, tmp_path_factory
):
    release_path = str(tmp_path_factory.mktemp("released") / "trips")
    feed_df = to_dataframe(
        spark, TRIP_FEED, [make_message(1, 20, user_id=5, omitted="payment_method")]
    )
    assert counts(add_trips(warehouse, feed_df)) == (0, 1)
    insert_into(
        warehouse, USERS, spark.createDataFrame([SIGN_UP]), datetime(2024, 9, 3)
    )
    release_quarantine(warehouse, TRIP_FEED, release_path)
    assert counts(add_trips(warehouse, spark.read.parquet(release_path))) == (1, 0)
    assert counts(add_trips(warehouse, feed_df)) == (0, 0)

    snapshot_before = warehouse.snapshot()
    compact(warehouse)
    assert len(warehouse.read("users").inputFiles()) == 1
    for name in ("users", "trips", "trip_feed_receipts"):
        assert_same_result(warehouse.read(name), snapshot_before.read(name).toArrow())


def test_invalid_batch_is_rejected_atomically_without_blocking_later_batches(
    spark, warehouse
):
    batches = {
        1: [20, 21],
        2: [21, 22],
        3: [22, 23],
        4: [24, None],
        5: [24],
        6: [25, 25],
        7: [26, 8],
    }
    messages = [
        make_message(10 * batch_id + i, trip_id, batch_id=batch_id)
        for batch_id, trip_ids in batches.items()
        for i, trip_id in enumerate(trip_ids)
    ]
    assert counts(
        add_trip_batches(warehouse, to_dataframe(spark, TRIP_FEED, messages))
    ) == (5, 8)
    assert sorted_values(warehouse.read("trips").filter("trip_id > 8"), "trip_id") == [
        (i,) for i in range(20, 25)
    ]
    assert reasons(warehouse, TRIP_FEED) == {
        **dict.fromkeys([20, 60, 61, 71], ["unique:trip_id"]),
        **dict.fromkeys([21, 40, 70], ["batch:batch_id"]),
        41: ["not_null:trip_id"],
    }
    assert collect_stale_rows(warehouse) == []


def test_reload_allows_existing_ids_and_drops_months_missing_from_feed(
    spark, warehouse
):
    feed_df = to_dataframe(spark, TRIP_FEED, [make_message(1, 8)])
    assert counts(add_trips(warehouse, feed_df)) == (0, 1)
    assert counts(reload_trips(warehouse, feed_df)) == (1, 0)
    assert [row[1:] for row in collect_table_stats(warehouse)] == [(1, 1, "2.00")] * 3


def test_retention_purges_trips_by_day_and_summaries_by_month(warehouse):
    assert purge_expired(warehouse, date(2024, 8, 30)) == 1
    assert purge_expired(warehouse, AS_OF) == 1
    version = warehouse.version()
    assert purge_expired(warehouse, AS_OF) == 0
    assert warehouse.version() == version
    assert collect_stale_rows(warehouse) == [
        ("rider_month", 2, "2023-08", 1, 0, "2.25", "0.00"),
        ("route", 1, "all", 4, 2, "9.50", "4.50"),
    ]


def test_refresh_counts_expired_late_trip_once_across_retries(
    spark, monkeypatch, warehouse
):
    feed_df = to_dataframe(
        spark,
        TRIP_FEED,
        [
            make_message(1, 20),
            make_message(2, 21, start_time="2023-01-01 08:00"),
            make_message(3, None),
        ],
    )
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr("fareline.warehouse.upkeep.purge_expired", stopped)
        refresh(warehouse, feed_df, AS_OF)
    assert refresh(warehouse, feed_df, AS_OF) == RefreshReport(
        accepted=0, rejected=0, deleted=3
    )
    assert refresh(warehouse, feed_df, AS_OF) == RefreshReport(
        accepted=0, rejected=0, deleted=0
    )
    assert collect_table_stats(warehouse) == [
        ("route_analytics", 4, 10, "28.50"),
        ("trips", 7, 7, "21.50"),
        ("user_monthly_summaries", 5, 8, "23.75"),
    ]


# Synthetic messages for each feed: the first is valid and the rest are invalid.
SIGN_UP = {"username": "new", "email": "new@mail.example"}
SIGN_UP_PAYLOADS = [
    SIGN_UP,
    SIGN_UP | {"username": "rider1"},
    SIGN_UP | {"date_of_birth": "soon"},
]
ROUTE = {"route_name": "Loop", "start_location": "", "end_location": ""}
DIMENSION_LOAD_CASES = [
    (
        add_users,
        USER_FEED,
        [
            {"received_at": "2024-09-01", "payload": payload}
            for payload in [*map(json.dumps, SIGN_UP_PAYLOADS), "{"]
        ],
        ("users", 5),
        [
            ["unique:username", "unique:email"],
            ["format:date_of_birth"],
            ["format:payload"],
        ],
    ),
    (
        add_stations,
        STATION_FEED,
        make_records("payload", ("Pier,1,2,,,,",), (",north,2,,,,",), ("Pier,1,2",)),
        ("stations", 4),
        [["format:latitude", "not_null:station_name"], ["format:payload"]],
    ),
    (
        add_routes,
        ROUTE_FEED,
        [ROUTE, ROUTE | {"mode_id": 9, "distance_miles": "9999.995"}],
        ("routes", 6),
        [["bounds:distance_miles", "foreign_key:mode_id"]],
    ),
    (
        add_stops,
        STOP_FEED,
        make_records("route_id station_id stop_order", (1, 3, 5), (1, 3, 6), (1, 1, 7)),
        ("route_stations", 5),
        [["unique:route_id+station_id"]] * 2,
    ),
]


@pytest.mark.parametrize(
    ("add", "feed", "messages", "stored", "rejections"), DIMENSION_LOAD_CASES
)
def test_dimension_loads_append_and_quarantine_idempotently(
    spark, small_dir, tmp_path, add, feed, messages, stored, rejections
):
    store = open_warehouse(
        spark,
        small_dir,
        str(tmp_path),
        needs=[schema for schema in BASE_TABLES if schema is not TRIPS],
    )
    feed_df = to_dataframe(
        spark,
        feed,
        [row | {"feed_id": feed_id} for feed_id, row in enumerate(messages)],
    )
    assert counts(add(store, feed_df)) == (1, len(rejections))
    assert counts(add(store, feed_df)) == (0, 0)
    table_name, expected_count = stored
    assert store.read(table_name).count() == expected_count
    assert reasons(store, feed) == dict(enumerate(rejections, start=1))


def test_insert_assigns_ids_applies_defaults_and_updates_summaries(spark, warehouse):
    now = datetime(2024, 9, 3, 7, 30)
    modes_df = spark.sql(
        "VALUES ('Zeppelin', 9.995), ('Cable', 1) AS offered(mode_name, base_fare)"
    )
    assert insert_into(warehouse, MODES, modes_df, now) == 2
    assert sorted_values(
        warehouse.read(MODES.name), "mode_id", "mode_name", "base_fare"
    )[3:] == [
        (4, "Zeppelin", "10.00"),
        (5, "Cable", "1.00"),
    ]

    trip_df = spark.sql(
        "SELECT 4 AS user_id, 4 AS route_id, 5.5 AS fare_paid, CAST(NULL AS STRING) AS trip_status"
    )
    insert_into(warehouse, TRIPS, trip_df, now)
    inserted_df = warehouse.read("trips").filter("user_id = 4")
    assert values(
        inserted_df, "trip_id", "trip_date", "payment_method", "trip_status"
    ) == [(9, "2024-09-03", "card", None)]
    assert collect_stale_rows(warehouse) == []


def test_constraint_violation_rejects_entire_insert(spark, warehouse):
    trips_df = to_dataframe(
        spark,
        TRIPS,
        [make_trip(20), make_trip(20), make_trip(8), make_trip(21, route_id=99)],
    )
    with pytest.raises(ConstraintError) as exc_info:
        insert_into(warehouse, TRIPS, trips_df, datetime(2024, 9, 3))
    assert exc_info.value.reasons == {"unique:trip_id": 2, "foreign_key:route_id": 1}
    assert collect_table_stats(warehouse) == INITIAL_TABLE_STATS


def test_merged_summaries_match_full_rebuild(spark, awkward_dir):
    trips_df, routes_df, modes_df = read_tables(
        spark, awkward_dir, TRIPS, ROUTES, MODES
    )
    for summarize in (
        summarize_routes,
        lambda df: summarize_rider_months(df, routes_df, modes_df),
    ):
        merged_df = summarize(trips_df.filter("trip_id < 0"))
        for batch_filter in ("trip_id BETWEEN 0 AND 1900", "false", "trip_id > 1900"):
            merged_df = merge_summaries(
                merged_df, summarize(trips_df.filter(batch_filter))
            )
        assert merged_df.dtypes == summarize(trips_df).dtypes
        assert sorted(merged_df.collect()) == sorted(summarize(trips_df).collect())


def test_merge_batch_is_idempotent(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    totals_df = route_totals(to_dataframe(spark, TRIPS, [make_trip(1)]))
    merge_results = [
        merge_batch(
            store, ROUTE_TOTALS, totals_df, batch_id, datetime(2024, 1, batch_id)
        )
        for batch_id in (1, 2, 2, 1)
    ]
    assert merge_results == [True, True, False, False]
    assert values(store.read(ROUTE_TOTALS.name)) == [
        (1, 2, "4.00", "2024-01-02 00:00:00")
    ]


def test_late_trip_is_append_only_and_compaction_rewrites_only_its_partition(
    spark, warehouse
):
    def get_data_files():
        return {
            file
            for name in ("trips", "user_monthly_summaries")
            for file in warehouse.read(name).inputFiles()
        }

    compact(warehouse)
    files_before = get_data_files()
    report = add_trips(
        warehouse,
        to_dataframe(
            spark, TRIP_FEED, [make_message(1, 20, start_time="2024-02-01 09:10")]
        ),
    )
    assert files_before < get_data_files()
    for summary in ("user_monthly_summaries", "route_analytics"):
        assert values(
            warehouse.snapshot().read(summary, added_after=report.added_after),
            "total_trips",
        ) == [(1,)]

    compact(warehouse)
    assert files_before - get_data_files() == {
        file for file in files_before if "period=2024-02-01" in file
    }
    assert [len(warehouse.snapshot().segments[name]) for name in TRIP_TOTAL_EXPRS] == [
        4,
        4,
        1,
    ]
    assert collect_stale_rows(warehouse) == []


def test_retention_purges_old_receipts_and_defaults_to_current_date(spark, warehouse):
    add_trips(
        warehouse,
        to_dataframe(
            spark,
            TRIP_FEED,
            [make_message(1, 20), make_message(2, 21, received_at="2023-07-31 23:59")],
        ),
    )
    purge_expired(warehouse, AS_OF)
    assert values(warehouse.read("trip_feed_receipts"), "feed_id") == [(1,)]
    assert purge_expired(warehouse, months_to_keep=0) == 8


def test_remove_trips_updates_summaries_exactly_once(spark, monkeypatch, warehouse):
    trip_ids_df = spark.sql("VALUES 2, 3, 3, 8, 99 AS chosen(trip_id)")
    now = datetime(2024, 9, 1)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(Location, "create_text", stopped)
        remove_trips(warehouse, trip_ids_df, now)
    assert collect_table_stats(warehouse) == INITIAL_TABLE_STATS
    assert [remove_trips(warehouse, trip_ids_df, now) for _ in range(2)] == [3, 0]

    august_df = warehouse.read("user_monthly_summaries").filter(
        "year = 2024 AND month = 8"
    )
    assert sorted_values(
        august_df,
        "user_id",
        "total_trips",
        "avg_trip_cost",
        "most_used_mode",
        "last_updated",
    ) == [
        (1, 1, "2.00", "Tram", "2024-09-01 00:00:00"),
        (3, 0, "0.00", None, "2024-09-01 00:00:00"),
    ]
    route_stats = sorted_values(
        warehouse.read("route_analytics"), "route_id", "total_trips", "peak_usage_hour"
    )
    assert route_stats == [(1, 4, 6), (2, 0, None), (3, 1, 20), (5, 0, None)]
    assert collect_stale_rows(warehouse) == []


def test_stored_reports_are_served_after_purge_without_scanning_trips(
    spark, small_dir, warehouse
):
    purge_expired(warehouse, AS_OF)
    version = warehouse.version()
    for query in (monthly_user_spending, route_optimization):
        report_df = serve_report(warehouse, query.__name__)
        assert values(report_df) == values(query(spark, "unused", warehouse.root.uri))
        assert not [file for file in report_df.inputFiles() if "/trips" in file]
    assert values(report_df) == values(route_optimization(spark, small_dir))

    expected_dashboard = [(2, 1, "4.00", "Loop", 1, "4.00")]
    assert (
        values(
            serve_report(warehouse, "all_user_dashboards", date(2024, 2, 1), user_id=2)
        )
        == expected_dashboard
    )
    assert (
        values(user_dashboard(spark, "unused", 2, date(2024, 2, 1), warehouse.root.uri))
        == expected_dashboard
    )
    assert serve_report(warehouse, "revenue_trends").collect() == []
    assert warehouse.version() == version


def test_summary_audit_checks_every_constraint(spark, small_dir):
    store = open_warehouse(spark, small_dir, needs=[USERS, ROUTES])
    months = "(1, 2024, 12, 1), (2, 2024, 1, 2), (2, 2024, 1, 3), (9, 2024, 13, 4), (1, NULL, 1, 5), (1, NULL, 1, 6)"
    with store.transaction() as transaction:
        for name, values_sql in (
            (
                "user_monthly_summaries",
                f"VALUES {months} AS t(user_id, year, month, total_trips)",
            ),
            (
                "route_analytics",
                "VALUES (1, 7), (NULL, 8), (77, 9) AS t(route_id, total_trips)",
            ),
        ):
            transaction.append(Table(name), spark.sql(values_sql))
    assert sorted_values(
        list_summary_violations(store.read), "total_trips", "rule", "column_name"
    ) == [
        (2, "unique", "user_id,year,month"),
        (3, "unique", "user_id,year,month"),
        (4, "domain", "month"),
        (4, "foreign_key", "user_id"),
        (5, "not_null", "year"),
        (6, "not_null", "year"),
        (8, "not_null", "route_id"),
        (9, "foreign_key", "route_id"),
    ]
