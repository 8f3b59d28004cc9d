"""End-to-end CLI tests, from building a warehouse to querying its reports."""

import json
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from fareline.catalog import QUERIES
from fareline.cli import build_parser, main
from fareline.sources.schemas import TRIP_FEED, TRIPS
from tests.builders import make_message, to_arrow, make_trip, values


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_query_parameters_are_exposed_as_cli_options(spark, run, small_dir, tmp_path):
    disabled_filters = [
        f"--{name}=none"
        for name in ("end", "segments", "route-words", "payment-methods")
    ]
    enabled_filters = ["--start", "2024-02-29", "--mode-names", "Tram,Boat"]
    run(
        "query",
        "filtered_kpis",
        small_dir,
        *enabled_filters,
        *disabled_filters,
        "--output",
        tmp_path / "out",
    )
    assert values(
        spark.read.parquet(str(tmp_path / "out")), "total_trips", "total_revenue"
    ) == [(2, "4.50")]


def test_warehouse_commands_end_to_end(run, small_dir, tmp_path):
    store = tmp_path / "store"
    feed = tmp_path / "feed"
    as_of = ("--as-of", "2024-08-31")
    feed.mkdir()
    pq.write_table(
        to_arrow(TRIP_FEED, [make_message(1, 20), make_message(2, None)]),
        feed / "day.parquet",
    )

    assert "user_monthly_summaries" in run(
        "query", "build_warehouse", small_dir, "--store-dir", store
    )
    assert json.loads(run("warehouse", "refresh", store, feed, *as_of)) == {
        "accepted": 1,
        "rejected": 1,
        "deleted": 2,
    }
    assert json.loads(run("warehouse", "load", store, "trips", feed))["accepted"] == 0
    assert json.loads(
        run("warehouse", "purge", store, *as_of, "--months-to-keep", 6)
    ) == {"deleted": 1}
    run("warehouse", "release", store, "trip_feed", tmp_path / "rejected")
    run("warehouse", "watch", store, feed)
    run("warehouse", "compact", store)
    assert "16.50" in run(
        "warehouse",
        "sql",
        store,
        "SELECT total_lifetime_spending FROM user_dashboard(1)",
        *as_of,
    )
    assert "rider_month" in run("warehouse", "reconcile", store)
    assert "trips" not in run("warehouse", "audit", store)
    assert json.loads(run("warehouse", "unreferenced", store))
    run("warehouse", "export", store, tmp_path / "extracts", *as_of)
    assert pq.read_table(tmp_path / "extracts/current/parquet/kpi_summary")[
        "total_trips"
    ].to_pylist() == [5]
    assert json.loads(run("warehouse", "void", store, "trip_status = 'cancelled'")) == {
        "voided": 1
    }
    assert "9.50" in run(
        "warehouse", "report", store, "all_user_dashboards", "--user-id", 1, *as_of
    )


def test_as_of_defaults_to_today():
    assert build_parser().parse_args(
        ["query", "apply_retention", "folder"]
    ).as_of >= date.today() - timedelta(days=1)


def test_follow_command_output_is_queryable(run, small_dir, tmp_path):
    store = tmp_path / "store"
    landing = tmp_path / "landing"
    landing.mkdir()
    pq.write_table(
        to_arrow(TRIPS, [make_trip(1), make_trip(2, fare_paid="1.25")]),
        landing / "day.parquet",
    )
    run("warehouse", "follow", store, "route_totals", landing, small_dir)
    assert "3.25" in run(
        "warehouse", "sql", store, "SELECT * FROM route_totals", "--as-of", "2024-08-31"
    )


def test_load_rejects_wrong_feed_type(run, small_dir, tmp_path):
    with pytest.raises(SystemExit, match="not a trip_feed"):
        run(
            "warehouse",
            "load",
            tmp_path,
            "replacement-trips",
            f"{small_dir}/user_feed.parquet",
        )
