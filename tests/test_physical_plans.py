"""Tests for physical plan properties that determine query scalability."""

import re

import pytest
from pyspark.sql import functions as F

from fareline.catalog import QUERIES
from fareline.models import recommendations
from fareline.operators.claims import find_existing_keys
from fareline.operators.joins import estimate_size_bytes, join_key_aggregates, look_up
from fareline.operators.ordering import add_row_numbers
from fareline.plans import building_blocks, fares
from fareline.plans.dashboards import rider_dashboards
from fareline.plans.reports import enrich_trips, headline_figures, segment_riders
from fareline.plans.summaries import rider_month_totals, summarize_rider_months
from fareline.settings import RUN_DATE, SLICE_ROWS, TASK_LINKS
from fareline.sources.schemas import MODES, ROUTES, STATIONS, TRIPS, USERS
from fareline.sources.tables import read_tables
from fareline.warehouse.publishing import export_reports
from tests.builders import busiest_task_share, make_trip, write_source
from tests.datasets import small_tables

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}
READ_ONLY_PACKAGES = ("plans", "quality", "network", "models")
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in READ_ONLY_PACKAGES
]
SHORTEST_PATH_QUERIES = ("fewest_transfers", "fastest_paths", "cheapest_paths")


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_unexpected_python_udfs_cross_joins_or_forced_broadcasts(
    spark, configure, explain, town_dir, name
):
    configure(NO_BROADCASTS)
    plan = explain(QUERIES[name](spark, town_dir))
    allowed_operators = {"InArrow"} if name in SHORTEST_PATH_QUERIES else set()
    assert (
        set(re.findall("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan))
        == allowed_operators
    )
    assert set(re.findall(r"BroadcastExchange.*?(\w+)\.parquet", plan, re.DOTALL)) <= {
        MODES.name
    }


@pytest.mark.parametrize(
    "name", ["peak_usage", "revenue_trends", "route_heatmap", "payment_mix"]
)
def test_date_filters_are_pushed_down(spark, explain, town_dir, name):
    assert "GreaterThanOrEqual(trip_date,2024-02-24)" in explain(
        QUERIES[name](spark, town_dir)
    )


def test_unused_aggregate_columns_are_pruned(spark, explain, town_dir):
    plan = explain(QUERIES["peak_usage"](spark, town_dir))
    assert (
        "ReadSchema: struct<trip_date:date,start_time:timestamp_ntz,fare_paid:decimal(6,2)>"
        in plan
    )


def test_user_dashboard_pushes_user_filter_to_every_trips_scan(
    spark, explain, town_dir
):
    scans = re.findall(
        r"FileScan.*trips\.parquet.*",
        explain(QUERIES["user_dashboard"](spark, town_dir, user_id=7)),
    )
    assert scans and all("EqualTo(user_id,7)" in scan for scan in scans)


@pytest.mark.parametrize(
    "report", [summarize_rider_months, segment_riders, headline_figures]
)
def test_trips_are_scanned_once_when_pruned_routes_fit_broadcast_threshold(
    spark, configure, explain, tmp_path, report
):
    tables = small_tables()
    # Inject bad data: null keys, unmatched keys and duplicate rows.
    overrides = [
        {"user_id": None},
        {"route_id": None},
        {"user_id": -1},
        {"route_id": -1},
        {"trip_date": None},
    ]
    tables[TRIPS] += [
        *tables[TRIPS][:2],
        *(make_trip(9, **override) for override in overrides),
    ]
    tables[ROUTES] += [tables[ROUTES][0], {"mode_id": 1}]
    tables[USERS] += [{"user_id": user_id} for user_id in (None, *range(20_000))]
    trips, users, routes, modes = read_tables(
        spark, write_source(tmp_path, tables), TRIPS, USERS, ROUTES, MODES
    )
    report_args = {
        summarize_rider_months: (trips, routes, modes),
        segment_riders: (users, trips, routes),
        headline_figures: (trips, users, routes, modes),
    }[report]

    configure(NO_BROADCASTS)
    salted_rows = sorted(report(*report_args).toJSON().collect())
    configure({"spark.sql.autoBroadcastJoinThreshold": estimate_size_bytes(routes) - 1})
    assert (
        len(re.findall(r"FileScan.*trips\.parquet", explain(report(*report_args)))) == 1
    )
    assert sorted(report(*report_args).toJSON().collect()) == salted_rows


def test_export_summary_does_not_rescan_parquet(spark, explain, tmp_path):
    totals = spark.sql("VALUES (1, 3), (1, 3), (2, NULL) AS totals(id, total_trips)")
    export_summary = export_reports(
        spark, {"some": totals, "none": totals.limit(0)}, str(tmp_path)
    )
    assert re.findall(r"FileScan (\w+)", explain(export_summary)) == ["csv", "csv"]
    assert sorted(export_summary.collect()) == [
        ("none", "csv", 0, 0),
        ("none", "parquet", 0, 0),
        ("some", "csv", 3, 6),
        ("some", "parquet", 3, 6),
    ]


def test_top_routes_limit_is_applied_before_shuffle(spark, explain, town_dir):
    assert re.search(
        "WindowGroupLimit.*Partial", explain(QUERIES["popular_routes"](spark, town_dir))
    )


def test_station_key_skew_is_mitigated_without_broadcast(spark, configure, region_dir):
    configure({**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"})
    trips, *dimensions = read_tables(
        spark, region_dir, TRIPS, USERS, ROUTES, MODES, STATIONS
    )
    skewed_trips = trips.withColumn(
        "end_station_id", F.expr("IF(trip_id % 3 = 0, 1, end_station_id)")
    )
    assert busiest_task_share(enrich_trips(skewed_trips, *dimensions)) < 0.25


def test_join_key_aggregates_allows_aqe_to_split_skewed_partitions(
    spark, configure, explain
):
    configure(
        {
            **NO_BROADCASTS,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "IF(id % 20 = 0, id, 0) AS key", "xxhash64(id) AS value"
    )
    totals = df.groupBy("key").count()
    for joined, expect_split in (
        (df.join(totals, "key"), False),
        (join_key_aggregates(df, totals, ["key"]), True),
    ):
        assert len(joined.collect()) == 20_000
        assert ("skew=true" in explain(joined)) == expect_split


@pytest.mark.parametrize("module", [recommendations, building_blocks, fares])
def test_rider_aggregate_joins_mitigate_route_and_station_pair_skew(
    spark, configure, monkeypatch, region_dir, module
):
    configure({**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"})
    trips, routes, modes = read_tables(spark, region_dir, TRIPS, ROUTES, MODES)
    hot_keys = {
        "route_id": routes.dropna().first().route_id,
        "start_station_id": 1,
        "end_station_id": 2,
    }
    skewed_columns = {
        name: F.expr(f"IF(trip_id % 3 = 0, {value}, {name})")
        for name, value in hot_keys.items()
    }
    trips = trips.withColumns(skewed_columns | {"user_id": F.col("trip_id")})

    joined_dfs = []

    def join_lookups_spy(*args, **kwargs):
        joined_dfs.append(look_up(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(module, "look_up", join_lookups_spy)
    if module is recommendations:
        recommendations.recommend_routes(
            trips.union(trips.withColumn("route_id", F.col("trip_id") % 5 + 1000))
        )
    elif module is fares:
        fares.sum_potential_savings(trips, routes, modes)
    else:
        rider_dashboards(rider_month_totals(trips), trips, routes, RUN_DATE)
    assert joined_dfs and max(map(busiest_task_share, joined_dfs)) < 0.25


def test_trip_master_lookups_reuse_one_sampling_subquery(
    spark, configure, explain, town_dir
):
    configure({**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"})
    plan = explain(QUERIES["trip_master"](spark, town_dir))
    assert len(set(re.findall(r"(?<!Reused)Subquery scalar-subquery#(\d+)", plan))) == 1


def test_one_old_id_in_large_batch_does_not_shuffle_stored_keys(
    spark, configure, explain
):
    configure(NO_BROADCASTS)
    incoming_keys = spark.range(1_000_000, 2_000_000).union(spark.range(5, 6))
    existing_keys = find_existing_keys(
        incoming_keys, spark.range(1_000_000), ["id"], rising=True
    )
    assert "hashpartitioning" not in explain(existing_keys)
    assert existing_keys.collect() == [(5,)]


def test_max_key_lookup_pushes_down_lower_bound_despite_one_old_id(
    spark, configure, monkeypatch, explain, tmp_path
):
    configure({TASK_LINKS.key: 100})
    spark.range(1_000).write.parquet(str(tmp_path / "stored"))
    stored = spark.read.parquet(str(tmp_path / "stored"))
    plans, original_first = [], type(stored).first

    def first_spy(df):
        plans.append(explain(df))
        return original_first(df)

    monkeypatch.setattr(type(stored), "first", first_spy)
    existing_keys = find_existing_keys(
        spark.range(1_000, 2_000).union(spark.range(5, 6)), stored, ["id"], rising=True
    )
    assert existing_keys.collect() == [(5,)]
    assert re.findall(r"GreaterThanOrEqual\(id,1\d{3}\)", "".join(plans))


def test_row_number_plan_stays_small_with_twenty_thousand_slices(
    spark, configure, explain
):
    configure({SLICE_ROWS.key: 1, "spark.sql.shuffle.partitions": 8000})
    assert (
        len(explain(add_row_numbers(spark.range(30_000), "number", by=["id"])))
        < 100_000
    )
