"""Tests for the table store, scratch tables, extracts and the clustered layout used for lookups."""

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fareline.sources.extracts import FORMATS, read_extract, write_extracts
from fareline.sources.schemas import TRIPS
from fareline.sources.scratch import Materialized
from fareline.sources.store import Store, Table
from fareline.sources.tables import read_table
from fareline.warehouse.lookups import cluster_trips, look_up_trips
from fareline.warehouse.publishing import publish_reports
from tests.builders import sorted_values
from tests.comparison import assert_same_result

NUMBERS = Table("numbers")
OTHERS = Table("others")
DAYS = Table("days", dated_by="day")


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:")).resolve()


def make_days_df(spark, *date_strings):
    return spark.range(1).select(
        F.explode(F.lit(list(date_strings)).cast("array<date>")).alias("day")
    )


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = Store(spark, str(tmp_path / "store"))
    with seeded_store.transaction() as transaction:
        transaction.append(NUMBERS, spark.range(2))
    return seeded_store


def test_failed_write_aborts_entire_transaction(spark, store):
    with pytest.raises(
        PySparkException, match="disk full"
    ), store.transaction() as transaction:
        transaction.replace(NUMBERS, spark.range(5))
        transaction.append(
            OTHERS,
            spark.range(1).select(F.raise_error("disk full").cast("int").alias("x")),
        )
        transaction.record_batch("job", 0)
    assert sorted_values(store.read("numbers")) == [(0,), (1,)]
    assert "others" not in store.snapshot()
    assert not store.snapshot().has_batch("job", 0)


def test_snapshot_is_isolated_from_later_commits(spark, store):
    old_snapshot = store.snapshot()
    with store.transaction() as transaction:
        transaction.replace(NUMBERS, spark.range(7, 8))
    assert sorted_values(old_snapshot.read("numbers")) == [(0,), (1,)]
    assert sorted_values(store.read("numbers")) == [(7,)]


def test_write_conflict_fails_the_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as slow_transaction:
        slow_transaction.append(NUMBERS, spark.range(8, 9))
        with store.transaction() as fast_transaction:
            fast_transaction.append(NUMBERS, spark.range(9, 10))
    assert sorted_values(store.read("numbers")) == [(0,), (1,), (9,)]


def test_rejects_schema_mismatch_and_unknown_table(spark, store):
    with pytest.raises(
        ValueError, match="numbers holds"
    ), store.transaction() as transaction:
        transaction.append(NUMBERS, make_days_df(spark, "2024-01-01"))
    with pytest.raises(LookupError, match="no table days"):
        store.read("days")


def test_partition_overwrite_preserves_files_of_other_months(spark, store):
    with store.transaction() as transaction:
        transaction.append(DAYS, make_days_df(spark, "2024-01-05", "2024-02-05"))
    january_file, february_file = sorted(map(local, store.read("days").inputFiles()))
    with store.transaction() as transaction:
        transaction.replace(
            DAYS,
            make_days_df(spark, "2024-02-06"),
            lambda month: month == date(2024, 2, 1),
        )
    assert sorted_values(store.read("days")) == [("2024-01-05",), ("2024-02-06",)]
    assert january_file in map(local, store.read("days").inputFiles())
    assert list(map(local, store.unreferenced())) == [february_file.parent]
    assert february_file.exists()


def test_small_appends_are_compacted_on_write_and_preserve_totals(
    spark, monkeypatch, store
):
    monkeypatch.setattr("fareline.sources.store.MERGE_WIDTH", 2)
    totals = Table("totals", dated_by="day", additive=True)
    for dates in [("2024-01-05", "2024-02-05")] + [("2024-02-05",)] * 7:
        with store.transaction() as transaction:
            transaction.append(
                totals, make_days_df(spark, *dates).withColumn("total_trips", F.lit(1))
            )
    assert sorted_values(store.read("totals")) == [("2024-01-05", 1), ("2024-02-05", 8)]
    assert sorted_values(
        store.snapshot().read("totals", added_after=store.version() - 1)
    ) == [("2024-02-05", 1)]
    assert sorted(segment.tier for segment in store.snapshot().segments["totals"]) == [
        0,
        0,
        0,
        1,
        2,
    ]


def test_finds_latest_version_after_many_commits(store):
    for batch_id in range(2, 20):
        with store.transaction() as transaction:
            transaction.record_batch("job", batch_id)
        assert store.version() == batch_id


def test_store_is_relocatable(spark, store, tmp_path):
    new_root = local(store.root.uri).rename(tmp_path / "new place")
    assert sorted_values(Store(spark, str(new_root)).read("numbers")) == [(0,), (1,)]
    assert Store(spark, str(new_root)).unreferenced() == []


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Materialized(spark.range(5), highest=F.max("id")) as materialized:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
        files = list(map(local, materialized.rows.inputFiles()))
        assert (materialized.count, materialized.measures["highest"]) == (5, 4)
        assert all(local(checkpoint_dir) in file.parents for file in files)
    assert not any(file.exists() for file in files)


def test_extracts_preserve_special_characters_and_distinguish_null_from_empty(
    spark, tmp_path
):
    texts = [
        None,
        "",
        " padded ",
        'say "hi"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "\\N",
        "#1",
        "é🚋",
    ]
    report = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(texts)], "a string, n int, z string"
    )
    write_extracts(spark, {"texts": report.coalesce(1)}, str(tmp_path))
    for file_format in FORMATS:
        extract = read_extract(
            spark, str(tmp_path), "texts", file_format, report.schema.toDDL()
        )
        assert_same_result(extract, report.toArrow())
    with next(tmp_path.glob("current/csv/texts/*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        assert [row["a"] for row in csv.DictReader(file)] == [
            text or "" for text in texts
        ]


def test_extracts_are_replaced_only_after_all_writes_succeed(spark, tmp_path):
    def read_current_extract():
        return sorted_values(
            read_extract(spark, str(tmp_path), "ids", "csv", "id bigint")
        )

    write_extracts(spark, {"ids": spark.range(2)}, str(tmp_path))
    with pytest.raises(PySparkException):
        write_extracts(
            spark,
            {"ids": spark.range(9), "broken": spark.range(1).selectExpr("1 / id")},
            str(tmp_path),
        )
    assert read_current_extract() == [(0,), (1,)]
    write_extracts(spark, {"ids": spark.range(5, 6)}, str(tmp_path))
    assert read_current_extract() == [(5,)]


def test_published_extracts_match_report_views(spark, awkward_dir, tmp_path):
    csv_extracts = (
        publish_reports(spark, awkward_dir, str(tmp_path))
        .filter("format = 'csv'")
        .collect()
    )
    assert len(csv_extracts) == 8
    for name, *_ in csv_extracts:
        view = spark.table(name)
        assert_same_result(
            read_extract(spark, str(tmp_path), name, "csv", view.schema.toDDL()),
            view.toArrow(),
        )


@pytest.mark.parametrize("column", ["user_id", "route_id"])
def test_clustering_preserves_trips_and_enables_data_skipping(
    spark, region_dir, tmp_path, column
):
    trips = read_table(spark, region_dir, TRIPS)
    store = Store(spark, str(tmp_path))
    cluster_trips(spark, region_dir, str(tmp_path), column)
    assert_same_result(store.read("trips"), trips.toArrow())

    start, end = date(2024, 2, 10), date(2024, 3, 1)
    matches = look_up_trips(store.snapshot(), start, end, **{column: 1})
    assert {local(file).parent.name for file in matches.inputFiles()} == {
        "period=2024-02-01",
        "period=2024-03-01",
    }
    assert_same_result(
        matches,
        trips.filter(
            F.col("trip_date").between(start, end) & (F.col(column) == 1)
        ).toArrow(),
    )

    footers = [
        pq.read_metadata(local(file)) for file in store.read("trips").inputFiles()
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    column_stats = [
        row_group.column(TRIPS.columns.index(column)).statistics
        for row_group in row_groups
    ]
    assert (
        sum(stats.num_values for stats in column_stats if stats.min <= 60 <= stats.max)
        < 0.2 * trips.count()
    )
