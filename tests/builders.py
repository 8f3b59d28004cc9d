"""Build small test tables from dicts. Dates, timestamps and decimals may be strings; missing columns are null."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.sources.schemas import BASE_TABLES, FEEDS, Field, Schema
from fareline.sources.tables import table_path

_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "array<string>": (pa.list_(pa.string()), str.split),
}


def _column(field: Field, values: list) -> pa.Array:
    match = re.fullmatch(r"decimal\((\d+),(\d+)\)", field.type)
    arrow_type, parse = (
        (pa.decimal128(*map(int, match.groups())), Decimal)
        if match
        else _TYPES[field.type]
    )
    return pa.array(
        [parse(value) if isinstance(value, str) else value for value in values],
        arrow_type,
    )


def to_arrow(schema: Schema, rows: Iterable[dict]) -> pa.Table:
    rows = list(rows)
    assert all(
        row.keys() <= set(schema.columns) for row in rows
    ), f"unknown column for {schema.name}"
    return pa.table(
        {
            field.name: _column(field, [row.get(field.name) for row in rows])
            for field in schema.fields
        }
    )


def to_dataframe(
    spark: SparkSession, schema: Schema, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(to_arrow(schema, rows), schema.ddl)


def write_source(data_dir: Path, tables: Mapping[Schema, Iterable[dict]]) -> str:
    """Write every source table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for schema in (*BASE_TABLES, *FEEDS):
        pq.write_table(
            to_arrow(schema, tables.get(schema, [])), table_path(str(data_dir), schema)
        )
    return str(data_dir)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_trip(
    trip_id: int | None, start_time: str = "2024-08-05 08:00", **columns: object
) -> dict:
    """Build a valid trip with `trip_date` derived from `start_time`. Keyword arguments override columns."""
    defaults = {
        "user_id": 1,
        "route_id": 1,
        "trip_date": start_time and start_time[:10],
        "fare_paid": "2.00",
    }
    return {"trip_id": trip_id, "start_time": start_time, **defaults, **columns}


def make_message(feed_id: int, trip_id: int | None, **columns: object) -> dict:
    """Build a valid trip feed message in its own batch. Keyword arguments override columns."""
    return {
        "feed_id": feed_id,
        "batch_id": feed_id,
        "received_at": "2024-09-02 10:00",
        **make_trip(trip_id, **columns),
    }


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting decimals, dates and timestamps to strings."""
    collected = (rows.select(*columns) if columns else rows).collect()
    return [
        tuple(
            str(value) if isinstance(value, Decimal | date) else value for value in row
        )
        for row in collected
    ]


def sorted_values(rows: DataFrame, *columns: str) -> list[tuple]:
    projected = rows.select(*columns) if columns else rows
    return values(projected.coalesce(1).sortWithinPartitions(projected.columns))


def busiest_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition. Collects all columns so that no plan step is pruned."""
    partition_sizes = Counter(
        row.task for row in rows.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
