"""Compare Spark and DuckDB results by column names, types and rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fareline.sources.schemas import BASE_TABLES, FEEDS
from fareline.sources.tables import table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables in `data_dir`."""
    with duckdb.connect() as connection:
        for schema in (*BASE_TABLES, *FEEDS):
            path = Path(table_path(data_dir, schema))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(schema.name)
        return connection.sql(sql).to_arrow_table()


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {format_type(data_type.value_type)}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _rows(table: pa.Table, ordered: bool) -> list[tuple]:
    if not ordered:
        sort_keys = [
            f.name
            for f in table.schema
            if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
        ]
        table = table.sort_by([(name, "ascending") for name in sort_keys])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_result(
    actual: DataFrame | pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    result = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _columns(result) == _columns(
        expected
    ), f"{_columns(result)} != {_columns(expected)}"
    for row, expected_row in zip(_rows(result, ordered), _rows(expected, ordered)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert (
        result.num_rows == expected.num_rows
    ), f"{result.num_rows} rows instead of {expected.num_rows}"
