"""Readers for a source directory with one Parquet file or directory, NAME.parquet, per table or feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareline.sources.schemas import BASE_TABLES, Schema

TableReader = Callable[[str], DataFrame]


def table_path(data_dir: str, schema: Schema) -> str:
    """Return the path of a table in a source directory."""
    return f"{data_dir}/{schema.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, schema: Schema) -> DataFrame:
    """Read a table from a file or an optionally partitioned directory, with its declared types and column order."""
    return (
        spark.read.schema(schema.ddl)
        .parquet(table_path(data_dir, schema))
        .select(schema.columns)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *schemas: Schema
) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, schema) for schema in schemas]


def table_reader(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a function that reads a base table by name, as `Snapshot.read` does for a store."""
    schemas_by_name = {schema.name: schema for schema in BASE_TABLES}
    return lambda name: read_table(spark, data_dir, schemas_by_name[name])
