"""Read-only reports of constraint violations in the trip feed and in full tables."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.money import or_zero
from fareline.operators.claims import find_existing_keys
from fareline.operators.joins import join_key_aggregates
from fareline.quality.constraints import (
    apply_defaults,
    check_rows,
    flag_violations,
    explode_reasons,
    build_value_checks,
)
from fareline.sources.schemas import (
    BASE_TABLES,
    SUMMARY_TABLES,
    TRIP_FEED,
    TRIPS,
    Schema,
)
from fareline.sources.tables import TableReader, read_table, table_reader


def check_trips(messages: DataFrame, read: TableReader) -> DataFrame:
    """Apply defaults to trip messages and flag all violations except a duplicate `trip_id`."""
    return check_rows(apply_defaults(messages, TRIPS.fields), TRIPS.fields, read)


def list_trip_violations(feed: DataFrame, read: TableReader) -> DataFrame:
    """Return one row per message, violated rule and column.

    All messages that share a `trip_id` are reported, whether or not they are otherwise valid.
    """
    feed_keys = feed.select("feed_id", "trip_id").distinct()
    trip_ids = feed_keys.select("trip_id").unionByName(
        find_existing_keys(feed, read(TRIPS.name), TRIPS.key)
    )
    duplicates = join_key_aggregates(
        feed_keys,
        trip_ids.groupBy("trip_id").count().filter(F.col("count") > 1),
        TRIPS.key,
        "left_semi",
    )
    other_violations = explode_reasons(check_trips(feed.distinct(), read), "feed_id")
    return other_violations.union(
        duplicates.select("feed_id", F.lit("unique"), F.lit("trip_id"))
    )


def trip_feed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all violations of the trip table's constraints in the incoming feed."""
    return list_trip_violations(
        read_table(spark, data_dir, TRIP_FEED), table_reader(spark, data_dir)
    )


def list_summary_violations(read: TableReader, *extra_cols: str) -> DataFrame:
    """Return one row per stored summary row, violated rule and column, without reading trips.

    `entity_id` is the rider or route ID, and `extra_cols` names additional columns to select from both summaries. All
    rows with a duplicate key are reported; keys containing a null are never considered duplicates.
    """
    violations = []
    for schema in SUMMARY_TABLES:
        df = read(schema.name)
        duplicates = (
            df.groupBy(*schema.key)
            .agg((F.count("*") > 1).alias("_repeated"))
            .filter("_repeated")
        )
        joined = join_key_aggregates(df, duplicates, schema.key, "left").withColumn(
            "_row", F.xxhash64(*schema.key)
        )
        checked_df = check_rows(joined, schema.fields, read, row_id="_row")
        flagged = flag_violations(
            checked_df, {("unique", ",".join(schema.key)): F.col("_repeated")}
        )
        entity_col, *period_cols = schema.key
        output_cols = (
            F.lit(schema.name).alias("table_name"),
            *extra_cols,
            F.col(entity_col).alias("entity_id"),
            *period_cols,
        )
        violations.append(explode_reasons(flagged, *output_cols, "total_trips"))
    combined = DataFrame.unionByName(*violations, allowMissingColumns=True)
    return combined.select(*combined.drop("total_trips").columns, "total_trips")


def audit_tables(
    read: TableReader, schemas: Iterable[Schema] = BASE_TABLES
) -> DataFrame:
    """Validate tables against their schemas, returning `table_name`, `rule`, `column_name`, `subject` and `row_count`.

    `subject` is the duplicate value for unique, the unmatched value for foreign_key, and the row's key for other rules.
    """
    return reduce(
        DataFrame.union,
        (violations for schema in schemas for violations in _audit_table(schema, read)),
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of violating rows for every declared constraint on the six base tables."""
    constraint_cols = ["table_name", "rule", "column_name"]
    declared = [
        F.struct(*map(F.lit, names))
        for schema in BASE_TABLES
        for names in _declared_constraints(schema)
    ]
    all_constraints = (
        spark.range(1).select(F.inline(F.array(*declared))).toDF(*constraint_cols)
    )
    return (
        audit_tables(table_reader(spark, data_dir))
        .unionByName(all_constraints, allowMissingColumns=True)
        .groupBy(constraint_cols)
        .agg(or_zero(F.sum("row_count")).alias("violating_rows"))
    )


def _declared_constraints(schema: Schema) -> list[tuple[str, str, str]]:
    rules = [
        *build_value_checks(schema.fields),
        *(("unique", "+".join(key)) for key in schema.unique_keys),
        *(("foreign_key", field.name) for field in schema.fields if field.references),
    ]
    return [(schema.name, rule, column) for rule, column in rules]


def _audit_table(schema: Schema, read: TableReader) -> Iterable[DataFrame]:
    df = read(schema.name)

    def build_report(
        violations: DataFrame,
        rule: Column,
        column: Column,
        subject_cols: Iterable[str],
        count: Column,
    ) -> DataFrame:
        report = violations.select(
            F.lit(schema.name),
            rule,
            column,
            F.concat_ws("+", *subject_cols),
            count.cast("bigint"),
        )
        return report.toDF("table_name", "rule", "column_name", "subject", "row_count")

    value_violations = explode_reasons(
        flag_violations(df, build_value_checks(schema.fields)), *schema.key
    )
    yield build_report(
        value_violations, F.col("rule"), F.col("column_name"), schema.key, F.lit(1)
    )

    for key in schema.unique_keys:
        duplicates = (
            df.dropna(subset=key).groupBy(*key).count().filter(F.col("count") > 1)
        )
        yield build_report(
            duplicates, F.lit("unique"), F.lit("+".join(key)), key, F.col("count")
        )

    for field in schema.fields:
        if field.references:
            parent_keys = (
                read(field.references.name)
                .select(*field.references.key)
                .toDF(field.name)
            )
            orphans = (
                df.dropna(subset=field.name)
                .groupBy(field.name)
                .count()
                .join(parent_keys, field.name, "left_anti")
            )
            yield build_report(
                orphans,
                F.lit("foreign_key"),
                F.lit(field.name),
                [field.name],
                F.col("count"),
            )
