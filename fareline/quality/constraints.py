"""Apply schema defaults and validate constraints on DataFrames.

Validation adds `reasons`, an array of 'rule:column' strings that is empty for valid rows. The rules are not_null,
domain (allowed values), bounds (length or magnitude), foreign_key, unique and, for raw text, format. As in SQL,
a null violates only not_null, and strings are never trimmed.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.operators.claims import find_first_claims
from fareline.operators.joins import Lookup, look_up
from fareline.sources.schemas import Field, Schema
from fareline.sources.tables import TableReader

ViolationChecks = Mapping[tuple[str, str], Column]


def is_valid() -> Column:
    """Return a predicate that is true for checked rows with no violations."""
    return F.size("reasons") == 0


def has_violation(rule: str, column: str) -> Column:
    """Return a predicate that is true for checked rows that violate `rule` on `column`."""
    return F.array_contains("reasons", f"{rule}:{column}")


def flag_violations(df: DataFrame, checks: ViolationChecks) -> DataFrame:
    """Append 'rule:column' to `reasons` for each check whose violation condition is true."""
    new_reasons = [
        F.when(condition, F.array(F.lit(f"{rule}:{column}"))).otherwise(F.array())
        for (rule, column), condition in checks.items()
    ]
    existing_reasons = (
        F.col("reasons") if "reasons" in df.columns else F.array().cast("array<string>")
    )
    return df.withColumn("reasons", F.concat(existing_reasons, *new_reasons))


def explode_reasons(checked_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode `reasons` into one row per violation, selecting `columns`, `rule` and `column_name`."""
    parts = F.split("reason", ":")
    exploded = checked_df.withColumn("reason", F.explode("reasons"))
    return exploded.select(
        *columns, parts[0].alias("rule"), parts[1].alias("column_name")
    )


def named_in_omitted(name: str) -> Column:
    """Return a predicate that is true when a message lists the column in its `omitted` array."""
    return F.array_contains("omitted", name)


def apply_defaults(
    df: DataFrame,
    fields: Iterable[Field],
    is_omitted: Callable[[str], Column] = named_in_omitted,
) -> DataFrame:
    """Fill omitted columns with defaults, using `received_at` as the current time. Explicit nulls are preserved."""
    fill_exprs = {}
    for field in fields:
        default = (
            F.col("received_at") if field.defaults_to_now else F.lit(field.default)
        ).cast(field.type)
        if field.name not in df.columns:
            fill_exprs[field.name] = default
        elif field.defaults_to_now or field.default is not None:
            fill_exprs[field.name] = F.coalesce(
                field.name, F.when(is_omitted(field.name), default)
            )
    return df.withColumns(fill_exprs)


def build_value_checks(fields: Iterable[Field]) -> ViolationChecks:
    """Build the row-level checks. Decimal values are checked after rounding to the stored scale."""
    checks = {}
    for field in fields:
        value = F.col(field.name)
        if field.required:
            checks["not_null", field.name] = value.isNull()
        if field.allowed:
            checks["domain", field.name] = ~value.isin(*field.allowed)
        if field.max_length:
            checks["bounds", field.name] = F.length(value) > field.max_length
        elif field.type.startswith("decimal"):
            checks["bounds", field.name] = (
                value.isNotNull() & value.try_cast(field.type).isNull()
            )
    return checks


def check_rows(
    df: DataFrame, fields: Sequence[Field], read: TableReader, row_id: str = "feed_id"
) -> DataFrame:
    """Flag violations of all field constraints except uniqueness. `read` loads the referenced parent tables."""
    lookups = {}
    checks = dict(build_value_checks(fields))
    for field in fields:
        if field.references:
            match_col = f"_known_{field.name}"
            keys = (
                read(field.references.name)
                .select(*field.references.key, F.lit(True))
                .toDF(field.name, match_col)
            )
            lookups[match_col] = Lookup(keys, field.name, "left")
            checks["foreign_key", field.name] = F.isnotnull(field.name) & F.isnull(
                match_col
            )
    return flag_violations(
        look_up(df, *lookups.values(), spread_by=[row_id]), checks
    ).drop(*lookups)


def check_unique(
    checked_df: DataFrame, existing_keys: Sequence[DataFrame], row_id: str = "feed_id"
) -> DataFrame:
    """Flag valid rows whose key is already stored or duplicates that of a valid row with a lower `row_id`.

    `existing_keys` has one DataFrame per unique key, containing the key's columns and stored values.
    """
    joined, checks = checked_df, {}
    for keys_df in existing_keys:
        key_name = "+".join(keys_df.columns)
        first_occurrences = find_first_claims(
            checked_df.filter(is_valid()), keys_df, keys_df.columns, row_id
        )
        joined = joined.join(
            first_occurrences.withColumn(f"_first_{key_name}", F.lit(True)),
            row_id,
            "left",
        )
        checks["unique", key_name] = is_valid() & F.col(f"_first_{key_name}").isNull()
    return flag_violations(joined, checks).select(checked_df.columns)


def cast_to_schema(valid_df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns. Decimals are rounded to the stored scale, half away from zero."""
    return valid_df.select(
        *(F.col(field.name).cast(field.type) for field in schema.fields)
    )
