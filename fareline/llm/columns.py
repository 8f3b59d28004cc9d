"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def words() -> Column:
    """Split `text` into words. Null text yields an empty array."""
    return F.regexp_extract_all(text_or_empty(), F.lit(WORD), 0)


def document_key() -> Column:
    """Build a composite key that identifies documents even with null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def tie_breaker(docs: DataFrame) -> Column:
    """Hash all columns except `text` to order rows with the same `document_key` deterministically."""
    escaped_names = (name.replace("`", "``") for name in docs.columns if name != "text")
    return F.xxhash64(
        F.struct(*(F.col(f"`{name}`") for name in escaped_names)).cast("string")
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name = f"_{base_name}"
    return base_name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_on_struct(
    docs: DataFrame, key: Column, right_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on a struct `key`, which matches the first column of `right_df` and is added to `docs` under that name.

    Both join keys are first cast to exactly the same type. Otherwise Spark partitions by a cast of the key, and a
    downstream operation on the key itself shuffles all the text again.
    """
    key_field = right_df.schema.toNullable()[0]
    keyed_df = docs.withColumn(key_field.name, key.cast(key_field.dataType))
    return keyed_df.join(
        right_df.withColumn(
            key_field.name, F.col(key_field.name).cast(key_field.dataType)
        ),
        key_field.name,
        how,
    )


def make_text_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on each row of a batch, converting one text to Python at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(apply, spark_type)
