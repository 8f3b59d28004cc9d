"""Small synthetic corpora and shared test helpers."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}

# Names that collide with the operators' output and intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = """
    document fingerprint component_id row size origin member times weight target taken shard slot place text_hash record
    lang_pred score predicted toxic host kept n_words licenses findings spans item_ids n_hit found block part a.b _salt
    given tie rank epoch last_lot measures failed_rules copy repeat repeats first_place is_cut
""".split()


def random_text(seed: int, length: int = 80) -> str:
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(length)
    )


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema, filling omitted trailing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, source, lang) rows and append all `CLASHING_COLUMNS`."""
    docs = table(spark, "doc_id bigint, text string, source string, lang string", rows)
    return docs.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def edge_case_documents() -> list[tuple]:
    """Return rows covering null, blank, short and very long texts, duplicate rows, and null, duplicate or extreme IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "One"),
        (905, "one TWO É İ \0 🚋"),
        (906, random_text(906, 70_000)),
        (907, "x" * 200_000),
        *[(908, random_text(908))] * 2,
        (909, random_text(909)),
        (909, random_text(910)),
        (None, random_text(908)),
        (None, random_text(911)),
        (2**63 - 1, random_text(912)),
        (-(2**63), random_text(912)),
    ]


def multiset(rows: Iterable[tuple] | DataFrame) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""

    def to_hashable(value: object) -> object:
        if isinstance(value, bytearray):
            return bytes(value)
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_other_columns_preserved(result: DataFrame, *output_columns: str) -> None:
    """Assert that the input columns come first and that clashing columns not in `output_columns` are unchanged."""
    input_columns = ["doc_id", "text", "source", "lang", *CLASHING_COLUMNS]
    assert result.columns == input_columns + [
        name for name in output_columns if name not in input_columns
    ]
    passthrough_columns = [
        f"`{name}`" for name in CLASHING_COLUMNS if name not in output_columns
    ]
    assert {
        value for row in result.select(passthrough_columns).collect() for value in row
    } == {"mine"}
