"""Tests for the strict text parsers. All malformed records are synthetic."""

import csv
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareline.functions.records import csv_fields, decimal_number, iso_date, json_fields
from fareline.sources.schemas import STATION_FEED
from tests.builders import to_dataframe, values

TEXT = st.text(alphabet='a é🚋,"\\\r\n#\t{}', max_size=6)


def read(spark, parser, payloads):
    df = to_dataframe(
        spark, STATION_FEED, [{"payload": payload} for payload in payloads]
    )
    return [value for (value,) in values(df.select(parser(F.col("payload"))))]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.lists(TEXT, min_size=1, max_size=5), min_size=20, max_size=20))
def test_csv_fields_round_trips_stdlib_output(spark, rows):
    def to_csv_record(fields):
        csv.writer(buffer := io.StringIO()).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert read(spark, csv_fields, map(to_csv_record, rows)) == [
        [field or None for field in row] for row in rows
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(TEXT, st.none() | TEXT, max_size=4), min_size=20, max_size=20
    )
)
def test_json_fields_round_trips_stdlib_output(spark, objects):
    assert read(spark, json_fields, map(json.dumps, objects)) == objects


def test_long_csv_field_is_not_truncated(spark):
    field = 'long, "quoted"\n' * 50_000
    assert read(spark, csv_fields, ['a,"' + field.replace('"', '""') + '"']) == [
        ["a", field]
    ]


@pytest.mark.parametrize(
    ("reader", "malformed"),
    [
        (csv_fields, ['a"b,c', '"a,b', '"a"b', ' "a"', "a\nb", "a\n\n", None]),
        (json_fields, ['{"a": 1} x', '{"a": 1}]', "{}{}", "{},{}", "[{}]"]),
        (
            json_fields,
            [
                '{"username":"a","email":"b"},{}] junk',
                '{},{"end":""}]',
                '{},{"end":null}] [{}',
            ],
        ),
        (json_fields, ["{'a': 1}", '{"a": 1,}', "null", "7", "", None]),
        (
            iso_date,
            [
                "2023-02-29",
                "2024-1-01",
                "20240101",
                "2024",
                " 2024-01-01",
                "2024-01-01\n",
                "0000-01-01",
                "",
            ],
        ),
        (
            lambda text: decimal_number(text, "decimal(4,2)"),
            ["99.995", "1,5", " 1", "1e1", "NaN", ".", "-", "１"],
        ),
    ],
)
def test_malformed_input_parses_to_null(spark, reader, malformed):
    assert read(spark, reader, malformed) == [None] * len(malformed)


def test_decimals_round_half_away_from_zero(spark):
    payloads = ["1.005", "-1.005", "+.5", "7.", "0099.994" + "9" * 60]
    numbers = read(spark, lambda text: decimal_number(text, "decimal(4,2)"), payloads)
    assert numbers == ["1.01", "-1.01", "0.50", "7.00", "99.99"]
