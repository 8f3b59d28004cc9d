"""Strict parsers for raw text. Each returns null for malformed input.

Spark's built-in parsers are permissive: `from_csv` repairs stray quotes, `from_json` ignores trailing text, and casts
trim whitespace and accept '2024' as a date. A load must reject such records instead of coercing them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of field length.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'
_CSV_RECORD = rf"\A(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+(?:\r?\n)?\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def csv_fields(record: Column) -> Column:
    """Parse one RFC 4180 record into an array of strings. Empty fields, quoted or not, become null."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
        )

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CSV_FIELD})")
    )
    return F.when(record.rlike(_CSV_RECORD), F.transform(fields, unquote))


def json_fields(record: Column) -> Column:
    """Parse one JSON object into a map of strings, distinguishing missing fields from explicit nulls."""
    # Wrapping the record in an array forces the parser to read past the object and detect trailing text. The next
    # element is a sentinel holding the record's own digest, which a record that closes the array early cannot forge.
    digest = F.sha2(record, 256)
    wrapped = F.concat(F.lit("["), record, F.lit(',{"end":"'), digest, F.lit('"}]'))
    objects = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON)
    return F.when(F.get(objects, 1)["end"] == digest, F.get(objects, 0))


def decimal_number(text: Column, decimal_type: str) -> Column:
    """Parse plain decimal notation, rounding half away from zero. Values that overflow the type also become null."""
    return F.when(text.rlike(_DECIMAL), text.try_cast(decimal_type))


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))
