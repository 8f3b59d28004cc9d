"""Direct inserts that bypass the feeds and follow SQL INSERT semantics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.dates import timestamp_ntz_literal
from fareline.operators.claims import find_existing_keys
from fareline.quality.constraints import (
    apply_defaults,
    cast_to_schema,
    check_rows,
    check_unique,
    is_valid,
)
from fareline.sources.schemas import TRIPS, Schema
from fareline.sources.store import Store
from fareline.warehouse.intake import assign_surrogate_keys
from fareline.warehouse.layout import get_base_layout
from fareline.warehouse.summaries import add_to_summaries


class ConstraintError(ValueError):
    """Raised when an insert violates constraints. `reasons` maps each 'rule:column' to its count of violating rows."""

    def __init__(self, table: str, reasons: dict[str, int]):
        super().__init__(f"nothing inserted into {table}: {reasons}")
        self.reasons = reasons


def insert_into(store: Store, table: Schema, df: DataFrame, now: datetime) -> int:
    """Insert rows into any base table and return the row count, or raise `ConstraintError` and insert nothing.

    Columns missing from `df` get their defaults, with `now` as the current time; explicit nulls stay null. If the id
    column is missing, rows get the next ids in input order. Inserted trips update both summaries.
    """
    if unknown_columns := set(df.columns) - set(table.columns):
        raise ValueError(f"{table.name} has no columns {sorted(unknown_columns)}")
    assigns_id = len(table.key) == 1 and table.key[0] not in df.columns
    fields = table.attributes if assigns_id else table.fields
    unique_keys = [
        key for key in table.unique_keys if not (assigns_id and key == table.key)
    ]

    with store.transaction() as transaction:
        # Materialize positions immediately, because a recomputed partition could number its rows differently.
        incoming = transaction.materialize(
            df.withColumn("position", F.monotonically_increasing_id())
        )
        timestamped = incoming.rows.withColumn(
            "received_at", timestamp_ntz_literal(now)
        )
        with_defaults = apply_defaults(
            timestamped, fields, is_omitted=lambda _: F.lit(False)
        )
        existing_keys = [
            find_existing_keys(with_defaults, transaction.read(table.name), key)
            for key in unique_keys
        ]
        checked = check_unique(
            check_rows(with_defaults, fields, transaction.read, "position"),
            existing_keys,
            "position",
        )
        if (
            reason_counts := checked.filter(~is_valid())
            .select(F.explode("reasons"))
            .groupBy("col")
            .count()
            .collect()
        ):
            raise ConstraintError(table.name, dict(reason_counts))

        new_rows = cast_to_schema(
            assign_surrogate_keys(with_defaults, table, transaction, order="position"),
            table,
        )
        transaction.append(get_base_layout(table), new_rows)
        if table is TRIPS:
            add_to_summaries(transaction, new_rows, transaction.read, now)
    return incoming.count
