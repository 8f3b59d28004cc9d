"""Loading a feed of inserts into any of the base tables, with ids generated during the load.

An insert is an atomic group of rows that share a `batch_id` and a `table_name`. All inserts in a feed are resolved
together using joins, with the same result as running them sequentially.
"""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.money import or_zero
from fareline.operators.claims import find_existing_keys, find_rejected_claims
from fareline.operators.joins import Lookup, look_up
from fareline.operators.ordering import add_row_numbers
from fareline.quality.constraints import (
    apply_defaults,
    cast_to_schema,
    check_rows,
    flag_violations,
    is_valid,
)
from fareline.sources.schemas import (
    BASE_TABLES,
    INSERT_FEED,
    ROUTE_STATIONS,
    TRIPS,
    Field,
    Schema,
)
from fareline.sources.scratch import Materialized
from fareline.sources.store import Snapshot, Store, Transaction
from fareline.sources.tables import read_table
from fareline.warehouse.build import open_warehouse
from fareline.warehouse.intake import (
    LoadReport,
    materialize_checks,
    filter_new_messages,
    read_receipts,
    read_rejected,
)
from fareline.warehouse.layout import get_base_layout, quarantine, receipts
from fareline.warehouse.summaries import add_to_summaries

# Columns included in the outcome report: those that have a default, are rounded, or must be unique.
_REPORT_COLUMNS = """
    mode_name base_fare fare_per_mile station_name latitude longitude route_name distance_miles status stop_order
    username email registration_date preferred_payment_method trip_date start_time fare_paid payment_method trip_status
    distance_traveled created_at
""".split()
_UNKNOWN = "unknown"


def add_inserts(store: Store, messages: DataFrame) -> LoadReport:
    """Apply inserts in `batch_id` order. All messages of an insert must be passed in the same call.

    An insert is 'invalid' if its table is unknown or a row violates a constraint; foreign keys must reference rows
    stored before the call. It is a 'duplicate' if a unique key value repeats within it, is already stored, or is used
    by an earlier committed insert. In either case its rows are quarantined with that `outcome`: violating rows with
    their own reasons, the rest with 'batch:batch_id'. Committed rows get their table's next ids, without gaps, and
    committed trips update both summaries.
    """
    with store.transaction() as transaction:
        incoming = _with_target_table(
            filter_new_messages(messages, INSERT_FEED, transaction)
        )
        new_messages = transaction.materialize(incoming, split_by="target")
        if new_messages.count == 0 and receipts(INSERT_FEED).name in transaction:
            return LoadReport(accepted=0, rejected=0, added_after=transaction.version)
        checked = transaction.materialize(
            _validate_rows(new_messages.rows, transaction)
        ).rows
        accepted_by_table = {
            table.name: F.count_if(is_valid() & _targets_table(table))
            for table in BASE_TABLES
        }
        max_received_at = F.max("received_at").cast("string")
        check_results = materialize_checks(
            transaction,
            _resolve_insert_outcomes(checked, transaction),
            now=max_received_at,
            **accepted_by_table,
        )

        _store_committed(transaction, check_results)
        rejected = check_results.rows.filter(~is_valid()).select(
            *INSERT_FEED.columns, "fingerprint", "reasons", "outcome"
        )
        transaction.append(quarantine(INSERT_FEED), rejected)
        accepted_count = check_results.measures["accepted"]
        return LoadReport(
            accepted_count,
            check_results.count - accepted_count,
            added_after=transaction.version,
        )


def _targets_table(table: Schema) -> Column:
    return F.col("table_name") == table.name


def _with_target_table(messages: DataFrame) -> DataFrame:
    """Add each message's base table as `target`. Unlike the free-text `table_name`, it is safe as a directory name."""
    is_known = F.col("table_name").isin([table.name for table in BASE_TABLES])
    return messages.withColumn(
        "target", F.when(is_known, F.col("table_name")).otherwise(_UNKNOWN)
    )


def _generated_key(table: Schema) -> tuple[str, ...]:
    """Return the surrogate key that the load generates, or an empty tuple if the key is a composite of foreign keys."""
    return table.key if len(table.key) == 1 else ()


def _input_fields(table: Schema) -> list[Field]:
    return [field for field in table.fields if field.name not in _generated_key(table)]


def _input_unique_keys(table: Schema) -> list[tuple[str, ...]]:
    return [key for key in table.unique_keys if key != _generated_key(table)]


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _read_with_table_name(
    snapshot: Snapshot, table: Schema, added_after: int = 0
) -> DataFrame:
    return snapshot.read(table.name, added_after=added_after).withColumn(
        "table_name", F.lit(table.name)
    )


def _validate_rows(messages: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Apply each target table's defaults and constraints, and add an `insert` key that sorts in execution order."""

    def filter_by_target(target: str) -> DataFrame:
        return messages.filter(F.col("target") == target).drop("target")

    checked_dfs = [
        flag_violations(
            filter_by_target(_UNKNOWN), {("domain", "table_name"): F.lit(True)}
        )
    ]
    for table in BASE_TABLES:
        fields = _input_fields(table)
        checked_dfs.append(
            check_rows(
                apply_defaults(filter_by_target(table.name), fields),
                fields,
                snapshot.read,
            )
        )
    unsigned_batch_id = F.col("batch_id").bitwiseXOR(-(2**63))
    return _union_by_name(checked_dfs).withColumn(
        "insert", F.format_string("%016x %s", unsigned_batch_id, "table_name")
    )


def _explode_unique_keys(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per non-null unique key value, as a string `item`, with the `reason` to report for a duplicate."""

    def build_key_struct(table: Schema, key: tuple[str, ...]) -> Column:
        reason = F.lit(f"unique:{'+'.join(key)}")
        is_applicable = reduce(and_, map(F.isnotnull, key), _targets_table(table))
        return F.struct(
            F.when(is_applicable, F.concat_ws(" ", reason, *key)).alias("item"),
            reason.alias("reason"),
        )

    tables = list(filter(_input_unique_keys, BASE_TABLES))
    key_structs = F.array(
        *(
            build_key_struct(table, key)
            for table in tables
            for key in _input_unique_keys(table)
        )
    )
    constrained_rows = df.filter(
        F.col("table_name").isin([table.name for table in tables])
    )
    return constrained_rows.select(*passthrough_columns, F.inline(key_structs)).dropna(
        subset="item"
    )


def _resolve_insert_outcomes(checked: DataFrame, transaction: Transaction) -> DataFrame:
    """Add the `outcome` column, and ensure that every row of a rejected insert has a rejection reason."""

    def apply_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
        return look_up(df, *lookups, spread_by=INSERT_FEED.key)

    def materialize(df: DataFrame) -> DataFrame:
        return transaction.materialize(df).rows

    key_columns = ["insert", "item"]
    incoming_keys = materialize(_explode_unique_keys(checked, "feed_id", "insert"))
    stored_keys = _explode_unique_keys(
        _union_by_name(
            [
                _read_with_table_name(transaction, table)
                for table in filter(_input_unique_keys, BASE_TABLES)
            ]
        )
    )
    existing_keys = materialize(
        find_existing_keys(incoming_keys, stored_keys, ["item"]).distinct()
    ).withColumn("stored", F.lit(True))
    flagged_keys = apply_lookups(incoming_keys, Lookup(existing_keys, "item", "left"))
    keys_by_insert = materialize(
        flagged_keys.groupBy(key_columns).agg(
            ((F.count("*") > 1) | (F.count("stored") > 0)).alias("taken")
        )
    )
    invalid_inserts = checked.filter(~is_valid()).select(
        "insert", F.lit("invalid").alias("outcome")
    )
    duplicate_outcome = F.lit("duplicate").alias("outcome")
    failed_inserts = materialize(
        invalid_inserts.union(
            keys_by_insert.filter("taken").select("insert", duplicate_outcome)
        ).distinct()
    )

    # Resolve unique key conflicts between the inserts that passed validation on their own.
    candidates = look_up(
        keys_by_insert,
        Lookup(failed_inserts, "insert", "left_anti"),
        spread_by=["item"],
    )
    with find_rejected_claims(
        candidates.select(key_columns).toDF("claimant", "item")
    ) as conflicts:
        duplicate_keys = materialize(
            keys_by_insert.filter("taken").select(key_columns).union(conflicts.rows)
        )
    rejections = failed_inserts.union(
        duplicate_keys.select("insert", duplicate_outcome)
    )
    outcomes = rejections.groupBy("insert").agg(
        F.max_by("outcome", F.col("outcome") == "invalid").alias("outcome")
    )
    duplicates_by_message = apply_lookups(
        incoming_keys, Lookup(duplicate_keys, key_columns, "left_semi")
    ).groupBy("feed_id")
    duplicate_reasons = materialize(
        duplicates_by_message.agg(
            F.sort_array(F.collect_set("reason")).alias("repeats")
        )
    )

    with_outcomes = apply_lookups(
        checked, Lookup(materialize(outcomes), "insert", "left")
    ).join(duplicate_reasons, "feed_id", "left")
    with_reasons = with_outcomes.withColumn(
        "reasons", F.concat("reasons", F.coalesce("repeats", F.array()))
    )
    return flag_violations(
        with_reasons, {("batch", "batch_id"): is_valid() & F.isnotnull("outcome")}
    )


def _store_committed(transaction: Transaction, check_results: Materialized) -> None:
    targets = [table for table in BASE_TABLES if check_results.measures[table.name]]
    max_id = F.lit(None).cast("bigint")
    for table in filter(_generated_key, targets):
        table_max_id = transaction.read(table.name).agg(F.max(*table.key)).scalar()
        max_id = F.when(_targets_table(table), or_zero(table_max_id)).otherwise(max_id)
    numbered = add_row_numbers(
        check_results.rows.filter(is_valid()),
        "new_id",
        ["batch_id", "feed_id"],
        group=["table_name"],
    )
    with_ids = numbered.withColumn("new_id", F.col("new_id") + max_id)
    committed = transaction.materialize(with_ids, split_by="table_name").rows

    for table in targets:
        id_columns = dict.fromkeys(_generated_key(table), F.col("new_id"))
        new_rows = cast_to_schema(
            committed.filter(_targets_table(table)).withColumns(id_columns), table
        )
        transaction.append(get_base_layout(table), new_rows)
        if table is TRIPS:
            add_to_summaries(
                transaction,
                new_rows,
                transaction.read,
                datetime.fromisoformat(check_results.measures["now"]),
            )
    receipt_columns = (
        *INSERT_FEED.required,
        "fingerprint",
        "new_id",
        *ROUTE_STATIONS.key,
    )
    transaction.append(receipts(INSERT_FEED), committed.select(*receipt_columns))


def describe_inserts(snapshot: Snapshot, report: LoadReport) -> DataFrame:
    """Return each message of a load with its `outcome` and, if committed, its `new_id` and stored report columns."""
    message_columns = ["feed_id", "batch_id", "table_name", "outcome"]
    accepted = read_receipts(snapshot, INSERT_FEED, report).withColumn(
        "outcome", F.lit("committed")
    )
    # Use a string join key so that one join covers all tables. Only route stops have no surrogate key.
    row_key = F.coalesce(
        F.col("new_id").cast("string"), F.concat_ws(" ", *ROUTE_STATIONS.key)
    )

    def read_inserted_rows(table: Schema) -> DataFrame:
        return _read_with_table_name(snapshot, table, report.added_after).withColumn(
            "row_key", F.concat_ws(" ", *table.key)
        )

    inserted = _union_by_name([read_inserted_rows(table) for table in BASE_TABLES])
    committed = accepted.select(
        *message_columns, "new_id", row_key.alias("row_key")
    ).join(inserted, ["table_name", "row_key"])
    rejected = read_rejected(snapshot, INSERT_FEED, report).select(message_columns)
    return _union_by_name([rejected, committed]).select(
        *message_columns, "new_id", *_REPORT_COLUMNS
    )


def insert_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the insert feed to the base tables, generating ids, and return the outcome of each row."""
    store = open_warehouse(spark, data_dir, store_dir)
    report = add_inserts(store, read_table(spark, data_dir, INSERT_FEED))
    return describe_inserts(store.snapshot(), report)
