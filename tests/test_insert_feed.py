"""Test inserts with auto-generated IDs against known outcomes and a sequential replay of a full feed."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from fareline.quality.reconciliation import find_stale_summaries
from fareline.sources.schemas import (
    BASE_TABLES,
    INSERT_FEED,
    MODES,
    ROUTE_STATIONS,
    USERS,
)
from fareline.sources.tables import table_path
from fareline.warehouse.build import open_warehouse
from fareline.warehouse.insert_feed import add_inserts, describe_inserts, insert_rows
from tests.builders import to_dataframe, sorted_values, values, write_source
from tests.datasets import small_tables


def make_rider(username, email, **columns):
    """Return the table name and column values for a synthetic user insert."""
    return "users", {
        "username": username,
        "email": email,
        "omitted": "registration_date status",
        **columns,
    }


RIDE = {
    "user_id": 1,
    "route_id": 1,
    "fare_paid": "1.005",
    "omitted": "trip_date start_time",
}
STOP = {"route_id": 1, "station_id": 3, "stop_order": 5}
FAILED_BATCH_REASONS = ["batch:batch_id"]
# Each case is (batch ID, (table, columns), expected outcome, expected new ID, expected rejection reasons).
CASES = [
    (-2, make_rider("a", "a", user_id=1), "committed", 5, None),
    (-1, make_rider("a", "x"), "duplicate", None, ["unique:username"]),
    (-1, make_rider("b", "b"), "duplicate", None, FAILED_BATCH_REASONS),
    (3, make_rider("b", "x", fare_paid="99999"), "committed", 6, None),
    (3, ("tickets", {}), "invalid", None, ["domain:table_name"]),
    (4, make_rider("c", "c", status="maintenance"), "invalid", None, ["domain:status"]),
    (4, make_rider("rider1", "d"), "invalid", None, ["unique:username"]),
    (5, make_rider("e", "e"), "duplicate", None, ["unique:email"]),
    (5, make_rider("f", "e"), "duplicate", None, ["unique:email"]),
    (7, ("trips", RIDE), "committed", 10, None),
    (6, ("trips", RIDE), "committed", 9, None),
    (8, ("trips", RIDE | {"user_id": 5}), "invalid", None, ["foreign_key:user_id"]),
    (9, ("route_stations", STOP), "committed", None, None),
    (10, ("route_stations", STOP), "duplicate", None, ["unique:route_id+station_id"]),
    (
        11,
        (MODES.name, {"mode_name": "tram", "base_fare": "999.995"}),
        "invalid",
        None,
        ["bounds:base_fare"],
    ),
    (
        12,
        (MODES.name, {"mode_name": "tram", "base_fare": "999.994"}),
        "committed",
        4,
        None,
    ),
]


def test_inserts_are_atomic_and_idempotent(spark, configure, small_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    store = open_warehouse(spark, small_dir)
    messages = [
        {
            "feed_id": feed_id,
            "batch_id": batch_id,
            "received_at": "2024-09-02 10:00",
            "table_name": table,
            **columns,
        }
        for feed_id, (batch_id, (table, columns), *_) in enumerate(CASES)
    ]
    feed = to_dataframe(spark, INSERT_FEED, messages + messages[:4])
    report = add_inserts(store, feed)

    outcomes = describe_inserts(store.snapshot(), report)
    assert sorted_values(outcomes, "feed_id", "outcome", "new_id") == [
        (n, *case[2:4]) for n, case in enumerate(CASES)
    ]
    quarantined = dict(
        values(store.read("insert_feed_quarantine"), "feed_id", "reasons")
    )
    assert quarantined == {
        feed_id: case[4] for feed_id, case in enumerate(CASES) if case[4]
    }
    inserted_trip = store.read("trips").filter("trip_id = 9")
    assert values(
        inserted_trip, "trip_date", "fare_paid", "payment_method", "created_at"
    ) == [("2024-09-02", "1.01", None, "2024-09-02 10:00:00")]
    assert find_stale_summaries(
        *map(store.read, ("user_monthly_summaries", "route_analytics", "trips"))
    ).isEmpty()
    version = store.version()
    assert (add_inserts(store, feed).accepted, store.version()) == (0, version)


def test_null_keys_do_not_conflict_and_table_names_are_preserved(spark, tmp_path):
    tables = small_tables()
    # Inject bad data into the stored tables: a duplicate row and rows with null keys.
    tables[USERS] += [tables[USERS][0], {"user_id": 5}]
    tables[ROUTE_STATIONS] += [{"station_id": 3}]
    cases = [
        *(
            ((name, {}), "invalid", ["domain:table_name"])
            for name in (None, "", "unknown", "Users", "a/b=c%20")
        ),
        (make_rider("rider1", "new"), "duplicate", ["unique:username"]),
        (make_rider(None, "nameless"), "invalid", ["not_null:username"]),
        (
            make_rider("", "", mode_name="Tram", route_id=1, station_id=1),
            "committed",
            None,
        ),
        (
            ("route_stations", STOP | {"route_id": None}),
            "invalid",
            ["not_null:route_id"],
        ),
        (("route_stations", STOP), "committed", None),
    ]
    messages = [
        {
            "feed_id": feed_id,
            "batch_id": feed_id,
            "received_at": "2024-09-02 10:00",
            "table_name": table,
            **columns,
        }
        for feed_id, ((table, columns), *_) in enumerate(cases)
    ]
    store = open_warehouse(spark, write_source(tmp_path, tables))
    report = add_inserts(store, to_dataframe(spark, INSERT_FEED, messages * 2))

    outcomes = sorted_values(
        describe_inserts(store.snapshot(), report), "feed_id", "table_name", "outcome"
    )
    assert outcomes == [
        (feed_id, table, outcome)
        for feed_id, ((table, _), outcome, _) in enumerate(cases)
    ]
    quarantined = dict(
        values(store.read("insert_feed_quarantine"), "feed_id", "reasons")
    )
    assert quarantined == {
        feed_id: reasons for feed_id, (*_, reasons) in enumerate(cases) if reasons
    }


def test_plan_prunes_partitions_per_table_and_shares_one_lookup(
    spark, materialized_plans, explain, town_dir
):
    outcomes_plan = explain(insert_rows(spark, town_dir))
    plans = "".join(materialized_plans)
    targets = re.findall(r"PartitionFilters: \[[^]]*target#\d+ = (\w+)", plans)
    assert sorted(targets) == sorted(
        ["unknown", *(table.name for table in BASE_TABLES)]
    )
    assert (
        len(re.findall(r"FileScan parquet \[(?:username|email).*users\.parquet", plans))
        == 1
    )
    assert len(re.findall(r"FileScan.*insert_feed_receipts", outcomes_plan)) == 1


def expected_stored_row(message, table, stored):
    """Return the row that should be stored for a message, or None if it violates a constraint."""
    row = {}
    for field in table.attributes if len(table.key) == 1 else table.fields:
        value = message.get(field.name)
        now = message["received_at"]
        if value is None and field.name in [*(message["omitted"] or ()), "created_at"]:
            value = (
                (now.date() if field.type == "date" else now)
                if field.defaults_to_now
                else field.default
            )
        if isinstance(value, Decimal):
            precision, scale = map(int, field.type[8:-1].split(","))
            if abs(
                value := value.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
            ) >= 10 ** (precision - scale):
                return None
        parent = field.references
        if value is None and field.required:
            return None
        if value is not None and (
            (field.max_length and len(value) > field.max_length)
            or (field.allowed and value not in field.allowed)
            or (
                parent
                and value
                not in (parent_row[parent.key[0]] for parent_row in stored[parent])
            )
        ):
            return None
        row[field.name] = value
    return row


def test_full_feed_matches_sequential_inserts(spark, town_dir):
    stored = {
        table: pq.read_table(table_path(town_dir, table)).to_pylist()
        for table in (*BASE_TABLES, INSERT_FEED)
    }

    def get_unique_keys(table, rows):
        keys = [key for key in table.unique_keys if key != table.key or len(key) > 1]
        return [(key, *(row[name] for name in key)) for key in keys for row in rows]

    existing_keys = {
        key for table in BASE_TABLES for key in get_unique_keys(table, stored[table])
    }
    last_ids = {
        table: max(row[table.key[0]] for row in stored[table]) for table in BASE_TABLES
    }
    inserts, expected = defaultdict(dict), {}
    for message in stored[INSERT_FEED]:
        inserts[message["batch_id"], message["table_name"]][
            message["feed_id"]
        ] = message
    for (_, table_name), messages in sorted(inserts.items()):
        table = next((table for table in BASE_TABLES if table.name == table_name), None)
        rows = {
            feed_id: table and expected_stored_row(messages[feed_id], table, stored)
            for feed_id in sorted(messages)
        }
        if None in rows.values():
            expected |= dict.fromkeys(rows, {"outcome": "invalid"})
        elif len(
            set(batch_keys := get_unique_keys(table, rows.values())) - existing_keys
        ) < len(batch_keys):
            expected |= dict.fromkeys(rows, {"outcome": "duplicate"})
        else:
            existing_keys.update(batch_keys)
            for feed_id, row in rows.items():
                last_ids[table] += 1
                new_id = last_ids[table] if len(table.key) == 1 else None
                expected[feed_id] = row | {"outcome": "committed", "new_id": new_id}

    result = (
        insert_rows(spark, town_dir)
        .drop("batch_id", "table_name")
        .toArrow()
        .to_pylist()
    )
    assert len(result) == len(expected)
    assert {row["outcome"] for row in result} == {"committed", "duplicate", "invalid"}
    for row in result:
        expected_row = expected[row.pop("feed_id")]
        assert row == {name: expected_row.get(name) for name in row}
