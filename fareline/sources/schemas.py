"""Types, defaults and constraints for the six base tables, the keys of the two summary tables, and the six feeds.

Parquet does not enforce constraints. They are declared here as metadata, from which `fareline.quality.constraints`
builds validation checks.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. An omitted value falls back to `default`, or to the arrival time if `defaults_to_now`."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str | int, ...] = ()
    references: Schema | None = None
    default: str | None = None
    defaults_to_now: bool = False


@dataclass(frozen=True)
class Schema:
    """A table definition: its columns, primary key and single-column unique constraints."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return [self.key, *((name,) for name in self.unique)]

    @property
    def with_parents(self) -> list[Schema]:
        """The tables needed to load this one: itself and those its foreign keys reference."""
        return [
            self,
            *dict.fromkeys(
                field.references for field in self.fields if field.references
            ),
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def attributes(self) -> tuple[Field, ...]:
        """The non-key fields, which the producer supplies when the ID is generated at load time."""
        return tuple(field for field in self.fields if field.name not in self.key)


MODES = Schema(
    "transportation_modes",
    key=("mode_id",),
    unique=("mode_name",),
    fields=(
        Field("mode_id", "bigint", required=True),
        Field("mode_name", "string", required=True, max_length=30),
        Field("base_fare", "decimal(5,2)", required=True),
        Field("fare_per_mile", "decimal(4,2)"),
        Field("description", "string"),
    ),
)

STATIONS = Schema(
    "stations",
    key=("station_id",),
    fields=(
        Field("station_id", "bigint", required=True),
        Field("station_name", "string", required=True, max_length=100),
        Field("latitude", "decimal(10,8)"),
        Field("longitude", "decimal(11,8)"),
        Field("address", "string"),
        Field("city", "string", max_length=50),
        Field("state", "string", max_length=20),
        Field("zip_code", "string", max_length=10),
    ),
)

ROUTES = Schema(
    "routes",
    key=("route_id",),
    fields=(
        Field("route_id", "bigint", required=True),
        Field("route_name", "string", required=True, max_length=100),
        Field("mode_id", "bigint", references=MODES),
        Field("start_location", "string", required=True, max_length=100),
        Field("end_location", "string", required=True, max_length=100),
        Field("distance_miles", "decimal(6,2)"),
        Field("estimated_duration_minutes", "int"),
        Field(
            "status",
            "string",
            max_length=20,
            allowed=("active", "maintenance", "discontinued"),
            default="active",
        ),
    ),
)

ROUTE_STATIONS = Schema(
    "route_stations",
    key=("route_id", "station_id"),
    fields=(
        Field("route_id", "bigint", required=True, references=ROUTES),
        Field("station_id", "bigint", required=True, references=STATIONS),
        Field("stop_order", "int", required=True),
    ),
)

USERS = Schema(
    "users",
    key=("user_id",),
    unique=("username", "email"),
    fields=(
        Field("user_id", "bigint", required=True),
        Field("username", "string", required=True, max_length=50),
        Field("email", "string", required=True, max_length=100),
        Field("phone", "string", max_length=15),
        Field("registration_date", "date", required=True, defaults_to_now=True),
        Field("date_of_birth", "date"),
        Field("preferred_payment_method", "string", max_length=20, default="card"),
        Field(
            "status",
            "string",
            max_length=20,
            allowed=("active", "suspended", "inactive"),
            default="active",
        ),
    ),
)

TRIPS = Schema(
    "trips",
    key=("trip_id",),
    fields=(
        Field("trip_id", "bigint", required=True),
        Field("user_id", "bigint", required=True, references=USERS),
        Field("route_id", "bigint", required=True, references=ROUTES),
        Field("start_station_id", "bigint", references=STATIONS),
        Field("end_station_id", "bigint", references=STATIONS),
        Field("trip_date", "date", required=True, defaults_to_now=True),
        Field("start_time", "timestamp_ntz", required=True, defaults_to_now=True),
        Field("end_time", "timestamp_ntz"),
        Field("fare_paid", "decimal(6,2)", required=True),
        Field("payment_method", "string", max_length=20, default="card"),
        Field(
            "trip_status",
            "string",
            max_length=20,
            allowed=("completed", "cancelled", "in_progress"),
            default="completed",
        ),
        Field("distance_traveled", "decimal(6,2)"),
        Field("created_at", "timestamp_ntz", defaults_to_now=True),
    ),
)

BASE_TABLES = (MODES, STATIONS, ROUTES, ROUTE_STATIONS, USERS, TRIPS)

# Summary tables have constraints on their key columns only.
MONTHLY_SUMMARIES = Schema(
    "user_monthly_summaries",
    key=("user_id", "year", "month"),
    fields=(
        Field("user_id", "bigint", required=True, references=USERS),
        Field("year", "int", required=True),
        Field("month", "int", required=True, allowed=tuple(range(1, 13))),
    ),
)
ROUTE_ANALYTICS = Schema(
    "route_analytics",
    key=("route_id",),
    fields=(Field("route_id", "bigint", required=True, references=ROUTES),),
)

SUMMARY_TABLES = (MONTHLY_SUMMARIES, ROUTE_ANALYTICS)


def _build_feed_schema(name: str, *fields: Field) -> Schema:
    """Build a feed schema keyed by `feed_id`, the arrival sequence number. Rows that share one are duplicates."""
    return Schema(
        name,
        key=("feed_id",),
        fields=(Field("feed_id", "bigint", required=True), *fields),
    )


def _to_raw_fields(fields: tuple[Field, ...]) -> list[Field]:
    """Convert table fields to distinct raw input fields, with no constraints and wider decimal precision and scale."""
    widened_types = {
        f.name: "decimal(12,3)" for f in fields if f.type.startswith("decimal")
    }
    widened_types |= dict.fromkeys(("latitude", "longitude"), "decimal(13,9)")
    return list(
        dict.fromkeys(Field(f.name, widened_types.get(f.name, f.type)) for f in fields)
    )


_BATCH_ID = Field("batch_id", "bigint", required=True)
_RECEIVED_AT = Field("received_at", "timestamp_ntz", required=True)
_OMITTED = Field("omitted", "array<string>")
_PAYLOAD = Field("payload", "string")

TRIP_FEED = _build_feed_schema(
    "trip_feed",
    _BATCH_ID,
    _RECEIVED_AT,
    *(field for field in _to_raw_fields(TRIPS.fields) if field.name != "created_at"),
    _OMITTED,
)
USER_FEED = _build_feed_schema("user_feed", _RECEIVED_AT, _PAYLOAD)
STATION_FEED = _build_feed_schema("station_feed", _PAYLOAD)
ROUTE_FEED = _build_feed_schema(
    "route_feed", *_to_raw_fields(ROUTES.attributes), _OMITTED
)
STOP_FEED = _build_feed_schema("stop_feed", *_to_raw_fields(ROUTE_STATIONS.fields))
INSERT_FEED = _build_feed_schema(
    "insert_feed",
    _BATCH_ID,
    _RECEIVED_AT,
    Field("table_name", "string", required=True),
    *_to_raw_fields(
        tuple(
            f
            for table in BASE_TABLES
            for f in table.fields
            if f.name not in ("trip_id", "created_at")
        )
    ),
    _OMITTED,
)

FEEDS = (TRIP_FEED, USER_FEED, STATION_FEED, ROUTE_FEED, STOP_FEED, INSERT_FEED)
