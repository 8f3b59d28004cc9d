"""Command-line interface. See `python -m fareline --help`."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession

from fareline.catalog import QUERIES, Query
from fareline.quality.reconciliation import find_stale_summaries
from fareline.quality.violations import audit_tables
from fareline.session import build_session
from fareline.settings import MONTHS_TO_KEEP
from fareline.sources.schemas import (
    BASE_TABLES,
    FEEDS,
    INSERT_FEED,
    ROUTE_FEED,
    STATION_FEED,
    STOP_FEED,
    SUMMARY_TABLES,
    TRIP_FEED,
    TRIPS,
    USER_FEED,
    Schema,
)
from fareline.sources.store import Store
from fareline.sources.tables import table_reader
from fareline.streaming import totals
from fareline.streaming.runner import read_file_stream
from fareline.streaming.trips import ingest_continuously, maintain_trip_master
from fareline.warehouse.batches import add_trip_batches
from fareline.warehouse.dimensions import add_routes, add_stations, add_stops, add_users
from fareline.warehouse.ingest import add_trips, reload_trips
from fareline.warehouse.insert_feed import add_inserts
from fareline.warehouse.intake import LoadReport, release_quarantine
from fareline.warehouse.layout import RIDER_MONTHS, ROUTE_SUMMARY
from fareline.warehouse.publishing import (
    REPORTS,
    export_reports,
    register_reports,
    serve_report,
)
from fareline.warehouse.upkeep import compact, purge_expired, refresh
from fareline.warehouse.voiding import remove_trips

Arguments = argparse.Namespace

_LOADERS: dict[str, tuple[Schema, Callable[[Store, DataFrame], LoadReport]]] = {
    "users": (USER_FEED, add_users),
    "stations": (STATION_FEED, add_stations),
    "routes": (ROUTE_FEED, add_routes),
    "stops": (STOP_FEED, add_stops),
    "trips": (TRIP_FEED, add_trips),
    "trip-batches": (TRIP_FEED, add_trip_batches),
    "replacement-trips": (TRIP_FEED, reload_trips),
    "inserts": (INSERT_FEED, add_inserts),
}
_FEEDS = {feed.name: feed for feed in FEEDS}

# Maps each table to the function that starts its streaming query, called with (trips, table reader, store, interval).
_STREAMS = {
    "rider_month_totals": lambda trips, _, store, interval: totals.maintain_rider_months(
        trips, store, interval
    ),
    "route_totals": lambda trips, _, store, interval: totals.maintain_route_totals(
        trips, store, interval
    ),
    "hourly_demand": totals.maintain_hourly_demand,
    "mode_comparison": totals.maintain_mode_comparison,
    "trip_master": maintain_trip_master,
}


def _read_feed(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read new or released feed messages. Exit on missing columns, which Spark would otherwise read as nulls."""
    if missing := set(schema.columns) - set(spark.read.parquet(path).columns):
        raise SystemExit(
            f"{path} is not a {schema.name}: it lacks {', '.join(sorted(missing))}"
        )
    return spark.read.schema(f"{schema.ddl}, fingerprint bigint").parquet(path)


def _load(store: Store, args: Arguments) -> dict:
    """Load Parquet feed messages into the warehouse."""
    schema, loader = _LOADERS[args.kind]
    return asdict(loader(store, _read_feed(store.spark, args.feed, schema)))


def _release(store: Store, args: Arguments) -> dict:
    """Move a feed's quarantined messages to a new directory for reprocessing."""
    release_quarantine(store, _FEEDS[args.feed_name], args.target_dir)
    return {"version": store.version()}


def _refresh(store: Store, args: Arguments) -> dict:
    """Ingest a trip feed, then apply the retention policy."""
    messages = _read_feed(store.spark, args.feed, TRIP_FEED)
    return asdict(refresh(store, messages, args.as_of, args.months_to_keep))


def _purge(store: Store, args: Arguments) -> dict:
    """Apply the retention policy."""
    return {"deleted": purge_expired(store, args.as_of, args.months_to_keep)}


def _void(store: Store, args: Arguments) -> dict:
    """Delete the trips that match a SQL condition and subtract them from both summary tables."""
    return {
        "voided": remove_trips(
            store, store.read(TRIPS.name).filter(args.condition), datetime.now()
        )
    }


def _watch(store: Store, args: Arguments) -> dict:
    """Ingest trip feed files as they arrive in a directory."""
    messages = read_file_stream(store.spark, args.feed, TRIP_FEED, args.files_per_batch)
    ingest_continuously(messages, store, args.interval).awaitTermination()
    return {"version": store.version()}


def _follow(store: Store, args: Arguments) -> dict:
    """Incrementally update one table as files of validated trips arrive in a directory."""
    trips = read_file_stream(store.spark, args.trips_dir, TRIPS, args.files_per_batch)
    _STREAMS[args.table](
        trips, table_reader(store.spark, args.data_dir), store, args.interval
    ).awaitTermination()
    return {"version": store.version()}


def _report(store: Store, args: Arguments) -> DataFrame:
    """Serve one report from the stored tables and summaries."""
    return serve_report(store, args.report, args.as_of, args.user_id)


def _sql(store: Store, args: Arguments) -> DataFrame:
    """Run a SQL statement over the warehouse's tables and reports."""
    snapshot = store.snapshot()
    for name in snapshot.schemas:
        snapshot.read(name).createOrReplaceTempView(name)
    if TRIPS.name in snapshot:
        register_reports(snapshot, args.as_of)
    return store.spark.sql(args.statement)


def _export(store: Store, args: Arguments) -> DataFrame:
    """Write the eight reports as Parquet and CSV extracts."""
    return export_reports(
        store.spark, register_reports(store.snapshot(), args.as_of), args.target_dir
    )


def _audit(store: Store, args: Arguments) -> DataFrame:
    """List constraint violations in the stored tables and summaries."""
    return audit_tables(store.snapshot().read, (*BASE_TABLES, *SUMMARY_TABLES))


def _reconcile(store: Store, args: Arguments) -> DataFrame:
    """List the summary rows that are inconsistent with the stored trips."""
    return find_stale_summaries(
        *map(store.snapshot().read, (RIDER_MONTHS.name, ROUTE_SUMMARY.name, TRIPS.name))
    )


def _compact(store: Store, args: Arguments) -> dict:
    """Compact fragmented month partitions and cluster their trips by the lookup column."""
    compact(store, args.lookup_column)
    return {"version": store.version()}


def _list_unreferenced(store: Store, args: Arguments) -> list[str]:
    """List the directories that the warehouse no longer references."""
    return store.unreferenced()


_OPTIONS: dict[str, dict] = {
    "kind": {"choices": list(_LOADERS)},
    "feed": {"help": "Parquet file or folder of feed messages"},
    "feed_name": {"choices": list(_FEEDS)},
    "table": {"choices": list(_STREAMS)},
    "trips_dir": {"help": "folder in which Parquet files of trips arrive"},
    "data_dir": {"help": "folder with one NAME.parquet per table"},
    "statement": {},
    "condition": {"help": "such as \"trip_status = 'cancelled'\""},
    "report": {"choices": list(REPORTS)},
    "target_dir": {},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the run date, YYYY-MM-DD; default: today",
    },
    "--user-id": {"type": int, "help": "only this rider's dashboard"},
    "--files-per-batch": {
        "type": int,
        "help": "most files in one micro-batch; the others wait for the next",
    },
    "--months-to-keep": {"type": int, "default": MONTHS_TO_KEEP},
    "--interval": {"help": "such as '1 minute'; without it, stop once caught up"},
    "--lookup-column": {"choices": TRIPS.columns, "default": "user_id"},
}

_STORE_COMMANDS = {
    "load": (_load, "kind", "feed"),
    "release": (_release, "feed_name", "target_dir"),
    "refresh": (_refresh, "feed", "--as-of", "--months-to-keep"),
    "purge": (_purge, "--as-of", "--months-to-keep"),
    "void": (_void, "condition"),
    "watch": (_watch, "feed", "--interval", "--files-per-batch"),
    "follow": (
        _follow,
        "table",
        "trips_dir",
        "data_dir",
        "--interval",
        "--files-per-batch",
    ),
    "report": (_report, "report", "--as-of", "--user-id"),
    "sql": (_sql, "statement", "--as-of"),
    "export": (_export, "target_dir", "--as-of"),
    "audit": (_audit,),
    "reconcile": (_reconcile,),
    "compact": (_compact, "--lookup-column"),
    "unreferenced": (_list_unreferenced,),
}


def _make_converter(annotation: object) -> Callable[[str], object]:
    """Return an argparse converter for a type. Lists are comma-separated, and optional types parse 'none' as None."""
    if isinstance(annotation, UnionType):
        (inner_type,) = set(typing.get_args(annotation)) - {NoneType}
        return lambda text: (
            None if text == "none" else _make_converter(inner_type)(text)
        )
    if typing.get_origin(annotation) is Sequence:
        return lambda text: text.split(",")
    return date.fromisoformat if annotation is date else annotation


def _add_query_options(parser: argparse.ArgumentParser, query: Query) -> None:
    """Add a CLI option for each query parameter. The run date defaults to today."""
    _, _, *parameters = inspect.signature(query).parameters.values()
    parser.add_argument("data_dir", **_OPTIONS["data_dir"])
    for parameter in parameters:
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=_make_converter(parameter.annotation),
            default=date.today() if parameter.name == "as_of" else parameter.default,
            help="default: %(default)s",
        )

    def run(spark: SparkSession, args: Arguments) -> DataFrame:
        return query(
            spark,
            args.data_dir,
            *(getattr(args, parameter.name) for parameter in parameters),
        )

    parser.set_defaults(run=run)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `run`, a handler that takes the session and parsed arguments."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, such as 'local[*]'")
    common.add_argument(
        "--output",
        help="write resulting rows to this new Parquet folder instead of showing the first",
    )

    def add_command(
        commands: argparse._SubParsersAction, name: str, action: Callable
    ) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(action)
        return commands.add_parser(
            name,
            parents=[common],
            help=docstring.splitlines()[0],
            description=docstring,
        )

    parser = argparse.ArgumentParser(
        prog="fareline", description="Transit fare and ridership analytics on Spark."
    )
    groups = parser.add_subparsers(required=True)
    query_parser = groups.add_parser("query", help="run a named query on source tables")
    query_commands = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        _add_query_options(add_command(query_commands, name, query), query)

    warehouse_parser = groups.add_parser(
        "warehouse", help="operate a warehouse made by 'query build_warehouse'"
    )
    store_commands = warehouse_parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, *options) in _STORE_COMMANDS.items():
        command = add_command(store_commands, name, action)
        command.add_argument("store_dir")
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        command.set_defaults(
            run=lambda spark, args, action=action: action(
                Store(spark, args.store_dir), args
            )
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Show or write a DataFrame result, and print any other result as JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("fareline").setLevel(logging.INFO)
    result = args.run(build_session(args.master), args)
    if not isinstance(result, DataFrame):
        print(json.dumps(result, indent=2))
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
