"""A Parquet table store with atomic multi-table transactions.

Spark cannot update Parquet in place, and a load modifies several tables. Every write therefore goes to a new directory,
and a small versioned manifest, written last, lists the directories (segments) that make up each table:

    ROOT/_manifests/00000007.json
    ROOT/trips/<write id>/period=2024-08-01/part-*.parquet

An interrupted job commits nothing, and readers get snapshot isolation. The store never deletes data:
`Store.unreferenced` lists the directories that can be cleaned up. Use only one writer at a time.

Small segments from repeated appends are compacted automatically on commit, which keeps the manifest small.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.functions.dates import month_start
from fareline.functions.totals import merge_partial_totals
from fareline.session import run_concurrently
from fareline.sources.files import Location
from fareline.sources.scratch import Materialized, create_scratch_dir

MonthFilter = Callable[[date], bool]

_MANIFESTS = "_manifests"
_PERIOD = "period"
# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# This many segments in one month and tier trigger compaction into the next tier. Tiering limits write amplification.
MERGE_WIDTH = 16


@dataclass(frozen=True)
class Table:
    """The name and physical layout of a stored table.

    `dated_by` is a SQL date expression: the table is partitioned by its month and sorted by `sort_by`. With
    `lookup_rows`, files are also range-partitioned on `sort_by` with row groups of that many rows, so that lookups can
    skip data using Parquet statistics. Rows appended to an `additive` table are partial aggregates, which are summed
    by key when the table is read or compacted.
    """

    name: str
    dated_by: str | None = None
    sort_by: tuple[str, ...] = ()
    lookup_rows: int | None = None
    additive: bool = False

    def month(self) -> Column:
        """Return the partition expression: the first day of the `dated_by` month."""
        return month_start(F.expr(self.dated_by))


class Segment(NamedTuple):
    """A table's data directory, the first day of its month (None if it can hold any) and the version that added it.

    The path is relative to the store root so the store can be relocated. Attached external files use a full URI.
    The tier is the number of times the segment's rows have been compacted.
    """

    path: str
    month: str | None
    version: int
    tier: int = 0

    @property
    def is_attached(self) -> bool:
        return bool(urlsplit(self.path).scheme)

    def may_hold(self, months: MonthFilter | None) -> bool:
        return (
            months is None
            or self.month is None
            or months(date.fromisoformat(self.month))
        )


class Snapshot:
    """All tables of a store as of one version. Version 0 is empty."""

    def __init__(self, store: Store, version: int):
        manifest = json.loads(store.manifest(version).read_text()) if version else {}
        self.store = store
        self.version = version
        self.schemas: dict[str, dict] = manifest.get("schemas", {})
        self.segments = {
            name: [Segment(*s) for s in entries]
            for name, entries in manifest.get("segments", {}).items()
        }
        self.last_batches: dict[str, int] = manifest.get("last_batches", {})
        self.additive: set[str] = set(manifest.get("additive", ()))

    def __contains__(self, name: str) -> bool:
        return name in self.schemas

    def read(
        self, name: str, months: MonthFilter | None = None, added_after: int = 0
    ) -> DataFrame:
        """Read a table, pruning segments that cannot match `months` or are not newer than version `added_after`."""
        if name not in self:
            raise LookupError(f"{self.store.root.uri} has no table {name}")
        return self._read(
            name,
            [
                s
                for s in self.segments[name]
                if s.may_hold(months) and s.version > added_after
            ],
        )

    def _read(self, name: str, segments: Sequence[Segment]) -> DataFrame:
        counts = Counter(segment.month for segment in segments)
        if name not in self.additive or len(counts) == len(segments):
            return self._scan(name, segments)
        aggregated_df = self._scan(
            name, [segment for segment in segments if counts[segment.month] == 1]
        )
        return aggregated_df.union(
            merge_partial_totals(
                self._scan(name, [s for s in segments if counts[s.month] > 1])
            )
        )

    def _scan(self, name: str, segments: Sequence[Segment]) -> DataFrame:
        """Union the segments. Attached ones are read separately, as they may be partitioned, which reorders columns."""
        schema = StructType.fromJson(self.schemas[name])
        reader = self.store.spark.read.schema(schema)
        managed_paths = [
            f"{self.store.root.uri}/{segment.path}"
            for segment in segments
            if not segment.is_attached
        ]
        dfs = [
            reader.parquet(segment.path).select(schema.names)
            for segment in segments
            if segment.is_attached
        ]
        return reduce(
            DataFrame.union,
            [*dfs, reader.parquet(*managed_paths)] if managed_paths or not dfs else dfs,
        )

    def has_batch(self, writer_id: str, batch_id: int) -> bool:
        """Return whether the writer has already committed this batch. Assumes monotonically increasing batch IDs."""
        return (
            writer_id in self.last_batches and batch_id <= self.last_batches[writer_id]
        )


class Transaction(Snapshot):
    """A mutable snapshot. Writes are deferred until commit, so its reads do not see its own pending rows."""

    def __init__(self, store: Store, version: int, exit_stack: ExitStack):
        super().__init__(store, version)
        self._cleanup = exit_stack
        self._opened_as = self._to_json()
        self._pending: list[tuple[Table, DataFrame]] = []

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed. A transaction can write to each table at most once."""
        if any(table.name == pending_table.name for pending_table, _ in self._pending):
            raise ValueError(f"{table.name} already has a write in this transaction")
        table_schema = StructType.fromJson(
            self.schemas.setdefault(table.name, df.schema.jsonValue())
        )
        if table_schema.simpleString() != df.schema.simpleString():
            raise ValueError(
                f"{table.name} holds {table_schema.simpleString()}, not {df.schema.simpleString()}"
            )
        self.segments.setdefault(table.name, [])
        if table.additive:
            self.additive.add(table.name)
        self._pending.append((table, df))

    def replace(
        self, table: Table, df: DataFrame, months: MonthFilter | None = None
    ) -> None:
        """Overwrite the rows that `read(table.name, months)` returns with `df`."""
        self.truncate(table.name, months=months)
        self.append(table, df)

    def truncate(self, *names: str, months: MonthFilter | None = None) -> None:
        """Remove the rows that `read(name, months)` returns from each table, ignoring tables that do not exist."""
        for name in self.segments.keys() & names:
            self.segments[name] = [
                segment
                for segment in self.segments[name]
                if not segment.may_hold(months)
            ]

    def attach(self, name: str, ddl: str, *paths: str) -> None:
        """Register zero or more Parquet paths as an external table, without copying. The files must not change."""
        locations = [Location(self.store.spark, path) for path in paths]
        if missing_uris := [
            location.uri for location in locations if not location.exists()
        ]:
            raise FileNotFoundError(*missing_uris)
        self.schemas[name] = StructType.fromDDL(ddl).jsonValue()
        self.segments[name] = [
            Segment(location.uri, None, self.version + 1) for location in locations
        ]

    def record_batch(self, writer_id: str, batch_id: int) -> None:
        """Mark the batch as processed, committing its ID atomically with the data. See `has_batch`."""
        self.last_batches[writer_id] = batch_id

    def materialize(
        self, df: DataFrame, split_by: str | None = None, **measures: Column
    ) -> Materialized:
        """Materialize a DataFrame that several writes depend on, and keep it until the transaction ends."""
        return self._cleanup.enter_context(Materialized(df, split_by, **measures))

    def commit(self) -> None:
        """Run pending writes and compactions concurrently, then write the manifest if anything changed."""
        writes = [(table, df, self.version + 1, 0) for table, df in self._pending]
        writes += [
            compaction
            for table, _ in self._pending
            for compaction in self._take_crowded(table)
        ]
        new_segments = run_concurrently(
            self.store.spark, (partial(self._write, *write) for write in writes)
        )
        for (table, *_), segments in zip(writes, new_segments):
            self.segments[table.name] += segments
        if self._to_json() != self._opened_as:
            self.store.manifest(self.version + 1).create_text(self._to_json())

    def _take_crowded(
        self, table: Table
    ) -> Iterator[tuple[Table, DataFrame, int, int]]:
        """Remove segments due for compaction from the table, and yield the `_write` arguments to rewrite them."""
        managed = [
            segment for segment in self.segments[table.name] if not segment.is_attached
        ]
        counts = Counter((segment.month, segment.tier) for segment in managed)
        for tier in {
            tier for (_, tier), count in counts.items() if count >= MERGE_WIDTH
        }:
            to_compact = [
                s
                for s in managed
                if s.tier == tier and counts[s.month, tier] >= MERGE_WIDTH
            ]
            self.segments[table.name] = [
                s for s in self.segments[table.name] if s not in to_compact
            ]
            yield table, self._read(table.name, to_compact), max(
                s.version for s in to_compact
            ), tier + 1

    def _to_json(self) -> str:
        table_metadata = {
            "schemas": self.schemas,
            "segments": self.segments,
            "additive": sorted(self.additive),
        }
        return json.dumps({**table_metadata, "last_batches": self.last_batches})

    def _write(
        self, table: Table, df: DataFrame, version: int, tier: int
    ) -> list[Segment]:
        path = f"{table.name}/{uuid4().hex}"
        output_dir = self.store.root / path
        if table.dated_by is None:
            df.write.parquet(output_dir.uri)
            return [Segment(path, None, version, tier)]

        output_df = df.withColumn(_PERIOD, table.month())
        # Range partitioning and rebalancing both handle skew by spreading a large month across many tasks.
        if table.lookup_rows:
            output_df = output_df.repartitionByRange(_PERIOD, *table.sort_by)
            options = {"parquet.block.row.count.limit": table.lookup_rows}
        else:
            output_df = output_df.hint("rebalance", _PERIOD)
            options = {}
        writer = output_df.sortWithinPartitions(_PERIOD, *table.sort_by).write.options(
            **options
        )
        writer.partitionBy(_PERIOD).parquet(output_dir.uri)
        periods = [
            name.removeprefix(f"{_PERIOD}=")
            for name in output_dir.children()
            if name.startswith(_PERIOD)
        ]
        return [
            Segment(
                f"{path}/{_PERIOD}={p}",
                None if p == NULL_PARTITION else p,
                version,
                tier,
            )
            for p in periods
        ]


class Store:
    """The tables under one root directory, which need not exist yet. Defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            Location(spark, root) if root else create_scratch_dir(spark, "store")
        )

    def manifest(self, version: int) -> Location:
        return self.root / f"{_MANIFESTS}/{version:08d}.json"

    def version(self) -> int:
        """Return the latest committed version. Versions are contiguous, so binary search avoids a directory listing."""
        upper = 1
        while self.manifest(upper).exists():
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: not self.manifest(n).exists(),
            )
            - 1
        )

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self, self.version())

    def read(self, name: str) -> DataFrame:
        """Read a full table at the latest committed version."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit its changes as one version, unless the block raises.

        Raises FileExistsError, and commits nothing, if a concurrent writer has committed first.
        """
        with ExitStack() as exit_stack:
            transaction = Transaction(self, self.version(), exit_stack)
            yield transaction
            transaction.commit()

    def unreferenced(self) -> list[str]:
        """List table directories the latest version does not reference: replaced, expired or orphaned by a failed job.

        They are safe to delete while no job is writing and no reader holds an older snapshot.
        """
        segments_by_table = self.snapshot().segments
        live_paths = {
            segment.path
            for segments in segments_by_table.values()
            for segment in segments
        }
        live_parent_dirs = {path.rpartition("/")[0] for path in live_paths}
        paths = []
        for subdir in (
            f"{table}/{name}"
            for table in segments_by_table
            for name in (self.root / table).children()
        ):
            if subdir in live_parent_dirs:
                paths += [
                    f"{subdir}/{name}"
                    for name in (self.root / subdir).children()
                    if name.startswith(_PERIOD)
                ]
            else:
                paths.append(subdir)
        return [f"{self.root.uri}/{path}" for path in paths if path not in live_paths]


def store_table(df: DataFrame, table: Table, root: str | None = None) -> DataFrame:
    """Overwrite a table in the store at `root` with `df`, and return the stored table."""
    store = Store(df.sparkSession, root)
    with store.transaction() as transaction:
        transaction.replace(table, df)
    return store.read(table.name)
