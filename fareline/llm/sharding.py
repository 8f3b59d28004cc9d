"""Size-balanced shards clustered by metadata, using k-d tree partitioning (Bentley, 1975).

Each tree node represents a range of shards. It is split along its widest dimension at the byte-weighted median, or at
the proportional quantile if its shard count is odd. All nodes in a level are split together using exact running
totals over a narrow table, so document text is not shuffled while the tree is built.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.columns import (
    document_key,
    join_on_struct,
    text_bytes,
    tie_breaker,
    unique_column_name,
    expand_struct,
)
from fareline.operators.joins import Lookup, look_up
from fareline.operators.ordering import Ordering, add_row_numbers
from fareline.settings import SLICE_ROWS
from fareline.sources.scratch import Materialized

# Per-row overhead for the id, added to the text size.
ROW_BYTES = 8
# Limits the number of nodes per tree level, since they are broadcast.
MAX_SHARDS = 1_000_000

# Identical texts are co-located as long as their total size is at most this fraction of a shard.
_MAX_GROUP_SHARE = 0.1
# A document whose duplicates exceed this fraction of all rows is a hot key, and its rows are numbered across tasks.
_HOT_KEY_SHARE = 1e-5
_KEY = ("doc_id", "text_hash")


def corpus_dimensions() -> list[Column]:
    """Return source, language and log-length dimensions, so readers filtering on one of them can skip most shards."""
    return [F.hash("source"), F.hash("lang"), F.log1p(F.octet_length(text_bytes()))]


def plan_shards(
    docs: DataFrame,
    dimensions: Sequence[Column],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Build a manifest with `doc_id`, `text_hash`, `size`, `text_crc32`, `shard` and `slot` for each row of `docs`.

    Specify either the number of `shards` or `target_bytes` per shard. `dimensions` are numeric expressions, min-max
    scaled over the corpus; null and non-finite values map to the minimum. Slots start at 0 in each shard, in id order.

    Identical texts share a shard unless their total size exceeds both a tenth of a shard and the largest document. In
    that case their rows may be split in id order to keep shards balanced. Other ties are broken by text hash. Null
    text has zero bytes and a null checksum. Each duplicate row gets its own slot, and null ids sort first. Small
    inputs may leave some shards empty, and empty input returns an empty manifest.
    """
    if (shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either shards or target_bytes"
        )
    if (target_bytes if shards is None else shards) < 1:
        raise ValueError("shards or target_bytes must be positive")
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    metadata = docs.select(
        F.monotonically_increasing_id().alias("row"),
        *_key_columns(),
        (F.octet_length(text_bytes()).cast("bigint") + ROW_BYTES).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        *(
            _finite_or_null(dimension).alias(axis)
            for axis, dimension in zip(axes, dimensions)
        ),
    )
    bounds = {
        f"{agg_func.__name__}_{axis}": agg_func(axis)
        for axis in axes
        for agg_func in (F.min, F.max)
    }
    with Materialized(
        metadata, bytes=F.sum("size"), largest=F.max("size"), **bounds
    ) as materialized:
        shards = shards or max(
            1, math.ceil((materialized.measures["bytes"] or 0) / target_bytes)
        )
        if shards > MAX_SHARDS:
            raise ValueError(f"{shards} shards are more than {MAX_SHARDS}")
        level = Materialized(_build_root_node(materialized, axes, shards))

    for _ in range((shards - 1).bit_length()):
        with level as parents:
            level = _split_nodes(parents.rows, axes)
    assignments = level.rows.select(*_KEY, "size", "text_crc32", "shard", "row")
    return add_row_numbers(
        assignments, "slot", by=[*_KEY, "row"], group=["shard"], first=0
    ).drop("row")


def assign_shards(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add `shard` and `slot` from the manifest to `docs`, replacing any existing columns with those names.

    Rows with the same id and text are assigned slots in order of a hash of their other columns. Hot keys and keys that
    span a shard boundary are distributed across tasks. Empty input returns no rows.
    """
    key_col = unique_column_name(docs, "document")
    doc_key = F.struct(*_key_columns())
    per_document = manifest.groupBy(F.struct(*_KEY).alias(key_col)).agg(
        F.struct(F.min("shard").alias("shard"), F.min("slot").alias("slot")).alias(
            "first_place"
        ),
        F.count("*").alias("repeats"),
        (F.min("shard") < F.max("shard")).alias("is_cut"),
    )
    key_stats = Materialized(per_document, total=F.sum("repeats"))
    first_slots = key_stats.rows.select(key_col, "first_place")
    hot_key_threshold = max(
        SLICE_ROWS.of(docs.sparkSession),
        _HOT_KEY_SHARE * (key_stats.measures["total"] or 0),
    )
    hot_keys = key_stats.rows.filter(
        F.col("is_cut") | (F.col("repeats") > hot_key_threshold)
    ).select(key_col)
    if hot_keys.isEmpty():
        return _assign_consecutive_slots(docs, first_slots)

    # Each shard boundary splits at most one document, so fewer than MAX_SHARDS + 1 / _HOT_KEY_SHARE keys are broadcast.
    def join_hot_keys(df: DataFrame, join_key: Column, how: str) -> DataFrame:
        return join_on_struct(df, join_key, F.broadcast(hot_keys), how).drop(key_col)

    regular_docs, hot_docs = (
        join_hot_keys(docs, doc_key, how) for how in ("left_anti", "left_semi")
    )
    hot_manifest = join_hot_keys(manifest, F.struct(*_KEY), "left_semi")
    return _assign_consecutive_slots(regular_docs, first_slots).union(
        _assign_slots_by_rank(hot_docs, hot_manifest)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _key_columns() -> list[Column]:
    return [document_key()[name].alias(name) for name in _KEY]


def _assign_consecutive_slots(docs: DataFrame, first_slots: DataFrame) -> DataFrame:
    """Assign each document's rows consecutive slots starting at its first slot, in the same task as the join."""
    key_col = first_slots.columns[0]
    assignment_col = unique_column_name(docs, "place")
    joined = join_on_struct(
        docs, F.struct(*_key_columns()), first_slots.toDF(key_col, assignment_col)
    )
    offset = (
        F.row_number().over(Window.partitionBy(key_col).orderBy(tie_breaker(docs))) - 1
    )
    return joined.withColumns(
        {
            "shard": F.col(assignment_col)["shard"],
            "slot": F.col(assignment_col)["slot"] + offset,
        }
    ).drop(key_col, assignment_col)


def _assign_slots_by_rank(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Match the n-th row of each document to its n-th manifest entry.

    Both sides are numbered in slices, so no single task has to hold all the rows of a document.
    """

    def add_join_key(df: DataFrame, *order_by: str) -> DataFrame:
        numbered = add_row_numbers(
            Materialized(df).rows, "repeat", by=order_by, group=_KEY
        )
        return numbered.withColumn("copy", F.struct(*_KEY, "repeat"))

    keyed_docs = docs.select(
        F.struct("*").alias("given"),
        *_key_columns(),
        tie_breaker(docs).alias("tie"),
        F.monotonically_increasing_id().alias("row"),
    )
    assignment_col = unique_column_name(docs, "place")
    slots = add_join_key(manifest, "shard", "slot").select(
        "copy", F.struct("shard", "slot").alias(assignment_col)
    )
    joined = (
        add_join_key(keyed_docs, "tie", "row")
        .join(slots, "copy")
        .select("given.*", assignment_col)
    )
    return expand_struct(joined, F.col(assignment_col)).drop(assignment_col)


def _finite_or_null(dimension: Column) -> Column:
    value = dimension.cast("double")
    return F.when(F.abs(value) < math.inf, value)


def _build_root_node(
    metadata: Materialized, axes: Sequence[str], shards: int
) -> DataFrame:
    """Assign all rows to the root node, with their text's scaled coordinates, grouped into indivisible units.

    A unit is a group of identical texts, or a single row if the group is too large. The first row holds the unit's
    entire `weight`, so all of its rows have the same running total and fall on the same side of a split.
    """
    stats = {name: value or 0 for name, value in metadata.measures.items()}

    def scale_axis(axis: str) -> Column:
        low = stats[f"min_{axis}"]
        high = stats[f"max_{axis}"]
        return F.coalesce((F.min(axis) - low) / (high - low or 1.0), F.lit(0.0)).alias(
            axis
        )

    text_groups = metadata.rows.groupBy("text_hash").agg(
        F.sum("size").alias("text_bytes"),
        F.min("row").alias("first_row"),
        *map(scale_axis, axes),
    )
    is_small_group = F.col("text_bytes") <= max(
        _MAX_GROUP_SHARE * stats["bytes"] / shards, stats["largest"]
    )
    units = look_up(
        metadata.rows.drop(*axes), Lookup(text_groups, "text_hash"), spread_by=["row"]
    ).withColumns(
        {
            "unit": F.when(~is_small_group, F.col("doc_id")),
            "unit_bytes": F.when(is_small_group, F.col("text_bytes")).otherwise(
                F.col("size")
            ),
            "first_row": F.when(is_small_group, F.col("first_row")).otherwise(
                F.col("row")
            ),
        }
    )
    weight = F.when(F.col("row") == F.col("first_row"), F.col("unit_bytes")).otherwise(
        0
    )
    root_columns = {"weight": weight, "shard": F.lit(0), "shards": F.lit(shards)}
    return units.withColumns(root_columns).drop("text_bytes", "first_row")


def _split_nodes(df: DataFrame, axes: Sequence[str]) -> Materialized:
    """Split each node and assign its rows to the child nodes, leaving leaf nodes unchanged.

    A node is identified by its first `shard` and its number of `shards`.
    """
    widths = F.array(*(F.max(axis) - F.min(axis) for axis in axes))
    split_axis = F.array_position(widths, F.array_max(widths)).cast("int")
    with Materialized(
        df.groupBy("shard").agg(
            F.sum("size").alias("node_bytes"), split_axis.alias("widest")
        )
    ) as nodes:
        joined = df.join(F.broadcast(nodes.rows), "shard").withColumns(
            {
                "position": F.element_at(F.array(*axes), F.col("widest")),
                "bytes_so_far": F.col("weight"),
            }
        )
        ordering = Ordering(
            joined, by=["position", "text_hash", "unit", "row"], group=["shard"]
        )
        left_shards = F.shiftright("shards", 1)
        unit_midpoint = F.col("bytes_so_far") - F.col("unit_bytes") / 2
        is_right = unit_midpoint >= F.col("node_bytes") * (
            left_shards / F.col("shards")
        )
        child_columns = {
            "shard": F.col("shard") + F.when(is_right, left_shards).otherwise(0),
            "shards": F.when(is_right, F.col("shards") - left_shards).otherwise(
                left_shards
            ),
        }
        return Materialized(
            ordering.running_totals(joined, "bytes_so_far")
            .withColumns(child_columns)
            .select(df.columns)
        )
