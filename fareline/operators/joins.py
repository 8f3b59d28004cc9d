"""Joins that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.settings import TILE_ROWS, shuffle_partitions

# Lookup salting: the fraction of rows sampled, hot keys salted per lookup, and replicas of each key per partition.
_SAMPLE_FRACTION = 0.01
_SALTED_KEYS = 32
_SALTS_PER_PARTITION = 4


class Lookup(NamedTuple):
    """A lookup table that is unique on its `key` column(s), and its join type (inner or any left variant)."""

    table: DataFrame
    key: str | Sequence[str]
    how: str = "inner"

    @property
    def columns(self) -> list[str]:
        return [self.key] if isinstance(self.key, str) else list(self.key)

    def key_hash(self) -> Column:
        """Hash the join key, casting so both sides agree and including column names to distinguish lookups."""
        schema = self.table.schema.toNullable()
        values = (F.col(name).try_cast(schema[name].dataType) for name in self.columns)
        return F.xxhash64(F.lit(",".join(self.columns)), *values)

    def key_is_null(self) -> Column:
        return reduce(or_, map(F.isnull, self.columns))


def look_up(
    df: DataFrame,
    *lookups: Lookup,
    spread_by: Sequence[str],
    like: DataFrame | None = None
) -> DataFrame:
    """Join `df` to each lookup table in turn, salting hot keys for tables too large to broadcast.

    Adaptive query execution (AQE) detects skew by partition size in bytes, and rows sharing a key compress so well
    that it can miss a key holding a third of the table. Rows with null keys or a sample's most frequent keys are
    therefore salted by their `spread_by` columns, and only the lookup rows for hot keys are replicated. All lookups
    share one sample. If `df` is expensive to compute, pass an upstream DataFrame as `like` to sample that instead.
    The sampled DataFrame must be deterministic.
    """
    spark = df.sparkSession
    num_salts = _SALTS_PER_PARTITION * shuffle_partitions(spark)
    broadcast_flags = [will_be_broadcast(lookup.table) for lookup in lookups]
    large_lookups = [
        lookup
        for lookup, is_broadcast in zip(lookups, broadcast_flags)
        if not is_broadcast
    ]
    hot_keys = (
        _hot_keys_subquery(df if like is None else like, large_lookups, spread_by)
        if large_lookups
        else None
    )
    for lookup, is_broadcast in zip(lookups, broadcast_flags):
        if is_broadcast:
            df = df.join(lookup.table, lookup.columns, lookup.how)
            continue
        is_hot_key = F.array_contains(hot_keys, lookup.key_hash())
        salt = F.when(
            lookup.key_is_null() | is_hot_key,
            F.pmod(F.hash(*spread_by), F.lit(num_salts)),
        ).otherwise(0)
        with_max_salt = lookup.table.withColumn(
            "_salt", F.when(is_hot_key, num_salts - 1).otherwise(0)
        )
        replicated = with_max_salt.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), "_salt"))
        )
        df = (
            df.withColumn("_salt", salt)
            .join(replicated, [*lookup.columns, "_salt"], lookup.how)
            .drop("_salt")
        )
    return df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `explain("cost")`."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def will_be_broadcast(df: DataFrame) -> bool:
    """Whether the table is known to be within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _hot_keys_subquery(
    df: DataFrame, lookups: Sequence[Lookup], spread_by: Sequence[str]
) -> Column:
    """Build a scalar subquery of hot key hashes. Sampling is deterministic because both join sides use the result."""
    key_cols = [name for lookup in lookups for name in lookup.columns]
    sample = df.filter(
        F.shiftrightunsigned(F.xxhash64(*key_cols, *spread_by), 1)
        < int(_SAMPLE_FRACTION * 2**63)
    )
    hashes = F.array(
        *(F.when(~lookup.key_is_null(), lookup.key_hash()) for lookup in lookups)
    )
    counts = (
        sample.select(F.explode(hashes).alias("key")).dropna().groupBy("key").count()
    )
    hot_keys = counts.orderBy(F.desc("count"), "key").limit(_SALTED_KEYS * len(lookups))
    return hot_keys.agg(F.collect_list("key")).scalar()


def join_key_aggregates(
    df: DataFrame, aggregates: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to per-key aggregates in a way that lets AQE split hot keys, without sampling.

    Spark only splits a skewed partition if both inputs come directly from a shuffle, and an aggregate is already
    partitioned by its key. Adding a hash of the key to the join keys forces another shuffle. This also exposes the
    aggregate's final size to Spark, so a small one is broadcast instead.
    """
    hash_col = {"_key_hash": F.xxhash64(*on)}
    return (
        df.withColumns(hash_col)
        .join(aggregates.withColumns(hash_col), [*on, *hash_col], how)
        .drop(*hash_col)
    )


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner equi-join, such as pairing stops on the same route.

    A key with n rows on each side produces n * n rows from a small input, which AQE misses because it detects skew by
    input bytes. The rows of such a key are hashed into blocks of about `TILE_ROWS`, and each pair of blocks (a tile)
    is joined independently. Other keys form a single tile and are not replicated.
    """
    tile_rows = TILE_ROWS.of(left.sparkSession)
    num_partitions = shuffle_partitions(left.sparkSession)
    sides = {"_left": left, "_right": right}
    key_dfs = [df.select(*on, F.lit(side).alias("_side")) for side, df in sides.items()]
    block_counts = [
        (F.floor(F.count_if(F.col("_side") == side) / tile_rows) + 1).alias(side)
        for side in sides
    ]
    hot_keys = (
        DataFrame.union(*key_dfs)
        .groupBy(*on)
        .agg(*block_counts)
        .filter(F.greatest(*sides) > 1)
    )

    def partition_by_tile(this_side: str, other_side: str) -> DataFrame:
        df = sides[this_side]
        with_block_counts = join_key_aggregates(df, hot_keys, on, "left").fillna(
            1, subset=list(sides)
        )
        tiled = with_block_counts.select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), this_side).alias(this_side),
            F.explode(F.sequence(F.lit(0), F.col(other_side) - 1)).alias(other_side),
        )
        # An explicit partition count prevents AQE from coalescing tiles because of their small input size.
        return tiled.repartition(num_partitions, *on, *sides)

    return (
        partition_by_tile("_left", "_right")
        .join(partition_by_tile("_right", "_left"), [*on, *sides])
        .drop(*sides)
    )
