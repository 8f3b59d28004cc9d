"""First-come, first-served resolution of unique key conflicts between rows or whole batches."""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators import kernels
from fareline.operators.joins import Lookup, join_key_aggregates, look_up
from fareline.settings import TASK_LINKS
from fareline.sources.scratch import Materialized

# The lowest incoming keys may be broadcast even if they are new, so cap them at this fraction of the per-task limit.
_EARLIEST_SHARE = 0.1


def find_existing_keys(
    incoming: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    rising: bool = False,
) -> DataFrame:
    """Return the stored keys that also appear in `incoming`.

    The incoming keys are the build side of the join. If they are small enough to broadcast, the stored table's key
    columns are scanned without a shuffle, regardless of its size. If the first key column increases over time
    (`rising`), this holds for any batch size: keys above the high-water mark (the highest stored key) need no lookup,
    which leaves only the few older keys to check.

    The search for the high-water mark starts at the upper bound of the lowest incoming keys, so Parquet statistics can
    skip older rows. If it finds nothing, the lowest incoming keys already include every possible match, and the stored
    keys are read only once, by the join.
    """
    stored = stored.select(*key_cols)
    incoming_keys = incoming.select(*key_cols)
    if not rising:
        return stored.join(incoming_keys.distinct(), list(key_cols), "left_semi")

    leading_col = F.col(key_cols[0])
    max_task_keys = TASK_LINKS.of(incoming.sparkSession)
    lowest_keys = (
        incoming_keys.filter(leading_col.isNotNull())
        .orderBy(leading_col)
        .limit(int(max_task_keys * _EARLIEST_SHARE) + 1)
    )
    lower_bound, upper_bound = lowest_keys.agg(
        F.min(leading_col), F.max(leading_col)
    ).first()
    stored = stored.filter(leading_col >= lower_bound)
    if stored.isEmpty():
        return stored.limit(0)

    (max_stored,) = (
        stored.filter(leading_col >= upper_bound).agg(F.max(leading_col)).first()
    )
    candidates = incoming_keys.filter(
        leading_col < upper_bound if max_stored is None else leading_col <= max_stored
    )
    can_broadcast = max_stored is None or candidates.count() <= max_task_keys
    return stored.join(
        F.broadcast(candidates) if can_broadcast else candidates.distinct(),
        list(key_cols),
        "left_semi",
    )


def find_first_claims(
    incoming: DataFrame,
    existing_keys: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
) -> DataFrame:
    """Return the minimum `order_col` value for each incoming key that is not in `existing_keys`."""
    claims = incoming.select(*key_cols, order_col).unionByName(
        existing_keys, allowMissingColumns=True
    )
    per_key = claims.groupBy(*key_cols).agg(
        F.min(order_col).alias("_first"),
        F.every(F.col(order_col).isNotNull()).alias("_free"),
    )
    return per_key.filter("_free").select(F.col("_first").alias(order_col))


def find_rejected_claims(claims: DataFrame) -> Materialized:
    """Allocate items all-or-nothing in ascending `claimant` order and return the claims lost to earlier claimants.

    `claims` must contain distinct (`claimant`, `item`) pairs. A claimant is rejected if any of its items is already
    allocated, and is accepted if it has no rows in the result.

    A rejected claimant does not block others, so decisions form dependency chains. Each iteration accepts claimants
    that rank first on all their items and rejects those that conflict with them. A single task also resolves the first
    `TASK_LINKS` claims sequentially, which speeds up long chains. Claims without conflicts are filtered out up front.
    """
    max_task_claims = TASK_LINKS.of(claims.sparkSession)

    def reject_in_single_task(chunk: DataFrame) -> DataFrame:
        return chunk.groupBy().applyInArrow(
            kernels.refused_claimants, claims.select("claimant").schema.toNullable()
        )

    with ExitStack() as stack:
        conflicts = pending = stack.enter_context(
            Materialized(_find_conflicting_claims(claims))
        )
        rejections = []
        while pending.count > max_task_claims:
            earliest = pending.rows.orderBy("claimant", "item").limit(max_task_claims)
            rejected = (
                _find_losing_claimants(pending.rows)
                .union(reject_in_single_task(earliest))
                .distinct()
            )
            rejections.append(stack.enter_context(Materialized(rejected)).rows)
            remaining = look_up(
                pending.rows,
                Lookup(rejections[-1], "claimant", "left_anti"),
                spread_by=["item"],
            )
            pending = stack.enter_context(
                Materialized(_find_conflicting_claims(remaining))
            )
        rejections.append(
            stack.enter_context(Materialized(reject_in_single_task(pending.rows))).rows
        )

        rejected_lookup = Lookup(
            reduce(DataFrame.union, rejections), "claimant", "left_anti"
        )
        owners = look_up(conflicts.rows, rejected_lookup, spread_by=["item"]).select(
            "item", "claimant"
        )
        with_owner = look_up(
            conflicts.rows,
            Lookup(owners.toDF("item", "owner"), "item"),
            spread_by=["claimant"],
        )
        return Materialized(
            with_owner.filter(F.col("owner") < F.col("claimant")).select(
                "claimant", "item"
            )
        )


def _find_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return claims on items with multiple claimants, adding each item's lowest claimant as `first`."""
    item_stats = claims.groupBy("item").agg(
        F.min("claimant").alias("first"), F.count("*").alias("claimants")
    )
    return join_key_aggregates(
        claims.select("claimant", "item"),
        item_stats.filter(F.col("claimants") > 1),
        ["item"],
    )


def _find_losing_claimants(conflicts: DataFrame) -> DataFrame:
    """Return claimants that conflict with a guaranteed winner, i.e. one that ranks first on all its items."""
    is_first = F.col("claimant") == F.col("first")
    winners = (
        conflicts.groupBy("claimant")
        .agg(F.every(is_first).alias("sure"))
        .filter("sure")
        .select("claimant")
    )
    losing_claims = join_key_aggregates(
        conflicts.filter(~is_first), winners.toDF("first"), ["first"], "left_semi"
    )
    return losing_claims.select("claimant")
