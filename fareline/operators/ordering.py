"""Row numbers, running totals, lag/lead and sessionization over groups of any size.

A plain window sends each group to a single task, which fails when one rider accounts for a third of all trips or
there is no partition key. Instead, sampled boundary rows (cuts) split the global sort order into slices of roughly
equal size. Windows run per group and slice, and state is carried across boundaries exactly. Sampling only affects
how the work is partitioned, never the result.
"""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fareline.functions.money import or_zero
from fareline.settings import SLICE_ROWS, shuffle_partitions

# A bigint that increases with the sort order, for use with `min_by` and `max_by` in `Ordering.sessions`.
POSITION = "_position"

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 20

# A row's slice index, or _UNSLICED_ID if its group contains no boundary.
_SLICE = "_slice"
_UNSLICED_ID = -1
# Boundary rows are duplicated: one copy ends a slice and the other begins the next.
_ROLE = "_role"
_INNER, _ENDS_SLICE, _BEGINS_SLICE = 0, 1, 2


class Ordering:
    """Window operations over `df`, partitioned by `group` and sorted ascending on the `by` columns.

    Ties are ordered arbitrarily, so tied rows should be interchangeable. Methods must be given the same rows as the
    constructor, though columns outside `group` and `by` may differ.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], group: Sequence[str] = ()):
        self._group, self._by = list(group), list(by)
        keys = df.select(*group, *by)
        self._key_type = keys.schema.toNullable()
        group_hash = f"xxhash64(0{''.join(f', `{name}`' for name in group)})"
        self._cuts = _choose_slice_boundaries(keys, F.expr(group_hash).alias("_group"))
        # Most groups contain no boundary, and this cheap check lets their rows skip the slice search.
        sliced_groups = ", ".join(
            sorted({f"{boundary['_group']}L" for boundary in self._cuts})
        )
        self._in_cut_group = F.expr(
            f"{group_hash} IN ({sliced_groups})" if self._cuts else "false"
        )

    def numbered(self, df: DataFrame, output_col: str, first: int = 1) -> DataFrame:
        """Add consecutive bigint row numbers within each group, starting at `first`."""
        with_counts = self.running_totals(
            df.withColumn(output_col, F.lit(1)), output_col
        )
        return with_counts.withColumn(output_col, F.col(output_col) + (first - 1))

    def running_totals(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace `columns`, which must be non-null integers, with their inclusive running totals."""
        sliced = self._sliced(df).filter(F.col(_ROLE) != _BEGINS_SLICE)
        return self._accumulate(sliced, columns, across_cuts=bool(self._cuts)).select(
            df.columns
        )

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `previous_<column>` from the preceding row in the group, or null for the first row."""
        return self._look_back(self._sliced(df), columns).drop(_SLICE, _ROLE)

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `next_<column>` from the following row in the group, or null for the last row."""
        with_lead = self._sliced(df).withColumns(
            {f"next_{name}": F.lead(name).over(self._window) for name in columns}
        )
        return with_lead.filter(F.col(_ROLE) != _ENDS_SLICE).drop(_SLICE, _ROLE)

    def sessions(
        self,
        df: DataFrame,
        lag_cols: Sequence[str],
        same_session: Column,
        *aggregates: Column,
    ) -> DataFrame:
        """Sessionize consecutive rows and return one row per session, with the group columns and `aggregates`.

        A row continues the preceding session when `same_session` is true. That condition may reference
        `previous_<column>` for any column in `lag_cols`. The aggregates may reference `POSITION`.
        """
        session_exprs = {
            "_run": F.when(same_session, 0).otherwise(1),
            POSITION: F.shiftleft(F.col(_SLICE).cast("bigint"), 32)
            + F.row_number().over(self._window),
        }

        def assign_session_ids(sliced: DataFrame, across_cuts: bool) -> DataFrame:
            return self._accumulate(
                self._look_back(sliced, lag_cols).withColumns(session_exprs),
                ["_run"],
                across_cuts,
            )

        # Unsliced groups reuse the window's partitioning for the aggregation; only sliced groups are shuffled again.
        unsliced_rows = assign_session_ids(
            _mark_unsliced(df.filter(~self._in_cut_group)), across_cuts=False
        )
        sessions = (
            unsliced_rows.groupBy(*self._group, _SLICE, "_run")
            .agg(*aggregates)
            .drop(_SLICE)
        )
        if self._cuts:
            sliced_rows = assign_session_ids(
                self._sliced(df.filter(self._in_cut_group)), across_cuts=True
            )
            sessions = sessions.unionByName(
                sliced_rows.groupBy(*self._group, "_run").agg(*aggregates)
            )
        return sessions.drop("_run")

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._group, _SLICE).orderBy(*self._by)

    def _look_back(self, sliced: DataFrame, columns: Sequence[str]) -> DataFrame:
        lag_exprs = {
            f"previous_{name}": F.lag(name).over(self._window) for name in columns
        }
        return sliced.withColumns(lag_exprs).filter(F.col(_ROLE) != _BEGINS_SLICE)

    def _accumulate(
        self, sliced: DataFrame, columns: Sequence[str], across_cuts: bool
    ) -> DataFrame:
        """Compute running totals per slice, adding the group's totals from earlier slices if `across_cuts` is set."""
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = sliced.withColumns(
            {name: F.sum(name).over(running_window) for name in columns}
        )
        if not across_cuts:
            return totals

        slice_key = F.struct(*self._group, _SLICE).alias("_piece")
        prior_slices = (
            Window.partitionBy(*self._group)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            sliced.filter(F.col(_SLICE) != _UNSLICED_ID)
            .groupBy(*self._group, _SLICE)
            .agg(*(F.sum(name).alias(name) for name in columns))
            .select(
                slice_key,
                F.struct(
                    *(F.sum(name).over(prior_slices).alias(name) for name in columns)
                ).alias("_carried"),
            )
        )
        # Each boundary yields at most two (group, slice) pairs, so at most 2 * _MAX_SLICES rows are broadcast.
        return (
            totals.select("*", slice_key)
            .join(F.broadcast(offsets), "_piece", "left")
            .withColumns(
                {
                    name: F.col(name) + or_zero(F.col("_carried")[name])
                    for name in columns
                }
            )
            .select(sliced.columns)
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice and role columns, and duplicate each boundary row."""
        if not self._cuts:
            return _mark_unsliced(df)

        string_fields = ", ".join(f"`{name}`: string" for name in self._key_type.names)
        # Use a subquery over a local table so the plan references the boundaries instead of repeating them as literals.
        json_df = df.sparkSession.createDataFrame(
            pa.table({"cuts": [json.dumps(self._cuts)]})
        )
        boundaries = json_df.select(
            F.from_json("cuts", f"array<struct<{string_fields}>>").cast(
                ArrayType(self._key_type)
            )
        ).scalar()
        key, index = F.col("_key"), F.col("_cuts_before")

        # Binary search for the number of boundaries before each row, using one projection per step.
        indexed = df.withColumn(
            "_key", F.when(self._in_cut_group, F.struct(*self._key_type.names))
        )
        indexed = indexed.withColumn("_cuts_before", F.when(key.isNotNull(), 0))
        for bit in reversed(range(len(self._cuts).bit_length())):
            probe = index + (1 << bit)
            indexed = indexed.withColumn(
                "_cuts_before",
                F.when(F.get(boundaries, probe - 1) < key, probe).otherwise(index),
            )

        def build_tag(slice_index: Column, role: int) -> Column:
            return F.struct(slice_index.alias(_SLICE), F.lit(role).alias(_ROLE))

        inner_tags = F.array(build_tag(F.coalesce(index, F.lit(_UNSLICED_ID)), _INNER))
        boundary_tags = F.array(
            build_tag(index, _ENDS_SLICE), build_tag(index + 1, _BEGINS_SLICE)
        )
        return indexed.select(
            *df.columns,
            F.inline(
                F.when(F.get(boundaries, index) == key, boundary_tags).otherwise(
                    inner_tags
                )
            ),
        )


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    by: Sequence[str],
    group: Sequence[str] = (),
    first: int = 1,
) -> DataFrame:
    """Add consecutive row numbers ordered by the `by` columns, starting at `first` in each group."""
    return Ordering(df, by, group).numbered(df, output_col, first)


def _mark_unsliced(df: DataFrame) -> DataFrame:
    return df.withColumns({_SLICE: F.lit(_UNSLICED_ID), _ROLE: F.lit(_INNER)})


def _choose_slice_boundaries(keys: DataFrame, label: Column) -> list[dict]:
    """Return sorted sample rows that split `keys` evenly, each with its `label` and keys cast losslessly to strings."""
    spark = keys.sparkSession
    row_count = keys.count()
    num_slices = min(
        row_count // SLICE_ROWS.of(spark),
        _SLICES_PER_PARTITION * shuffle_partitions(spark),
        _MAX_SLICES,
    )
    if num_slices < 2:
        return []
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sample = (
        keys.sample(min(1.0, sample_size / row_count), seed=0)
        .orderBy(*keys.columns)
        .limit(2 * sample_size)
    )
    sample_rows = sample.select(
        label, *(F.col(name).cast("string") for name in keys.columns)
    ).collect()
    boundary_indices = (
        sorted({i * len(sample_rows) // num_slices for i in range(1, num_slices)})
        if sample_rows
        else []
    )
    return [sample_rows[index].asDict() for index in boundary_indices]
