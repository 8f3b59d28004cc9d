"""Mergeable partial aggregates: the merge function for each measure, and the columns derived from the measures.

Rules are matched by column name. Any column without a rule is part of the grouping key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.money import FARE, TOTAL, mean_fare
from fareline.functions.tallies import most_frequent, sum_of_tallies

_SUM_COLUMNS = (
    "total_trips",
    "boardings",
    "total_spent",
    "total_revenue",
    "total_distance",
)
_VALUE_COUNT_COLUMNS = ("trips_by_mode", "trips_by_hour")
_AGGREGATES = {
    **dict.fromkeys(_SUM_COLUMNS, F.sum),
    **dict.fromkeys(_VALUE_COUNT_COLUMNS, sum_of_tallies),
    "first_trip_date": F.min,
    "last_trip_date": F.max,
    "last_updated": F.max,
}


def _derived_columns() -> dict[str, Column]:
    span_days = F.datediff("last_trip_date", "first_trip_date") + 1
    zero_if_no_trips = F.when(F.col("total_trips") == 0, F.lit(0).cast(FARE))
    return {
        "avg_trip_cost": zero_if_no_trips.otherwise(
            mean_fare("total_spent", "total_trips")
        ),
        "most_used_mode": most_frequent("trips_by_mode"),
        "avg_trips_per_day": (F.col("total_trips").cast(TOTAL) / span_days).cast(TOTAL),
        "peak_usage_hour": most_frequent("trips_by_hour"),
    }


def add_derived_columns(totals: DataFrame, *names: str) -> DataFrame:
    """Add the named derived columns, computed from the measures."""
    return totals.withColumns(
        {name: column for name, column in _derived_columns().items() if name in names}
    )


def merge_partial_totals(partials: DataFrame) -> DataFrame:
    """Merge partial totals into one row per key, as if aggregated from the source trips. Column types are preserved."""
    measures = [name for name in partials.columns if name in _AGGREGATES]
    derived = _derived_columns().keys() & partials.columns
    keys = [name for name in partials.columns if name not in (*measures, *derived)]
    schema = partials.schema.toNullable()
    merged = partials.groupBy(keys).agg(
        *(_AGGREGATES[n](n).cast(schema[n].dataType).alias(n) for n in measures)
    )
    return add_derived_columns(merged, *derived).select(partials.columns)


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate sums and counts so that merging retracts these totals. First and last dates cannot be retracted."""
    sums = {
        name: (-F.col(name)).cast(totals.schema[name].dataType)
        for name in _SUM_COLUMNS
        if name in totals.columns
    }
    counts = {
        name: F.transform_values(name, lambda _, count: -count)
        for name in _VALUE_COUNT_COLUMNS
        if name in totals.columns
    }
    return totals.withColumns(sums | counts)
