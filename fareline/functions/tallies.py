"""Value counts (tallies): small maps from value to count, sorted by key, such as trips per mode or per hour.

The most frequent value cannot be updated incrementally from a new batch, but value counts can. Summaries therefore
store the counts and derive the most frequent value from them.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareline.functions.money import or_zero


def count_values(
    value: Column, candidates: Iterable[int | str], value_type: str
) -> Column:
    """Aggregate function: count the rows for each of a small set of candidate values, omitting zero counts.

    As in a pivot, each candidate gets its own counter, which lets Spark use fast hash aggregation.
    """
    empty_entries = F.array().cast(f"array<struct<key: {value_type}, value: bigint>>")

    def build_entry(candidate: int | str) -> Column:
        count = F.count_if(value == candidate)
        entry = F.array(F.struct(F.lit(candidate).alias("key"), count.alias("value")))
        return F.when(count > 0, entry).otherwise(empty_entries)

    return F.map_from_entries(
        F.concat(empty_entries, *map(build_entry, sorted(set(candidates))))
    )


def collect_value_counts(value: str, count: str) -> Column:
    """Aggregate function: collect rows into a map from `value` to `count`. Values must be unique; nulls are omitted."""
    return F.map_from_entries(
        F.sort_array(F.collect_list(F.when(F.isnotnull(value), F.struct(value, count))))
    )


def sum_of_tallies(tallied: str) -> Column:
    """Aggregate function: sum a small number of value-count maps by key, dropping entries that sum to zero."""

    def merge_counts(acc: Column, counts: Column) -> Column:
        return F.map_zip_with(acc, counts, lambda _, a, b: or_zero(a) + or_zero(b))

    count_maps = F.collect_list(tallied)
    merged = F.aggregate(
        F.slice(count_maps, 2, F.size(count_maps)), F.get(count_maps, 0), merge_counts
    )
    return F.map_from_entries(
        F.sort_array(F.map_entries(F.map_filter(merged, lambda _, count: count != 0)))
    )


def most_frequent(tallied: Column | str) -> Column:
    """Return the value with the highest count, breaking ties by lowest value, or null for an empty map."""
    counts = F.map_values(tallied)
    return F.get(
        F.map_keys(tallied),
        F.array_position(counts, F.array_max(counts)).cast("int") - 1,
    )
