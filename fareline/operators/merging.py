"""Incrementally merge batch totals into stored totals."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Combiner = Callable[[Column, Column], Column]


def add(stored: Column, new: Column) -> Column:
    """Add two columns, ignoring nulls. The result is null if both are null."""
    return F.coalesce(stored + new, stored, new)


def merge_totals(
    stored: DataFrame,
    new: DataFrame,
    key_cols: Sequence[str],
    measures: Mapping[str, Combiner],
) -> DataFrame:
    """Upsert `new` into `stored`, combining each measure and casting it to its stored type.

    A combiner receives null for a side that lacks the key. Keys are unique on both sides, so the join has no skew.
    """
    joined = stored.alias("stored").join(new.alias("new"), list(key_cols), "full")
    return joined.select(
        *key_cols,
        *(
            combine(F.col(f"stored.{name}"), F.col(f"new.{name}"))
            .cast(stored.schema[name].dataType)
            .alias(name)
            for name, combine in measures.items()
        ),
    )
