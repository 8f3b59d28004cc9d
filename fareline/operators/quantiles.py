"""Exact quantiles of discrete, frequently repeated values, such as fares in cents or durations in seconds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    weight: str | None = None,
) -> DataFrame:
    """Return the number of `observations` and the exact nearest-rank percentiles of `value_col` per group.

    `percents` maps each output column to its percentile; 0 gives the minimum and 100 the maximum. `weight` optionally
    names a column with the number of observations per row. Rows are aggregated into a histogram before sorting, so
    the work for the largest group is bounded by its number of distinct values, not its row count.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(
        (F.sum(weight) if weight else F.count("*")).alias("_count")
    )
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    running_count = F.sum("_count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = F.sum("_count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cumulative = histogram.withColumns(
        {"_reached": running_count, "_overall": total_count}
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum("_count").alias("observations"),
        *(
            F.min(
                F.when(
                    F.col("_reached") * 100 >= F.col("_overall") * percent,
                    F.col(value_col),
                )
            ).alias(name)
            for name, percent in percents.items()
        ),
    )
