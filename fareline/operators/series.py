"""Gap filling for daily and monthly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame, period_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Insert the missing periods between each group's first and last, with 0 in all measure columns.

    `period_col` holds an integer day or month index. Each group has at most one row per period, so window partitions
    are bounded by the number of periods.
    """
    measure_cols = [
        name for name in df.columns if name not in (*group_cols, period_col)
    ]
    next_period = F.lead(period_col).over(
        Window.partitionBy(*group_cols).orderBy(period_col)
    )
    with_gaps = df.withColumn(
        "_gap", F.coalesce(next_period - F.col(period_col) - 1, F.lit(0))
    )
    exploded = with_gaps.withColumn("_step", F.explode(F.sequence(F.lit(0), "_gap")))
    return exploded.select(
        *group_cols,
        (F.col(period_col) + F.col("_step")).alias(period_col),
        *(
            F.when(F.col("_step") == 0, F.col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ),
    )
