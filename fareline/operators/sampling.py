"""Deterministic random samples of an exact size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.ordering import add_row_numbers
from fareline.sources.scratch import Materialized

_HASH_RANGE = 2**62


def sample_exact(df: DataFrame, sample_size: int, key: str, seed: int = 0) -> DataFrame:
    """Sample `sample_size` rows without replacement, or all if there are fewer, numbered from 1 in `sample_rank`.

    The rows with the lowest hash of the seed and their unique `key` are selected, so the sample does not depend on
    input order or partitioning. Only rows below a hash threshold that slightly oversamples are sorted;
    `orderBy().limit()` would instead send `sample_size` rows from every input partition to a single task.
    """
    hashed = df.withColumn(
        "_draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 2)
    )
    fraction = (sample_size + 5 * sample_size**0.5) / max(df.count(), 1)
    while True:
        candidates = Materialized(
            hashed.filter(F.col("_draw") < int(min(fraction, 1.0) * _HASH_RANGE))
        )
        if candidates.count >= sample_size or fraction >= 1:
            break
        candidates.discard()
        fraction *= 2
    ranked = add_row_numbers(candidates.rows, "sample_rank", by=["_draw", key])
    return ranked.filter(F.col("sample_rank") <= sample_size).select(
        "sample_rank", *df.columns
    )
