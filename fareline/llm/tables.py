"""Access to corpus tables, each stored in the corpus directory as a Parquet file or directory named NAME.parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all its columns. Raises ValueError if any of its `REQUIRED_COLUMNS` are missing."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    if missing := set(REQUIRED_COLUMNS[table_name]) - set(df.columns):
        raise ValueError(f"{table_name} lacks the columns {sorted(missing)}")
    return df


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of document ids excluded from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
