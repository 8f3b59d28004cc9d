"""Scratch storage in the cluster's shared checkpoint directory, where data survives executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fareline.sources.files import TemporaryLocation

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# A task that writes to fewer partition directories than this uses concurrent writers instead of sorting its rows first.
_MAX_OPEN_FILES = 8


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    # Local mode runs in a single process, so all tasks share its temp directory.
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_dir(spark: SparkSession, purpose: str) -> TemporaryLocation:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    return TemporaryLocation(spark, _get_scratch_root(spark), f"fareline-{purpose}")


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete each query's shuffle files when it finishes instead of waiting for garbage collection.

    A job that writes each large step to a scratch table then only needs enough disk space for its largest step.
    """
    return _override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true")


class Materialized:
    """A DataFrame materialized to a scratch table, to truncate its lineage or reuse it across query plans.

    Unlike a cache, the table survives executor loss. Unlike `checkpoint()`, it gives the optimizer accurate size
    statistics, so downstream joins broadcast it exactly when it is small. `count` and any named aggregates in
    `measures` are observed during the write. As a context manager, it deletes its files on exit.

    `split_by` names a low-cardinality partition column with simple values, so that filters on it benefit from
    partition pruning. The column moves to the end of the schema when the table is read back.
    """

    def __init__(self, df: DataFrame, split_by: str | None = None, **measures: Column):
        spark = df.sparkSession
        self._folder = create_scratch_dir(spark, "table")
        path = f"{self._folder.uri}/rows"
        observation = Observation()
        agg_exprs = [measure.alias(name) for name, measure in measures.items()]
        writer = df.observe(observation, F.count("*").alias("count"), *agg_exprs).write
        if split_by:
            with _override_conf(spark, _MAX_OPEN_FILES_KEY, str(_MAX_OPEN_FILES)):
                writer.partitionBy(split_by).parquet(path)
        else:
            writer.parquet(path)
        self.measures = observation.get
        self.count: int = self.measures["count"]
        self.rows = spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        self._folder.discard()

    def __enter__(self) -> Materialized:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()
