"""Extracts for dashboard tools, published at the stable path TARGET/current/FORMAT/REPORT."""

from collections.abc import Callable, Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fareline.session import run_concurrently
from fareline.sources.files import Location
from fareline.sources.scratch import shuffle_cleanup

FORMATS = ("parquet", "csv")

# RFC 4180 quoting without trimming. Null is written as an empty field and an empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extracts(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    target_dir: str,
    metrics_fn: Callable[[DataFrame], list[Column]] = lambda _: [
        F.count("*").alias("row_count")
    ],
) -> dict[str, dict]:
    """Stage every report in every format, then publish them as the current extracts once all writes succeed.

    The previous extracts are archived under TARGET/earlier. Returns each report's metrics: the named aggregates from
    `metrics_fn`, observed while its Parquet files are converted to CSV.
    """
    target = Location(spark, target_dir)
    staging = target / f"_draft-{uuid4().hex}"

    def write_parquet(name: str) -> None:
        reports[name].write.parquet(f"{staging.uri}/parquet/{name}")

    def convert_to_csv(name: str) -> dict:
        df = spark.read.schema(reports[name].schema).parquet(
            f"{staging.uri}/parquet/{name}"
        )
        observation = Observation()
        df.observe(observation, *metrics_fn(df)).write.options(**_CSV_OPTIONS).csv(
            f"{staging.uri}/csv/{name}"
        )
        return observation.get

    # Shuffle files and CSV each use several times the disk space of Parquet, so clean up shuffles before writing CSV.
    with shuffle_cleanup(spark):
        run_concurrently(spark, (partial(write_parquet, name) for name in reports))
    metrics = run_concurrently(
        spark, (partial(convert_to_csv, name) for name in reports)
    )
    if (target / "current").exists():
        latest_version = max(
            (int(name) for name in (target / "earlier").children() if name.isdigit()),
            default=0,
        )
        (target / "current").move_to(target / f"earlier/{latest_version + 1:08d}")
    staging.move_to(target / "current")
    return dict(zip(reports, metrics))


def read_extract(
    spark: SparkSession, target_dir: str, name: str, file_format: str, ddl: str
) -> DataFrame:
    """Read a current extract, preserving the exact values that were written."""
    # Spark reads strings equal to `nullValue` (default "") as null. A random UUID never matches real data.
    options = (
        {**_CSV_OPTIONS, "multiLine": True, "nullValue": uuid4().hex}
        if file_format == "csv"
        else {}
    )
    return (
        spark.read.schema(ddl)
        .options(**options)
        .load(f"{target_dir}/current/{file_format}/{name}", file_format)
    )
