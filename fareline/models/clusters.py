"""K-means clustering of riders by when they travel."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.dates import is_evening_rush, is_morning_rush, is_weekend
from fareline.sources.schemas import TRIPS
from fareline.sources.scratch import Materialized
from fareline.sources.tables import read_table

_SHARE_COLUMNS = ("morning_share", "evening_share", "weekend_share")


def _find_centres(riders: DataFrame, clusters: int, seed: int) -> list[list[float]]:
    """Return k-means centroids of the distinct points, weighted by rider count, with tolerance scaled to the stddev."""
    max_stddev = F.greatest(*map(F.stddev_pop, _SHARE_COLUMNS))
    with Materialized(
        riders.groupBy(*_SHARE_COLUMNS).agg(F.count("*").alias("riders")),
        spread=max_stddev,
    ) as points:
        if points.count <= clusters:
            # One centroid per point is the exact optimum here. Spark's k-means also fails on a single point.
            return [
                list(point) for point in points.rows.select(*_SHARE_COLUMNS).collect()
            ]
        kmeans = KMeans(
            weightCol="riders",
            k=clusters,
            maxIter=100,
            tol=1e-3 * points.measures["spread"],
            seed=seed,
        )
        model = kmeans.fit(
            points.rows.withColumn(
                "features", array_to_vector(F.array(*_SHARE_COLUMNS))
            )
        )
        return [centroid.tolist() for centroid in model.clusterCenters()]


def cluster_riders(trips: DataFrame, clusters: int = 4, seed: int = 0) -> DataFrame:
    """Compute each rider's shares of morning rush, evening rush and weekend trips, and assign the nearest `cluster`.

    Clusters are numbered from 0 in ascending order of morning share.
    """
    period_flags = (
        is_morning_rush("start_time"),
        is_evening_rush("start_time"),
        is_weekend("trip_date"),
    )
    shares = [
        F.avg(flag.cast("int")).alias(name)
        for name, flag in zip(_SHARE_COLUMNS, period_flags)
    ]
    riders = Materialized(trips.groupBy("user_id").agg(*shares)).rows

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col(name) - value) ** 2 for name, value in zip(_SHARE_COLUMNS, centroid)
        )

    distances = F.array(
        *map(squared_distance, sorted(_find_centres(riders, clusters, seed)))
    ).cast("array<double>")
    return riders.withColumn(
        "cluster", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def rider_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster riders by when they travel, complementing the fixed trip-count segments."""
    return cluster_riders(read_table(spark, data_dir, TRIPS), clusters, seed)
