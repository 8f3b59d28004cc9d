"""Default report parameters, and tuning thresholds that can be overridden in the session configuration."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

# Default `as_of` date for named queries on a source directory, fixed so that results are reproducible.
# The CLI and functions that operate on a store default to the current date instead.
RUN_DATE = date(2024, 8, 24)
REPORT_MONTHS = 6
MONTHS_TO_KEEP = 12


@dataclass(frozen=True)
class StrategyThreshold:
    """A size threshold at which an operator switches strategy. It affects speed and memory use, never results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum row count that justifies a separate slice in an ordered computation.
SLICE_ROWS = StrategyThreshold("spark.fareline.sliceRows", 5_000)
# Rows per side in each tile of a many-to-many join.
TILE_ROWS = StrategyThreshold("spark.fareline.tileRows", 500)
# Maximum number of edges, claims or keys that a single task may hold in memory at once.
TASK_LINKS = StrategyThreshold("spark.fareline.taskLinks", 200_000)
# Maximum edges in a connected component for task-local search, and maximum origins per search task.
NETWORK_LINKS = StrategyThreshold("spark.fareline.networkLinks", 200_000)
TASK_ORIGINS = StrategyThreshold("spark.fareline.taskOrigins", 500)
# Nodes whose degree exceeds this threshold are treated as hubs and searched separately.
HUB_LINKS = StrategyThreshold("spark.fareline.hubLinks", 2_000)
# Approximate maximum rows per batch when a table is replayed as a stream.
REPLAY_ROWS = StrategyThreshold("spark.fareline.replayRows", 1_000_000_000)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
