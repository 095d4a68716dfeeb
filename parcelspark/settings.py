"""Size thresholds for selecting execution strategies. They affect performance, never results.

Each is an ordinary Spark setting, so it can be tuned with ``--conf`` or ``spark.conf.set``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A join side is broadcast only if its measured size does not exceed this threshold.
BROADCAST_BYTES = IntSetting("spark.parcelspark.broadcastBytes", 64 * 1024 * 1024)

# Skew threshold: a key with more rows than this is split across multiple tasks.
HOT_KEY_ROWS = IntSetting("spark.parcelspark.hotKeyRows", 10_000)

# Skew threshold: a join key that produces more pairs than this is split across multiple tasks.
HOT_KEY_PAIRS = IntSetting("spark.parcelspark.hotKeyPairs", 1_000_000)

# Approximate maximum bytes of batch data per task when merging a large batch.
MERGE_TASK_BYTES = IntSetting("spark.parcelspark.mergeTaskBytes", 48 * 1024 * 1024)

# Target bucket size for tables used in streaming lookups.
BUCKET_BYTES = IntSetting("spark.parcelspark.bucketBytes", 128 * 1024 * 1024)

# Target number of points per bounding box when subdividing dense grid cells.
BOX_POINTS = IntSetting("spark.parcelspark.boxPoints", 64)

# Approximate maximum number of graph edges that one task merges in memory.
EDGES_PER_TASK = IntSetting("spark.parcelspark.edgesPerTask", 250_000)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for compute-heavy stages."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
