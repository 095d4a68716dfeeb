"""Spark session setup and the shared directory for checkpoints and intermediate tables."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from parcelspark.sources.filesystem import qualify_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Concurrent writers for the two dataset partitions avoid a sort when writing buildings.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
}


def build_session(
    app_name: str = "parcelspark", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and resource settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, visible to every executor.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    active_dir = sc.getCheckpointDir() or ""
    if configured_dir and not active_dir.startswith(
        f"{qualify_path(spark, configured_dir)}/"
    ):
        sc.setCheckpointDir(configured_dir)
    elif not active_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelspark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
