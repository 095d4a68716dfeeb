"""Isolated trial runs that execute jobs without modifying an existing warehouse."""

from datetime import datetime

from pyspark.sql import SparkSession

from parcelspark.jobs.run import Run
from parcelspark.session import new_scratch_path

# A fixed run timestamp keeps trial run results reproducible.
TRIAL_TIME = datetime(2025, 4, 1)
TRIAL_DATABASE = "parcelspark_trial"


def create_trial_run(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> Run:
    """A run that reads ``data_dir`` and writes to a new folder under ``spark.checkpoint.dir``."""
    return Run.at(spark, data_dir, new_scratch_path(spark), TRIAL_TIME, database)
