"""ML queries on the building data, tested with quality metrics instead of reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from parcelspark.jobs import publishing
from parcelspark.queries.trial import create_trial_run


def predict_building_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each amenity's building use to impute the many missing values."""
    predictions = publishing.predict_uses(create_trial_run(spark, data_dir))
    return predictions.selectExpr("id", "split", "predicted AS predicted_use")


def predict_completion_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each amenity's completion year to impute missing dates."""
    predictions = publishing.predict_years(create_trial_run(spark, data_dir))
    return predictions.selectExpr("id", "split", "predicted AS predicted_year")


def service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster houses into 20 compact zones, ignoring administrative boundaries."""
    return publishing.publish_service_zones(create_trial_run(spark, data_dir))
