"""Queries that run each streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from parcelspark.queries.trial import create_trial_run
from parcelspark.streaming import enrichment, ingest, monitoring


def stream_upsert_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming feed rows and return the updated building table."""
    buildings = ingest.upsert_buildings(create_trial_run(spark, data_dir)).catch_up()
    return buildings.drop("updated_at", "area_key")


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV export exactly once and return the ingestion log."""
    return ingest.ingest_csv_files(create_trial_run(spark, data_dir)).catch_up()


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate exported rows, which the sources may send more than once."""
    return ingest.drop_repeats(create_trial_run(spark, data_dir)).catch_up()


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in incoming rows by dataset and export date."""
    return monitoring.daily_quality(create_trial_run(spark, data_dir)).catch_up()


def stream_geocoder_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly error, hit and miss counts for the geocoding service."""
    return monitoring.geocoder_health(create_trial_run(spark, data_dir)).catch_up()


def stream_office_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming row with the office responsible for its cadastral area."""
    return enrichment.route_to_offices(create_trial_run(spark, data_dir)).catch_up()


def stream_new_house_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored amenities within 7 km of each incoming house."""
    return enrichment.count_for_new_houses(create_trial_run(spark, data_dir)).catch_up()


def stream_amenity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each stored house's amenity count as amenities are added or change coordinates."""
    counts = enrichment.track_amenity_counts(
        create_trial_run(spark, data_dir)
    ).catch_up()
    return counts.select("id", "amenity_count")


def stream_geocode_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming row without coordinates to its geocoder response in the next 24 hours."""
    return enrichment.pair_with_geocoder_answers(
        create_trial_run(spark, data_dir)
    ).catch_up()
