"""Queries that clean, audit and merge the two building feeds."""

from pyspark.sql import DataFrame, SparkSession

from parcelspark.jobs import loads, maintenance
from parcelspark.plans import deliveries, delivery_audit
from parcelspark.queries.trial import create_trial_run
from parcelspark.schemas import POSITION_COLUMNS, SOURCE_VALUE_COLUMNS
from parcelspark.sources.inputs import InputTables


def clean_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of both feeds, trimmed, cast and labelled by dataset."""
    return deliveries.clean_source_rows(InputTables(spark, data_dir).feeds).drop(
        "exported_at"
    )


def parse_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's GPS text into coordinates and a parse status."""
    parsed = deliveries.with_gps_status(InputTables(spark, data_dir).feeds)
    return parsed.select("dataset", "row_id", *POSITION_COLUMNS, "status")


def validate_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed values that violate the building table's constraints."""
    return loads.validate_feeds(create_trial_run(spark, data_dir))


def latest_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merge batch: the latest valid row per building, with parsed coordinates."""
    return deliveries.build_feed_batch(InputTables(spark, data_dir).feeds)


def duplicate_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate building keys, distinguishing exact duplicates from conflicting rows."""
    return delivery_audit.find_duplicate_buildings(clean_feed_rows(spark, data_dir))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GPS parse rate, area match rate and missing street count of each feed."""
    return delivery_audit.compute_coverage(
        clean_feed_rows(spark, data_dir), InputTables(spark, data_dir).areas
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column: missing count, distinct count, maximum length and most frequent value."""
    return delivery_audit.profile_columns(InputTables(spark, data_dir).feeds)


def frequent_area_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find area names frequent enough to skew the feed statistics."""
    return delivery_audit.find_frequent_values(
        InputTables(spark, data_dir).feeds, "area_text"
    )


def upsert_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feeds into the building table and return the result."""
    return loads.upsert_feeds(create_trial_run(spark, data_dir)).drop("area_key")


def merge_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buildings a merge would insert, update, match without changes or leave untouched."""
    buildings = InputTables(spark, data_dir).buildings
    return delivery_audit.count_merge_changes(
        buildings, latest_feed_rows(spark, data_dir)
    )


def reload_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geocoded coordinates and addresses that merging the feeds would erase or overwrite."""
    buildings = InputTables(spark, data_dir).buildings
    return delivery_audit.find_reload_losses(
        buildings, latest_feed_rows(spark, data_dir)
    )


def building_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's SCD Type 2 history by export time, with the changed columns per version."""
    return maintenance.write_history(create_trial_run(spark, data_dir)).drop(
        *SOURCE_VALUE_COLUMNS
    )
