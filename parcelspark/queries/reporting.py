"""Queries for the property report, dashboard tables and metrics, and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from parcelspark.jobs import publishing
from parcelspark.plans import deliveries, duplicates, measures, quality, report
from parcelspark.plans.report import AdminFilter
from parcelspark.queries.trial import create_trial_run
from parcelspark.sources.inputs import InputTables

# Saved dashboard filters. Values are raw user input and are not normalized.
DASHBOARD_FILTERS = {
    "regions": AdminFilter(regions=["brelavsky", "ŽABRUNSKÝ"]),
    "districts": AdminFilter(
        regions=["Město Velmora"], districts=["Velmora 2", "Velmora 5"]
    ),
    "borough": AdminFilter(districts=["Velmora 2"], boroughs=["ořemin"]),
}


def house_office_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responsible office and 7 km amenity count for each house in the raw feeds."""
    inputs = InputTables(spark, data_dir)
    feed_batch = deliveries.build_feed_batch(inputs.feeds)
    return report.house_overview(feed_batch, inputs.areas, inputs.offices)


def property_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a temp view of buildings with their area, office and quality flags."""
    inputs = InputTables(spark, data_dir)
    report_df = report.property_report(inputs.buildings, inputs.areas, inputs.offices)
    report_df.createOrReplaceTempView(report.REPORT_VIEW)
    return spark.table(report.REPORT_VIEW)


def report_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows matching each saved dashboard filter."""
    inputs = InputTables(spark, data_dir)
    return report.report_slices(
        inputs.buildings, inputs.areas, inputs.offices, DASHBOARD_FILTERS
    )


def bi_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard table of building addresses and office contacts."""
    return publishing.publish_contact_list(create_trial_run(spark, data_dir))


def map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buildings into map grid cells at three zoom levels."""
    return measures.build_map_grid(InputTables(spark, data_dir).buildings)


def service_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amenities per apartment house at country, region, district and borough level."""
    return measures.service_index(InputTables(spark, data_dir).buildings)


def amenity_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct amenity uses at country, region, district and borough level."""
    return measures.compute_amenity_diversity(InputTables(spark, data_dir).buildings)


def approx_distinct_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct owner and address counts at country, region and district level."""
    return measures.estimate_distinct_counts(
        InputTables(spark, data_dir).buildings, ["region", "district"]
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report rows missing coordinates, a street or a cadastral area, per dataset."""
    inputs = InputTables(spark, data_dir)
    return quality.quality_summary(inputs.buildings, inputs.areas)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for both registries and both building datasets."""
    inputs = InputTables(spark, data_dir)
    return quality.table_counts(inputs.buildings, inputs.areas, inputs.offices)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that violate a column, unique key or office foreign key constraint."""
    inputs = InputTables(spark, data_dir)
    return quality.constraint_violations(inputs.buildings, inputs.areas, inputs.offices)


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect swapped, zero or mistyped coordinates by their distance from the town median."""
    return quality.coordinate_outliers(InputTables(spark, data_dir).buildings)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 buildings per dataset and district for manual review."""
    return quality.audit_sample(InputTables(spark, data_dir).buildings)


def cross_dataset_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match house and amenity records that refer to the same physical building."""
    return duplicates.match_across_datasets(InputTables(spark, data_dir).buildings)


def duplicate_building_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate records of the same site, matching on address or coordinates."""
    return duplicates.group_buildings_by_site(InputTables(spark, data_dir).buildings)
