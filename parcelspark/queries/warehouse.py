"""Queries that load, maintain and publish the warehouse."""

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, split

from parcelspark.jobs import backfills, end_to_end, loads, maintenance, publishing
from parcelspark.operators.columns import union_sources
from parcelspark.operators.merge import timestamp_ntz_literal
from parcelspark.operators.sizing import checkpoint
from parcelspark.operators.validation import REASON_COLUMN
from parcelspark.plans import delivery_audit, offices, quality, registries
from parcelspark.plans.report import REPORT_VIEW
from parcelspark.queries.trial import TRIAL_DATABASE, create_trial_run
from parcelspark.schemas import (
    ADDRESS_COLUMNS,
    AREAS,
    BUILDINGS,
    BUILDING_KEY,
    OFFICES,
    POSITION_COLUMNS,
    SOURCE_COLUMNS,
)
from parcelspark.sources.database import Database
from parcelspark.sources.inputs import InputTables
from parcelspark.streaming import ingest


def load_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the office table after a full refresh from the latest registry file."""
    return loads.load_offices(create_trial_run(spark, data_dir))


def load_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cadastral area table after a full refresh from the latest registry file."""
    return loads.load_areas(create_trial_run(spark, data_dir))


def read_area_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the areas from every registry version, regardless of column order."""
    return loads.read_registry_versions(create_trial_run(spark, data_dir), AREAS)


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that loading the latest registry files would insert, delete or update."""
    inputs = InputTables(spark, data_dir)
    changes = [
        registries.pending_changes(
            inputs.scan_table(table), inputs.registry_files, table
        )
        for table in (OFFICES, AREAS)
    ]
    return union_sources(*changes)


def registry_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buildings that the latest area registry reassigns to another office."""
    inputs = InputTables(spark, data_dir)
    new_areas = registries.newest_entries(inputs.registry_files, AREAS)
    return offices.find_reassigned_buildings(inputs.buildings, inputs.areas, new_areas)


def read_building_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV exports as string columns and flag malformed records."""
    staged_df = loads.stage_csv_files(create_trial_run(spark, data_dir))
    well_formed = col(REASON_COLUMN).isNull().alias("well_formed")
    return staged_df.select(
        "file_id", "record_no", "dataset", well_formed, *SOURCE_COLUMNS
    )


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all workbooks as string columns, skipping unreadable files."""
    staged_df = loads.stage_workbooks(create_trial_run(spark, data_dir))
    return staged_df.select("file_id", "sheet_row", "dataset", *SOURCE_COLUMNS)


def workbook_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GPS parse rate, area match rate and missing street count for workbook buildings."""
    run = create_trial_run(spark, data_dir)
    return delivery_audit.compute_coverage(
        loads.load_workbook_batch(run).frame, run.inputs.areas
    )


def load_buildings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports, replacing existing rows by key, and return the building table."""
    return loads.load_buildings_csv(create_trial_run(spark, data_dir)).drop("area_key")


def transform_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate area keys, coordinates and missing amenity counts, and return these columns."""
    buildings = maintenance.transform_buildings(create_trial_run(spark, data_dir))
    return buildings.select(
        *BUILDING_KEY, "area_key", *POSITION_COLUMNS, "amenity_count", "updated_at"
    )


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from registry and CSV files only, and return the report."""
    return end_to_end.rebuild_warehouse(
        create_trial_run(spark, data_dir, TRIAL_DATABASE)
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored tables from new registry and CSV files, and return the report."""
    return end_to_end.refresh_warehouse(
        create_trial_run(spark, data_dir, TRIAL_DATABASE)
    )


def workbook_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cleaned workbook rows with their amenity counts and return the building table."""
    return end_to_end.load_workbooks(create_trial_run(spark, data_dir))


def feed_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feeds, run geocoding backfills, recompute amenity counts and return the report."""
    return end_to_end.feed_to_report(create_trial_run(spark, data_dir, TRIAL_DATABASE))


def live_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect report view metrics initially and after each of five jobs, without republishing."""
    run = create_trial_run(spark, data_dir, TRIAL_DATABASE)
    jobs = (
        end_to_end.publish_report,
        loads.upsert_feeds,
        end_to_end.load_workbooks,
        backfills.backfill_positions,
        backfills.backfill_addresses,
        maintenance.recount_houses,
    )
    extra_aggs = (
        count("geocode_match").alias("n_geocoded"),
        count_if(col("updated_at") == timestamp_ntz_literal(run.time)).alias(
            "n_updated"
        ),
        coalesce(F.sum("amenity_count"), lit(0)).alias("amenity_total"),
    )
    stage_metrics = []
    for stage, job in enumerate(jobs):
        job(run)
        metrics_df = quality.flag_totals(
            spark.table(run.warehouse.qualified(REPORT_VIEW)), *extra_aggs
        )
        stage_metrics.append(
            checkpoint(metrics_df.select(lit(stage).alias("stage"), "*"))
        )
    return union_sources(*stage_metrics)


def maintain_area_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch and streaming loads, then compare area keys before and after reloading areas."""
    run = create_trial_run(spark, data_dir, TRIAL_DATABASE)
    table_name = run.warehouse.qualified(BUILDINGS.name)
    maintenance.transform_buildings(run)
    loads.load_buildings_csv(run)
    ingest.upsert_buildings(run).catch_up()
    before_df = spark.table(table_name).selectExpr(
        *BUILDING_KEY, "area_key AS key_before"
    )
    loads.load_areas(run)
    return (
        spark.table(table_name)
        .join(before_df, BUILDING_KEY)
        .select(*BUILDING_KEY, "area_text", "key_before", "area_key")
    )


def reconcile_import_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV exports with the workbooks, checking each building's presence and values."""
    return loads.reconcile_routes(create_trial_run(spark, data_dir))


def database_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables and report to an embedded database and read back the report with its flags."""
    run = create_trial_run(spark, data_dir)
    return publishing.publish_report_to_database(
        run, _embedded_database(spark, data_dir)
    )


def database_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three tables to an embedded database and read back selected building columns."""
    database = _embedded_database(spark, data_dir)
    buildings = publishing.publish_to_database(
        create_trial_run(spark, data_dir), database
    )
    detail_columns = ["protection", "completed_on", "updated_at"]
    return buildings.select(
        *BUILDING_KEY,
        "subject_id",
        *ADDRESS_COLUMNS,
        *POSITION_COLUMNS,
        *detail_columns,
    )


def export_buildings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export buildings as CSV for Czech-locale spreadsheets and read back each building's line."""
    lines = publishing.export_buildings(create_trial_run(spark, data_dir))
    fields = split("line", ";", 3)
    return lines.select(
        fields[0].cast("long").alias("id"), fields[1].alias("dataset"), "line"
    )


def _embedded_database(spark: SparkSession, data_dir: str) -> Database:
    return Database.embedded(spark, f"trial_{zlib.crc32(os.fsencode(data_dir))}")
