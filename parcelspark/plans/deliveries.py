"""Transform raw building data (feeds, CSV exports, workbooks) into batches ready to upsert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from parcelspark.functions.parsing import parse_gps
from parcelspark.functions.text import blank_to_null
from parcelspark.operators.columns import compute_once, map_columns
from parcelspark.operators.merge import upsert_preserving
from parcelspark.operators.ranking import get_last_per_key
from parcelspark.operators.sizing import Sized
from parcelspark.operators.validation import (
    get_valid_rows,
    get_rejected_rows,
    validate_rows,
    prefilter_invalid_rows,
    cast_columns,
)
from parcelspark.schemas import (
    BUILDING_HEADERS,
    BUILDING_LINE_END,
    BUILDINGS,
    DATASET_HEADERS,
    GEOCODE_LABELS,
    BUILDING_KEY,
    SOURCE_FIELDS,
    SOURCE_VALUE_COLUMNS,
    AUDIT_COLUMNS,
)
from parcelspark.sources.delimited import CsvFormat, scan_csv_positional
from parcelspark.sources.workbooks import scan_workbooks

BUILDING_CSV = CsvFormat("utf-8", BUILDING_LINE_END)
BUILDING_SHEET = "BUDOVY"

# Ordering columns that determine the latest record for each source type.
FEED_ORDER = ["row_id"]
CSV_ORDER = ["file_id", "record_no"]
WORKBOOK_ORDER = ["file_id", "sheet_row"]


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Parse both datasets' CSV exports into string columns, mapped by position."""
    columns_by_dataset = {
        dataset: list(headers.values()) for dataset, headers in DATASET_HEADERS.items()
    }
    return scan_csv_positional(files, BUILDING_CSV, "dataset", columns_by_dataset)


def workbook_rows(files: DataFrame, sheet: str = BUILDING_SHEET) -> DataFrame:
    """Parse both datasets' workbooks into string columns, mapped by header."""
    df = scan_workbooks(files, sheet, DATASET_HEADERS)
    return map_columns(
        df, {name: BUILDING_HEADERS.get(name, name) for name in df.columns}
    )


def clean_source_rows(staged_df: DataFrame) -> DataFrame:
    """Trim and cast the source columns of every row, valid or not."""
    return cast_columns(staged_df, SOURCE_FIELDS)


def validate_source_rows(staged_df: DataFrame) -> DataFrame:
    """Clean the rows and set a rejection reason for missing IDs or strings over the length limit."""
    return validate_rows(staged_df, SOURCE_FIELDS)


def get_rejected_feed_rows(feeds: DataFrame) -> DataFrame:
    """Return the feed rows that ``validate_source_rows`` rejects, with raw values and ``reason``."""
    return get_rejected_rows(
        validate_source_rows(prefilter_invalid_rows(feeds, SOURCE_FIELDS))
    )


def with_coordinates(df: DataFrame) -> DataFrame:
    """Parse ``lat`` and ``lon`` from the cleaned ``gps_text``. Both are set or both are null."""
    parsed_df = compute_once(df, {"position": parse_gps(col("gps_text"))})
    return parsed_df.selectExpr("* EXCEPT (position)", "position.*")


def with_gps_status(staged_df: DataFrame) -> DataFrame:
    """Add coordinates and a ``status`` (parsed, missing or malformed) to raw rows."""
    status = (
        when(col("lat").isNotNull(), "parsed")
        .when(col("gps_text").isNull(), "missing")
        .otherwise("malformed")
    )
    trimmed_df = staged_df.withColumn("gps_text", blank_to_null("gps_text"))
    return with_coordinates(trimmed_df).withColumn("status", status)


def get_latest_valid_rows(
    validated_df: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Return each building's latest valid row with parsed coordinates, ignoring later invalid rows."""
    valid_df = get_valid_rows(validated_df).select(
        *BUILDING_KEY, *order_cols, *SOURCE_VALUE_COLUMNS
    )
    return with_coordinates(get_last_per_key(valid_df, BUILDING_KEY, order_cols))


def build_feed_batch(feeds: DataFrame) -> DataFrame:
    """Validate raw feeds and deduplicate them with ``get_latest_valid_rows``."""
    return get_latest_valid_rows(validate_source_rows(feeds), FEED_ORDER)


def upsert(
    buildings: DataFrame, batch: DataFrame | Sized, only_upserted: bool = False
) -> DataFrame:
    """Upsert a batch into the buildings. Call ``set_audit_timestamps`` after any further steps.

    Geocoding labels are preserved, but batch values overwrite geocoded coordinates and addresses.
    Upserted rows have their ``area_key`` cleared. With ``only_upserted``, only those rows are returned.
    """
    value_cols = [
        name
        for name in BUILDINGS.columns
        if name not in (*BUILDING_KEY, *AUDIT_COLUMNS)
    ]
    preserved_cols = [*GEOCODE_LABELS, *AUDIT_COLUMNS]
    return upsert_preserving(
        buildings, batch, BUILDING_KEY, preserved_cols, value_cols, only_upserted
    )
