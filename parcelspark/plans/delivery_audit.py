"""Data quality checks to review before a delivery is merged."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, length, lit, struct, when

from parcelspark.functions.parsing import parse_gps
from parcelspark.functions.text import blank_to_null
from parcelspark.operators.columns import union_sources
from parcelspark.operators.linking import AreaRegistry
from parcelspark.operators.merge import prefilter_target, diff_rows, differing_columns
from parcelspark.operators.sizing import checkpoint, materialize
from parcelspark.operators.validation import (
    RAW_COLUMN,
    REASON_COLUMN,
    find_constraint_violations,
)
from parcelspark.schemas import (
    ADDRESS_COLUMNS,
    BUILDING_KEY,
    POSITION_COLUMNS,
    SOURCE_COLUMNS,
    SOURCE_FIELDS,
    SOURCE_VALUE_COLUMNS,
    MISSING_COLUMN_BY_DATASET,
)


def find_rule_violations(validated: DataFrame) -> DataFrame:
    """Return one row per value that violates a building table constraint, with its raw value."""
    violations = find_constraint_violations(
        validated.filter(col(REASON_COLUMN).isNotNull()), SOURCE_FIELDS
    )
    map_entries = ", ".join(f"'{name}', {RAW_COLUMN}.{name}" for name in SOURCE_COLUMNS)
    raw_value = expr(f"map({map_entries})[column_name]")
    return violations.withColumn("raw_value", raw_value).drop(
        *SOURCE_COLUMNS, RAW_COLUMN, REASON_COLUMN
    )


def find_duplicate_buildings(cleaned: DataFrame) -> DataFrame:
    """Return the duplicated building keys. ``n_versions > 1`` means the duplicates conflict."""
    versions = (
        cleaned.filter(col("id").isNotNull())
        .groupBy(*BUILDING_KEY, *SOURCE_VALUE_COLUMNS)
        .agg(
            count("*").alias("n"),
            F.min("row_id").alias("first"),
            F.max("row_id").alias("last"),
        )
    )
    totals = versions.groupBy(*BUILDING_KEY).agg(
        F.sum("n").alias("n_rows"),
        count("*").alias("n_versions"),
        F.min("first").alias("first_row_id"),
        F.max("last").alias("last_row_id"),
    )
    return totals.filter("n_rows > 1")


def compute_coverage(cleaned: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute per-dataset coverage of parseable GPS text, streets and exact area name matches."""
    registry = AreaRegistry(areas, exact=True)
    area_totals = registry.totals_by_area(
        cleaned,
        n=count("*"),
        n_gps=count(parse_gps(col("gps_text"))),
        n_no_street=count_if(col("street").isNull()),
    )
    linked = registry.mark_known_key(area_totals)
    totals = linked.groupBy("dataset").agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_gps").alias("n_gps"),
        F.sum("n_no_street").alias("n_no_street"),
        expr("sum(if(area_key IS NULL, 0, n)) AS n_keys"),
        expr("sum(if(known, n, 0)) AS n_known"),
    )
    return totals.selectExpr(
        "*",
        "n_rows - n_known AS n_no_area",
        "n_gps / n_rows AS gps_rate",
        "try_divide(n_known, n_keys) AS match_rate",
    )


def profile_columns(staged: DataFrame) -> DataFrame:
    """Profile each column a dataset provides: null count, distinct count, max length and mode."""
    trimmed = staged.withColumns({name: blank_to_null(name) for name in SOURCE_COLUMNS})
    unpivoted = trimmed.unpivot("dataset", SOURCE_COLUMNS, "column_name", "value")
    for dataset, column in MISSING_COLUMN_BY_DATASET.items():
        unpivoted = unpivoted.filter(
            (col("dataset") != dataset) | (col("column_name") != column)
        )
    frequencies = unpivoted.groupBy("dataset", "column_name", "value").agg(
        count("*").alias("n")
    )
    profile = frequencies.groupBy("dataset", "column_name").agg(
        F.sum("n").alias("n_rows"),
        expr("sum(if(value IS NULL, n, 0)) AS n_missing"),
        count("value").alias("n_distinct"),
        F.max(length("value")).alias("max_length"),
        expr(
            "min(struct(-n AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top"
        ),
    )
    return profile.selectExpr(
        "* EXCEPT (top)", "top.value AS top_value", "-top.rarity AS n_top"
    )


def find_frequent_values(
    staged: DataFrame, column: str, min_share: float = 0.002
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column's non-blank rows.

    ``estimate`` is an exact count. Partial aggregation reduces each partition to a few distinct
    values, which costs no more than a sketch and avoids merging all sketches in a single task.
    """
    raw_counts = (
        staged.groupBy(column)
        .count()
        .withColumn(column, blank_to_null(column))
        .dropna()
    )
    counts = checkpoint(
        raw_counts.groupBy(column).agg(F.sum("count").alias("estimate"))
    )
    total = counts.agg(F.sum("estimate")).scalar()
    return counts.filter(col("estimate") >= lit(Decimal(str(min_share))) * total)


def count_merge_changes(buildings: DataFrame, batch: DataFrame) -> DataFrame:
    """Count, per dataset, the buildings a merge would insert, update, match unchanged or not touch."""
    batch = materialize(batch)
    matched = prefilter_target(buildings, batch, BUILDING_KEY)
    changes = diff_rows(
        matched, batch.frame, BUILDING_KEY, [*SOURCE_VALUE_COLUMNS, *POSITION_COLUMNS]
    )
    existing = buildings.select("dataset", lit("stored").alias("change_type"))
    added, changed, unchanged, total = (
        count_if(col("change_type") == change_type)
        for change_type in ("added", "changed", "unchanged", "stored")
    )
    return (
        union_sources(changes, existing)
        .groupBy("dataset")
        .agg(
            added.alias("n_inserted"),
            changed.alias("n_changed"),
            unchanged.alias("n_unchanged"),
            (total - changed - unchanged).alias("n_untouched"),
        )
    )


def reconcile_batches(csv_batch: DataFrame, workbook_batch: DataFrame) -> DataFrame:
    """Return the file IDs, ``status`` and differing columns for each building in either batch."""

    def pack_values(batch: DataFrame, source: str) -> DataFrame:
        file_id = col("file_id").alias(f"{source}_file_id")
        return batch.select(
            *BUILDING_KEY, file_id, struct(*SOURCE_VALUE_COLUMNS).alias(source)
        )

    status = (
        when(col("workbook").isNull(), "csv_only")
        .when(col("csv").isNull(), "workbook_only")
        .when(col("csv").eqNullSafe(col("workbook")), "equal")
        .otherwise("different")
    )
    differing = when(
        status == "different",
        differing_columns("csv", "workbook", SOURCE_VALUE_COLUMNS),
    )
    joined = pack_values(csv_batch, "csv").join(
        pack_values(workbook_batch, "workbook"), BUILDING_KEY, "full"
    )
    compared = joined.withColumns({"status": status, "differing_columns": differing})
    return compared.drop("csv", "workbook")


def find_reload_losses(buildings: DataFrame, batch: DataFrame) -> DataFrame:
    """Find geocoded buildings' coordinates and address fields that a merge would overwrite or erase."""
    checked_columns = [*POSITION_COLUMNS, *ADDRESS_COLUMNS]
    geocoded = buildings.filter(col("geocode_match").isNotNull())
    existing = geocoded.select(
        *BUILDING_KEY, "geocode_method", struct(*checked_columns).alias("old")
    )
    incoming = batch.select(
        *BUILDING_KEY, "row_id", struct(*checked_columns).alias("new")
    )
    effect_exprs = [
        f"CASE WHEN old.{name} <> new.{name} THEN 'overwritten' "
        f"WHEN old.{name} IS NOT NULL AND new.{name} IS NULL THEN 'erased' END AS {name}"
        for name in checked_columns
    ]
    id_columns = [*BUILDING_KEY, "geocode_method", "row_id"]
    return (
        existing.join(incoming, BUILDING_KEY)
        .selectExpr(*id_columns, *effect_exprs)
        .unpivot(id_columns, checked_columns, "column_name", "effect")
        .filter(col("effect").isNotNull())
        .select(*BUILDING_KEY, "column_name", "effect", "geocode_method", "row_id")
    )
