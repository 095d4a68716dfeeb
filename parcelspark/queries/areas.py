"""Queries that match buildings to cadastral areas and offices."""

from pyspark.sql import DataFrame, SparkSession

from parcelspark.plans import area_audit, offices
from parcelspark.schemas import BUILDING_KEY
from parcelspark.sources.inputs import InputTables


def resolve_area_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each building's join key to the area registry and flag whether it has a match."""
    inputs = InputTables(spark, data_dir)
    return area_audit.resolve_area_keys(inputs.buildings, inputs.areas).select(
        *BUILDING_KEY, "area_key", "known"
    )


def area_key_longest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest registered area name that is a prefix of each building's area text."""
    inputs = InputTables(spark, data_dir)
    return area_audit.find_longest_matching_keys(inputs.buildings, inputs.areas)


def area_name_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count areas per distinct name to show which names would cause join fan-out."""
    return area_audit.measure_name_ambiguity(InputTables(spark, data_dir).areas)


def unmatched_area_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buildings with no matching cadastral area and the reason for each."""
    inputs = InputTables(spark, data_dir)
    return area_audit.classify_unmatched_buildings(inputs.buildings, inputs.areas)


def area_match_rules_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buildings that each area match rule leaves unmatched or duplicates."""
    inputs = InputTables(spark, data_dir)
    return area_audit.compare_match_rules(inputs.buildings, inputs.areas)


def area_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely registry name for each misspelt area key."""
    inputs = InputTables(spark, data_dir)
    return area_audit.suggest_area_names(inputs.buildings, inputs.areas)


def infer_area_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer unknown building areas by a k-nearest-neighbours vote."""
    inputs = InputTables(spark, data_dir)
    return area_audit.infer_areas_from_neighbours(inputs.buildings, inputs.areas)


def best_area_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best area and office per building, even where the report has zero or multiple matches."""
    inputs = InputTables(spark, data_dir)
    return offices.find_best_area_matches(inputs.buildings, inputs.areas)


def orphan_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas that reference a nonexistent office, with their building counts."""
    inputs = InputTables(spark, data_dir)
    return offices.find_orphan_areas(inputs.buildings, inputs.areas, inputs.offices)


def office_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the areas, buildings and incomplete building records per office."""
    inputs = InputTables(spark, data_dir)
    return offices.compute_workload(inputs.buildings, inputs.areas, inputs.offices)


def office_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up building counts through the office hierarchy, with each office's depth and root."""
    inputs = InputTables(spark, data_dir)
    return offices.roll_up_hierarchy(inputs.buildings, inputs.areas, inputs.offices)
