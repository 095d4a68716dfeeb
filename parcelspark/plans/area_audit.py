"""Diagnostics and suggested fixes for buildings that fail to match a cadastral area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    regexp_count,
    sequence,
    struct,
    trim,
    when,
)

from parcelspark.functions.geo import has_coordinates
from parcelspark.operators.joins import lookup_join
from parcelspark.operators.linking import (
    DISTRICT_KEY_COL,
    NAME,
    AreaRegistry,
    active_rows,
)
from parcelspark.operators.ranking import get_first_per_key
from parcelspark.operators.similarity import edit_distance_join
from parcelspark.operators.sizing import Sized, checkpoint
from parcelspark.operators.spatial.nearest import nearest_join
from parcelspark.schemas import BUILDING_KEY, POSITION_COLUMNS

MATCH_RULES = ["strict", "name", "exact_name"]


def resolve_area_keys(buildings: DataFrame, areas: DataFrame) -> DataFrame:
    """Add each building's ``area_key`` and a ``known`` flag for keys found in the registry."""
    registry = AreaRegistry(areas)
    return registry.mark_known_key(registry.resolve_area_key(buildings))


def measure_name_ambiguity(areas: DataFrame) -> DataFrame:
    """Compute each distinct area name's join fan-out, by name alone and by name and district."""
    area_struct = struct("area_code", "area_name")
    district_stats = (
        AreaRegistry(areas)
        .areas.frame.groupBy(NAME, DISTRICT_KEY_COL)
        .agg(
            F.min(area_struct).alias("first"),
            count("*").alias("n_areas"),
            count_if(col("valid_to").isNull()).alias("n_active"),
        )
    )
    name_stats = district_stats.groupBy(NAME).agg(
        F.min("first")["area_code"].alias("first_area_code"),
        F.min("first")["area_name"].alias("area_name"),
        F.sum("n_areas").alias("n_areas"),
        F.sum("n_active").alias("n_active"),
        expr(f"max(nvl2({DISTRICT_KEY_COL}, n_active, 0)) AS max_in_district"),
    )
    return name_stats.drop(NAME)


def classify_unmatched_buildings(buildings: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the buildings without a strict match, each with the first applicable ``reason``."""
    registry = AreaRegistry(areas)
    district_lookup = registry.areas.narrowed(
        lambda df: df.groupBy(NAME, DISTRICT_KEY_COL).agg(
            expr("any(valid_to IS NULL) AS active_here")
        )
    )
    name_lookup = registry.areas.narrowed(
        lambda df: df.groupBy(NAME).agg(
            expr(
                f"any(valid_to IS NULL AND {DISTRICT_KEY_COL} IS NULL) AS lacks_district"
            )
        )
    )
    keyed_df = registry.resolve_area_key(
        buildings.select(*BUILDING_KEY, "area_text", "district")
    )
    unmatched_df = registry.attach(keyed_df, district_lookup).filter(
        "active_here IS NOT TRUE"
    )
    reason = (
        when(col("area_key").isNull(), "no_text")
        .when(col("lacks_district").isNull(), "unknown_name")
        .when(col("district").isNull(), "no_district")
        .when(col("active_here").isNotNull(), "retired")
        .when(col("lacks_district"), "area_without_district")
        .otherwise("other_district")
    )
    enriched_df = registry.attach(unmatched_df, name_lookup)
    return enriched_df.select(
        *BUILDING_KEY, "area_key", "district", reason.alias("reason")
    )


def compare_match_rules(buildings: DataFrame, areas: DataFrame) -> DataFrame:
    """Count the buildings matching zero, one or multiple areas, per dataset and match rule."""
    registry = AreaRegistry(areas)

    def count_matches(table: Sized, rule: str, *keys: str) -> Sized:
        return table.narrowed(lambda df: df.groupBy(*keys).agg(count("*").alias(rule)))

    exact_names = registry.areas.narrowed(
        lambda df: df.withColumnRenamed("area_name", "area_key")
    )
    counts = registry.totals_by_area(buildings, n=count("*"))
    counts = registry.attach(
        counts, count_matches(registry.active, "strict", NAME, DISTRICT_KEY_COL)
    )
    counts = registry.attach(counts, count_matches(registry.areas, "name", NAME))
    counts = lookup_join(
        counts, count_matches(exact_names, "exact_name", "area_key"), ["area_key"]
    )
    return (
        counts.fillna(0, MATCH_RULES)
        .unpivot(["dataset", "n"], MATCH_RULES, "rule", "matches")
        .groupBy("dataset", "rule")
        .agg(
            expr("sum(if(matches = 0, n, 0)) AS n_unmatched"),
            expr("sum(if(matches = 1, n, 0)) AS n_single"),
            expr("sum(if(matches > 1, n, 0)) AS n_multiple"),
            expr("sum(n * greatest(matches, 1)) AS n_report_rows"),
        )
    )


def suggest_area_names(
    buildings: DataFrame, areas: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest active area name by edit distance for each unknown area key."""
    key_counts = resolve_area_keys(buildings.groupBy("area_text").count(), areas)
    unknown_keys = checkpoint(
        key_counts.filter("NOT known AND area_key <> ''")
        .groupBy("area_key")
        .agg(F.sum("count").alias("n_buildings"))
    )
    fuzzy_matches = edit_distance_join(
        unknown_keys.select("area_key", lower("area_key").alias("typed")),
        active_rows(areas).select(
            "area_code", "area_name", lower("area_name").alias("name")
        ),
        "typed",
        "name",
        max_edits,
    )
    best_matches = get_first_per_key(
        fuzzy_matches.drop("typed", "name"), ["area_key"], ["edits", "area_code"]
    )
    return unknown_keys.join(best_matches, "area_key", "left")


def find_longest_matching_keys(buildings: DataFrame, areas: DataFrame) -> DataFrame:
    """Find the longest hyphen-delimited prefix of each area text that is a known name, if any."""
    area_text = col("area_text")
    strip_count = col("strips")
    hyphen_count = regexp_count(area_text, lit("-"))
    prefix = trim(
        call_function(
            "substring_index", area_text, lit("-"), hyphen_count - strip_count + 1
        )
    )
    candidate_keys = (
        buildings.select("area_text")
        .distinct()
        .withColumn("strips", explode(sequence(lit(0), hyphen_count)))
        .withColumn("area_key", when(strip_count == 0, area_text).otherwise(prefix))
    )
    known_keys = AreaRegistry(areas).mark_known_key(candidate_keys).filter("known")
    longest_matches = get_first_per_key(known_keys, ["area_text"], ["strips"])
    joined_df = lookup_join(
        buildings.select(*BUILDING_KEY, "area_text"), longest_matches, ["area_text"]
    )
    return joined_df.select(*BUILDING_KEY, "area_key", "strips")


def infer_areas_from_neighbours(
    buildings: DataFrame, areas: DataFrame, k: int = 5, max_km: float = 7.0
) -> DataFrame:
    """Infer unknown area keys by k-nearest-neighbour vote for buildings with coordinates.

    Ties are broken in favour of the key with the nearest neighbour.
    """
    points = buildings.filter(has_coordinates()).select(
        *BUILDING_KEY, *POSITION_COLUMNS, "area_text"
    )
    keyed_df = checkpoint(resolve_area_keys(points, areas).drop("area_text"))
    unknown_df = keyed_df.filter("NOT known").select(*BUILDING_KEY, *POSITION_COLUMNS)
    known_df = keyed_df.filter("known").selectExpr(
        "id AS voter_id", "dataset AS voter_dataset", *POSITION_COLUMNS, "area_key"
    )
    tie_break_cols = ["voter_id", "voter_dataset"]
    return (
        nearest_join(unknown_df, known_df, tie_break_cols, k, max_km, how="left")
        .groupBy(*BUILDING_KEY, "area_key")
        .agg(count("rank").alias("votes"), F.min("rank").alias("first_rank"))
        .groupBy(*BUILDING_KEY)
        .agg(
            expr("max_by(area_key, struct(votes, -first_rank)) AS inferred_key"),
            F.max("votes").alias("n_votes"),
            F.sum("votes").alias("n_voters"),
        )
    )
