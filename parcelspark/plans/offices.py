"""Assignment of areas and buildings to cadastral offices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from parcelspark.operators.graphs import ancestors
from parcelspark.operators.joins import lookup_join
from parcelspark.operators.linking import (
    DISTRICT_KEY_COL,
    NAME,
    AreaRegistry,
    active_rows,
)
from parcelspark.operators.sizing import checkpoint
from parcelspark.operators.validation import find_orphan_rows
from parcelspark.schemas import AMENITY, HOUSE, BUILDING_KEY


def compute_workload(
    buildings: DataFrame, areas: DataFrame, offices: DataFrame
) -> DataFrame:
    """Count each office's active areas, buildings and incomplete building records.

    A building is counted once per office, even if it matches several of that office's areas.
    """
    registry = AreaRegistry(areas)
    aggregations = {
        "houses": count_if(col("dataset") == HOUSE),
        "amenities": count_if(col("dataset") == AMENITY),
        "n_incomplete": expr("count_if(lat IS NULL OR street IS NULL)"),
    }
    area_totals = registry.totals_by_area(buildings, **aggregations)
    assigned = registry.attach(area_totals, registry.responsible_offices(), "inner")
    workload = assigned.groupBy("office_code").agg(
        *[F.sum(name).alias(name) for name in aggregations]
    )
    area_counts = (
        active_rows(areas).groupBy("office_code").agg(count("*").alias("n_areas"))
    )
    return (
        offices.selectExpr("office_code", "name AS office_name")
        .join(area_counts, "office_code", "left")
        .join(workload, "office_code", "left")
        .fillna(0, ["n_areas", *aggregations])
    )


def find_best_area_matches(buildings: DataFrame, areas: DataFrame) -> DataFrame:
    """Match each building to at most one active area and office, recording the ``rule`` used.

    Rules in priority order: an area in the building's ``district``, one with ``no_district`` (as in
    the capital), then any area with a ``unique_name``. Ties are broken by the lowest area code.
    """
    registry = AreaRegistry(areas)

    def pick_area(rule: str, condition: str = "true") -> Column:
        area = struct("area_code", "office_code", lit(rule).alias("rule"))
        return F.min(when(expr(condition), area))

    fallback = coalesce(
        pick_area("no_district", condition=f"{DISTRICT_KEY_COL} IS NULL"),
        when(count("*") == 1, pick_area("unique_name")),
    )
    by_district = registry.active.narrowed(
        lambda df: df.groupBy(NAME, DISTRICT_KEY_COL).agg(
            pick_area("district").alias("best")
        )
    )
    by_name = registry.active.narrowed(
        lambda df: df.groupBy(NAME).agg(fallback.alias("fallback"))
    )
    keyed = registry.resolve_area_key(
        buildings.select(*BUILDING_KEY, "area_text", "district")
    )
    linked = registry.attach(registry.attach(keyed, by_district), by_name)
    return linked.withColumn("best", coalesce("best", "fallback")).select(
        *BUILDING_KEY, "best.*"
    )


def find_orphan_areas(
    buildings: DataFrame, areas: DataFrame, offices: DataFrame
) -> DataFrame:
    """Return the areas whose office does not exist, with the number of matching buildings."""
    registry = AreaRegistry(areas)
    matched = registry.lookup_area(registry.totals_by_area(buildings, n=count("*")))
    building_counts = matched.groupBy("area_code").agg(F.sum("n").alias("n_buildings"))
    return (
        find_orphan_rows(areas, offices, "office_code")
        .selectExpr(
            "area_code", "area_name", "office_code", "valid_to IS NULL AS active"
        )
        .join(building_counts, "area_code", "left")
        .fillna(0, "n_buildings")
    )


def roll_up_hierarchy(
    buildings: DataFrame, areas: DataFrame, offices: DataFrame
) -> DataFrame:
    """Return each office's depth, root office, and direct and rolled-up building counts."""
    ancestry = ancestors(
        offices.selectExpr("office_code AS node", "parent_code AS parent")
    )
    ancestry = ancestry.narrowed(lambda df: df.withColumnRenamed("node", "office_code"))
    hierarchy = ancestry.frame.groupBy("office_code").agg(
        F.max("steps").alias("depth"), max_by("ancestor", "steps").alias("top_code")
    )

    registry = AreaRegistry(areas)
    area_totals = registry.totals_by_area(buildings, n=count("*"))
    assigned = registry.attach(area_totals, registry.responsible_offices(), "inner")
    # Deduplicate: a group of buildings can roll up to the same ancestor through several offices.
    by_ancestor = (
        lookup_join(assigned, ancestry, ["office_code"], "inner")
        .groupBy(*area_totals.columns, "ancestor")
        .agg(F.min("steps").alias("steps"))
    )
    totals = by_ancestor.groupBy(col("ancestor").alias("office_code")).agg(
        expr("sum(if(steps = 0, n, 0)) AS n_own"), F.sum("n").alias("n_total")
    )
    return hierarchy.join(totals, "office_code", "left").fillna(0, ["n_own", "n_total"])


def find_reassigned_buildings(
    buildings: DataFrame, old_areas: DataFrame, new_areas: DataFrame
) -> DataFrame:
    """Return the buildings whose responsible offices differ between two area registry snapshots."""
    join_keys = ["area_text", "district"]

    def with_offices(
        locations_df: DataFrame, areas: DataFrame, column: str
    ) -> DataFrame:
        registry = AreaRegistry(areas)
        codes = sort_array(collect_list("office_code")).cast("array<string>")
        office_lists = registry.responsible_offices().narrowed(
            lambda df: df.groupBy(NAME, DISTRICT_KEY_COL).agg(
                array_join(codes, ",").alias(column)
            )
        )
        linked = registry.attach(registry.resolve_area_key(locations_df), office_lists)
        return linked.drop("area_key").fillna("", column)

    locations = buildings.select(*join_keys).distinct()
    locations = with_offices(locations, old_areas, "old_offices")
    locations = with_offices(locations, checkpoint(new_areas), "new_offices")
    reassigned = locations.filter("old_offices <> new_offices")
    return lookup_join(
        buildings.select(*BUILDING_KEY, *join_keys), reassigned, join_keys, "inner"
    ).drop(*join_keys)
