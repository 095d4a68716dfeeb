"""Civic amenity coverage metrics for apartment houses.

Distances use the house's latitude as the reference latitude.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    rint,
)

from parcelspark.functions.geo import KM_PER_DEGREE, has_coordinates
from parcelspark.functions.text import czech_key
from parcelspark.operators.joins import lookup_join
from parcelspark.operators.sizing import checkpoint, materialize
from parcelspark.operators.spatial.metric import CENTRE_KEY, ReferenceLatitude
from parcelspark.operators.spatial.nearest import nearest_join
from parcelspark.operators.spatial.positions import join_by_position
from parcelspark.operators.spatial.radius import (
    RadiusAggregate,
    radius_join,
    aggregate_within_radius,
    with_sums_within_radius,
)
from parcelspark.schemas import AMENITY, HOUSE, BUILDING_KEY, POSITION_COLUMNS

# An amenity serves the houses within this distance.
SERVICE_RADIUS_KM = 7.0


def located_points(buildings: DataFrame, dataset: str) -> DataFrame:
    """Return the buildings in the given dataset that have both coordinates."""
    return buildings.filter((col("dataset") == dataset) & has_coordinates())


def with_amenity_count(
    houses: DataFrame, amenities: DataFrame, radius_km: float = SERVICE_RADIUS_KM
) -> DataFrame:
    """Set ``amenity_count``: 0 if no amenity is in range, null if the house has no coordinates."""
    return with_sums_within_radius(
        houses, amenities, radius_km, {"amenity_count": lit(1)}
    )


def get_houses_with_counts(
    buildings: DataFrame, radius_km: float = SERVICE_RADIUS_KM
) -> DataFrame:
    """Return the houses that have coordinates, with ``amenity_count`` recomputed."""
    points = checkpoint(
        buildings.filter(has_coordinates()).select("dataset", *POSITION_COLUMNS)
    )
    centres = located_points(points, HOUSE)
    amenities = located_points(points, AMENITY)
    houses = located_points(buildings, HOUSE)
    weights = {"amenity_count": lit(1)}
    return with_sums_within_radius(
        houses, amenities, radius_km, weights, positions=centres
    )


def count_within_radius(
    buildings: DataFrame, radius_km: float = SERVICE_RADIUS_KM
) -> DataFrame:
    """Recompute ``amenity_count`` for houses with coordinates and set it to null for other buildings."""
    other_buildings = buildings.filter((col("dataset") != HOUSE) | ~has_coordinates())
    null_count_df = other_buildings.withColumn("amenity_count", lit(None).cast("long"))
    return null_count_df.unionByName(get_houses_with_counts(buildings, radius_km))


def estimate_amenity_counts(
    buildings: DataFrame,
    radius_km: float = SERVICE_RADIUS_KM,
    tolerance_km: float = 0.5,
) -> DataFrame:
    """Compute an ``estimate`` bounded by the exact counts at ``radius_km`` +/- ``tolerance_km``.

    Amenities are snapped to a grid, moving each by less than the tolerance. This bounds the work
    per house regardless of density.
    """
    step_degrees = 1.4 * tolerance_km / KM_PER_DEGREE
    snapped_coords = [
        (rint(col(name) / step_degrees) * step_degrees).alias(name)
        for name in POSITION_COLUMNS
    ]
    grid_counts = located_points(buildings, AMENITY).groupBy(*snapped_coords).count()
    houses = located_points(buildings, HOUSE).select("id", *POSITION_COLUMNS)
    estimates = with_sums_within_radius(
        houses, grid_counts, radius_km, {"estimate": col("count")}
    )
    return estimates.drop(*POSITION_COLUMNS)


def find_house_amenity_pairs(
    buildings: DataFrame, radius_km: float = SERVICE_RADIUS_KM
) -> DataFrame:
    """Return all house-amenity pairs within the radius, with their distances."""
    houses = located_points(buildings, HOUSE).selectExpr(
        "id AS house_id", *POSITION_COLUMNS
    )
    amenities = located_points(buildings, AMENITY).selectExpr(
        "id AS amenity_id", *POSITION_COLUMNS
    )
    return radius_join(houses, amenities, radius_km)


def find_nearest_amenities(buildings: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` nearest amenities for each house with coordinates, with no distance limit."""
    houses = located_points(buildings, HOUSE).selectExpr(
        "id AS house_id", *POSITION_COLUMNS
    )
    amenities = located_points(buildings, AMENITY).selectExpr(
        "id AS amenity_id", "building_use", *POSITION_COLUMNS
    )
    nearest = nearest_join(houses, amenities, ["amenity_id"], k)
    return nearest.select(
        "house_id", "rank", "amenity_id", "building_use", "distance_km"
    )


def profile_nearby_amenities(
    buildings: DataFrame, radii_km: Sequence[int] = (1, 3, 7)
) -> DataFrame:
    """Compute amenity counts per radius and ``diversity`` for each house with coordinates.

    Diversity is the number of distinct building uses within the largest radius; blank counts as one
    use. Uses are encoded as bitmasks so that each bounding box can be aggregated with a bitwise OR.
    """
    use_key = coalesce(concat(lit("use "), czech_key("building_use")), lit("blank"))
    amenities = located_points(buildings, AMENITY).select(
        *POSITION_COLUMNS, use_key.alias("use")
    )
    use_codes = amenities.select("use").distinct().sortWithinPartitions("use")
    use_codes = materialize(use_codes.withColumn("code", monotonically_increasing_id()))
    encoded_amenities = lookup_join(amenities, use_codes, ["use"], "inner").selectExpr(
        *POSITION_COLUMNS,
        "1L AS n",
        "code DIV 64 AS word",
        "shiftleft(1L, int(code & 63)) AS uses",
    )

    houses = located_points(buildings, HOUSE).select("id", *POSITION_COLUMNS)
    count_specs = {f"n_{km}km": RadiusAggregate("n", km) for km in radii_km}
    bitmask_spec = RadiusAggregate("uses", max(radii_km), bit_or)
    totals_by_word = aggregate_within_radius(
        houses, encoded_amenities, {**count_specs, "uses": bitmask_spec}, by=["word"]
    )
    totals = totals_by_word.groupBy(*CENTRE_KEY).agg(
        *[F.sum(name).alias(name) for name in count_specs],
        F.sum(bit_count("uses")).alias("diversity"),
    )
    return (
        join_by_position(houses, totals)
        .drop(*POSITION_COLUMNS)
        .fillna(0, list(count_specs))
    )


def compute_catchments(
    buildings: DataFrame, radius_km: float = SERVICE_RADIUS_KM
) -> DataFrame:
    """For each amenity with coordinates, count the houses it serves and those only it serves."""
    houses = checkpoint(
        get_houses_with_counts(
            buildings.select(*BUILDING_KEY, *POSITION_COLUMNS), radius_km
        )
    )
    amenities = located_points(buildings, AMENITY).select("id", *POSITION_COLUMNS)
    weights = {"n_served": lit(1), "n_dependent": col("amenity_count") == 1}
    return with_sums_within_radius(
        amenities, houses, radius_km, weights, ReferenceLatitude.TARGET
    ).drop(*POSITION_COLUMNS)
