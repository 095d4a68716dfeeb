"""Amenity clustering and site selection for new amenities."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    desc,
    element_at,
    expr,
    lit,
)

from parcelspark.functions.geo import planar_distance_km
from parcelspark.operators.joins import lookup_join
from parcelspark.operators.ranking import get_first_per_key
from parcelspark.operators.sizing import checkpoint
from parcelspark.operators.spatial.clusters import cluster_points
from parcelspark.operators.spatial.grid import CELL_COL, Grid
from parcelspark.operators.spatial.metric import ReferenceLatitude
from parcelspark.operators.spatial.radius import with_sums_within_radius
from parcelspark.plans.amenities import (
    SERVICE_RADIUS_KM,
    get_houses_with_counts,
    located_points,
)
from parcelspark.schemas import AMENITY, BUILDING_KEY, POSITION_COLUMNS


def cluster_amenities(buildings: DataFrame, walk_km: float = 0.25) -> DataFrame:
    """Cluster amenities into connected components, linking those within ``walk_km`` of each other.

    Each cluster is identified by its minimum amenity id.
    """
    members = cluster_points(
        located_points(buildings, AMENITY).select("id", *POSITION_COLUMNS), walk_km
    )
    clusters = members.groupBy("cluster").agg(
        F.min("id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(members.select("id", "cluster"), clusters, ["cluster"]).drop(
        "cluster"
    )


def select_new_amenity_sites(
    buildings: DataFrame, n_sites: int = 10, radius_km: float = SERVICE_RADIUS_KM
) -> DataFrame:
    """Select new amenity sites by greedy maximum coverage of unserved houses.

    The candidates are the unserved houses themselves: those with no amenity within the radius.
    A site that outranks every site whose coverage could overlap its own stays a local maximum
    until it is selected. Each pass selects such sites together, so a few passes give the same
    result as selecting one site at a time.
    """
    houses = get_houses_with_counts(
        buildings.select(*BUILDING_KEY, *POSITION_COLUMNS), radius_km
    )
    sites = checkpoint(
        houses.filter("amenity_count = 0").select("id", *POSITION_COLUMNS)
    )

    def sort_key(site: Row) -> tuple[int, int]:
        return -site.reach, site.id

    selected, unserved = [], sites
    while local_maxima := _find_local_maxima(sites, unserved, radius_km).take(n_sites):
        selected = sorted(selected + local_maxima, key=sort_key)
        # Sites found in later passes cannot outrank the best site of this pass.
        if selected.index(local_maxima[0]) >= n_sites - 1:
            break
        distances = [
            planar_distance_km(col("lat"), col("lon"), lit(site.lat), lit(site.lon))
            for site in local_maxima
        ]
        unserved = checkpoint(unserved.filter(array_min(array(*distances)) > radius_km))

    ids, served_counts = (
        lit([site[name] for site in selected[:n_sites]]).cast("array<bigint>")
        for name in ("id", "reach")
    )
    round_no = array_position(ids, col("id")).cast("int")
    return sites.filter(round_no > 0).select(
        round_no.alias("round_no"),
        col("id").alias("house_id"),
        *POSITION_COLUMNS,
        element_at(served_counts, round_no).alias("n_newly_served"),
    )


def _find_local_maxima(
    sites: DataFrame, unserved: DataFrame, radius_km: float
) -> DataFrame:
    """Return sites that outrank all others within twice the radius, best first.

    Sites are ranked by the number of unserved houses they cover, with ties broken by id.
    """
    coverage = with_sums_within_radius(
        sites, unserved, radius_km, {"reach": lit(1)}, ReferenceLatitude.TARGET
    )
    scored = coverage.filter("reach > 0").selectExpr("*", "struct(-reach, id) AS merit")
    grid = Grid.for_radius(radius_km)
    best_per_cell = checkpoint(
        get_first_per_key(grid.place(scored), [CELL_COL], ["merit"])
    )
    neighbour_scores = best_per_cell.select(CELL_COL, col("merit").alias("rival"))
    return (
        grid.cover(best_per_cell, 2 * radius_km)
        .join(neighbour_scores, CELL_COL)
        .groupBy("id", *POSITION_COLUMNS, "reach")
        .agg(expr("every(merit <= rival) AS leads"))
        .filter("leads")
        .orderBy(desc("reach"), "id")
    )
