"""Exact nearest-neighbour joins."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from parcelspark.functions.geo import KM_PER_DEGREE, has_coordinates
from parcelspark.operators.columns import union_sources
from parcelspark.operators.ranking import top_per_group
from parcelspark.operators.sizing import checkpoint
from parcelspark.operators.spatial.cells import (
    DISTANCE_COL,
    FARTHEST_COL,
    NEAREST_COL,
    Boxes,
    CellJoin,
)
from parcelspark.operators.spatial.grid import CELL_COL, MAX_DEGREES, Grid
from parcelspark.operators.spatial.metric import (
    CENTRE_KEY,
    ReferenceLatitude,
    prepare_centres,
    prepare_targets,
    centre_key,
)
from parcelspark.operators.spatial.positions import distinct_positions, join_by_position
from parcelspark.schemas import POSITION_COLUMNS

_SEARCH_RADIUS_COL = "_reach"

# Approximate cost of sorting a pair relative to only counting it.
_PAIR_COST = 8

# Town scale, regional scale, and a radius exceeding the distance between any two coordinates.
_SEARCH_RADII_KM = (5.0, 200.0, 3 * MAX_DEGREES * KM_PER_DEGREE)


def nearest_join(
    df: DataFrame,
    targets: DataFrame,
    tie_break_cols: Sequence[str],
    k: int = 1,
    max_km: float = math.inf,
    on: Sequence[str] = (),
    scale_at: ReferenceLatitude = ReferenceLatitude.CENTRE,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its ``k`` nearest targets, adding ``distance_km`` and ``rank``.

    Targets must be within ``max_km`` and match on the join keys ``on``; ``tie_break_cols`` orders
    equidistant targets. Both inputs need ``lat`` and ``lon``, and the result keeps those of ``df``.
    All other column names must differ between the inputs. ``how`` is ``inner`` or ``left``.
    """
    # At most k targets per position can be selected, so drop the rest up front.
    candidates = top_per_group(
        targets.filter(has_coordinates()), [*on, *POSITION_COLUMNS], tie_break_cols, k
    )
    candidates = checkpoint(candidates.drop("rank"))

    def find_nearest(centres: DataFrame, radius_km: float) -> DataFrame:
        pairs = _find_candidate_pairs(centres, candidates, k, radius_km, on, scale_at)
        return top_per_group(
            pairs, [*CENTRE_KEY, *on], [DISTANCE_COL, *tie_break_cols], k
        )

    # With no distance limit or join keys, expand the radius only for centres with fewer than k matches.
    *initial_radii, final_radius = (
        [max_km] if on or math.isfinite(max_km) else _SEARCH_RADII_KM
    )
    has_k_matches = count("rank").over(Window.partitionBy(*CENTRE_KEY)) == k
    match_dfs = []
    pending_centres = distinct_positions(df, on)
    for radius_km in initial_radii:
        nearest = find_nearest(pending_centres, radius_km)
        combined_df = union_sources(nearest, pending_centres.withColumns(centre_key()))
        combined_df = checkpoint(combined_df.withColumn("_done", has_k_matches))
        match_dfs.append(
            combined_df.filter("_done AND rank IS NOT NULL").select(*nearest.columns)
        )
        pending_centres = combined_df.filter("NOT _done AND rank IS NULL").select(
            *POSITION_COLUMNS
        )
        if pending_centres.isEmpty():
            break
    else:
        match_dfs.append(find_nearest(pending_centres, final_radius))
    return join_by_position(df, union_sources(*match_dfs), on, how)


def _find_candidate_pairs(
    centres: DataFrame,
    targets: DataFrame,
    k: int,
    radius_km: float,
    on: Sequence[str],
    scale_at: ReferenceLatitude,
) -> DataFrame:
    """Return candidate pairs within the radius, including each centre's ``k`` nearest targets."""
    group_keys = [*CENTRE_KEY, *on]
    cell_keys = list(on)
    payload_cols = [
        name for name in targets.columns if name not in (*on, *POSITION_COLUMNS)
    ]

    def prune_distant_boxes(probes: DataFrame, boxes: Boxes) -> DataFrame:
        # The far corner of a box with at least k targets bounds the distance to the k-th nearest.
        boxes_with_k_targets = boxes.visit(probes).filter(col("_points") >= k)
        upper_bounds = boxes_with_k_targets.groupBy(*group_keys).agg(
            F.min(FARTHEST_COL).alias("_bound")
        )
        bounded_probes = probes.join(upper_bounds, group_keys, "left").withColumn(
            _SEARCH_RADIUS_COL, least(_SEARCH_RADIUS_COL, "_bound")
        )
        return boxes.visit(bounded_probes).filter(
            col(NEAREST_COL) <= col(_SEARCH_RADIUS_COL)
        )

    if math.isfinite(radius_km):
        grid = Grid.for_radius(radius_km)
        centres, targets = grid.cover(centres, radius_km), grid.place(targets)
        cell_keys.append(CELL_COL)
    probes = prepare_centres(centres).withColumn(
        _SEARCH_RADIUS_COL, lit(float(radius_km))
    )
    cell_join = CellJoin(scale_at, prune_distant_boxes, pair_cost=_PAIR_COST)
    pairs = union_sources(*cell_join.pairs(probes, prepare_targets(targets), cell_keys))
    return pairs.filter(col(DISTANCE_COL) <= col(_SEARCH_RADIUS_COL)).select(
        *group_keys, *payload_cols, DISTANCE_COL
    )
