"""Fixed-radius spatial joins and aggregations. Both inputs must have ``lat`` and ``lon``."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from parcelspark.functions.geo import has_coordinates
from parcelspark.operators.columns import union_sources
from parcelspark.operators.joins import lookup_join, pair_join
from parcelspark.operators.spatial.cells import (
    DISTANCE_COL,
    FARTHEST_COL,
    NEAREST_COL,
    Boxes,
    CellJoin,
)
from parcelspark.operators.spatial.grid import CELL_COL, Grid
from parcelspark.operators.spatial.metric import (
    CENTRE_KEY,
    CENTRE_POINT,
    TARGET_POINT,
    ReferenceLatitude,
    prepare_centres,
    prepare_targets,
)
from parcelspark.operators.spatial.positions import distinct_positions, join_by_position
from parcelspark.schemas import POSITION_COLUMNS


def radius_join(
    centres: DataFrame,
    targets: DataFrame,
    radius_km: float,
    scale_at: ReferenceLatitude = ReferenceLatitude.CENTRE,
) -> DataFrame:
    """Join each centre to every target at most ``radius_km`` away, adding ``distance_km``.

    The result keeps all columns from both sides except the coordinates. Use this only when the
    individual pairs are needed; radius aggregations are much cheaper in dense areas.
    """
    grid = Grid.for_radius(radius_km)
    probes = prepare_centres(grid.cover(centres, radius_km))
    return (
        pair_join(probes, prepare_targets(grid.place(targets)), [CELL_COL])
        .withColumn(DISTANCE_COL, scale_at.distance())
        .filter(col(DISTANCE_COL) <= radius_km)
        .drop(CELL_COL, *CENTRE_POINT, *TARGET_POINT)
    )


@dataclass(frozen=True)
class RadiusAggregate:
    """Aggregate of a target column within a radius. The function must support partial aggregation."""

    column: str
    radius_km: float
    aggregate: Callable[[Column | str], Column] = F.sum


def aggregate_within_radius(
    centres: DataFrame,
    targets: DataFrame,
    agg_specs: Mapping[str, RadiusAggregate],
    by: Sequence[str] = (),
    scale_at: ReferenceLatitude = ReferenceLatitude.CENTRE,
) -> DataFrame:
    """Compute the named radius aggregates for each position, grouped by the ``by`` columns.

    The result is intended for ``join_by_position`` and omits positions with no targets in range.
    In dense areas, only targets near a radius boundary are evaluated individually; the rest are
    pre-aggregated by bounding box.
    """
    radii_km = sorted({spec.radius_km for spec in agg_specs.values()})
    group_keys = [*CENTRE_KEY, *by]
    resolved_boxes = []

    def filter_boundary_boxes(probes: DataFrame, boxes: Boxes) -> DataFrame:
        boundary_checks = [
            (col(NEAREST_COL) <= radius) & (col(FARTHEST_COL) > radius)
            for radius in radii_km
        ]
        box_pairs = boxes.visit(probes)
        crosses_boundary = reduce(or_, boundary_checks)
        resolved_boxes.append(
            box_pairs.filter(~crosses_boundary).withColumnRenamed(
                FARTHEST_COL, DISTANCE_COL
            )
        )
        return box_pairs.filter(crosses_boundary)

    def compute_partial_aggregates(df: DataFrame) -> DataFrame:
        agg_exprs = [
            spec.aggregate(when(col(DISTANCE_COL) <= spec.radius_km, col(spec.column)))
            for spec in agg_specs.values()
        ]
        in_range_df = df.filter(col(DISTANCE_COL) <= radii_km[-1])
        return (
            in_range_df.groupBy(*group_keys)
            .agg(*agg_exprs)
            .toDF(*group_keys, *agg_specs)
        )

    grid = Grid.for_radius(radii_km[-1])
    agg_funcs = {spec.column: spec.aggregate for spec in agg_specs.values()}
    box_agg_exprs = [
        agg_func(column).alias(column) for column, agg_func in agg_funcs.items()
    ]
    pair_dfs = CellJoin(scale_at, filter_boundary_boxes, box_agg_exprs, by).pairs(
        prepare_centres(grid.cover(distinct_positions(centres), radii_km[-1])),
        prepare_targets(grid.place(targets.select(*POSITION_COLUMNS, *by, *agg_funcs))),
        [CELL_COL],
    )
    # Aggregate before the union so that each join's pairs stay within its whole-stage codegen.
    partials = union_sources(
        *map(compute_partial_aggregates, [*pair_dfs, *resolved_boxes])
    )
    return partials.groupBy(*group_keys).agg(
        *[spec.aggregate(name).alias(name) for name, spec in agg_specs.items()]
    )


def with_sums_within_radius(
    df: DataFrame,
    targets: DataFrame,
    radius_km: float,
    weights: Mapping[str, Column],
    scale_at: ReferenceLatitude = ReferenceLatitude.CENTRE,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Add the sums of integer weights over the targets within the radius of each row.

    Sums are 0 when no target is in range and null for rows without coordinates. The search scans
    its input more than once, so pass a narrow projection of ``df`` as ``positions`` if available.
    """
    weighted_targets = targets.withColumns(
        {name: weight.cast("long") for name, weight in weights.items()}
    )
    agg_specs = {name: RadiusAggregate(name, radius_km) for name in weights}
    centres = df if positions is None else positions
    sums = aggregate_within_radius(
        centres, weighted_targets, agg_specs, scale_at=scale_at
    )
    default_sum = when(has_coordinates(), 0)
    joined_df = join_by_position(df.drop(*weights), sums)
    return joined_df.withColumns(
        {name: coalesce(name, default_sum) for name in weights}
    )


def prefilter_by_proximity(
    points: DataFrame, reference_points: DataFrame, radius_km: float
) -> DataFrame:
    """Cheaply select a superset of the points within the radius of any reference point."""
    grid = Grid.for_radius(radius_km)
    covered_cells = grid.cover(reference_points, radius_km).select(CELL_COL).distinct()
    return lookup_join(grid.place(points), covered_cells, [CELL_COL], "semi").select(
        *points.columns
    )
