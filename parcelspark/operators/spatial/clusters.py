"""Single-linkage clustering of points."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from parcelspark.operators.columns import union_sources
from parcelspark.operators.graphs import connected_components, relabel
from parcelspark.operators.joins import lookup_join
from parcelspark.operators.sizing import checkpoint, materialize
from parcelspark.operators.spatial.cells import (
    DISTANCE_COL,
    FARTHEST_COL,
    NEAREST_COL,
    Boxes,
    CellJoin,
)
from parcelspark.operators.spatial.grid import CELL_COL, Grid
from parcelspark.operators.spatial.metric import (
    ReferenceLatitude,
    prepare_centres,
    prepare_targets,
)
from parcelspark.operators.spatial.positions import distinct_positions

_HOME_CELL_COL = "_home"
_EDGE_COLUMNS = [_HOME_CELL_COL, CELL_COL]

# Each pair requires its own cosine evaluation, so it costs more than a pair that is only counted.
_PAIR_COST = 4


def cluster_points(points: DataFrame, link_km: float) -> DataFrame:
    """Add a ``cluster`` label shared by points transitively connected within ``link_km``.

    Points without coordinates are dropped. Cells are small enough that all points in a cell are
    connected, so the graph has one node per cell rather than per point and is bounded in dense areas.
    """
    grid = Grid(0.999 * link_km / math.sqrt(2))
    positions = checkpoint(distinct_positions(points))
    neighbours = grid.cover(grid.place(positions, _HOME_CELL_COL), link_km).filter(
        col(CELL_COL) > col(_HOME_CELL_COL)
    )
    edges = []

    def prune_connected_cells(probes: DataFrame, boxes: Boxes) -> DataFrame:
        box_pairs = boxes.visit(probes)
        confirmed_edges = materialize(
            box_pairs.filter(col(FARTHEST_COL) <= link_km)
            .select(*_EDGE_COLUMNS)
            .distinct()
        )
        edges.append(confirmed_edges.frame)
        unresolved_probes = lookup_join(probes, confirmed_edges, _EDGE_COLUMNS, "anti")
        return boxes.visit(unresolved_probes).filter(col(NEAREST_COL) <= link_km)

    cell_join = CellJoin(
        ReferenceLatitude.MIDPOINT, prune_connected_cells, pair_cost=_PAIR_COST
    )
    pair_dfs = cell_join.pairs(
        prepare_centres(neighbours), prepare_targets(grid.place(positions)), [CELL_COL]
    )
    edges += [
        pairs.filter(col(DISTANCE_COL) <= link_km).select(*_EDGE_COLUMNS)
        for pairs in pair_dfs
    ]
    components = connected_components(union_sources(*edges).toDF("a", "b"))
    return relabel(grid.place(points, "cluster"), "cluster", components)
