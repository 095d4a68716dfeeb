"""The grid cell join used by all spatial searches, avoiding all-pairs comparison in dense cells.

A *probe* is a search centre paired with one cell to search. Probes are equi-joined to the targets
in their cell. If that would produce too many pairs, the cell's targets are grouped into small
bounding boxes, and each probe is first compared with those. Only boxes that cannot be accepted or
pruned as a whole are expanded. They become the cells of the next pass.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, least, lit, sqrt

from parcelspark.operators.columns import compute_once
from parcelspark.operators.joins import (
    find_skewed_join_keys,
    lookup_join,
    pair_join,
    split_by_keys,
)
from parcelspark.operators.sizing import Sized, checkpoint, materialize
from parcelspark.operators.spatial.metric import (
    BOX_EDGES,
    TARGET_POINT,
    ReferenceLatitude,
    bounding_box,
)
from parcelspark.settings import BOX_POINTS, get_parallelism

DISTANCE_COL = "distance_km"
NEAREST_COL = "_nearest"
FARTHEST_COL = "_farthest"

_MIN_BOXES_PER_CELL = 8
_MAX_BOXES_PER_SIDE = 32
# Approximate cost of an extra pass, in full tasks per core.
_TASKS_PER_PASS = 4


@dataclass(frozen=True)
class Boxes:
    """The bounding boxes that subdivide the dense cells in one pass."""

    summaries: Sized
    cell_keys: list[str]
    scale_at: ReferenceLatitude

    def visit(self, probes: DataFrame) -> DataFrame:
        """Join each probe to the boxes in its cell, adding bounds on the distance to their targets."""
        min_distance, max_distance = self.scale_at.distance_bounds()
        probe_box_pairs = lookup_join(probes, self.summaries, self.cell_keys, "inner")
        # Inlining these into filters would make the join's generated loop too long for the JVM to compile.
        return compute_once(
            probe_box_pairs, {NEAREST_COL: min_distance, FARTHEST_COL: max_distance}
        )


@dataclass(frozen=True)
class CellJoin:
    """A grid cell join with search-specific bounding box pruning.

    ``undecided`` takes the probes of dense cells and returns the probe-box pairs that must be
    expanded. Boxes carry the aggregates in ``totals`` and are also grouped by the target columns
    in ``by``. A higher ``pair_cost`` subdivides cells sooner and into smaller boxes.
    """

    scale_at: ReferenceLatitude
    undecided: Callable[[DataFrame, Boxes], DataFrame]
    totals: Sequence[Column] = ()
    by: Sequence[str] = ()
    pair_cost: int = 1

    def pairs(
        self, probes: DataFrame, targets: DataFrame, keys: list[str]
    ) -> list[DataFrame]:
        """Return the candidate probe-target pairs of each pass, with their ``distance_km``."""
        columns = list(dict.fromkeys([*probes.columns, *targets.columns]))
        points_per_box = max(1, BOX_POINTS.get(probes.sparkSession) // self.pair_cost)
        pass_results = []
        while True:
            skewed_cells = find_skewed_join_keys(probes, targets, keys, self.pair_cost)
            dense_cells = _find_dense_cells(skewed_cells, points_per_box)
            if dense_cells is None:
                break
            probes, other_probes = split_by_keys(probes, keys, dense_cells)
            targets, other_targets = split_by_keys(targets, keys, dense_cells)
            pass_results.append(
                pair_join(other_probes, other_targets, keys, skewed_cells)
            )

            box_col = f"_box_{len(pass_results)}"
            box_keys = list(dict.fromkeys([*keys, *self.by, box_col]))
            targets = checkpoint(
                _split_into_boxes(targets, keys, box_col, points_per_box)
            )
            probes = self._open_boxes(probes, targets, keys, box_keys)
            keys = box_keys

        pass_results.append(pair_join(probes, targets, keys, skewed_cells))
        distance = self.scale_at.distance().alias(DISTANCE_COL)
        return [pairs.select(*columns, distance) for pairs in pass_results]

    def _open_boxes(
        self,
        probes: DataFrame,
        targets: DataFrame,
        keys: list[str],
        box_keys: list[str],
    ) -> DataFrame:
        """Build the probes for the next pass from the unresolved probe-box pairs."""
        summaries = materialize(
            targets.groupBy(*box_keys).agg(*bounding_box(), *self.totals)
        )
        probes = checkpoint(
            probes.repartition(get_parallelism(probes.sparkSession), *probes.columns)
        )
        unresolved_pairs = self.undecided(probes, Boxes(summaries, keys, self.scale_at))
        return checkpoint(
            unresolved_pairs.select(*dict.fromkeys([*probes.columns, *box_keys]))
        )


def _find_dense_cells(skewed_cells: Sized, points_per_box: int) -> Sized | None:
    """Return skewed cells with enough targets to subdivide, or None if not worth another pass."""
    if skewed_cells.rows == 0:
        return None
    is_dense = (col("right_rows") > _MIN_BOXES_PER_CELL * points_per_box) & (
        col("left_rows") > 0
    )
    dense_cells = skewed_cells.narrowed(lambda df: df.filter(is_dense))
    total_load = dense_cells.frame.agg(F.sum("load")).first()[0] or 0
    num_cores = skewed_cells.frame.sparkSession.sparkContext.defaultParallelism
    return dense_cells if total_load > _TASKS_PER_PASS * num_cores else None


def _split_into_boxes(
    targets: DataFrame, keys: list[str], box_col: str, points_per_box: int
) -> DataFrame:
    """Assign each target a box ID from a grid over the bounding box of its cell's targets."""
    extents = targets.groupBy(*keys).agg(*bounding_box())
    boxes_per_side = least(
        ceil(sqrt(col("_points") / points_per_box)), lit(_MAX_BOXES_PER_SIDE)
    )
    y, x, _ = map(col, TARGET_POINT)
    south, north, west, east = map(col, BOX_EDGES)
    grid_row = floor((y - south) * boxes_per_side / (north - south + 1))
    grid_column = floor((x - west) * boxes_per_side / (east - west + 1))
    joined_df = lookup_join(targets, extents, keys, "inner")
    return joined_df.select(
        *targets.columns, (grid_row * boxes_per_side + grid_column).alias(box_col)
    )
