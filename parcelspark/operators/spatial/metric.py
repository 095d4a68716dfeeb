"""Centre-to-target distances and distance bounds for bounding boxes of targets.

Coordinates are quantised to integer multiples of 1e-7 degrees. This keeps their differences
exact, as with decimals, while using only native arithmetic.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, radians

from parcelspark.functions.geo import longitude_scale, has_coordinates, offset_km
from parcelspark.schemas import POSITION_COLUMNS

_STEPS_PER_DEGREE = 1e7

CENTRE_KEY = ["_centre_y", "_centre_x"]
CENTRE_POINT = [*CENTRE_KEY, "_centre_scale"]
TARGET_POINT = ["_target_y", "_target_x", "_target_scale"]
BOX_EDGES = ["_south", "_north", "_west", "_east"]


def centre_key() -> dict[str, Column]:
    """Return the join key columns that match search results to a position."""
    return {
        name: steps.cast("long")
        for name, steps in zip(CENTRE_KEY, _quantise_coordinates())
    }


def prepare_centres(points: DataFrame) -> DataFrame:
    """Convert points with coordinates to search centres, replacing ``lat`` and ``lon``."""
    return _prepare_points(points, CENTRE_POINT, *centre_key().values())


def prepare_targets(points: DataFrame) -> DataFrame:
    """Convert points with coordinates to search targets, replacing ``lat`` and ``lon``."""
    return _prepare_points(points, TARGET_POINT, *_quantise_coordinates())


def bounding_box() -> list[Column]:
    """Return aggregate expressions for a group's bounding box and target count (``_points``)."""
    y, x, _ = TARGET_POINT
    agg_exprs = [F.min(y), F.max(y), F.min(x), F.max(x), count("*")]
    return [expr.alias(name) for expr, name in zip(agg_exprs, [*BOX_EDGES, "_points"])]


class ReferenceLatitude(Enum):
    """Latitude used for the longitude scale, as an interpolation fraction from centre to target."""

    CENTRE = 0.0
    MIDPOINT = 0.5
    TARGET = 1.0

    def distance(self) -> Column:
        """Return the distance in kilometres between a centre and a target."""
        y, x, centre_scale = map(col, CENTRE_POINT)
        target_y, target_x, target_scale = map(col, TARGET_POINT)
        if self is ReferenceLatitude.MIDPOINT:
            scale = self._scale_towards(target_y)
        else:
            scale = centre_scale if self is ReferenceLatitude.CENTRE else target_scale
        return _steps_to_km(target_y - y, target_x - x, scale)

    def distance_bounds(self) -> tuple[Column, Column]:
        """Return lower and upper bounds on the distance from a centre to any target in a box.

        Both equal ``distance`` when the bounding box contains a single position.
        """
        y, x, min_scale = map(col, CENTRE_POINT)
        south, north, west, east = map(col, BOX_EDGES)
        max_scale, zero = min_scale, lit(0.0)
        if self is not ReferenceLatitude.CENTRE:
            mid_scale = self._scale_towards((south + north) / 2)
            scale_margin = radians((north - south) * (self.value / _STEPS_PER_DEGREE))
            min_scale = greatest(mid_scale - scale_margin, zero)
            max_scale = mid_scale + scale_margin
        min_dy = greatest(south - y, y - north, zero)
        min_dx = greatest(west - x, x - east, zero)
        max_dy = greatest(north - y, y - south)
        max_dx = greatest(east - x, x - west)
        return _steps_to_km(min_dy, min_dx, min_scale), _steps_to_km(
            max_dy, max_dx, max_scale
        )

    def _scale_towards(self, target_y: Column) -> Column:
        y = col(CENTRE_POINT[0])
        return longitude_scale((y + (target_y - y) * self.value) / _STEPS_PER_DEGREE)


def _quantise_coordinates() -> list[Column]:
    return [
        F.expr(f"rint(double({name}) * {_STEPS_PER_DEGREE}D)")
        for name in POSITION_COLUMNS
    ]


def _prepare_points(
    points: DataFrame, output_cols: list[str], y: Column, x: Column
) -> DataFrame:
    point_exprs = dict(zip(output_cols, (y, x, longitude_scale(y / _STEPS_PER_DEGREE))))
    return points.filter(has_coordinates()).withColumns(point_exprs).drop("lat", "lon")


def _steps_to_km(north_steps: Column, east_steps: Column, scale: Column) -> Column:
    return offset_km(
        north_steps / _STEPS_PER_DEGREE, east_steps / _STEPS_PER_DEGREE, scale
    )
