"""Spatial grid with approximately the same cell size in kilometres at every latitude."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, greatest, least, lit, sequence

from parcelspark.functions.geo import KM_PER_DEGREE, longitude_scale, has_coordinates

CELL_COL = "_cell"

# Coordinates are not range-checked; their data type keeps them below this many degrees.
MAX_DEGREES = 1000.0

_MIN_CELL_KM = 0.001
_COLUMNS_PER_ROW = 2**32
_SLACK_DEGREES = 1e-9


@dataclass(frozen=True)
class Grid:
    """Grid of equal-height rows, each divided into cells at most ``cell_km`` wide."""

    cell_km: float

    @classmethod
    def for_radius(cls, radius_km: float) -> "Grid":
        """Create a grid in which a circle of the given radius intersects about four cells."""
        return cls(max(2 * radius_km, _MIN_CELL_KM))

    def place(self, points: DataFrame, output_col: str = CELL_COL) -> DataFrame:
        """Add each point's cell ID, dropping points without coordinates."""
        return points.filter(has_coordinates()).withColumn(output_col, self.own_cell())

    def own_cell(self) -> Column:
        """Return the ID of the cell containing the row's coordinates."""
        return self._cell(
            self._row(col("lat").cast("double")), col("lon").cast("double")
        )

    def cover(self, points: DataFrame, radius_km: float) -> DataFrame:
        """Explode each point into one row per cell that may contain a point within the radius.

        Coverage holds for any reference latitude within the radius. Points without coordinates
        are dropped.
        """
        lat = col("lat").cast("double")
        lon = col("lon").cast("double")
        lat_delta = radius_km / KM_PER_DEGREE + _SLACK_DEGREES
        # This is a lower bound because |cos(a) - cos(b)| <= |a - b|.
        min_scale = longitude_scale(lat) - math.radians(lat_delta)
        lon_delta = lat_delta / greatest(min_scale, lit(lat_delta / (2 * MAX_DEGREES)))
        west = greatest(lon - lon_delta, lit(-MAX_DEGREES))
        east = least(lon + lon_delta, lit(MAX_DEGREES))
        grid_rows = sequence(self._row(lat - lat_delta), self._row(lat + lat_delta))
        grid_row = col("_row")
        return (
            points.filter(has_coordinates())
            .withColumn("_row", explode(grid_rows))
            .withColumn(
                CELL_COL,
                explode(
                    sequence(self._cell(grid_row, west), self._cell(grid_row, east))
                ),
            )
            .drop("_row")
        )

    @property
    def _height(self) -> float:
        return self.cell_km / KM_PER_DEGREE

    def _row(self, lat: Column) -> Column:
        return floor(lat / self._height)

    def _cell(self, grid_row: Column, lon: Column) -> Column:
        mid_scale = longitude_scale((grid_row + 0.5) * self._height)
        max_scale = least(mid_scale + math.radians(self._height / 2), lit(1.0))
        return grid_row * _COLUMNS_PER_ROW + floor(lon * max_scale / self._height)
