"""Cluster houses into compact service zones with distributed k-means.

Centres are initialised as in k-means|| (Bahmani et al., 2012). Sampling is hash-based and means
use decimal sums, so the zones do not depend on how the houses are partitioned.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    from_json,
    greatest,
    lit,
    log,
    pmod,
    xxhash64,
    zip_with,
)

from parcelspark.functions.geo import KM_PER_DEGREE
from parcelspark.operators.ranking import number_rows
from parcelspark.operators.sizing import save
from parcelspark.plans.amenities import located_points
from parcelspark.schemas import HOUSE, POSITION_COLUMNS

_SAMPLING_PASSES = 4
_SAMPLES_PER_ZONE = 3
_NUM_INIT_RUNS = 10
_CANDIDATE_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 0.005


@dataclass(frozen=True)
class _ClusterStats:
    """Per-cluster sizes and centroids, with the total cost (sum of squared distances)."""

    labels: list
    sizes: np.ndarray
    means: np.ndarray
    cost: float

    def squares_to(self, centres: np.ndarray) -> np.ndarray:
        """Return the squared distance from each cluster's centroid to each centre."""
        return sum((self.means[:, [axis]] - centres[:, axis]) ** 2 for axis in (0, 1))


def assign_service_zones(
    buildings: DataFrame, n_zones: int = 20, seed: int = 0
) -> DataFrame:
    """Assign a zone and centre to each house with valid coordinates, with ``x`` and ``y`` in km.

    The zones are at least as compact as a baseline of equal-count strips ordered west to east.
    """
    valid_houses = located_points(buildings, HOUSE).filter(
        "abs(lat) <= 90 AND abs(lon) <= 180"
    )
    houses = save(valid_houses.select("id", *POSITION_COLUMNS))
    n_houses, mean_lat = houses.agg(
        count("*"), coalesce(_mean("lat"), lit(0.0))
    ).first()
    points = houses.select("*", *_project_to_plane(col("lat"), col("lon"), mean_lat))

    centres = np.zeros((1, 2))
    if n_houses:
        candidates = _compute_cluster_stats(
            _assign_to_nearest_centre(
                points, _sample_candidates(points, n_zones, seed)
            ),
            mean_lat,
        )
        centres, cost = _refine_centres(
            points, _choose_initial_centres(candidates, n_zones, seed), mean_lat
        )
        strip_centres = _compute_cluster_stats(
            _split_into_strips(points, n_houses, n_zones), mean_lat
        ).means
        if (
            _compute_cluster_stats(
                _assign_to_nearest_centre(points, strip_centres), mean_lat
            ).cost
            < cost
        ):
            centres, _ = _refine_centres(points, strip_centres, mean_lat)
    return _assign_to_nearest_centre(points, centres).select(
        "id", "x", "y", "zone", "centre_x", "centre_y"
    )


def get_zone_centres(assignments: DataFrame) -> DataFrame:
    """Return the centre and house count of each zone."""
    return assignments.groupBy("zone", "centre_x", "centre_y").agg(
        count("*").alias("houses")
    )


def _project_to_plane(
    lat: Column, lon: Column, mean_lat: float
) -> tuple[Column, Column]:
    scale = math.cos(math.radians(mean_lat))
    return (KM_PER_DEGREE * lon * scale).alias("x"), (KM_PER_DEGREE * lat).alias("y")


def _mean(col_name: str) -> Column:
    return F.sum(col(col_name).cast("decimal(20,7)")).cast("double") / count("*")


def _compute_cluster_stats(assignments: DataFrame, mean_lat: float) -> _ClusterStats:
    """Compute cluster statistics in one pass, collecting one row per ``zone`` to the driver."""
    means = _project_to_plane(_mean("lat"), _mean("lon"), mean_lat)
    agg_exprs = count("*").alias("n"), *means, F.sum("cost").alias("cost")
    rows = sorted(assignments.groupBy("zone").agg(*agg_exprs).collect())
    return _ClusterStats(
        labels=[row.zone for row in rows],
        sizes=np.array([row.n for row in rows], dtype=float),
        means=np.array([(row.x, row.y) for row in rows]),
        cost=sum(row.cost for row in rows),
    )


def _assign_to_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    xs, ys = (from_json(lit(str(axis.tolist())), "array<double>") for axis in centres.T)
    squared_distances = zip_with(
        xs, ys, lambda x, y: (col("x") - x) ** 2 + (col("y") - y) ** 2
    )
    nearest = points.withColumn("squares", squared_distances).selectExpr(
        *points.columns,
        "array_min(squares) AS cost",
        "int(array_position(squares, cost)) - 1 AS zone",
    )
    return nearest.withColumns(
        {"centre_x": xs[col("zone")], "centre_y": ys[col("zone")]}
    )


def _sample_candidates(points: DataFrame, n_zones: int, seed: int) -> np.ndarray:
    """Sample candidate centres in passes, weighted by squared distance to the nearest earlier sample."""
    samples = []
    weighted = points.withColumn("cost", lit(1.0))
    for pass_index in range(_SAMPLING_PASSES):
        uniform = (
            pmod(xxhash64(lit(seed), lit(pass_index), "id"), 2**52) + 0.5
        ) / 2**52
        ranked = weighted.filter("cost > 0").orderBy(-log(uniform) / col("cost"), "id")
        samples += ranked.select("x", "y").take(_SAMPLES_PER_ZONE * n_zones)
        weighted = _assign_to_nearest_centre(points, np.array(samples))
    return np.array(samples)


def _split_into_strips(points: DataFrame, n_houses: int, n_zones: int) -> DataFrame:
    """Split houses into equal-count strips by ``x``, spreading the remainder over the first strips."""
    size, remainder = divmod(n_houses, n_zones)
    row_index = col("place")
    strip = greatest(
        floor(row_index / (size + 1)), floor((row_index - remainder) / max(size, 1))
    )
    numbered = number_rows(points, ["x", "id"], "place")
    return numbered.withColumns({"zone": strip, "cost": lit(0.0)})


def _refine_centres(
    points: DataFrame, centres: np.ndarray, mean_lat: float
) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm until the relative cost reduction is within the convergence tolerance."""
    while True:
        stats = _compute_cluster_stats(
            _assign_to_nearest_centre(points, centres), mean_lat
        )
        cost_reduction = stats.sizes @ ((stats.means - centres[stats.labels]) ** 2).sum(
            axis=1
        )
        if cost_reduction <= _CONVERGENCE_TOLERANCE * stats.cost:
            return centres, stats.cost
        centres[stats.labels] = stats.means


def _choose_initial_centres(
    candidates: _ClusterStats, n_zones: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centres from several k-means++ runs on candidates weighted by house count."""
    if len(candidates.labels) <= n_zones:
        return candidates.means
    rng = np.random.default_rng(seed)
    runs = [
        _run_local_kmeans(candidates, _init_kmeans_plus_plus(candidates, n_zones, rng))
        for _ in range(_NUM_INIT_RUNS)
    ]
    return min(
        runs, key=lambda run: candidates.sizes @ candidates.squares_to(run).min(axis=1)
    )


def _init_kmeans_plus_plus(
    candidates: _ClusterStats, n_zones: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centres sequentially, weighted by house count times squared distance to the nearest centre."""
    centres, weights = [], candidates.sizes
    for _ in range(n_zones):
        centres.append(rng.choice(candidates.means, p=weights / weights.sum()))
        weights = candidates.sizes * candidates.squares_to(np.array(centres)).min(
            axis=1
        )
    return np.array(centres)


def _run_local_kmeans(candidates: _ClusterStats, centres: np.ndarray) -> np.ndarray:
    """Run weighted k-means on the driver until assignments converge or the iteration limit is reached."""
    labels = None
    for _ in range(_CANDIDATE_ITERATIONS):
        previous_labels = labels
        labels = candidates.squares_to(centres).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        for label in np.unique(labels):
            mask = labels == label
            centres[label] = np.average(
                candidates.means[mask], axis=0, weights=candidates.sizes[mask]
            )
    return centres
