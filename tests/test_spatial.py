"""Compare spatial operators with brute force on dense, duplicate, polar and out-of-range points."""

import math
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array

from parcelspark.operators.spatial import cells
from parcelspark.operators.spatial.clusters import cluster_points
from parcelspark.operators.spatial.metric import ReferenceLatitude
from parcelspark.operators.spatial.nearest import nearest_join
from parcelspark.operators.spatial.radius import (
    prefilter_by_proximity,
    radius_join,
    with_sums_within_radius,
)
from parcelspark.settings import HOT_KEY_PAIRS
from tests.support import (
    assert_same_rows,
    configured,
    distance_km,
    frame,
    connected_components,
    rows,
)

# Latitude, longitude, their spreads in degrees, and the number of points.
_SETTLEMENTS = [
    (50, 14, 0.08, 0.12, 90),
    (50.01, 14.01, 0, 0, 40),
    (0, 0, 0.05, 0.05, 15),
    (-75, 179.99, 0.05, 0.4, 15),
    (89.97, 0, 0.06, 170, 40),
    (270, -990, 0.05, 9, 6),
    (20, 60, 15, 40, 8),
]


def random_points(seed: int, settlements=_SETTLEMENTS) -> list[tuple]:
    rng = Random(seed)
    positions = [
        (lat + rng.uniform(-1, 1) * lat_spread, lon + rng.uniform(-1, 1) * lon_spread)
        for lat, lon, lat_spread, lon_spread, count in settlements
        for _ in range(count)
    ]
    return [
        (n, *(Decimal(f"{v:.7f}") for v in position))
        for n, position in enumerate(positions)
    ]


def make_points_df(spark, id_column: str, points: list[tuple]):
    missing_coords = [(-1, None, None), (-2, Decimal(50), None)]
    return frame(
        spark,
        f"{id_column} long, lat decimal(10,7), lon decimal(10,7)",
        points + missing_coords,
    )


CENTRES = random_points(1)
TARGETS = random_points(2)


def brute_force_neighbours(
    centre: tuple, scale_at: ReferenceLatitude, max_km: float
) -> list[tuple[float, int]]:
    distances = [
        (distance_km(*centre[1:], *coords, scale_at.value), n) for n, *coords in TARGETS
    ]
    return sorted(pair for pair in distances if pair[0] <= max_km)


@pytest.fixture
def sides(spark):
    return make_points_df(spark, "centre", CENTRES), make_points_df(
        spark, "target", TARGETS
    )


@pytest.mark.parametrize("radius", [0, 7, 3000])
def test_radius_join_matches_brute_force(sides, any_size, radius):
    expected = [
        (c[0], t, km)
        for c in CENTRES
        for km, t in brute_force_neighbours(c, ReferenceLatitude.CENTRE, radius)
    ]
    assert_same_rows(radius_join(*sides, radius), expected)


@pytest.mark.parametrize("scale_at", ReferenceLatitude)
def test_sums_within_radius_match_brute_force(sides, any_size, scale_at):
    sums_df = with_sums_within_radius(
        *sides, 7, {"n": lit(1), "ids": col("target")}, scale_at
    )
    neighbours = {
        centre[0]: [t for _, t in brute_force_neighbours(centre, scale_at, 7)]
        for centre in CENTRES
    }
    expected = [
        (centre, len(target_ids), sum(target_ids))
        for centre, target_ids in neighbours.items()
    ]
    assert_same_rows(
        sums_df.drop("lat", "lon"), [(-2, None, None), (-1, None, None), *expected]
    )


@pytest.mark.parametrize("k, max_km", [(1, 2), (3, math.inf)])
def test_nearest_join_matches_brute_force(sides, any_size, k, max_km):
    nearest_df = nearest_join(*sides, ["target"], k, max_km)
    expected = [
        (centre[0], rank, target, km)
        for centre in CENTRES
        for rank, (km, target) in enumerate(
            brute_force_neighbours(centre, ReferenceLatitude.CENTRE, max_km)[:k], 1
        )
    ]
    assert_same_rows(
        nearest_df.select("centre", "rank", "target", "distance_km"), expected
    )


def test_nearest_join_returns_all_targets_when_fewer_than_k(sides):
    centres, targets = sides
    nearest_df = nearest_join(
        centres, targets.filter("target IN (0, 200)"), ["target"], k=3
    )
    assert nearest_df.count() == 2 * len(CENTRES)


def test_proximity_prefilter_has_no_false_negatives(sides):
    candidate_ids = {row.centre for row in prefilter_by_proximity(*sides, 7).collect()}
    matched_ids = {
        centre[0]
        for centre in CENTRES
        if brute_force_neighbours(centre, ReferenceLatitude.CENTRE, 7)
    }
    assert matched_ids <= candidate_ids < {centre[0] for centre in CENTRES}


def test_clusters_match_connected_components(spark, any_size):
    adjacent_dense_groups = [
        (40, 10 + 0.0034 * n, 0.0003, 0.0003, 30) for n in range(4)
    ]
    town = (50, 14, 0.01, 0.02, 90)
    pole = (89.999, 0, 0.004, 170, 20)
    points = random_points(3, [town, pole, *adjacent_dense_groups])
    clustered_df = cluster_points(make_points_df(spark, "id", points), 0.25)
    actual_df = clustered_df.groupBy("cluster").agg(sort_array(collect_list("id")))
    expected = connected_components(
        points, lambda a, b: distance_km(*a[1:], *b[1:], 0.5) <= 0.25
    )
    members = [(sorted(point[0] for point in group),) for group in expected]
    assert rows(actual_df.drop("cluster")) == sorted(members)


def test_sums_within_radius_prune_most_pairs_for_dense_points(spark, monkeypatch):
    num_points = 6000
    pair_counts = []
    original_join = cells.pair_join

    def join_and_count_pairs(*args):
        pairs_df = original_join(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(cells, "pair_join", join_and_count_pairs)
    dense_df = make_points_df(
        spark, "id", random_points(4, [(50, 14, 0.04, 0.06, num_points)])
    )
    with configured(spark, {HOT_KEY_PAIRS.key: 100_000}):
        counts_df = with_sums_within_radius(dense_df, dense_df, 7, {"n": lit(1)})
    assert (
        counts_df.agg(F.sum("n")).first()[0]
        == radius_join(dense_df, dense_df.drop("id"), 7).count()
    )
    assert sum(pair_counts) < num_points**2 / 5
