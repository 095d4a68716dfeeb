"""Check approximate, sampled and ML results against exact values and held-out rows."""

import math
import unicodedata
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr
from parcelspark.plans import delivery_audit, measures, prediction, zoning
from parcelspark.queries import feeds, reporting
from parcelspark.queries.common_sql import FEEDS, trimmed
from parcelspark.sources.inputs import InputTables
from tests.support import assert_same_rows, frame, rows, run_duckdb_query


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_root, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


def test_distinct_estimates_are_within_five_percent(spark, folder):
    query = """
        SELECT ['district', 'region', '', 'all'][grouping(region, district) + 1], region, district,
            count(*), count(DISTINCT subject_id),
            count(DISTINCT (street, town)) FILTER (street IS NOT NULL AND town IS NOT NULL)
        FROM buildings GROUP BY ROLLUP (region, district)
    """
    estimates = rows(reporting.approx_distinct_by_region(spark, folder))
    for estimate, exact in zip(
        estimates, rows(run_duckdb_query(folder, query)), strict=True
    ):
        assert estimate[:4] == exact[:4]
        for approx_count, exact_count in zip(estimate[4:], exact[4:]):
            assert abs(approx_count - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def assert_frequent_values(approx_counts: dict, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    assert {
        value for value, n in exact_counts.items() if n >= 0.002 * total
    } <= approx_counts.keys()
    for value, estimate in approx_counts.items():
        assert (
            exact_counts[value] >= 0.001 * total >= abs(estimate - exact_counts[value])
        )


def test_frequent_area_texts(spark, folder):
    text_expr = trimmed("area_text")
    query = f"SELECT {text_expr}, count(*) FROM {FEEDS} WHERE {text_expr} IS NOT NULL GROUP BY ALL"
    approx_counts = dict(rows(feeds.frequent_area_texts(spark, folder)))
    assert_frequent_values(approx_counts, dict(rows(run_duckdb_query(folder, query))))


def test_frequent_values_in_high_cardinality_column(spark):
    values_df = spark.range(300_000).selectExpr(
        "string(if(id % 4 = 0, -int(sqrt(id) / 5), id)) AS v"
    )
    approx_counts = dict(rows(delivery_audit.find_frequent_values(values_df, "v")))
    assert approx_counts
    assert_frequent_values(
        approx_counts, dict(rows(measures.compute_histogram(values_df, "v")))
    )


def assert_zones_are_compact_stable_and_repeatable(buildings_df) -> None:
    zoned_df = zoning.assign_service_zones(buildings_df)
    houses = zoned_df.toArrow().to_pandas().sort_values("x")
    points = houses[["x", "y"]].to_numpy()
    centroids = houses[["centre_x", "centre_y"]].to_numpy()

    def compute_inertia(clusters) -> float:
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    costs = ((points - centroids) ** 2).sum(axis=1)
    assert set(houses.zone) <= set(range(20))
    assert costs == pytest.approx(
        ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(2).min(1)
    )
    assert (
        compute_inertia(points[houses.zone == zone] for zone in set(houses.zone))
        >= 0.99 * costs.sum()
    )
    assert costs.sum() <= compute_inertia(np.array_split(points, 20)) * (1 + 1e-12)
    assert_same_rows(zoning.assign_service_zones(buildings_df.repartition(5)), zoned_df)


def test_service_zones(spark, folder):
    assert_zones_are_compact_stable_and_repeatable(InputTables(spark, folder).buildings)


@pytest.mark.parametrize(
    "lat, lon",
    [
        ("50", "10 + id / 100"),
        (
            "if(id < 9, id * 9, 50 + id % 45 / 1e4)",
            "if(id < 9, -id * 17, 14 + id / 1e6)",
        ),
    ],
    ids=["along a line", "a dense city and far outliers"],
)
def test_service_zones_handle_collinear_points_and_outliers(spark, lat, lon):
    position_exprs = [
        f"cast({lat} AS decimal(10,7)) AS lat",
        f"cast({lon} AS decimal(10,7)) AS lon",
    ]
    houses_df = spark.range(2000).selectExpr(
        "id", "'apartment' AS dataset", *position_exprs
    )
    assert_zones_are_compact_stable_and_repeatable(houses_df)


def test_predict_use_handles_high_cardinality_labels(spark):
    correlated_exprs = [
        f"string(id % 401) AS {name}" for name in ("building_type", "building_use")
    ]
    noise_exprs = [f"string(id % 7) AS {name}" for name in prediction.FEATURES[1:]]
    amenities_df = spark.range(20_000).selectExpr(
        "id", "'amenity' AS dataset", *correlated_exprs, *noise_exprs
    )
    assert tuple(
        prediction.compute_accuracy(prediction.predict_use(amenities_df)).first()
    ) == (4000, 1, 1)


@pytest.mark.parametrize(
    "predict, column, decoy",
    [
        (prediction.predict_use, "building_use", "'decoy'"),
        (prediction.predict_year, "completed_on", "DATE '2999-01-01'"),
    ],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, odd_dir, predict, column, decoy
):
    unseen_type_expr = expr("if(id = 10, 'unseen', building_type)")
    buildings_df = InputTables(spark, odd_dir).buildings.withColumn(
        "building_type", unseen_type_expr
    )
    relabelled_df = buildings_df.withColumn(
        column, expr(f"if(id % 5 = 0, {decoy}, {column})")
    )
    predictions = predict(buildings_df).collect()
    train_labels = [row.label for row in predictions if row.split == "train"]
    assert all(
        min(train_labels) <= row.predicted <= max(train_labels) for row in predictions
    )
    assert_same_rows(
        predict(relabelled_df.repartition(3)).select("id", "predicted"),
        [(row.id, row.predicted) for row in predictions],
    )
