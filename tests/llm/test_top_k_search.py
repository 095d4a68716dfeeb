import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from parcelspark.llm import queries, top_k_search
from parcelspark.llm.top_k_search import TILE_VECTORS, quantise, top_k
from tests.support import configured, frame, rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in sorted(query_ids):
        candidates = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def clustered(rng):
    centres = np.concatenate([np.eye(6), -np.eye(6)]) * 1000
    return rng.choice(centres, 900) + rng.integers(-30, 30, (900, 6))


VECTOR_GENERATORS = {
    "clustered": clustered,
    "full of ties": lambda rng: rng.integers(-1, 2, (900, 3)),
    "unequal lengths": lambda rng: rng.normal(size=(900, 4))
    * 10 ** rng.uniform(0, 4, (900, 1)),
    "a third equal": lambda rng: np.r_[clustered(rng)[:600], np.full((300, 6), 400)],
    "beyond doubles": lambda rng: 10**9 + rng.integers(-3, 3, (300, 4)),
}


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_top_k_matches_brute_force(spark, shape):
    vectors = dict(
        enumerate(
            VECTOR_GENERATORS[shape](np.random.default_rng(1)).astype(int).tolist()
        )
    )
    df = frame(spark, VECTORS_SCHEMA, vectors.items())
    with configured(spark, {TILE_VECTORS.key: 40}):
        result = rows(top_k(df.filter("vec_id % 4 = 0"), df, k=5))
    assert result == list(brute_force_top_k(vectors, range(0, len(vectors), 4), 5))


def test_clustered_rows_are_replicated_to_few_groups(spark, monkeypatch):
    captured_cells = []
    original_factory = top_k_search._QueryCells.of
    vectors = clustered(np.random.default_rng(2)).astype(int).tolist()
    df = frame(spark, VECTORS_SCHEMA, enumerate(vectors))

    def spy_factory(*args):
        captured_cells.append(original_factory(*args))
        return captured_cells[0]

    monkeypatch.setattr(top_k_search._QueryCells, "of", spy_factory)
    with configured(spark, {TILE_VECTORS.key: 75}):
        top_k(df, df, k=5)
    n_replicated_rows = sum(
        map(len, captured_cells[0].replicate(df.toArrow().to_batches()))
    )
    assert captured_cells[0].groups == 12
    assert n_replicated_rows < 3 * 900


def test_clustered_queries_are_replicated_to_few_tiles(spark, monkeypatch):
    captured_tiles = []
    original_tiles = top_k_search._tiles
    vectors = clustered(np.random.default_rng(2)).astype(int).tolist()
    df = frame(spark, VECTORS_SCHEMA, enumerate(vectors))

    def spy_tiles(*args):
        captured_tiles.append(original_tiles(*args))
        return captured_tiles[0]

    monkeypatch.setattr(top_k_search, "_tiles", spy_tiles)
    with configured(spark, {TILE_VECTORS.key: 75}):
        top_k(df, df, k=5)
    assert captured_tiles[0].filter("is_query").count() < 4 * 900


def test_handles_edge_case_rows(spark, any_size):
    input_rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (1, [-0.0001]),
        (2, []),
        (3, [0.5, 0.0, 9.0]),
    ]
    input_rows += [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [2.0]),
    ]
    df = frame(spark, "vec_id long, embedding array<float>", input_rows)
    extra_columns = dict.fromkeys(["id", "cell", "score", "rank"], lit("extra"))
    df = df.withColumns(extra_columns | {"vector": quantise(col("embedding"))})
    expected = [(0, 1, 3, 512 * 1024), (0, 2, 2, 0), (0, 3, 1, -1024)]
    assert rows(top_k(df.filter("vec_id IN (0, 4, 6)"), df)) == expected
    assert rows(top_k(df.limit(0), df)) == rows(top_k(df, df.limit(0))) == []


def test_scores_are_clamped_to_int64_range(spark):
    df = frame(spark, VECTORS_SCHEMA, [(0, [2**62]), (1, [2**62]), (2, [-(2**62)])])
    expected = [(0, 1, 1, 2**63 - 1), (0, 2, 2, -(2**63))]
    assert rows(top_k(df.filter("vec_id = 0"), df)) == expected


def test_query_matches_brute_force(spark, data_root):
    records = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(1024 * x) for x in row["embedding"]]
        for row in records
    }
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    assert rows(queries.nearest_embeddings(spark, str(data_root / "sf0.1"))) == list(
        expected
    )
