"""Exact top-k inner product search, implemented as a join over Voronoi cells.

Queries and rows are assigned to their nearest pivot. A few summary rows from each cell give every
query a lower bound on its k-th best score, and thus a distance beyond which rows can be pruned:

    dot(q, x) >= score   only if   |q - x|^2 <= |q|^2 - 2 * score + |x|^2

A row is replicated only to the query groups within that distance, and each group is searched
locally (Lu et al., "Efficient processing of k nearest neighbor joins using MapReduce", 2012). The
amount of pruning depends on how clustered the vectors are, but the result is always exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    from_json,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from parcelspark.llm import arrays
from parcelspark.llm.tables import hash_sample
from parcelspark.operators.joins import lookup_join
from parcelspark.operators.ranking import top_per_group
from parcelspark.operators.sizing import materialize, save
from parcelspark.settings import IntSetting, get_parallelism

# Approximate number of queries, and of rows, that a task compares at a time.
TILE_VECTORS = IntSetting("spark.parcelspark.tileVectors", 8192)

_VECTOR_SCHEMA = "id long, vector array<long>"
_SCORE_SCHEMA = "query_id long, vec_id long, score long"
_MAX_PIVOTS = 1024
_SAMPLE_PER_PIVOT = 8
_PIVOT_REFINEMENTS = 3
_PRODUCTS_PER_BATCH = 1 << 21
# Bounds are relaxed by this fraction of the norms involved, well above any rounding error.
_MARGIN = 1e-5


def quantise(embedding: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` per component, or null for a null or non-finite vector."""
    values = embedding.cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(values, lambda x: floor(x * scale)))


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` rows with the highest inner product for each query, or all if fewer.

    Both inputs need ``vec_id`` and an integer ``vector`` (see ``quantise``). Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties are broken by the smaller id, and a
    row with the same id as the query is never returned.

    Vectors that are null, contain a null or have a null id are dropped. Shorter vectors are
    zero-padded. Scores are clamped to the range of a long. Inputs are deduplicated by id, keeping
    the smallest vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = rows.sparkSession
    queries = _prepare_vectors(queries)
    rows = _prepare_vectors(rows)
    n_rows = rows.count()
    width = queries.union(rows).agg(F.max(size("vector"))).first()[0] or 1
    pivots = _fit_pivots(rows, n_rows, width)

    summary_rows = top_per_group(
        _assign_cells(rows, pivots), ["cell"], ["distance", "id"], k + 1
    )
    summaries = _to_matrix(summary_rows.select("vector").toArrow()["vector"], width)
    queries = save(_assign_cells(queries, pivots, summaries, k))
    tiles = _tiles(
        queries, rows, _QueryCells.of(queries, pivots, TILE_VECTORS.get(spark))
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, width, k)

    repartitioned = tiles.repartition(get_parallelism(spark), "group", "part")
    scores = repartitioned.groupBy("group", "part").applyInArrow(
        search_tile, _SCORE_SCHEMA
    )
    top_matches = top_per_group(scores, ["query_id"], [desc("score"), "vec_id"], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _QueryCells:
    """The cells that contain queries, with their bounds and offsets in a global query ordering.

    The ordering is split into equal-sized groups, so small cells share a group and a hot cell spans
    several. Nearby pivots have adjacent cell numbers, which keeps groups spatially compact.
    """

    numbers: np.ndarray
    pivots: np.ndarray
    radii: np.ndarray
    slacks: np.ndarray
    offsets: np.ndarray
    group_size: int

    @classmethod
    def of(
        cls, queries: DataFrame, pivots: np.ndarray, group_size: int
    ) -> "_QueryCells":
        bounds = queries.groupBy("cell").agg(
            F.max("distance"), F.max("slack"), count("*")
        )
        cells, radii, slacks, counts = (
            c.to_numpy() for c in bounds.toArrow().sort_by("cell")
        )
        return cls(
            cells,
            pivots[cells],
            radii,
            slacks,
            arrays.counts_to_offsets(counts),
            group_size,
        )

    @property
    def groups(self) -> int:
        return math.ceil(self.offsets[-1] / self.group_size)

    def group_of_query(self) -> Column:
        index = array_position(_long_array_literal(self.numbers), col("cell")).cast(
            "int"
        )
        offsets = _long_array_literal(self.offsets)
        position = offsets[index - 1] + pmod(
            xxhash64("id"), offsets[index] - offsets[index - 1]
        )
        return floor(position / self.group_size)

    def replicate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each row to every query ``group`` for which it is a top-k candidate."""
        for batch, is_candidate in self._needs(batches):
            row_idx, group_idx = np.nonzero(is_candidate)
            yield batch.take(row_idx).append_column("group", pa.array(group_idx))

    def count_needed(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count, as ``n``, the rows of a partition that ``replicate`` sends to each ``group``."""
        counts = np.zeros(self.groups, np.int64)
        for _, is_candidate in self._needs(batches):
            counts += is_candidate.sum(axis=0)
        groups = np.flatnonzero(counts)
        yield pa.record_batch([groups, counts[groups]], ["group", "n"])

    def _needs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield batch slices, each with a boolean row-by-group mask of top-k candidates."""
        group_starts = np.arange(self.groups) * self.group_size
        first_cells = np.searchsorted(self.offsets, group_starts, "right") - 1
        end_cells = np.searchsorted(self.offsets[:-1], group_starts + self.group_size)
        width = self.pivots.shape[1]
        for batch in _slice_batches(batches, len(self.pivots) + self.groups * width):
            vectors = _to_matrix(batch["vector"], width)
            sq_norms = _squared_norms(vectors)[:, None]
            search_radii = self.radii + np.sqrt(np.maximum(self.slacks + sq_norms, 0))
            margin = _MARGIN * (
                search_radii + np.sqrt(sq_norms) + np.sqrt(_squared_norms(self.pivots))
            )
            in_range = _pivot_distances(vectors, self.pivots) <= search_radii + margin
            prefix_counts = np.pad(in_range.cumsum(axis=1), ((0, 0), (1, 0)))
            yield batch, prefix_counts[:, end_cells] > prefix_counts[:, first_cells]


def _tiles(queries: DataFrame, rows: DataFrame, cells: _QueryCells) -> DataFrame:
    """Salt each ``group``'s candidate rows into parts and replicate its queries to every ``part``.

    The number of parts scales with the candidate count, so pruning also reduces query replication.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    min_parts = math.ceil(n_cores / max(cells.groups, 1))
    n_parts = greatest(ceil(F.sum("n") / cells.group_size), lit(min_parts))
    candidate_counts = rows.mapInArrow(cells.count_needed, "group long, n long")
    parts_per_group = materialize(
        candidate_counts.groupBy("group").agg(n_parts.alias("parts"))
    )

    def add_salt(vectors: DataFrame, salt: Column, is_query: bool) -> DataFrame:
        return lookup_join(vectors, parts_per_group, ["group"], "inner").select(
            "id", "vector", "group", salt.alias("part"), lit(is_query).alias("is_query")
        )

    grouped_queries = queries.select(
        "id", "vector", cells.group_of_query().alias("group")
    )
    candidates = rows.mapInArrow(cells.replicate, f"{_VECTOR_SCHEMA}, group long")
    all_salts = explode(sequence(lit(0), col("parts") - 1))
    row_salt = pmod(xxhash64("id"), "parts")
    return add_salt(grouped_queries, all_salts, True).union(
        add_salt(candidates, row_salt, False)
    )


def _long_array_literal(values: np.ndarray) -> Column:
    return from_json(lit(str(values.tolist())), "array<long>")


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS id", "cast(vector AS array<long>) AS vector"
    )
    non_null = typed.dropna().filter(forall("vector", lambda x: x.isNotNull()))
    return save(non_null.groupBy("id").agg(F.min("vector").alias("vector")))


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = float
) -> np.ndarray:
    values, offsets = arrays.from_list_array(vectors)
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        _squared_norms(vectors)[:, None]
        - 2 * vectors @ pivots.T
        + _squared_norms(pivots)
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _slice_batches(
    batches: Iterator[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.RecordBatch]:
    step = max(_PRODUCTS_PER_BATCH // max(values_per_row, 1), 1)
    for batch in batches:
        for start in range(0, len(batch), step):
            yield batch.slice(start, step)


def _fit_pivots(rows: DataFrame, n_rows: int, width: int) -> np.ndarray:
    """Fit about ``sqrt(n_rows)`` pivots with k-means on a sample of at most 8,192 rows."""
    n_pivots = min(math.isqrt(n_rows), _MAX_PIVOTS)
    sample = _to_matrix(
        hash_sample(rows, "id", n_pivots * _SAMPLE_PER_PIVOT).toArrow()["vector"], width
    )
    if len(sample) == 0:
        return np.zeros((1, width))
    pivots = sample[:n_pivots]
    for _ in range(_PIVOT_REFINEMENTS):
        chunks = np.array_split(sample, _SAMPLE_PER_PIVOT)
        cells = np.concatenate(
            [_pivot_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
        )
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )

    distances = _pivot_distances(pivots, pivots)
    tour = [0]
    for _ in pivots[1:]:
        distances[:, tour[-1]] = np.inf
        tour.append(distances[tour[-1]].argmin())
    return pivots[tour]


def _assign_cells(
    vectors: DataFrame, pivots: np.ndarray, summaries: np.ndarray = (), k: int = 0
) -> DataFrame:
    """Add the nearest pivot as ``cell``, its ``distance``, and ``slack`` (|q|^2 - 2 * score).

    The score is the (k + 1)-th best among the summary rows, since one of them may be the query
    itself. With ``k`` or fewer summary rows there is no bound, and the slack is infinite.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, len(pivots) + len(summaries)):
            matrix = _to_matrix(batch["vector"], pivots.shape[1])
            distances = _pivot_distances(matrix, pivots)
            slacks = np.full(len(matrix), np.inf)
            if len(summaries) > k:
                tolerance = _MARGIN * np.sqrt(
                    np.outer(_squared_norms(matrix), _squared_norms(summaries))
                )
                lower_bounds = np.partition(
                    matrix @ summaries.T - tolerance, -k - 1, axis=1
                )[:, -k - 1]
                slacks = _squared_norms(matrix) * (1 + _MARGIN) - 2 * lower_bounds
            columns = [
                *batch.columns,
                distances.argmin(axis=1),
                distances.min(axis=1),
                slacks,
            ]
            yield pa.record_batch(
                columns, ["id", "vector", "cell", "distance", "slack"]
            )

    return vectors.mapInArrow(
        assign_batches, f"{_VECTOR_SCHEMA}, cell long, distance double, slack double"
    )


def _search_tile(tile: pa.Table, width: int, k: int) -> pa.Table:
    """Find the top ``k + 1`` rows in a tile for each of its queries, then drop self-matches."""
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = _to_matrix(tile["vector"], width)
    # Doubles are fast but only exact for sums up to 2**53. Beyond that, use Python integers.
    if _squared_norms(vectors).max() >= 2**52:
        vectors = _to_matrix(tile["vector"], width, np.int64).astype(object)
    row_ids = ids[~is_query]
    rows = vectors[~is_query].T
    query_positions = np.flatnonzero(is_query)

    results = [np.zeros((3, 0), np.int64)]
    top_n = min(k + 1, len(row_ids))
    n_chunks = math.ceil(len(query_positions) * len(row_ids) / _PRODUCTS_PER_BATCH)
    for chunk in np.array_split(query_positions, n_chunks) if n_chunks else ():
        scores = np.clip(vectors[chunk] @ rows, -(2**63), 2**63 - 1).astype(np.int64)
        threshold = np.partition(scores, -top_n, axis=1)[:, [-top_n]]
        is_above = scores > threshold
        is_tied = scores == threshold
        max_ties = top_n - is_above.sum(axis=1, keepdims=True)
        query_idx, row_idx = np.nonzero(
            is_above | (is_tied & (is_tied.cumsum(axis=1) <= max_ties))
        )
        results.append(
            [ids[chunk][query_idx], row_ids[row_idx], scores[query_idx, row_idx]]
        )
    matches = np.concatenate(results, axis=1)
    return pa.table(
        list(matches[:, matches[0] != matches[1]]), ["query_id", "vec_id", "score"]
    )
