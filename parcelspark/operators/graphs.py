"""Connected components and ancestor chains, both in a logarithmic number of iterations."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from parcelspark.operators.joins import lookup_join
from parcelspark.operators.sizing import Sized, materialize
from parcelspark.settings import EDGES_PER_TASK


def connected_components(edges: DataFrame) -> Sized:
    """Label each ``node`` of the undirected edges ``(a, b)`` with one node of its ``component``.

    Each iteration splits the edges, including those of high-degree nodes, into partitions of
    bounded size and merges the nodes that are connected within a partition. Merged nodes are
    labelled with the member that comes first in a pseudo-random order. This shrinks any graph by a
    constant factor per iteration (randomised contraction: Bögeholz, Brand and Todor, 2020).
    """
    remaining, merges = _distinct_edges(edges), []
    while True:
        n_partitions = max(
            1, math.ceil(2 * remaining.rows / EDGES_PER_TASK.get(edges.sparkSession))
        )
        merges.append(
            _merge_within_slices(remaining.frame, n_partitions, seed=len(merges))
        )
        if n_partitions == 1:
            break
        relabelled = relabel(relabel(remaining.frame, "a", merges[-1]), "b", merges[-1])
        remaining = _distinct_edges(relabelled)

    components = merges.pop()
    while merges:
        components = materialize(relabel(merges.pop().frame, "component", components))
    return components


def relabel(df: DataFrame, column: str, components: Sized) -> DataFrame:
    """Replace each node in ``column`` with its component label. Isolated nodes are unchanged."""
    labels = components.narrowed(lambda frame: frame.toDF(column, "_label"))
    labelled = lookup_join(df, labels, [column])
    return labelled.withColumn(column, coalesce("_label", column)).select(*df.columns)


def ancestors(nodes: DataFrame) -> Sized:
    """Return each ``node`` with every ``ancestor`` and its distance in ``steps``.

    A chain starts at the node itself and follows ``parent`` links, stopping before a parent that is
    null, is not a known node or would form a cycle. Each iteration doubles the depth traversed.
    """
    valid_parents = nodes.select(col("node").alias("parent"))
    links = nodes.join(valid_parents, "parent", "semi").filter("node <> parent")
    self_links = nodes.select(
        "node", col("node").alias("ancestor"), lit(0).alias("steps")
    )
    chains = materialize(self_links.union(links.select("node", "parent", lit(1))))
    depth = 1
    while True:
        frontier = chains.frame.filter(col("steps") == depth).selectExpr(
            "node", "ancestor AS via"
        )
        ancestor_lookup = chains.narrowed(
            lambda df: df.toDF("via", "ancestor", "steps")
        )
        extended = lookup_join(frontier, ancestor_lookup, ["via"], "inner").select(
            "node", "ancestor", col("steps") + depth
        )
        by_pair = chains.frame.union(extended).groupBy("node", "ancestor")
        next_chains = materialize(by_pair.agg(F.min("steps").alias("steps")))
        if next_chains.rows == chains.rows:
            return chains
        chains, depth = next_chains, 2 * depth


def _distinct_edges(edges: DataFrame) -> Sized:
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())


def _merge_within_slices(edges: DataFrame, n_partitions: int, seed: int) -> Sized:
    bidirectional = edges.union(edges.select("b", "a"))
    partitioned = (
        bidirectional.repartitionByRange(n_partitions, "a", "b")
        if n_partitions > 1
        else edges.coalesce(1)
    )
    hashed = partitioned.select(
        "a", "b", xxhash64("a", lit(seed)), xxhash64("b", lit(seed))
    )
    local_labels = hashed.mapInArrow(
        _make_slice_merger(), "node long, component long, order long"
    )
    return materialize(
        local_labels.groupBy("node").agg(
            min_by("component", "order").alias("component")
        )
    )


def _make_slice_merger() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return a function that finds the connected components within a partition.

    The function is nested so that it is pickled by value and executors do not need this package.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        a, b, a_order, b_order = (
            column.to_numpy() for column in pa.Table.from_batches(batches)
        )
        nodes, first_idx, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        order = np.r_[a_order, b_order][first_idx]
        sort_idx = np.argsort(order)
        nodes, order = nodes[sort_idx], order[sort_idx]
        left, right = np.argsort(sort_idx)[endpoints].reshape(2, -1)

        root = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
        yield pa.record_batch(
            [nodes, nodes[root], order[root]], ["node", "component", "order"]
        )

    return merge_partition
