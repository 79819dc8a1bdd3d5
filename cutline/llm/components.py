"""Connected components for graphs of any size and shape.

Alternating large-star and small-star steps (Kiveris et al., 2014) turn every component into a star
rooted at its smallest node. Adjacency lists are never collected: each step is an aggregation and a
salted join. Between iterations, each task runs union-find on bounded batches of edges, which
eliminates most of the iterations.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutline.functions.batches import coalesce_batches, map_batches
from cutline.operators.skew import skew_join
from cutline.sources.workspace import cut_lineage, scratch_tables

# Number of edges that a task merges per batch.
BATCH_LINKS = 2**20


def union_pairs(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
    """Union pairs of indices, updating ``roots`` in place to the smallest index in each set."""
    while True:
        first, second = roots[first], roots[second]
        is_disjoint = first != second
        if not is_disjoint.any():
            return
        first = first[is_disjoint]
        second = second[is_disjoint]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with long columns ``node`` and ``root``. The smallest node in each
    component has no output row of its own.
    """
    merge = partial(_merge_in_batches, BATCH_LINKS)
    with scratch_tables(links.sparkSession) as materialize:
        while True:
            merged = map_batches(
                links.select("node", "root"), merge, "node long, root long"
            )
            links = materialize(merged.distinct())
            if _is_star_forest(links):
                return cut_lineage(links)
            links = _small_star(materialize(_large_star(links)))


def _merge_in_batches(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for links in coalesce_batches(batches, size):
        nodes, endpoints = np.unique(np.concatenate(links.columns), return_inverse=True)
        roots = np.arange(len(nodes))
        union_pairs(roots, *endpoints.reshape(2, -1))
        is_leaf = nodes != nodes[roots]
        yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.union(links.select("root", "node")).toDF("node", "neighbour")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = _symmetrize_edges(links).groupBy("node")
    summary = nodes.agg(
        F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
    )
    return (
        summary.where((F.col("lowest") < F.col("node")) & (F.col("degree") > 1)).count()
        == 0
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges = _symmetrize_edges(links)
    minima = edges.groupBy("node").agg(
        F.min(F.least("node", "neighbour")).alias("lowest")
    )
    larger = edges.where(F.col("neighbour") > F.col("node"))
    return (
        skew_join(larger, minima, "node")
        .select("neighbour", "lowest")
        .toDF("node", "root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    minima = links.groupBy("node").agg(F.min("root").alias("lowest"))
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return skew_join(links, minima, "node").select(child, "lowest").toDF("node", "root")
