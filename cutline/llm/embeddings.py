"""Cluster near-duplicate embeddings using binary-code search and exact cosine verification.

Candidate search uses only the codes from :mod:`cutline.llm.quantiser`. Full vectors are shuffled
only to the tiles that found a candidate for them. Each tile emits per-node edge counts and a
spanning forest rather than the pairs themselves.

Duplicates do not incur quadratic cost. Identical vectors are deduplicated first. A dense cluster of
near duplicates shows up as a frequent code, and all vectors within half the threshold angle of its
centroid form a clique, so those edges are counted without pairwise checks.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutline.functions.batches import apply_batch_udf
from cutline.llm.components import connected_components, union_pairs
from cutline.llm.hamming import NO_CLIQUE, TILE_COLUMNS, MultiIndex
from cutline.llm.quantiser import Quantiser, to_scaled_matrix, to_normalized_matrix
from cutline.llm.sampling import hash_sample
from cutline.operators.skew import skew_join
from cutline.sources.workspace import cut_lineage, scratch_tables

MIN_COSINE = 0.98

# At MIN_COSINE, codes differ in about one bit in 16. These tables of 32-bit keys have about 98%
# recall for such pairs, and match only one in several million pairs of unrelated vectors.
INDEX = MultiIndex(segments=8, radius=15, slice_rows=2048, words=4)

# Candidate pairs whose codes differ in more than this fraction of bits are dropped unverified.
MAX_CODE_DIFFERENCE = 0.22

# Blocking keys: vectors are compared only if they match on these columns.
_WITHIN = "label", "length"

# A dense cluster has at least _CROWD vectors sharing their first code word, and about that many are
# sampled to estimate its centroid. Only the largest clusters get a centroid. The rest are compared
# pairwise.
_CROWD, _MAX_CENTRES = 32, 256

# Number of vector components multiplied per batch.
_CELLS = 2**20


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    index: MultiIndex = INDEX,
    max_code_difference: float = MAX_CODE_DIFFERENCE,
    sample_rows: int = 8192,
) -> DataFrame:
    """Cluster near-duplicate rows of ``vec_id``, ``embedding`` and ``label`` within each label.

    Returns one row per input row with ``vec_id``, ``n_links`` (other rows found with similarity of
    at least ``min_cosine``, in double precision), ``component_id`` (the smallest id in the
    connected component) and ``kept`` (whether that is the row's own id). The quantiser is fitted on
    at most ``sample_rows`` distinct vectors, and every row is indexed. A pair is missed only if its
    codes differ in every segment of the ``index``. A lower cosine threshold requires an index with
    a larger radius, and a larger ``max_code_difference``.

    A row has no matches if its label is null, or its vector is null, zero or has a null or
    non-finite component. Vectors of different lengths never match. Duplicate rows match each other.
    Null ids are ignored when choosing ``component_id``, and are marked ``kept`` only if the
    component has no non-null id.
    """
    vector = F.col("embedding")
    is_valid = _is_valid_embedding(F.col("embedding")) & F.isnotnull("label")
    hashes = F.xxhash64("label", vector), F.xxhash64(vector, "label", F.lit(1))
    digest = F.when(is_valid, F.concat_ws(" ", *hashes)).alias("digest")
    members = cut_lineage(vectors.select("vec_id", digest))

    with scratch_tables(vectors.sparkSession) as materialize:
        nodes = materialize(
            vectors.select("vec_id", "label", vector, digest)
            .where(is_valid)
            .groupBy("digest", "label", vector)
            .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
            .withColumns(
                {"length": F.size(vector), "node": F.monotonically_increasing_id()}
            )
        )
        max_group_size = (
            nodes.groupBy(*_WITHIN).count().agg(F.max("count")).first()[0] or 0
        )
        codes = _compute_binary_codes(
            nodes, index.words, sample_rows, min_cosine, materialize
        )
        tiles = index.tiles(
            codes.drop("digest", "copies"), max_group_size, materialize, _WITHIN
        )
        max_code_distance = int(max_code_difference * index.bits)
        verified_edges = _checked_links(
            tiles, nodes, index, max_code_distance, min_cosine
        )
        edges = materialize(verified_edges.unionByName(_count_clique_edges(codes)))
        degree = F.col("copies") - 1 + F.zeroifnull("links")
        components = materialize(
            nodes.join(
                edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(connected_components(edges), "node", "left")
            .select(
                "digest",
                "least_id",
                degree.alias("links"),
                F.nvl("root", "node").alias("root"),
            )
        )
        min_ids = components.groupBy("root").agg(F.min("least_id").alias("leader"))
        clusters = cut_lineage(
            skew_join(components, min_ids, "root").select("digest", "links", "leader")
        )

    invalid = members.where(F.isnull("digest")).select("vec_id", F.lit(0), "vec_id")
    result = (
        skew_join(members, clusters, "digest")
        .select("vec_id", "links", "leader")
        .union(invalid)
    )
    result = result.toDF("vec_id", "n_links", "component_id")
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _is_valid_embedding(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: (F.abs(x) < math.inf).eqNullSafe(True))
    return (is_finite & F.exists(vector, lambda x: x != 0)).eqNullSafe(True)


def _compute_binary_codes(
    nodes: DataFrame,
    words: int,
    sample_rows: int,
    min_cosine: float,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute each node's binary ``code`` and ``clique`` (index of a nearby centroid, if any)."""
    spark = nodes.sparkSession
    node_cols = [*_WITHIN, "node", "digest", "copies"]
    sample = hash_sample(nodes, "digest", sample_rows).select("embedding").toArrow()
    quantiser = Quantiser.fit(sample["embedding"].combine_chunks(), words)
    code = apply_batch_udf(spark, quantiser.codes, "embedding", "array<long>").alias(
        "code"
    )
    codes = materialize(
        nodes.select(*node_cols, code, F.lit(NO_CLIQUE).alias("clique"))
    )

    # Use slightly less than half the threshold angle so that rounding cannot cause a false match.
    close = math.cos(math.acos(min_cosine) / 2) + 1e-9
    centres = _find_dense_centroids(codes, nodes, len(quantiser.centre), close)
    if not len(centres):
        return codes
    clique = apply_batch_udf(
        spark, partial(_assign_cliques, centres, close), "embedding", "int"
    )
    return materialize(nodes.select(*node_cols, code, clique.alias("clique")))


def _find_dense_centroids(
    codes: DataFrame, nodes: DataFrame, dim: int, close: float
) -> np.ndarray:
    """Estimate a unit-length centroid for each of the most frequent codes.

    A centroid is skipped if its cosine similarity to an earlier one is at least ``close``.
    """
    codes = codes.where(F.col("length") == dim).withColumn("code", F.get("code", 0))
    frequent_codes = codes.groupBy("code").count().where(F.col("count") >= _CROWD)
    top_codes = F.broadcast(
        frequent_codes.orderBy(F.desc("count"), "code").limit(_MAX_CENTRES)
    )
    centres = np.empty((0, dim))
    if frequent_codes.isEmpty():
        return centres
    sampled = codes.join(top_codes, "code").where(
        F.pmod(F.xxhash64("digest"), "count") < _CROWD
    )
    sampled = F.broadcast(
        sampled.select("node", "code", "count").limit(4 * _CROWD * _MAX_CENTRES)
    )
    sample = (
        nodes.join(sampled, "node")
        .select("count", "code", "digest", "embedding")
        .toArrow()
    )
    sample = sample.sort_by([("count", "descending"), ("digest", "ascending")])
    unit_vectors = to_normalized_matrix(sample["embedding"].combine_chunks(), dim)
    for code in dict.fromkeys(sample["code"].to_pylist()):
        total = unit_vectors[sample["code"].to_numpy() == code].sum(axis=0)
        centre = total / max(np.linalg.norm(total), 1e-300)
        if (centres @ centre < close).all():
            centres = np.vstack([centres, centre])
    return centres


def _assign_cliques(
    centres: np.ndarray, close: float, vectors: pa.ListArray
) -> pa.Array:
    dim = centres.shape[1]
    is_near = to_normalized_matrix(vectors, dim) @ centres.T >= close
    in_clique = is_near.any(axis=1) & (vectors.value_lengths().to_numpy() == dim)
    return pa.array(np.where(in_clique, is_near.argmax(axis=1), NO_CLIQUE), pa.int32())


def _count_clique_edges(codes: DataFrame) -> DataFrame:
    """Return each clique member's ``node``, ``root`` and ``links`` (rows matched in the clique)."""
    clique = F.to_json(F.struct(*_WITHIN, "clique"))
    members = codes.where(F.col("clique") != NO_CLIQUE).withColumn("clique", clique)
    totals = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n")
    )
    degree = (F.col("n") - F.col("copies")).alias("links")
    return skew_join(members, totals, "clique").select("node", "root", degree)


def _checked_links(
    tiles: DataFrame,
    nodes: DataFrame,
    index: MultiIndex,
    max_code_distance: int,
    min_cosine: float,
) -> DataFrame:
    """Verify each tile's candidate pairs using exact cosine similarity.

    Returns one row per tile and matched ``node``, with its ``root`` and the number of rows it
    matches (``links``) in that tile.
    """

    def filter_candidates(tile: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(tile), bool)
        for first, second in index.matches(tile, max_code_distance):
            has_candidate[first] = has_candidate[second] = True
        return tile.filter(has_candidate)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        matrix = to_scaled_matrix(
            tile["embedding"].combine_chunks(), tile["length"][0].as_py()
        )
        norms = np.linalg.norm(matrix, axis=1)
        copies = tile["copies"].to_numpy()
        roots = np.arange(len(tile))
        degrees = np.zeros(len(tile), np.int64)
        for first, second in index.matches(tile, max_code_distance):
            is_match = (
                _pairwise_dot_products(matrix, first, second)
                / (norms[first] * norms[second])
                >= min_cosine
            )
            first, second = first[is_match], second[is_match]
            np.add.at(degrees, first, copies[second])
            np.add.at(degrees, second, copies[first])
            union_pairs(roots, first, second)
        columns = {
            "node": tile["node"],
            "root": tile["node"].take(roots),
            "links": degrees,
        }
        return pa.table(columns).filter(degrees > 0)

    return (
        tiles.groupBy(*_WITHIN, *TILE_COLUMNS)
        .applyInArrow(filter_candidates, tiles.schema.toNullable())
        .join(nodes.select("node", "embedding", "copies"), "node")
        .groupBy(*_WITHIN, *TILE_COLUMNS)
        .applyInArrow(verify_candidates, "node long, root long, links long")
    )


def _pairwise_dot_products(
    matrix: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows indexed by ``first`` and ``second``."""
    n_batches = len(first) * matrix.shape[1] // _CELLS + 1
    batches = zip(np.array_split(first, n_batches), np.array_split(second, n_batches))
    return np.concatenate(
        [np.einsum("ij,ij->i", matrix[a], matrix[b]) for a, b in batches]
    )
