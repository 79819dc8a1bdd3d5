"""Near-duplicate document clustering by the Hamming distance between SimHash fingerprints.

Clustering scans the texts once and never shuffles them. Fingerprints are deduplicated before the
search, and each task emits only a spanning forest of the edges it finds, so the number of rows
grows roughly linearly with the size of a duplicate cluster.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutline.functions.batches import apply_batch_udf
from cutline.llm.columns import row_hash, text_bytes, cast_to_stored_type
from cutline.llm.components import connected_components, union_pairs
from cutline.llm.hamming import SLICE_ROWS, TILE_COLUMNS, MultiIndex
from cutline.operators.skew import skew_join
from cutline.sources.workspace import cut_lineage, scratch_tables

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Above this many fingerprints, three segments yield too many false candidates, so two are used.
_MANY_FINGERPRINTS = 2**28

_SEED = 42


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace ``fingerprint``, a long column with the SimHash of the full ``text``.

    A-Z are lowercased. Shingles are space-joined word n-grams and are not deduplicated; a text with
    fewer than ``shingle_words`` words is a single shingle. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, so a text that is null or has no words gets fingerprint 0.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint = apply_batch_udf(
        docs.sparkSession, simhash_batch, text_bytes(), "long"
    )
    return docs.withColumn("fingerprint", fingerprint)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    ``component_id`` is the minimum id in the row's connected component. Two fingerprints are
    connected if they differ in at most ``max_distance`` bits, and the search is exact. A task
    searches about ``2 * slice_rows`` fingerprints at a time, which does not affect the result.

    Duplicate rows are preserved. The minimum ignores null ids, so ``component_id`` is null only if
    every id in the component is null. Only ``doc_id`` and ``text`` are read.
    """
    grouped = _cluster_fingerprints(
        _compute_fingerprints(docs, F.col("doc_id"), shingle_words),
        max_distance,
        slice_rows,
    )
    renames = {"id": "doc_id", "least_id": "component_id"}
    return grouped.select("id", "fingerprint", "least_id").withColumnsRenamed(renames)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Keep exactly one row, unchanged, per :func:`simhash_groups` cluster, choosing the lowest id.

    Null ids sort last. Ties are broken by the text hash, then by the hash of the whole row.
    """
    row_key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    grouped = _cluster_fingerprints(
        _compute_fingerprints(docs, row_key, shingle_words), max_distance, slice_rows
    )
    canonical_ids = (
        grouped.where(F.col("id") == F.col("least_id")).select("id").distinct()
    )
    dedup_window = Window.partitionBy("id").orderBy(row_hash(F.col("row")))
    return (
        docs.select(
            F.struct("*").alias("row"),
            cast_to_stored_type(row_key, canonical_ids, "id"),
        )
        .withColumn("repeat", F.row_number().over(dedup_window))
        .where(F.col("repeat") == 1)
        .join(canonical_ids, "id", "left_semi")
        .select("row.*")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    ngrams = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    shingles = map(b" ".join, ngrams)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _compute_fingerprints(
    docs: DataFrame, row_key: Column, shingle_words: int
) -> DataFrame:
    fingerprints = with_simhash(docs.select(row_key.alias("id"), "text"), shingle_words)
    return cut_lineage(fingerprints.drop("text"))


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, slice_rows: int
) -> DataFrame:
    """Return each row's ``id`` and ``fingerprint`` with ``least_id``, its cluster's minimum id."""
    with scratch_tables(fingerprints.sparkSession) as materialize:
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("id")).toDF("node", "id")
        )
        codes = nodes.select("node", F.array("node").alias("code"))
        num_nodes = nodes.count()
        index = MultiIndex(
            2 if num_nodes > _MANY_FINGERPRINTS else 3, max_distance, slice_rows
        )
        tiles = index.tiles(codes, num_nodes, materialize).groupBy(*TILE_COLUMNS)
        forest = tiles.applyInArrow(
            lambda tile: _build_spanning_forest(index, tile), "node long, root long"
        )
        roots = connected_components(materialize(forest))
        components = materialize(
            nodes.join(roots, "node", "left").withColumn("root", F.nvl("root", "node"))
        )
        min_ids = components.groupBy("root").agg(F.min("id").alias("least_id"))
        clusters = skew_join(components, min_ids, "root").select("node", "least_id")
        clusters = cut_lineage(clusters.withColumnRenamed("node", "fingerprint"))
    return skew_join(fingerprints, clusters, "fingerprint")


def _build_spanning_forest(index: MultiIndex, tile: pa.Table) -> pa.Table:
    """Return one edge per non-root node, preserving the tile's connected components."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    roots = np.arange(len(tile))
    for src, dst in index.matches(tile, index.radius):
        union_pairs(roots, src, dst)
    non_root = nodes != nodes[roots]
    return pa.table({"node": nodes[non_root], "root": nodes[roots[non_root]]})
