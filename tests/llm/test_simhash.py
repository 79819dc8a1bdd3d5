"""Test SimHash grouping, the Hamming index and connected components against brute-force results."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cutline.llm import components
from cutline.llm.hamming import TILE_COLUMNS, MultiIndex
from cutline.llm.simhash import drop_near_duplicates, simhash_groups
from cutline.sources.workspace import cut_lineage
from tests.llm.corpus import (
    reference_connected_components,
    documents,
    make_edge_case_docs,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, session_setting


def simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(code):
    return code - 2**64 * (code >= 2**63)


def make_near_duplicate_texts():
    """Yield clusters of texts in which each text differs from the previous one by one word."""
    rng = random.Random(1)
    for cluster in range(12):
        words = random_text(rng, 300).split()
        for _ in range(4 * cluster):
            words[rng.randrange(300)] = f"changed{rng.random()}"
            yield " ".join(words)


ROWS = make_edge_case_docs() + list(enumerate(make_near_duplicate_texts(), 100))


@pytest.fixture(scope="module")
def expected():
    """Return each row's ID, fingerprint and component ID, computed by all-pairs comparison."""
    codes = [simhash(text) for _, text in ROWS]
    edges = [(a, b) for a, b in combinations(codes, 2) if (a ^ b).bit_count() <= 4]
    roots = reference_connected_components(codes, edges)
    doc_roots = sorted(
        (row[0], roots[code]) for row, code in zip(ROWS, codes) if row[0] is not None
    )
    min_id_by_root = {root: doc_id for doc_id, root in reversed(doc_roots)}
    return [
        (row[0], to_signed_int64(code), min_id_by_root.get(roots[code]))
        for row, code in zip(ROWS, codes)
    ]


@pytest.mark.parametrize("many, slice_rows", [(10**6, 10**6), (10**6, 16), (0, 100)])
def test_groups_match_all_pairs_comparison(
    spark, monkeypatch, expected, many, slice_rows
):
    monkeypatch.setattr("cutline.llm.simhash._MANY_FINGERPRINTS", many)
    docs = with_conflicting_columns(
        documents(spark, ROWS), "fingerprint", "id", "node", "component_id"
    )
    assert_same_rows(simhash_groups(docs, slice_rows=slice_rows).collect(), expected)
    assert 15 < len({component_id for *_, component_id in expected}) < 60


def test_deduplication_keeps_one_unchanged_row_per_group(spark, expected):
    docs = with_conflicting_columns(
        documents(spark, [*ROWS, (None, "one"), ROWS[-1]]), "id", "row", "repeat"
    )
    deduped = drop_near_duplicates(docs)
    representatives = {
        row
        for row, (doc_id, _, component_id) in zip(ROWS, expected)
        if doc_id == component_id
    }
    assert deduped.columns == docs.columns
    assert_same_rows(deduped.select("doc_id", "text").collect(), representatives)


def test_empty_input(spark):
    assert simhash_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def make_skewed_codes(n_bits, max_flips):
    """Generate codes clustered around three centres, with about two thirds in one cluster."""
    rng = random.Random(2)
    centres = [2**n_bits - 1, 0, *[rng.getrandbits(n_bits)] * 4]
    bit_flips = (
        rng.sample(range(n_bits), rng.randint(0, max_flips)) for _ in range(400)
    )
    return [
        rng.choice(centres) ^ sum(2**bit for bit in positions)
        for positions in bit_flips
    ]


def assign_tiles(spark, index, codes, total_rows):
    """Return the codes grouped into tiles, assuming a dataset of ``total_rows`` rows."""
    words = (
        [to_signed_int64((code >> 64 * i) % 2**64) for i in range(index.words)]
        for code in codes
    )
    codes_df = make_df(spark, list(enumerate(words)), "node long, code array<long>")
    assignments = (
        index.tiles(codes_df, total_rows, cut_lineage).toArrow().combine_chunks()
    )
    _, tile_ids = np.unique(
        np.column_stack(assignments.select(TILE_COLUMNS).columns),
        axis=0,
        return_inverse=True,
    )
    return [assignments.filter(tile_ids == tile_id) for tile_id in set(tile_ids)]


def assert_each_close_pair_is_found_once(index, codes, tiles):
    actual_pairs = []
    for tile in tiles:
        assert len(tile) < 3 * index.slice_rows
        for pairs in index.matches(tile, index.radius):
            actual_pairs += np.sort(
                tile["node"].to_numpy()[np.column_stack(pairs)]
            ).tolist()
    pairs = combinations(range(len(codes)), 2)
    expected_pairs = [
        [a, b] for a, b in pairs if (codes[a] ^ codes[b]).bit_count() <= index.radius
    ]
    assert sorted(actual_pairs) == expected_pairs


@pytest.mark.parametrize(
    "segments, radius, words", [(2, 4, 1), (3, 4, 1), (4, 7, 1), (8, 0, 1), (9, 17, 3)]
)
def test_skewed_codes_split_into_bounded_tiles_with_each_pair_found_once(
    spark, segments, radius, words
):
    index = MultiIndex(segments, radius, slice_rows=64, words=words)
    codes = make_skewed_codes(index.bits, 5 * words)
    assert_each_close_pair_is_found_once(
        index, codes, assign_tiles(spark, index, codes, len(codes))
    )


@pytest.mark.parametrize(
    "segments, rows, copies", [(3, 0, 3), (3, 2**28, 12), (2, 2**35, 32)]
)
def test_replication_factor_stays_low_at_scale(spark, segments, rows, copies):
    index = MultiIndex(segments, radius=4)
    codes = make_skewed_codes(64, 5)
    tiles = assign_tiles(spark, index, codes, rows)
    assert sum(map(len, tiles)) == copies * len(codes)
    assert_each_close_pair_is_found_once(index, codes, tiles)


@pytest.mark.parametrize(
    "segments, radius, words", [(1, 4, 1), (65, 4, 1), (5, 4, 2), (3, -1, 1)]
)
def test_rejects_invalid_index_parameters(segments, radius, words):
    with pytest.raises(ValueError, match="An index needs"):
        MultiIndex(segments, radius, words=words)


def test_connected_components_merge_across_batches(spark, monkeypatch):
    nodes = random.Random(3).sample(range(-1000, 1000), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((5000, leaf) for leaf in nodes[100:]),
        (7000, 7000),
    ]
    edges = random.Random(4).sample(edges + edges[:5], len(edges) + 5)
    monkeypatch.setattr(components, "BATCH_LINKS", 8)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 8):
        actual = components.connected_components(
            make_df(spark, edges, "node long, root long")
        )
    expected = reference_connected_components([*nodes, 5000, 7000], edges).items()
    assert_same_rows(
        actual.collect(), [(node, root) for node, root in expected if node != root]
    )
