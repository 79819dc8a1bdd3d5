"""Tests for embedding clustering, checked against brute-force pairwise cosine similarity."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from cutline.llm import embeddings
from cutline.llm.embeddings import INDEX, cluster_embeddings
from cutline.llm.hamming import TILE_COLUMNS, MultiIndex
from cutline.llm.quantiser import Quantiser
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label string"


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_near_threshold_pairs(dim, shared_bias, lowest=0.977, highest=0.99):
    """Generate vector pairs with cosine similarity near the threshold.

    ``shared_bias`` controls how strongly all vectors are biased towards one direction.
    """
    rng = np.random.default_rng(dim)
    anchors = units(units(rng.normal(size=(500, dim))) + shared_bias * np.eye(dim)[0])
    orthogonal = rng.normal(size=anchors.shape)
    orthogonal = units(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    cosines = rng.uniform(lowest, highest, (len(anchors), 1))
    return np.vstack(
        [anchors, 3 * (cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal)]
    )


def make_skewed_vectors():
    """Generate vectors with a third in one dense cluster, where about half of the pairs match."""
    rng = np.random.default_rng(1)
    return np.vstack(
        [rng.normal(size=(400, 64)), 1 + 0.143 * rng.normal(size=(200, 64))]
    )


@pytest.mark.parametrize(
    "matrix, index",
    [
        pytest.param(make_near_threshold_pairs(64, 0), INDEX, id="spread evenly"),
        pytest.param(
            make_near_threshold_pairs(200, 1.5), INDEX, id="long and lopsided"
        ),
        pytest.param(make_near_threshold_pairs(6, 0), INDEX, id="short"),
        pytest.param(
            make_skewed_vectors(),
            MultiIndex(4, 7, slice_rows=80),
            id="a crowd in slices",
        ),
        pytest.param(
            make_skewed_vectors(),
            replace(INDEX, slice_rows=80),
            id="long codes in slices",
        ),
    ],
)
def test_clustering_has_high_recall_and_no_false_positives(spark, matrix, index):
    rows = [(vec_id, vector, "same") for vec_id, vector in enumerate(matrix.tolist())]
    actual = sorted(
        cluster_embeddings(make_df(spark, rows, VECTOR_SCHEMA), index=index).collect()
    )
    adjacency = (units(matrix) @ units(matrix).T >= 0.98) & ~np.eye(
        len(matrix), dtype=bool
    )
    n_links = np.array([row.n_links for row in actual])
    assert (
        n_links <= adjacency.sum(axis=1)
    ).all() and n_links.sum() >= 0.95 * adjacency.sum() > 300
    roots = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    assert all(roots[row.component_id] == roots[row.vec_id] for row in actual)
    assert np.mean([row.component_id == roots[row.vec_id] for row in actual]) >= 0.95


def test_counts_dense_cluster_links_and_verifies_only_boundary_pairs(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    sizes = [3000, 200, 30]
    noise = np.repeat([0.01, 0.01, 0.15], sizes)[:, None] * rng.normal(
        size=(sum(sizes), 64)
    )
    matrix = 1 + noise
    labels = rng.choice(["a", "a", "b"], sum(sizes))
    matrix[3000:3200, 0] += 1.2
    matrix[1] = matrix[0]
    rows = list(zip(range(len(matrix)), matrix.tolist(), labels.tolist()))
    tile_row_counts = []
    original_checked_links = embeddings._checked_links

    def spy_checked_links(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_checked_links(tiles_df, *args)

    monkeypatch.setattr(embeddings, "_checked_links", spy_checked_links)
    index = MultiIndex(4, 7, slice_rows=200)
    actual = sorted(
        cluster_embeddings(make_df(spark, rows, VECTOR_SCHEMA), index=index).collect()
    )
    adjacency = (units(matrix) @ units(matrix).T >= 0.98) & (labels == labels[:, None])
    exact_n_links = adjacency.sum(axis=1) - 1
    n_links = np.array([row.n_links for row in actual])
    assert (
        n_links <= exact_n_links
    ).all() and n_links.sum() > 0.995 * exact_n_links.sum()
    assert len({row.component_id for row in actual[:3200]}) == 2
    assert tile_row_counts[0] < 25 * len(rows)


def get_candidate_pairs(spark, matrix):
    """Return the default index's candidate pairs as row numbers, before distance filtering."""
    vectors = pa.array(matrix.tolist())
    codes = {
        "node": range(len(matrix)),
        "code": Quantiser.fit(vectors, INDEX.words).codes(vectors),
    }
    tiles_df = INDEX.tiles(
        spark.createDataFrame(pa.table(codes)), len(matrix), lambda df: df
    )
    tiles_table, pairs = tiles_df.toArrow(), []
    for row_indices in (
        tiles_table.select(TILE_COLUMNS)
        .to_pandas()
        .groupby(list(TILE_COLUMNS))
        .indices.values()
    ):
        tile = tiles_table.take(row_indices)
        for pair_indices in INDEX.matches(tile, INDEX.bits):
            pairs.append(tile["node"].to_numpy()[np.column_stack(pair_indices)])
    return np.vstack(pairs)


@pytest.mark.parametrize("dim, common, by_chance", [(64, 0, 1e-5), (200, 1.5, 1e-3)])
def test_index_finds_pairs_at_threshold_with_few_false_positives(
    spark, dim, common, by_chance
):
    matrix = make_near_threshold_pairs(dim, common, lowest=0.98, highest=0.98)
    left, right = get_candidate_pairs(spark, matrix).T
    is_true_pair = abs(left - right) == len(matrix) // 2
    assert is_true_pair.sum() >= 0.9 * (len(matrix) // 2)
    assert (~is_true_pair).sum() <= by_chance * math.comb(len(matrix), 2)


def test_edge_case_rows(spark):
    base_vector = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        *([x, 2.0, 3.0] for x in (None, math.nan, math.inf)),
    ]
    singleton_rows = [
        (20 + i, vector, "a") for i, vector in enumerate(2 * invalid_vectors)
    ]
    singleton_rows += [
        (10, base_vector, None),
        (11, base_vector, None),
        (12, base_vector, "b"),
        (13, [*base_vector, 0.0], "a"),
    ]
    linked_rows = [
        (5, base_vector, "a"),
        (5, base_vector, "a"),
        (None, base_vector, "a"),
    ]
    linked_rows += [
        (4, [1e300 * x for x in base_vector], "a"),
        (6, [1e-300 * x for x in base_vector], "a"),
    ]
    high_dim_rows = [(7, [1.0] * 50, "a"), (8, [2.0] * 50, "a")]
    vectors_df = with_conflicting_columns(
        make_df(spark, singleton_rows + linked_rows + high_dim_rows, VECTOR_SCHEMA),
        "node",
        "digest",
        "kept",
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in singleton_rows]
    expected += [(vec_id, 4, 4, vec_id == 4) for vec_id, *_ in linked_rows]
    expected += [(7, 1, 7, True), (8, 1, 7, False)]
    assert_same_rows(cluster_embeddings(vectors_df).collect(), expected)


def test_empty_input(spark):
    assert cluster_embeddings(make_df(spark, [], VECTOR_SCHEMA)).collect() == []


def test_learned_rotation_balances_bits_and_has_lower_quantisation_error_than_random():
    rng = np.random.default_rng(2)
    matrix = units(rng.normal(size=(3000, 64)) * 0.9 ** np.arange(64) + 0.05)
    vectors = pa.array(matrix.tolist())
    quantiser = Quantiser.fit(vectors)
    codes = quantiser.codes(vectors).flatten().to_numpy()
    bits = np.unpackbits(codes.view(np.uint8)).reshape(-1, 64)
    assert abs(bits.mean(axis=0) - 0.5).max() < 0.05
    centred = matrix - quantiser.centre
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64))).Q
    assert (
        abs(centred @ quantiser.projection).sum()
        > 1.02 * abs(centred @ random_rotation).sum()
    )
