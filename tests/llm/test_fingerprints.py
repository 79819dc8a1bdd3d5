"""Tests for MinHash fingerprints, checked against exact Jaccard similarity."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cutline.llm.fingerprints import MinHash, with_fingerprints
from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    make_edge_case_docs,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan


def jaccard(left, right):
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(5))))
        for text in (left, right)
    ]
    return len(shingle_sets[0] & shingle_sets[1]) / len(
        shingle_sets[0] | shingle_sets[1]
    )


def make_overlapping_pairs(n_words, n_pairs):
    """Yield pairs of texts, each ``n_words`` words long, that overlap by a random amount."""
    rng = random.Random(n_words)
    for _ in range(n_pairs):
        words = [f"w{rng.random()}" for _ in range(2 * n_words)]
        offset = rng.randrange(n_words - 3)
        yield " ".join(words[:n_words]), " ".join(words[offset : offset + n_words])


def estimate_similarities(spark, minhash, pairs):
    pairs_df = make_df(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        *(minhash.fingerprint(F.col(name)).alias(name) for name in "ab")
    )
    return np.array(
        fingerprints_df.select(minhash.likeness(F.col("a"), F.col("b"))).collect()
    ).ravel()


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(bins=512, bits=2), MinHash(bits=32)]
)
def test_similarity_estimate_is_unbiased_for_sparse_and_dense_bins(spark, minhash):
    pairs = [
        pair
        for n_words in (8, 40, 1500)
        for pair in make_overlapping_pairs(n_words, 60)
    ]
    errors = estimate_similarities(spark, minhash, pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors).max() < 0.13
    assert abs(errors.reshape(3, -1).mean(axis=1)).max() < 0.015


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    pairs = [(f"only {i}", f"other {i}") for i in range(150)]
    similarities = estimate_similarities(spark, MinHash(), pairs)
    assert 0 <= similarities.min() and similarities.max() < 0.1


def test_edge_case_rows(spark):
    rows = make_edge_case_docs()
    result = with_fingerprints(
        with_conflicting_columns(documents(spark, rows), "fingerprint")
    )
    actual = [tuple(row.fingerprint) for row in result.collect()]
    assert len(actual) == len(rows) and {
        len(fingerprint) for fingerprint in actual
    } == {16}
    assert (
        actual[0] == actual[1] == actual[2]
        and actual[4] == actual[5]
        and actual[6] == actual[-2]
    )
    assert len(set(actual)) == len(rows) - 4
    assert_no_python_udfs(result)
    assert "Exchange" not in get_physical_plan(result)


def test_empty_input(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "options", [{"bins": 100}, {"bits": 3}, {"bins": 4}, {"shingle_words": 0}]
)
def test_rejects_invalid_parameters(options):
    with pytest.raises(ValueError):
        MinHash(**options)
