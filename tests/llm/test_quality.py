"""Test the compression classifier on held-out texts, using deliberately corrupted prose as negatives."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cutline.llm.quality import (
    CompressionClassifier,
    filter_by_quality_score,
    score_quality,
    train_quality_classifier,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_docs,
    random_text,
    with_conflicting_columns,
)
from tests.support import count_calls, make_df

LABEL_SCHEMA = "doc_id long, quality int"


def make_text(rng, is_good, n_words):
    return (
        random_text(rng, n_words)
        if is_good
        else random_text(rng, n_words).upper().replace(" ", "!! ")
    )


def make_labelled_rows(seed, count):
    rng = random.Random(seed)
    labels = enumerate([int(rng.random() < 0.8) for _ in range(count)])
    return [
        (doc_id, make_text(rng, label, rng.randint(10, 300)), label)
        for doc_id, label in labels
    ]


def train(spark, rows, extra_labels=(), **options):
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in rows]), "quality", "digest", "bytes"
    )
    labels = make_df(
        spark, [*((row[0], row[2]) for row in rows), *extra_labels], LABEL_SCHEMA
    )
    return train_quality_classifier(
        docs, with_conflicting_columns(labels, "text"), **options
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return train(spark, make_labelled_rows(1, 300))


def test_classifies_held_out_texts_with_calibrated_scores(spark, classifier):
    rows = make_labelled_rows(2, 300)
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in rows]), "score", "row"
    )
    scores = np.array([row.score for row in score_quality(docs, classifier).collect()])
    assert np.mean((scores - [row[2] for row in rows]) ** 2) < 0.01
    expected = [doc for doc, row in zip(docs.collect(), rows) if row[2]]
    assert filter_by_quality_score(docs, classifier).collect() == expected


def test_long_text_score_reflects_entire_text(classifier):
    rng = random.Random(3)
    texts = [
        make_text(rng, is_good, 2000) + make_text(rng, not is_good, 50_000)
        for is_good in (0, 1)
    ]
    mostly_good, mostly_bad = classifier.scores(
        pa.array(texts, pa.binary())
    ).to_pylist()
    assert mostly_bad < 0.3 and mostly_good > 0.7


def test_scores_edge_case_rows(spark, classifier):
    scored = score_quality(documents(spark, make_edge_case_docs()), classifier)
    scores = [row.score for row in scored.collect()]
    assert len(scores) == len(make_edge_case_docs()) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] == 0 and scores[6] == scores[-2]
    assert score_quality(documents(spark, []), classifier).collect() == []


def test_training_ignores_duplicates_and_conflicting_or_invalid_labels(
    spark, classifier
):
    rows = make_labelled_rows(1, 300)
    duplicates = [(1000 + i, *rows[0][1:]) for i in range(200)]
    invalid_rows = [
        (None, "no id", 0),
        (-1, None, 0),
        (-2, "", 1),
        (-3, "a", None),
        (-4, "b", 2),
    ]
    invalid_rows.append((-5, "contradicted", 0))
    assert (
        train(spark, [*reversed(rows), *duplicates, *invalid_rows], [(-5, 1), (-6, 1)])
        == classifier
    )


@pytest.mark.parametrize("bound", [{"max_examples": 40}, {"max_bytes": 20_000}])
def test_training_sample_respects_size_limits(spark, monkeypatch, bound):
    fit_calls = count_calls(monkeypatch, CompressionClassifier, "fit")
    train(spark, make_labelled_rows(1, 300), **bound)
    examples = fit_calls[0][0] + fit_calls[0][1]
    assert 10 < len(examples) <= bound.get("max_examples", 300)
    assert sum(map(len, examples)) <= bound.get("max_bytes", 10**6)


@pytest.mark.parametrize("rows", [[], [(1, "only good", 1), (2, "also good", 1)]])
def test_missing_class_yields_constant_passing_score(spark, rows):
    scores = (
        train(spark, rows)
        .scores(pa.array([b"some text", b"OTHER!! TEXT!!"]))
        .to_pylist()
    )
    assert scores[0] == scores[1] >= 0.5
