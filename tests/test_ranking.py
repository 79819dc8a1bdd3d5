"""Test ranking metrics against brute-force evaluation of every pair and every threshold."""

import math
import random

import pytest

from cutline.operators.metrics import most_confident_errors
from cutline.operators.ranking import find_best_threshold, roc_auc
from tests.by_hand import DECISION_THRESHOLD
from tests.support import assert_same_rows, make_df, get_physical_plan, session_setting

EXTREME_FLOATS = [
    -math.inf,
    -1e308,
    -1.0,
    -5e-324,
    -0.0,
    0.0,
    5e-324,
    1e-300,
    1e308,
    math.inf,
    math.nan,
]


def make_margins_and_labels():
    rng = random.Random(9)

    def noisy(margin_fn, count=300):
        signals = [rng.gauss(0, 1) for _ in range(count)]
        return [
            (margin_fn(signal), float(signal + rng.gauss(0, 1) > 0.3))
            for signal in signals
        ]

    return [
        noisy(lambda signal: signal),
        noisy(lambda signal: -signal),
        noisy(lambda signal: 1e9 + signal),
        noisy(lambda signal: float(round(signal))),
        noisy(lambda signal: 0.0),
        noisy(lambda signal: rng.choice(EXTREME_FLOATS)),
        noisy(lambda signal: math.nan if signal < -1 else math.exp(100 * signal)),
        noisy(lambda signal: math.nan, count=5),
        [(2.0**power, float(power % 2)) for power in range(40)],
        [(1.0, 1.0), (2.0, 1.0)],
        [(1.0, 0.0), (2.0, 0.0)],
    ]


ROWS_BY_MODEL = dict(enumerate(make_margins_and_labels()))


@pytest.fixture
def scored(spark):
    """Yield the scored rows for all models, with AQE partition coalescing disabled."""
    rows = [
        (model_id, *row) for model_id, rows in ROWS_BY_MODEL.items() for row in rows
    ]
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        yield make_df(spark, rows, "model_id long, margin double, label double")


def compute_pairwise_auc(rows):
    positives, negatives = (
        [margin for margin, y in rows if y == label] for label in (1, 0)
    )
    pair_scores = [
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ]
    return (
        len(positives),
        len(negatives),
        sum(pair_scores) / len(pair_scores) if pair_scores else None,
    )


def brute_force_best_threshold(rows):
    def count_errors(threshold):
        return sum((margin >= threshold) != label for margin, label in rows)

    candidates = [
        (count_errors(margin), margin) for margin, _ in rows if not math.isnan(margin)
    ]
    min_errors, threshold = min(candidates, default=(None, None))
    return len(rows), threshold, min_errors, count_errors(DECISION_THRESHOLD)


def test_roc_auc_matches_pairwise_auc(scored):
    expected = [
        (model_id, *compute_pairwise_auc(rows))
        for model_id, rows in ROWS_BY_MODEL.items()
    ]
    assert_same_rows(roc_auc(scored).collect(), expected)


@pytest.mark.parametrize("in_waves", [False, True])
def test_best_threshold_matches_brute_force(request, scored, in_waves):
    if in_waves:
        request.getfixturevalue("tiny_waves")
    expected = [
        (model_id, *brute_force_best_threshold(rows))
        for model_id, rows in ROWS_BY_MODEL.items()
    ]
    assert sorted(find_best_threshold(scored).collect()) == expected


def test_most_confident_errors_deduplicates_rows(spark):
    rows = [(1, 7, -9.0, 0.0, 1.0)] * 500 + [
        (1, key, 4.0, 1.0, 0.0) for key in (3, 1, 2, 1)
    ]
    schema = "model_id long, id long, margin double, prediction double, label double"
    errors_df = most_confident_errors(
        make_df(spark, [*rows, (1, 0, 50.0, 1.0, 1.0)], schema), "id", 3
    )
    assert sorted(errors_df.select("place", "id").collect()) == [(1, 7), (2, 1), (3, 2)]
    assert "dense_rank" in get_physical_plan(
        errors_df
    ) and "Partial" in get_physical_plan(errors_df)
