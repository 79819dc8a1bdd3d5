import math
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cutline import evaluate, gradient, predict, residuals, score, step
from cutline.operators import gradients
from tests import by_hand
from tests.by_hand import SEPARABLE_ROWS
from tests.support import (
    assert_same_rows,
    make_df,
    make_labelled_df,
    make_models_df,
    get_physical_plan,
    make_unlabelled_df,
)

ONES = [1.0, 1.0, 1.0]


def test_predicts_class_one_at_decision_boundary(spark):
    margins = make_unlabelled_df(
        spark, [[0.0], [-(2.0**-24)], [-(2.0**-23)], [math.nan]]
    )
    predictions = predict(margins, make_models_df(spark, [1.0]), 1)
    assert [row.prediction for row in predictions.collect()] == [1, 1, 0, 0]


def test_extreme_margins(spark):
    samples = make_unlabelled_df(
        spark, [[1e4, 0.0], [-1e4, 0.0], [math.inf, 0.0], [1.0, math.inf]]
    )
    scored = score(samples, make_models_df(spark, [1.0, 0.0]), 2)
    assert_same_rows(
        scored.select("margin", "probability").collect(),
        [(1e4, 1.0), (-1e4, 0.0), (math.inf, 1.0), (math.nan, math.nan)],
    )


@pytest.mark.parametrize("dim", [3, 40])
@pytest.mark.parametrize("in_waves", [False, True])
def test_margin_terms_are_summed_left_to_right(spark, request, dim, in_waves):
    if in_waves:
        request.getfixturevalue("tiny_waves")
    rng = random.Random(dim)
    vectors = [
        [rng.choice([1e16, -1e16, 0.1, 3.0]) for _ in range(dim)] for _ in range(30)
    ]
    features, weights = vectors[:20], vectors[20:]
    scored = score(
        make_unlabelled_df(spark, features), make_models_df(spark, *weights), dim
    )
    expected = [
        (i, by_hand.margin(w, x)) for i, w in enumerate(weights, 1) for x in features
    ]
    assert sorted(scored.select("model_id", "margin").collect()) == sorted(expected)
    assert scored.columns == ["features", "model_id", "cutoff", "margin", "probability"]


@pytest.mark.parametrize("weights", [None, [1.0], [1.0, None], [1.0, 2.0, 3.0]])
def test_score_rejects_invalid_weights(spark, weights):
    with pytest.raises(
        SparkRuntimeException, match="Model 2 does not have 2 non-null weights"
    ):
        score(
            make_unlabelled_df(spark, [[1.0, 2.0]]),
            make_models_df(spark, [1.0, 1.0], weights),
            2,
        )


def test_residuals_use_non_binary_labels_unchanged(spark):
    row = residuals(
        make_labelled_df(spark, [(1.0, 3.0)]), make_models_df(spark, [1.0]), 1
    ).first()
    assert (row.prediction, row.residual, row.squared_error) == (1, -2, 4)


def test_cutoff_models_do_not_require_labels(spark):
    samples = make_df(
        spark, [([5.0], None), ([1.0], 1.0)], "features array<double>, label double"
    )
    models = make_models_df(spark, [1.0], [1.0], cutoffs=[None, 3.0])
    residuals_df = residuals(samples, models, 1, source=F.get("features", 0))
    assert_same_rows(
        residuals_df.select("model_id", "label").collect(), [(1, 1), (2, 0), (2, 1)]
    )


def test_gradient_and_step(spark):
    samples = make_labelled_df(spark, SEPARABLE_ROWS)
    model = make_models_df(spark, ONES)
    assert gradient(samples, model, 3).collect() == [(1, 6, 3.0, [3, -3, 9])]
    assert step(samples, model, 3, 0.05).first().weights == pytest.approx(
        [0.85, 1.15, 0.55]
    )


def test_step_preserves_weights_on_empty_input(spark):
    result = step(
        make_labelled_df(spark, []), make_models_df(spark, ONES), 3, 0.05
    ).first()
    assert (result.n, result.gradient, result.weights) == (0, [0, 0, 0], ONES)


@pytest.mark.parametrize("dim", [3, 130])
def test_gradient_is_additive_over_union(spark, dim):
    rows = by_hand.make_noisy_rows(random.Random(1), 60, dim)
    model = make_models_df(spark, [1.0] * dim)
    first, second, combined = (
        gradient(make_labelled_df(spark, subset), model, dim).first().gradient
        for subset in (rows[:25], rows[25:], rows)
    )
    assert any(combined) and combined == [a + b for a, b in zip(first, second)]


@pytest.mark.parametrize("source", [None, "age"])
def test_matrix_and_sql_gradients_match(spark, monkeypatch, source):
    rows = [
        (row[:-1], row[-1], row[1])
        for row in by_hand.make_noisy_rows(random.Random(2), 50)
    ]
    rows += [([1.0, 2.0, 3.0], None, None), ([1.0, 0.0, math.inf], 3.0, math.nan)]
    samples = make_df(spark, rows, "features array<double>, label double, age double")
    weights = [ONES, [math.nan, 1.0, 1.0], [0.5, -1.0, 0.0], ONES]
    models = make_models_df(spark, *weights, cutoffs=[None, None, 1.5, math.nan])
    sql_result = gradient(samples, models, 3, source)
    monkeypatch.setattr(gradients, "MAX_SQL_WEIGHTS", 0)
    matrix_result = gradient(samples, models, 3, source)
    assert "MapInArrow" in get_physical_plan(
        matrix_result
    ) and "MapInArrow" not in get_physical_plan(sql_result)
    assert_same_rows(matrix_result.collect(), sql_result.collect())


def test_duplicating_rows_preserves_mse(spark):
    original, doubled = (
        evaluate(
            make_labelled_df(spark, SEPARABLE_ROWS * copies),
            make_models_df(spark, ONES),
            3,
            0.1,
        ).first()
        for copies in (1, 2)
    )
    assert (doubled.n, doubled.sse, doubled.mse) == (
        2 * original.n,
        2 * original.sse,
        original.mse,
    )


def test_convergence_tolerance_is_inclusive(spark):
    samples = make_labelled_df(spark, [(1.0, 1.0)] * 9 + [(1.0, 0.0)])
    assert evaluate(samples, make_models_df(spark, [1.0]), 1, tol=0.1).first().converged


def test_nan_error_is_not_converged(spark):
    samples = make_labelled_df(spark, [(1.0, math.nan)])
    assert (
        evaluate(samples, make_models_df(spark, [1.0]), 1, tol=0.1).first().converged
        is False
    )
