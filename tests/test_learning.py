"""Tests for the logistic and mini-batch learners, based on the fitted models' loss and error."""

import random

import numpy as np
import pytest

from cutline import NoSamplesError, read_models
from cutline.operators import logistic, minibatch
from cutline.operators.logistic import fit_logistic
from cutline.operators.minibatch import fit_minibatch
from cutline.plans import inputs_sql, learning
from tests import by_hand
from tests.awkward_tables import make_edge_case_rows, write_edge_case_tables
from tests.by_hand import XOR_ROWS, SEPARABLE_ROWS
from tests.support import assert_same_rows, make_labelled_df, run_sql


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_matrix(data_dir, sql):
    return np.column_stack(run_sql(data_dir, sql).columns)


def log_loss(features, labels, weights):
    return np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).mean()


def estimate_min_log_loss(features, labels):
    """Estimate the minimum log loss by accelerated gradient descent on orthonormalized features."""
    basis, singular_values, _ = np.linalg.svd(
        features / abs(features).max(axis=0).clip(1e-300), False
    )
    basis = basis[:, singular_values > 1e-9]
    weights = lookahead = np.zeros(basis.shape[1])
    for step in range(1500):
        updated = (
            lookahead - 4 * ((1 + np.tanh(basis @ lookahead / 2)) / 2 - labels) @ basis
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return log_loss(basis, labels, weights)


def assert_converged(features, labels, weights, reported_loss):
    assert reported_loss == pytest.approx(
        log_loss(features, labels, np.array(weights)), rel=1e-6
    )
    assert reported_loss <= estimate_min_log_loss(features, labels) + 1e-6


def test_logistic_model(spark, tables, tmp_path):
    rows = query_matrix(
        tables, f"SELECT {inputs_sql.X7}, label FROM {inputs_sql.BINARY_SAMPLES}"
    )
    model = learning.learn_logistic_model(spark, tables, str(tmp_path))
    n, *weights, loss, error_rate = model.first()
    assert n == len(rows) and error_rate == by_hand.error(rows.tolist(), weights)
    assert_converged(rows[:, :7], rows[:, 7], weights, loss)
    assert read_models(spark, str(tmp_path), 7).first().weights == weights


NOISY_ROWS = by_hand.make_noisy_rows(random.Random(6), 500)


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(SEPARABLE_ROWS, id="separable"),
        pytest.param(XOR_ROWS, id="nothing to learn"),
        pytest.param(SEPARABLE_ROWS[:3], id="one class"),
        pytest.param([(0.0, 1.0)], id="all zeros"),
        pytest.param(
            [(row[-1] * (row[1] > 4), *row) for row in NOISY_ROWS],
            id="partly separable",
        ),
        pytest.param(
            [(0.0, row[1], *row) for row in NOISY_ROWS], id="zero and repeated features"
        ),
        pytest.param(
            [(c, 1e9 * a, 1e-9 * b, y) for c, a, b, y in NOISY_ROWS],
            id="unequal scales",
        ),
        pytest.param(
            [*NOISY_ROWS, (1.0, 1e6, 0.0, 1.0), (1.0, 0.0, 1e4, 1.0)], id="outliers"
        ),
    ],
)
@pytest.mark.parametrize("start_rows", [2, 0], ids=["misleading start", "no start"])
def test_logistic_fit_converges_on_edge_cases(spark, rows, start_rows):
    samples = make_labelled_df(spark, rows)
    model = fit_logistic(samples, len(rows[0]) - 1, warm_start_rows=start_rows).first()
    values = np.array(rows, float)
    assert np.isfinite(model.weights).all()
    assert_converged(values[:, :-1], values[:, -1], model.weights, model.log_loss)


@pytest.mark.parametrize("far", [1e10, 1e30, 1e60, 1e160, 1.7e308])
def test_correctly_classified_outlier_does_not_stop_fit_early(spark, far):
    model = fit_logistic(
        make_labelled_df(spark, [*NOISY_ROWS, (1.0, far, 0.0, 1.0)]).coalesce(1), 3
    ).first()
    inliers = np.array(NOISY_ROWS)
    assert model.log_loss <= estimate_min_log_loss(inliers[:, :-1], inliers[:, -1])


@pytest.mark.parametrize("far", [1e60, 1e160])
def test_fit_converges_along_constraint_imposed_by_outlier(spark, far):
    rows = np.array([*NOISY_ROWS, (1.0, far, far, 1.0)])
    model = fit_logistic(make_labelled_df(spark, rows.tolist()).coalesce(1), 3).first()
    intercept, x1, x2, labels = rows[:-1].T
    constrained_loss = estimate_min_log_loss(
        np.column_stack([intercept, x1 - x2]), labels
    )
    assert model.log_loss == pytest.approx(constrained_loss, abs=0.001)
    assert model.log_loss == pytest.approx(
        log_loss(rows[:, :3], rows[:, 3], model.weights)
    )


def test_conflicting_outliers_suppress_only_the_affected_feature(spark):
    rows = [*NOISY_ROWS, (1.0, 1e160, 0.0, 1.0), (1.0, 1e160, 0.0, 0.0)]
    model = fit_logistic(make_labelled_df(spark, rows).coalesce(1), 3).first()
    inliers = np.array(NOISY_ROWS)
    loss_without_x1 = estimate_min_log_loss(inliers[:, [0, 2]], inliers[:, -1])
    assert model.log_loss == pytest.approx(
        (len(NOISY_ROWS) * loss_without_x1 + 2 * np.log(2)) / len(rows)
    )


@pytest.mark.parametrize("far", ["1e60", "1e160"])
def test_loss_is_near_optimal_for_every_cutoff_despite_outlier(spark, tmp_path, far):
    line_id, *metadata, _ = make_edge_case_rows()["sweep_lines"][0]
    rows = np.array(
        [(1, a, 20 + round(a + 2 * y), b, 0, 0, 0) for _, a, b, y in NOISY_ROWS]
    )
    texts = [*(",".join(map(str, row)) for row in rows), f"1,{far},20,0,0,0,0"]
    lines = [(line_id + offset, *metadata, text) for offset, text in enumerate(texts)]
    tables = write_edge_case_tables(tmp_path, sweep_lines=lines)
    for row in learning.learn_logistic_cutoff_search(spark, tables).collect():
        # When the outlier has label 0, it rules out the positive x1 weight that fits the inliers.
        feature_indices = [0, 1, 3] if row.cutoff <= 20 else [0, 3]
        min_loss = estimate_min_log_loss(
            rows[:, feature_indices], 1.0 * (rows[:, 2] >= row.cutoff)
        )
        assert row.log_loss <= min_loss + 0.001


def test_logistic_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_logistic(make_labelled_df(spark, NOISY_ROWS), 3)


@pytest.mark.parametrize("size", ["awkward_tables", "small_tables"])
def test_logistic_cutoff_search(spark, request, size):
    tables = request.getfixturevalue(size)
    rows = query_matrix(tables, f"SELECT {inputs_sql.X7} FROM {inputs_sql.SWEEP_ROWS}")
    ages = rows[:, 2]
    features = np.delete(rows, 2, axis=1)
    result = sorted(learning.learn_logistic_cutoff_search(spark, tables).collect())
    assert [row.cutoff for row in result] == [
        c for c in range(46) if ages.min() < c <= ages.max()
    ]
    for cutoff, n, positives, *weights, loss, gain in result:
        labels = 1.0 * (ages >= cutoff)
        base_rate = positives / n
        assert (n, positives) == (len(rows), labels.sum())
        assert_converged(features, labels, weights, loss)
        entropy = -base_rate * np.log(base_rate) - (1 - base_rate) * np.log(
            1 - base_rate
        )
        assert gain == pytest.approx(1 - loss / entropy)


def test_single_class_cutoffs_are_skipped(spark, tmp_path):
    line_id, *metadata, _ = make_edge_case_rows()["sweep_lines"][0]
    lines = [(line_id + age, *metadata, f"1,{age},{age},0,0,0,0") for age in (10, 12)]
    tables = write_edge_case_tables(tmp_path, sweep_lines=lines)
    result = learning.learn_logistic_cutoff_search(spark, tables).collect()
    assert sorted(row.cutoff for row in result) == [11, 12]


def test_minibatch_classifier(spark, tables):
    rows = query_matrix(
        tables, f"SELECT x0, x1, x2, label FROM {inputs_sql.LABELLED_ROWS}"
    ).tolist()
    n, *weights, mse, converged = learning.learn_minibatch_classifier(
        spark, tables
    ).first()
    assert (n, mse, converged) == (len(rows), by_hand.error(rows, weights), True)


def make_nearly_separable_rows(
    transform=lambda a, b: (a, b), flipped=lambda rng, a: rng.random() < 0.06
):
    """Generate rows on which a linear classifier can reach an error rate of about 0.06."""
    rng, rows = random.Random(8), []
    for _ in range(3000):
        a, b = rng.gauss(0, 1), rng.gauss(0, 1)
        rows.append(
            (1.0, *transform(a, b), float((a - 2 * b > 0.7) != flipped(rng, a)))
        )
    return rows


def make_narrow_margin_rows(noise_rate):
    """Generate rows labelled by the sign of the last feature, flipping labels at ``noise_rate``.

    Over a quarter of the rows lie very close to the decision boundary.
    """
    rng, rows = random.Random(9), []
    for _ in range(6000):
        b = (
            rng.uniform(10, 1000)
            if rng.random() < 0.72
            else rng.choice([1 / 16, -1 / 16])
        )
        rows.append(
            (
                1.0,
                rng.uniform(-100, 100),
                b,
                float((b > 0) != (rng.random() < noise_rate)),
            )
        )
    return rows


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(SEPARABLE_ROWS, id="six rows"),
        pytest.param(make_narrow_margin_rows(0), id="a narrow gap"),
        pytest.param(make_narrow_margin_rows(0.06), id="a narrow gap and noise"),
        pytest.param(
            sorted(make_nearly_separable_rows(), key=lambda row: row[-1]),
            id="sorted by label",
        ),
        pytest.param(
            make_nearly_separable_rows(lambda a, b: (1e6 * a, 1e-4 * b)),
            id="unequal scales",
        ),
        pytest.param(
            make_nearly_separable_rows(lambda a, b: (a + 5000, b - 300)),
            id="far from the origin",
        ),
        pytest.param(
            make_nearly_separable_rows(lambda a, b: (a, a + b / 1000)),
            id="nearly equal features",
        ),
        pytest.param(
            make_nearly_separable_rows(flipped=lambda rng, a: a > 1.55),
            id="far rows mislabelled",
        ),
        pytest.param(
            make_nearly_separable_rows() + [(1.0, 1e9, 0.0, 0.0)] * 5, id="outliers"
        ),
    ],
)
def test_minibatch_fit_converges_on_edge_cases(spark, rows):
    model = fit_minibatch(make_labelled_df(spark, rows), 3).first()
    assert model.converged and model.mse == by_hand.error(rows, model.weights)


def test_minibatch_fit_returns_best_weights_when_not_converged(spark):
    model = fit_minibatch(make_labelled_df(spark, XOR_ROWS), 3, max_passes=4).first()
    assert (
        not model.converged
        and model.mse == by_hand.error(XOR_ROWS, model.weights) <= 0.5
    )


def test_boundary_search_respects_batch_size_and_error_covers_all_rows(
    spark, monkeypatch
):
    shapes = []
    best_boundary = minibatch.best_boundary
    rows = make_nearly_separable_rows()

    def spy(features, *args):
        shapes.append(features.shape)
        return best_boundary(features, *args)

    monkeypatch.setattr(minibatch, "best_boundary", spy)
    model = fit_minibatch(
        make_labelled_df(spark, rows), 3, tol=0, max_passes=1, turning_cells=300
    ).first()
    assert shapes == [(3, 100)]
    assert (model.n, model.mse) == (len(rows), by_hand.error(rows, model.weights))


def test_wide_classifier_outperforms_nearest_centroid(spark, medium_tables):
    sql = f"SELECT DISTINCT * FROM wide_samples WHERE {inputs_sql.finite('features', 128)}"
    vectors = run_sql(medium_tables, sql).to_pylist()
    training = [v for v in vectors if v["label"] in (0, 1) and v["vector_id"] % 5]
    training_ids = {v["vector_id"] for v in training}
    holdout = {v["vector_id"]: v for v in vectors if v["vector_id"] not in training_ids}
    classes = (
        [v["features"] for v in training if v["label"] == label] for label in (0, 1)
    )
    centroids = np.array([np.mean(members, axis=0) for members in classes])
    rows = learning.learn_wide_classifier(spark, medium_tables).collect()
    assert sorted(row.vector_id for row in rows) == sorted(holdout)
    assert all(row.prediction == (row.probability >= 0.5) for row in rows)
    labelled = [row for row in rows if row.label in (0, 1)]
    baseline = [
        ((centroids - holdout[row.vector_id]["features"]) ** 2).sum(1).argmin()
        for row in labelled
    ]
    assert sum(row.prediction == row.label for row in labelled) > sum(
        prediction == row.label for prediction, row in zip(baseline, labelled)
    )


def test_holdout_labels_and_duplicates_do_not_affect_wide_classifier(
    spark, awkward_tables, tmp_path
):
    rows = make_edge_case_rows()["wide_samples"]
    changed = [
        (i, x, 1.0 if i % 5 == 0 else label, c)
        for i, x, label, c in rows + rows[:40] * 3
    ]
    before, after = (
        learning.learn_wide_classifier(spark, tables).drop("label").collect()
        for tables in (
            awkward_tables,
            write_edge_case_tables(tmp_path, wide_samples=changed),
        )
    )
    assert_same_rows(after, before)


def test_empty_or_single_class_input(spark, tmp_path):
    one_class = [
        (i, x, 1.0, category)
        for i, x, _, category in make_edge_case_rows()["wide_samples"]
    ]
    empty_tables = {"samples": [], "labelled_lines": [], "sweep_lines": []}
    tables = write_edge_case_tables(tmp_path, wide_samples=one_class, **empty_tables)
    assert learning.learn_logistic_cutoff_search(spark, tables).collect() == []
    for plan in (
        learning.learn_logistic_model,
        learning.learn_minibatch_classifier,
        learning.learn_wide_classifier,
    ):
        with pytest.raises(NoSamplesError):
            plan(spark, tables)
