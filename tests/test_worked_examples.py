"""Test plans against hand-computed results on small tables, including ties and edge cases."""

import math
from datetime import date, datetime, timedelta

import pytest

from cutline import CLASSIFIER, SEARCH, Schedule
from cutline.plans import evaluation, preparation, scoring, searching, training
from tests import by_hand
from tests.awkward_tables import INF, NAN, START_TIME, write_table
from tests.by_hand import AGE_ROWS, DECISION_THRESHOLD, SEPARABLE_ROWS
from tests.support import assert_same_rows

JUNE = datetime(2025, 6, 1)
TICK = timedelta(microseconds=1)
JUST_BELOW_BOUNDARY = math.nextafter(DECISION_THRESHOLD, -1)


def make_padded_vector(*values, dim=7):
    return [*values, *[0.0] * (dim - len(values))]


def sample(
    sample_id,
    x,
    label=None,
    subject=None,
    site=None,
    observed=None,
    received=START_TIME,
):
    """Build a sample row, zero-padding ``x`` (a scalar or tuple) to a full feature vector."""
    features = make_padded_vector(*x) if isinstance(x, tuple) else make_padded_vector(x)
    return sample_id, subject, site, observed, received, features, label


def model(model_id, *weights, cutoff=None, published=START_TIME):
    return model_id, cutoff, make_padded_vector(*weights), published


def lines(rows, folder="folder", landed=START_TIME):
    return [
        (n, folder, "file", n, landed, ",".join(map(str, row)))
        for n, row in enumerate(rows)
    ]


@pytest.fixture
def check(spark, tmp_path):
    def assert_plan_output(plan, expected, **tables):
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        assert_same_rows(plan(spark, str(tmp_path)).collect(), expected)

    return assert_plan_output


# With a weight of 1: a true positive, its duplicate, a true positive on the decision boundary,
# a false negative just below it, and a false positive.
EVALUATED_SAMPLES = [
    sample(1, 3.0, 1.0),
    sample(1, 3.0, 1.0),
    sample(2, DECISION_THRESHOLD, 1.0),
]
EVALUATED_SAMPLES += [sample(3, JUST_BELOW_BOUNDARY, 1.0), sample(4, 50.0, 0.0)]
EXCLUDED_SAMPLES = [
    sample(5, 1.0, 0.5),
    sample(6, 1.0),
    sample(7, INF, 1.0),
    sample(8, None, 1.0),
]
INVALID_MODELS = [
    model(90, NAN, published=JUNE),
    model(91, 1.0, cutoff=NAN, published=JUNE),
]


def test_confusion_matrix_by_model(check):
    check(
        evaluation.confusion_by_model,
        [(1, 3, 1, 1, 0, 3 / 4, 3 / 4, 3 / 4), (2, 2, 0, 2, 1, 1, 1 / 2, 2 / 3)],
        samples=EVALUATED_SAMPLES + EXCLUDED_SAMPLES,
        stored_models=[model(1, 1.0), model(2, -1.0), *INVALID_MODELS],
    )


def test_confusion_metrics_are_null_without_positives(check):
    tables = {"samples": [sample(1, -1.0, 0.0)], "stored_models": [model(1, 1.0)]}
    check(evaluation.confusion_by_model, [(1, 0, 0, 0, 1, None, None, None)], **tables)


def test_calibration_bins_boundary_probabilities(check):
    margins = [
        (0.0, 1.0),
        (0.0, 0.0),
        (50.0, 0.0),
        (math.log(19), 1.0),
        (math.log(1 / 3), 1.0),
    ]
    check(
        evaluation.probability_calibration,
        [(1, 2, 1, 0.25, 1), (1, 5, 2, 0.5, 0.5), (1, 9, 2, (1 + 0.95) / 2, 0.5)],
        samples=[sample(-n, *row) for n, row in enumerate(margins)] + EXCLUDED_SAMPLES,
        stored_models=[model(1, 1.0), *INVALID_MODELS],
    )


def test_pairwise_comparison_includes_models_with_identical_weights(check):
    check(
        evaluation.compare_model_pairs,
        [(-2, 1, 1, 2, 2, 0), (-2, 7, 1, 2, 2, 0), (1, 7, 3, 0, 0, 2)],
        samples=EVALUATED_SAMPLES + EXCLUDED_SAMPLES,
        stored_models=[model(7, 1.0), model(1, 1.0), model(-2, -1.0), *INVALID_MODELS],
    )


def test_error_breakdown_distinguishes_null_groups_from_subtotals(check):
    may, june = date(2025, 5, 1), date(2025, 6, 1)
    may_samples = [
        sample(n, 1.0, float(n > 0), site="a", observed=JUNE - TICK) for n in range(10)
    ]
    other_samples = [
        sample(10, 1.0, 3.0, site="A", observed=JUNE),
        sample(11, -1.0, 0.5),
    ]
    check(
        evaluation.error_by_site_and_month,
        [
            ("site_month", "a", may, 10, 1, 0.1, True),
            ("site_month", "A", june, 1, 4, 4, False),
            ("site_month", None, None, 1, 0.25, 0.25, False),
            ("site", "a", None, 10, 1, 0.1, True),
            ("site", "A", None, 1, 4, 4, False),
            ("site", None, None, 1, 0.25, 0.25, False),
            ("month", None, may, 10, 1, 0.1, True),
            ("month", None, june, 1, 4, 4, False),
            ("month", None, None, 1, 0.25, 0.25, False),
            ("total", None, None, 12, 5.25, 5.25 / 12, False),
        ],
        samples=[*may_samples, *other_samples, sample(12, 1.0, NAN)],
        stored_models=[model(2, 1.0), model(1, -1.0), *INVALID_MODELS],
    )


def test_voting_uses_latest_model_per_cutoff(check):
    latest_models = [
        model(1, -10.0, 1.0, cutoff=10.0),
        model(3, -20.0, 1.0, 50.0, cutoff=20.0),
    ]
    superseded_models = [
        model(2, 1.0, cutoff=20.0),
        model(9, 1.0, cutoff=10.0, published=START_TIME - TICK),
    ]
    inputs = [(1.0, 5.0), (1.0, 10.0), (1.0, 30.0), (1.0, 5.0, 1.0), (NAN,), (None,)]
    check(
        scoring.apply_all_cutoff_models,
        [
            *[(0, 0, None, 10, True)] * 2,
            (1, 1, 10, 20, True),
            (2, 2, 20, None, True),
            (3, 1, 20, 10, False),
            (4, 0, None, 10, True),
        ],
        samples=[sample(n, x) for n, x in [*enumerate(inputs), (0, inputs[0])]],
        stored_models=[
            *latest_models,
            *superseded_models,
            model(4, 1.0),
            *INVALID_MODELS,
        ],
    )


def test_prediction_uses_latest_model_as_of_arrival_time(check):
    arrivals = [
        (1.0, START_TIME - TICK),
        (1.0, START_TIME),
        (1.0, JUNE - TICK),
        (1.0, JUNE),
        (NAN, START_TIME),
    ]
    june_models = [model(3, -1.0, published=JUNE), model(2, 1.0, published=JUNE)]
    check(
        scoring.predict_with_model_in_force,
        [(0, None, None), (1, 5, 1), (2, 5, 1), (3, 3, 0), (4, 5, 0)],
        samples=[
            sample(n, x, received=received_at)
            for n, (x, received_at) in enumerate(arrivals)
        ],
        stored_models=[model(5, 1.0), *june_models, *INVALID_MODELS],
    )


def test_latest_report_corrects_or_withdraws_label(check):
    labels = {1: 0.0, 2: 0.0, 3: 1.0, 4: None, 5: 1.0}
    corrections = [(9, 2, START_TIME, 0.0), (1, 2, JUNE, 1.0)]
    withdrawals = [(2, 3, START_TIME, None)]
    tied_reports = [(4, 4, JUNE, 3.0), (3, 4, JUNE, 1.0), (4, 4, JUNE, 3.0)]
    check(
        evaluation.evaluate_with_reported_labels,
        [(1, 3, 2, 1 + 0 + 4, 5 / 3)],
        samples=[sample(sample_id, 1.0, label) for sample_id, label in labels.items()]
        * 2,
        label_reports=[
            *corrections,
            *withdrawals,
            *tied_reports,
            (5, 5, START_TIME, NAN),
            (6, 99, START_TIME, 1.0),
        ],
        stored_models=[model(1, 1.0), *INVALID_MODELS],
    )


def test_fit_with_profiles_uses_only_samples_with_finite_baseline(check):
    # Both duplicates are initially predicted as 1. One update subtracts 0.05 * 2 * (1, 20) from the weights.
    valid_samples = [sample(1, 1.0, 0.0, subject=1)] * 2
    excluded_samples = [
        sample(2 + n, 1.0, 1.0, subject=subject_id)
        for n, subject_id in enumerate([None, 2, 3, 4])
    ]
    baselines = {1: 20.0, 2: NAN, 3: None}
    check(
        training.fit_with_profiles,
        [(2, 1, 0, True, 0.9, 1, 1, 1, 1, 1, 1, -1)],
        samples=[*valid_samples, *excluded_samples, sample(9, 1.0, NAN, subject=1)],
        subject_profiles=[
            (i, None, value, None, None, 1) for i, value in baselines.items()
        ],
    )


def test_one_vs_rest_selects_largest_margin_and_breaks_ties_by_lowest_category(check):
    # After one update, each category's model has weight 1 - 0.05 * 40 = -1 on the other's feature.
    rows = [
        ((40.0,), 8),
        ((0.0, 40.0), -3),
        ((2.0, 1.0), None),
        ((1.0, 1.0), None),
        ((NAN,), 5),
    ]
    check(
        training.fit_one_vs_rest,
        [(0, 8, 8), (1, -3, -3), (2, None, 8), (3, None, -3)],
        wide_samples=[
            (n, make_padded_vector(*x, dim=128), None, category)
            for n, (x, category) in enumerate(rows)
        ],
    )


def test_ablation_converges_unless_required_feature_is_dropped(check):
    # Without the second feature the two rows are indistinguishable, so one is always misclassified.
    converged_rows = [
        (dropped_feature, 2, 1, 0, 0, True)
        for dropped_feature in (-1, 0, 2, 3, 4, 5, 6)
    ]
    rows = [
        sample(1, (1.0, 2.0), 1.0),
        sample(2, (1.0, -2.0), 0.0),
        sample(3, 1.0, INF),
    ]
    check(
        training.feature_ablation,
        [*converged_rows, (1, 2, 100, 0.5, 0.5, False)],
        samples=rows,
    )


@pytest.mark.parametrize(
    "rows", [SEPARABLE_ROWS, SEPARABLE_ROWS[:2]], ids=["fewest rounds", "all tied"]
)
def test_search_selects_best_step_size(check, rows):
    schedules = [
        Schedule(step_size, 0.1, 100) for step_size in (0.1, 0.05, 1e-3, 1e-5, 1e-7)
    ]
    final_rounds = [
        (schedule.step_size, *by_hand.train(rows, schedule)[-1])
        for schedule in schedules
    ]
    expected = [
        (
            candidate_no,
            step_size,
            rounds,
            mse,
            mse <= CLASSIFIER.tol,
            *weights,
            candidate_no == 1,
        )
        for candidate_no, (step_size, rounds, mse, weights) in enumerate(
            final_rounds, 1
        )
    ]
    assert final_rounds[0][2] == final_rounds[1][2] == 0
    labelled_lines = [(n, *rest) for n, _, *rest in lines([*rows, ["header"]])]
    check(training.search_step_size, expected, labelled_lines=labelled_lines)


@pytest.mark.parametrize(
    "test_rows", [AGE_ROWS[1:3] * 2, []], ids=["test lines", "none"]
)
def test_holdout_is_evaluated_with_weights_from_earliest_best_round(check, test_rows):
    expected = []
    for cutoff in range(46):
        history = by_hand.train(by_hand.with_cutoff_labels(AGE_ROWS, 2, cutoff), SEARCH)
        _, best_mse, weights = min(history, key=lambda round_result: round_result[1])
        holdout_rows = by_hand.with_cutoff_labels(test_rows, 2, cutoff)
        test_mse = by_hand.error(holdout_rows, weights) if holdout_rows else None
        expected.append((cutoff, len(AGE_ROWS), len(holdout_rows), best_mse, test_mse))
    input_lines = lines([*AGE_ROWS, ["header"]], landed=JUNE - TICK) + lines(
        test_rows, landed=JUNE
    )
    check(searching.search_with_holdout, expected, sweep_lines=input_lines)


def test_single_class_cutoff_has_no_lift(check):
    expected = []
    for cutoff in range(46):
        baseline = (
            0.2 if cutoff <= 8 else 0.4 if cutoff <= 26 else 0.2 if cutoff <= 40 else 0
        )
        best_mse = by_hand.lowest_error(AGE_ROWS, 2, cutoff, SEARCH)
        expected.append((cutoff, 5, best_mse, baseline, baseline - best_mse))
    check(searching.search_cutoff_lift, expected, sweep_lines=lines(AGE_ROWS))


def test_cutoff_is_complete_when_converged_or_final_round_has_mse(check):
    complete_run = [(1, cutoff, 1, 0.5) for cutoff in range(46)]
    incomplete_run = [(2, cutoff, 3, 0.9) for cutoff in range(4, 46)]
    incomplete_run += [
        (2, 0, 2, 0.51),
        (2, 1, 3, None),
        (2, 2, 1, NAN),
        (2, 4, 3, None),
    ]
    entries = [
        (entry_id, run_id, cutoff, round_no, 10, mse, None, START_TIME)
        for entry_id, (run_id, cutoff, round_no, mse) in enumerate(
            complete_run + incomplete_run
        )
    ]
    expected = [(1, [], True), (2, [0, 1, 2, 3], False)]
    check(searching.audit_search_runs, expected, round_history=entries + entries[:3])


def test_feature_shift_can_peak_just_below_folder_values(check):
    rows_by_folder = {
        "a": [make_padded_vector(1, 5, -0.0, 1), make_padded_vector(1, 6, 0.0, NAN)],
        "A": [
            make_padded_vector(1, 1, 0.0, INF),
            make_padded_vector(1, 2, 0.0, NAN),
            make_padded_vector(1, 5, 7.0, NAN),
        ],
        "junk": [["header"]],
    }
    shifts = {1: 2 / 3, 2: 1 / 3}
    expected = [("a", 3, 1, 0, None), ("A", 3, 0, 1, None)] + [
        (folder, feature_no, n, 5 - n, shifts.get(feature_no, 0))
        for folder, n in (("a", 2), ("A", 3))
        for feature_no in (0, 1, 2, 4, 5, 6)
    ]
    all_lines = [
        line
        for folder, folder_rows in rows_by_folder.items()
        for line in lines(folder_rows, folder)
    ]
    check(preparation.folder_feature_shift, expected, sweep_lines=all_lines)
