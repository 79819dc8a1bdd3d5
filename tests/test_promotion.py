"""Tests for retraining, promotion and recalibration of the latest stored model."""

import math
import random
from datetime import datetime

import pytest

from cutline import CLASSIFIER, NoSamplesError
from cutline.operators import recalibration
from cutline.plans import scoring, training
from cutline.sources.versioned import VersionedTable
from tests import by_hand
from tests.awkward_tables import START_TIME, make_edge_case_rows, write_edge_case_tables
from tests.support import assert_same_rows, failing_write, make_df, session_setting

JUNE = datetime(2025, 6, 1)
FUTURE = datetime(2999, 1, 1)
ROWS = [(*row[:-1], 0, 0, 0, 0, row[-1]) for row in by_hand.SEPARABLE_ROWS]
MODELS = [(3, None, [1.0] * 7, START_TIME), (9, 20.0, None, FUTURE)]


def write_tables(folder, test_rows):
    dated_rows = [(START_TIME, row) for row in ROWS] + [
        (JUNE, row) for row in test_rows
    ]
    samples = [
        (i, 1, "site", None, timestamp, row[:-1], row[-1])
        for i, (timestamp, row) in enumerate(dated_rows)
    ]
    tables = {"samples": samples, "stored_models": MODELS, "label_reports": []}
    return write_edge_case_tables(folder, **tables), str(folder / "output")


def read_output_table(spark, output_dir, name):
    return VersionedTable(spark, f"{output_dir}/{name}").read().collect()


@pytest.mark.parametrize(
    "failing, after", [("decisions/_versions", 0), ("models/_versions", 1)]
)
def test_better_model_is_published_as_latest_exactly_once(
    spark, tmp_path, failing, after
):
    data_dir, output_dir = write_tables(tmp_path, ROWS)
    with failing_write(failing, after):
        training.retrain_and_promote(spark, data_dir, output_dir)
    weights = by_hand.train(ROWS, CLASSIFIER)[-1][2]
    for _ in range(2):
        decision = training.retrain_and_promote(spark, data_dir, output_dir).collect()
        assert decision == [(3, 6, 6, 4, 0, *weights, 0, 0.5, True)]
    assert_same_rows(
        read_output_table(spark, output_dir, "models"),
        [*MODELS, (10, None, weights, FUTURE)],
    )
    assert len(read_output_table(spark, output_dir, "decisions")) == 1


def test_model_tied_with_incumbent_is_recorded_but_not_published(spark, tmp_path):
    data_dir, output_dir = write_tables(tmp_path, ROWS[:2])
    assert (
        not training.retrain_and_promote(spark, data_dir, output_dir).first().promoted
    )
    (decision,) = read_output_table(spark, output_dir, "decisions")
    assert (
        decision.test_mse == decision.incumbent_test_mse == 0
        and len(decision.weights) == 7
    )
    assert_same_rows(read_output_table(spark, output_dir, "models"), MODELS)


def test_promotion_requires_test_samples(spark, tmp_path):
    with pytest.raises(NoSamplesError, match="test on"):
        training.retrain_and_promote(spark, *write_tables(tmp_path, []))


def fit_reference_isotonic(rows):
    """Fit isotonic regression with the max-min formula and return a margin-to-probability function."""
    rows = [(margin, label) for margin, label in rows if label in (0, 1)]
    margins = sorted({margin for margin, _ in rows})
    labels_below = [
        [y for margin, y in rows if margin < bound] for bound in [*margins, math.inf]
    ]
    prefix_sums = [(len(labels), sum(labels)) for labels in labels_below]
    probabilities = [
        max(
            min((p - q) / (n - m) for n, p in prefix_sums[i + 1 :])
            for m, q in prefix_sums[: i + 1]
        )
        for i in range(len(margins))
    ]
    return lambda margin: probabilities[
        max(sum(bound <= margin for bound in margins) - 1, 0)
    ]


def test_partitioned_and_batched_isotonic_calibration_matches_reference(
    spark, monkeypatch, tiny_waves
):
    rng = random.Random(3)
    margins = [rng.randrange(-40, 40) / 8 for _ in range(3000)]
    rows = [(margin, float(margin + rng.gauss(0, 3) > 0)) for margin in margins]
    rows += [(-0.0, 1.0), (-99.0, None), (99.0, 0.5), (0.01, math.nan)]
    scored = make_df(spark, rows, "margin double, label double")
    monkeypatch.setattr(recalibration, "_FAN_IN", 3)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 4):
        calibration_map = recalibration.fit_isotonic_calibration(scored)
    actual = recalibration.apply_isotonic_calibration(scored, calibration_map)
    reference = fit_reference_isotonic(rows)
    assert calibration_map.count() > 10
    assert_same_rows(actual.collect(), [(*row, reference(row[0])) for row in rows])


def test_recalibration_stores_map_and_overwrites_output(
    spark, awkward_tables, tmp_path
):
    model_id = 2**33 + 5
    weights = [0.0, 1.0, 0.0, 1.0, -1.0, 0.0, 0.0]
    rows = [
        (sample_id, by_hand.margin(weights, x), label)
        for sample_id, *_, x, label in make_edge_case_rows()["samples"]
        if x
        and len(x) == 7
        and all(value is not None and math.isfinite(value) for value in x)
    ]
    reference = fit_reference_isotonic(row[1:] for row in rows)
    for _ in range(2):
        actual = scoring.recalibrate_probabilities(spark, awkward_tables, str(tmp_path))
    assert actual.columns == ["sample_id", "model_id", "margin", "probability"]
    assert_same_rows(
        actual.collect(), [(i, model_id, x, reference(x)) for i, x, _ in rows]
    )
    assert {step.model_id for step in read_output_table(spark, tmp_path, "map")} == {
        model_id
    }


@pytest.mark.parametrize(
    "tables",
    [
        {"stored_models": []},
        {"samples": [(1, 1, "site", START_TIME, START_TIME, [1.0] * 7, None)]},
    ],
    ids=["no model", "no label"],
)
def test_recalibration_returns_no_rows_without_model_or_labels(spark, tmp_path, tables):
    data_dir = write_edge_case_tables(tmp_path, **tables)
    assert scoring.recalibrate_probabilities(spark, data_dir).collect() == []
