"""End-to-end tests for the file-based jobs. The malformed lines and corrupt files are synthetic."""

import datetime
from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cutline import CLASSIFIER, SEARCH, read_models, read_run_table, score
from cutline.cli import FAILED, NOT_CONVERGED, SUCCESS, main
from cutline.jobs.model_tables import retrain_by_month
from cutline.jobs.saved_states import advance_searches, report_errors, update_weights
from cutline.jobs.search import search_text
from cutline.jobs.train import train_from_text
from cutline.passes.blocks import SampleBlocks
from cutline.passes.cache import CachedSamples
from cutline.plans import evaluation, preparation, saved_states, scoring, searching
from cutline.sources.tables import read_table
from cutline.sources.versioned import VersionedTable
from tests import by_hand
from tests.by_hand import AGE_ROWS, XOR_ROWS, SEPARABLE_ROWS
from tests.support import (
    assert_same_rows,
    count_calls,
    failing_write,
    make_labelled_df,
    write_text_folder,
)

UNINTERRUPTED_HISTORY = by_hand.train(SEPARABLE_ROWS, CLASSIFIER)
STRICT_SEARCH_CONFIG = replace(SEARCH, tol=0.1)


def read_csv_floats(path):
    (line,) = path.read_text().splitlines()
    return [float(field) for field in line.split(",")]


def collect_round_history(status):
    return sorted(status.run.history.select("round_no", "mse", "weights").collect())


def folders(tmp_path, rows):
    return (
        write_text_folder(tmp_path / "data", rows),
        str(tmp_path / "weights"),
        str(tmp_path / "out"),
    )


def states_folder(tmp_path, **files):
    """Write state files and return their root; ``weights_1`` maps to ``states/1/weights.txt``."""
    for name, content in files.items():
        kind, state_id = name.split("_")
        (tmp_path / "states" / state_id).mkdir(parents=True, exist_ok=True)
        (tmp_path / "states" / state_id / f"{kind}.txt").write_text(content)
    return tmp_path / "states"


def test_training_writes_weights_and_error(spark, tmp_path):
    status = train_from_text(spark, *folders(tmp_path, SEPARABLE_ROWS))
    assert status.converged and collect_round_history(status) == UNINTERRUPTED_HISTORY
    assert (
        read_csv_floats(tmp_path / "weights" / "weights.txt")
        == UNINTERRUPTED_HISTORY[-1][2]
    )
    assert read_csv_floats(tmp_path / "out" / "error.txt") == [0]


@pytest.mark.parametrize(
    "text, start", [("", [0.0] * 3), ("2,-1,0.5,\n9,9,9", [2.0, -1.0, 0.5])]
)
def test_training_initializes_from_weights_file(spark, tmp_path, text, start):
    (tmp_path / "weights").mkdir()
    (tmp_path / "weights" / "weights.txt").write_text(text)
    status = train_from_text(spark, *folders(tmp_path, SEPARABLE_ROWS))
    assert collect_round_history(status) == by_hand.train(
        SEPARABLE_ROWS, CLASSIFIER, start
    )


def test_training_rejects_invalid_weights_file(spark, tmp_path):
    (tmp_path / "weights").mkdir()
    (tmp_path / "weights" / "weights.txt").write_text("1;1;1")
    with pytest.raises(ValueError, match="weights.txt"):
        train_from_text(spark, *folders(tmp_path, SEPARABLE_ROWS))


def test_malformed_lines_fail_fast_or_are_dropped_and_counted(spark, tmp_path):
    paths = folders(tmp_path, [*SEPARABLE_ROWS, "x0,x1,x2,y", ""])
    with pytest.raises(SparkRuntimeException, match="Malformed line"):
        train_from_text(spark, *paths)
    assert not (tmp_path / "weights" / "weights.txt").exists()
    status = train_from_text(spark, *paths, on_malformed="drop")
    assert (
        collect_round_history(status) == UNINTERRUPTED_HISTORY
        and status.run.models.first().skipped == 2
    )


def test_paused_run_resumes_and_finished_run_is_not_recomputed(
    spark, tmp_path, monkeypatch
):
    paths = folders(tmp_path, SEPARABLE_ROWS)
    paused = train_from_text(spark, *paths, max_new_rounds=2)
    assert not paused.finished and not (tmp_path / "out").exists()
    assert (
        read_csv_floats(tmp_path / "weights" / "weights.txt")
        == UNINTERRUPTED_HISTORY[1][2]
    )
    assert (
        collect_round_history(train_from_text(spark, *paths)) == UNINTERRUPTED_HISTORY
    )
    reads = count_calls(monkeypatch, CachedSamples, "__enter__")
    rerun = train_from_text(spark, *paths)
    assert (
        rerun.converged
        and collect_round_history(rerun) == UNINTERRUPTED_HISTORY
        and not reads
    )


@pytest.mark.parametrize(
    "file, after",
    [
        ("round-", 0),
        ("round-", 2),
        ("weights.txt", 1),
        ("weights.txt", 3),
        ("error.txt", 0),
    ],
)
def test_training_recovers_from_failed_write(spark, tmp_path, file, after):
    paths = folders(tmp_path, SEPARABLE_ROWS)
    with failing_write(file, after):
        train_from_text(spark, *paths)
    (run_dir,) = (tmp_path / "weights" / "runs").iterdir()
    (run_dir / ".draft-of-a-round").write_bytes(b"PAR1 and no more")
    assert (
        collect_round_history(train_from_text(spark, *paths)) == UNINTERRUPTED_HISTORY
    )
    assert (
        read_csv_floats(tmp_path / "weights" / "weights.txt")
        == UNINTERRUPTED_HISTORY[-1][2]
    )
    assert read_csv_floats(tmp_path / "out" / "error.txt") == [0]


def test_new_run_warm_starts_from_weights_file_and_rejects_existing_output(
    spark, tmp_path
):
    _, weights_dir, output_dir = paths = folders(tmp_path, SEPARABLE_ROWS)
    train_from_text(spark, *paths)
    flipped = [(*row[:-1], 1 - row[-1]) for row in SEPARABLE_ROWS]
    new_data_dir = write_text_folder(tmp_path / "new", flipped)
    with pytest.raises(FileExistsError):
        train_from_text(spark, new_data_dir, weights_dir, output_dir)
    expected = by_hand.train(flipped, CLASSIFIER, UNINTERRUPTED_HISTORY[-1][2])
    assert (
        collect_round_history(
            train_from_text(spark, new_data_dir, weights_dir, f"{output_dir}-2")
        )
        == expected
    )
    train_from_text(spark, *paths)
    assert read_csv_floats(tmp_path / "weights" / "weights.txt") == expected[-1][2]


@pytest.mark.parametrize(
    "rows",
    [XOR_ROWS, [(*row[:-1], 1 - row[-1]) for row in SEPARABLE_ROWS]],
    ids=["another size", "the same size"],
)
def test_overwritten_input_invalidates_finished_run(spark, tmp_path, rows):
    paths = folders(tmp_path, SEPARABLE_ROWS)
    schedule = replace(CLASSIFIER, max_rounds=4)
    assert train_from_text(spark, *paths, schedule=schedule).converged
    write_text_folder(tmp_path / "data", rows)
    with pytest.raises(FileExistsError):
        train_from_text(spark, *paths, schedule=schedule)
    (tmp_path / "out" / "error.txt").unlink()
    status = train_from_text(spark, *paths, schedule=schedule)
    assert collect_round_history(status) == by_hand.train(
        rows, schedule, UNINTERRUPTED_HISTORY[-1][2]
    )


def test_paused_search_restarts_when_input_is_overwritten(spark, tmp_path):
    paths = folders(tmp_path, AGE_ROWS)
    search_text(spark, *paths, schedule=STRICT_SEARCH_CONFIG, max_new_rounds=1)
    write_text_folder(tmp_path / "data", AGE_ROWS[:3])
    history = search_text(spark, *paths, schedule=STRICT_SEARCH_CONFIG).run.history
    assert history.select("n").distinct().collect() == [(3,)]


def test_search_writes_result_only_after_all_cutoffs_finish(
    spark, tmp_path, monkeypatch
):
    paths = folders(tmp_path, AGE_ROWS)
    assert not search_text(
        spark, *paths, schedule=STRICT_SEARCH_CONFIG, max_new_rounds=1
    ).finished
    with failing_write("round-", after=1):
        search_text(spark, *paths, schedule=STRICT_SEARCH_CONFIG)
    assert (
        not (tmp_path / "out").exists()
        and not (tmp_path / "weights" / "cutoff.txt").exists()
    )
    passes = count_calls(monkeypatch, SampleBlocks, "totals")
    status = search_text(spark, *paths, schedule=STRICT_SEARCH_CONFIG)
    assert status.finished and len(passes) == 2
    assert collect_round_history(status) == sorted(
        round_result
        for cutoff in range(46)
        for round_result in by_hand.train(
            by_hand.with_cutoff_labels(AGE_ROWS, 2, cutoff), STRICT_SEARCH_CONFIG
        )
    )
    assert dict(status.run.models.select("cutoff", "best_mse").collect()) == {
        cutoff: by_hand.lowest_error(AGE_ROWS, 2, cutoff, STRICT_SEARCH_CONFIG)
        for cutoff in range(46)
    }
    assert (tmp_path / "weights" / "cutoff.txt").read_text() == "9\n"
    assert read_run_table(spark, paths[2], "errors").count() == 46


def test_search_overwrites_previous_result(spark, tmp_path):
    paths = folders(tmp_path, AGE_ROWS)
    search_text(spark, *paths, schedule=STRICT_SEARCH_CONFIG)
    search_text(spark, *paths)
    (best,) = read_models(spark, paths[2], 7, "best").collect()
    assert (
        best.cutoff == 41
        and read_csv_floats(tmp_path / "weights" / "weights.txt") == best.weights
    )


def test_search_rerun_rereads_input(spark, tmp_path):
    paths = folders(tmp_path, AGE_ROWS)
    search_text(spark, *paths)
    write_text_folder(
        tmp_path / "data", [[abs(value) for value in row] for row in AGE_ROWS]
    )
    search_text(spark, *paths)
    assert read_run_table(spark, paths[2], "best").first().cutoff == 0


def test_paused_search_restarts_when_input_files_are_added(spark, tmp_path):
    paths = folders(tmp_path, AGE_ROWS)
    search_text(spark, *paths, schedule=STRICT_SEARCH_CONFIG, max_new_rounds=1)
    write_text_folder(tmp_path / "data", AGE_ROWS, AGE_ROWS[:2])
    history = search_text(spark, *paths, schedule=STRICT_SEARCH_CONFIG).run.history
    assert history.select("n").distinct().collect() == [(7,)]


@pytest.mark.parametrize("file", ["cutoff.txt", "_versions"])
def test_retry_after_failed_result_write_does_not_repeat_search(
    spark, tmp_path, monkeypatch, file
):
    paths = folders(tmp_path, AGE_ROWS)
    with failing_write(file):
        search_text(spark, *paths)
    reads = count_calls(monkeypatch, CachedSamples, "__enter__")
    assert search_text(spark, *paths).finished and not reads
    assert read_run_table(spark, paths[2], "best").first().cutoff == 41
    assert (tmp_path / "weights" / "cutoff.txt").read_text() == "41\n"


def test_update_weights_is_idempotent_per_update_id(spark, tmp_path):
    data_dir = write_text_folder(tmp_path / "data", SEPARABLE_ROWS)
    states_dir = states_folder(
        tmp_path, weights_1="1,1,1,", weights_2="1,1,1", weights_3="1;1;1"
    )
    with failing_write("weights.txt", after=1):
        update_weights(spark, data_dir, str(states_dir), "monday")
    for update_id, rounds in (
        ("monday", 1),
        ("monday", 1),
        ("tuesday", 2),
        ("monday", 2),
    ):
        assert update_weights(spark, data_dir, str(states_dir), update_id).count() == 2
        for state_id in ("1", "2"):
            assert (
                read_csv_floats(states_dir / state_id / "weights.txt")
                == UNINTERRUPTED_HISTORY[rounds - 1][2]
            )
    assert (states_dir / "3" / "weights.txt").read_text() == "1;1;1"


def test_report_errors_does_not_modify_weights(spark, tmp_path):
    data_dir = write_text_folder(tmp_path / "data", [*SEPARABLE_ROWS, "junk"])
    output_dir = str(tmp_path / "out")
    states_dir = states_folder(tmp_path, weights_1="1,1,1,", weights_2="0.6,1.25,-0.35")
    with pytest.raises(SparkRuntimeException, match="junk"):
        report_errors(spark, data_dir, str(states_dir), output_dir)
    report_errors(spark, data_dir, str(states_dir), output_dir, on_malformed="drop")
    stored = VersionedTable(spark, output_dir).read().collect()
    assert sorted(stored) == [(1, 6, 3, 0.5, False), (2, 6, 0, 0, True)]
    assert (states_dir / "1" / "weights.txt").read_text() == "1,1,1,"


def test_saved_error_is_overwritten_only_by_lower_error(spark, tmp_path):
    initial_weights = "1,1,1,1,1,1,1"
    data_dir = write_text_folder(tmp_path / "data", AGE_ROWS)
    states_dir = states_folder(
        tmp_path,
        **{"weights_1": initial_weights, "cutoff_1": "9", "error_1": "1"},
        **{"weights_2": initial_weights, "cutoff_2": "9", "error_2": "2.5e-1"},
        **{"weights_3": initial_weights, "cutoff_3": "9.5", "error_3": "1"},
    )
    ((_, mse, weights),) = by_hand.train(
        by_hand.with_cutoff_labels(AGE_ROWS, 2, 9), SEARCH
    )
    for _ in range(2):
        assert advance_searches(spark, [data_dir], str(states_dir), "once").count() == 2
        assert [
            read_csv_floats(states_dir / state_id / "weights.txt") for state_id in "12"
        ] == [weights] * 2
    assert read_csv_floats(states_dir / "1" / "error.txt") == [mse]
    assert (states_dir / "2" / "error.txt").read_text() == "2.5e-1"
    assert (states_dir / "3" / "weights.txt").read_text() == initial_weights


def test_monthly_rerun_overwrites_only_that_month(spark, tmp_path):
    def make_month_df(month, rows):
        return make_labelled_df(spark, rows).withColumn(
            "at", F.lit(datetime.date(2025, month, 15))
        )

    flipped = [(*row[:-1], 1 - row[-1]) for row in SEPARABLE_ROWS]
    retrain_by_month(
        make_month_df(1, SEPARABLE_ROWS).union(make_month_df(3, SEPARABLE_ROWS)),
        "at",
        3,
        str(tmp_path),
    )
    models = retrain_by_month(make_month_df(3, flipped), "at", 3, str(tmp_path))
    assert sorted(
        models.select(F.month("month_start"), "mse_before", "weights").collect()
    ) == [
        (1, 0.5, UNINTERRUPTED_HISTORY[-1][2]),
        (
            3,
            1.0,
            by_hand.train(flipped, CLASSIFIER, UNINTERRUPTED_HISTORY[-1][2])[-1][2],
        ),
    ]


@pytest.mark.parametrize(
    "plan",
    [
        scoring.predict_samples,
        evaluation.step_stored_models,
        evaluation.evaluate_with_reported_labels,
    ],
)
def test_plan_is_idempotent(spark, awkward_tables, tmp_path, plan):
    first_result = plan(spark, awkward_tables, str(tmp_path)).collect()
    assert_same_rows(plan(spark, awkward_tables, str(tmp_path)).collect(), first_result)


def test_store_search_run_rejects_existing_output(spark, small_tables, tmp_path):
    searching.store_search_run(spark, small_tables, str(tmp_path))
    with pytest.raises(FileExistsError):
        searching.store_search_run(spark, small_tables, str(tmp_path))


def test_every_sample_is_stored_as_valid_or_quarantined(
    spark, awkward_tables, tmp_path
):
    preparation.validate_samples(spark, awkward_tables, str(tmp_path))
    valid, quarantine = (
        read_run_table(spark, str(tmp_path), t) for t in ("valid", "quarantine")
    )
    assert quarantine.where("verdict = 'valid'").isEmpty()
    assert_same_rows(
        valid.unionByName(quarantine.drop("verdict")).collect(),
        read_table(spark, awkward_tables, "samples").collect(),
    )
    with pytest.raises(Exception, match="Invalid sample"):
        preparation.validate_samples(spark, awkward_tables, on_malformed="fail")


def test_strict_read_of_rejected_files_reports_malformed_line(spark, small_tables):
    with pytest.raises(SparkRuntimeException) as exc_info:
        preparation.read_files_strict(spark, small_tables, accepted=False).count()
    malformed = preparation.quarantine_malformed_lines(spark, small_tables).collect()
    locations = (
        f"/{row.file_name}, line {row.line_no}: '{row.line}'" for row in malformed
    )
    assert any(location in str(exc_info.value) for location in locations)


def test_saved_states_load_as_models_for_scoring(spark, small_tables, tmp_path):
    states = saved_states.read_saved_states(spark, small_tables, str(tmp_path))
    for trainer, samples in (
        ("single", SEPARABLE_ROWS),
        ("sweep", by_hand.with_cutoff_labels(AGE_ROWS, 2, 9)),
    ):
        dim = len(samples[0]) - 1
        valid_states = states.where(f"usable and trainer = '{trainer}'")
        models = read_models(spark, str(tmp_path), dim, trainer)
        scored = score(make_labelled_df(spark, samples), models, dim)
        assert scored.count() == len(samples) * valid_states.count() > 0


def test_unusable_states_are_reported(spark, small_tables, tmp_path):
    trained = saved_states.train_from_saved_weights(spark, small_tables, str(tmp_path))
    single_states = read_table(spark, small_tables, "saved_states").where(
        "trainer = 'single'"
    )
    assert read_models(spark, str(tmp_path), 3).count() == trained.count()
    unusable = read_run_table(spark, str(tmp_path), "unusable")
    assert not unusable.where("trainer <> 'single'").isEmpty()
    assert_same_rows(
        unusable.where("trainer = 'single'").select("state_id").collect(),
        single_states.select("state_id").subtract(trained.select("state_id")).collect(),
    )


def test_exit_code_reflects_training_outcome(spark, tmp_path):
    assert main(["train", *folders(tmp_path / "good", SEPARABLE_ROWS)]) == SUCCESS
    assert (
        main(["train", *folders(tmp_path, XOR_ROWS), "--max-rounds", "3"])
        == NOT_CONVERGED
    )
    assert (tmp_path / "weights" / "weights.txt").exists() and not (
        tmp_path / "out"
    ).exists()
    assert main(["train", *folders(tmp_path / "bad", ["junk"])]) == FAILED
    with pytest.raises(SystemExit) as exc_info:
        main(["train", "only-one-folder"])
    assert exc_info.value.code == FAILED


def test_search_and_classify_commands(spark, tmp_path):
    first_data_dir, weights_dir, output_dir = folders(tmp_path, AGE_ROWS[:2])
    data_dirs = [first_data_dir, write_text_folder(tmp_path / "more", AGE_ROWS[2:])]
    assert (
        main(["search", *data_dirs, weights_dir, output_dir, "--tol", "0.1"]) == SUCCESS
    )
    assert (
        main(["classify", *data_dirs, weights_dir, f"{output_dir}-classes"]) == SUCCESS
    )
    predictions = VersionedTable(spark, f"{output_dir}-classes").read().collect()
    assert sorted(row.features[2] for row in predictions if row.prediction) == [
        17,
        26,
        40,
    ]


def test_saved_state_commands(spark, tmp_path, capsys):
    data_dir = write_text_folder(tmp_path / "data", SEPARABLE_ROWS)
    states_dir = str(
        states_folder(tmp_path, weights_7="1,1,1", cutoff_7="2", error_7="1")
    )
    assert main(["update", data_dir, states_dir, "first"]) == SUCCESS
    assert main(["error", data_dir, states_dir, str(tmp_path / "out")]) == SUCCESS
    assert "0.3333" in capsys.readouterr().out
    assert main(["advance", data_dir, states_dir, "second", "--dim", "3"]) == SUCCESS
    assert read_csv_floats(tmp_path / "states" / "7" / "error.txt") < [1]


def test_listing_and_running_plans(spark, small_tables, tmp_path, capsys):
    assert main(["plans"]) == SUCCESS
    assert "predict_samples" in capsys.readouterr().out
    output_dir = str(tmp_path / "out")
    save_dir = str(tmp_path / "saved")
    options = ["--output", output_dir, "--save", save_dir]
    assert main(["run", "predict_samples", small_tables, *options]) == SUCCESS
    assert (
        spark.read.parquet(save_dir).count()
        == VersionedTable(spark, output_dir).read().count()
        > 0
    )
    assert (
        main(["run", "feature_health", small_tables, "--output", output_dir]) == FAILED
    )
