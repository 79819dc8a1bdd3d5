import math
import random
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cutline import (
    CLASSIFIER,
    SEARCH,
    NoSamplesError,
    Schedule,
    best_error,
    fit,
    fit_groups,
    read_models,
    select_best,
    sweep,
    sweep_groups,
    write_run,
)
from cutline.functions import batches
from cutline.operators import grouped, training
from cutline.operators.tuning import cross_validate
from cutline.passes import blocks, cache
from cutline.passes.blocks import SampleBlocks
from cutline.passes.columns import SampleColumns
from tests import by_hand
from tests.by_hand import AGE_ROWS, XOR_ROWS, SEPARABLE_ROWS, SEPARABLE_ROUNDS
from tests.support import (
    assert_same_rows,
    count_calls,
    make_df,
    make_labelled_df,
    make_models_df,
    session_setting,
    make_unlabelled_df,
)

SHORT_RUN_CONFIG = replace(CLASSIFIER, max_rounds=6)
STRICT_SEARCH_CONFIG = replace(SEARCH, tol=0.1)


def collect_round_history(history_df, *key_cols):
    return history_df.select(*key_cols, "round_no", "mse", "weights").collect()


def search(spark, rows, **options):
    return sweep(make_unlabelled_df(spark, rows), 7, F.get("features", 2), **options)


@pytest.fixture(params=[SampleColumns, SampleBlocks], ids=["sql", "matrices"])
def layout(request, monkeypatch):
    """Run single-model training with each sample layout: SQL columns and matrix blocks."""
    if request.param is SampleBlocks:
        monkeypatch.setattr(training, "MAX_UNROLLED_DIM", 0)
    return request.param


def test_fit_converges_on_separable_data(spark, layout):
    run = fit(make_labelled_df(spark, SEPARABLE_ROWS), 3)
    assert_same_rows(
        run.history.select("round_no", "sse", "weights").collect(), SEPARABLE_ROUNDS
    )
    assert run.models.select("round_no", "n", "converged").collect() == [(4, 6, True)]


def test_fit_stops_at_max_rounds_on_xor_data(spark):
    history = fit(
        make_labelled_df(spark, XOR_ROWS), 3, schedule=SHORT_RUN_CONFIG
    ).history.collect()
    assert [row.finished for row in history] == [False] * 5 + [True]
    assert all(row.mse >= 0.25 and not row.converged for row in history)


def test_fit_runs_one_round_with_optimal_initial_weights(spark):
    _, _, weights = SEPARABLE_ROUNDS[-1]
    assert collect_round_history(
        fit(make_labelled_df(spark, SEPARABLE_ROWS), 3, init=weights).history
    ) == [(1, 0, weights)]


@pytest.mark.parametrize("task_cells", [1, 10**6], ids=["a task each", "shared tasks"])
@pytest.mark.parametrize("partitions", [1, 5, 3 * blocks.MAX_PARTIALS])
def test_fit_is_independent_of_partitioning(
    spark, monkeypatch, layout, partitions, task_cells
):
    monkeypatch.setattr(cache, "_TASK_CELLS", task_cells)
    rows = by_hand.make_noisy_rows(random.Random(2), 400)
    run = fit(
        make_labelled_df(spark, rows).repartition(partitions),
        3,
        schedule=SHORT_RUN_CONFIG,
    )
    assert collect_round_history(run.history) == by_hand.train(rows, SHORT_RUN_CONFIG)


@pytest.mark.parametrize("hold_back", ["false", "true"])
def test_fit_handles_multiple_blocks_per_partition(spark, monkeypatch, hold_back):
    monkeypatch.setattr(blocks, "_BLOCK_CELLS", 80)
    rows = by_hand.make_noisy_rows(random.Random(2), 400)
    with (
        session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7),
        session_setting(spark, batches.BUFFER_OUTPUT, hold_back),
    ):
        run = fit(
            make_labelled_df(spark, rows).repartition(2),
            3,
            make_models_df(spark, [1.0] * 3),
            SHORT_RUN_CONFIG,
        )
    assert collect_round_history(run.history) == by_hand.train(rows, SHORT_RUN_CONFIG)


def test_features_keep_double_precision(spark, layout):
    rows = [(1.0, 0.1, 0.0), (1.0, -(2.0**24) - 1, 1.0)]
    run = fit(make_labelled_df(spark, rows), 2, schedule=SHORT_RUN_CONFIG)
    assert collect_round_history(run.history) == by_hand.train(rows, SHORT_RUN_CONFIG)


def test_fit_makes_one_pass_per_round(spark, monkeypatch, layout):
    totals_calls = count_calls(monkeypatch, layout, "totals")
    fit(make_labelled_df(spark, SEPARABLE_ROWS), 3)
    assert len(totals_calls) == len(SEPARABLE_ROUNDS) + 1


def test_sweep_makes_four_passes_regardless_of_cutoff_count(spark, monkeypatch):
    totals_calls = count_calls(monkeypatch, SampleBlocks, "totals")
    search(
        spark,
        AGE_ROWS,
        cutoffs=[i / 10 for i in range(460)],
        schedule=STRICT_SEARCH_CONFIG,
    )
    assert len(totals_calls) == 4


def test_nan_weight_skips_remaining_passes(spark, monkeypatch, layout):
    totals_calls = count_calls(monkeypatch, layout, "totals")
    initial_weights = [1.5, math.nan, -0.5]
    history_df = fit(
        make_labelled_df(spark, SEPARABLE_ROWS), 3, init=initial_weights
    ).history
    assert_same_rows(
        collect_round_history(history_df),
        by_hand.train(SEPARABLE_ROWS, CLASSIFIER, initial_weights),
    )
    assert len(totals_calls) == 1


def test_fit_reads_source_once_and_releases_cache(spark, layout):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for batch in record_batches:
            rows_read.add(len(batch))
            yield batch

    samples_df = make_labelled_df(spark, SEPARABLE_ROWS)
    fit(samples_df.mapInArrow(count_rows, samples_df.schema), 3)
    assert rows_read.value == len(SEPARABLE_ROWS)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_evicted_partitions_are_recomputed(spark, monkeypatch, layout):
    original_totals = layout.totals

    def evict_cache_and_compute_totals(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_totals(*args)

    monkeypatch.setattr(layout, "totals", evict_cache_and_compute_totals)
    history_df = fit(make_labelled_df(spark, SEPARABLE_ROWS).repartition(3), 3).history
    assert collect_round_history(history_df) == by_hand.train(
        SEPARABLE_ROWS, CLASSIFIER
    )


def test_resumed_run_matches_uninterrupted_run(spark, tmp_path):
    samples_df = make_labelled_df(spark, SEPARABLE_ROWS)
    write_run(
        fit(samples_df, 3, schedule=replace(CLASSIFIER, max_rounds=1)), str(tmp_path)
    )
    resumed_run = fit(samples_df, 3, init=read_models(spark, str(tmp_path), 3))
    remaining_rounds = by_hand.train(SEPARABLE_ROWS, CLASSIFIER)[1:]
    assert collect_round_history(resumed_run.history) == [
        (round_no - 1, *rest) for round_no, *rest in remaining_rounds
    ]


def test_fit_trains_models_in_multiple_batches(spark, tiny_waves):
    initial_weights = [[1.0, i - 4.0, 2.0] for i in range(9)]
    run = fit(
        make_labelled_df(spark, SEPARABLE_ROWS),
        3,
        init=make_models_df(spark, *initial_weights),
        schedule=SHORT_RUN_CONFIG,
    )
    expected = [
        (i, *by_hand.train(SEPARABLE_ROWS, SHORT_RUN_CONFIG, w)[-1])
        for i, w in enumerate(initial_weights, 1)
    ]
    assert_same_rows(collect_round_history(run.models, "model_id"), expected)


def test_rejects_invalid_input(spark, layout):
    with pytest.raises(ValueError, match="Expected 3 starting weights"):
        fit(make_labelled_df(spark, SEPARABLE_ROWS), 3, init=[1.0, 1.0])
    with pytest.raises(PySparkException, match="validate the samples first"):
        fit(make_labelled_df(spark, [*SEPARABLE_ROWS, (1, 2, 0)]), 3)
    with pytest.raises(NoSamplesError):
        fit(make_labelled_df(spark, []), 3)
    with pytest.raises(NoSamplesError):
        search(spark, [])
    with pytest.raises(ValueError, match="max_rounds"):
        Schedule(0.1, 0.1, 0)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_sweep_matches_independent_fits(spark):
    expected = [
        (cutoff, *round_result)
        for cutoff in range(46)
        for round_result in by_hand.train(
            by_hand.with_cutoff_labels(AGE_ROWS, 2, cutoff), STRICT_SEARCH_CONFIG
        )
    ]
    run = search(spark, AGE_ROWS, schedule=STRICT_SEARCH_CONFIG)
    assert sorted(collect_round_history(run.history, "cutoff")) == expected


def test_sweep_breaks_ties_by_lowest_cutoff(spark):
    best = search(spark, AGE_ROWS, schedule=STRICT_SEARCH_CONFIG).best.first()
    assert (best.cutoff, best.best_mse, best.round_no, best.cutoffs_tried) == (
        9,
        0,
        2,
        46,
    )
    assert best.weights == pytest.approx([1.0, 2.6, 6.0, 0.7, 1.1, 0.9, -1.6])
    assert search(spark, AGE_ROWS).best.first().cutoff == 41


def test_best_error_can_select_non_final_round(spark):
    best = best_error(
        search(spark, AGE_ROWS, cutoffs=[30], schedule=STRICT_SEARCH_CONFIG).history
    ).first()
    assert (best.best_mse, best.round_no, best.rounds) == (0.2, 1, 3)


def test_sweep_selects_cutoff_zero_for_non_negative_features(spark):
    best = search(
        spark, [[abs(value) for value in row] for row in AGE_ROWS]
    ).best.first()
    assert (best.cutoff, best.best_mse) == (0, 0)


def test_sweep_selects_highest_cutoff_when_all_predictions_are_wrong(spark):
    best = search(spark, [[0.0] * 7], cutoffs=range(1, 46)).best.first()
    assert (best.cutoff, best.best_mse) == (45, 1)


def test_select_best_returns_no_rows_for_empty_history(spark):
    assert (
        select_best(best_error(search(spark, AGE_ROWS, cutoffs=[]).history)).collect()
        == []
    )


def test_cross_validation_with_all_rows_in_one_fold(spark):
    samples_df = make_labelled_df(spark, SEPARABLE_ROWS).withColumn("id", F.lit(-3))
    assert_same_rows(
        cross_validate(samples_df, 3, "id", folds=5).collect(),
        [(fold, 6, 0, 4, 0.0, None) for fold in (0, 1, 3, 4)],
    )


def make_groups_of_varying_size(dim):
    rng = random.Random(3)
    sizes = {"huge": 300, None: 40, "": 14, "exact": 7, "even": 7}
    sizes |= {f"g{i}": i for i in range(1, 12)}
    return {key: by_hand.make_noisy_rows(rng, size, dim) for key, size in sizes.items()}


def make_grouped_samples_df(spark, groups):
    rows = [
        (key, row[:-1], row[-1])
        for key, group_rows in groups.items()
        for row in group_rows
    ]
    random.Random(4).shuffle(rows)
    return make_df(spark, rows, "site string, features array<double>, label double")


@pytest.mark.parametrize(
    "max_group_cells", [0, 60, 10**6], ids=["all large", "mixed", "all small"]
)
def test_fit_groups_matches_independent_fits(spark, max_group_cells):
    groups = make_groups_of_varying_size(3)
    expected = [
        (key, *by_hand.train(rows, SHORT_RUN_CONFIG)[-1])
        for key, rows in groups.items()
    ]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        models_df = fit_groups(
            make_grouped_samples_df(spark, groups),
            "site",
            3,
            None,
            SHORT_RUN_CONFIG,
            max_group_cells,
        )
        assert_same_rows(collect_round_history(models_df, "site"), expected)


def test_skewed_group_among_many_small_groups_is_not_shuffled(spark, monkeypatch):
    rng = random.Random(5)
    groups = {f"s{i}": by_hand.make_noisy_rows(rng, 1 + i % 3) for i in range(200)}
    groups[None] = by_hand.make_noisy_rows(rng, 200)
    train_calls = count_calls(monkeypatch, grouped, "_train_within_tasks")
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        models_df = fit_groups(
            make_grouped_samples_df(spark, groups),
            "site",
            3,
            None,
            SHORT_RUN_CONFIG,
            60,
        )
        expected = [
            (key, *by_hand.train(rows, SHORT_RUN_CONFIG)[-1])
            for key, rows in groups.items()
        ]
        assert_same_rows(collect_round_history(models_df, "site"), expected)
    ((shuffled_df, _),) = train_calls
    assert shuffled_df.where("site is null").isEmpty()


def test_group_sizes_can_be_computed_from_superset_of_samples(spark):
    samples_df = make_grouped_samples_df(spark, {"kept": SEPARABLE_ROWS})
    superset_df = make_df(spark, [("kept",), ("all malformed",)] * 50, "site string")
    history_df = sweep_groups(
        samples_df, "site", 3, "label", [1], SHORT_RUN_CONFIG, 60, superset_df
    )
    expected = [
        ("kept", *round_result)
        for round_result in by_hand.train(SEPARABLE_ROWS, SHORT_RUN_CONFIG)
    ]
    assert_same_rows(collect_round_history(history_df, "site"), expected)


def test_fit_groups_trains_large_groups_in_multiple_batches(spark, tiny_waves):
    groups = make_groups_of_varying_size(3)
    models_df = fit_groups(
        make_grouped_samples_df(spark, groups),
        "site",
        3,
        None,
        SHORT_RUN_CONFIG,
        max_group_cells=15,
    )
    expected = [
        (key, *by_hand.train(rows, SHORT_RUN_CONFIG)[-1])
        for key, rows in groups.items()
    ]
    assert_same_rows(collect_round_history(models_df, "site"), expected)


@pytest.mark.parametrize(
    "max_group_cells", [0, 60, 10**6], ids=["all large", "mixed", "all small"]
)
def test_sweep_groups_matches_independent_sweeps(spark, max_group_cells):
    groups = make_groups_of_varying_size(3)
    cutoffs = [-2.0, 0.0, 2.5]
    expected = [
        (key, model_id, cutoff, *round_result)
        for key, rows in groups.items()
        for model_id, cutoff in enumerate(cutoffs)
        for round_result in by_hand.train(
            by_hand.with_cutoff_labels([row[:-1] for row in rows], 1, cutoff),
            STRICT_SEARCH_CONFIG,
        )
    ]
    samples_df = make_grouped_samples_df(spark, groups)
    source_col = F.get("features", 1)
    history_df = sweep_groups(
        samples_df,
        "site",
        3,
        source_col,
        cutoffs,
        STRICT_SEARCH_CONFIG,
        max_group_cells,
    )
    assert_same_rows(
        collect_round_history(history_df, "site", "model_id", "cutoff"), expected
    )
