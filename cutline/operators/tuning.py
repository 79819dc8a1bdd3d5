"""Hyperparameter tuning and validation. All variants of a job share each pass over the data."""

from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutline.operators.gradients import evaluate
from cutline.operators.selection import best_error
from cutline.operators.training import (
    build_cutoff_candidates,
    train_to_final_round,
    compute_candidate_totals,
    sweep,
    train_in_waves,
)
from cutline.passes.blocks import SampleBlocks
from cutline.passes.candidates import Candidate, build_label_rules
from cutline.passes.totals import SSE, N, count_positives
from cutline.settings import AGE_CUTOFFS, CLASSIFIER, SEARCH, Schedule

ALL_FEATURES = -1


def compare_step_sizes(
    samples: DataFrame,
    dim: int,
    step_sizes: Sequence[float],
    schedule: Schedule = CLASSIFIER,
) -> DataFrame:
    """Return the final history row and ``step_size`` per step size, with model IDs starting at 1.

    ``is_best`` flags the lowest final MSE. Ties are broken by fewest rounds, then lowest model ID.
    """
    candidates = [
        Candidate(index, np.ones(dim), step_size=size)
        for index, size in enumerate(step_sizes, 1)
    ]
    with SampleBlocks(samples, dim) as blocks:
        results = train_to_final_round(blocks, candidates, schedule)
    sort_keys = [(column, "ascending") for column in ("mse", "round_no", "model_id")]
    best_model_id = results.sort_by(sort_keys)["model_id"][0].as_py()
    results = results.append_column("step_size", pa.array(step_sizes, pa.float64()))
    results_df = samples.sparkSession.createDataFrame(results)
    return results_df.withColumn("is_best", F.col("model_id") == best_model_id)


def ablate_features(
    samples: DataFrame, dim: int, schedule: Schedule = CLASSIFIER
) -> DataFrame:
    """Train one model per excluded feature, plus a baseline with all features (``left_out`` = -1).

    Returns ``n``, ``rounds``, ``best_mse``, ``last_mse`` and ``converged`` per model. A feature is
    excluded by fixing its weight at 0, so feature values must be finite.
    """
    candidates = []
    for excluded_index in range(ALL_FEATURES, dim):
        mask = 1.0 * (np.arange(dim) != excluded_index)
        candidates.append(
            Candidate(excluded_index, mask, step_size=mask * schedule.step_size)
        )
    with SampleBlocks(samples, dim) as blocks:
        history = train_in_waves(blocks, [candidates], schedule).history
    return history.groupBy(F.col("model_id").cast("int").alias("left_out")).agg(
        F.max("n").alias("n"),
        F.max("round_no").alias("rounds"),
        F.min("mse").alias("best_mse"),
        F.max_by("mse", "round_no").alias("last_mse"),
        F.bool_or("converged").alias("converged"),
    )


def cross_validate(
    samples: DataFrame,
    dim: int,
    key: str | Column,
    folds: int = 5,
    schedule: Schedule = CLASSIFIER,
) -> DataFrame:
    """Run k-fold cross-validation, evaluating each model's final weights on its held-out fold.

    A row's ``fold`` is its integer ``key`` modulo ``folds``, so duplicates share a fold. Returns
    ``n_train``, ``n_test``, ``rounds``, ``train_mse`` and ``test_mse`` for each fold with a
    non-empty training set.
    """
    with SampleBlocks(samples, dim, part=F.pmod(key, folds)) as blocks:
        trainable_folds = [
            fold for fold in range(folds) if blocks.counts.get(fold, 0) < blocks.n
        ]
        candidates = [
            Candidate(fold, np.ones(dim), held_out=fold) for fold in trainable_folds
        ]
        trained_models = train_to_final_round(blocks, candidates, schedule)
        final_weights = zip(trainable_folds, trained_models["weights"].to_pylist())
        test_totals = compute_candidate_totals(
            blocks, [Candidate(fold, w, part=fold) for fold, w in final_weights]
        )
    results = trained_models.append_column(
        "n_test", pa.array(test_totals[:, N].astype(np.int64))
    )
    results = results.append_column("test_sse", pa.array(test_totals[:, SSE]))
    return samples.sparkSession.createDataFrame(results).select(
        F.col("model_id").cast("int").alias("fold"),
        F.col("n").alias("n_train"),
        "n_test",
        F.col("round_no").alias("rounds"),
        F.col("mse").alias("train_mse"),
        F.try_divide("test_sse", "n_test").alias("test_mse"),
    )


def sweep_with_holdout(
    train_df: DataFrame,
    test_df: DataFrame,
    dim: int,
    source: str | Column,
    cutoffs: Iterable[float] = AGE_CUTOFFS,
    schedule: Schedule = SEARCH,
) -> DataFrame:
    """Search cutoffs on ``train_df`` and evaluate each cutoff's best round on ``test_df``.

    Returns ``n_train``, ``n_test``, ``best_mse`` and ``test_mse`` per ``cutoff``.
    """
    best_rounds = best_error(
        sweep(train_df, dim, source, cutoffs, schedule=schedule).history
    )
    test_metrics = evaluate(test_df, best_rounds, dim, schedule.tol, source).select(
        "model_id", F.col("n").alias("n_test"), F.col("mse").alias("test_mse")
    )
    return best_rounds.join(test_metrics, "model_id", "left").select(
        "cutoff",
        F.col("n").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).alias("n_test"),
        "best_mse",
        "test_mse",
    )


def sweep_against_baseline(
    samples: DataFrame,
    dim: int,
    source: str | Column,
    cutoffs: Iterable[float] = AGE_CUTOFFS,
    schedule: Schedule = SEARCH,
) -> DataFrame:
    """Search cutoffs and compare each cutoff's best round with a majority-class baseline.

    Returns the rows of ``best_error`` with ``baseline_mse`` and ``lift``, the absolute reduction in
    error rate from the baseline. A cutoff with highly imbalanced classes has a low error but no
    lift.
    """
    candidates = build_cutoff_candidates(cutoffs, np.ones(dim))
    with SampleBlocks(samples, dim, source) as blocks:
        history = train_in_waves(blocks, [candidates], schedule).history
        counts = blocks.add_up(partial(count_positives, build_label_rules(candidates)))
    positives = F.get(F.lit(counts[:, 0]), F.col("model_id").cast("int"))
    return (
        best_error(history)
        .withColumn(
            "baseline_mse", F.least(positives, F.col("n") - positives) / F.col("n")
        )
        .withColumn("lift", F.col("baseline_mse") - F.col("best_mse"))
    )
