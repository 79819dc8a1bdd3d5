"""Full-batch training of one classifier, or of several that share each pass over the data.

Updates use the batch perceptron rule: residuals come from the 0/1 prediction rather than the
probability, and the gradient is summed rather than averaged. Each round scans the cached samples
once regardless of the number of models, and each task emits only a few partial sums per model.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutline.functions.vectors import MAX_UNROLLED_DIM
from cutline.operators.models import validate_models
from cutline.operators.selection import best_error, select_best
from cutline.operators.waves import create_single_partition_df, iter_chunks
from cutline.passes.blocks import SampleBlocks
from cutline.passes.cache import CachedSamples
from cutline.passes.candidates import (
    Candidate,
    build_label_rules,
    stack_initial_weights,
)
from cutline.passes.columns import SampleColumns
from cutline.passes.descent import HISTORY_SCHEMA, run_gradient_descent
from cutline.settings import AGE_CUTOFFS, CLASSIFIER, SEARCH, Schedule
from cutline.sources.workspace import union_incrementally

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A training run. ``history`` has one row per model and round; see ``HISTORY_SCHEMA``."""

    history: DataFrame
    searched: bool = False

    @property
    def models(self) -> DataFrame:
        """A models table with each model's final history row, whether or not it converged."""
        return self.history.where(F.col("finished"))

    @property
    def best(self) -> DataFrame:
        """The best model of a cutoff search (``searched``), with the weights of its best round."""
        return select_best(best_error(self.history))


def fit(
    samples: DataFrame,
    dim: int,
    init: Sequence[float] | DataFrame | None = None,
    schedule: Schedule = CLASSIFIER,
    on_probability: bool = False,
) -> Run:
    """Train on the ``label`` column until convergence or the maximum number of rounds.

    ``init`` is either the initial weights (all ones by default) or a models table whose models
    resume training independently. ``on_probability`` computes residuals from probabilities instead
    of predictions, giving logistic regression. Raises ``NoSamplesError`` if no sample is valid.
    """
    if isinstance(init, DataFrame):
        cache = SampleBlocks(samples, dim)
        candidate_chunks = _iter_stored_candidates(init.drop("cutoff"), dim)
    else:
        cache = cache_for_one_model(samples, dim)
        candidate_chunks = [[Candidate(0, get_initial_weights(init, dim))]]
    with cache:
        return train_in_waves(cache, candidate_chunks, schedule, on_probability)


def sweep(
    samples: DataFrame,
    dim: int,
    source: str | Column,
    cutoffs: Iterable[float] = AGE_CUTOFFS,
    init: Sequence[float] | DataFrame | None = None,
    schedule: Schedule = SEARCH,
) -> Run:
    """Train one model per cutoff to predict ``source >= cutoff``. Models stop independently.

    Each model's ID is the index of its cutoff. If ``init`` is a models table, its models resume
    with their stored cutoffs instead. ``source`` may be any column, though using a feature causes
    label leakage. Raises ``NoSamplesError`` if no sample is valid.
    """
    if isinstance(init, DataFrame):
        candidate_chunks = _iter_stored_candidates(
            init.where(F.col("cutoff").isNotNull()), dim
        )
    else:
        candidate_chunks = [
            build_cutoff_candidates(cutoffs, get_initial_weights(init, dim))
        ]
    with SampleBlocks(samples, dim, source) as blocks:
        return Run(
            train_in_waves(blocks, candidate_chunks, schedule).history, searched=True
        )


def cache_for_one_model(samples: DataFrame, dim: int) -> CachedSamples:
    """Create the cache for a single label model: SQL columns, or blocks if ``dim`` is too large."""
    return (
        SampleColumns(samples, dim)
        if dim <= MAX_UNROLLED_DIM
        else SampleBlocks(samples, dim)
    )


def train_in_waves(
    cache: CachedSamples,
    candidate_chunks: Iterable[Sequence[Candidate]],
    schedule: Schedule,
    on_probability: bool = False,
) -> Run:
    """Train each chunk of candidates on the same cached samples and return one combined run."""
    cache.require_rows()
    histories = (
        concat_history(
            train_rounds(cache, candidates, schedule, on_probability=on_probability)
        )
        for candidates in candidate_chunks
    )
    return Run(
        union_incrementally(
            create_single_partition_df(cache.spark, history) for history in histories
        )
    )


def train_rounds(
    cache: CachedSamples,
    candidates: Sequence[Candidate],
    schedule: Schedule,
    first_round: int = 1,
    on_probability: bool = False,
) -> Iterator[pa.Table]:
    """Train the candidates, yielding each round's history rows before the next round starts."""
    if not candidates:
        return
    cache.require_rows()
    weights = stack_initial_weights(candidates, cache.dim)
    rules = build_label_rules(candidates)
    step_sizes = np.empty_like(weights)
    for row, candidate in zip(step_sizes, candidates):
        row[:] = (
            schedule.step_size if candidate.step_size is None else candidate.step_size
        )

    def compute_totals(
        model_indices: np.ndarray, current_weights: np.ndarray
    ) -> np.ndarray:
        return cache.totals(rules[model_indices], current_weights, on_probability)

    for result in run_gradient_descent(
        compute_totals, weights, schedule, step_sizes, first_round
    ):
        active = [candidates[index] for index in result.slots]
        round_no = result.round_no[0]
        min_mse = result.mse.min()
        log.info(
            "Round %d: %d model(s), lowest error %.6g", round_no, len(active), min_mse
        )
        yield result.history([c.model_id for c in active], [c.cutoff for c in active])


def train_to_final_round(
    cache: CachedSamples, candidates: Sequence[Candidate], schedule: Schedule
) -> pa.Table:
    """Train the candidates and return each one's final history row, sorted by ``model_id``."""
    rounds = (
        rows.filter(rows["finished"])
        for rows in train_rounds(cache, candidates, schedule)
    )
    return concat_history(rounds).sort_by("model_id")


def concat_history(rounds: Iterable[pa.Table]) -> pa.Table:
    """Concatenate the history rows of zero or more rounds into one table."""
    return pa.concat_tables([HISTORY_SCHEMA.empty_table(), *rounds]).combine_chunks()


def compute_candidate_totals(
    cache: CachedSamples, candidates: Sequence[Candidate]
) -> np.ndarray:
    """Compute ``N``, ``SSE`` and ``GRADIENT`` at each candidate's weights in a single pass."""
    weights = stack_initial_weights(candidates, cache.dim)
    return cache.totals(build_label_rules(candidates), weights, on_probability=False)


def build_cutoff_candidates(
    cutoffs: Iterable[float], weights: Sequence[float]
) -> list[Candidate]:
    """Build one candidate per cutoff, with IDs starting at 0 and the same initial weights."""
    return [
        Candidate(index, weights, float(cutoff)) for index, cutoff in enumerate(cutoffs)
    ]


def get_initial_weights(init: Sequence[float] | None, dim: int) -> Sequence[float]:
    """Return the given initial weights, defaulting to all ones."""
    return [1.0] * dim if init is None else init


def _iter_stored_candidates(models: DataFrame, dim: int) -> Iterator[list[Candidate]]:
    for chunk in iter_chunks(validate_models(models, dim), dim):
        yield [
            Candidate(model.model_id, model.weights, model.cutoff) for model in chunk
        ]
