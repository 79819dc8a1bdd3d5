"""Quick answers from a random sample of the lines, and cutoffs from approximate quantiles.

Lines are drawn before they are parsed, each with the same chance, and the sample's size follows
from the accuracy asked for. Apart from scanning the text, the cost does not grow with the input.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutline.operators.gradients import evaluate
from cutline.operators.lines import parse_lines
from cutline.operators.samples import as_column
from cutline.operators.selection import best_error, select_best
from cutline.operators.training import concat_history, train_rounds
from cutline.passes.blocks import SampleBlocks
from cutline.passes.candidates import Candidate
from cutline.settings import AGE_CUTOFFS, SEARCH, Schedule
from cutline.sources.workspace import cut_lineage

# The chance that an error rate measured on a sample misses by more than the tolerance.
_FAILURE_PROBABILITY = 1e-6

# A line is extreme if a value of it is over ten times as large as those of 99% of the lines.
_USUAL_SHARE, _EXTREME_FACTOR = 0.99, 10

# The part of the extreme lines, beside the sample's halves 0 and 1.
_OUTLIER = 2


def sample_size(tolerance: float, estimates: int = 1) -> int:
    """The rows that put this many error rates within ``tolerance``, by Hoeffding's inequality."""
    return math.ceil(
        math.log(2 * max(estimates, 1) / _FAILURE_PROBABILITY) / (2 * tolerance**2)
    )


def estimate_errors(
    lines: DataFrame,
    models: DataFrame,
    dim: int,
    source: str | Column,
    tolerance: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Per cutoff model: ``estimated_mse``, within ``tolerance`` of its error on all the lines."""
    sample, _ = next(
        _iter_progressive_samples(
            lines, dim, sample_size(tolerance, models.count()), seed
        )
    )
    errors = evaluate(sample, models, dim, SEARCH.tol, source)
    return errors.select("model_id", "cutoff", F.col("mse").alias("estimated_mse"))


def estimate_best_cutoff(
    lines: DataFrame,
    dim: int,
    source: str | Column,
    cutoffs: Iterable[float] = AGE_CUTOFFS,
    schedule: Schedule = SEARCH,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """The winning ``cutoff`` of a search on a sample, with its ``estimated_mse``.

    One line with a NaN, an infinity or a huge value can decide all weights, so every such line
    takes part, once. Each line of the sample stands for its share of the others.

    Training can magnify the sampling noise, so each half of the sample is searched too, and the
    sample grows, if need be to all lines, until both halves bear the winner out. Raises
    ``NoSamplesError`` without samples.
    """
    cutoffs = [float(cutoff) for cutoff in cutoffs]
    for sample, fraction in _iter_progressive_samples(
        lines, dim, sample_size(tolerance), seed
    ):
        searches = [None, 0, 1] if fraction < 1 else [None]
        candidates = [
            Candidate(slot, np.ones(dim), cutoff, part=half, held_out=_OUTLIER)
            for slot, (half, cutoff) in enumerate(product(searches, cutoffs))
        ]
        rows = _include_outliers(sample, lines, dim) if fraction < 1 else sample
        with _ScaledSample(rows, dim, source, fraction) as blocks:
            history = concat_history(train_rounds(blocks, candidates, schedule))
        errors = np.ones(len(candidates))
        np.minimum.at(errors, history["model_id"].to_numpy(), history["mse"].to_numpy())
        if _searches_agree(errors.reshape(len(searches), -1), tolerance):
            break
    whole = lines.sparkSession.createDataFrame(history).where(
        F.col("model_id") < len(cutoffs)
    )
    return select_best(best_error(whole)).select(
        "cutoff", F.col("best_mse").alias("estimated_mse")
    )


def sweep_quantiles(
    samples: DataFrame,
    dim: int,
    source: str | Column,
    percents: Sequence[int],
    schedule: Schedule = SEARCH,
    accuracy: int = 1000,
) -> DataFrame:
    """Search the values of a finite ``source`` that lie at the given percents of its order.

    Gives ``best_error``'s row per ``pct``, and no rows without samples. A cutoff is off by at
    most ``n / accuracy`` places, and its error is exact.
    """
    shares = [percent / 100 for percent in percents]
    parsed = samples.select("features", as_column(source).alias("source")).persist()
    try:
        (cutoffs,) = parsed.agg(F.percentile_approx("source", shares, accuracy)).first()
        found = zip(percents, cutoffs or [])
        candidates = [Candidate(pct, np.ones(dim), cutoff) for pct, cutoff in found]
        with SampleBlocks(parsed, dim, "source") as blocks:
            history = concat_history(train_rounds(blocks, candidates, schedule))
    finally:
        parsed.unpersist()
    errors = best_error(samples.sparkSession.createDataFrame(history))
    return errors.withColumn("pct", F.col("model_id").cast("int"))


class _ScaledSample(SampleBlocks):
    """A ``fraction`` of the usual lines and all extreme ones, with the totals of all lines."""

    def __init__(
        self, rows: DataFrame, dim: int, source: str | Column, fraction: float
    ):
        super().__init__(rows, dim, source, part="half")
        self._fraction = fraction

    def totals(
        self, rules: np.ndarray, weights: np.ndarray, on_probability: bool
    ) -> np.ndarray:
        on_extremes = rules.copy()
        on_extremes["part"], on_extremes["held_out"] = _OUTLIER, math.nan
        both = np.concatenate([rules, on_extremes]), np.vstack([weights, weights])
        drawn, extreme = np.split(super().totals(*both, on_probability), 2)
        share = np.where(np.isnan(rules["part"]), self._fraction, self._fraction / 2)
        with np.errstate(all="ignore"):
            return drawn / share[:, None] + extreme


def _include_outliers(sample: DataFrame, lines: DataFrame, dim: int) -> DataFrame:
    """The sample's usual rows and every extreme line. Only lines that might be are parsed."""
    largest = F.greatest(F.array_max("features"), -F.array_min("features"))
    (usual,) = sample.agg(F.percentile_approx(largest, _USUAL_SHARE)).first()
    # NaN counts as larger than any bound, and no finite value is extreme where NaN is usual.
    bound = min(sys.float_info.max, _EXTREME_FACTOR * usual)
    # A larger number has at least as many digits before its point, an exponent, or a name.
    suspects = lines.where(
        F.col("line").rlike(rf"[eEnNpP]|(?<![.\d])\d{{{len(str(int(bound)))}}}")
    )
    parsed = parse_lines(
        suspects if bound >= 1 else lines, dim, False, on_malformed="drop"
    )
    extremes = parsed.where(largest > bound).select("features", F.lit(_OUTLIER))
    return sample.where(largest <= bound).union(extremes)


def _iter_progressive_samples(
    lines: DataFrame, dim: int, rows: int, seed: int
) -> Iterator[tuple[DataFrame, float]]:
    """Ever larger samples of at least ``rows`` well-formed lines, and the share each one drew.

    A sample has ``features`` and a random ``half``. The last one is all the lines, however few.
    """

    def parsed(drawn: DataFrame) -> DataFrame:
        samples = parse_lines(drawn, dim, labelled=False, on_malformed="drop")
        return samples.select("features", (F.randn(seed) < 0).cast("int").alias("half"))

    fraction = 1.1 * rows / max(lines.count(), 1)
    while fraction < 1:
        sample = cut_lineage(
            parsed(lines.sample(fraction, seed).select("line").hint("rebalance"))
        )
        found = sample.count()
        if found >= rows:
            yield sample, fraction
        fraction *= max(2, 1.1 * rows / max(found, 1))
    yield parsed(lines), 1.0


def _searches_agree(errors: np.ndarray, tolerance: float) -> bool:
    """Whether the first search's winner is nearly best, at nearly its error, in all searches."""
    winner = errors[:, errors[0].argmin()]
    disagreement = abs(winner - winner[0])
    regret = winner - errors.min(axis=1)
    return max(*disagreement, *regret) <= tolerance
