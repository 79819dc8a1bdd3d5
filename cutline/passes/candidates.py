"""Candidate models for a training run: their initial weights, label rules and row filters."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from cutline.functions.matrices import Block, iter_cache_slices


@dataclass(frozen=True)
class Candidate:
    """Specification of one of several models trained together in shared passes.

    The label defaults to the row's target. It is ``target >= cutoff`` if ``cutoff`` is set, or
    ``target == category`` if ``category`` is set. The model uses all rows unless ``part``
    restricts it to one part or ``held_out`` excludes one. ``step_size`` overrides the schedule's
    step size, with either a scalar or one value per feature.
    """

    model_id: int
    weights: Sequence[float]
    cutoff: float | None = None
    category: float | None = None
    part: int | None = None
    held_out: int | None = None
    step_size: float | Sequence[float] | None = None


# A candidate's label rule and row filter, encoded for vectorized evaluation over a block. A
# derived label is 1 when low <= target <= high. NaN in part or held_out means it is unset.
_LABEL_RULE_DTYPE = np.dtype(
    [
        ("derived", "?"),
        ("low", "f8"),
        ("high", "f8"),
        ("part", "f8"),
        ("held_out", "f8"),
    ]
)


def stack_initial_weights(candidates: Sequence[Candidate], dim: int) -> np.ndarray:
    """Stack the weights, one row per candidate. Raises ``ValueError`` on a dimension mismatch."""
    for candidate in candidates:
        if len(candidate.weights) != dim:
            raise ValueError(
                f"Expected {dim} starting weights, got {len(candidate.weights)}"
            )
    return np.array(
        [candidate.weights for candidate in candidates], np.float64
    ).reshape(-1, dim)


def build_label_rules(candidates: Sequence[Candidate]) -> np.ndarray:
    """Build one label rule record per candidate for use by :func:`iter_labelled_slices`."""
    return np.array(
        [_build_label_rule(candidate) for candidate in candidates], _LABEL_RULE_DTYPE
    )


def _build_label_rule(candidate: Candidate) -> tuple:
    if candidate.category is not None:
        low, high = candidate.category, candidate.category
    else:
        low, high = candidate.cutoff, math.inf
    values = (low, high, candidate.part, candidate.held_out)
    return (
        low is not None,
        *(math.nan if value is None else value for value in values),
    )


def get_required_parts(rules: np.ndarray) -> list[int] | None:
    """Return the parts to scan, or ``None`` if any candidate is not restricted to one part."""
    parts = np.unique(rules["part"])
    return None if np.isnan(parts).any() else parts.astype(np.int64).tolist()


def iter_labelled_slices(
    rules: np.ndarray, blocks: Iterable[Block]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the matching model indices, features and labels for each slice of each block."""
    for part, features, target in blocks:
        matches = (np.isnan(rules["part"]) | (rules["part"] == part)) & (
            rules["held_out"] != part
        )
        for is_derived in (False, True):
            model_indices = np.flatnonzero(matches & (rules["derived"] == is_derived))
            if not len(model_indices):
                continue
            low = rules["low"][model_indices, None]
            high = rules["high"][model_indices, None]
            for row_slice in iter_cache_slices(len(target), len(model_indices)):
                values = target[None, row_slice]
                labels = (values >= low) & (values <= high) if is_derived else values
                yield model_indices, features[:, row_slice], labels
