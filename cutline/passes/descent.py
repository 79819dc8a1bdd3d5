"""The full-batch gradient descent loop, independent of how the totals are computed."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cutline.functions.matrices import to_vectors
from cutline.passes.totals import GRADIENT, SSE, N
from cutline.settings import Schedule

# One row per model and round. weights, sse and mse are the values after the round's update, and
# mse_before is the error before it. finished is true only on a model's final row.
HISTORY_SCHEMA = pa.schema(
    [
        ("model_id", pa.int64()),
        ("cutoff", pa.float64()),
        ("weights", pa.list_(pa.float64())),
        ("round_no", pa.int32()),
        ("n", pa.int64()),
        ("sse", pa.float64()),
        ("mse", pa.float64()),
        ("mse_before", pa.float64()),
        ("converged", pa.bool_()),
        ("finished", pa.bool_()),
    ]
)


class Round(NamedTuple):
    """Results of one training round. ``slots`` holds the indices of the models active in it."""

    slots: np.ndarray
    weights: np.ndarray
    round_no: np.ndarray
    n: np.ndarray
    sse: np.ndarray
    mse: np.ndarray
    mse_before: np.ndarray
    converged: np.ndarray
    finished: np.ndarray

    def history(
        self, model_ids: Sequence[int], cutoffs: Sequence[float | None]
    ) -> pa.Table:
        """Convert the round to history rows, given the ID and cutoff of each active model."""
        columns = {
            "model_id": model_ids,
            "cutoff": cutoffs,
            "weights": to_vectors(self.weights),
        }
        return pa.Table.from_pydict(self._asdict() | columns, HISTORY_SCHEMA)


def run_gradient_descent(
    compute_totals: Callable[[np.ndarray, np.ndarray], np.ndarray],
    weights: np.ndarray,
    schedule: Schedule,
    step_sizes: np.ndarray | None = None,
    first_round: int = 1,
) -> Iterator[Round]:
    """Train one model per row of ``weights``, yielding each round. Models stop independently.

    ``compute_totals(indices, weights)`` returns the totals for the given models and weights. Each
    call provides both one round's error and the next round's gradient, so R rounds take at most
    R + 1 calls. The initial weights are not checked for convergence, so at least one update is
    applied. ``step_sizes`` overrides the schedule's step size per weight.
    """
    indices = np.arange(len(weights))
    step_sizes = np.broadcast_to(
        schedule.step_size if step_sizes is None else step_sizes, weights.shape
    )
    totals = compute_totals(indices, weights)
    for round_no in range(first_round, schedule.max_rounds + 1):
        with np.errstate(all="ignore"):
            updated = weights - step_sizes[indices] * totals[:, GRADIENT]
        mse_before = totals[:, SSE] / totals[:, N]
        # Skip recomputation if the weights are unchanged or a NaN weight made all margins NaN.
        is_stale = (updated != weights).any(axis=1) & ~np.isnan(weights).any(axis=1)
        if is_stale.any():
            totals[is_stale] = compute_totals(indices[is_stale], updated[is_stale])
        n = totals[:, N].astype(np.int64)
        sse = totals[:, SSE].copy()
        converged = sse / n <= schedule.tol
        finished = converged | (round_no == schedule.max_rounds)
        round_nos = np.full(len(indices), round_no, np.int32)
        yield Round(
            indices,
            updated,
            round_nos,
            n,
            sse,
            sse / n,
            mse_before,
            converged,
            finished,
        )
        if finished.all():
            return
        indices = indices[~finished]
        weights = updated[~finished]
        totals = totals[~finished]
