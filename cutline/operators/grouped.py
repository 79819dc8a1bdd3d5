"""Per-group model training for any number and size of groups.

Group sizes are computed first. Groups within the row limit are shuffled once and run all their
rounds inside a task, thousands at a time. Larger groups stay distributed across the cluster and
share one pass per round. Both strategies give the same result.

With few groups and few rounds, small groups also use the shared passes, which avoids the shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from cutline.functions.batches import coalesce_batches, map_batches
from cutline.functions.linear import DECISION_BOUNDARY
from cutline.functions.matrices import to_matrix
from cutline.operators.samples import as_column
from cutline.operators.training import (
    build_cutoff_candidates,
    concat_history,
    get_initial_weights,
    train_rounds,
)
from cutline.operators.waves import rows_per_chunk, chunk_to_df, iter_chunks
from cutline.passes.blocks import SampleBlocks
from cutline.passes.candidates import Candidate, stack_initial_weights
from cutline.passes.descent import HISTORY_SCHEMA, run_gradient_descent
from cutline.settings import AGE_CUTOFFS, CLASSIFIER, SEARCH, Schedule
from cutline.sources.workspace import union_incrementally

# Maximum number of feature values in a group trained within a single task.
MAX_GROUP_CELLS = 2**20

# Target number of feature values per batch of small groups trained together.
_BATCH_CELLS = 2**19

# Above this many large groups, rebalance by group first to avoid fragmented blocks.
_MAX_INTERLEAVED_GROUPS = 128

# Above this many rounds, a small group that never converges would prolong the shared passes.
_FEW_ROUNDS = 10


def fit_groups(
    samples: DataFrame,
    key: str,
    dim: int,
    init: Sequence[float] | None = None,
    schedule: Schedule = CLASSIFIER,
    max_group_cells: int = MAX_GROUP_CELLS,
) -> DataFrame:
    """Return the final ``fit`` history row for each ``key`` group, including the null key."""
    candidates = [Candidate(0, get_initial_weights(init, dim))]
    training = _GroupTrainingConfig(key, dim, candidates, schedule, last_only=True)
    return _train_groups(samples, F.col("label"), training, max_group_cells)


def sweep_groups(
    samples: DataFrame,
    key: str,
    dim: int,
    source: str | Column,
    cutoffs: Iterable[float] = AGE_CUTOFFS,
    schedule: Schedule = SEARCH,
    max_group_cells: int = MAX_GROUP_CELLS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return the full ``sweep`` history for each ``key`` group, including the null key.

    If given, ``counted`` is used to compute group sizes. It should be cheaper to scan than
    ``samples`` and must have at least as many rows per key, for example the unparsed lines.
    """
    candidates = build_cutoff_candidates(cutoffs, get_initial_weights(None, dim))
    training = _GroupTrainingConfig(key, dim, candidates, schedule, last_only=False)
    return _train_groups(samples, as_column(source), training, max_group_cells, counted)


@dataclass(frozen=True)
class _GroupTrainingConfig:
    """Training settings shared by all groups, including which history rows to return."""

    key: str
    dim: int
    candidates: Sequence[Candidate]
    schedule: Schedule
    last_only: bool

    def report(self, keys: pa.Array, history: pa.Table) -> pa.Table:
        keyed_history = history.add_column(0, self.key, keys)
        return (
            keyed_history.filter(history["finished"])
            if self.last_only
            else keyed_history
        )


def _train_groups(
    samples: DataFrame,
    target: Column,
    training: _GroupTrainingConfig,
    max_group_cells: int,
    counted: DataFrame | None = None,
) -> DataFrame:
    key = training.key
    max_rows = max_group_cells // training.dim
    width = stack_initial_weights(training.candidates, training.dim).size
    rows = samples.select(key, "features", target.cast("double").alias("target"))
    rows = rows.where(F.col("target").isNotNull())
    sizes = (rows if counted is None else counted).groupBy(key).count()

    max_groups = min(_MAX_INTERLEAVED_GROUPS, rows_per_chunk(rows.sparkSession, width))
    top_groups = sizes.orderBy(F.desc("count")).take(max_groups + 1)
    oversized = [group for group in top_groups if group["count"] > max_rows]
    if not oversized:
        return _train_within_tasks(rows, training)
    can_share_passes = (
        oversized == top_groups or training.schedule.max_rounds <= _FEW_ROUNDS
    )
    if len(top_groups) <= max_groups and can_share_passes:
        return _train_in_passes(rows, top_groups, training)

    all_collected = len(oversized) <= max_groups
    chunks = (
        [oversized]
        if all_collected
        else iter_chunks(sizes.where(F.col("count") > max_rows), width)
    )
    history = union_incrementally(
        _train_in_passes(rows, groups, training) for groups in chunks
    )
    trained_keys = history.select(F.col(key).alias("_key")).distinct()
    for chunk in iter_chunks(trained_keys, width=1):
        keys = F.broadcast(chunk_to_df(chunk, trained_keys))
        rows = rows.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    return _train_within_tasks(rows, training).unionByName(history)


def _train_in_passes(
    rows: DataFrame, groups: list[Row], training: _GroupTrainingConfig
) -> DataFrame:
    """Train a chunk of groups in shared passes, restricting each model to its group's rows."""
    spark = rows.sparkSession
    key = training.key
    models_per_group = len(training.candidates)
    keys = pa.array(
        [group[key] for group in groups], to_arrow_type(rows.schema[key].dataType)
    )
    part_lookup = spark.createDataFrame(
        pa.table({"_key": keys, "_part": np.arange(len(keys))})
    )
    part_lookup = F.broadcast(part_lookup)
    join_condition = F.col(key).eqNullSafe(F.col("_key"))
    # Unlike the inner join, the semi join is pushed down to the scan, so other groups skip parsing.
    rows = rows.join(part_lookup, join_condition, "left_semi").join(
        part_lookup, join_condition
    )
    if len(keys) > _MAX_INTERLEAVED_GROUPS:
        rows = rows.hint("rebalance", "_part")
    with SampleBlocks(rows, training.dim, "target", "_part") as blocks:
        candidates = [
            replace(
                candidate,
                model_id=part * models_per_group + candidate.model_id,
                part=part,
            )
            for part in sorted(blocks.counts)
            for candidate in training.candidates
        ]
        history = concat_history(train_rounds(blocks, candidates, training.schedule))
    parts, model_ids = np.divmod(history["model_id"].to_numpy(), models_per_group)
    history = history.set_column(0, "model_id", pa.array(model_ids))
    return spark.createDataFrame(training.report(keys.take(parts), history))


def _train_within_tasks(rows: DataFrame, training: _GroupTrainingConfig) -> DataFrame:
    """Repartition by key and train within each task. Only safe for groups known to be small."""
    schema = StructType([rows.schema[training.key], *from_arrow_schema(HISTORY_SCHEMA)])
    clustered = rows.repartition(training.key).sortWithinPartitions(training.key)
    return map_batches(clustered, partial(_train_small_groups, training), schema)


def _train_small_groups(
    training: _GroupTrainingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train all groups in a partition sorted by key, in batches of complete groups."""
    for batch in coalesce_batches(
        _align_batches_to_groups(batches, training.key), _BATCH_CELLS // training.dim
    ):
        starts = _group_starts(batch[training.key])
        keys = batch[training.key].take(starts)
        sizes = np.diff(starts, append=len(batch))
        features = to_matrix(batch["features"], training.dim)
        target = batch["target"].to_numpy()
        histories = []
        for candidate in training.candidates:
            labels = (
                target
                if candidate.cutoff is None
                else 1.0 * (target >= candidate.cutoff)
            )
            compute_totals = partial(_group_totals, features, labels, sizes)
            weights = np.tile(np.asarray(candidate.weights, np.float64), (len(keys), 1))
            for result in run_gradient_descent(
                compute_totals, weights, training.schedule
            ):
                num_groups = len(result.slots)
                history = result.history(
                    np.full(num_groups, candidate.model_id),
                    [candidate.cutoff] * num_groups,
                )
                histories.append(training.report(keys.take(result.slots), history))
        yield from pa.concat_tables(histories).combine_chunks().to_batches()


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Align sorted batches to group boundaries, buffering at most one group."""
    pending = []
    for batch in filter(len, batches):
        last_start = _group_starts(batch[key])[-1]
        if last_start or (pending and not pending[-1][key][-1].equals(batch[key][0])):
            yield pa.concat_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.concat_batches(pending)


def _group_starts(sorted_keys: pa.Array) -> np.ndarray:
    codes = sorted_keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.flatnonzero(np.diff(codes, prepend=-1))


def _group_totals(
    features: np.ndarray,
    labels: np.ndarray,
    sizes: np.ndarray,
    groups: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute totals for selected groups of a sorted batch, using one ``weights`` row per group."""
    starts_in_batch, sizes = (np.cumsum(sizes) - sizes)[groups], sizes[groups]
    starts = np.cumsum(sizes) - sizes
    if sizes.sum() < len(labels):
        row_indices = np.arange(sizes.sum()) + np.repeat(
            starts_in_batch - starts, sizes
        )
        features, labels = features.take(row_indices, axis=1), labels[row_indices]
    with np.errstate(all="ignore"):
        margins = sum(
            np.repeat(weight, sizes) * x for weight, x in zip(weights.T, features)
        )
        residuals = (margins >= DECISION_BOUNDARY) - labels
        sse = np.add.reduceat(residuals * residuals, starts)
        gradients = np.add.reduceat(residuals * features, starts, axis=1)
    return np.column_stack([sizes, sse, gradients.T])
