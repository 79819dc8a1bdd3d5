"""Ensemble operators that combine all models' predictions for each sample.

Samples are neither cross-joined with the models nor shuffled: each task computes all predictions
for a batch of rows at once and keeps only their aggregates.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cutline.functions import matrices
from cutline.functions.batches import apply_feature_udf
from cutline.functions.linear import margin_to_prediction
from cutline.functions.vectors import dot
from cutline.operators.lookups import with_rank
from cutline.operators.models import validate_models, weight_matrix
from cutline.operators.scoring import wave_literal
from cutline.operators.waves import fold_chunks, iter_chunks
from cutline.sources.workspace import union_incrementally

_VOTES_SCHEMA = "struct<votes: long, highest_passed: double, lowest_failed: double>"
_TOP_MODEL_SCHEMA = "struct<deficit: double, model_id: long>"
_AGREEMENT_SCHEMA = (
    "model_a long, model_b long, n long, a_right long, b_right long, both_right long"
)

# Minimum width per model when sizing chunks for pairwise comparison. This caps the number of pairs.
_PAIRED_MODEL_WIDTH = 128


def vote_across_cutoffs(samples: DataFrame, models: DataFrame, dim: int) -> DataFrame:
    """Aggregate each sample's votes across model cutoffs. Returns no rows if there are no models.

    Adds ``votes`` (the number of models predicting 1), the ``highest_passed`` and ``lowest_failed``
    cutoffs, and ``consistent``, which is false if a sample fails a cutoff below one it passes.
    """

    def add_votes(df: DataFrame, chunk: list[Row]) -> DataFrame:
        cutoffs = np.array([model.cutoff for model in chunk])
        count_votes = partial(_count_votes, weight_matrix(chunk, dim), cutoffs)
        votes = apply_feature_udf(df.sparkSession, count_votes, dim, _VOTES_SCHEMA)
        updates = {
            "votes": F.col("votes") + F.col("_wave.votes"),
            "highest_passed": F.greatest("highest_passed", "_wave.highest_passed"),
            "lowest_failed": F.least("lowest_failed", "_wave.lowest_failed"),
        }
        with_votes = df.withColumn("_wave", votes).withColumns(updates).drop("_wave")
        return with_votes if chunk else df.limit(0)

    null = F.lit(None).cast("double")
    initial = {
        "votes": F.lit(0).cast("long"),
        "highest_passed": null,
        "lowest_failed": null,
    }
    with_votes = fold_chunks(
        samples.withColumns(initial), validate_models(models, dim), dim, add_votes
    )
    inconsistent = F.col("lowest_failed") < F.col("highest_passed")
    return with_votes.withColumn("consistent", ~inconsistent.eqNullSafe(True))


def with_top_model(samples: DataFrame, models: DataFrame, dim: int) -> DataFrame:
    """Add the ``model_id`` with the largest margin for each sample, breaking ties by lowest id."""

    def update_top_model(df: DataFrame, chunk: list[Row]) -> DataFrame:
        chunk = sorted(chunk, key=lambda model: model.model_id)
        ids = np.array([model.model_id for model in chunk])
        find_top_model = partial(_find_top_model, weight_matrix(chunk, dim), ids)
        top_model = apply_feature_udf(
            df.sparkSession, find_top_model, dim, _TOP_MODEL_SCHEMA
        )
        return df.withColumn("_leader", F.least("_leader", top_model)) if chunk else df

    initial = samples.withColumn("_leader", F.lit(None).cast(_TOP_MODEL_SCHEMA))
    scored = fold_chunks(initial, validate_models(models, dim), dim, update_top_model)
    return scored.withColumn("model_id", F.col("_leader.model_id")).drop("_leader")


def predict_as_of(
    samples: DataFrame, models: DataFrame, dim: int, time_col: str
) -> DataFrame:
    """Add the ``model_id`` and ``prediction`` of the model active as of each row's ``time_col``.

    The active model has the latest ``published_at`` at or before that time, with ties broken by
    highest id. Both columns are null before the first publication. The lookup is a binary search.
    """
    timeline = validate_models(models, dim, F.col("published_at").cast("timestamp_ntz"))
    timeline = timeline.select("published_at", "model_id", "weights")

    def update_active_model(df: DataFrame, chunk: list[Row]) -> DataFrame:
        sorted_models = wave_literal(sorted(chunk), timeline.schema)
        event_time = F.col(time_col).cast("timestamp_ntz")
        ranked = with_rank(
            df, "_published", event_time, sorted_models.published_at, len(chunk)
        )
        latest = F.get(sorted_models, F.col("_published") - 1)
        return ranked.withColumn("_model", F.greatest("_model", latest)).drop(
            "_published"
        )

    initial = samples.withColumn("_model", F.lit(None).cast(timeline.schema))
    prediction = margin_to_prediction(
        dot(F.col("_model.weights"), F.col("features"), dim)
    )
    return (
        fold_chunks(initial, timeline, dim, update_active_model)
        .withColumns({"model_id": F.col("_model.model_id"), "prediction": prediction})
        .drop("_model")
    )


def compare_pairs(samples: DataFrame, models: DataFrame, dim: int) -> DataFrame:
    """Build a contingency table of correct predictions for each pair with ``model_a < model_b``.

    Returns ``both_right``, ``only_a_right``, ``only_b_right`` and ``both_wrong``. Pairs are not
    expanded per row: a task multiplies the models' correctness matrices and emits each pair once.
    """
    models = validate_models(models, dim)
    width = max(dim, _PAIRED_MODEL_WIDTH)
    df = samples.select("features", F.col("label").cast("double"))
    both = F.col("both_right")
    a_right = F.col("a_right")
    b_right = F.col("b_right")

    def compare_chunks(wave_a: list[Row], wave_b: list[Row]) -> DataFrame:
        partials = df.mapInArrow(
            partial(_count_agreement, wave_a, wave_b, dim), _AGREEMENT_SCHEMA
        )
        return partials.groupBy("model_a", "model_b").agg(
            F.sum(both).alias("both_right"),
            F.sum(a_right - both).alias("only_a_right"),
            F.sum(b_right - both).alias("only_b_right"),
            F.sum(F.col("n") - a_right - b_right + both).alias("both_wrong"),
        )

    # With models sorted by id, each chunk only needs to be compared with itself and later chunks.
    sorted_models = models.orderBy("model_id")
    return union_incrementally(
        compare_chunks(chunk, other_chunk)
        for i, chunk in enumerate(iter_chunks(sorted_models, width))
        for other_chunk in islice(iter_chunks(sorted_models, width), i, None)
    )


def _count_votes(
    weights: np.ndarray, cutoffs: np.ndarray, features: np.ndarray
) -> pa.Array:
    order = np.argsort(cutoffs)
    passed = matrices.predictions(weights[order], features)
    cutoffs = cutoffs[order]
    votes = passed.sum(axis=0)
    highest = pa.array(cutoffs[::-1][passed[::-1].argmax(axis=0)], mask=votes == 0)
    lowest = pa.array(cutoffs[passed.argmin(axis=0)], mask=votes == len(cutoffs))
    names = ["votes", "highest_passed", "lowest_failed"]
    return pa.StructArray.from_arrays([votes, highest, lowest], names)


def _find_top_model(
    weights: np.ndarray, ids: np.ndarray, features: np.ndarray
) -> pa.Array:
    """Return the negated maximum margin and its model id, so ``F.least`` selects the top model."""
    margins = np.fmax(matrices.margins(weights, features), -np.inf)
    fields = [-margins.max(axis=0), ids[margins.argmax(axis=0)]]
    return pa.StructArray.from_arrays(fields, ["deficit", "model_id"])


def _count_agreement(
    wave_a: list[Row], wave_b: list[Row], dim: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Append an always-correct dummy model to each side, so the last row and column hold the totals.
    counts = np.zeros((len(wave_a) + 1, len(wave_b) + 1), np.int64)
    weight_matrices = [weight_matrix(chunk, dim) for chunk in (wave_a, wave_b)]
    for batch in batches:
        features, labels = (
            matrices.to_matrix(batch["features"], dim),
            batch["label"].to_numpy(),
        )
        correct_a, correct_b = (
            np.vstack(
                [
                    matrices.predictions(weights, features) == labels,
                    np.ones(len(labels)),
                ]
            )
            for weights in weight_matrices
        )
        counts += (correct_a @ correct_b.T).astype(np.int64)
    if counts[-1, -1]:
        ids_a, ids_b = (
            np.array([m.model_id for m in chunk], np.int64)
            for chunk in (wave_a, wave_b)
        )
        a, b = np.nonzero(ids_a[:, None] < ids_b)
        n = np.full(len(a), counts[-1, -1])
        yield pa.record_batch(
            [ids_a[a], ids_b[b], n, counts[a, -1], counts[-1, b], counts[a, b]],
            names=["model_a", "model_b", "n", "a_right", "b_right", "both_right"],
        )
