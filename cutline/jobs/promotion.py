"""Retrain the latest model and promote the result only if it performs better on held-out data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutline.operators.gradients import evaluate
from cutline.operators.models import (
    MODEL_COLUMNS,
    filter_label_models,
    get_latest_model,
    filter_valid_models,
)
from cutline.operators.training import fit
from cutline.operators.waves import materialize_if_small
from cutline.passes.cache import NoSamplesError
from cutline.settings import CLASSIFIER, Schedule
from cutline.sources.versioned import VersionedTable


def run_champion_challenger(
    models: VersionedTable,
    decisions: VersionedTable,
    train_df: DataFrame,
    test_df: DataFrame,
    dim: int,
    run_id: str,
    schedule: Schedule = CLASSIFIER,
) -> DataFrame:
    """Retrain the latest valid label model on ``train_df`` and compare old and new on ``test_df``.

    The decision is always appended to ``decisions`` and returned. If ``promoted`` is true, the new
    weights are then appended to ``models`` as the latest model. A retry with the same ``run_id``
    only completes the missing writes. Raises ``NoSamplesError`` if there is no valid label model,
    or if the training or test set has no usable samples.
    """
    if not decisions.has(run_id):
        decision_df = _evaluate_challenger(
            models.read(), train_df, test_df, dim, schedule
        )
        decisions.append(decision_df.withColumn("run_id", F.lit(run_id)), run_id)
    decision_df = decisions.read().where(F.col("run_id") == run_id)
    if decision_df.first().promoted:
        models_df = models.read()
        max_id, max_time = (
            models_df.agg(F.max(c)).scalar() for c in ("model_id", "published_at")
        )
        promoted_df = decision_df.select(
            (max_id + 1).alias("model_id"),
            "weights",
            F.greatest(max_time, F.col("decided_at")).alias("published_at"),
        )
        models.append(
            models_df.limit(0).unionByName(promoted_df, allowMissingColumns=True),
            run_id,
        )
    return decision_df


def _evaluate_challenger(
    models_df: DataFrame,
    train_df: DataFrame,
    test_df: DataFrame,
    dim: int,
    schedule: Schedule,
) -> DataFrame:
    champion_df = materialize_if_small(
        get_latest_model(filter_label_models(filter_valid_models(models_df, dim))), dim
    )
    champion = champion_df.first()
    if champion is None:
        raise NoSamplesError("There is no sound label model to retrain")
    challenger_df = fit(train_df, dim, champion.weights, schedule).models
    candidates = [
        model_df.withColumn("model_id", F.lit(model_id)).select(*MODEL_COLUMNS)
        for model_id, model_df in enumerate((champion_df, challenger_df))
    ]
    metrics = sorted(
        evaluate(
            test_df, candidates[0].union(candidates[1]), dim, schedule.tol
        ).collect()
    )
    if not metrics:
        raise NoSamplesError("There is no usable row to test on")
    champion_metrics, challenger_metrics = metrics
    return challenger_df.select(
        F.lit(champion.model_id).cast("long").alias("incumbent_id"),
        F.col("n").alias("n_train"),
        F.lit(challenger_metrics.n).cast("long").alias("n_test"),
        F.col("round_no").alias("rounds"),
        F.col("mse").alias("train_mse"),
        "weights",
        F.lit(challenger_metrics.mse).alias("test_mse"),
        F.lit(champion_metrics.mse).alias("incumbent_test_mse"),
        F.lit(challenger_metrics.mse < champion_metrics.mse).alias("promoted"),
        F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()).alias("decided_at"),
    )
