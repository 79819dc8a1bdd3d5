"""DuckDB SQL equivalents of the plans in ``scoring``."""

from cutline.plans.inputs_sql import (
    COMPLETE_SAMPLES,
    CUTOFF_MODELS,
    LABEL_MODELS,
    LATEST_MODEL,
    PREDICTION,
    SWEEP_ROWS,
    WIDE,
    X7,
    complete,
    margin,
    models,
    samples,
    score_rows_sql,
)

_SCORED = score_rows_sql(
    COMPLETE_SAMPLES, models(f"cutoff IS NULL AND {complete('weights')}")
)

SCORE_SAMPLES = f"SELECT sample_id, model_id, margin, probability FROM {_SCORED}"

PREDICT_SAMPLES = f"""
SELECT sample_id, model_id, prediction FROM {score_rows_sql(COMPLETE_SAMPLES, LATEST_MODEL)}"""

CLASSIFY_TEXT_FOLDERS = (
    f"SELECT {X7}, margin, prediction FROM {score_rows_sql(SWEEP_ROWS, LATEST_MODEL)}"
)

SAMPLE_RESIDUALS = f"""
SELECT sample_id, model_id, label, prediction, prediction - label AS residual,
       residual * residual AS squared_error
FROM {_SCORED} WHERE label IS NOT NULL"""

_VECTORS = samples(complete("features", 128), "wide_samples", WIDE)

SCORE_WIDE_SAMPLES = f"""
SELECT vector_id, model_id, margin, probability, prediction
FROM {score_rows_sql(_VECTORS, models(complete("weights", 128), WIDE), positions=WIDE)}"""

_NUMBERED_SAMPLES = (
    f"(SELECT *, row_number() OVER () AS delivery FROM {COMPLETE_SAMPLES})"
)
_LATEST_MODEL_PER_CUTOFF = f"""(
    FROM {CUTOFF_MODELS}
    QUALIFY row_number() OVER (PARTITION BY cutoff ORDER BY published_at DESC, model_id DESC) = 1
)"""

APPLY_ALL_CUTOFF_MODELS = f"""
SELECT sample_id, count(*) FILTER (prediction = 1) AS votes,
       max(cutoff) FILTER (prediction = 1) AS highest_passed,
       min(cutoff) FILTER (prediction = 0) AS lowest_failed,
       coalesce(lowest_failed >= highest_passed, true) AS consistent
FROM {score_rows_sql(_NUMBERED_SAMPLES, _LATEST_MODEL_PER_CUTOFF)}
GROUP BY delivery, sample_id"""

PREDICT_WITH_MODEL_IN_FORCE = f"""
SELECT sample_id, model_id, {PREDICTION} AS prediction
FROM (
    SELECT sample_id, model_id, {margin()} AS margin
    FROM {COMPLETE_SAMPLES} ASOF LEFT JOIN (
        FROM {LABEL_MODELS}
        QUALIFY row_number() OVER (PARTITION BY published_at ORDER BY model_id DESC) = 1
    ) ON received_at >= published_at)"""
