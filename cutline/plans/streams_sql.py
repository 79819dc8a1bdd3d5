"""DuckDB SQL equivalents of the plans in ``streams`` once all input has been processed."""

from cutline.plans.inputs_sql import (
    COMPLETE_SAMPLES,
    CUTOFF_MODELS,
    FINITE_SAMPLES,
    LABEL_MODELS,
    LABELLED_ROWS,
    LATEST_MODEL,
    SEVEN,
    SWEEP_ROWS,
    THREE,
    TRAINABLE_SAMPLES,
    W3,
    X7,
    expand_template,
    threshold_indicator,
    score_rows_sql,
    training,
)

STREAM_INGEST_LINES = f"SELECT line_id, folder, {X7} FROM {SWEEP_ROWS}"

STREAM_PREDICTIONS = f"""
SELECT DISTINCT sample_id, model_id, margin, probability, prediction
FROM {score_rows_sql(COMPLETE_SAMPLES, LATEST_MODEL)}"""

STREAM_DAILY_ERROR = f"""
SELECT model_id, observed_at::DATE AS observed_on, count(*) AS n,
       sum(pow(prediction - label, 2)) AS sse, sse / n AS mse, mse <= 1e-1 AS on_target
FROM {score_rows_sql(TRAINABLE_SAMPLES, LABEL_MODELS)}
WHERE observed_at IS NOT NULL GROUP BY model_id, observed_on"""

STREAM_RUNNING_GRADIENTS = f"""
SELECT model_id, count(*) AS n, avg(r * r) AS mse, {expand_template("sum(r * x#) AS g#", SEVEN)}
FROM (SELECT *, prediction - {threshold_indicator("x2", "cutoff")} AS r
      FROM {score_rows_sql(SWEEP_ROWS, CUTOFF_MODELS)})
GROUP BY model_id"""

STREAM_LATEST_PREDICTION = f"""
SELECT subject_id, sample_id, margin, prediction
FROM {score_rows_sql(FINITE_SAMPLES, LATEST_MODEL)}
WHERE subject_id IS NOT NULL AND observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY observed_at DESC, sample_id DESC) = 1"""

STREAM_LATE_LABEL_RESIDUALS = f"""
SELECT DISTINCT report_id, sample_id, prediction, r.label, prediction - r.label AS residual
FROM {score_rows_sql(FINITE_SAMPLES, LATEST_MODEL)} JOIN label_reports AS r USING (sample_id)
WHERE isfinite(r.label) AND reported_at BETWEEN observed_at AND observed_at + INTERVAL 14 DAYS"""

_WEEKLY = f"""(
    SELECT *, date_trunc('week', landed_at)::DATE AS week_start,
           dense_rank() OVER (ORDER BY week_start) - 1 AS week_no
    FROM {LABELLED_ROWS})"""

STREAM_WEEKLY_TRAINING = f"""
{training(_WEEKLY, THREE, sees="week_no = model_id", max_rounds=1, chained=True)}
SELECT week_start, n, mse_before, {W3}
FROM outcome
JOIN (SELECT model_id, mse AS mse_before FROM passes WHERE round_no = 0) USING (model_id)
JOIN (SELECT DISTINCT week_no AS model_id, week_start FROM data) USING (model_id)"""

STREAM_LOWEST_ERROR_MERGE = """
SELECT run_id, cutoff, min(if(mse < 1, mse, 1)) AS best_mse, max(round_no) AS last_round
FROM round_history GROUP BY run_id, cutoff"""
