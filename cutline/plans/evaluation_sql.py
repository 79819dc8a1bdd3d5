"""DuckDB reference queries for the plans in ``evaluation``."""

from cutline.plans.inputs_sql import (
    BINARY_SAMPLES,
    COMPLETE_SAMPLES,
    FINITE_SAMPLES,
    LABEL_MODELS,
    LATEST_MODEL,
    RELABELLED_SAMPLES,
    SEVEN,
    W7,
    complete,
    expand_template,
    finite,
    models,
    threshold_indicator,
    score_rows_sql,
)


def _residuals_by_kind(rows_sql: str, model_filter: str) -> str:
    """Build a subquery that adds the residual ``r`` against each model's label or cutoff target."""
    return f"""(
    SELECT *, prediction - if(cutoff IS NULL, label, {threshold_indicator("x2", "cutoff")}) AS r
    FROM {score_rows_sql(rows_sql, models(model_filter))} WHERE cutoff IS NOT NULL OR isfinite(label))"""


_SCORED_BINARY_SAMPLES = score_rows_sql(BINARY_SAMPLES, LABEL_MODELS)

MODEL_GRADIENTS = f"""
SELECT model_id, count(*) AS n, {expand_template("sum(r * x#) AS g#", SEVEN)}
FROM {_residuals_by_kind(FINITE_SAMPLES, complete("weights"))} GROUP BY model_id"""

EVALUATE_MODELS = f"""
SELECT model_id, count(*) AS n, sum(r * r) AS sse, sse / n AS mse,
       mse <= if(cutoff IS NULL, 1e-1, 5e-1) AS converged
FROM {_residuals_by_kind(COMPLETE_SAMPLES, complete("weights"))} GROUP BY model_id, cutoff"""

STEP_STORED_MODELS = f"""
SELECT model_id, cutoff, coalesce(stepped, weights) AS weights, stepped IS NOT NULL AS updated
FROM stored_models LEFT JOIN (
    SELECT model_id, [{expand_template("w# - if(cutoff IS NULL, 5e-2, 1e-1) * sum(r * x#)", SEVEN)}] AS stepped
    FROM {_residuals_by_kind(FINITE_SAMPLES, finite("weights"))}
    GROUP BY model_id, cutoff, {W7}) USING (model_id)"""

CONFUSION_BY_MODEL = f"""
SELECT model_id,
       count(*) FILTER (prediction = 1 AND label = 1) AS tp,
       count(*) FILTER (prediction = 1 AND label = 0) AS fp,
       count(*) FILTER (prediction = 0 AND label = 1) AS fn,
       count(*) FILTER (prediction = 0 AND label = 0) AS tn,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM {_SCORED_BINARY_SAMPLES} GROUP BY model_id"""

MODEL_ROC_AUC = f"""
SELECT model_id, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(label * mean_rank) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT model_id, label,
           rank() OVER (PARTITION BY model_id ORDER BY margin)
               + (count(*) OVER (PARTITION BY model_id, margin) - 1) / 2 AS mean_rank
    FROM {_SCORED_BINARY_SAMPLES})
GROUP BY model_id"""

PROBABILITY_CALIBRATION = f"""
SELECT model_id, least(floor(10 * probability), 9)::INTEGER AS bin_no, count(*) AS n,
       avg(probability) AS mean_probability, avg(label) AS positive_rate
FROM {_SCORED_BINARY_SAMPLES} GROUP BY model_id, bin_no"""

_THRESHOLDS = f"""
SELECT model_id, count(*) OVER model AS n, margin AS threshold,
       (sum(label) OVER model + sum(1 - 2 * label) OVER (model ORDER BY margin DESC))::BIGINT
           AS errors,
       count(*) FILTER (prediction <> label) OVER model AS default_errors
FROM {_SCORED_BINARY_SAMPLES}
WINDOW model AS (PARTITION BY model_id)"""

BEST_DECISION_THRESHOLD = f"""
SELECT * FROM ({_THRESHOLDS})
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY errors, threshold) = 1"""

ERROR_BY_SITE_AND_MONTH = f"""
SELECT ['site_month', 'site', 'month', 'total'][1 + grouping(site, month_start)] AS grain,
       site, month_start, count(*) AS n, sum(pow(prediction - label, 2)) AS sse, sse / n AS mse,
       mse <= 1e-1 AS on_target
FROM (SELECT *, date_trunc('month', observed_at)::DATE AS month_start
      FROM {score_rows_sql(FINITE_SAMPLES, LATEST_MODEL)} WHERE isfinite(label))
GROUP BY CUBE (site, month_start) HAVING n > 0"""

_NUMBERED_SAMPLES = (
    f"(SELECT *, row_number() OVER () AS delivery FROM {BINARY_SAMPLES})"
)

COMPARE_MODEL_PAIRS = f"""
WITH answers AS MATERIALIZED (
    SELECT delivery, model_id, prediction = label AS correct
    FROM {score_rows_sql(_NUMBERED_SAMPLES, LABEL_MODELS)})
SELECT a.model_id AS model_a, b.model_id AS model_b,
       count(*) FILTER (a.correct AND b.correct) AS both_right,
       count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
       count(*) FILTER (NOT a.correct AND b.correct) AS only_b_right,
       count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong
FROM answers AS a JOIN answers AS b ON a.delivery = b.delivery AND a.model_id < b.model_id
GROUP BY model_a, model_b"""

WORST_ERRORS = f"""
SELECT model_id,
       row_number() OVER (PARTITION BY model_id ORDER BY abs(margin) DESC, sample_id)::INT AS place,
       sample_id, label, margin
FROM (SELECT DISTINCT model_id, sample_id, label, margin FROM {_SCORED_BINARY_SAMPLES} WHERE prediction <> label)
QUALIFY place <= 100"""

EVALUATE_WITH_REPORTED_LABELS = f"""
SELECT model_id, count(*) AS n, count(*) FILTER (reported) AS n_reported,
       sum(pow(prediction - label, 2)) AS sse, sse / n AS mse
FROM {score_rows_sql(RELABELLED_SAMPLES, LABEL_MODELS)} WHERE isfinite(label) GROUP BY model_id"""
