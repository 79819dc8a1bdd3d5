"""DuckDB SQL equivalents of the plans in ``training``."""

from cutline.plans.inputs_sql import (
    LABEL_MODELS,
    LABELLED_ROWS,
    LATEST_MODEL,
    RELABELLED_SAMPLES,
    SEVEN,
    THREE,
    TRAINABLE_SAMPLES,
    W3,
    W7,
    WIDE,
    X7,
    expand_template,
    finite,
    ones,
    samples,
    score_rows_sql,
    training,
)

TRAIN_CLASSIFIER = f"""
{training(LABELLED_ROWS, THREE)}
SELECT rounds, n, (SELECT count(*) FROM labelled_lines) - n AS skipped, mse, converged, {W3}
FROM outcome"""

TRAIN_CLASSIFIER_RESTART = f"""
{training(LABELLED_ROWS, THREE)}
SELECT round_no, n, sse, mse, converged, {W3} FROM history"""

FIT_ON_PROBABILITY = f"""
{training(LABELLED_ROWS, THREE, output="probability")}
SELECT round_no, n, mse, converged, {W3} FROM history"""

_STEP_SIZES = """
FROM (VALUES (1, 1e-1), (2, 5e-2), (3, 1e-3), (4, 1e-5), (5, 1e-7))
     AS sizes(candidate, step_size)"""

SEARCH_STEP_SIZE = f"""
{training(LABELLED_ROWS, THREE, ones(_STEP_SIZES, THREE), "candidate, step_size", step="step_size")}
SELECT candidate, step_size, rounds, mse, converged, {W3},
       row_number() OVER (ORDER BY mse, rounds, candidate) = 1 AS is_best
FROM outcome"""

FIT_SAMPLES = f"""
{training(TRAINABLE_SAMPLES)}
SELECT round_no, n, sse, mse, converged, {W7} FROM history"""

RESUME_STORED_MODELS = f"""
{training(TRAINABLE_SAMPLES, starts=f"SELECT model_id, {W7} FROM {LABEL_MODELS}")}
SELECT model_id, n, rounds, mse, converged, {W7} FROM outcome"""

_SITE_INITIAL_WEIGHTS = ones("SELECT DISTINCT site AS own FROM data")

FIT_PER_SITE = f"""
{training(TRAINABLE_SAMPLES, starts=_SITE_INITIAL_WEIGHTS, key="own", sees="site IS NOT DISTINCT FROM own")}
SELECT own AS site, n, rounds, mse, converged, {W7} FROM outcome"""

_SUBJECT_INITIAL_WEIGHTS = f"SELECT own, {W7} FROM (SELECT DISTINCT subject_id AS own FROM data), {LATEST_MODEL}"

FIT_PER_SUBJECT = f"""
{training(TRAINABLE_SAMPLES, starts=_SUBJECT_INITIAL_WEIGHTS, key="own", sees="subject_id = own")}
SELECT own AS subject_id, n, rounds, mse, converged, {W7} FROM outcome"""

_SAMPLES_WITH_FOLD = (
    f"(SELECT *, (sample_id % 5 + 5) % 5 AS part FROM {TRAINABLE_SAMPLES})"
)
_FOLD_INITIAL_WEIGHTS = ones("SELECT range::INTEGER AS fold FROM range(5)")

CROSS_VALIDATE_FIT = f"""
{training(_SAMPLES_WITH_FOLD, starts=_FOLD_INITIAL_WEIGHTS, key="fold", sees="part <> fold")}
SELECT fold, n AS n_train, coalesce(tested, 0) AS n_test, rounds, mse AS train_mse, test_mse
FROM outcome LEFT JOIN (
    SELECT fold, count(*) AS tested, avg(pow(prediction - label, 2)) AS test_mse
    FROM {score_rows_sql("data", "outcome", "part = fold")} GROUP BY fold) USING (fold)"""

_FEATURE_STATS = f"""(
    SELECT {expand_template("avg(x#) AS m#, if(min(x#) = max(x#), 0, stddev_pop(x#)) AS s#", SEVEN)}
    FROM {TRAINABLE_SAMPLES})"""
_STANDARDIZED_SAMPLES = f"""(
    SELECT label, {expand_template("if(s# = 0, x#, (x# - m#) / s#) AS x#", SEVEN)}
    FROM {TRAINABLE_SAMPLES}, {_FEATURE_STATS})"""

FIT_STANDARDIZED = f"""
{training(_STANDARDIZED_SAMPLES)}
SELECT unnest(range(7))::INTEGER AS feature_no, unnest([{expand_template("m#", SEVEN)}]) AS mean_value,
       unnest([{expand_template("s#", SEVEN)}]) AS std_value, unnest([{W7}]) AS weight, rounds, mse
FROM outcome, {_FEATURE_STATS}"""

_ABLATED_SAMPLES = f"""(
    SELECT blank, label, {expand_template("if(blank = #, 0, x#) AS x#", SEVEN)}
    FROM {TRAINABLE_SAMPLES}, range(-1, 7) AS positions(blank))"""
_ABLATION_INITIAL_WEIGHTS = ones("SELECT range::INTEGER AS left_out FROM range(-1, 7)")

FEATURE_ABLATION = f"""
{training(_ABLATED_SAMPLES, starts=_ABLATION_INITIAL_WEIGHTS, key="left_out", sees="blank = left_out")}
SELECT left_out, n, max(round_no) AS rounds, min(mse) AS best_mse,
       arg_max(mse, round_no) AS last_mse, last_mse <= 1e-1 AS converged
FROM history GROUP BY left_out, n"""


def _wide_samples_sql(condition: str) -> str:
    return samples(f"{finite('features', 128)} AND {condition}", "wide_samples", WIDE)


FIT_WIDE_SAMPLES = f"""
{training(_wide_samples_sql("isfinite(label)"), WIDE)}
SELECT unnest(range(128))::INTEGER AS feature_no, unnest([{expand_template("w#", WIDE)}]) AS weight,
       n, rounds, mse, converged
FROM outcome"""

_CATEGORY_INITIAL_WEIGHTS = ones("SELECT DISTINCT category AS own FROM data", WIDE)
_NUMBERED_VECTORS = (
    f"(SELECT *, row_number() OVER () AS delivery FROM {_wide_samples_sql('true')})"
)

FIT_ONE_VS_REST = f"""
{training(_wide_samples_sql("category IS NOT NULL"), WIDE, _CATEGORY_INITIAL_WEIGHTS, "own", "(category = own)::DOUBLE")}
SELECT vector_id, category, first(own ORDER BY margin DESC, own) AS predicted_category
FROM {score_rows_sql(_NUMBERED_VECTORS, "outcome", positions=WIDE)}
GROUP BY delivery, vector_id, category"""

_WITH_BASELINE = f"""(
    SELECT {X7}, baseline::DOUBLE AS x7, s.label
    FROM {TRAINABLE_SAMPLES} AS s JOIN subject_profiles USING (subject_id)
    WHERE isfinite(baseline))"""

FIT_WITH_PROFILES = f"""
{training(_WITH_BASELINE, range(8))}
SELECT n, rounds, mse, converged, {W7}, w7 FROM outcome"""

_MONTHLY = f"""(
    SELECT *, date_trunc('month', observed_at)::DATE AS month_start,
           dense_rank() OVER (ORDER BY month_start) - 1 AS month_no
    FROM {TRAINABLE_SAMPLES} WHERE observed_at IS NOT NULL)"""

RETRAIN_MONTHLY = f"""
{training(_MONTHLY, sees="month_no = model_id", chained=True)}
SELECT month_start, n, mse_before, rounds, mse, {W7}
FROM outcome
JOIN (SELECT model_id, mse AS mse_before FROM passes WHERE round_no = 0) USING (model_id)
JOIN (SELECT DISTINCT month_no AS model_id, month_start FROM data) USING (model_id)"""


def _relabelled_split_sql(comparison: str) -> str:
    condition = f"isfinite(label) AND received_at {comparison} TIMESTAMP '2025-06-01'"
    return f"(FROM {RELABELLED_SAMPLES} WHERE {condition})"


def _test_error_sql(model_sql: str) -> str:
    return f"(SELECT avg(pow(prediction - label, 2)) FROM {score_rows_sql(_relabelled_split_sql('>='), model_sql)})"


RETRAIN_AND_PROMOTE = f"""
{training(_relabelled_split_sql("<"), starts=f"SELECT model_id, {W7} FROM {LATEST_MODEL}")}
SELECT *, test_mse < incumbent_test_mse AS promoted FROM (
    SELECT model_id AS incumbent_id, n AS n_train,
           (SELECT count(*) FROM {_relabelled_split_sql(">=")}) AS n_test, rounds, mse AS train_mse, {W7},
           {_test_error_sql("outcome")} AS test_mse, {_test_error_sql(LATEST_MODEL)} AS incumbent_test_mse
    FROM outcome)"""
