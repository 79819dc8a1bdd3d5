"""DuckDB reference queries for the plans in ``saved_states``."""

from cutline.plans.inputs_sql import (
    LABELLED_ROWS,
    SEVEN,
    SWEEP_ROWS,
    THREE,
    W3,
    W7,
    expand_template,
    number,
    threshold_indicator,
    score_rows_sql,
    training,
)

READ_SAVED_STATES = rf"""
SELECT state_id, trainer,
       coalesce(list_count(numbers) = dim
                AND (trainer = 'single' OR (whole_number AND error IS NOT NULL)), false) AS usable,
       CASE WHEN usable THEN numbers END AS weights,
       CASE WHEN usable AND trainer = 'sweep' THEN TRY_CAST(cutoff_line AS INTEGER) END AS cutoff,
       CASE WHEN usable AND trainer = 'sweep' THEN error END AS best_mse
FROM (
    SELECT *,
           CASE WHEN weight_text = '' THEN [0e0 FOR j IN range(dim)]
                ELSE [{number("field")} FOR field IN string_split(weight_line, ',')[1:dim]]
                END AS numbers,
           regexp_full_match(cutoff_line, '[+-]?[0-9]{{1,9}}') AS whole_number,
           {number("error_line")} AS error
    FROM (
        SELECT *, CASE trainer WHEN 'single' THEN 3 WHEN 'sweep' THEN 7 END AS dim,
               regexp_extract(weight_text, '^[^\r\n]*') AS weight_line,
               regexp_extract(cutoff_text, '^[^\r\n]*') AS cutoff_line,
               regexp_extract(error_text, '^[^\r\n]*') AS error_line
        FROM saved_states))"""

_WEIGHT_FILES = f"""
SELECT state_id, {expand_template("weights[# + 1] AS w#", THREE)}
FROM ({READ_SAVED_STATES}) WHERE usable AND trainer = 'single'"""

_SEARCH_STATES = f"""
SELECT state_id, cutoff, best_mse AS saved, {expand_template("weights[# + 1] AS w#", SEVEN)}
FROM ({READ_SAVED_STATES}) WHERE usable AND trainer = 'sweep'"""

_SCORED_LINES = score_rows_sql(LABELLED_ROWS, f"({_WEIGHT_FILES})", positions=THREE)

TRAIN_FROM_SAVED_WEIGHTS = f"""
{training(LABELLED_ROWS, THREE, _WEIGHT_FILES, key="state_id")}
SELECT state_id, n, rounds, mse, converged, {W3} FROM outcome"""

UPDATE_WEIGHT_FILES = f"""
SELECT state_id, coalesce(lines, 0) AS n, {expand_template("coalesce(s#, 0) AS g#", THREE)},
       {expand_template("w# - 5e-2 * g# AS w#", THREE)}
FROM ({_WEIGHT_FILES}) LEFT JOIN (
    SELECT state_id, count(*) AS lines, {expand_template("sum((prediction - label) * x#) AS s#", THREE)}
    FROM {_SCORED_LINES} GROUP BY state_id) USING (state_id)"""

REPORT_SAVED_ERROR = f"""
SELECT state_id, count(*) AS n, sum(pow(prediction - label, 2)) AS sse, sse / n AS mse,
       mse <= 1e-1 AS converged
FROM {_SCORED_LINES} GROUP BY state_id"""

_ONE_SEARCH_ROUND = training(
    SWEEP_ROWS,
    starts=_SEARCH_STATES,
    key="state_id, cutoff, saved",
    label=threshold_indicator("x2", "cutoff"),
    step="1e-1",
    tol="5e-1",
    max_rounds=1,
)

ADVANCE_SEARCH_STATE = f"""
{_ONE_SEARCH_ROUND}
SELECT state_id, cutoff, n, mse, converged,
       CASE WHEN NOT isnan(saved) AND mse < saved THEN mse ELSE saved END AS best_mse, {W7}
FROM outcome"""
