"""DuckDB SQL equivalents of the plans in ``searching``."""

from collections.abc import Sequence

from cutline.plans.inputs_sql import (
    COMPLETE_SAMPLES,
    SEVEN,
    SWEEP_ROWS,
    W7,
    expand_template,
    ones,
    threshold_indicator,
    score_rows_sql,
    training,
)
from cutline.plans.preparation_sql import CUTOFF_CLASS_BALANCE

_READING_POSITIONS = (0, 1, 3, 4, 5, 6)
_CUTOFFS = "(SELECT range::INT AS cutoff FROM range(46))"
_LABEL = threshold_indicator("x2", "cutoff")
_BEST_CUTOFF_ORDER = "best_mse, if(best_mse < 1, cutoff, -cutoff)"


def _build_search_sql(
    rows_sql: str = SWEEP_ROWS,
    positions: Sequence[int] = SEVEN,
    tol: str = "5e-1",
    per: str = "0",
) -> str:
    """Build the CTEs for a cutoff search grouped by the expression ``per``.

    Extends the training CTEs with ``best`` (each cutoff's best round) and ``winner`` (each
    group's best cutoff).
    """
    model_keys_sql = f"FROM (SELECT DISTINCT {per} AS own FROM data), {_CUTOFFS}"
    training_ctes = training(
        rows_sql,
        positions,
        ones(model_keys_sql, positions),
        key="own, cutoff",
        label=_LABEL,
        sees=f"own = {per}",
        step="1e-1",
        tol=tol,
        max_rounds=3,
    )
    return f"""{training_ctes},
best AS (
    SELECT *, mse AS best_mse, round_no AS best_round,
           max(round_no) OVER (PARTITION BY own, cutoff) AS rounds
    FROM history QUALIFY row_number() OVER (PARTITION BY own, cutoff ORDER BY mse, round_no) = 1),
winner AS (FROM best QUALIFY row_number() OVER (PARTITION BY own ORDER BY {_BEST_CUTOFF_ORDER}) = 1)"""


SEARCH_BEST_CUTOFF = (
    f"{_build_search_sql()} SELECT cutoff, best_mse, best_round, n, {W7} FROM winner"
)

SEARCH_CUTOFF_RESTART = f"""
{_build_search_sql()}
SELECT cutoff, n, rounds, best_mse, converged, {W7}
FROM outcome JOIN (SELECT cutoff, best_mse FROM best) USING (cutoff)"""

STORE_SEARCH_RUN = f"""
{_build_search_sql(tol="1e-1")}
SELECT cutoff, round_no, n, sse, mse, converged, {W7} FROM history"""

SEARCH_WITHOUT_AGE_FEATURE = f"""
{_build_search_sql(positions=_READING_POSITIONS)}
SELECT cutoff, rounds, best_mse, {expand_template("w#", _READING_POSITIONS)},
       cutoff = (SELECT cutoff FROM winner) AS is_winner
FROM best"""

SEARCH_CUTOFF_LIFT = f"""
{_build_search_sql()}
SELECT cutoff, n, best_mse, baseline_mse, baseline_mse - best_mse AS lift
FROM best JOIN ({CUTOFF_CLASS_BALANCE}) USING (cutoff, n)"""

SEARCH_CUTOFF_PER_FOLDER = f"""
{_build_search_sql(per="folder")}
SELECT own AS folder, n, cutoff, best_mse, best_round, {W7} FROM winner"""

SEARCH_THEN_CLASSIFY = f"""
{_build_search_sql()}
SELECT sample_id, cutoff, prediction FROM {score_rows_sql(COMPLETE_SAMPLES, "winner")}"""

_TRAIN_ROWS = f"(FROM {SWEEP_ROWS} WHERE landed_at < TIMESTAMP '2025-06-01')"
_HOLDOUT_ROWS = f"(FROM {SWEEP_ROWS} WHERE landed_at >= TIMESTAMP '2025-06-01')"

SEARCH_WITH_HOLDOUT = f"""
{_build_search_sql(_TRAIN_ROWS)}
SELECT cutoff, n AS n_train, coalesce(tested, 0) AS n_test, best_mse, test_mse
FROM best LEFT JOIN (
    SELECT cutoff, count(*) AS tested, avg(pow(prediction - {_LABEL}, 2)) AS test_mse
    FROM {score_rows_sql(_HOLDOUT_ROWS, "best")} GROUP BY cutoff) USING (cutoff)"""

BEST_ROUND_PER_CUTOFF = """
SELECT run_id, cutoff, if(mse < 1, mse, 1) AS best_mse, round_no, entry_id, weights
FROM round_history
QUALIFY row_number() OVER (PARTITION BY run_id, cutoff ORDER BY best_mse, round_no, entry_id) = 1"""

BEST_CUTOFF_PER_RUN = f"""
SELECT run_id, cutoff, best_mse, round_no, weights,
       count(*) OVER (PARTITION BY run_id) AS cutoffs_tried
FROM ({BEST_ROUND_PER_CUTOFF})
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY {_BEST_CUTOFF_ORDER}) = 1"""

AUDIT_SEARCH_RUNS = f"""
SELECT run_id, coalesce(list(cutoff ORDER BY cutoff) FILTER (done IS NULL), []) AS open_cutoffs,
       count(done) = 46 AS complete
FROM (FROM (SELECT DISTINCT run_id FROM round_history), {_CUTOFFS}) LEFT JOIN (
    SELECT DISTINCT run_id, cutoff, true AS done FROM round_history
    WHERE mse <= 5e-1 OR (round_no >= 3 AND mse IS NOT NULL)) USING (run_id, cutoff)
GROUP BY run_id"""
