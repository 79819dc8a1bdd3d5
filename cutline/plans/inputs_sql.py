"""Shared DuckDB SQL for the ``*_sql`` modules: input selection, scoring and training.

The tests use these queries as an independent reference implementation. They favour readability
over performance and share no code with the operators.
"""

from collections.abc import Iterable, Sequence

# Matches a number, optionally padded with whitespace or control characters.
NUMBER_PATTERN = (
    r"[\x00-\x20]*([+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))"
    r"[\x00-\x20]*"
)

THREE = range(3)
SEVEN = range(7)
WIDE = range(128)


def expand_template(
    template: str, positions: Iterable[int], separator: str = ", "
) -> str:
    """Repeat the template for each position, replacing ``#`` with the position."""
    return separator.join(
        template.replace("#", str(position)) for position in positions
    )


def number(text: str) -> str:
    """Build an expression that parses text as a double, or returns null if it is not numeric."""
    return f"TRY_CAST(regexp_extract({text}, '^{NUMBER_PATTERN}$', 1) AS DOUBLE)"


def complete(vector: str, size: int = 7) -> str:
    """Build a predicate that checks a list has exactly ``size`` elements, all non-null."""
    return f"(len({vector}) = {size} AND list_count({vector}) = {size})"


def finite(vector: str, size: int = 7) -> str:
    """Build a predicate that checks a list has exactly ``size`` elements, all finite."""
    return f"(len({vector}) = {size} AND len([v FOR v IN {vector} IF isfinite(v)]) = {size})"


def threshold_indicator(value: str, threshold: str) -> str:
    """Build an expression that is 1 if ``value >= threshold``, else 0. NaN values give 0."""
    return f"CAST(NOT isnan({value}) AND {value} >= {threshold} AS DOUBLE)"


def margin(positions: Iterable[int] = SEVEN) -> str:
    """Build an expression for the dot product of the ``w#`` and ``x#`` columns."""
    return f"({expand_template('w# * x#', positions, ' + ')})"


PREDICTION = threshold_indicator("margin", "-pow(2, -24)")
PROBABILITY = "1 / (1 + exp(-margin))"

X7, W7, W3 = (
    expand_template("x#", SEVEN),
    expand_template("w#", SEVEN),
    expand_template("w#", THREE),
)


def parse_fields_sql(table: str, num_fields: int) -> str:
    """Build a subquery that adds ``numbers``, each line's first ``num_fields`` fields as doubles."""
    numbers = (
        f"[{number('field')} FOR field IN string_split(line, ',')[1:{num_fields}]]"
    )
    return f"(SELECT *, {numbers} AS numbers FROM {table})"


SWEEP_ROWS = f"""(
    SELECT line_id, folder, landed_at, {expand_template("numbers[# + 1] AS x#", SEVEN)}
    FROM {parse_fields_sql("sweep_lines", 7)} WHERE {complete("numbers")})"""

LABELLED_ROWS = f"""(
    SELECT landed_at, {expand_template("numbers[# + 1] AS x#", THREE)}, numbers[4] AS label
    FROM {parse_fields_sql("labelled_lines", 4)} WHERE {complete("numbers", 4)})"""


def samples(
    where: str, table: str = "samples", positions: Sequence[int] = SEVEN
) -> str:
    """Build a subquery that filters typed samples and expands features into ``x#`` columns."""
    columns = expand_template("features[# + 1]::DOUBLE AS x#", positions)
    return f"(SELECT *, {columns} FROM {table} WHERE {where})"


COMPLETE_SAMPLES = samples(complete("features"))
FINITE_SAMPLES = samples(finite("features"))
TRAINABLE_SAMPLES = samples(f"{finite('features')} AND isfinite(label)")
BINARY_SAMPLES = samples(f"{finite('features')} AND label IN (0, 1)")

RELABELLED_SAMPLES = f"""(
    SELECT received_at, {X7}, report_id IS NOT NULL AS reported,
           if(reported, r.label, s.label) AS label
    FROM (SELECT DISTINCT ON (sample_id) * FROM {FINITE_SAMPLES}) AS s
    LEFT JOIN (
        SELECT DISTINCT ON (sample_id) * FROM label_reports
        ORDER BY reported_at DESC, report_id DESC
    ) AS r USING (sample_id))"""


def models(where: str, positions: Sequence[int] = SEVEN) -> str:
    """Build a subquery that filters stored models and expands weights into ``w#`` columns."""
    return f"(SELECT *, {expand_template('weights[# + 1] AS w#', positions)} FROM stored_models WHERE {where})"


LABEL_MODELS = models(f"cutoff IS NULL AND {finite('weights')}")
CUTOFF_MODELS = models(f"isfinite(cutoff) AND {finite('weights')}")
LATEST_MODEL = (
    f"(FROM {LABEL_MODELS} ORDER BY published_at DESC, model_id DESC LIMIT 1)"
)


def score_rows_sql(
    rows_sql: str, models_sql: str, on: str = "true", positions: Sequence[int] = SEVEN
) -> str:
    """Build a join of rows and models that adds ``margin``, ``probability`` and ``prediction``."""
    return f"""(
    SELECT *, {PROBABILITY} AS probability, {PREDICTION} AS prediction
    FROM (SELECT *, {margin(positions)} AS margin FROM {rows_sql} JOIN {models_sql} ON {on}))"""


def ones(keys_sql: str, positions: Sequence[int] = SEVEN) -> str:
    """Build a query that adds initial weights of 1 to each row of ``keys_sql``."""
    return f"SELECT *, {expand_template('1e0 AS w#', positions)} FROM ({keys_sql})"


def training(
    rows_sql: str,
    positions: Sequence[int] = SEVEN,
    starts: str | None = None,
    key: str = "model_id",
    label: str = "label",
    sees: str = "true",
    output: str = "prediction",
    step: str = "5e-2",
    tol: str = "1e-1",
    max_rounds: int = 100,
    chained: bool = False,
) -> str:
    """Build a recursive ``WITH`` clause that trains each initial model in ``starts``.

    ``sees`` is the join condition that selects each model's training rows from ``data``.

    The clause defines ``history`` (one row per ``key`` and round) and ``outcome`` (each key's final
    round). ``passes`` also includes round 0, which holds the initial weights. If ``chained``, each
    finished model's weights warm-start the model with the next ``model_id``.
    """
    weights = expand_template("w#", positions)

    def evaluate_round_sql(states: str) -> str:
        return f"""
        SELECT {key}, round_no, {weights}, count(*) AS n, sum(r * r) AS sse, sse / n AS mse,
               mse <= {tol} AS converged,
               round_no > 0 AND (converged OR round_no = {max_rounds}) AS finished,
               {expand_template("sum(r * x#) AS g#", positions)}
        FROM (SELECT *, {output} - {label} AS r FROM {score_rows_sql("data", states, sees, positions)})
        GROUP BY {key}, round_no, {weights}"""

    initial_states = f"(SELECT *, 0 AS round_no FROM ({starts or ones('SELECT 0 AS model_id', positions)}))"
    next_states = f"""
        SELECT {key}, round_no + 1 AS round_no, {expand_template(f"w# - {step} * g# AS w#", positions)}
        FROM passes WHERE NOT finished"""
    if chained:
        next_states += (
            f" UNION ALL SELECT model_id + 1, 0, {weights} FROM passes WHERE finished"
        )
    return f"""
WITH RECURSIVE
data AS MATERIALIZED {rows_sql},
passes AS ({evaluate_round_sql(initial_states)} UNION ALL {evaluate_round_sql(f"({next_states})")}),
history AS (FROM passes WHERE round_no > 0),
outcome AS (SELECT *, round_no AS rounds FROM passes WHERE finished)"""
