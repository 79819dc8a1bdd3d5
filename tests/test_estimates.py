"""Tests that compare the approximate plans with exact results."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cutline import SEARCH, NoSamplesError
from cutline.operators.estimates import (
    estimate_best_cutoff,
    estimate_errors,
    sample_size,
)
from cutline.operators.quantiles import margin_quantiles
from cutline.passes.blocks import SampleBlocks
from cutline.plans import estimates, inputs_sql, searching_sql, streams_sql
from tests import by_hand
from tests.awkward_tables import write_edge_case_tables
from tests.support import count_calls, make_df, make_models_df, run_sql


@pytest.fixture(params=["awkward_tables", "large_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_as_dict(data_dir, sql, key_col, value_col):
    return {row[key_col]: row[value_col] for row in run_sql(data_dir, sql).to_pylist()}


def test_margin_quantiles(spark, tables):
    models_sql = inputs_sql.models(inputs_sql.finite("weights"))
    sql = f"""SELECT model_id, list(margin ORDER BY margin) AS margins
              FROM {inputs_sql.score_rows_sql(inputs_sql.FINITE_SAMPLES, models_sql)} GROUP BY model_id"""
    exact = {
        key.as_py(): value.values.to_numpy()
        for key, value in zip(*run_sql(tables, sql))
    }
    rows = estimates.approx_margin_quantiles(spark, tables).collect()
    assert len(rows) == len(estimates.MARGIN_PERCENTS) * len(exact)
    for model_id, pct, n, margin in rows:
        margins = exact[model_id]
        rank_lo, rank_hi = (
            np.searchsorted(margins, margin, side) for side in ("left", "right")
        )
        assert n == len(margins) and rank_lo < rank_hi
        assert (
            rank_lo <= (pct / 100 + 0.001) * n + 1
            and rank_hi >= (pct / 100 - 0.001) * n - 1
        )


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize(
    "order", ["id", "id * 7919 % 200003"], ids=["ascending", "scattered"]
)
def test_downsampled_margins_stay_within_rank_error_bound(spark, order, partitions):
    n = 200_003
    samples = spark.range(n, numPartitions=partitions).selectExpr(
        f"array({order}) AS features"
    )
    result = margin_quantiles(
        samples, make_models_df(spark, [1.0]), 1, range(101)
    ).collect()
    assert len(result) == 101 and all(
        row.n == n and row.margin.is_integer() for row in result
    )
    assert max(abs(row.margin - n * row.pct / 100) for row in result) <= n / 1000


def test_model_errors(spark, tables):
    exact = query_as_dict(
        tables, streams_sql.STREAM_RUNNING_GRADIENTS, "model_id", "mse"
    )
    rows = estimates.approx_model_error(spark, tables).collect()
    assert {row.model_id: row.estimated_mse for row in rows} == pytest.approx(
        exact, abs=0.02
    )


def test_cutoff_search(spark, tables):
    exact = query_as_dict(
        tables, searching_sql.SEARCH_CUTOFF_RESTART, "cutoff", "best_mse"
    )
    ((cutoff, estimated_mse),) = estimates.approx_cutoff_search(spark, tables).collect()
    assert exact[cutoff] <= min(exact.values()) + 0.01
    assert estimated_mse == pytest.approx(exact[cutoff], abs=0.01)


def test_misclassified_subjects(spark, tables):
    sql = f"""SELECT model_id, list(subject_id) FILTER (prediction <> label) AS wrong
              FROM {inputs_sql.score_rows_sql(inputs_sql.BINARY_SAMPLES, inputs_sql.LABEL_MODELS)}
              WHERE subject_id IS NOT NULL GROUP BY model_id"""
    exact = query_as_dict(tables, sql, "model_id", "wrong")
    rows = estimates.approx_misclassified_subjects(spark, tables).collect()
    assert len(rows) == len(exact)
    for model_id, wrong_rows, wrong_subjects in rows:
        misclassified_ids = exact[model_id] or []
        assert wrong_rows == len(misclassified_ids)
        assert wrong_subjects == pytest.approx(
            len(set(misclassified_ids)), rel=0.05, abs=2
        )


@pytest.mark.parametrize("size", ["awkward_tables", "medium_tables"])
def test_quantile_cutoffs(spark, request, size):
    tables = request.getfixturevalue(size)
    features = run_sql(tables, f"SELECT {inputs_sql.X7} FROM {inputs_sql.SWEEP_ROWS}")
    rows = list(zip(*features.to_pydict().values()))
    sorted_x1 = np.sort(features["x1"])
    result = sorted(estimates.search_quantile_cutoffs(spark, tables).collect())
    assert [row.pct for row in result] == list(estimates.DECILES)
    for pct, n, cutoff, rounds, best_mse in result:
        ranks = 1 + np.flatnonzero(sorted_x1 == cutoff)
        assert n == len(rows) and abs(ranks - n * pct / 100).min() <= 0.005 * n + 1
        history = by_hand.train(by_hand.with_cutoff_labels(rows, 1, cutoff), SEARCH)
        assert (rounds, best_mse) == (len(history), min(mse for _, mse, _ in history))


def test_sample_grows_when_most_lines_are_malformed(spark):
    # Synthetic input in which only one line in fifty is well-formed.
    line = (
        F.when(F.col("id") % 50 > 0, "junk")
        .when(F.col("id") % 200 == 0, "0")
        .otherwise("9")
    )
    lines = spark.range(200 * sample_size(0.1)).select(line.alias("line"))
    model = make_models_df(spark, [1.0], cutoffs=[5.0])
    (row,) = estimate_errors(
        lines, model, 1, F.get("features", 0), tolerance=0.1
    ).collect()
    assert (
        row.estimated_mse == pytest.approx(0.25, abs=0.05) and row.estimated_mse != 0.25
    )


def test_sampled_search_scales_updates_to_full_input(spark):
    rng = random.Random(5)
    cutoffs = [-1 / 256, 1 / 256]
    rows = [
        (rng.randrange(-40, 40) / 1024, rng.randrange(-80, 80) / 1024)
        for _ in range(20_000)
    ]
    lines = make_df(spark, [(f"{x0},{x1}",) for x0, x1 in rows], "line string")
    result = estimate_best_cutoff(
        lines, 2, F.get("features", 0), cutoffs, tolerance=0.05
    ).first()
    exact = by_hand.lowest_error(rows, 0, result.cutoff, SEARCH)
    assert result.estimated_mse == pytest.approx(exact, abs=0.05)


@pytest.fixture(scope="module")
def many_lines(large_tables):
    return pq.read_table(f"{large_tables}/sweep_lines.parquet")


@pytest.fixture(scope="module")
def many_rows(large_tables):
    table = run_sql(
        large_tables, f"SELECT {inputs_sql.X7} FROM {inputs_sql.SWEEP_ROWS}"
    )
    return np.column_stack(table.columns)


@np.errstate(all="ignore")
def lowest_error(rows, cutoff):
    labels = 1.0 * (rows[:, 2] >= cutoff)
    weights = np.ones(7)
    errors = []
    while len(errors) < SEARCH.max_rounds and min(errors, default=1) > SEARCH.tol:
        residuals = (rows @ weights >= by_hand.DECISION_THRESHOLD) - labels
        weights = weights - SEARCH.step_size * np.einsum("i,ij->j", residuals, rows)
        errors.append(np.mean((rows @ weights >= by_hand.DECISION_THRESHOLD) != labels))
    return min(errors)


@pytest.mark.parametrize("place", [0, 1000, -1])
@pytest.mark.parametrize("value", ["NaN", "-Infinity", "1e12", "1000000000000"])
def test_sampled_search_accounts_for_outlier_at_any_position(
    spark, monkeypatch, tmp_path, many_lines, many_rows, value, place
):
    lines = many_lines["line"].to_pylist()
    lines.insert(place, f"1,{value},20,0,0,0,0")
    pq.write_table(pa.table({"line": lines}), tmp_path / "sweep_lines.parquet")
    passes = count_calls(monkeypatch, SampleBlocks, "add_up")
    ((cutoff, estimated_mse),) = estimates.approx_cutoff_search(
        spark, str(tmp_path)
    ).collect()
    rows = np.vstack([many_rows, [1, float(value), 20, 0, 0, 0, 0]])
    exact = [lowest_error(rows, candidate) for candidate in range(46)]
    assert exact[cutoff] <= min(exact) + 0.01
    assert estimated_mse == pytest.approx(exact[cutoff], abs=0.01)
    assert passes[0][0].n < len(rows) / 2


def test_clean_input_is_still_sampled(spark, monkeypatch, large_tables, many_rows):
    passes = count_calls(monkeypatch, SampleBlocks, "add_up")
    estimates.approx_cutoff_search(spark, large_tables)
    assert max(blocks.n for blocks, *_ in passes) < len(many_rows) / 2


def test_empty_input(spark, tmp_path):
    tables = write_edge_case_tables(tmp_path, sweep_lines=[], samples=[])
    for plan in (
        estimates.approx_margin_quantiles,
        estimates.approx_model_error,
        estimates.approx_misclassified_subjects,
        estimates.search_quantile_cutoffs,
    ):
        assert plan(spark, tables).collect() == []
    with pytest.raises(NoSamplesError):
        estimates.approx_cutoff_search(spark, tables)
