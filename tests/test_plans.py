"""Compare every plan that has an exact result with its reference DuckDB query."""

import importlib.util
import itertools

import pytest

from cutline import NoSamplesError
from cutline.plans.catalog import all_plans
from cutline.sources.tables import SCHEMAS
from tests.awkward_tables import (
    LONG_FOLDERS,
    START_TIME,
    make_edge_case_rows,
    write_edge_case_tables,
)
from tests.support import assert_same_table, run_sql


def _discover_plans_with_sql():
    for name, plan in all_plans().items():
        if importlib.util.find_spec(f"{plan.__module__}_sql"):
            sql_module = importlib.import_module(f"{plan.__module__}_sql")
            if hasattr(sql_module, name.upper()):
                yield name, (plan, getattr(sql_module, name.upper()))


PLANS = dict(_discover_plans_with_sql())

PLANS_REQUIRING_SAMPLES = {
    "feature_ablation",
    "fit_on_probability",
    "fit_one_vs_rest",
    "fit_samples",
    "fit_standardized",
    "fit_wide_samples",
    "fit_with_profiles",
    "resume_stored_models",
    "retrain_and_promote",
    "search_best_cutoff",
    "search_cutoff_lift",
    "search_cutoff_restart",
    "search_step_size",
    "search_then_classify",
    "search_with_holdout",
    "search_without_age_feature",
    "store_search_run",
    "train_classifier",
    "train_classifier_restart",
    "train_from_saved_weights",
}


def find_plans_using_tables(*tables):
    return [
        name
        for name, (_, sql) in PLANS.items()
        if any(table in sql for table in tables)
    ]


def assert_plan_matches_sql(spark, name, data_dir):
    plan, sql = PLANS[name]
    result = plan(spark, data_dir).toArrow()
    assert_same_table(result, run_sql(data_dir, sql))
    return result


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    overrides = {
        name: [] for name in SCHEMAS if name not in ("stored_models", "saved_states")
    }
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), **overrides)


@pytest.fixture(scope="module")
def tables_without_models(tmp_path_factory):
    return write_edge_case_tables(
        tmp_path_factory.mktemp("bare"), stored_models=[], saved_states=[]
    )


@pytest.fixture(scope="module")
def tables_with_non_finite_lines(tmp_path_factory):
    rows = make_edge_case_rows()
    sweep_lines = [
        "1,2,NaN,3,4,5,6",
        "1,-Infinity,20,3,4,5,6",
        "1,2,+Infinity,3,4,5,1e999",
    ]
    rows["sweep_lines"] += [
        (i, f"f{i}", "x", 1, START_TIME, line) for i, line in enumerate(sweep_lines)
    ]
    rows["labelled_lines"] += [
        (-1, "x", 1, START_TIME.replace(month=2), "1,-NaN,Infinity,1")
    ]
    return write_edge_case_tables(tmp_path_factory.mktemp("non-finite"), **rows)


@pytest.mark.parametrize("name", PLANS)
def test_typical_tables(spark, small_tables, name):
    assert len(assert_plan_matches_sql(spark, name, small_tables))


@pytest.mark.parametrize("name", PLANS)
def test_edge_case_tables(spark, awkward_tables, name):
    assert len(assert_plan_matches_sql(spark, name, awkward_tables))


@pytest.mark.parametrize("name", PLANS)
def test_no_samples(spark, empty_tables, name):
    if name in PLANS_REQUIRING_SAMPLES:
        with pytest.raises(NoSamplesError):
            assert_plan_matches_sql(spark, name, empty_tables)
    else:
        assert_plan_matches_sql(spark, name, empty_tables)


@pytest.mark.parametrize(
    "name", find_plans_using_tables("stored_models", "saved_states")
)
def test_no_models(spark, tables_without_models, name):
    if name == "retrain_and_promote":
        with pytest.raises(NoSamplesError):
            assert_plan_matches_sql(spark, name, tables_without_models)
    else:
        assert_plan_matches_sql(spark, name, tables_without_models)


@pytest.mark.parametrize(
    "name", find_plans_using_tables("stored_models", "saved_states", "category")
)
def test_model_count_exceeds_batch_size(spark, awkward_tables, tiny_waves, name):
    assert_plan_matches_sql(spark, name, awkward_tables)


@pytest.mark.parametrize(
    "name", find_plans_using_tables("sweep_lines", "labelled_lines")
)
def test_non_finite_lines(spark, tables_with_non_finite_lines, name):
    assert_plan_matches_sql(spark, name, tables_with_non_finite_lines)


@pytest.mark.parametrize(
    "name",
    [
        "read_sweep_folders",
        "search_best_cutoff",
        "search_cutoff_restart",
        "advance_search_state",
        "classify_text_folders",
    ],
)
def test_long_folder_names(spark, tmp_path, name):
    folder_names = itertools.cycle(LONG_FOLDERS)
    lines = [
        (line_id, next(folder_names), *rest)
        for line_id, _, *rest in make_edge_case_rows()["sweep_lines"]
    ]
    assert len(
        assert_plan_matches_sql(
            spark, name, write_edge_case_tables(tmp_path, sweep_lines=lines)
        )
    )
