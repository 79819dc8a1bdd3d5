import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cutline import threshold_label, to_samples, validate
from cutline.operators.diagnostics import class_balance, describe_features, standardize
from cutline.operators.lookups import with_rank
from cutline.operators.skew import skew_join
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    make_unlabelled_df,
)

SAMPLE_SCHEMA = "id int, features array<double>, label double"
VALID_ROWS = [
    (0, [0.0, -0.0], 1.0),
    (1, [math.nan, 1.0], 3.0),
    (2, [1.0, -math.inf], 0.0),
]
INVALID_ROWS = [
    (3, None, 1.0),
    (4, [], 1.0),
    (5, [1.0] * 3, 1.0),
    (6, [0.0, None], 1.0),
]
UNLABELLED_ROW = (7, [1.0, 2.0], None)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_to_samples_assembles_features_in_order(spark):
    df = make_df(
        spark, [(3, True, " 2e1 "), (None, False, "junk")], "a int, b boolean, c string"
    )
    samples = to_samples(df, ["c", F.lit(1), "a"], label="b")
    assert samples.columns == ["a", "b", "c", "features", "label"]
    assert samples.select("features", "label").collect() == [
        ([20, 1, 3], 1),
        ([None, 1, None], 0),
    ]


def test_to_samples_casts_array_column_to_features(spark):
    samples = to_samples(
        make_df(spark, [([0.5, None],)], "embedding array<float>"), "embedding"
    )
    assert samples.dtypes[-1] == ("features", "array<double>")
    assert samples.first().features == [0.5, None]


def test_validate_drops_invalid_rows(spark):
    samples = make_df(
        spark, [*VALID_ROWS, *INVALID_ROWS, UNLABELLED_ROW], SAMPLE_SCHEMA
    )
    assert ids(validate(samples, 2, "drop")) == [0, 1, 2]
    assert ids(validate(samples, 2, "drop", labelled=False)) == [0, 1, 2, 7]
    assert ids(validate(samples, 2, "drop", finite=True)) == [0]


@pytest.mark.parametrize("row", [*INVALID_ROWS, UNLABELLED_ROW])
def test_validate_raises_on_invalid_row(spark, row):
    assert validate(make_df(spark, VALID_ROWS, SAMPLE_SCHEMA), 2).count() == 3
    with pytest.raises(SparkRuntimeException, match="Invalid sample"):
        validate(make_df(spark, [*VALID_ROWS, row], SAMPLE_SCHEMA), 2).count()


def test_threshold_is_inclusive_and_labels_nan_as_zero(spark):
    ages = make_df(spark, [(9.0,), (10.0,), (math.nan,), (math.inf,)], "age double")
    assert [row.label for row in threshold_label(ages, "age", 10).collect()] == [
        0,
        1,
        0,
        1,
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 7, 8, 9])
def test_with_rank_counts_bounds_at_or_below_value(spark, size):
    bounds = [2 * (i // 2 + i) for i in range(size)]
    values = [None, *range(-1, 27)]
    df = make_df(spark, [(value,) for value in values], "value int")
    ranked = with_rank(
        df, "rank", F.col("value"), F.lit(bounds).cast("array<int>"), size
    )
    expected = [
        (v, 0 if v is None else sum(bound <= v for bound in bounds)) for v in values
    ]
    assert_same_rows(ranked.collect(), expected)


def test_class_balance_accepts_unsorted_cutoffs(spark):
    ages = make_df(spark, [(1.0,), (5.0,), (5.0,), (math.nan,)], "age double")
    assert_same_rows(
        class_balance(ages, "age", [9, 0, 5]).collect(),
        [(0, 4, 3, 1, 0.25), (5, 4, 2, 2, 0.5), (9, 4, 0, 4, 0.0)],
    )


def test_describe_features_without_finite_values(spark):
    stats = describe_features(
        make_unlabelled_df(spark, [[None], [math.nan], [1.0, 2.0]]), 1
    )
    assert stats.collect() == [(0, 1, 1, 0, 0, None, None, None, None)]


def test_standardize_preserves_constant_feature(spark):
    scaled, scales = standardize(
        make_unlabelled_df(spark, [[0.1, 1.0], [0.1, 5.0]] * 21), 2
    )
    assert {tuple(row.features) for row in scaled.collect()} == {
        (0.1, -1.0),
        (0.1, 1.0),
    }
    assert_same_rows(scales.collect(), [(0, 0.1, 0.0), (1, 3.0, 2.0)])


def test_skew_join_salts_only_when_hot_key_exists(spark):
    keys = [1] * 50 + [2, 2, 3, None, None]
    skewed_df = make_df(
        spark, [(key, "copy") for key in keys], "key long, payload string"
    )
    lookup_df = make_df(
        spark, [(1, "a"), (2, "b"), (4, "d"), (None, "none")], "key long, value string"
    )
    expected = [(1, "copy", "a")] * 50 + [(2, "copy", "b")] * 2
    salted = skew_join(skewed_df, lookup_df, "key", hot_key_rows=10)
    unsalted = skew_join(skewed_df, lookup_df, "key")
    assert "_salt" in get_physical_plan(salted) and "_salt" not in get_physical_plan(
        unsalted
    )
    assert_same_rows(salted.collect(), expected)
    assert_same_rows(unsalted.collect(), expected)
