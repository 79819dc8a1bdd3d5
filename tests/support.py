"""Helpers for comparing results and for building small inputs."""

import io
import itertools
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cutline.sources.files import SharedPath
from cutline.sources.tables import SCHEMAS


def make_df(spark, rows, schema):
    """Build a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_labelled_df(spark, rows):
    """Build a samples DataFrame, using the last value of each row as the label."""
    pairs = [(row[:-1], row[-1]) for row in rows]
    return make_df(spark, pairs, "features array<double>, label double")


def make_unlabelled_df(spark, rows):
    return make_df(spark, [(row,) for row in rows], "features array<double>")


def make_models_df(spark, *weights, cutoffs=None):
    """Build a models DataFrame with sequential model IDs starting at 1."""
    rows = zip(range(1, len(weights) + 1), cutoffs or [None] * len(weights), weights)
    return make_df(spark, rows, "model_id long, cutoff double, weights array<double>")


def write_text_folder(path: Path, *files):
    """Write one CSV file per list of lines (strings or numeric rows) and return the folder path."""
    path.mkdir(parents=True, exist_ok=True)
    for index, lines in enumerate(files):
        texts = (
            line if isinstance(line, str) else ",".join(map(str, line))
            for line in lines
        )
        (path / f"part-{index}.csv").write_text(
            "".join(f"{text}\n" for text in texts), "utf-8"
        )
    return str(path)


@contextmanager
def session_setting(spark, name, value):
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def run_sql(data_dir, sql) -> pa.Table:
    """Run a DuckDB query against the standard tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert [(f.name, _format_type(f.type)) for f in actual.schema] == [
        (f.name, _format_type(f.type)) for f in expected.schema
    ]
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with NaNs equal and a 1e-9 relative float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def get_physical_plan(df) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_calls(monkeypatch, target, method_name) -> list:
    """Spy on a method and return a list that records the positional arguments of each call."""
    calls, original = [], getattr(target, method_name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, spy)
    return calls


@contextmanager
def failing_write(name_part, after=0):
    """Inject a ``SharedPath.write_bytes`` failure and assert that the block raises it.

    Writes to paths containing ``name_part`` succeed ``after`` times, then fail.
    """
    original = SharedPath.write_bytes
    write_counter = itertools.count()

    def write_bytes(path, content):
        if name_part in str(path) and next(write_counter) >= after:
            raise OSError("storage is unavailable")
        original(path, content)

    with mock.patch.object(SharedPath, "write_bytes", write_bytes):
        with pytest.raises(Exception, match="storage is unavailable"):
            yield


def _format_type(data_type):
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 2, [_sort_key(element) for element in value]
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.9g}"))
    return 2, value


def _values_equal(actual, expected):
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-300)
    return actual == expected
