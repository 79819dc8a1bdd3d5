"""Tests for reading and writing folders of text files. The malformed lines are synthetic."""

import gzip
import itertools
import math
import re

import pytest
from pyspark.errors import SparkRuntimeException

from cutline import read_samples
from cutline.functions.vectors import MAX_UNROLLED_DIM
from cutline.operators.lines import audit_files, find_malformed_lines, parse_lines
from cutline.plans.inputs_sql import NUMBER_PATTERN
from cutline.sources.text import read_line_folders, read_lines, write_line_folders
from tests.awkward_tables import FOLDERS, LONG_FOLDERS, INVALID_NUMBERS
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    write_text_folder,
)

WELL_FORMED_LINES = ["1,2,3,1", "1,2,3,0,99", "1,2,3,1,", " 1 , 2 ,3e0,0"]
MALFORMED_LINES = ["1,2,3", "1,abc,3,1", "1,,3,1", "", "x0,x1,x2,y", '"1",2,3,1']


def make_lines_df(spark, lines):
    return make_df(spark, [(line,) for line in lines], "line string")


def test_drop_policy_keeps_well_formed_lines(spark, tmp_path):
    folder = write_text_folder(
        tmp_path, MALFORMED_LINES[:3] + WELL_FORMED_LINES, MALFORMED_LINES[3:]
    )
    samples = read_samples(spark, folder, 3, on_malformed="drop")
    assert samples.count() == 4
    expected = [([1, 2, 3], label) for label in (0, 0, 1, 1)]
    assert_same_rows(samples.select("features", "label").collect(), expected)


@pytest.mark.parametrize("line", MALFORMED_LINES)
def test_fail_policy_reports_line_and_file(spark, tmp_path, line):
    folder = write_text_folder(tmp_path, WELL_FORMED_LINES, [*WELL_FORMED_LINES, line])
    with pytest.raises(SparkRuntimeException) as exc_info:
        read_samples(spark, folder, 3).count()
    assert f"part-1.csv: '{line}'" in str(exc_info.value)


def test_unknown_policy_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="on_malformed"):
        read_samples(
            spark,
            write_text_folder(tmp_path, WELL_FORMED_LINES),
            3,
            on_malformed="ignore",
        )


def test_parses_non_finite_values_and_float_formats(spark):
    lines = make_lines_df(
        spark, ["NaN,-Infinity,+Infinity,1e999", "-.5,2.,+1.5E2,\t0.1 "]
    )
    assert_same_rows(
        parse_lines(lines, 3).select("features", "label").collect(),
        [([math.nan, -math.inf, math.inf], math.inf), ([-0.5, 2, 150], 0.1)],
    )


def test_non_numeric_fields_are_malformed(spark):
    lines = make_lines_df(spark, [f"1,{field},3" for field in INVALID_NUMBERS])
    actual = find_malformed_lines(lines, 3).select("reason", "bad_field").collect()
    assert actual == [("not_a_number", 1)] * len(INVALID_NUMBERS)


def test_parser_matches_number_pattern_on_short_fields(spark):
    tokens = ["0", "17", ".", "+", "-", "e", "E", " ", "\x1f", "_", "NaN", "Infinity"]
    fields = {"".join(parts) for parts in itertools.product(["", *tokens], repeat=4)}
    matches = ((field, re.fullmatch(NUMBER_PATTERN, field)) for field in fields)
    expected = [(field, [float(match[1])]) for field, match in matches if match]
    parsed = parse_lines(
        make_lines_df(spark, fields), 1, labelled=False, on_malformed="drop"
    )
    assert_same_rows(parsed.collect(), expected)


@pytest.mark.parametrize("dim", [MAX_UNROLLED_DIM - 1, 130])
def test_parses_lines_with_many_fields(spark, dim):
    valid_row = [str(number) for number in range(dim + 1)]
    malformed_rows = [valid_row[:-1], [*valid_row[:20], "NA", *valid_row[21:]]]
    lines = make_lines_df(
        spark, [",".join(fields) for fields in (valid_row, *malformed_rows)]
    )
    (sample,) = parse_lines(lines, dim, on_malformed="drop").collect()
    assert (sample.features, sample.label) == (list(range(dim)), dim)
    actual = (
        find_malformed_lines(lines, dim + 1).select("reason", "bad_field").collect()
    )
    assert actual == [("too_few_fields", dim), ("not_a_number", 20)]


def test_malformed_line_reports_first_matching_reason(spark):
    expected = [
        (" \t", "blank", 0),
        ("1,2", "too_few_fields", 2),
        ("x,2", "too_few_fields", 0),
    ]
    lines = make_lines_df(spark, [line for line, _, _ in expected])
    assert_same_rows(find_malformed_lines(lines, 3).collect(), expected)


def test_folders_are_unioned_without_deduplication(spark, tmp_path):
    first = write_text_folder(tmp_path / "first", ["1,2", "3,4"], ["1,2"])
    second = write_text_folder(tmp_path / "second", ["1,2,surplus"])
    samples = read_samples(spark, [first, second, second], 2, labelled=False)
    assert "label" not in samples.columns
    assert sorted(row.features for row in samples.collect()) == [[1, 2]] * 4 + [[3, 4]]


def test_glob_pattern_reads_subfolders(spark, tmp_path):
    for number, name in enumerate([".", "early", "late"]):
        write_text_folder(tmp_path / name, [f"{number},1"])
    samples = read_samples(spark, f"{tmp_path}/*", 1)
    assert sorted(row.features[0] for row in samples.collect()) == [0, 1, 2]


def test_line_endings_and_compression(spark, tmp_path):
    (tmp_path / "mixed.csv").write_bytes(b"1,0\r\n2,1\r3,0")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"4,1\n"))
    samples = read_samples(spark, str(tmp_path), 1)
    assert sorted(row.features[0] for row in samples.collect()) == [1, 2, 3, 4]


def test_round_trip_preserves_folders_and_lines(spark, tmp_path):
    folder_names = FOLDERS + LONG_FOLDERS
    rows = [
        (folder, line)
        for folder in folder_names
        for line in ("", ' a,"b" ', "é ", "1", "1")
    ]
    root = str(tmp_path / "text")
    folders = write_line_folders(
        make_df(spark, rows, "folder string, line string"), root
    )
    assert len(folders) == len(folder_names)
    assert_same_rows(read_line_folders(spark, root).collect(), rows)
    assert read_lines(spark, folders).count() == len(rows)


def test_strict_read_matches_file_audit(spark, tmp_path):
    files = [
        WELL_FORMED_LINES,
        [*WELL_FORMED_LINES, "1,2", "oops"],
        WELL_FORMED_LINES[:1],
    ]
    write_text_folder(tmp_path, *files)
    rows = [
        (str(tmp_path / f"part-{file_index}.csv"), line_no, line)
        for file_index, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]
    audit = audit_files(
        make_df(spark, rows, "file string, line_no long, line string"), 4, ["file"]
    )
    accepted = [row.file for row in audit.where("accepted").collect()]
    (rejected,) = audit.where("not accepted").collect()
    assert (rejected.n_lines, rejected.n_malformed, rejected.first_bad_line) == (
        6,
        2,
        5,
    )
    assert read_samples(spark, accepted, 3).count() == 5
    with pytest.raises(SparkRuntimeException, match="'1,2'"):
        read_samples(spark, rejected.file, 3).count()


def test_line_is_split_only_once(spark, tmp_path):
    samples = read_samples(
        spark, write_text_folder(tmp_path, WELL_FORMED_LINES), 3, on_malformed="drop"
    )
    assert (
        get_physical_plan(samples.where("label > 0 and features[1] > 0")).count(
            "split("
        )
        == 1
    )
