"""Parse comma-separated lines into samples and report malformed lines.

A line is well-formed if all required leading fields are numeric. Trailing fields are ignored.
Any other line is malformed, including headers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutline.functions.numbers import parse_leading_numbers
from cutline.functions.vectors import MAX_UNROLLED_DIM, is_complete
from cutline.operators.samples import enforce_constraint
from cutline.operators.skew import skew_join


def parse_lines(
    lines: DataFrame,
    dim: int,
    labelled: bool = True,
    on_malformed: str = "fail",
    place: Column | None = None,
) -> DataFrame:
    """Parse ``line`` into ``features`` (the first ``dim`` fields) and an optional ``label`` (next).

    ``on_malformed`` is ``"fail"`` to fail the job with the line and its location (``place``),
    ``"drop"`` to filter the line out, or ``"keep"`` to keep it with null features.
    """
    numbers = F.col("_numbers")
    well_formed = is_complete(numbers, dim + labelled)
    parsed = _with_parsed_numbers(lines, dim + labelled)
    columns = {"features": numbers}
    if labelled:
        columns = {"features": F.slice(numbers, 1, dim), "label": F.get(numbers, dim)}
    if on_malformed == "keep":
        columns = {name: F.when(well_formed, value) for name, value in columns.items()}
    else:
        place = F.lit("the input") if place is None else place
        message = F.format_string("Malformed line in %s: '%s'", place, "line")
        parsed = enforce_constraint(parsed, well_formed, on_malformed, message)
    return parsed.withColumns(columns).drop("_numbers")


def resolve_counting_policy(on_malformed: str) -> str:
    """Map ``"drop"`` to ``"keep"`` so a trainer can count malformed lines before dropping them."""
    return "keep" if on_malformed == "drop" else on_malformed


def find_malformed_lines(lines: DataFrame, num_fields: int) -> DataFrame:
    """Return lines lacking ``num_fields`` leading numbers, with ``reason`` and ``bad_field``.

    The reason is ``blank``, ``too_few_fields`` or ``not_a_number``, whichever applies first.
    ``bad_field`` is the zero-based index of the first missing or non-numeric required field.
    """
    numbers = F.col("_numbers")
    reason = (
        F.when(~F.col("line").rlike(r"[^\x00-\x20]"), "blank")
        .when(F.size(F.split("line", ",", num_fields)) < num_fields, "too_few_fields")
        .otherwise("not_a_number")
    )
    is_missing = F.array_append(
        F.transform(numbers, lambda number: number.isNull()), True
    )
    bad_field = (F.array_position(is_missing, True) - 1).cast("int")
    malformed = _with_parsed_numbers(lines, num_fields).where(
        ~is_complete(numbers, num_fields)
    )
    return malformed.withColumns({"reason": reason, "bad_field": bad_field}).drop(
        "_numbers"
    )


def audit_files(
    lines: DataFrame, num_fields: int, file_cols: Sequence[str]
) -> DataFrame:
    """Return each file's line count, malformed count, first bad line and ``accepted`` flag.

    ``file_cols`` names the columns that identify a file. Accepted files pass a strict read.
    """
    bad_line = F.when(~is_complete(F.col("_numbers"), num_fields), F.col("line_no"))
    return (
        _with_parsed_numbers(lines, num_fields)
        .select(*file_cols, bad_line.alias("bad_line"))
        .groupBy(*file_cols)
        .agg(
            F.count("*").alias("n_lines"),
            F.count("bad_line").alias("n_malformed"),
            F.min("bad_line").alias("first_bad_line"),
        )
        .withColumn("accepted", F.col("n_malformed") == 0)
    )


def filter_lines_by_files(
    lines: DataFrame, files: DataFrame, file_cols: Sequence[str]
) -> DataFrame:
    """Keep lines from the given :func:`audit_files` rows, allowing for skewed file sizes."""
    join_key = F.to_json(F.struct(*file_cols)).alias("_file")
    return skew_join(lines.select("*", join_key), files.select(join_key), "_file").drop(
        "_file"
    )


def _with_parsed_numbers(lines: DataFrame, num_fields: int) -> DataFrame:
    """Parse the leading fields into ``_numbers``, valid up to the first null or missing field."""
    if num_fields > MAX_UNROLLED_DIM:
        df = lines
        numbers = parse_leading_numbers(F.col("line"), num_fields)
    else:
        # A failed cast costs as much as parsing several valid lines, so stop at the first failure.
        df = lines.selectExpr(
            "*",
            f"split(line, ',', {num_fields + 1}) AS _fields",
            "try_cast(_fields[0] AS double) AS _n0",
            *(
                f"if(_n{j - 1} IS NULL, NULL, try_cast(get(_fields, {j}) AS double)) AS _n{j}"
                for j in range(1, num_fields)
            ),
        )
        numbers = F.array(*(f"_n{j}" for j in range(num_fields)))
    # Use explode: Catalyst would inline a plain projection into each filter and re-parse the lines.
    return df.select(lines["*"], F.explode(F.array(numbers)).alias("_numbers"))
