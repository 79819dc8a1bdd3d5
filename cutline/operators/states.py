"""Parsing a stopped trainer's state files into a models table and resuming training from them."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutline.functions.numbers import parse_leading_numbers, to_number
from cutline.functions.vectors import is_complete
from cutline.operators.training import sweep
from cutline.passes.cache import NoSamplesError
from cutline.passes.descent import HISTORY_SCHEMA
from cutline.settings import LABELLED_DIM, SAMPLE_DIM, SEARCH, Schedule

# Trainer types: a single classifier trained on labelled lines, and the cutoff search.
SINGLE = "single"
SWEEP = "sweep"


def parse_weights(text: Column, dim: int) -> Column:
    """Parse the first ``dim`` numbers on a weight file's first line.

    Returns all zeros for an empty file, and otherwise null if any of the numbers is missing.
    """
    weights = parse_leading_numbers(_first_line(text), dim)
    zeros = F.array_repeat(F.lit(0.0), dim)
    return F.when(text == "", zeros).when(is_complete(weights, dim), weights)


def parse_states(
    states: DataFrame, single_dim: int = LABELLED_DIM, sweep_dim: int = SAMPLE_DIM
) -> DataFrame:
    """Parse and validate saved trainer states.

    Returns ``state_id``, ``trainer``, ``usable``, ``weights``, ``cutoff`` and ``best_mse``.

    ``weight_text``, ``cutoff_text`` and ``error_text`` hold full file contents, or null for a
    missing file. Every state requires weights. A search also requires an unpadded integer cutoff
    and its lowest error so far. Unusable states have null values to prevent accidental use.
    """
    is_single = F.col("trainer") == SINGLE
    is_sweep = F.col("trainer") == SWEEP
    weight_text = F.col("weight_text")
    cutoff_line = _first_line(F.col("cutoff_text"))
    parsed_cols = {
        "weights": F.when(is_single, parse_weights(weight_text, single_dim)).when(
            is_sweep, parse_weights(weight_text, sweep_dim)
        ),
        "cutoff": F.when(
            is_sweep & cutoff_line.rlike(r"\A[+-]?[0-9]{1,9}\z"),
            cutoff_line.try_cast("int"),
        ),
        "best_mse": F.when(is_sweep, to_number(_first_line(F.col("error_text")))),
    }
    has_progress = F.col("cutoff").isNotNull() & F.col("best_mse").isNotNull()
    return (
        states.withColumns(parsed_cols)
        .withColumn("usable", F.col("weights").isNotNull() & (is_single | has_progress))
        .withColumns(
            {name: F.when(F.col("usable"), F.col(name)) for name in parsed_cols}
        )
        .select("state_id", "trainer", "usable", *parsed_cols)
    )


def state_models(states: DataFrame) -> DataFrame:
    """Convert usable :func:`parse_states` rows to models, using ``state_id`` as ``model_id``."""
    return (
        states.where(F.col("usable"))
        .withColumnRenamed("state_id", "model_id")
        .drop("usable")
    )


def advance_search(
    samples: DataFrame,
    states: DataFrame,
    dim: int,
    source: str | Column,
    schedule: Schedule = SEARCH,
) -> DataFrame:
    """Run one training round for each search in :func:`state_models`.

    Returns the round's history row, whether it ``improved`` on the saved error, and the lower of
    the two errors as ``best_mse``. The result is empty if there are no samples.
    """
    try:
        run = sweep(
            samples, dim, source, init=states, schedule=replace(schedule, max_rounds=1)
        )
        history = run.history
    except NoSamplesError:
        history = samples.sparkSession.createDataFrame(HISTORY_SCHEMA.empty_table())
    saved_mse = F.col("best_mse")
    return (
        history.join(states.select("model_id", saved_mse), "model_id")
        .withColumn("improved", ~F.isnan(saved_mse) & (F.col("mse") < saved_mse))
        .withColumn(
            "best_mse", F.when(F.col("improved"), F.col("mse")).otherwise(saved_mse)
        )
    )


def _first_line(text: Column) -> Column:
    return F.regexp_extract(text, r"\A[^\r\n]*", 0)
