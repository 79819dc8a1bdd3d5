"""Plans that load and resume saved trainer state from weight, cutoff and error files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutline.functions.vectors import vector_to_columns
from cutline.jobs.saved_states import advance_searches, report_errors, update_weights
from cutline.operators.states import SINGLE, SWEEP, parse_states, state_models
from cutline.operators.training import fit
from cutline.plans.inputs import (
    parse_labelled_samples,
    labelled_text,
    outcome_columns,
    sweep_text,
    weight_columns,
    cutoff_as_int,
)
from cutline.settings import LABELLED_DIM
from cutline.sources.runs import write_tables
from cutline.sources.state_files import write_state_files
from cutline.sources.tables import read_table
from cutline.sources.workspace import new_folder

log = logging.getLogger(__name__)


def read_saved_states(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all saved states and flag the unusable ones.

    Usable states are written to the ``single`` and ``sweep`` model tables, one per vector length.
    """
    states = parse_states(read_table(spark, data_dir, "saved_states"))
    models = state_models(states)
    tables = {
        trainer: models.where(F.col("trainer") == trainer)
        for trainer in (SINGLE, SWEEP)
    }
    write_tables(tables, output or new_folder(spark, "models"), "overwrite")
    return states


def train_from_saved_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume training from each usable weight file and report which initial weights converge.

    Writes the final weights to ``models`` and the unusable states to ``unusable``.
    """
    output = output or new_folder(spark, "resumed")
    states = parse_states(read_table(spark, data_dir, "saved_states"))
    initial_models = state_models(states).where(F.col("trainer") == SINGLE)
    samples = parse_labelled_samples(read_table(spark, data_dir, "labelled_lines"))
    models = fit(samples, LABELLED_DIM, init=initial_models).models
    unusable = states.where(~F.col("usable")).select("state_id", "trainer")
    write_tables({"models": models, "unusable": unusable}, output, "overwrite")
    log.info(
        "The states that were not trained are in the table 'unusable' at %s", output
    )
    return _select_with_state_id(
        models, "n", *outcome_columns(), *weight_columns(LABELLED_DIM)
    )


def update_weight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one full-batch gradient step to each usable weight file in place.

    Returns the gradients and updated weights.
    """
    states_dir = _export_state_files(spark, data_dir, SINGLE)
    with labelled_text(spark, data_dir) as text_dir:
        updated = update_weights(
            spark, text_dir, states_dir, "first", on_malformed="drop"
        )
    gradient_columns = vector_to_columns("gradient", "g", LABELLED_DIM)
    return _select_with_state_id(
        updated, "n", *gradient_columns, *weight_columns(LABELLED_DIM)
    )


def report_saved_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate each usable weight file on the labelled text and report whether it has converged."""
    states_dir = _export_state_files(spark, data_dir, SINGLE)
    output = output or new_folder(spark, "errors")
    with labelled_text(spark, data_dir) as text_dir:
        errors = report_errors(spark, text_dir, states_dir, output, on_malformed="drop")
    return _select_with_state_id(errors, "n", "sse", "mse", "converged")


def advance_search_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one round on each usable search state, keeping the lower of its saved and new MSE."""
    states_dir = _export_state_files(spark, data_dir, SWEEP)
    with sweep_text(spark, data_dir) as text_dirs:
        updated = advance_searches(
            spark, text_dirs, states_dir, "first", on_malformed="drop"
        )
    columns = (cutoff_as_int(), "n", "mse", "converged", "best_mse", *weight_columns())
    return _select_with_state_id(updated, *columns)


def _export_state_files(spark: SparkSession, data_dir: str, trainer: str) -> str:
    """Export one trainer's states unchanged to a new folder and return its path."""
    states = read_table(spark, data_dir, "saved_states")
    states_dir = new_folder(spark, "states")
    write_state_files(states.where(F.col("trainer") == trainer), states_dir)
    return states_dir


def _select_with_state_id(models: DataFrame, *columns) -> DataFrame:
    return models.select(F.col("model_id").alias("state_id"), *columns)
