"""Standalone update and evaluation jobs that process all saved states in a folder at once.

A job that modifies files first records its changes in a write-ahead log keyed by update id. A
retry with the same id completes the writes from the log instead of taking a second gradient step.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutline.operators.gradients import evaluate, step
from cutline.operators.states import (
    SINGLE,
    SWEEP,
    advance_search,
    parse_states,
    state_models,
)
from cutline.operators.waves import materialize_if_small
from cutline.settings import (
    AGE_POSITION,
    CLASSIFIER,
    LABELLED_DIM,
    SAMPLE_DIM,
    SEARCH,
    Schedule,
)
from cutline.sources.files import SharedPath
from cutline.sources.state_files import (
    format_number_line_column,
    read_state_files,
    write_state_files,
)
from cutline.sources.text import read_samples
from cutline.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def update_weights(
    spark: SparkSession,
    data_folder: str,
    states_folder: str,
    update_id: str,
    dim: int = LABELLED_DIM,
    step_size: float = CLASSIFIER.step_size,
    on_malformed: str = "fail",
) -> DataFrame:
    """Update every valid weight file in place with one full-batch gradient step on labelled text.

    Returns ``model_id`` (the state id), ``n``, ``gradient`` and the new ``weights``.
    """

    def compute_updates() -> DataFrame:
        samples = read_samples(spark, data_folder, dim, on_malformed=on_malformed)
        updated_df = step(
            samples,
            _load_state_models(spark, states_folder, SINGLE, dim),
            dim,
            step_size,
        )
        return updated_df.select(
            "model_id", "n", "gradient", "weights", _format_weights()
        )

    return _apply_once(spark, states_folder, update_id, compute_updates)


def report_errors(
    spark: SparkSession,
    data_folder: str,
    states_folder: str,
    output_folder: str,
    dim: int = LABELLED_DIM,
    tol: float = CLASSIFIER.tol,
    on_malformed: str = "fail",
) -> DataFrame:
    """Run ``evaluate`` for every valid weight file on labelled text and save the results."""
    samples = read_samples(spark, data_folder, dim, on_malformed=on_malformed)
    errors_df = evaluate(
        samples, _load_state_models(spark, states_folder, SINGLE, dim), dim, tol
    )
    return VersionedTable(spark, output_folder).replace(errors_df.drop("cutoff")).read()


def advance_searches(
    spark: SparkSession,
    data_folders: str | Sequence[str],
    states_folder: str,
    update_id: str,
    dim: int = SAMPLE_DIM,
    source_position: int = AGE_POSITION,
    schedule: Schedule = SEARCH,
    on_malformed: str = "fail",
) -> DataFrame:
    """Run one round on every valid search state, in place. Returns the ``advance_search`` rows.

    The weight file is always overwritten. The error file is overwritten only if the error improves.
    """

    def compute_updates() -> DataFrame:
        samples = read_samples(
            spark, data_folders, dim, labelled=False, on_malformed=on_malformed
        )
        states_df = _load_state_models(spark, states_folder, SWEEP, dim)
        source = F.get("features", source_position)
        updated_df = advance_search(samples, states_df, dim, source, schedule)
        error_text = F.when(
            F.col("improved"), format_number_line_column(F.array("best_mse"))
        )
        return updated_df.select("*", _format_weights(), error_text.alias("error_text"))

    return _apply_once(spark, states_folder, update_id, compute_updates)


def _load_state_models(
    spark: SparkSession, states_folder: str, trainer: str, dim: int
) -> DataFrame:
    states_df = parse_states(read_state_files(spark, states_folder, trainer), dim, dim)
    return materialize_if_small(state_models(states_df), dim)


def _format_weights() -> Column:
    return format_number_line_column(F.col("weights")).alias("weight_text")


def _apply_once(
    spark: SparkSession,
    states_folder: str,
    update_id: str,
    compute_updates: Callable[[], DataFrame],
) -> DataFrame:
    """Journal the rows from ``compute_updates`` and write their text columns to the state files."""
    journal = VersionedTable(spark, f"{states_folder}/_updates/{update_id}")
    applied_marker = SharedPath(spark, journal.path) / "_applied"
    if not journal.exists():
        journal.replace(compute_updates())
    updates_df = journal.read()
    if applied_marker.exists():
        log.info("Update %s has been applied before; no file is changed", update_id)
    else:
        write_state_files(
            updates_df.withColumnRenamed("model_id", "state_id"), states_folder
        )
        applied_marker.write_bytes(b"")
    return updates_df.drop("weight_text", "error_text")
