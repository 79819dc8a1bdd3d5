"""Train a single classifier from a folder of labelled text files."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from cutline.jobs.progress import RunCheckpoint
from cutline.operators.lines import resolve_counting_policy
from cutline.operators.training import Run, cache_for_one_model, get_initial_weights
from cutline.passes.candidates import Candidate
from cutline.settings import CLASSIFIER, LABELLED_DIM, Schedule
from cutline.sources.state_files import WorkingFolder
from cutline.sources.text import read_samples


class TrainingStatus(NamedTuple):
    """The checkpointed run, whether it has finished, and whether it converged."""

    run: Run
    finished: bool
    converged: bool


def train_from_text(
    spark: SparkSession,
    data_folder: str,
    weight_folder: str,
    output_folder: str,
    dim: int = LABELLED_DIM,
    schedule: Schedule = CLASSIFIER,
    on_malformed: str = "fail",
    max_new_rounds: int | None = None,
) -> TrainingStatus:
    """Train a classifier, starting from the saved weight file or from all ones if there is none.

    The weight file is overwritten after every round. The final error is written to the output
    folder only if training converges. Repeating the call resumes a run stopped by a failure or by
    ``max_new_rounds``, and adds no rounds to a finished run. Changing the settings or input files
    starts a new run. A new run requires an output folder with no error file, so that a stale result
    is never mistaken for its own.
    """
    state = WorkingFolder(spark, weight_folder)
    output = WorkingFolder(spark, output_folder)
    samples = read_samples(
        spark, data_folder, dim, on_malformed=resolve_counting_policy(on_malformed)
    )
    checkpoint = RunCheckpoint(
        spark, data_folder, weight_folder, output_folder, dim, schedule
    )
    if output.has_error() and not checkpoint.finished():
        raise FileExistsError(f"{output_folder} holds the error of another run")
    checkpoint.advance(
        cache_for_one_model(samples, dim),
        lambda: [Candidate(0, get_initial_weights(state.read_weights(dim), dim))],
        schedule,
        max_new_rounds,
        after_round=lambda rows: state.write_weights(rows[0]["weights"]),
    )
    converged_rows = [row for row in checkpoint.last_round() if row["converged"]]
    if converged_rows:
        output.write_error(converged_rows[0]["mse"])
    return TrainingStatus(
        Run(checkpoint.history()), checkpoint.finished(), bool(converged_rows)
    )
