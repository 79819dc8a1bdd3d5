"""Search for the cutoff with the lowest training error on unlabelled text files."""

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutline.jobs.progress import RunCheckpoint
from cutline.operators.lines import resolve_counting_policy
from cutline.operators.selection import best_error, select_best
from cutline.operators.training import Run, build_cutoff_candidates
from cutline.operators.waves import materialize_if_small
from cutline.passes.blocks import SampleBlocks
from cutline.settings import AGE_CUTOFFS, AGE_POSITION, SAMPLE_DIM, SEARCH, Schedule
from cutline.sources.runs import write_tables
from cutline.sources.state_files import WorkingFolder
from cutline.sources.text import read_samples
from cutline.sources.versioned import VersionLog

log = logging.getLogger(__name__)


class SearchStatus(NamedTuple):
    """The checkpointed run, and whether all cutoffs have finished and the result is saved."""

    run: Run
    finished: bool


def search_text(
    spark: SparkSession,
    data_folders: str | Sequence[str],
    weight_folder: str,
    output_folder: str,
    dim: int = SAMPLE_DIM,
    source_position: int = AGE_POSITION,
    cutoffs: Iterable[float] = AGE_CUTOFFS,
    schedule: Schedule = SEARCH,
    on_malformed: str = "fail",
    max_new_rounds: int | None = None,
) -> SearchStatus:
    """Train one model per cutoff on the feature at ``source_position`` and save the best model.

    Each round is checkpointed in the weight folder, so repeating the call resumes a search stopped
    by a failure or by ``max_new_rounds``. Once all cutoffs have finished, the ``errors`` table
    (best round per cutoff) and the ``best`` table (best round overall) overwrite any previous
    result in the output folder, and the best model's state is saved to the weight folder.
    Repeating the call after that starts a new search.
    """
    if not 0 <= source_position < dim:
        raise ValueError(f"source_position must be below {dim}, not {source_position}")
    cutoffs = [float(cutoff) for cutoff in cutoffs]
    if not cutoffs:
        raise ValueError("A search needs at least one cutoff")
    policy = resolve_counting_policy(on_malformed)
    samples = read_samples(
        spark, data_folders, dim, labelled=False, on_malformed=policy
    )
    previous_result_folders = VersionLog(spark, output_folder).folders()
    run_args = (
        output_folder,
        previous_result_folders,
        dim,
        source_position,
        cutoffs,
        schedule,
    )
    checkpoint = RunCheckpoint(spark, data_folders, weight_folder, *run_args)
    checkpoint.advance(
        SampleBlocks(samples, dim, F.get("features", source_position)),
        lambda: build_cutoff_candidates(cutoffs, [1.0] * dim),
        schedule,
        max_new_rounds,
    )
    status = SearchStatus(
        Run(checkpoint.history(), searched=True), checkpoint.finished()
    )
    if status.finished:
        _save_search_result(
            materialize_if_small(best_error(status.run.history), dim),
            weight_folder,
            output_folder,
        )
    return status


def _save_search_result(
    errors_df: DataFrame, weight_folder: str, output_folder: str
) -> None:
    """Save the result. Tables are written last so that, until then, a retry resumes this search."""
    best_df = select_best(errors_df)
    best_model = best_df.first()
    state = WorkingFolder(errors_df.sparkSession, weight_folder)
    state.write_weights(best_model.weights)
    state.write_error(best_model.best_mse)
    state.write_cutoff(best_model.cutoff)
    write_tables({"errors": errors_df, "best": best_df}, output_folder, "overwrite")
    log.info("Cutoff %g wins with error %.6g", best_model.cutoff, best_model.best_mse)
