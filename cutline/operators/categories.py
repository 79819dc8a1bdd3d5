"""One-vs-rest multiclass classification, with one binary classifier per category."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutline.operators.training import Run, train_in_waves
from cutline.operators.waves import iter_chunks
from cutline.passes.blocks import SampleBlocks
from cutline.passes.candidates import Candidate
from cutline.settings import CLASSIFIER, Schedule


def fit_categories(
    samples: DataFrame, dim: int, category_col: str, schedule: Schedule = CLASSIFIER
) -> Run:
    """Train a one-vs-rest model for each distinct value of the integer column ``category_col``.

    Each model's id is its category, so ``with_top_model`` predicts a sample's category. Rows with a
    null category are ignored, and ``NoSamplesError`` is raised if no rows remain.
    """
    labelled = samples.where(F.col(category_col).isNotNull())
    candidate_waves = (
        [Candidate(value, np.ones(dim), category=value) for (value,) in wave]
        for wave in iter_chunks(labelled.select(category_col).distinct(), dim)
    )
    with SampleBlocks(labelled, dim, category_col) as blocks:
        return train_in_waves(blocks, candidate_waves, schedule)
