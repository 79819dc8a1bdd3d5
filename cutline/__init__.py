"""Train, search and apply binary linear classifiers on tables of any size, with PySpark."""

import sys

from pyspark import cloudpickle

from cutline.operators.gradients import evaluate, gradient, step
from cutline.operators.grouped import fit_groups, sweep_groups
from cutline.operators.samples import threshold_label, to_samples, validate
from cutline.operators.scoring import predict, residuals, score
from cutline.operators.selection import best_error, select_best
from cutline.operators.training import Run, fit, sweep
from cutline.passes.cache import NoSamplesError
from cutline.settings import CLASSIFIER, SEARCH, Schedule
from cutline.sources.runs import read_models, read_run_table, write_models, write_run
from cutline.sources.text import read_samples

__all__ = [
    "CLASSIFIER",
    "SEARCH",
    "NoSamplesError",
    "Run",
    "Schedule",
    "best_error",
    "evaluate",
    "fit",
    "fit_groups",
    "gradient",
    "predict",
    "read_models",
    "read_run_table",
    "read_samples",
    "residuals",
    "score",
    "select_best",
    "step",
    "sweep",
    "sweep_groups",
    "threshold_label",
    "to_samples",
    "validate",
    "write_models",
    "write_run",
]

# Pickle task-side helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
