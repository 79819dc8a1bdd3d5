"""Train, search and apply linear classifiers on folders of text or of Parquet tables.

The exit status is 0 on success, 1 if training ended without meeting its error target, and 2 for
a wrong command line or a job that failed.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cutline.jobs.classify import classify_text
from cutline.jobs.saved_states import advance_searches, report_errors, update_weights
from cutline.jobs.search import search_text
from cutline.jobs.train import train_from_text
from cutline.plans.catalog import all_plans
from cutline.settings import (
    AGE_CUTOFFS,
    AGE_POSITION,
    CLASSIFIER,
    LABELLED_DIM,
    SAMPLE_DIM,
    SEARCH,
    Schedule,
)
from cutline.sources.runs import read_run_table

SUCCESS, NOT_CONVERGED, FAILED = 0, 1, 2

_SHOWN_ROWS = 100

# Every argument that some command takes.
_ARGUMENTS = {
    "data_folder": {"help": "folder of text files"},
    "data_folders": {"nargs": "+", "help": "folders of text files, read as one input"},
    "weight_folder": {"help": "folder of the weight file and the stored progress"},
    "states_folder": {
        "help": "folder with one numbered working folder per saved state"
    },
    "output_folder": {"help": "folder for the result"},
    "update_id": {
        "help": "name of this update; a retry under the same name changes nothing"
    },
    "name": {
        "choices": all_plans(),
        "metavar": "name",
        "help": "a name listed by 'plans'",
    },
    "data_dir": {"help": "folder of the standard Parquet tables"},
    "--dim": {"type": int, "help": "features per line"},
    "--step-size": {
        "type": float,
        "help": "factor on the summed gradient in an update",
    },
    "--tol": {"type": float, "help": "mean squared error at which training stops"},
    "--max-rounds": {"type": int, "help": "most updates per model"},
    "--source-position": {
        "type": int,
        "default": AGE_POSITION,
        "help": "feature to cut, from 0",
    },
    "--cutoffs": {
        "type": float,
        "nargs": "+",
        "default": AGE_CUTOFFS,
        "help": "values to try",
    },
    "--on-malformed": {
        "choices": ["fail", "drop"],
        "default": "fail",
        "help": "for a bad line",
    },
    "--output": {
        "help": "folder in which the plan keeps its tables and progress, if it has any"
    },
    "--save": {
        "help": "new folder for the whole result as Parquet, instead of showing some rows"
    },
}

# The defaults for each of the two kinds of text.
_LABELLED = {"dim": LABELLED_DIM, **vars(CLASSIFIER)}
_UNLABELLED = {"dim": SAMPLE_DIM, **vars(SEARCH)}

log = logging.getLogger("cutline")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    command = arguments.pop("command")
    try:
        return command(**arguments)
    except Exception:
        log.exception("The job failed")
        return FAILED


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cutline", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        name: str, command: Callable[..., int], defaults: dict, *arguments: str
    ) -> None:
        subparser = commands.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            action = subparser.add_argument(argument, **_ARGUMENTS[argument])
            action.default = defaults.get(action.dest, action.default)

    labelled = (_LABELLED, "--dim", "--on-malformed", "data_folder")
    unlabelled = (_UNLABELLED, "--dim", "--on-malformed", "data_folders")
    folders = ("weight_folder", "output_folder")
    states = ("states_folder", "update_id")
    schedule = ("--step-size", "--tol", "--max-rounds")
    add("train", _train, *labelled, *folders, *schedule)
    add(
        "search",
        _search,
        *unlabelled,
        *folders,
        *schedule,
        "--source-position",
        "--cutoffs",
    )
    add("classify", _classify, *unlabelled, *folders)
    add("update", _update, *labelled, *states, "--step-size")
    add("error", _error, *labelled, "states_folder", "output_folder", "--tol")
    add(
        "advance",
        _advance,
        *unlabelled,
        *states,
        "--step-size",
        "--tol",
        "--source-position",
    )
    add("plans", _plans, {})
    add("run", _run, {}, "name", "data_dir", "--output", "--save")
    return parser


def _train(step_size: float, tol: float, max_rounds: int, **options) -> int:
    """Train one classifier on labelled lines until its error is small enough."""
    status = train_from_text(
        _session(), schedule=Schedule(step_size, tol, max_rounds), **options
    )
    _show(
        status.run.models.select(
            "round_no", "n", "skipped", "mse", "converged", "weights"
        )
    )
    return SUCCESS if status.converged else NOT_CONVERGED


def _search(step_size: float, tol: float, max_rounds: int, **options) -> int:
    """Find the cutoff on one feature whose labels a classifier fits best."""
    search_text(_session(), schedule=Schedule(step_size, tol, max_rounds), **options)
    errors = read_run_table(_session(), options["output_folder"], "errors")
    return _show(
        errors.select("cutoff", "best_mse", "round_no").orderBy("best_mse", "cutoff")
    )


def _classify(**options) -> int:
    """Classify lines with the weight file that training or a search has left."""
    return _show(classify_text(_session(), **options).groupBy("prediction").count())


def _update(**options) -> int:
    """Give every saved weight file one full-batch step, in place."""
    return _show(update_weights(_session(), **options).orderBy("model_id"))


def _error(**options) -> int:
    """Measure every saved weight file and say whether its training may stop."""
    return _show(report_errors(_session(), **options).orderBy("model_id"))


def _advance(step_size: float, tol: float, **options) -> int:
    """Run one round on every saved search state, in place."""
    advanced = advance_searches(
        _session(), schedule=Schedule(step_size, tol, 1), **options
    )
    return _show(
        advanced.select("model_id", "cutoff", "mse", "best_mse").orderBy("model_id")
    )


def _plans() -> int:
    """List the ready-made plans on the standard Parquet tables."""
    for name, plan in all_plans().items():
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")
    return SUCCESS


def _run(name: str, data_dir: str, output: str | None, save: str | None) -> int:
    """Run one of the ready-made plans."""
    plan = all_plans()[name]
    options = {"output": output} if output else {}
    if output and "output" not in inspect.signature(plan).parameters:
        raise ValueError(
            f"{name} keeps no tables of its own; use --save for its result"
        )
    result = plan(_session(), data_dir, **options)
    if save is None:
        return _show(result)
    result.write.parquet(save)
    return SUCCESS


def _session() -> SparkSession:
    return SparkSession.builder.getOrCreate()


def _show(rows: DataFrame) -> int:
    rows.show(_SHOWN_ROWS, truncate=False)
    return SUCCESS
