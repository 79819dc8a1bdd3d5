"""Registry of plans by name, used by the CLI."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from cutline.plans import (
    estimates,
    evaluation,
    learning,
    preparation,
    saved_states,
    scoring,
    searching,
    streams,
    training,
)

_PLAN_MODULES = (
    preparation,
    training,
    searching,
    saved_states,
    scoring,
    evaluation,
    streams,
    estimates,
    learning,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name in module order."""
    return {
        name: obj
        for module in _PLAN_MODULES
        for name, obj in vars(module).items()
        if isfunction(obj)
        and obj.__module__ == module.__name__
        and not name.startswith("_")
    }
