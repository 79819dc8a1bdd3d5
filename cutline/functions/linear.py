"""Column expressions for linear classifier outputs and cutoff-based labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cutline.functions.numbers import at_least

# The lowest margin that predicts class 1: its probability rounds to 0.5 in single precision.
DECISION_BOUNDARY = -(2.0**-24)


def margin_to_probability(margin: Column) -> Column:
    """Apply the logistic function. Extreme margins saturate at 0 or 1, and NaN propagates."""
    return 1.0 / (1.0 + F.exp(-margin))


def margin_to_prediction(margin: Column) -> Column:
    """Return 1 for a margin at or above the decision boundary, and 0 for a lower margin or NaN."""
    return (F.nanvl(margin, F.lit(-1.0)) >= DECISION_BOUNDARY).cast("double")


def label_from_cutoff(source: Column, cutoff: Column | float) -> Column:
    """Return 1 if the source value is at least the cutoff, otherwise 0."""
    return F.when(at_least(source, cutoff), 1.0).otherwise(0.0)
