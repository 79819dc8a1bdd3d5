"""Training schedules and default input dimensions."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Schedule:
    """Step size and stopping criteria for gradient descent.

    A round subtracts ``step_size`` times the summed gradient from the weights and then measures
    the mean squared error. Training stops at an error of ``tol`` or less, or after ``max_rounds``.
    """

    step_size: float
    tol: float
    max_rounds: int

    def __post_init__(self):
        if self.max_rounds < 1:
            raise ValueError(f"max_rounds must be at least 1, not {self.max_rounds}")


# Default schedules for training a classifier on labelled rows and for the cutoff search.
CLASSIFIER = Schedule(step_size=0.05, tol=0.1, max_rounds=100)
SEARCH = Schedule(step_size=0.1, tol=0.5, max_rounds=3)

# Number of features in a labelled text line, a search line or typed sample, and a wide sample.
LABELLED_DIM = 3
SAMPLE_DIM = 7
WIDE_DIM = 128

# Index of age in the feature vector, and the candidate age cutoffs for the search.
AGE_POSITION = 2
AGE_CUTOFFS = range(46)
