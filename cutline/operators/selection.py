"""Model selection from search history: the best round per cutoff and the best cutoff overall."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutline.settings import AGE_CUTOFFS, SEARCH, Schedule


def capped_error() -> Column:
    """Return ``mse`` capped at 1. Null and NaN also map to 1, so they never beat a valid error."""
    return F.least("mse", F.lit(1.0))


def best_error(
    history: DataFrame,
    by: Sequence[str] = ("model_id", "cutoff"),
    entry: Sequence[str] = ("round_no", "n", "weights"),
) -> DataFrame:
    """Return ``best_mse``, the best row's ``entry`` columns and ``rounds`` for each ``by`` group.

    The best row has the lowest :func:`capped_error`, with ties broken by the lowest ``entry``
    values. ``rounds`` is the number of the last round, which is not necessarily the best one.
    """
    candidate = F.struct(capped_error().alias("best_mse"), *entry)
    return (
        history.groupBy(*by)
        .agg(F.min(candidate).alias("best"), F.max("round_no").alias("rounds"))
        .select(*by, "best.*", "rounds")
    )


def select_best(errors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the best :func:`best_error` row and ``cutoffs_tried`` per search, keyed on ``by``.

    Selects the lowest error, breaking ties by lowest cutoff. If no error is below 1, the search
    found no useful model and falls back to its highest cutoff.
    """
    cutoff = F.col("cutoff").cast("double")
    sort_key = F.struct(
        "best_mse", F.when(F.col("best_mse") < 1, cutoff).otherwise(-cutoff)
    )
    row = F.struct(*(column for column in errors.columns if column not in by))
    return (
        errors.groupBy(*by)
        .agg(
            F.min_by(row, sort_key).alias("winner"), F.count("*").alias("cutoffs_tried")
        )
        .where(F.col("cutoffs_tried") > 0)
        .select(*by, "winner.*", "cutoffs_tried")
    )


def search_progress(
    history: DataFrame,
    by: Sequence[str],
    cutoffs: Iterable[float] = AGE_CUTOFFS,
    schedule: Schedule = SEARCH,
) -> DataFrame:
    """Return the unfinished ``open_cutoffs`` in ascending order per search, keyed on ``by``.

    A cutoff is finished once a round meets the error tolerance or its final round completes. An
    aborted round has a null ``mse`` and does not count. A search is ``complete`` when all of its
    cutoffs are finished.
    """
    expected_cutoffs = F.lit(sorted(cutoffs))
    cutoff = F.col("cutoff")
    hit_max_rounds = (F.col("round_no") >= schedule.max_rounds) & F.col(
        "mse"
    ).isNotNull()
    is_finished = F.array_contains(expected_cutoffs, cutoff) & (
        (F.col("mse") <= schedule.tol) | hit_max_rounds
    )
    finished_cutoffs = F.collect_set(F.when(is_finished, cutoff))
    return (
        history.groupBy(*by)
        .agg(F.array_except(expected_cutoffs, finished_cutoffs).alias("open_cutoffs"))
        .withColumn("complete", F.size("open_cutoffs") == 0)
    )
