"""Building, validating and labelling samples.

A samples table has a numeric ``features`` array and an optional ``label``. All other columns
pass through every operator.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutline.functions.linear import label_from_cutoff
from cutline.functions.numbers import is_finite, to_number
from cutline.functions.vectors import has_no_null, is_all_finite, is_complete

# Number of hash buckets for deduplication, which bounds the size of the broadcast.
_DEDUP_HASH_BUCKETS = 2**22


def as_column(column: str | Column) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def label_or_null(samples: DataFrame) -> Column:
    """Return the ``label`` column, or a null literal if the column is missing."""
    return F.col("label") if "label" in samples.columns else F.lit(None).cast("double")


def to_samples(
    df: DataFrame,
    features: str | Column | Sequence[str | Column],
    label: str | Column | None = None,
) -> DataFrame:
    """Add ``features``, from an array column or a sequence of columns, and optionally ``label``.

    Numbers, booleans and numeric strings are cast to double. Any other value becomes null, which
    :func:`validate` detects. No rows are dropped and no values are imputed.
    """
    if isinstance(features, str | Column):
        columns = {"features": as_column(features).try_cast("array<double>")}
    else:
        columns = {
            "features": F.array(*(to_number(as_column(column)) for column in features))
        }
    if label is not None:
        columns["label"] = to_number(as_column(label))
    return df.withColumns(columns)


def validate(
    samples: DataFrame,
    dim: int,
    on_malformed: str = "fail",
    labelled: bool = True,
    finite: bool = False,
) -> DataFrame:
    """Keep samples with exactly ``dim`` non-null features and, if ``labelled``, a label.

    ``on_malformed`` controls whether invalid rows fail the job (``"fail"``) or are dropped
    (``"drop"``). NaN and infinite values are accepted unless ``finite`` is set.
    """
    features = F.col("features")
    label = F.col("label")
    is_valid = is_all_finite(features, dim) if finite else is_complete(features, dim)
    if labelled:
        is_valid &= is_finite(label) if finite else label.isNotNull()
    sample_struct = F.struct(features, label) if labelled else F.struct(features)
    message = F.concat(F.lit("Invalid sample: "), sample_struct.cast("string"))
    return enforce_constraint(samples, is_valid, on_malformed, message)


def with_validation_status(samples: DataFrame, dim: int) -> DataFrame:
    """Add a ``verdict`` column (``valid`` or the first failed check) and a ``finite`` flag."""
    features = F.col("features")
    label = F.col("label")
    status = (
        F.when(features.isNull(), "no_features")
        .when(F.size(features) != dim, "wrong_length")
        .when(~has_no_null(features), "null_feature")
        .when(label.isNull(), "no_label")
        .otherwise("valid")
    )
    finite = is_all_finite(features, dim) & label.isNotNull() & is_finite(label)
    return samples.withColumns({"verdict": status, "finite": finite})


def deduplicate_by_key(samples: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Keep one row per ``key``. Optimized for wide rows with few duplicates.

    ``keys_df`` should be cheap to scan and must contain each key at least as often as ``samples``.
    It identifies which of a fixed number of hash buckets contain duplicates, and only the samples
    in those buckets are shuffled.
    """
    bucket = F.pmod(F.hash(key), _DEDUP_HASH_BUCKETS)
    dup_keys = keys_df.groupBy(key).count().where(F.col("count") > 1)
    dup_buckets = F.broadcast(dup_keys.select(bucket.alias("_slot")).distinct())
    unique, possible_dups = (
        samples.join(dup_buckets, bucket == F.col("_slot"), how)
        for how in ("anti", "semi")
    )
    return unique.union(possible_dups.dropDuplicates([key]))


def threshold_label(
    df: DataFrame, source: str | Column, cutoff: Column | float
) -> DataFrame:
    """Set ``label`` to 1 where ``source >= cutoff`` and to 0 otherwise, including for NaN."""
    return df.withColumn("label", label_from_cutoff(as_column(source), cutoff))


def enforce_constraint(
    df: DataFrame, is_valid: Column, on_malformed: str, message: Column
) -> DataFrame:
    """Keep rows that satisfy ``is_valid``. Others are dropped or fail the job with ``message``."""
    if on_malformed == "drop":
        return df.where(is_valid)
    if on_malformed == "fail":
        return df.where(F.assert_true(is_valid, message).isNull())
    raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
