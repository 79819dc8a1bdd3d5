"""Numeric array expressions designed to support whole-stage code generation."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this dimension, unrolled expressions generate a method too large for the JVM to compile.
MAX_UNROLLED_DIM = 32


def has_no_null(vector: Column) -> Column:
    """Check that no element is null. Searching for an absent value returns null only if one is."""
    return F.array_contains(F.array_remove(vector, 0), 0).isNotNull()


def is_complete(vector: Column, dim: int) -> Column:
    """Check that the vector has exactly ``dim`` elements, all non-null. Never returns null."""
    return (F.size(vector) == dim) & has_no_null(vector)


def is_all_finite(vector: Column, dim: int) -> Column:
    """Check that the vector has exactly ``dim`` elements, all finite. Never returns null."""
    neg_inf = F.lit(-math.inf).cast("float")
    all_finite = ~F.array_contains(vector, neg_inf) & (F.array_max(vector) < math.inf)
    return ((F.size(vector) == dim) & all_finite).eqNullSafe(True)


def dot(weights: Column, features: Column, dim: int) -> Column:
    """Compute the dot product, summing left to right for reproducible rounding."""
    if dim > MAX_UNROLLED_DIM:
        products = F.zip_with(weights, features, lambda w, x: w * x)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return reduce(
        operator.add, (F.get(weights, j) * F.get(features, j) for j in range(dim))
    )


def vector_to_columns(
    vector: str, prefix: str, suffixes: int | Iterable[int]
) -> list[Column]:
    """Return one column per element, named ``prefix`` plus its index or the given suffix."""
    suffixes = range(suffixes) if isinstance(suffixes, int) else suffixes
    return [
        F.get(vector, j).alias(f"{prefix}{suffix}") for j, suffix in enumerate(suffixes)
    ]
