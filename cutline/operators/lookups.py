"""Rank each row's value against a sorted array of constants without a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame, name: str, value: Column, boundaries: Column, size: int
) -> DataFrame:
    """Add column ``name`` with the number of ``boundaries`` less than or equal to ``value``.

    ``boundaries`` must hold ``size`` elements in ascending order. Uses a binary search with one
    projection per step. A null value has rank 0.
    """
    rank = F.col(name)
    df = df.withColumn(name, F.lit(0))
    for bit in reversed(range(size.bit_length())):
        at_or_above = F.get(boundaries, rank + (2**bit - 1)) <= value
        df = df.withColumn(name, F.when(at_or_above, rank + 2**bit).otherwise(rank))
    return df
