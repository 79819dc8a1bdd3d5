"""Draw a small, deterministic sample from a table of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by the hash of ``key``. ``df`` should be cheap to count.

    A map-side filter first reduces the input to about twice ``max_rows``. With only a sort and
    limit, every partition would send ``max_rows`` rows to a single task.
    """
    bucket = F.pmod(F.xxhash64(key), max(df.count(), 1))
    return df.where(bucket < 2 * max_rows).orderBy(bucket, key).limit(max_rows)
