"""Hot key detection and salted joins for skewed data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Join keys with more rows than this are salted across several tasks.
HOT_KEY_ROWS = 100_000

# Only the top N keys are salted. No other key can hold more than 1/N of the rows.
_MAX_SALTED_KEYS = 1000


def find_hot_keys(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the values of ``key`` with more than ``max_rows`` rows, along with their ``count``."""
    return df.groupBy(key).count().where(F.col("count") > max_rows)


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Inner join ``skewed_df`` to a ``lookup_df`` with few rows per ``key``, salting hot keys.

    Neither side has to be small. Hot key rows are salted by their source partition ID, which also
    spreads out exact duplicates. Only the lookup rows for those keys are replicated.
    """
    skewed_df = skewed_df.where(F.col(key).isNotNull())
    hot_key_counts = find_hot_keys(skewed_df, key, hot_key_rows).orderBy(
        F.desc("count"), key
    )
    hot_keys = [row[key] for row in hot_key_counts.take(_MAX_SALTED_KEYS)]
    if not hot_keys:
        return skewed_df.join(lookup_df, key)
    num_salts = int(skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = F.when(F.col(key).isin(hot_keys), num_salts).otherwise(1)
    salted_df = skewed_df.withColumn("_salt", F.spark_partition_id() % salts_per_key)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")
