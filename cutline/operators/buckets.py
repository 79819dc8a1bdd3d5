"""Range bucketing of each key's values into similarly sized buckets, without a shuffle."""

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutline.operators.lookups import with_rank
from cutline.sources.workspace import cut_lineage

_BUCKETS_PER_PARTITION = 8
_SAMPLED_PER_BUCKET = 50


def with_buckets(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add a ``bucket`` number that is non-decreasing in ``value_col`` within each key.

    Bucket bounds are sample quantiles. An odd bucket holds only values equal to one bound, and an
    even bucket holds the values between two bounds. A very frequent value therefore gets its own
    bucket, which needs no sorting and can be split arbitrarily. Nulls go to bucket -1.
    """
    num_rows, num_keys = df.agg(F.count("*"), F.approx_count_distinct(key_col)).first()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds_per_key = math.ceil(
        _BUCKETS_PER_PARTITION * num_partitions / max(num_keys, 1)
    )
    probabilities = [(i + 1) / (bounds_per_key + 1) for i in range(bounds_per_key)]
    probabilities = F.from_json(F.lit(json.dumps(probabilities)), "array<double>")
    quantiles = F.array_distinct(
        F.percentile_approx(value_col, probabilities, 10 * bounds_per_key)
    ).alias("_bounds")
    sample = df.sample(
        min(_SAMPLED_PER_BUCKET * bounds_per_key * num_keys / max(num_rows, 1), 1.0),
        seed=0,
    )
    with_bounds = df.join(
        cut_lineage(sample.groupBy(key_col).agg(quantiles)), key_col, "left"
    )
    rank = F.col("bucket")
    on_bound = F.get("_bounds", rank - 1).eqNullSafe(F.col(value_col))
    ranked = with_rank(
        with_bounds, "bucket", F.col(value_col), F.col("_bounds"), bounds_per_key
    )
    # The explode blocks predicate pushdown. Otherwise a filter on the bucket would make Catalyst
    # inline every binary search step into each later one.
    bucket = F.explode(F.array(2 * rank - on_bound.cast("int")))
    return ranked.withColumn("bucket", bucket).drop("_bounds")
