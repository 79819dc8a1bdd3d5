"""Measuring feature drift between each group and all other groups combined."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutline.functions.numbers import is_finite
from cutline.operators.buckets import with_buckets
from cutline.sources.workspace import cut_lineage


def compute_feature_drift(samples: DataFrame, group_col: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` per non-null group and ``feature_no``.

    The distance is the maximum difference between the empirical CDFs of the group's ``n`` finite
    values and the other groups' ``n_others``, or null if either count is 0. The maximum occurs at
    or just before one of the group's own values, so each group is compared with the overall totals
    and no pairwise join between groups is needed.
    """
    value = F.when(is_finite(F.col("value")), F.col("value") + 0.0).alias("value")
    exploded = samples.select(F.col(group_col).alias("group"), F.posexplode("features"))
    counts = exploded.toDF("group", "feature_no", "value").groupBy(
        "group", "feature_no", value
    )
    counts = cut_lineage(
        counts.count().withColumn("count", F.nvl2("value", "count", F.lit(0)))
    )
    counts = with_buckets(counts, "feature_no", "value")

    def running_count(order_by: str, *keys: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy("feature_no", *keys).orderBy(order_by)
        )

    def total_count(*keys: str) -> Column:
        return F.sum("count").over(Window.partitionBy("feature_no", *keys))

    join_keys = ["feature_no", "bucket", "group"]
    count = F.col("count")
    bucket_offsets = cut_lineage(
        counts.groupBy(join_keys)
        .agg(F.sum(count).alias("count"))
        .select(
            *join_keys,
            (running_count("bucket", "group") - count).alias("own_start"),
            (running_count("bucket") - total_count("bucket")).alias("all_start"),
            total_count("group").alias("n"),
            (total_count() - total_count("group")).alias("n_others"),
        )
    )
    group_rank = F.col("own_start") + F.col("own")
    global_rank = F.col("all_start") + F.col("all")

    def cdf_diff(group_rank: Column, global_rank: Column) -> Column:
        return F.abs(
            F.try_divide(group_rank, "n")
            - F.try_divide(global_rank - group_rank, "n_others")
        )

    max_diff = F.greatest(
        cdf_diff(group_rank, global_rank),
        cdf_diff(group_rank - count, global_rank - F.col("equal")),
    )
    return (
        counts.withColumn("all", running_count("value", "bucket"))
        .withColumn("equal", total_count("bucket", "value"))
        .withColumn("own", running_count("value", "bucket", "group"))
        .join(bucket_offsets, join_keys)
        .groupBy(F.col("group").alias(group_col), "feature_no", "n", "n_others")
        .agg(F.max(max_diff).alias("distance"))
    )
