"""Mix data sources by target weight, with exact token budgets.

Each source's documents are ordered pseudo-randomly by hash. The source is read in that order for
as many full epochs as fit in its budget, followed by a partial epoch for the remaining tokens.

Cumulative sums are distributed: each source is partitioned into hash ranges that are sorted and
summed independently, and only the range totals are combined. No source has to fit in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutline.llm.columns import (
    first_words,
    null_to_empty,
    quoted,
    row_hash,
    cast_to_stored_type,
    unpack_row,
    word_count,
)
from cutline.sources.workspace import cut_lineage

# Hash ranges per source and shuffle partition, so that even a single source is spread evenly.
_RANGES_PER_PARTITION = 4


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit([float(weight) for weight in weights]), position % len(weights))


def with_source_targets(
    sources: DataFrame, weight: Column, fraction: float = 1.0, max_epochs: float = 3
) -> DataFrame:
    """Add the ``target`` token budget for each ``source``, given its ``source_size``.

    Allocates ``fraction`` of the total size in proportion to weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others by weight. Sources
    with a null or non-positive weight get a target of 0.
    """
    weighted = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    weight = F.col("weight")
    size = F.col("source_size")
    cap = F.when(weight > 0, size * float(max_epochs)).otherwise(0.0)

    # Water-filling: sources reach their caps in this order. Assuming all earlier sources are
    # capped, the rest get `level` tokens per unit of weight. A wrong assumption underestimates the
    # level, so the maximum is the correct one.
    cap_window = Window.orderBy(F.try_divide(cap, weight), "source")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_tokens = (
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    uncapped_weight = F.sum(weight).over(Window.orderBy(F.desc("turn")))
    level = F.try_divide("left_over", uncapped_weight)
    remaining_budget = F.sum(size).over(full_window) * float(fraction) - capped_tokens
    return (
        weighted.withColumns(
            {"left_over": remaining_budget, "turn": F.row_number().over(cap_window)}
        )
        .withColumn("level", level)
        .withColumn(
            "target", F.least(cap, weight * F.max("level").over(Window.partitionBy()))
        )
        .select("source", "source_size", "target")
    )


def plan_mix(
    docs: DataFrame,
    size: Column,
    weight: Column,
    fraction: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add the number of tokens to sample from each document.

    ``size`` is a document's token count. ``weight`` is an expression over ``source`` and
    ``source_size``; see :func:`with_source_targets`. Adds or replaces the columns ``size``,
    ``source_size``, ``target``, ``offset`` (the source's tokens before this document) and ``taken``
    (tokens sampled across all epochs). For each source, ``taken`` sums to the rounded target.

    All rows are preserved, and duplicates are counted separately. A null or negative size counts
    as 0, and null is treated as a regular source. Rows are ordered by a hash of ``seed`` and
    ``doc_id``, with ties, such as null ids, broken by the row hash. The result does not depend on
    partitioning.
    """
    spark = docs.sparkSession
    num_ranges = _RANGES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    row = F.struct("*")
    sort_key = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), row_hash(row))
    )
    keyed = docs.select(
        row.alias("row"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        sort_key.alias("key"),
        # Wrapping the source in a struct makes the join key null-safe.
        F.struct(
            "source", F.shiftright(sort_key, 64 - num_ranges.bit_length()).alias("no")
        ).alias("range"),
    )
    range_sizes = cut_lineage(
        keyed.groupBy("range").agg(F.sum("size").alias("range_size"))
    )
    range_offsets = _compute_range_offsets(range_sizes, weight, fraction, max_epochs)
    keyed = keyed.withColumn(
        "range", cast_to_stored_type(F.col("range"), range_offsets, "range")
    )

    range_window = Window.partitionBy("range").orderBy("key", row_hash(F.col("row")))
    size = F.col("size")
    source_size = F.col("source_size")
    local_offset = (
        F.sum(size).over(range_window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    offset = F.col("start") + F.col("before")
    budget = F.round("target").cast("long")
    epoch_size = F.greatest(source_size, F.lit(1))
    partial_epoch_tokens = F.least(
        F.greatest(budget % epoch_size - offset, F.lit(0)), size
    )
    new_columns = {
        "size": size,
        "source_size": source_size,
        "target": F.col("target"),
        "offset": offset,
        "taken": F.call_function("div", budget, epoch_size) * size
        + partial_epoch_tokens,
    }
    return unpack_row(
        keyed.withColumn("before", local_offset).join(range_offsets, "range"),
        new_columns,
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    fraction: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply :func:`plan_mix` using word counts, returning one row per sampled document copy.

    If a source's budget ends mid-document, that copy's ``text`` is truncated after the last word
    that fits. All other columns are unchanged. Documents with no words are dropped.
    """
    other_columns = F.struct(*map(quoted, docs.drop("text").columns))
    packed = docs.select("doc_id", "source", "text", other_columns.alias("rest"))
    plan = plan_mix(
        packed, word_count(null_to_empty("text")), weight, fraction, max_epochs, seed
    )
    size = F.col("size")
    taken = F.col("taken")
    text = F.col("text")
    num_words = F.least(taken - F.col("so_far"), size)
    copies = (
        plan.where(taken > 0)
        .withColumn("so_far", F.explode(F.sequence(F.lit(0), taken - 1, size)))
        .withColumn(
            "text",
            F.when(num_words < size, first_words(text, num_words)).otherwise(text),
        )
    )
    return copies.select("rest.*", "text").select(*map(quoted, docs.columns))


def _compute_range_offsets(
    range_sizes: DataFrame, weight: Column, fraction: float, max_epochs: float
) -> DataFrame:
    """Return each range's token offset within its source, plus the source's size and target."""
    source = F.col("range.source")
    range_size = F.col("range_size")
    source_sizes = range_sizes.groupBy(source.alias("source")).agg(
        F.sum(range_size).alias("source_size")
    )
    targets = with_source_targets(source_sizes, weight, fraction, max_epochs)
    start = (
        F.sum(range_size).over(Window.partitionBy(source).orderBy("range.no"))
        - range_size
    )
    return (
        range_sizes.withColumn("start", start)
        .join(targets, source.eqNullSafe(F.col("source")))
        .select("range", "start", "source_size", "target")
    )
