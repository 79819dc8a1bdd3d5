"""Helpers for sending a table of models or keys to every task in bounded chunks (waves).

These tables almost always fit in a single chunk. Larger ones are processed one chunk at a time,
so the data collected and sent to tasks at once stays bounded regardless of table size.
"""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cutline.sources.workspace import cut_lineage

# Session config key and default for the maximum number of values sent to each task at once.
MAX_SHIPPED_VALUES = "spark.cutline.maxShippedValues"
_DEFAULT_SHIPPED_VALUES = 2**16


def rows_per_chunk(spark: SparkSession, width: int) -> int:
    """Return the maximum number of rows per chunk, given ``width`` values per row."""
    return max(
        int(spark.conf.get(MAX_SHIPPED_VALUES, str(_DEFAULT_SHIPPED_VALUES))) // width,
        1,
    )


def collect_if_small(df: DataFrame, width: int) -> list[Row] | None:
    """Collect all rows if they fit in one chunk; otherwise return ``None``."""
    max_rows = rows_per_chunk(df.sparkSession, width)
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def iter_chunks(df: DataFrame, width: int) -> Iterator[list[Row]]:
    """Yield all rows in chunks. An empty DataFrame yields one empty chunk."""
    rows = collect_if_small(df, width)
    if rows is not None:
        yield rows
    else:
        yield from map(
            list, batched(df.toLocalIterator(), rows_per_chunk(df.sparkSession, width))
        )


def fold_chunks(
    df: DataFrame,
    lookup_df: DataFrame,
    width: int,
    apply_chunk: Callable[[DataFrame, list[Row]], DataFrame],
) -> DataFrame:
    """Apply each chunk of ``lookup_df`` to ``df`` in turn, truncating lineage between chunks."""
    for index, chunk in enumerate(iter_chunks(lookup_df, width)):
        df = apply_chunk(cut_lineage(df) if index else df, chunk)
    return df


def create_single_partition_df(
    spark: SparkSession, table: pa.Table, schema: StructType | None = None
) -> DataFrame:
    """Create a single-partition DataFrame, which writes one file and aggregates with no shuffle."""
    return spark.createDataFrame(table, schema).coalesce(1)


def chunk_to_df(wave: list[Row], df: DataFrame) -> DataFrame:
    """Convert a chunk collected from ``df`` back to a DataFrame with the same schema."""
    table = pa.Table.from_pylist(
        [row.asDict() for row in wave], to_arrow_schema(df.schema)
    )
    return create_single_partition_df(df.sparkSession, table, df.schema)


def materialize_if_small(df: DataFrame, width: int) -> DataFrame:
    """Materialize ``df`` for reuse if it fits in one chunk; otherwise return it unchanged."""
    chunk = collect_if_small(df, width)
    return df if chunk is None else chunk_to_df(chunk, df)
