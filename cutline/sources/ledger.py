"""A log of small, named checkpoints of model weights, written during training."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cutline.sources.files import SharedPath

_SUFFIX = ".parquet"


class CheckpointLog:
    """A plain Parquet folder with one file per checkpoint, such as a training round or a month.

    A checkpoint holds the weights of the models being trained. Writes are atomic and do not
    trigger a Spark job, so they are cheap enough to run after every pass over the data.
    """

    def __init__(self, spark: SparkSession, path: str, schema: pa.Schema):
        self._spark = spark
        self._schema = schema
        self._folder = SharedPath(spark, path)
        self._folder.make_folder()

    def names(self) -> list[str]:
        """Return the sorted names of all completed checkpoints."""
        return [name.removesuffix(_SUFFIX) for name in self._folder.names()]

    def put(self, name: str, checkpoint: pa.Table) -> None:
        """Write a checkpoint, overwriting any existing one with the same name."""
        sink = pa.BufferOutputStream()
        pq.write_table(checkpoint.select(self._schema.names).cast(self._schema), sink)
        (self._folder / f"{name}{_SUFFIX}").write_bytes(sink.getvalue().to_pybytes())

    def get(self, name: str) -> pa.Table:
        """Read the named checkpoint as an Arrow table."""
        content = (self._folder / f"{name}{_SUFFIX}").read_bytes()
        return pq.ParquetFile(pa.BufferReader(content)).read()

    def read(self) -> DataFrame:
        """Read all checkpoints as a single DataFrame."""
        return self._spark.read.schema(from_arrow_schema(self._schema)).parquet(
            str(self._folder)
        )
