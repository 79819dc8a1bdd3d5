"""Replay a stored table as a stream to test streaming jobs on historical data."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutline.sources.files import SharedPath


class StreamReplay:
    """Replay rows unchanged through ``stream``, batched by ``time_col`` truncated to ``period``."""

    def __init__(self, df: DataFrame, time_col: str, period: str, folder: str):
        spark = df.sparkSession
        root = SharedPath(spark, folder)
        self._waiting = root / "waiting"
        self._landed = root / "landed"
        period_df = df.withColumn(
            "period", F.trunc(F.col(time_col).cast("date"), period)
        )
        period_df.write.partitionBy("period").parquet(str(self._waiting))
        self._landed.make_folder()
        self.stream = spark.readStream.schema(df.schema).parquet(f"{self._landed}/*")

    def deliveries(self) -> Iterator[str]:
        """Move each period's partition into the landing directory, then yield its start date."""
        for partition_dir in self._waiting.names():
            period_start = partition_dir.partition("=")[2]
            (self._waiting / partition_dir).move_to(self._landed / period_start)
            yield period_start
