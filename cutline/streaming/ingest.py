"""Ingest and parse a stream of text lines."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutline.operators.lines import parse_lines
from cutline.streaming.job import StreamJob, append_to_table


class LineIngest:
    """Appends valid lines to a typed table and malformed lines, unchanged, to a quarantine table.

    Both tables are partitions of one sink and share each commit. Every line is parsed once and
    lands in exactly one table, regardless of when the job stops. ``job.result()`` returns the
    typed table.
    """

    def __init__(self, lines: DataFrame, folder: str, dim: int, labelled: bool):
        self._line_columns = lines.columns
        is_malformed = F.col("features").isNull()
        parsed_df = (
            parse_lines(lines, dim, labelled, on_malformed="keep")
            .withColumn("table", F.when(is_malformed, "quarantine").otherwise("typed"))
            .withColumn("line", F.when(is_malformed, F.col("line")))
        )
        self._both = append_to_table(parsed_df, folder, "table")
        self.job: StreamJob = replace(self._both, result=self.typed)

    def typed(self) -> DataFrame:
        """Return the samples parsed so far, along with the stream's other columns."""
        return (
            self._both.result().where(F.col("table") == "typed").drop("table", "line")
        )

    def quarantine(self) -> DataFrame:
        """Return the raw malformed lines quarantined so far."""
        return (
            self._both.result()
            .where(F.col("table") == "quarantine")
            .select(self._line_columns)
        )
