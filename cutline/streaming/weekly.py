"""Streaming classifier training with one full-batch gradient update per week of data."""

import datetime
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutline.operators.training import compute_candidate_totals
from cutline.passes.blocks import SampleBlocks
from cutline.passes.candidates import Candidate
from cutline.passes.totals import GRADIENT, SSE, N
from cutline.settings import CLASSIFIER
from cutline.sources.ledger import CheckpointLog
from cutline.sources.versioned import VersionedTable
from cutline.streaming.job import StreamJob, for_each_batch

# Per-week state: totals computed with the pre-update weights, the updated weights, and the ID
# of the micro-batch that produced them.
_WEEK_SCHEMA = pa.schema(
    [
        ("week_start", pa.date32()),
        ("totals", pa.list_(pa.float64())),
        ("weights", pa.list_(pa.float64())),
        ("batch", pa.string()),
    ]
)
_EPOCH = datetime.date(1970, 1, 1)


def train_weekly(
    samples: DataFrame,
    time_col: str,
    dim: int,
    state_dir: str,
    step_size: float = CLASSIFIER.step_size,
) -> StreamJob:
    """Maintain ``n``, ``mse_before`` and the updated ``weights`` for each ``week_start``.

    ``week_start`` is ``time_col`` truncated to Monday. Weights are initialised to ones, and all
    rows in a week are scored with the weights from before that week. In-order rows are added
    incrementally to the latest week's totals. A late row changes the starting weights of later
    weeks, so those weeks are recomputed from the stored samples. The result is therefore
    independent of arrival order and micro-batch boundaries.
    """
    spark = samples.sparkSession
    weekly_log = CheckpointLog(spark, f"{state_dir}/weeks", _WEEK_SCHEMA)
    trainer = _WeeklyTrainer(
        weekly_log, VersionedTable(spark, f"{state_dir}/samples"), dim, step_size
    )
    week_start = F.trunc(F.col(time_col).cast("date"), "week").alias("week_start")
    weekly_samples = samples.where(F.col(time_col).isNotNull()).select(
        week_start, "features", "label"
    )

    def read_result() -> DataFrame:
        n, sse = F.get("totals", N), F.get("totals", SSE)
        return weekly_log.read().select(
            "week_start",
            n.cast("long").alias("n"),
            (sse / n).alias("mse_before"),
            "weights",
        )

    return for_each_batch(weekly_samples, state_dir, trainer.absorb, read_result)


@dataclass(frozen=True)
class _WeeklyTrainer:
    weeks: CheckpointLog
    samples: VersionedTable
    dim: int
    step_size: float

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        """Append the micro-batch's samples, then overwrite all weekly state in a single write."""
        stored_weeks = self.weeks.get("all").to_pylist() if self.weeks.names() else []
        if any(week["batch"] == batch_id for week in stored_weeks):
            return
        weeks = {week["week_start"]: week for week in stored_weeks}
        self.samples.append(batch_df, batch_id)
        train_df = self.samples.read_last_write()
        if weeks:
            earliest_week = (
                train_df.agg(F.min("week_start")).first()[0] or datetime.date.max
            )
            if earliest_week < max(weeks):
                replay_df = self.samples.read().where(
                    F.col("week_start") > earliest_week
                )
                train_df = train_df.where(
                    F.col("week_start") == earliest_week
                ).unionByName(replay_df)
                weeks = {
                    start: week
                    for start, week in weeks.items()
                    if start <= earliest_week
                }
        with SampleBlocks(train_df, self.dim, part=F.unix_date("week_start")) as blocks:
            for epoch_day in sorted(blocks.counts):
                start = _EPOCH + datetime.timedelta(epoch_day)
                weeks[start] = self._updated(weeks, start, blocks) | {"batch": batch_id}
        self.weeks.put("all", pa.Table.from_pylist(list(weeks.values()), _WEEK_SCHEMA))

    def _updated(self, weeks: dict, start: datetime.date, blocks: SampleBlocks) -> dict:
        prev_week = max(
            (week_start for week_start in weeks if week_start < start), default=None
        )
        prev_weights = (
            np.ones(self.dim)
            if prev_week is None
            else np.array(weeks[prev_week]["weights"])
        )
        (totals,) = compute_candidate_totals(
            blocks, [Candidate(0, prev_weights, part=(start - _EPOCH).days)]
        )
        with np.errstate(all="ignore"):
            totals += weeks[start]["totals"] if start in weeks else 0
            new_weights = prev_weights - self.step_size * totals[GRADIENT]
        return {"week_start": start, "totals": totals, "weights": new_weights}
