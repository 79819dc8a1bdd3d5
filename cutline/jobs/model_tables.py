"""Jobs that update stored model tables from typed samples."""

import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutline.operators.gradients import step
from cutline.operators.models import filter_valid_models
from cutline.operators.training import concat_history, train_rounds
from cutline.passes.blocks import SampleBlocks
from cutline.passes.candidates import Candidate
from cutline.passes.descent import HISTORY_SCHEMA
from cutline.settings import CLASSIFIER, Schedule
from cutline.sources.ledger import CheckpointLog
from cutline.sources.versioned import VersionedTable

_MONTHLY_MODEL_SCHEMA = HISTORY_SCHEMA.insert(0, pa.field("month_start", pa.date32()))


def update_models_table(
    table: VersionedTable,
    samples: DataFrame,
    dim: int,
    step_size: float | Column,
    update_id: str,
    source: str | Column | None = None,
) -> DataFrame:
    """Apply one gradient step per ``update_id`` to each stored model with ``dim`` finite weights.

    New weights are merged on ``model_id``. ``updated`` flags the models that had usable samples;
    all other rows are unchanged. Returns the stored table.
    """
    if not table.has(update_id):
        current_df = table.read()
        updates_df = (
            step(samples, filter_valid_models(current_df, dim), dim, step_size, source)
            .where(F.col("n") > 0)
            .select("model_id", F.col("weights").alias("_stepped"))
        )
        merged_df = current_df.join(updates_df, "model_id", "left").withColumns(
            {
                "weights": F.coalesce("_stepped", "weights"),
                "updated": F.col("_stepped").isNotNull(),
            }
        )
        table.replace(merged_df.drop("_stepped"), update_id)
    return table.read()


def retrain_by_month(
    samples: DataFrame,
    time_col: str,
    dim: int,
    folder: str,
    schedule: Schedule = CLASSIFIER,
) -> DataFrame:
    """Train and save one model per calendar month of ``time_col``, in chronological order.

    Each model trains on its own month's rows and warm-starts from the latest earlier month in
    ``folder``, or from all ones. It overwrites any model stored for that month, so the samples may
    cover all months or just one. Returns all stored months as a model table: ``month_start`` and
    the month's last history row, with ``mse_before`` set to the error of its initial weights.
    """
    checkpoints = CheckpointLog(samples.sparkSession, folder, _MONTHLY_MODEL_SCHEMA)
    date = F.col(time_col).cast("date")
    dated_df = samples.where(F.col(time_col).isNotNull())
    with SampleBlocks(dated_df, dim, part=F.year(date) * 100 + F.month(date)) as blocks:
        for month in sorted(blocks.counts):
            start = datetime.date(*divmod(month, 100), 1)
            prior_months = [
                name for name in checkpoints.names() if name < start.isoformat()
            ]
            weights = (
                checkpoints.get(prior_months[-1])["weights"][0].as_py()
                if prior_months
                else [1.0] * dim
            )
            candidate = Candidate(month, weights, part=month)
            history = concat_history(
                train_rounds(blocks, [candidate], schedule)
            ).to_pylist()
            model = history[-1] | {
                "month_start": start,
                "mse_before": history[0]["mse_before"],
            }
            checkpoints.put(
                start.isoformat(), pa.Table.from_pylist([model], _MONTHLY_MODEL_SCHEMA)
            )
    return checkpoints.read()
