"""Score streaming samples with models that are pinned for the lifetime of the job."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutline.operators.scoring import predict
from cutline.operators.skew import skew_join
from cutline.sources.versioned import VersionedTable
from cutline.streaming.deliveries import DeduplicatedTable, expand_days
from cutline.streaming.job import (
    StreamJob,
    for_each_batch,
    merge_into_table,
    empty_batch_like,
    pinned,
)

_PREDICTION_KEY = ("sample_id", "model_id")


def predict_deduplicated(
    samples: DataFrame, models: DataFrame, dim: int, folder: str
) -> StreamJob:
    """Append ``margin``, ``probability`` and ``prediction`` once per ``sample_id`` and model.

    Duplicates are dropped no matter how late they arrive, provided they have the same
    ``received_at`` as the original.
    """
    columns = [*_PREDICTION_KEY, "margin", "probability", "prediction"]
    scored_df = predict(samples, pinned(models, folder), dim).select(
        *columns, "received_at"
    )
    table = DeduplicatedTable(
        samples.sparkSession, f"{folder}/table", _PREDICTION_KEY, "received_at"
    )

    def read_result() -> DataFrame:
        return (table.read() if table.exists() else empty_batch_like(scored_df)).select(
            columns
        )

    return for_each_batch(scored_df, folder, table.add, read_result)


def upsert_latest_predictions(
    samples: DataFrame, models: DataFrame, dim: int, folder: str
) -> StreamJob:
    """Upsert the prediction for the most recently observed sample per ``subject_id`` and model.

    Ties are broken by the highest ``sample_id``, and late-arriving older samples have no effect.
    Each task pre-aggregates its rows by subject and model, so hot keys do not cause skew.
    """
    valid_df = samples.where(
        F.col("subject_id").isNotNull() & F.col("observed_at").isNotNull()
    )
    latest = F.max(F.struct("observed_at", "sample_id", "margin", "prediction")).alias(
        "latest"
    )

    def keep_latest(df: DataFrame) -> DataFrame:
        keys = ["subject_id", "model_id"]
        return df.groupBy(keys).agg(latest).select(*keys, "latest.*")

    return merge_into_table(
        predict(valid_df, pinned(models, folder), dim), folder, keep_latest
    )


def append_late_label_residuals(
    samples: DataFrame,
    reports: DataFrame,
    models: DataFrame,
    dim: int,
    folder: str,
    window: timedelta,
) -> StreamJob:
    """Append one ``residual`` per model and label report made within ``window`` of its sample.

    Both sides of the join are deduplicated and may arrive in any order, with unbounded lateness.
    A watermark cannot support that, so both are stored as tables, and each micro-batch reads only
    the day partitions it can match.
    """
    spark = samples.sparkSession
    valid_df = samples.where(F.col("observed_at").isNotNull())
    prediction_struct = F.struct(*_PREDICTION_KEY, "observed_at", "prediction").alias(
        "predicted"
    )
    report_struct = F.struct("report_id", "sample_id", "reported_at", "label").alias(
        "reported"
    )
    events_df = (
        predict(valid_df, pinned(models, folder), dim)
        .select(prediction_struct)
        .unionByName(reports.select(report_struct), allowMissingColumns=True)
    )
    matcher = _ReportMatcher(
        DeduplicatedTable(
            spark, f"{folder}/predictions", _PREDICTION_KEY, "observed_at"
        ),
        DeduplicatedTable(spark, f"{folder}/reports", ["report_id"], "reported_at"),
        VersionedTable(spark, f"{folder}/table"),
        window,
    )

    def read_result() -> DataFrame:
        if matcher.residuals.exists():
            return matcher.residuals.read()
        return matcher.match(*_split_join_sides(empty_batch_like(events_df)))

    return for_each_batch(events_df, folder, matcher.absorb, read_result)


@dataclass(frozen=True)
class _ReportMatcher:
    predictions: DeduplicatedTable
    reports: DeduplicatedTable
    residuals: VersionedTable
    window: timedelta

    def absorb(self, events_df: DataFrame, change_id: str) -> None:
        """Store new predictions and reports, then append the join results involving a new row."""
        predictions, reports = _split_join_sides(events_df)
        self.predictions.add(predictions, change_id)
        new_reports = self.reports.add(reports, change_id).read_last_write()
        max_lag_days = self.window.days + 1
        prediction_days = expand_days(
            self.reports.days_of_last_write(), before=max_lag_days
        )
        matches = self.match(self.predictions.read_days(prediction_days), new_reports)
        if len(self.reports.folders()) > 1:
            report_days = expand_days(
                self.predictions.days_of_last_write(), after=max_lag_days
            )
            prior_reports = self.reports.read_days(report_days, with_last_write=False)
            matches = matches.unionByName(
                self.match(self.predictions.read_last_write(), prior_reports)
            )
        self.residuals.append(matches, change_id)

    def match(self, predictions: DataFrame, reports: DataFrame) -> DataFrame:
        """Join reports to predictions within the time window and compute the residuals.

        Uses a skew join because a single sample may account for most of the reports.
        """
        observed_at = F.col("observed_at")
        residual = (F.col("prediction") - F.col("label")).alias("residual")
        return (
            skew_join(reports, predictions, "sample_id")
            .where(F.col("reported_at").between(observed_at, observed_at + self.window))
            .select("report_id", *_PREDICTION_KEY, "prediction", "label", residual)
        )


def _split_join_sides(events_df: DataFrame) -> list[DataFrame]:
    sides = ("predicted", "reported")
    return [
        events_df.where(F.col(side).isNotNull()).select(f"{side}.*") for side in sides
    ]
