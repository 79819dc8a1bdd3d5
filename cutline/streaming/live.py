"""Classify a stream while a trainer continuously publishes new models.

The two jobs share only a ``VersionedTable``, so they can run in separate applications.
The classifier loads the latest model once per micro-batch and never sees a partial write.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutline.operators.scoring import predict
from cutline.operators.training import fit
from cutline.passes.cache import NoSamplesError
from cutline.passes.descent import HISTORY_SCHEMA
from cutline.settings import CLASSIFIER, Schedule
from cutline.sources.versioned import VersionedTable
from cutline.streaming.job import StreamJob, for_each_batch, empty_batch_like

# Polling interval while the classifier waits for the first model.
_POLL_SECONDS = 0.2


def train_continuously(
    samples: DataFrame,
    model_table: VersionedTable,
    dim: int,
    folder: str,
    schedule: Schedule = CLASSIFIER,
) -> StreamJob:
    """Train and publish a model for each labelled micro-batch, warm-starting from the latest one.

    The first model's weights are initialised to ones, and ``model_id`` increments from 1. All
    models are retained, so any past prediction can be traced to its weights.
    """

    def train_batch(batch: DataFrame, change_id: str) -> None:
        if model_table.has(change_id):
            return
        latest_model = (
            model_table.read_last_write().first() if model_table.exists() else None
        )
        try:
            model_df = fit(
                batch, dim, latest_model.weights if latest_model else None, schedule
            ).models
        except NoSamplesError:
            return
        model_id = F.lit(latest_model.model_id + 1 if latest_model else 1).cast("long")
        model_table.append(model_df.withColumn("model_id", model_id), change_id)

    def read_result() -> DataFrame:
        return model_table.read() if model_table.exists() else _empty_models_df(samples)

    return for_each_batch(
        samples.select("features", "label"), folder, train_batch, read_result
    )


def predict_continuously(
    samples: DataFrame, model_table: VersionedTable, dim: int, folder: str
) -> StreamJob:
    """Append each sample's ``margin`` and ``prediction`` with the ``model_id`` that scored it.

    If a batch arrives before any model is published, the job fails and retries it on restart.
    """
    prediction_table = VersionedTable(samples.sparkSession, f"{folder}/table")

    def score_batch(batch: DataFrame, model: DataFrame) -> DataFrame:
        return predict(batch, model, dim).drop("features", "cutoff", "probability")

    def append_predictions(batch: DataFrame, change_id: str) -> None:
        prediction_table.append(
            score_batch(batch, model_table.read_last_write()), change_id
        )

    def read_result() -> DataFrame:
        if prediction_table.exists():
            return prediction_table.read()
        return score_batch(empty_batch_like(samples), _empty_models_df(samples))

    return for_each_batch(samples, folder, append_predictions, read_result)


def catch_up_concurrently(
    trainer: StreamJob, classifier: StreamJob, model_table: VersionedTable
) -> DataFrame:
    """Run both jobs on all available input, starting the classifier once a model exists.

    If no model could be trained, the classifier's input is left for a later run.
    """
    with trainer.running(availableNow=True) as training_query:
        while not model_table.exists() and not training_query.awaitTermination(
            _POLL_SECONDS
        ):
            pass
        if model_table.exists():
            classifier.catch_up()
        training_query.awaitTermination()
    return classifier.result()


def _empty_models_df(samples: DataFrame) -> DataFrame:
    return samples.sparkSession.createDataFrame(HISTORY_SCHEMA.empty_table())
