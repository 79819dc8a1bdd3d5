"""Plans that fit linear models with logistic regression or mini-batch updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutline.operators.logistic import fit_logistic, sweep_logistic
from cutline.operators.minibatch import fit_minibatch
from cutline.operators.samples import deduplicate_by_key
from cutline.operators.scoring import score
from cutline.passes.cache import NoSamplesError
from cutline.plans.inputs import (
    READING_POSITIONS,
    binary,
    finite,
    parse_labelled_samples,
    parse_sweep_samples,
    filter_trainable,
    weight_columns,
    cutoff_as_int,
    split_age_feature,
)
from cutline.settings import LABELLED_DIM, SAMPLE_DIM, WIDE_DIM
from cutline.sources.runs import write_models
from cutline.sources.tables import read_table
from cutline.sources.workspace import new_folder

# L2 (ridge) penalty corresponding to a prior standard deviation of about 2 on the margins.
_WIDE_PENALTY = WIDE_DIM / 4

# Vector IDs divisible by this value are held out from training.
_HOLDOUT_EVERY = 5


def learn_logistic_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a logistic regression model to convergence for calibrated probabilities, and save it."""
    model = fit_logistic(binary(read_table(spark, data_dir, "samples")), SAMPLE_DIM)
    write_models(model, output or new_folder(spark, "logistic-model"), "overwrite")
    return model.select("n", *weight_columns(), "log_loss", "error_rate")


def learn_minibatch_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled lines with mini-batch updates to converge in few epochs."""
    samples = parse_labelled_samples(read_table(spark, data_dir, "labelled_lines"))
    model = fit_minibatch(filter_trainable(samples, LABELLED_DIM), LABELLED_DIM)
    return model.select("n", *weight_columns(LABELLED_DIM), "mse", "converged")


def learn_logistic_cutoff_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each age cutoff by how well a logistic model predicts its label from the readings."""
    samples = split_age_feature(
        finite(parse_sweep_samples(read_table(spark, data_dir, "sweep_lines")))
    )
    return sweep_logistic(samples, len(READING_POSITIONS), "age").select(
        cutoff_as_int(),
        "n",
        "positives",
        *weight_columns(READING_POSITIONS),
        "log_loss",
        "gain"
    )


def learn_wide_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on about 80% of the labelled wide vectors and classify the rest, deduplicated by ID."""
    raw_samples = read_table(spark, data_dir, "wide_samples")
    vectors = finite(raw_samples, WIDE_DIM).drop("category")
    all_ids = raw_samples.select("vector_id")
    is_holdout = F.pmod("vector_id", _HOLDOUT_EVERY) == 0
    is_training = (F.col("label").isin(0.0, 1.0) & ~is_holdout).eqNullSafe(True)
    training_samples = deduplicate_by_key(
        vectors.where(is_training), "vector_id", all_ids
    )
    model = fit_logistic(training_samples, WIDE_DIM, _WIDE_PENALTY)
    n, positives = model.select("n", "positives").first()
    if positives in (0, n):
        raise NoSamplesError("Training needs rows with label 0 and rows with label 1")
    return (
        score(vectors.where(~is_training), model, WIDE_DIM)
        .select("vector_id", "label", "probability")
        .dropDuplicates(["vector_id"])
        .withColumn("prediction", (F.col("probability") >= 0.5).cast("double"))
    )
