"""Plans for training classifiers on labelled text and typed samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutline.functions.numbers import is_finite
from cutline.jobs.model_tables import retrain_by_month
from cutline.jobs.promotion import run_champion_challenger
from cutline.jobs.train import train_from_text
from cutline.operators.categories import fit_categories
from cutline.operators.diagnostics import standardize
from cutline.operators.ensembles import with_top_model
from cutline.operators.grouped import fit_groups
from cutline.operators.labels import latest_reports, relabel
from cutline.operators.skew import skew_join
from cutline.operators.training import fit
from cutline.operators.tuning import ablate_features, compare_step_sizes, cross_validate
from cutline.plans.inputs import (
    finite,
    parse_labelled_samples,
    labelled_text,
    read_latest_label_model,
    outcome_columns,
    read_label_models,
    filter_trainable,
    weight_columns,
)
from cutline.settings import LABELLED_DIM, SAMPLE_DIM, WIDE_DIM
from cutline.sources.runs import read_models, read_run_table, write_models, write_run
from cutline.sources.state_files import WorkingFolder
from cutline.sources.tables import read_table
from cutline.sources.versioned import VersionedTable
from cutline.sources.workspace import new_folder, scratch_tables

STEP_SIZES = (0.1, 0.05, 0.001, 0.00001, 0.0000001)


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier from labelled text and a weight file; return final metrics and weights."""
    with labelled_text(spark, data_dir) as text_input:
        status = train_from_text(
            spark, text_input, *_create_run_folders(spark), on_malformed="drop"
        )
    rounds = F.col("round_no").alias("rounds")
    columns = (
        rounds,
        "n",
        "skipped",
        "mse",
        "converged",
        *weight_columns(LABELLED_DIM),
    )
    return status.run.models.select(*columns)


def train_classifier_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pause :func:`train_classifier` after one round, resume, and return the training history."""
    run_folders = _create_run_folders(spark)
    with labelled_text(spark, data_dir) as text_input:
        train_from_text(
            spark, text_input, *run_folders, on_malformed="drop", max_new_rounds=1
        )
        history = train_from_text(
            spark, text_input, *run_folders, on_malformed="drop"
        ).run.history
    return history.select(
        "round_no", "n", "sse", "mse", "converged", *weight_columns(LABELLED_DIM)
    )


def fit_on_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on probabilities (full-batch logistic regression) and return the training history."""
    samples = parse_labelled_samples(read_table(spark, data_dir, "labelled_lines"))
    history = fit(samples, LABELLED_DIM, on_probability=True).history
    return history.select(
        "round_no", "n", "mse", "converged", *weight_columns(LABELLED_DIM)
    )


def search_step_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with five step sizes in shared passes and flag the one with the lowest final MSE."""
    samples = parse_labelled_samples(read_table(spark, data_dir, "labelled_lines"))
    return compare_step_sizes(samples, LABELLED_DIM, STEP_SIZES).select(
        F.col("model_id").cast("int").alias("candidate"),
        "step_size",
        *outcome_columns(),
        *weight_columns(LABELLED_DIM),
        "is_best",
    )


def fit_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on the typed samples, save the run, and return the training history."""
    run = fit(_read_trainable_samples(spark, data_dir), SAMPLE_DIM)
    write_run(run, output or new_folder(spark, "run"), "overwrite")
    return run.history.select(
        "round_no", "n", "sse", "mse", "converged", *weight_columns()
    )


def resume_stored_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume training from every stored label model to check which still fit or reconverge.

    The models are written to ``output``, reloaded and trained. The new run then overwrites them.
    """
    output = output or new_folder(spark, "resumed")
    write_models(read_label_models(spark, data_dir), output, "overwrite")
    run = fit(
        _read_trainable_samples(spark, data_dir),
        SAMPLE_DIM,
        init=read_models(spark, output, SAMPLE_DIM),
    )
    write_run(run, output, "overwrite")
    return run.models.select("model_id", "n", *outcome_columns(), *weight_columns())


def fit_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one classifier per raw ``site`` value, treating null as its own group."""
    models = fit_groups(_read_trainable_samples(spark, data_dir), "site", SAMPLE_DIM)
    return models.select("site", "n", *outcome_columns(), *weight_columns())


def fit_per_subject(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fine-tune the latest stored model for each subject and save the results.

    Returns an empty DataFrame if there is no stored model.
    """
    output = output or new_folder(spark, "subject-models")
    base_model = read_latest_label_model(spark, data_dir).first()
    samples = _read_trainable_samples(spark, data_dir).where(
        F.col("subject_id").isNotNull() & F.lit(bool(base_model))
    )
    models = fit_groups(
        samples, "subject_id", SAMPLE_DIM, base_model.weights if base_model else None
    )
    write_models(
        models.withColumn("model_id", F.col("subject_id")), output, "overwrite"
    )
    stored_models = read_run_table(spark, output, "models")
    return stored_models.select(
        "subject_id", "n", *outcome_columns(), *weight_columns()
    )


def cross_validate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate test error with five-fold cross-validation, sharing each data pass across folds."""
    return cross_validate(
        _read_trainable_samples(spark, data_dir), SAMPLE_DIM, "sample_id", folds=5
    )


def fit_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on standardized features; return each feature's mean, standard deviation and weight."""
    standardized, feature_stats = standardize(
        _read_trainable_samples(spark, data_dir), SAMPLE_DIM
    )
    weights = _select_weight_rows(fit(standardized, SAMPLE_DIM).models)
    return feature_stats.join(
        weights.select("feature_no", "weight", "rounds", "mse"), "feature_no"
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with each feature left out in turn to measure feature importance."""
    return ablate_features(_read_trainable_samples(spark, data_dir), SAMPLE_DIM)


def fit_wide_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the wide samples and return one row per weight."""
    samples = filter_trainable(read_table(spark, data_dir, "wide_samples"), WIDE_DIM)
    return _select_weight_rows(fit(samples, WIDE_DIM).models)


def fit_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one-vs-rest classifiers and assign each wide sample its highest-margin category."""
    samples = finite(read_table(spark, data_dir, "wide_samples"), WIDE_DIM).drop(
        "label"
    )
    models = fit_categories(samples, WIDE_DIM, "category").models
    predicted_category = F.col("model_id").cast("int").alias("predicted_category")
    return with_top_model(samples, models, WIDE_DIM).select(
        "vector_id", "category", predicted_category
    )


def fit_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the subject's baseline as an eighth feature, excluding samples without one."""
    profiles = read_table(spark, data_dir, "subject_profiles").where(
        is_finite(F.col("baseline"))
    )
    baselines = profiles.select("subject_id", F.col("baseline").cast("double"))
    joined = skew_join(
        _read_trainable_samples(spark, data_dir), baselines, "subject_id"
    )
    enriched = joined.withColumn(
        "features", F.array_append("features", F.col("baseline"))
    )
    model = fit(enriched, SAMPLE_DIM + 1).models
    return model.select("n", *outcome_columns(), *weight_columns(SAMPLE_DIM + 1))


def retrain_monthly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """For each month, evaluate the previous weights and then warm-start training from them."""
    output = output or new_folder(spark, "monthly-models")
    monthly_models = retrain_by_month(
        _read_trainable_samples(spark, data_dir), "observed_at", SAMPLE_DIM, output
    )
    rounds = F.col("round_no").alias("rounds")
    return monthly_models.select(
        "month_start", "n", "mse_before", rounds, "mse", *weight_columns()
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str = "first",
    tested_from: str = "2025-06-01",
) -> DataFrame:
    """Retrain the latest model on corrected labels and promote it if holdout error improves.

    Samples received from ``tested_from`` onwards form the holdout set. ``output`` holds the
    ``decisions`` table and a copy of the ``models``. Idempotent for a given ``run_id``.
    """
    output = output or new_folder(spark, "promotion")
    models, decisions = (
        VersionedTable(spark, f"{output}/{name}") for name in ("models", "decisions")
    )
    if not models.exists():
        models.replace(read_table(spark, data_dir, "stored_models"))
    is_train = (F.col("received_at") < F.lit(tested_from).cast("timestamp_ntz")).alias(
        "earlier"
    )
    samples = finite(read_table(spark, data_dir, "samples"))
    reports = latest_reports(read_table(spark, data_dir, "label_reports"))
    relabelled = relabel(
        samples.select("sample_id", "features", "label", is_train), reports
    )
    with scratch_tables(spark) as materialize:
        valid_samples = materialize(relabelled.where(is_finite(F.col("label"))))
        train = valid_samples.where(F.col("earlier"))
        test = valid_samples.where(~F.col("earlier"))
        decision = run_champion_challenger(
            models, decisions, train, test, SAMPLE_DIM, run_id
        )
    return decision.select(
        *("incumbent_id", "n_train", "n_test", "rounds", "train_mse"),
        *weight_columns(),
        *("test_mse", "incumbent_test_mse", "promoted"),
    )


def _read_trainable_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_trainable(read_table(spark, data_dir, "samples"))


def _create_run_folders(spark: SparkSession) -> tuple[str, str]:
    """Initialize a new run with all weights set to one and return its weights and output paths."""
    run_folder = new_folder(spark, "training")
    WorkingFolder(spark, f"{run_folder}/weights").write_weights([1.0] * LABELLED_DIM)
    return f"{run_folder}/weights", f"{run_folder}/output"


def _select_weight_rows(models: DataFrame) -> DataFrame:
    weights = F.posexplode("weights").alias("feature_no", "weight")
    return models.select(weights, "n", *outcome_columns())
