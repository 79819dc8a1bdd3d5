"""Plans for finding the best-fitting cutoff and analysing the history of past searches."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutline.jobs.search import search_text
from cutline.operators.grouped import sweep_groups
from cutline.operators.scoring import predict
from cutline.operators.selection import best_error, search_progress, select_best
from cutline.operators.training import sweep
from cutline.operators.tuning import sweep_against_baseline, sweep_with_holdout
from cutline.plans.inputs import (
    READING_POSITIONS,
    age,
    complete,
    parse_sweep_samples,
    sweep_text,
    weight_columns,
    cutoff_as_int,
    split_age_feature,
)
from cutline.settings import SAMPLE_DIM, SEARCH
from cutline.sources.runs import (
    read_models,
    read_run_table,
    check_output_available,
    write_models,
    write_run,
)
from cutline.sources.tables import read_table
from cutline.sources.versioned import VersionedTable
from cutline.sources.workspace import new_folder


def search_best_cutoff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the best-fitting age cutoff for the text input and return the saved result."""
    output = output or new_folder(spark, "answer")
    with sweep_text(spark, data_dir) as text_input:
        search_text(
            spark, text_input, new_folder(spark, "weights"), output, on_malformed="drop"
        )
    return read_run_table(spark, output, "best").select(
        cutoff_as_int(),
        "best_mse",
        F.col("round_no").alias("best_round"),
        "n",
        *weight_columns(),
    )


def search_cutoff_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pause :func:`search_best_cutoff` after one round, resume, and return each cutoff's model."""
    run_folders = new_folder(spark, "weights"), new_folder(spark, "answer")
    with sweep_text(spark, data_dir) as text_input:
        status = search_text(
            spark, text_input, *run_folders, on_malformed="drop", max_new_rounds=1
        )
        if not status.finished:
            status = search_text(spark, text_input, *run_folders, on_malformed="drop")
    rounds = F.col("round_no").alias("rounds")
    columns = (cutoff_as_int(), "n", rounds, "best_mse", "converged", *weight_columns())
    return status.run.models.select(*columns)


def store_search_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Search with a stricter tolerance of 0.1, save the run, and return its saved history."""
    output = output or new_folder(spark, "run")
    check_output_available(spark, output, mode)
    run = sweep(
        _read_sweep_samples(spark, data_dir),
        SAMPLE_DIM,
        age(),
        schedule=replace(SEARCH, tol=0.1),
    )
    write_run(run, output, mode)
    return read_run_table(spark, output, "history").select(
        cutoff_as_int(), "round_no", "n", "sse", "mse", "converged", *weight_columns()
    )


def search_without_age_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the search with age excluded from the features to prevent label leakage."""
    errors = best_error(
        sweep(
            split_age_feature(_read_sweep_samples(spark, data_dir)),
            len(READING_POSITIONS),
            "age",
        ).history
    )
    best_model_id = select_best(errors).select("model_id").scalar()
    return errors.select(
        cutoff_as_int(),
        "rounds",
        "best_mse",
        *weight_columns(READING_POSITIONS),
        (F.col("model_id") == best_model_id).alias("is_winner"),
    )


def search_cutoff_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cutoff model's lift over the baseline, which accounts for class imbalance."""
    errors = sweep_against_baseline(
        _read_sweep_samples(spark, data_dir), SAMPLE_DIM, age()
    )
    return errors.select(cutoff_as_int(), "n", "best_mse", "baseline_mse", "lift")


def search_cutoff_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best cutoff for each input folder to check consistency across sources."""
    lines = read_table(spark, data_dir, "sweep_lines")
    history = sweep_groups(
        parse_sweep_samples(lines), "folder", SAMPLE_DIM, age(), counted=lines
    )
    best_models = select_best(
        best_error(history, by=["folder", "cutoff"]), by=["folder"]
    )
    best_round = F.col("round_no").alias("best_round")
    return best_models.select(
        "folder", "n", cutoff_as_int(), "best_mse", best_round, *weight_columns()
    )


def search_then_classify(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the cutoff search, then save the best ``model`` and its sample ``predictions``."""
    output = output or new_folder(spark, "classified")
    best_model = sweep(_read_sweep_samples(spark, data_dir), SAMPLE_DIM, age()).best
    write_models(best_model, f"{output}/model", "overwrite")
    model = read_models(spark, f"{output}/model", SAMPLE_DIM)
    scored = predict(
        complete(read_table(spark, data_dir, "samples")), model, SAMPLE_DIM
    )
    predictions = scored.select("sample_id", cutoff_as_int(), "prediction")
    return VersionedTable(spark, f"{output}/predictions").replace(predictions).read()


def search_with_holdout(
    spark: SparkSession, data_dir: str, held_out_from: str = "2025-06-01"
) -> DataFrame:
    """Train on lines that landed before ``held_out_from`` and evaluate each cutoff on the rest."""
    samples = _read_sweep_samples(spark, data_dir)
    is_train = F.col("landed_at") < F.lit(held_out_from).cast("timestamp_ntz")
    metrics = sweep_with_holdout(
        samples.where(is_train), samples.where(~is_train), SAMPLE_DIM, age()
    )
    return metrics.withColumn("cutoff", cutoff_as_int())


def best_round_per_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-error history entry per run and cutoff, taking the earliest on ties."""
    history = read_table(spark, data_dir, "round_history")
    best_rounds = best_error(
        history, by=["run_id", "cutoff"], entry=["round_no", "entry_id", "weights"]
    )
    return best_rounds.drop("rounds")


def best_cutoff_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best cutoff and its best round for each logged run, including incomplete runs."""
    return select_best(best_round_per_cutoff(spark, data_dir), by=["run_id"]).drop(
        "entry_id"
    )


def audit_search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each logged run's unfinished cutoffs; if any remain, its best cutoff is provisional."""
    return search_progress(read_table(spark, data_dir, "round_history"), by=["run_id"])


def _read_sweep_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sweep_samples(read_table(spark, data_dir, "sweep_lines"))
