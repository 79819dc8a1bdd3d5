import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cutline import (
    fit,
    predict,
    read_models,
    read_run_table,
    sweep,
    write_models,
    write_run,
)
from cutline.sources.files import SharedPath
from cutline.sources.state_files import (
    WorkingFolder,
    read_state_files,
    write_state_files,
)
from cutline.sources.tables import read_table
from cutline.sources.versioned import KEEP_VERSIONS_KEY, MergedTable, VersionedTable
from cutline.sources.workspace import new_folder, scratch_folder
from tests.by_hand import AGE_ROWS, SEPARABLE_ROWS
from tests.support import (
    assert_same_rows,
    count_calls,
    failing_write,
    make_labelled_df,
    make_models_df,
    session_setting,
    make_unlabelled_df,
)


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_sweep_run_is_stored_as_three_tables(spark, tmp_path):
    samples = make_unlabelled_df(spark, AGE_ROWS)
    path = str(tmp_path)
    run = sweep(samples, 7, F.get("features", 2))
    write_run(run, path)
    assert_same_rows(
        read_run_table(spark, path, "history").collect(), run.history.collect()
    )
    assert read_models(spark, path, 7).count() == 46
    predictions = predict(samples, read_models(spark, path, 7, "best"), 7)
    assert predictions.select("cutoff", "prediction").collect() == [(41, 0)] * 5


def test_run_is_replaced_only_in_overwrite_mode(spark, tmp_path):
    samples = make_labelled_df(spark, SEPARABLE_ROWS)
    path = str(tmp_path)
    write_run(fit(samples, 3), path)
    new_run = fit(samples, 3, init=[0.6, 1.25, -0.35])
    with pytest.raises(FileExistsError):
        write_run(new_run, path)
    with failing_write("_versions"):
        write_run(new_run, path, mode="overwrite")
    assert read_run_table(spark, path, "history").count() == 4
    write_run(new_run, path, mode="overwrite")
    assert read_run_table(spark, path, "history").count() == 1


def test_read_models_validates_weights(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_models(spark, str(tmp_path), 3)
    write_models(make_models_df(spark, [1.0, 2.0]), str(tmp_path))
    with pytest.raises(SparkRuntimeException, match="3 non-null weights"):
        read_models(spark, str(tmp_path), 3).collect()


def test_named_append_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(2):
        table.append(spark.range(2), "day 1/a").append(spark.range(2, 3), "day 1")
    assert ids(table) == [0, 1, 2]


def test_table_can_be_overwritten_from_own_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path)).replace(spark.range(2))
    snapshot = table.read()
    table.replace(snapshot.withColumn("id", F.col("id") + 10))
    assert ids(table) == [10, 11]
    assert snapshot.count() == 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path)).replace(spark.range(2))
    with failing_write("_versions"):
        table.append(spark.range(5, 6), "late")
    assert ids(table) == [0, 1] and not table.has("late")
    assert ids(table.append(spark.range(5, 6), "late")) == [0, 1, 5]


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_repeated_appends_keep_manifests_and_data_folders_bounded(
    spark, tmp_path, monkeypatch
):
    initial_folders = (
        VersionedTable(spark, str(tmp_path)).append(spark.range(-1, 0, 1, 1)).folders()
    )
    with session_setting(spark, KEEP_VERSIONS_KEY, 2):
        table = VersionedTable(spark, str(tmp_path), max_folders=5)
    list_calls = count_calls(monkeypatch, SharedPath, "names")
    first_folders = set()
    for batch in range(40):
        list_calls.clear()
        table.append(spark.range(batch, batch + 1, 1, 1), f"batch-{batch}")
        assert len(list_calls) == 1
        manifests = list((tmp_path / "_versions").iterdir())
        assert (
            len(manifests) <= 3
            and max(manifest.stat().st_size for manifest in manifests) < 500
        )
        assert len(list(tmp_path.iterdir())) <= 9
        first_folders.add(table.folders()[0])
    assert ids(table.append(spark.range(1), "batch-39")) == list(range(-1, 40))
    assert len(first_folders) <= 5 and Path(initial_folders[0]).exists()


def test_versions_do_not_expire_by_default(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    versions = [table.replace(spark.range(size)).read() for size in range(4)]
    assert [df.count() for df in versions] == [0, 1, 2, 3]


def test_merged_table_aggregates_and_compacts_batches(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), add_up, max_folders=2)
    for batch in (1, 2, 3, 3, 4, 1):
        table.merge(spark.range(batch).withColumn("n", F.lit(1)), f"batch-{batch}")
        assert len(table.folders()) <= 2
    assert sorted(table.read().collect()) == [(0, 4), (1, 3), (2, 2), (3, 1)]


def test_weights_file_round_trip_is_lossless(spark, tmp_path):
    weights = [0.1 + 0.2, -1e-320, 1.7976931348623157e308, -math.inf, 1e22]
    folder = WorkingFolder(spark, str(tmp_path))
    assert folder.read_weights(5) is None
    folder.write_weights([*weights, math.nan])
    *loaded_weights, last_weight = folder.read_weights(6)
    assert loaded_weights == weights and math.isnan(last_weight)


def test_state_files_round_trip_is_lossless(spark, awkward_tables, tmp_path):
    states = read_table(spark, awkward_tables, "saved_states").withColumn(
        "trainer", F.lit("sweep")
    )
    root = str(tmp_path / "saved states")
    write_state_files(states, root)
    assert_same_rows(read_state_files(spark, root, "sweep").collect(), states.collect())


def test_rename_fallback_replaces_existing_file(spark, tmp_path):
    folder = SharedPath(spark, str(tmp_path))
    (folder / "old").write_bytes(b"old")
    (folder / "draft").write_bytes(b"new")
    (folder / "old")._rename_over((folder / "draft")._path)
    assert folder.names() == ["old"] and (folder / "old").read_bytes() == b"new"


def make_session_without_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_working_folders_are_under_checkpoint_dir(spark):
    first = new_folder(spark, "work")
    second = new_folder(spark, "work")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cleanup_after_failure_removes_only_scratch_folder(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    spark.range(1).write.parquet(new_folder(spark, "kept"))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(ZeroDivisionError), scratch_folder(spark, "text") as folder:
        spark.range(1).write.parquet(folder)
        assert Path(folder).is_relative_to(checkpoint_dir)
        raise ZeroDivisionError
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_checkpoint_dir_is_optional_only_in_local_mode():
    local_folder = new_folder(make_session_without_shared_dir("local[2]"), "work")
    assert Path(local_folder.removeprefix("file://")).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(make_session_without_shared_dir("yarn"), "work")
