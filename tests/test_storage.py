"""Tests for datasets, incremental aggregate tables, retries and the shared folder."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from meterhouse import Lake
from meterhouse.errors import MeterhouseError, MissingInputError, SchemaError
from meterhouse.execution import RetryPolicy
from meterhouse.functions.frames import create_local_dataframe
from meterhouse.session import (
    CHECKPOINT_SETTING,
    default_settings,
    scratch_tables,
    get_shared_folder,
)
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.running import RunningTable, change_type_since
from tests.checks import data_file_mtimes


@pytest.fixture
def dataset(spark, tmp_path):
    return Dataset(spark, str(tmp_path / "odd [name] here"))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_reading_missing_dataset_raises_missing_input_error(dataset):
    assert not dataset.exists()
    with pytest.raises(MissingInputError, match="absent"):
        dataset.read()


def test_replace_keeps_previous_snapshot_readable(spark, dataset):
    previous_df = dataset.replace(spark.range(2))
    dataset.replace(spark.range(5, 7))
    assert (ids(previous_df), ids(dataset.read())) == ([0, 1], [5, 6])
    assert [Path(path).name for path in dataset.unused_commits()] == ["commit=1"]


def test_failed_write_leaves_dataset_unchanged(spark, dataset):
    dataset.draft(spark.range(2)).noting({"load_no": 1}).replace()
    failing_expr = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(PySparkException):
        dataset.replace(spark.range(100).select(failing_expr.alias("id")))
    assert (ids(dataset.read()), dataset.notes()) == ([0, 1], {"load_no": 1})
    dataset.draft(spark.range(2, 3)).append()
    assert ids(dataset.read()) == [0, 1, 2]


def test_concurrent_write_conflict_rejects_later_commit(spark, dataset):
    first = dataset.draft(spark.range(1))
    second = dataset.draft(spark.range(2))
    second.append()
    with pytest.raises(FileExistsError):
        first.append()
    assert ids(dataset.read()) == [0, 1]


def test_empty_partitioned_dataset_preserves_schema(spark, dataset):
    empty_df = spark.range(0).select(F.lit("a").alias("part"), "id")
    dataset.draft(empty_df, ["part"]).replace()
    assert (dataset.read().dtypes, dataset.read().count()) == (empty_df.dtypes, 0)


def test_incremental_aggregate_rewrites_only_affected_months_and_is_idempotent(
    spark, dataset
):
    table = RunningTable(dataset, ["day"], lambda df: df.withColumn("twice", df.n * 2))
    january, february, march = (date(2025, month, 9) for month in (1, 2, 3))
    table.add(
        create_local_dataframe(
            spark, [(january, 1), (february, 2)], "day date, n long"
        ),
        load_no=1,
    )
    late_df = create_local_dataframe(
        spark, [(february, 10), (march, 20)], "day date, n long"
    )
    table.add(late_df, load_no=2)
    mtimes_before_replay = data_file_mtimes(dataset.folder.path)
    table.add(late_df, load_no=2)

    assert sorted(
        dataset.read().select("day", "twice", change_type_since(1)).collect()
    ) == [
        (january, 2, "kept"),
        (february, 24, "updated"),
        (march, 40, "inserted"),
    ]
    assert "commit=1/stored_month=2025-01-01" in dataset.manifest().folders
    assert data_file_mtimes(dataset.folder.path) == mtimes_before_replay


def test_scratch_lakes_get_unique_roots_under_shared_folder(spark):
    assert Lake(spark).root.startswith(spark.conf.get(CHECKPOINT_SETTING))
    assert Lake(spark).root != Lake(spark).root


def test_scratch_tables_are_cleaned_up_on_exception(spark):
    with pytest.raises(OSError), scratch_tables(spark) as materialize:
        df = materialize(spark.range(3))
        assert ids(df) == [0, 1, 2]
        raise OSError("made-up failure")
    scratch_dir = Path(urlparse(df.inputFiles()[0]).path).parents[1]
    assert not scratch_dir.exists()
    assert scratch_dir.parent.samefile(get_shared_folder(spark))


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MeterhouseError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(("error", "attempts"), [(OSError, 3), (SchemaError, 1)])
def test_only_transient_errors_are_retried(error, attempts):
    calls = []

    def failing_step():
        calls.append(None)
        raise error

    with pytest.raises(error):
        RetryPolicy(retries=2, pause_seconds=0).run("step", failing_step)
    assert len(calls) == attempts


@pytest.mark.parametrize(("chosen", "used"), [(None, "16"), ("0", "0")])
def test_partitioned_writes_default_to_concurrent_writers(
    spark, tmp_path, monkeypatch, chosen, used
):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.unset(conf_key)
    if chosen:
        session.conf.set(conf_key, chosen)
    original_save = DataFrameWriter.save
    observed_values = []

    def record_conf_and_save(writer, *args):
        observed_values.append(session.conf.get(conf_key))
        original_save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", record_conf_and_save)
    df = session.range(40, numPartitions=1).withColumn("month", F.col("id") % 20)
    draft = Dataset(session, str(tmp_path / "trips")).draft(df, ["month"])
    assert (observed_values, session.conf.get(conf_key, None)) == ([used], chosen)
    assert ids(draft.read()) == list(range(40))


def test_default_setting_persists_until_last_context_exits(spark):
    first, second = (
        default_settings(spark, {"meterhouse.example": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("meterhouse.example") == "on"
    assert spark.conf.get("meterhouse.example", None) is None
