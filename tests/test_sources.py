"""Tests for stored tables, scratch storage and the log file reader."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aislemeter.session import run_concurrently, setting
from aislemeter.sources import files
from aislemeter.sources.log_files import read_log_files
from aislemeter.sources.scratch import materialize, create_scratch_folder, scratch_step
from aislemeter.sources.store import StoredTable


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "totals"), ["shop"])


@pytest.fixture
def totals(spark):
    return lambda **amounts: spark.createDataFrame(
        list(amounts.items()), "shop string, amount bigint"
    )


def add_up(stored, new):
    return stored.unionByName(new).groupBy("shop").agg(F.sum("amount").alias("amount"))


def test_merge_rewrites_only_affected_partitions(table, totals, tmp_path):
    table.merge(totals(a=1, b=2), add_up)
    original_files = sorted((tmp_path / "totals/shop=b").iterdir())
    table.merge(totals(a=10, c=3), add_up)
    assert sorted(table.read().collect()) == [("a", 11), ("b", 2), ("c", 3)]
    assert sorted((tmp_path / "totals/shop=b").iterdir()) == original_files


def test_table_is_readable_as_plain_parquet(spark, table, totals):
    table.merge(totals(a=1), add_up)
    table.upsert(totals(a=5, b=2), ["shop"])
    assert sorted(
        spark.read.parquet(table.path).select("shop", "amount").collect()
    ) == [("a", 5), ("b", 2)]


def test_merge_is_idempotent_per_batch_id(table, totals):
    for batch_id in (0, 0, 1, 1, 0):
        table.merge(totals(a=1), add_up, batch_id)
    assert table.read().collect() == [("a", 2)]


def test_crash_during_partition_swap_does_not_lose_data(
    table, totals, tmp_path, monkeypatch
):
    def crash_mid_write(*_):
        shutil.rmtree(tmp_path / "totals/shop=a")
        raise SimulatedCrash

    table.merge(totals(a=1, b=2), add_up, 0)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "_write", crash_mid_write)
        table.merge(totals(a=10, b=20), add_up, 1)
    table.merge(totals(a=10, b=20), add_up, 1)
    table.merge(totals(b=100), add_up, 2)
    assert sorted(table.read().collect()) == [("a", 11), ("b", 122)]


def test_crash_after_partition_swap_does_not_double_count(table, totals, monkeypatch):
    def crash_after_write(*args):
        original_write(*args)
        raise SimulatedCrash

    original_write = StoredTable._write
    table.merge(totals(a=1), add_up, 0)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "_write", crash_after_write)
        table.merge(totals(a=10, b=20), add_up, 1)
    table.recover()
    assert table.read().collect() == [("a", 1)]
    table.merge(totals(a=100), add_up)
    table.merge(totals(a=10, b=20), add_up, 1)
    assert sorted(table.read().collect()) == [("a", 111), ("b", 20)]


def test_replace_clears_matching_partitions_with_no_new_rows(table, totals):
    table.replace(totals(a=1, b=2, c=3))
    table.replace(totals(a=5), covering=col("shop") < "c")
    assert sorted(table.read().collect()) == [("a", 5), ("c", 3)]


def test_reading_missing_table_raises_file_not_found(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    scratch_dir = create_scratch_folder(spark, "test")
    assert scratch_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir != create_scratch_folder(spark, "test")


def test_scratch_step_cleans_up_files_written_by_other_threads(spark):
    with scratch_step(spark):
        (materialized_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "test")
        )
        paths = materialized_df.inputFiles()
        assert materialized_df.count() == 3
    assert not any(files.exists(spark, path) for path in paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(fake_spark, "test")


def test_log_lines_are_numbered_across_splits(spark, tmp_path):
    (tmp_path / "node").mkdir()
    for name, line_count in {"node/long.log": 3000, "short.log": 2}.items():
        (tmp_path / name).write_text(
            "".join(f"line {line_no}\n" for line_no in range(1, line_count + 1))
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 4096):
        lines = read_log_files(spark, str(tmp_path)).collect()
    assert len(lines) == 3002
    assert all(line.line_text == f"line {line.line_no}" for line in lines)
