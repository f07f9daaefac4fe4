"""Tests for computing unit prices from a flat folder. All files, including malformed ones, are synthetic."""

import csv
from itertools import chain
from pathlib import Path

import pytest

from aislemeter.jobs import flat_folders
from aislemeter.jobs.flat_folders import price_files, price_flat_folder
from aislemeter.sources.flat_folders import (
    write_partitioned_files,
    read_partitioned_files,
)
from tests.support import capture_materialized

FILES = {
    "a [1].csv": '﻿\r\nPrice,Product Name\r\n"2,00€",Arroz 500 g\r\ncurto\r\n',
    "_promo.csv": "Product Name,product_name,product_price\nOutro,Leite 1 l,0.5\n,,grátis\n",
    "sem preço.csv": "product_name\nSopa\n",
    "vazio.csv": "",
    **dict.fromkeys(
        [".oculto.csv", "b.CSV", "processed_all_products.csv", "x=1/c.csv"],
        "product_name,Price\nNão,1\n",
    ),
}


@pytest.fixture
def folder(tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content, "utf-8", newline="")
    return tmp_path


def test_writes_prices_to_input_folder_and_overwrites_on_rerun(spark, folder):
    for _ in range(2):
        result = price_flat_folder(spark, str(folder), str(folder))

    readers = [
        csv.DictReader(path.read_text("utf-8").splitlines())
        for path in folder.glob("folder_prices/*/part-*")
    ]
    written = [
        (Path(row["file_path"]).name, row["product_name"], row["price_per_unit"])
        for row in chain(*readers)
    ]
    assert sorted(written) == [
        ("_promo.csv", "", ""),
        ("_promo.csv", "Leite 1 l", "5.0E-4"),
        ("a [1].csv", "Arroz 500 g", "0.004"),
    ]
    assert {Path(path).name: problem for path, problem in result.report.collect()} == {
        "sem preço.csv": "no product_price",
        "vazio.csv": "no product_name or product_price",
    }
    bad_records_df = spark.read.parquet(str(folder / "folder_bad_records")).select(
        "file_path", "record"
    )
    assert bad_records_df.collect() == [(str(folder / "a [1].csv"), "curto")]


def test_single_file_input_returns_same_rows(spark, folder):
    prices_df = price_flat_folder(spark, str(folder / "_promo.csv"), str(folder)).rows
    path = str(folder / "_promo.csv")
    assert set(prices_df.select("file_path", "price_per_unit").collect()) == {
        (path, None),
        (path, 0.0005),
    }


def test_reports_folder_without_inputs(spark, tmp_path):
    result = price_flat_folder(spark, str(tmp_path), str(tmp_path))
    assert result.rows.isEmpty()
    assert result.report.collect() == [(str(tmp_path), "no inputs")]


def test_rejects_output_path_as_input(spark, tmp_path):
    with pytest.raises(ValueError, match="own output"):
        price_flat_folder(spark, f"{tmp_path}/folder_prices/folder=x", str(tmp_path))


def test_arbitrary_paths_round_trip_and_output_is_partitioned_by_folder(
    spark, tmp_path
):
    paths = [
        "a.csv",
        "../fora/_b.csv",
        f"{'ç' * 300}/{'é' * 300}.csv",
        "x:y/*/linha\nnova.csv",
        "só texto/c.txt",
    ]
    files_df = spark.createDataFrame(
        [(path, "product_name,Price\nSal,1") for path in paths],
        ["file_path", "content"],
    )
    write_partitioned_files(files_df, str(tmp_path / "files"))
    loaded_df = read_partitioned_files(spark, str(tmp_path / "files"))
    assert sorted(loaded_df.collect()) == [
        (path, "product_name,Price", ["Sal,1"], 1) for path in sorted(paths)
    ]
    assert price_files(loaded_df, str(tmp_path)).report.collect() == [
        ("só texto", "no inputs")
    ]
    assert len(list(tmp_path.glob("folder_prices/folder=*"))) == 4


def test_writes_new_files_without_per_folder_commit(spark, tmp_path, monkeypatch):
    monkeypatch.delattr("aislemeter.sources.texts.replacing_writer")
    rows = [
        ("a/b.csv", "product_name,Price\nSal 1 kg,1"),
        ("a/c.csv", None),
        (None, "sem caminho"),
    ]
    write_partitioned_files(
        spark.createDataFrame(rows, ["file_path", "content"]), str(tmp_path)
    )
    loaded_df = read_partitioned_files(spark, str(tmp_path)).select(
        "file_path", "records"
    )
    assert dict(loaded_df.collect()) == {"a/b.csv": ["Sal 1 kg,1"], "a/c.csv": []}


def test_materializes_raw_text_only_for_bad_records(spark, folder, monkeypatch):
    materialized = capture_materialized(flat_folders, monkeypatch)
    result = price_flat_folder(spark, str(folder), str(folder))
    assert materialized["records"].select("record").dropna().collect() == [("curto",)]
    assert result.rows.count() == 3
    assert (
        "folder"
        not in result.rows.columns
        + spark.read.parquet(str(folder / "folder_bad_records")).columns
    )
