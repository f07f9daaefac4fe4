"""Tests for the snapshot jobs, using synthetic files (one malformed) in the scrapers' directory layout."""

import csv
import logging
from datetime import date

import pytest
from aislemeter.jobs import snapshots as jobs
from aislemeter.jobs.snapshots import (
    compute_prices_per_unit,
    load_snapshots,
    read_snapshots,
    restore_folder,
    unify_prices,
)
from aislemeter.sources import files
from aislemeter.sources.tables import read_table
from tests.builders import make_file_write
from tests.support import make_df, capture_materialized

SNAPSHOT_FILES = {
    "shop_b/20260302/leite + ovos 50%.csv": 'product_name,product_price\nLeite 1 l,"0,90€ / UN"\ncurto\n',
    "shop_b/20260302/rascunho.csv.tmp": "product_name,product_price\nIgnorado,1\n",
    "shop_b/20260303/saladas.csv": 'product_price,product_name\n"3,00€",Salada 300 g\nEsgotado,Saco 0g\n',
    "shop_c/20260303/água_20260303.csv": "product_name,product_price,product_labels\nagua 16 un,2.5,[]\n",
    "shop_c/antigo/x.csv": "product_name\nIgnorado\n",
}


@pytest.fixture
def folder(tmp_path):
    for name, content in SNAPSHOT_FILES.items():
        path = tmp_path / "raw files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content, "utf-8")
    return tmp_path / "raw files"


def read_output_rows(table_dir):
    return [
        row
        for path in table_dir.glob("*/part-*")
        for row in csv.DictReader(path.read_text("utf-8").splitlines())
    ]


def test_reloading_a_day_overwrites_its_partition(spark, folder, tmp_path):
    def load(days=None):
        records_df = load_snapshots(spark, str(folder), str(tmp_path), days)
        return sorted(
            records_df.select("category", "product_name", "product_labels").collect()
        )

    day2_rows = [
        ("saladas", "Saco 0g", None),
        ("saladas", "Salada 300 g", None),
        ("água", "agua 16 un", "[]"),
    ]
    assert load() == [("leite + ovos 50%", "Leite 1 l", None), *day2_rows]
    (bad_row,) = spark.read.parquet(str(tmp_path / "bad_records")).collect()
    assert (bad_row.record, bad_row.problem) == ("curto", "field_count")
    assert bad_row.file_path.endswith("raw files/shop_b/20260302/leite + ovos 50%.csv")

    (folder / "shop_b/20260302/leite + ovos 50%.csv").write_text("")
    assert load([date(2026, 3, 2)]) == day2_rows
    assert spark.read.parquet(str(tmp_path / "bad_records")).isEmpty()
    (folder / "shop_c/20260303/água_20260303.csv").write_text("")
    assert load() == day2_rows[:2]
    (folder / "shop_b/20260303/saladas.csv").write_text("")
    assert load() == []


def test_reads_files_with_leading_underscore(spark, folder):
    (folder / "shop_b/20260303/_promo.csv").write_text("product_name\nSopa\n")
    records_df = read_snapshots(spark, str(folder)).filter("product_name = 'Sopa'")
    assert records_df.select("snapshot_date", "category").collect() == [
        (date(2026, 3, 3), "_promo")
    ]


def test_error_reports_filename_unsupported_by_locale(spark, folder, monkeypatch):
    monkeypatch.setattr(files, "_takes_accents", lambda _: False)
    with pytest.raises(OSError, match="água_20260303.csv"):
        read_snapshots(spark, str(folder))


def test_missing_folder_returns_no_rows(spark, tmp_path):
    assert load_snapshots(spark, str(tmp_path / "absent"), str(tmp_path)).isEmpty()


def test_unify_prices_logs_counts_and_overwrites_partitions(
    spark, folder, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "aislemeter"):
        unify_prices(spark, str(folder), str(tmp_path))
    assert (
        "snapshot_date=2026-03-03, source=shop_b, is_total=False, row_count=2, price_count=1"
        in caplog.text
    )

    (folder / "shop_b/20260303/saladas.csv").write_text(
        "product_name,product_price\nSopa,2\n"
    )
    unify_prices(spark, str(folder), str(tmp_path), [date(2026, 3, 3)])
    prices = sorted(
        (row["product_name"], row["price"])
        for row in read_output_rows(tmp_path / "unified_prices")
    )
    assert prices == [("Leite 1 l", "0.9"), ("Sopa", "2.0"), ("agua 16 un", "2.5")]

    (folder / "shop_b/20260302/leite + ovos 50%.csv").write_text("")
    unify_prices(spark, str(folder), str(tmp_path), [date(2026, 3, 2)])
    assert len(read_output_rows(tmp_path / "unified_prices")) == 2


def test_prices_per_unit_output_in_input_folder_is_not_reingested(spark, folder):
    for _ in range(2):
        compute_prices_per_unit(spark, str(folder), str(folder))
    prices = sorted(
        (row["product_name"], row["price_per_unit"])
        for row in read_output_rows(folder / "prices_per_unit")
    )
    assert prices == [
        ("Leite 1 l", "9.0E-4"),
        ("Saco 0g", ""),
        ("Salada 300 g", "0.01"),
        ("agua 16 un", ""),
    ]


def test_restore_folder_does_not_repartition_before_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    file_write = make_file_write(
        "data/raw/shop_b/20260302/leite.csv", "product_name\nLeite\n"
    )
    monkeypatch.setattr(
        jobs, "write_snapshot_texts", lambda texts_df, folder: texts_df.explain()
    )
    restore_folder(
        make_df(spark, "snapshot_files", [file_write]).coalesce(1), str(tmp_path)
    )
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan and "REPARTITION_BY_NUM" not in plan


def test_load_materializes_raw_text_only_for_bad_records(
    spark, folder, tmp_path, monkeypatch
):
    materialized = capture_materialized(jobs, monkeypatch)
    assert load_snapshots(spark, str(folder), str(tmp_path)).count() == 4
    assert materialized["records"].select("record").dropna().collect() == [("curto",)]
