"""Test the command-line interface."""

import re

import pyarrow.parquet as pq
import pytest

from aislemeter.cli import main
from aislemeter.plans import all_queries
from tests.builders import log_file, make_log_record, shop_b_tile_html
from tests.support import make_arrow_table

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_all_query_names(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_ingest_and_unify_prices_write_daily_partitions(data_dirs, tmp_path, capsys):
    path_args = ["--data", data_dirs["sf0.001"], "--output", str(tmp_path)]
    main(
        [
            "ingest",
            *path_args,
            "--shops",
            "shop_a",
            "--days",
            "2026-01-13",
            "2026-01-14",
        ]
    )
    assert "saved" in capsys.readouterr().out
    main(["unify-prices", *path_args, "--snapshots", str(tmp_path / "snapshots")])
    assert "Shop A" in capsys.readouterr().out
    assert {path.name for path in tmp_path.glob("unified_prices/day=*")} == {
        "day=20260113",
        "day=20260114",
    }


def test_query_writes_output_under_query_name(data_dirs, tmp_path):
    main(
        [
            "query",
            "price_changes",
            "--data",
            data_dirs["sf0.001"],
            "--output",
            str(tmp_path),
        ]
    )
    assert pq.read_table(tmp_path / "price_changes").num_rows > 0


def test_parse_logs_writes_log_records(tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs/run.log").write_text(
        make_log_record("Page 1 failed", level="ERROR") + "\nKeyError: 'src'\n"
    )
    main(["parse-logs", "--logs", str(tmp_path / "logs"), "--output", str(tmp_path)])
    assert pq.read_table(tmp_path / "log_records")["detail"].to_pylist() == [
        "KeyError: 'src'"
    ]


def test_stream_processes_available_data_and_stops(tmp_path, capsys):
    (tmp_path / "log_lines.parquet").mkdir()
    lines = make_arrow_table(
        "log_lines", log_file("node", [make_log_record("Run finished")])
    )
    pq.write_table(lines, tmp_path / "log_lines.parquet/0.parquet")
    main(
        [
            "stream",
            "provider-health",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "output"),
            "--metrics",
        ]
    )
    assert "2026-03-02 02:00:00" in capsys.readouterr().out
    assert (tmp_path / "output/batch_metrics/batch-0.json").exists()


def test_price_files_computes_unit_price_for_single_file(tmp_path, capsys):
    (tmp_path / "lista.csv").write_text("Product Name,Price\nArroz 500 g,2\n")
    main(
        [
            "price-files",
            "--files",
            str(tmp_path / "lista.csv"),
            "--output",
            str(tmp_path),
        ]
    )
    assert "0.004" in capsys.readouterr().out


def test_builds_daily_report_weekly_bars_and_listings_from_stored_observations(
    data_dirs, tmp_path, capsys
):
    days = [f"2025-12-0{day}" for day in range(1, 10)]
    main(
        [
            "store-observations",
            "--data",
            data_dirs["sf0.001"],
            "--output",
            str(tmp_path),
            "--days",
            *days,
        ]
    )
    assert {
        path.name.partition("=")[2]
        for path in tmp_path.glob("observations/*/price_date=*")
    } == set(days)
    main(
        [
            "price-report",
            "--store",
            str(tmp_path),
            "--first",
            "2025-12-01",
            "--output",
            str(tmp_path),
        ]
    )
    assert [path.name for path in tmp_path.glob("price_report/price_date=*")] == [
        "price_date=2025-12-01"
    ]

    path_args = ["--store", str(tmp_path), "--output", str(tmp_path)]
    main(
        [
            "query-days",
            "weekly_price_bars",
            *path_args,
            "--first",
            "2025-12-01",
            "--last",
            "2025-12-07",
        ]
    )
    assert set(
        map(str, pq.read_table(tmp_path / "weekly_price_bars")["week_start"])
    ) == {"2025-12-01"}

    main(["store-listings", *path_args, "--first", "2025-12-01"])
    listing_args = ["--shop", "shop_a", "--category", "despensa", "--day", "2025-12-01"]
    capsys.readouterr()
    main(
        [
            "listing-page",
            "--store",
            str(tmp_path),
            *listing_args,
            "--start",
            "1",
            "--size",
            "2",
        ]
    )
    assert re.findall(r"^\| +(\d+)\|", capsys.readouterr().out, re.MULTILINE) == [
        "2",
        "3",
    ]


def test_ingest_html_writes_metrics_and_reloadable_snapshot(tmp_path, capsys):
    (tmp_path / "shop_b/20260302/leite").mkdir(parents=True)
    (tmp_path / "shop_b/20260302/leite/page-1-size-9.html").write_text(
        shop_b_tile_html("1"), "cp1252"
    )
    main(["ingest-html", "--html", str(tmp_path), "--output", str(tmp_path)])
    main(["run-metrics", "--store", str(tmp_path)])
    assert re.search(
        r"(?s)windows-1252.*product_rating\| +1\| +1\| +1\|", capsys.readouterr().out
    )
    main(
        [
            "load-csv",
            "--files",
            str(tmp_path / "snapshots"),
            "--shop",
            "shop_b",
            "--output",
            str(tmp_path),
        ]
    )
    assert pq.read_table(tmp_path / "csv_records")["product_price"].to_pylist() == [
        "0,89€ / UN"
    ]


def test_extract_and_sql_return_same_record_count(data_dirs, tmp_path, capsys):
    main(
        [
            "extract",
            "--pages",
            f"{data_dirs['odd']}/pages.parquet",
            "--spec",
            "links",
            "--output",
            str(tmp_path),
        ]
    )
    record_count = pq.read_table(tmp_path / "links_records").num_rows
    main(
        [
            "sql",
            "--data",
            data_dirs["odd"],
            "SELECT count(*) FROM pages, LATERAL extract_records(html, 'links')",
        ]
    )
    assert f" {record_count}|" in capsys.readouterr().out.rpartition("count(1)")[2]


def test_query_by_product_reads_bucketed_store(data_dirs, tmp_path):
    main(
        [
            "store-by-product",
            "--data",
            data_dirs["odd"],
            "--output",
            str(tmp_path),
            "--buckets",
            "2",
        ]
    )
    main(
        [
            "query-by-product",
            "price_changes",
            "--store",
            str(tmp_path),
            "--output",
            str(tmp_path),
        ]
    )
    assert pq.read_table(tmp_path / "price_changes").num_rows > 0
