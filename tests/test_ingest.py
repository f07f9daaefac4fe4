"""Tests for ingestion and the daily pipeline: output files, failure recovery and reruns."""

import csv
import json
import random
from pathlib import Path
from urllib.parse import unquote_plus

import pytest
from pyspark.sql.functions import lit

from aislemeter.analytics import cleaning
from aislemeter.analytics.crawls import materialize_fetches
from aislemeter.jobs.daily_run import run_daily_pipeline
from aislemeter.jobs.snapshots import read_snapshots
from aislemeter.sources import files
from aislemeter.sources.snapshots import write_snapshots
from tests.builders import (
    category,
    counter_html,
    make_fetch,
    shop_a_tile_html,
    shop_b_tile_html,
    shop_c_tile_html,
)
from tests.support import make_df

SPECIAL_CHARS_NAME = ' Pão d\'Avó, "fatiado"\\\r\n500 g '
LABEL_HTML = '<img class="auc-product-labels__icon" alt="Bio" title="Selo d\'Origem">'
PAGES = [
    make_fetch(
        "shop_a",
        "despensa",
        1,
        counter_html(2),
        shop_a_tile_html("007", SPECIAL_CHARS_NAME),
        shop_a_tile_html("8", details="{"),
    ),
    make_fetch(
        "shop_a", "despensa", 1, counter_html(1), shop_a_tile_html("007"), day=1
    ),
    make_fetch("shop_a", "vazia", 1, counter_html(0)),
    make_fetch(
        "shop_b",
        "roupa seleta",
        1,
        shop_b_tile_html("meias"),
        shop_b_tile_html("x", url="sem-barra"),
        seconds=61.9,
    ),
    make_fetch("shop_c", "saúde/acne/", 1, shop_c_tile_html("1", labels=LABEL_HTML)),
]
CATEGORIES = [
    category(*key) for key in {(page["source"], page["category"]) for page in PAGES}
]


def snapshots(output: Path) -> dict[tuple[str, ...], list[dict]]:
    """Read snapshot records with the standard library, grouped by (shop, day, name) partition."""
    records_by_partition = {}
    for path in sorted(output.glob("snapshots/shop=*/*/*/part-*")):
        assert path.parent.name.isascii()
        partition = tuple(
            unquote_plus(part.partition("=")[2].replace("~", "%"))
            for part in path.parts[-4:-1]
        )
        with path.open(encoding="utf-8", newline="") as csv_file:
            records_by_partition.setdefault(partition, []).extend(
                csv.DictReader(csv_file)
            )
    return records_by_partition


def list_part_files(output: Path, pattern: str) -> list[Path]:
    return sorted(output.glob(f"{pattern}/**/part-*"))


def make_shop_b_pages(spark, *categories, empty=()):
    pages = [
        make_fetch("shop_b", name, 1, shop_b_tile_html("x", name=name))
        for name in categories
    ]
    return make_df(
        spark,
        "listing_pages",
        pages + [make_fetch("shop_b", name, 1, seconds=99) for name in empty],
    )


def read_snapshot_categories(spark, output):
    """Return the categories of snapshots built from `make_shop_b_pages`, asserting each holds its own product."""
    records = read_snapshots(spark, str(output / "snapshots")).collect()
    assert all(record.category == record.product_name for record in records)
    return sorted(record.category for record in records)


def test_write_snapshots_rejects_missing_shop_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="product_name"):
        write_snapshots(spark.range(1), "shop_b", str(tmp_path), lit(0), [])


def test_daily_pipeline_resumes_from_last_completed_stage(spark, tmp_path, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    def run_pipeline(pages, categories=CATEGORIES):
        inputs = make_df(spark, "listing_pages", pages), make_df(
            spark, "crawl_categories", categories
        )
        return {
            (row.source, row.run_date.day): row.row_count
            for row in run_daily_pipeline(*inputs, str(tmp_path)).collect()
        }

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(cleaning, "prices_per_unit", interrupt)
        run_pipeline(PAGES)
    completed_files = list_part_files(tmp_path, "snapshots") + list_part_files(
        tmp_path, "unified_prices"
    )

    expected = {("shop_a", 2): 2, ("shop_a", 3): 1, ("shop_b", 2): 1, ("shop_c", 2): 1}
    assert run_pipeline(PAGES) == expected
    assert (
        list_part_files(tmp_path, "snapshots")
        + list_part_files(tmp_path, "unified_prices")
        == completed_files
    )
    assert list_part_files(tmp_path, "prices_per_unit")

    first_day_files = list_part_files(tmp_path, "*/day=20260302")
    late_pages = [
        make_fetch("shop_c", name, 1, shop_c_tile_html("2"), day=1)
        for name in ("saúde/acne/", "nova")
    ]
    assert run_pipeline(
        PAGES + late_pages, [*CATEGORIES, category("shop_c", "nova")]
    ) == {**expected, ("shop_c", 3): 2}
    assert run_pipeline(PAGES + late_pages) == {**expected, ("shop_c", 3): 1}
    assert (
        first_day_files
        and list_part_files(tmp_path, "*/day=20260302") == first_day_files
    )


def test_daily_pipeline_reads_new_snapshots_written_directly_by_tasks(spark, tmp_path):
    inputs = make_df(spark, "listing_pages", PAGES[:1]), make_df(
        spark, "crawl_categories", CATEGORIES
    )
    assert [
        row.row_count for row in run_daily_pipeline(*inputs, str(tmp_path)).collect()
    ] == [2]
    # Spark's built-in writer would add a file counter before the extension.
    assert [path.suffixes for path in list_part_files(tmp_path, "snapshots")] == [
        [".csv"]
    ]
