"""Tests that stored tables produce the same result when batches arrive out of order or are replayed."""

import pytest
from pyspark.sql.functions import pmod, xxhash64

from aislemeter.analytics.observations import (
    daily_prices,
    build_observations,
    get_valid_observations,
)
from aislemeter.analytics.tiles import parse_accepted_tiles, get_valid_tiles
from aislemeter.jobs.history import PriceHistory
from aislemeter.jobs.logs import parse_logs
from aislemeter.jobs.stores import Catalog, PageArchive, store_observations
from aislemeter.sources import files
from aislemeter.sources.scratch import materialize
from aislemeter.sources.tables import read_shop_rows, read_table
from tests.builders import make_date, make_fetch, make_timestamp, make_shop_row
from tests.support import assert_same_rows, make_df, collect_rows


def make_out_of_order_batches(df, *columns):
    """Return two hash-split batches that each span the full time range, followed by a replay of the first."""
    return [df.filter(pmod(xxhash64(*columns), 2) == bucket) for bucket in (0, 1, 0)]


def test_correction_merges_versions_without_rewriting_older_partitions(spark, tmp_path):
    def add_prices(prices, late=0):
        rows = [
            make_shop_row("shop_a", "1", day, price, late=late)
            for day, price in prices.items()
        ]
        history.add(
            get_valid_observations({"shop_a": make_df(spark, "shop_a_rows", rows)})
        )

    history = PriceHistory(spark, str(tmp_path))
    add_prices({0: 3.0, 1: 2.0, 20: 2.0, 21: 9.0, 30: 2.0})
    first_week_files = sorted(tmp_path.glob("price_history/end_week=2026-03-02/part-*"))
    add_prices({21: 2.0, 40: 1.0}, late=15)

    versions = (
        history.read().select("version_no", "cents", "days_seen", "valid_to").collect()
    )
    assert sorted(versions) == [
        (1, 300, 1, make_date(1)),
        (2, 200, 4, make_date(40)),
        (3, 100, 1, None),
    ]
    assert first_week_files and all(path.exists() for path in first_week_files)


def test_repeated_catalog_upsert_preserves_dates_and_prices(spark, data_dirs, tmp_path):
    catalog = Catalog(spark, str(tmp_path), compact_every=2)
    catalog.start_from(
        daily_prices(read_shop_rows(spark, data_dirs["odd"]), details=())
    )
    tiles_df = get_valid_tiles(
        parse_accepted_tiles(read_table(spark, data_dirs["odd"], "listing_pages"))
    )

    catalog.upsert(tiles_df)
    expected = collect_rows(catalog.read().drop("action", "previous_cents"))
    catalog.upsert(tiles_df)
    assert_same_rows(catalog.read().drop("action", "previous_cents"), expected)
    assert {row.action for row in catalog.read().collect()} == {"kept", "confirmed"}


def unchanged_file_fraction(folder, operation):
    """Run `operation` and return the fraction of the original data files in `folder` that still exist."""
    original_files = set(folder.rglob("part-*.parquet"))
    operation()
    return sum(path.exists() for path in original_files) / len(original_files)


def test_batch_appends_only_affected_products_and_interrupted_batch_is_discarded(
    spark, tmp_path, monkeypatch
):
    def add_rows(rows):
        history.add(
            get_valid_observations({"shop_a": make_df(spark, "shop_a_rows", rows)})
        )

    def crash_before_commit(session, path, text=""):
        if "/done/" in path:
            raise KeyboardInterrupt
        original_write_note(session, path, text)

    history = PriceHistory(spark, str(tmp_path))
    original_write_note = files.write_note
    add_rows(
        [
            make_shop_row("shop_a", str(product), day, 1.0 + day)
            for product in range(30)
            for day in range(0, 28, 7)
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_note", crash_before_commit)
        add_rows(
            [
                make_shop_row("shop_a", product, 0, 5.0, late=50)
                for product in ("1", "novo")
            ]
        )
    assert (
        unchanged_file_fraction(
            tmp_path, lambda: add_rows([make_shop_row("shop_a", "1", 0, 8.0, late=40)])
        )
        == 1
    )
    assert history.versions.read().filter("revision = 3").select(
        "product_id"
    ).distinct().collect() == [("1",)]
    assert history.read().count() == 30 * 4 - 1


def test_store_observations_overwrites_only_affected_days(spark, tmp_path):
    def store_prices(prices):
        rows = [
            make_shop_row("shop_a", product, day, price)
            for (product, day), price in prices.items()
        ]
        stored_df = store_observations(
            build_observations({"shop_a": make_df(spark, "shop_a_rows", rows)}),
            str(tmp_path),
        )
        return sorted(
            (row.product_id, (row.price_date - make_date()).days, row.problem)
            for row in stored_df.collect()
        )

    store_prices({("1", 0): 1.0, ("2", 0): None, ("1", 1): 1.0, ("2", 1): None})
    assert store_prices({("1", 1): 0.0, ("1", 2): 1.0}) == [
        ("1", 0, None),
        ("1", 1, "price_range"),
        ("1", 2, None),
        ("2", 0, "no_price"),
    ]


def test_refetched_page_is_archived_without_rewriting_existing_files(spark, tmp_path):
    def add_pages(page_numbers, seconds):
        pages = [
            make_fetch("shop_a", "x", page_number, seconds=seconds)
            for page_number in page_numbers
        ]
        archive.add(make_df(spark, "listing_pages", pages))

    archive = PageArchive(spark, str(tmp_path))
    add_pages(range(1, 9), 0)
    assert unchanged_file_fraction(tmp_path, lambda: add_pages([1], 1)) == 1
    assert sorted(page.fetched_at.second for page in archive.read().collect()) == [
        0
    ] * 7 + [1]
    add_pages([2, 3], 2)
    assert archive.pages.read().count() == archive.read().count() == 8


def test_single_product_upsert_does_not_rewrite_catalog_files(
    spark, data_dirs, tmp_path
):
    catalog = Catalog(spark, str(tmp_path))
    catalog.start_from(
        daily_prices(read_shop_rows(spark, data_dirs["odd"]), details=())
    )
    columns = ["source", "product_id", "run_date", "price"]
    tile_df = spark.createDataFrame([("shop_a", "novo", make_date(), 1.0)], columns)
    assert unchanged_file_fraction(tmp_path, lambda: catalog.upsert(tile_df)) == 1
    assert catalog.read().filter("action != 'kept'").select(
        "product_id", "action"
    ).collect() == [("novo", "inserted")]


def test_log_lines_before_the_first_record_are_quarantined(spark, data_dirs, tmp_path):
    parse_logs(read_table(spark, data_dirs["odd"], "log_lines"), str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "stray_log_lines")).select(
        "log_file", "line_no"
    )
    assert sorted(quarantined_df.collect()) == [
        ("close", 1),
        ("sparse", 1),
        ("strays", 1),
        ("strays", 2),
    ]


def test_revision_is_materialized_to_avoid_recomputation(spark, tmp_path, capsys):
    history = PriceHistory(spark, str(tmp_path))
    for delay, price in enumerate([1.0, 2.0]):
        shop_df = make_df(
            spark, "shop_a_rows", [make_shop_row("shop_a", "1", 0, price, late=delay)]
        )
        revision = history.revise(get_valid_observations({"shop_a": shop_df}))
        revision.new.explain()
        assert "Exchange" not in capsys.readouterr().out
        history.commit(revision)
        assert history.read().select("version_no", "cents").collect() == [
            (1, 100 * price)
        ]


def test_daily_observations_are_stored_in_one_file_per_week(spark, tmp_path):
    rows = [
        make_shop_row("shop_a", str(product), day, 1.0)
        for day in range(14)
        for product in range(20)
    ]
    history = PriceHistory(spark, str(tmp_path))
    history.add(get_valid_observations({"shop_a": make_df(spark, "shop_a_rows", rows)}))
    assert len(history.days.read().inputFiles()) == 2
    assert history.days.read().count() == len(rows)


def test_new_days_at_same_price_are_preaggregated_before_shuffle_but_late_days_are_not(
    spark, tmp_path, monkeypatch
):
    history = PriceHistory(spark, str(tmp_path), tracked=())
    segment_counts = []
    original_settled = history._settled

    def settled_spy(segments_df):
        segment_counts.append(segments_df.count())
        return original_settled(segments_df)

    monkeypatch.setattr(history, "_settled", settled_spy)
    for price, days in {2.0: [0, 2, 4], 1.0: [1, 3, *range(5, 30)]}.items():
        rows = [make_shop_row("shop_a", "1", day, price) for day in days]
        history.add(
            get_valid_observations({"shop_a": make_df(spark, "shop_a_rows", rows)})
        )
    versions = (
        history.read().orderBy("version_no").select("cents", "days_seen").collect()
    )
    assert versions == [(200, 1), (100, 1), (200, 1), (100, 1), (200, 1), (100, 25)]
    assert segment_counts == [1, 6]


def test_history_add_writes_new_versions_without_materializing_to_scratch(
    spark, tmp_path, monkeypatch
):
    history = PriceHistory(spark, str(tmp_path))
    purposes = set()

    def materialize_spy(df, purpose, *args):
        purposes.add(purpose)
        return materialize(df, purpose, *args)

    monkeypatch.setattr("aislemeter.jobs.history.materialize", materialize_spy)
    for delay, price in enumerate([1.0, 2.0]):
        shop_df = make_df(
            spark, "shop_a_rows", [make_shop_row("shop_a", "1", 0, price, late=delay)]
        )
        history.add(get_valid_observations({"shop_a": shop_df}))
    assert purposes == {"winners", "products", "old-versions"}
    assert history.read().select("version_no", "cents").collect() == [(1, 200)]


def test_history_handles_empty_batches_nulls_duplicates_and_extreme_dates(
    spark, tmp_path
):
    def make_valid_df(rows):
        return get_valid_observations({"shop_a": make_df(spark, "shop_a_rows", rows)})

    null_name_rows = [
        make_shop_row("shop_a", "1", day, 1.0, None, category=None)
        for day in (0, 0, 1, 2)
    ]
    ancient_row = make_shop_row("shop_a", "2", 0, 3.0, stamp="1500-03-01")
    invalid_rows = [
        make_shop_row("shop_a", None, 0, 1.0),
        make_shop_row("shop_a", "1", 3, None),
    ]
    superseded_rows = [
        make_shop_row("shop_a", "1", 1, 9.0, loaded_at=None),
        {**ancient_row, "price": 4.0},
    ]
    later_df = make_valid_df(
        [*superseded_rows, make_shop_row("shop_a", "1", 9, 2.0, None)]
    )

    history = PriceHistory(spark, str(tmp_path))
    for batch_df in (
        make_valid_df([]),
        make_valid_df([*null_name_rows, ancient_row]),
        make_valid_df(invalid_rows),
        later_df.limit(0),
        later_df,
        later_df,
    ):
        history.add(batch_df)
    versions = (
        history.read()
        .select("product_id", "version_no", "cents", "product_name", "days_seen")
        .collect()
    )
    assert sorted(versions) == [
        ("1", 1, 100, None, 3),
        ("1", 2, 200, None, 1),
        ("2", 1, 300, "Arroz 1 kg", 1),
    ]


def test_stored_observations_are_read_only_if_they_could_supersede_the_batch(
    spark, tmp_path
):
    def add_price(price, seconds):
        shop_df = make_df(
            spark,
            "shop_a_rows",
            [
                make_shop_row(
                    "shop_a", "1", 0, price, loaded_at=make_timestamp(6, seconds)
                )
            ],
        )
        history = PriceHistory(spark, str(tmp_path))
        revision = history.revise(
            get_valid_observations({"shop_a": shop_df}), read_once=True
        )
        reads_stored_observations = any(
            "/daily_winners/" in path for path in revision.new.inputFiles()
        )
        history.commit(revision)
        return reads_stored_observations, history.read().first().cents

    # The first load falls in the session time zone's DST gap, and the second just after it.
    assert add_price(1.0, 9000) == (False, 100)
    assert add_price(2.0, 11000) == (False, 200)
    assert add_price(3.0, 0) == (True, 200)
    assert add_price(4.0, 11000) == (True, 200)
    assert add_price(5.0, 11000.001) == (False, 500)
    files.write_note(spark, f"{tmp_path}/price_history/_revisions/done/5")
    assert add_price(6.0, 11000) == (True, 500)


def test_row_with_null_loaded_at_in_newer_batch_does_not_replace_stored_row(
    spark, tmp_path
):
    history = PriceHistory(spark, str(tmp_path))
    newer_rows = [
        make_shop_row("shop_a", "1", 0, 0.5, loaded_at=None),
        make_shop_row("shop_a", "1", 1, 1.0),
    ]
    for rows in ([make_shop_row("shop_a", "1", 0, 1.0)], newer_rows):
        history.add(
            get_valid_observations({"shop_a": make_df(spark, "shop_a_rows", rows)})
        )
    assert history.read().select("cents", "days_seen").collect() == [(100, 2)]
