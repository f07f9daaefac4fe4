"""Test price-ordered pagination for listings of different sizes. All rows are synthetic."""

import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from aislemeter.analytics.catalog import DEFAULT_PAGE_SIZE, paginate_by_price
from aislemeter.operators import running
from aislemeter.session import setting
from aislemeter.sources.tables import SCHEMAS
from tests.support import capture_materialized

LISTINGS_SCHEMA = (
    "source string, product_id string, price_date date, category string, cents bigint"
)
DAYS = [date(2026, 3, day) for day in range(1, 7)]
# Daily product counts for each category.
LISTING_LENGTHS = {
    "all": [90, 7, 21, 20],
    "dairy": [8] * 6,
    "bread": [5, 1],
    "unlisted": [230],
    "": [2],
}
PAGE_SIZES = {"all": 24, "dairy": 3, "bread": 2}


@pytest.fixture(scope="module")
def categories(spark):
    page_sizes = [
        ("all", 24),
        ("dairy", 5),
        ("dairy", 3),
        ("dairy", 0),
        ("bread", 2),
        ("bread", None),
        (None, 4),
    ]
    rows = [(index, "shop_a", *entry) for index, entry in enumerate(page_sizes)] + [
        (9, "shop_b", "unlisted", 1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["crawl_categories"])


def make_listings():
    return [
        [
            ("shop_a", f"{category}{index}", day, category, (index * day.day) % 5 + 1)
            for index in range(length)
        ]
        for category, lengths in LISTING_LENGTHS.items()
        for day, length in zip(DAYS, lengths)
    ]


@pytest.fixture(scope="module")
def daily(spark):
    return spark.createDataFrame(
        [row for listing in make_listings() for row in listing], LISTINGS_SCHEMA
    )


def test_short_listings_are_shuffled_once_with_broadcast_disabled(
    spark, daily, categories, monkeypatch, capsys
):
    materialized = capture_materialized(running, monkeypatch)
    short_listings_df = daily.filter(col("category") != "unlisted")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        paginate_by_price(short_listings_df, categories).explain("formatted")
    plan = capsys.readouterr().out
    assert materialized["blocks"].isEmpty()
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*\bproduct_id#.*)", plan)
    assert len([columns for columns in exchange_inputs if "block#" not in columns]) == 1
    assert "Broadcast" not in plan


@pytest.mark.parametrize("rows_per_split", [1, 20, 1000])
def test_splits_only_long_listings_without_changing_pagination(
    spark, daily, categories, monkeypatch, rows_per_split
):
    expected = []
    for listing in make_listings():
        for offset, row in enumerate(sorted(listing, key=lambda row: (row[4], row[1]))):
            page_size = PAGE_SIZES.get(row[3], DEFAULT_PAGE_SIZE)
            expected.append(
                (
                    *row,
                    offset + 1,
                    offset // page_size + 1,
                    offset // page_size * page_size,
                )
            )
    materialized = capture_materialized(running, monkeypatch)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert sorted(
            paginate_by_price(daily, categories, rows_per_split).collect()
        ) == sorted(expected)
    blocks = materialized["blocks"].collect()
    assert len(blocks) == sum(
        len(listing) for listing in make_listings() if len(listing) > rows_per_split
    )
    longest_listing_blocks = {row.block for row in blocks if row.category == "unlisted"}
    assert (len(longest_listing_blocks) > 1) == (
        max(LISTING_LENGTHS["unlisted"]) > rows_per_split
    )


@pytest.mark.parametrize("days", [1, 100])
def test_skewed_category_is_ranked_across_multiple_partitions(spark, categories, days):
    rows = [
        ("shop_a", str(index), DAYS[0] + timedelta(index % days), "all", 99)
        for index in range(4000)
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        pages_df = paginate_by_price(
            spark.createDataFrame(rows, LISTINGS_SCHEMA), categories
        )
        rows_per_partition = Counter(
            row.task
            for row in pages_df.withColumn("task", spark_partition_id()).collect()
        )
    assert rows_per_partition.total() == len(rows)
    assert len(rows_per_partition) >= 3


@pytest.mark.parametrize("limit", [{}, {"rows_per_split": 2}])
def test_drops_null_listing_keys_and_gives_duplicates_distinct_positions(
    spark, categories, limit
):
    null_id_row = ("shop_a", None, DAYS[0], "bread", 10)
    duplicate_row = ("shop_a", "roll", DAYS[0], "bread", 10)
    null_key_rows = [
        ("shop_a", "a", DAYS[0], None, 1),
        ("shop_a", "b", None, "bread", 1),
        (None, "c", DAYS[0], "bread", 1),
    ]
    prices_df = spark.createDataFrame(
        [duplicate_row, duplicate_row, null_id_row, *null_key_rows * 3], LISTINGS_SCHEMA
    )
    pages_df = paginate_by_price(prices_df, categories, **limit).orderBy("position")
    assert pages_df.collect() == [
        (*null_id_row, 1, 1, 0),
        (*duplicate_row, 2, 1, 0),
        (*duplicate_row, 3, 2, 2),
    ]
