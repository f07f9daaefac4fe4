"""Tests for physical plan properties that affect scalability, and for very large individual values."""

import re

import pytest
from aislemeter.analytics.tiles import parse_accepted_tiles
from aislemeter.plans import all_queries
from tests.builders import make_fetch, shop_b_tile_html
from tests.support import make_df

# Queries that materialize no intermediate results, so a single plan covers the entire computation.
SINGLE_PLAN_QUERIES = [
    "assortment_changes",
    "audit_sample",
    "category_rollup",
    "chained_price_index",
    "crawl_plan",
    "fixed_effects_price_index",
    "log_error_causes",
    "log_runs",
    "markup_drift",
    "price_follow_lag",
    "product_labels",
    "provider_status",
    "shop_basket_comparison",
    "top_price_movers",
]


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    def explain(name):
        all_queries()[name](spark, data_dirs["sf0.001"]).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_avoids_cross_joins_single_partitions_and_row_wise_python_udfs(
    plan_of, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan_of(name)
    )


def test_daily_prices_are_partially_deduplicated_before_single_shuffle(plan_of):
    plan = plan_of("daily_prices")
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert re.search(r"row_number\(\), 1, Partial", plan)


def test_price_queries_prune_unused_columns(plan_of):
    read_schemas = re.findall(
        "ReadSchema: struct<(.*)>", plan_of("lowest_price_30_days")
    )
    assert [len(schema.split(",")) for schema in read_schemas] == [4, 4, 4]


@pytest.mark.parametrize(
    "name", ["price_text_parse", "pack_size_standard", "product_name_keys"]
)
def test_text_parsing_uses_no_python_udfs(plan_of, name):
    assert not re.search("Python|Arrow|Pandas", plan_of(name))


def test_markup_drift_does_not_shuffle_raw_tiles(plan_of):
    assert not re.search(r"\) Exchange\nInput .*\btiles#", plan_of("markup_drift"))


def test_parses_all_tiles_in_very_large_page(spark):
    pages_df = make_df(
        spark,
        "listing_pages",
        [make_fetch("shop_b", "tudo", 1, shop_b_tile_html("leite") * 20_000)],
    )
    assert parse_accepted_tiles(pages_df).groupBy("price").count().collect() == [
        (0.89, 20_000)
    ]
