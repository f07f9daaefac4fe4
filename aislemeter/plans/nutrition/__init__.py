"""Queries over shop_a's product detail pages."""

from pyspark.sql import DataFrame, SparkSession

from aislemeter.analytics import nutrition
from aislemeter.analytics.observations import daily_prices
from aislemeter.shops import SHOP_A
from aislemeter.sources.tables import read_shop_rows, read_table


def _read_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_pages")


def _load_daily_prices(spark: SparkSession, data_dir: str, *details: str) -> DataFrame:
    return daily_prices(read_shop_rows(spark, data_dir, [SHOP_A]), details)


def item_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fetched product page into one nested row with its serving, nutrient table and description as text."""
    return nutrition.parse_item_details(_read_product_pages(spark, data_dir)).drop(
        "fetched_at"
    )


def nutrient_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nutrient as a numeric value, normalised per 100 g or 100 ml so products are comparable."""
    return nutrition.explode_nutrient_facts(_read_product_pages(spark, data_dir))


def detail_page_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product pages to fetch next: those that are missing or more than 30 days old."""
    return nutrition.find_page_backlog(
        _load_daily_prices(spark, data_dir, "category"),
        _read_product_pages(spark, data_dir),
    )


def protein_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's cost per 100 g of protein as of its page fetch, to compare foods by nutritional value."""
    return nutrition.compute_protein_cost(
        _load_daily_prices(spark, data_dir, "product_name"),
        _read_product_pages(spark, data_dir),
    )


def recipe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible reformulations: nutrients added, removed or changed since a product's previous page fetch."""
    return nutrition.find_recipe_changes(_read_product_pages(spark, data_dir))
