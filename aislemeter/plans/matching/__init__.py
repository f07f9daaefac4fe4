"""Queries that match products by name, within and between shops."""

from pyspark.sql import DataFrame, SparkSession

from aislemeter.analytics import comparison, matching
from aislemeter.analytics.observations import daily_prices, get_valid_observations
from aislemeter.sources.scratch import materialize
from aislemeter.sources.tables import read_shop_rows


def _load_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_prices(read_shop_rows(spark, data_dir), ["product_name"])


def _materialize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        product_name_keys(spark, data_dir).drop("product_name"), "products"
    )


def product_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each product name into a join key for matching across shops with unrelated product ids."""
    return matching.build_name_keys(_load_daily_prices(spark, data_dir))


def cross_shop_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily prices of products matched across shops, including the cheapest shop and the price spread."""
    return comparison.compute_price_gaps(_load_daily_prices(spark, data_dir))


def shop_basket_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheaper shop per shop pair and day, based on a basket of all the products they share."""
    return comparison.compare_baskets(cross_shop_price_gaps(spark, data_dir))


def price_follow_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price leadership: how many of a shop's price changes another follows within a week, and with what lag."""
    return comparison.compute_price_follow_lag(_load_daily_prices(spark, data_dir))


def category_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category to its closest match in every other shop, so category-level reports are comparable."""
    valid_df = get_valid_observations(read_shop_rows(spark, data_dir))
    return comparison.build_category_crosswalk(
        valid_df, product_name_keys(spark, data_dir)
    )


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuzzy match candidates: cross-shop product pairs whose names share at least 70% of their tokens."""
    return matching.find_similar_name_pairs(_materialize_products(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by name similarity, with one id per cluster for counting distinct products across shops."""
    return matching.cluster_product_families(_materialize_products(spark, data_dir))


def product_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each product to the ids its shop later relisted it under, so its prices form a single time series."""
    return matching.resolve_product_lineage(_materialize_products(spark, data_dir))


def approx_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's five nearest neighbours by name, to offer as substitutes when it is out of stock."""
    return matching.find_substitutes(_materialize_products(spark, data_dir))
