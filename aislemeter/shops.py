"""Tracked shops, their snapshot column mappings and the key columns shared across tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, when

SHOP_A = "shop_a"
SHOP_B = "shop_b"
SHOP_C = "shop_c"
SHOPS = (SHOP_A, SHOP_B, SHOP_C)

# Product ids are not unique across shops, so every key includes the shop.
PRODUCT_KEY = ("source", "product_id")
PRODUCT_DAY_KEY = (*PRODUCT_KEY, "price_date")
CATEGORY_KEY = ("source", "category")
CATEGORY_DAY_KEY = (*CATEGORY_KEY, "price_date")
CRAWL_KEY = (*CATEGORY_KEY, "run_date")
PAGE_KEY = (*CRAWL_KEY, "page_no")

# Maps each shop's CSV snapshot headers, in file order, to DataFrame column names.
SNAPSHOT_COLUMNS = {
    SHOP_A: {
        "Product Name": "product_name",
        "Product ID": "product_id",
        "Price": "product_price",
        "Price per unit": "price_per_unit",
        "Brand": "brand",
        "Category": "category_path",
        "Image URL": "image_url",
        "Minimum Quantity": "minimum_quantity",
        "Product Link": "product_link",
        "cgid": "stated_category",
        "tracking_date": "run_stamp",
        "source": "stated_source",
    },
    SHOP_B: {
        "product_id": "product_id",
        "product_name": "product_name",
        "product_price": "product_price",
        "product_image": "product_image",
        "product_url": "product_url",
        "product_rating": "product_rating",
        "source": "stated_source",
        "timestamp": "run_stamp",
    },
    SHOP_C: {
        "product_id": "product_id",
        "product_name": "product_name",
        "product_price": "product_price",
        "product_category": "product_category",
        "product_category2": "product_category2",
        "product_category3": "product_category3",
        "product_image": "product_image",
        "product_urls": "product_urls",
        "product_ratings": "product_ratings",
        "product_labels": "product_labels",
        "product_promotions": "product_promotions",
        "source": "stated_source",
        "timestamp": "run_stamp",
    },
}
RECORD_COLUMNS = tuple(
    dict.fromkeys(
        column
        for header_map in SNAPSHOT_COLUMNS.values()
        for column in header_map.values()
    )
)


def lookup_by_shop(values_by_shop: Mapping[str, Column]) -> Column:
    """Return the value mapped to the row's `source`, or null if that shop has no entry."""
    return coalesce(
        *[when(col("source") == shop, value) for shop, value in values_by_shop.items()]
    )


def with_shop_details(df: DataFrame, shops_df: DataFrame, column: str) -> DataFrame:
    """Left-join `column` from the shops table. The broadcast side has at most one row per tracked shop."""
    return df.join(
        broadcast(shops_df.filter(col("source").isin(*SHOPS)).select("source", column)),
        "source",
        "left",
    )
