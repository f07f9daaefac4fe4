"""Input tables, stored at `<data_dir>/<name>.parquet` as either a single file or a directory of files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aislemeter.operators.frames import equal_frequency_ranges, union_by_name
from aislemeter.shops import SHOPS

# Maps a shop name to its loaded rows. Each shop's table has its own schema.
ShopRows = dict[str, DataFrame]

SCHEMAS = {
    "shops": "source string, label string, base_url string",
    "crawl_categories": "category_id bigint, source string, category string, page_size int",
    "listing_pages": """
        fetch_id bigint, source string, category string, run_date date, page_no int, page_size int, url string,
        http_status int, html string, fetched_at timestamp_ntz""",
    "product_pages": "detail_id bigint, product_id string, url string, html string, fetched_at timestamp_ntz",
    "pages": "page_id bigint, url string, html string",
    "snapshot_files": "file_id bigint, file_path string, content string, written_at timestamp_ntz",
    "shop_a_rows": """
        product_name string, product_id string, price double, price_per_unit string, brand string,
        category_path string, image_url string, minimum_quantity string, product_link string, category string,
        tracking_date string, source string, loaded_at timestamp_ntz""",
    "shop_b_rows": """
        product_id string, product_name string, product_price string, product_image string, product_url string,
        product_rating string, source string, run_stamp string, category string, loaded_at timestamp_ntz""",
    "shop_c_rows": """
        product_id string, product_name string, product_price double, product_category string,
        product_category2 string, product_category3 string, product_image string, product_urls string,
        product_ratings string, product_labels string, product_promotions string, source string, run_stamp string,
        category string, loaded_at timestamp_ntz""",
    "log_lines": "log_file string, line_no int, line_text string",
    "match_labels": """
        pair_id bigint, left_source string, left_product_id string, right_source string, right_product_id string,
        is_match boolean""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_shop_rows(
    spark: SparkSession, data_dir: str, shops: Sequence[str] = SHOPS
) -> ShopRows:
    """Read the loaded rows for each shop in `shops`."""
    return {shop: read_table(spark, data_dir, f"{shop}_rows") for shop in shops}


def split_into_load_batches(shop_rows: ShopRows, num_batches: int) -> list[ShopRows]:
    """Split the rows into `num_batches` batches in `loaded_at` order, keeping each load within a single batch."""
    range_filters = equal_frequency_ranges(
        union_by_name(df.select("loaded_at") for df in shop_rows.values()),
        "loaded_at",
        num_batches,
    )
    return [
        {shop: df.filter(in_range) for shop, df in shop_rows.items()}
        for in_range in range_filters
    ]
