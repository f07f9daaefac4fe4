"""Parse raw listing page tiles into typed product rows and detect markup drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lag,
    lit,
    map_from_arrays,
    posexplode,
    size,
)

from aislemeter.analytics.crawls import (
    get_accepted_pages,
    get_archived_pages,
    materialize_fetches,
    with_raw_tiles,
)
from aislemeter.analytics.records import json_objects, raw_name, typed_fields
from aislemeter.operators.frames import with_columns_evaluated_once
from aislemeter.shops import (
    CATEGORY_KEY,
    CRAWL_KEY,
    PAGE_KEY,
    SHOP_A,
    SHOP_B,
    SHOP_C,
    lookup_by_shop,
)
from aislemeter.sources.pages import TILE_SPECS
from aislemeter.sources.specs import WHOLE_PAGE_SELECTOR

# The fields whose disappearance means that a shop has redesigned its tiles.
MONITORED_FIELDS = {
    SHOP_A: ("price_per_unit", "minimum_quantity", "image_url", "product_link"),
    SHOP_B: ("product_url", "product_name", "product_price", "product_image"),
    SHOP_C: ("product_id", "product_name", "product_price", "product_image"),
}
MIN_PRESENCE_SHARE = 0.5

# All shops' tiles share one schema, in which `price` is always numeric.
_FIELD_RENAMES = {
    (SHOP_B, "product_price"): "price_text",
    (SHOP_C, "product_price"): "price",
}


def _build_unified_fields() -> list[Column]:
    columns: dict[str, dict[str, Column]] = {}
    for shop, spec in TILE_SPECS.items():
        for name, expr in typed_fields(spec).items():
            columns.setdefault(_FIELD_RENAMES.get((shop, name), name), {})[shop] = expr
    return [
        lookup_by_shop(exprs_by_shop).alias(name)
        for name, exprs_by_shop in columns.items()
    ]


def parse_tiles(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode parsed `pages` into one row per tile, with all shops' typed fields; other shops' fields are null.

    `price` is the numeric shelf price. Invalid tiles have a non-null `failed_field` and still count towards
    `tile_no`. `passthrough_cols` names additional columns of `pages` to keep.
    """
    page_cols = [*PAGE_KEY, "fetch_id", "fetched_at", *passthrough_cols]
    tiles = pages.select(*page_cols, posexplode("tiles").alias("index", "tile"))
    # Flatten the struct: Catalyst loses track of nested fields when it prunes them through two generators.
    raw_cols = [
        col("tile")[name].alias(raw_name(name))
        for name in tiles.schema["tile"].dataType.names
    ]
    json_cols = {}
    for shop, spec in TILE_SPECS.items():
        json_cols |= json_objects(spec, col("source") == shop)
    parsed = with_columns_evaluated_once(
        tiles.select(*page_cols, "index", *raw_cols), **json_cols
    )
    return parsed.select(
        *page_cols, (col("index") + 1).alias("tile_no"), *_build_unified_fields()
    )


def parse_accepted_tiles(listing_pages: DataFrame) -> DataFrame:
    """Apply `parse_tiles` to the pages accepted into each day's snapshot."""
    fetches = materialize_fetches(listing_pages)
    return parse_tiles(with_raw_tiles(get_accepted_pages(fetches), fetches))


def get_valid_tiles(tiles: DataFrame) -> DataFrame:
    """Return the rows from `parse_tiles` that have all required fields."""
    return tiles.filter(col("failed_field").isNull()).drop("failed_field")


def get_rejected_tiles(tiles: DataFrame) -> DataFrame:
    """Return the location and failed field of each invalid row from `parse_tiles`."""
    return tiles.filter(col("failed_field").isNotNull()).select(
        *PAGE_KEY, "tile_no", "fetch_id", "failed_field"
    )


def find_unparseable_pages(fetches: DataFrame) -> DataFrame:
    """Return the `fetches` whose HTML failed to parse, in the `get_rejected_tiles` schema with tile_no 0."""
    unparseable = fetches.filter(col("tile_count").isNull())
    return unparseable.select(
        *PAGE_KEY,
        lit(0).alias("tile_no"),
        "fetch_id",
        lit(WHOLE_PAGE_SELECTOR).alias("failed_field"),
    )


def markup_drift(fetches: DataFrame) -> DataFrame:
    """Count archived tiles with each monitored field per crawl, and flag fields that vanished since the last crawl."""
    field_counts_by_shop = {
        shop: map_from_arrays(
            lit(list(names)),
            array(*[size(array_compact(col("tiles")[name])) for name in names]),
        )
        for shop, names in MONITORED_FIELDS.items()
    }
    field_counts = (
        get_archived_pages(
            fetches.withColumn("found", lookup_by_shop(field_counts_by_shop))
        )
        .filter(col("tile_count") > 0)
        .select(
            *CRAWL_KEY,
            "tile_count",
            explode("found").alias("field_name", "found_count"),
        )
        .groupBy(*CRAWL_KEY, "field_name")
        .agg(
            F.sum("tile_count").alias("tile_count"),
            F.sum("found_count").alias("found_count"),
        )
    )

    window = Window.partitionBy(*CATEGORY_KEY, "field_name").orderBy("run_date")
    previous_share = lag(col("found_count") / col("tile_count")).over(window)
    has_vanished = (col("found_count") == 0) & (
        coalesce(previous_share, lit(0)) > MIN_PRESENCE_SHARE
    )
    return field_counts.select(
        *CRAWL_KEY,
        "field_name",
        "tile_count",
        "found_count",
        previous_share.alias("previous_share"),
        has_vanished.alias("vanished"),
    )
