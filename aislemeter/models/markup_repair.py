"""Infer new locators for fields that go missing after a site redesign, and recover their values.

Most products keep their name, price and links between crawls. Each redesigned tile is therefore joined to the same
product's tile in the last intact crawl, and every locator that yields the previous value gets a vote. The locator
with the most votes is then applied to all tiles in the crawl, including those of new products.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    posexplode,
    try_element_at,
    when,
)

from aislemeter.analytics.crawls import (
    get_archived_pages,
    is_successful_fetch,
    parse_fetches,
)
from aislemeter.analytics.tiles import (
    MIN_PRESENCE_SHARE,
    MONITORED_FIELDS,
    markup_drift,
)
from aislemeter.functions.text import null_if_empty
from aislemeter.operators.frames import first_per_key
from aislemeter.operators.skew import salted_join
from aislemeter.shops import (
    CATEGORY_KEY,
    CRAWL_KEY,
    PAGE_KEY,
    SHOP_A,
    SHOP_B,
    SHOP_C,
    lookup_by_shop,
)
from aislemeter.sources.markup import Element, Page
from aislemeter.sources.pages import extract_html_columns, find_tiles
from aislemeter.sources.scratch import materialize

# Two fields per shop that each identify a product. The second is the fallback when the first is the missing field.
IDENTIFYING_FIELDS = {
    SHOP_A: ("product_link", "image_url"),
    SHOP_B: ("product_url", "product_image"),
    SHOP_C: ("product_id", "product_image"),
}
_MISSING_FIELD_KEYS = (*CRAWL_KEY, "field_name")
_TILE_KEYS = ("fetch_id", "tile_no")


def _element_selector(element: Element, tile: Element) -> str:
    return "tile" if element is tile else ".".join([element.tag, *element.classes[:1]])


def _iter_locator_values(page: Page, tile: Element) -> Iterator[tuple[str, str]]:
    """Yield every candidate (locator, value) pair in a tile. Locators are built from the element and its parent."""
    for element in [tile, *page.inside(tile)]:
        selector = (
            "tile"
            if element is tile
            else f"{_element_selector(element.parent, tile)} > {_element_selector(element, tile)}"
        )
        yield from (
            (f"{selector}[{name}]", element.attribute(name))
            for name in element.attributes
            if name != "class"
        )
        yield f"{selector}::text", page.text(element)
        yield f"{selector}::tight-text", page.tight_text(element)


def _extract_locator_values(
    page: Page, shop: str
) -> tuple[list[list[tuple[str, str]]]]:
    """Collect `_iter_locator_values` for each tile, keeping the first value for duplicate locators."""
    return (
        [
            list(dict(reversed(list(_iter_locator_values(page, tile)))).items())
            for tile in find_tiles(page, shop)
        ],
    )


def _find_missing_fields(pages: DataFrame) -> DataFrame:
    """Find fields missing from every tile of a crawl, with the date of their last intact crawl as `intact_on`."""
    window = Window.partitionBy(*CATEGORY_KEY, "field_name").orderBy("run_date")
    is_intact = col("found_count") > MIN_PRESENCE_SHARE * col("tile_count")
    fields = markup_drift(pages).withColumn(
        "intact_on", F.max(when(is_intact, col("run_date"))).over(window)
    )
    return fields.filter(
        (col("found_count") == 0) & col("intact_on").isNotNull()
    ).select(*_MISSING_FIELD_KEYS, "intact_on")


def _get_tile_values(
    pages: DataFrame, missing_fields: DataFrame, date_column: str
) -> DataFrame:
    """For each missing field, return its category's tiles on the `date_column` date, with `identity` and `value`."""

    def get_field(name: str) -> Column:
        return null_if_empty(col("tile")[name])

    field_name = col("field_name")
    identity = lookup_by_shop(
        {
            shop: when(field_name != primary, get_field(primary)).otherwise(
                get_field(fallback)
            )
            for shop, (primary, fallback) in IDENTIFYING_FIELDS.items()
        }
    )
    value = coalesce(
        *[
            when(field_name == name, get_field(name))
            for names in MONITORED_FIELDS.values()
            for name in names
        ]
    )
    dated_pages = pages.select(
        *CATEGORY_KEY,
        col("run_date").alias(date_column),
        "page_no",
        "fetch_id",
        "tiles",
    )
    tiles = salted_join(
        dated_pages, missing_fields, [*CATEGORY_KEY, date_column], ["page_no"]
    )
    return tiles.select("*", posexplode("tiles").alias("index", "tile")).select(
        *_MISSING_FIELD_KEYS,
        "page_no",
        "fetch_id",
        (col("index") + 1).alias("tile_no"),
        identity.alias("identity"),
        value.alias("value"),
    )


def _find_best_locators(
    affected_tiles: DataFrame, reference_tiles: DataFrame
) -> DataFrame:
    """For each missing field, return the `locator` that most often yields the previous value, and its match rate."""
    previous_values = (
        reference_tiles.dropna()
        .groupBy(*_MISSING_FIELD_KEYS, "identity")
        .agg(F.max("value").alias("earlier_value"))
    )
    paired = salted_join(
        affected_tiles, previous_values, [*_MISSING_FIELD_KEYS, "identity"], _TILE_KEYS
    )
    support = paired.groupBy(*_MISSING_FIELD_KEYS).agg(count("*").alias("paired_tiles"))
    votes = (
        paired.select(
            *_MISSING_FIELD_KEYS,
            "earlier_value",
            explode("places").alias("locator", "found"),
        )
        .filter(col("found") == col("earlier_value"))
        .groupBy(*_MISSING_FIELD_KEYS, "locator")
        .count()
    )
    best = first_per_key(votes, _MISSING_FIELD_KEYS, desc("count"), "locator").join(
        support, list(_MISSING_FIELD_KEYS)
    )
    return best.select(
        *_MISSING_FIELD_KEYS,
        "locator",
        "paired_tiles",
        (col("count") / col("paired_tiles")).alias("agreement"),
    )


def repair_markup(listing_pages: DataFrame, min_agreement: float = 0.5) -> DataFrame:
    """Return one row per tile and missing field, with the new `locator`, its match statistics and `recovered_value`.

    These columns are null if no locator matches at least `min_agreement` of the paired tiles.
    """
    pages = materialize(
        get_archived_pages(parse_fetches(listing_pages.filter(is_successful_fetch()))),
        "pages",
    )
    missing_fields = materialize(_find_missing_fields(pages), "losses")
    tiles = materialize(
        _get_tile_values(pages, missing_fields, "run_date").drop("value"), "tiles"
    )

    markup = listing_pages.select("fetch_id", "source", "html").join(
        tiles, "fetch_id", "left_semi"
    )
    locator_values = (
        extract_html_columns(
            markup,
            _extract_locator_values,
            "tiles array<map<string, string>>",
            "source",
        )
        .select("fetch_id", posexplode("tiles").alias("index", "places"))
        .select("fetch_id", (col("index") + 1).alias("tile_no"), "places")
    )
    affected_tiles = materialize(
        tiles.join(locator_values, list(_TILE_KEYS)), "damaged"
    )

    locators = _find_best_locators(
        affected_tiles, _get_tile_values(pages, missing_fields, "intact_on")
    )
    repaired = salted_join(
        affected_tiles,
        locators.filter(col("agreement") >= min_agreement),
        _MISSING_FIELD_KEYS,
        _TILE_KEYS,
        "left",
    )
    recovered = null_if_empty(try_element_at("places", "locator")).alias(
        "recovered_value"
    )
    return repaired.select(
        *PAGE_KEY,
        "tile_no",
        "field_name",
        "locator",
        "paired_tiles",
        "agreement",
        recovered,
    )
