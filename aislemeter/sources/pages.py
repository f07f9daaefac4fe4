"""Extract raw strings from the shops' listing and product pages. This is the only parsing step that runs in Python.

Downstream steps (JSON, numbers, validation) use column expressions. A raw field is null if its element or attribute
is missing and '' if it is present but empty. The locators for tile fields are configured in `specs`.
"""

import logging
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from aislemeter.shops import SHOP_A, SHOP_B, SHOPS
from aislemeter.sources.markup import Element, Page
from aislemeter.sources.specs import load_bundled_specs, find_records, make_raw_reader

log = logging.getLogger(__name__)

# Parse in slices: as Python objects, the fields of a full Arrow batch would use many times the batch's memory.
PAGE_BATCH_SIZE = 256
TILE_SPECS = {
    name: spec for name, spec in load_bundled_specs().items() if name in SHOPS
}
TILE_READERS = {
    shop: make_raw_reader(spec.raw_fields()) for shop, spec in TILE_SPECS.items()
}
# Exact class attributes of shop_a's product counter and shop_b's pagination entries.
COUNTER_CLASS = "search-results-products-counter d-flex justify-content-center"
PAGER_CLASS = "page js-change-page"
# Selectors for the product page blocks that contain a label followed by a value.
SERVING_BLOCKS = {
    "reference_intake": "div.daily-value-intake-reference",
    "serving_size": "div.serving-size",
    "unit_of_measure": "div.serving-size--uom",
}

_RAW_TYPES = {
    field.name: field.raw_type
    for spec in TILE_SPECS.values()
    for field in spec.raw_fields()
}
TILE_TYPE = StructType(
    [StructField(*field) for field in _RAW_TYPES.items()]
).simpleString()


def extract_html_columns(
    pages: DataFrame,
    parser: Callable[..., tuple],
    columns_ddl: str,
    *arg_cols: str,
    null_if_unreadable: bool = False,
) -> DataFrame:
    """Replace `html` with the columns in `columns_ddl`, computed by `parser` from each page and its `arg_cols` values.

    Null HTML is treated as an empty page. An unparseable page does not fail the job: it is also treated as empty, or
    yields nulls if `null_if_unreadable` is set.
    """
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    parsed_schema = StructType.fromDDL(columns_ddl)
    schema = StructType([*passthrough_fields, *parsed_schema])
    arrow_type = to_arrow_type(parsed_schema)

    def parse_page(markup: pa.Scalar, *args: Any) -> tuple:
        try:
            return parser(
                Page(str(markup.as_buffer() or b"", "utf-8", "replace")), *args
            )
        except ValueError as error:
            log.warning("A page is unreadable: %s", error)
            return (
                (None,) * len(parsed_schema)
                if null_if_unreadable
                else parser(Page(""), *args)
            )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PAGE_BATCH_SIZE):
                chunk = batch.slice(start, PAGE_BATCH_SIZE)
                results = map(
                    parse_page,
                    chunk["html"],
                    *[chunk[name].to_pylist() for name in arg_cols],
                )
                arrays = [
                    *chunk.drop_columns("html").columns,
                    *pa.array(list(results), arrow_type).flatten(),
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return pages.mapInArrow(parse_batches, schema)


def find_tiles(page: Page, shop: str) -> list[Element]:
    """Return the product tiles of a listing page, or an empty list for an unknown shop."""
    return find_records(page, TILE_SPECS[shop]) if shop in TILE_SPECS else []


def _extract_size_hint(page: Page, shop: str) -> str | None:
    if shop == SHOP_A and (counters := page.with_whole_class("div", COUNTER_CLASS)):
        return page.text(counters[0])
    if shop == SHOP_B and (pager := page.with_whole_class("div", PAGER_CLASS)):
        return pager[-1].attribute("data-page")
    return None


def extract_listings(pages: DataFrame, with_tiles: bool = True) -> DataFrame:
    """Replace the `html` of listing pages with `tile_count`, `announcement` and, optionally, the raw `tiles`.

    `announcement` is the page's category size hint: the product counter text or the last page number.
    `tile_count` is null for unparseable pages.
    """

    def parse_listing(page: Page, shop: str) -> tuple:
        tiles = find_tiles(page, shop)
        summary = (len(tiles), _extract_size_hint(page, shop))
        return (
            (*summary, [TILE_READERS[shop](page, tile) for tile in tiles])
            if with_tiles
            else summary
        )

    columns_ddl = "tile_count bigint, announcement string" + (
        f", tiles array<{TILE_TYPE}>" if with_tiles else ""
    )
    return extract_html_columns(
        pages, parse_listing, columns_ddl, "source", null_if_unreadable=True
    )


def _parse_product_page(page: Page) -> tuple:
    def extract_texts(scope: Element | None, selector: str) -> list[str]:
        return [page.tight_text(element) for element in page.find_all(scope, selector)]

    blocks = [
        extract_texts(page.find(page.root, selector), "p")
        for selector in SERVING_BLOCKS.values()
    ]
    nutrient_rows = page.find_all(
        page.find(page.root, "div.nutrients-table"), "div.nutrients-row"
    )
    headers = page.find_all(
        page.find(page.root, "div.ct-pdp--description-content"), "p.mb-0"
    )
    sections = [(header, page.next_sibling(header, "p")) for header in headers]
    return (
        *blocks,
        [extract_texts(row, "div.nutriInfo-details") for row in nutrient_rows],
        [
            (page.tight_text(header), content and page.tight_text(content))
            for header, content in sections
        ],
    )


def extract_product_pages(pages: DataFrame) -> DataFrame:
    """Replace the `html` of product pages with the paragraphs of each serving block, `table_rows` and `sections`."""
    serving_ddl = ", ".join(f"{name} array<string>" for name in SERVING_BLOCKS)
    details_ddl = "table_rows array<array<string>>, sections array<struct<header: string, content: string>>"
    return extract_html_columns(
        pages, _parse_product_page, f"{serving_ddl}, {details_ddl}"
    )
