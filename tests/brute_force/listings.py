"""Reference implementations of the crawl and tile queries, processing pages sequentially as a scraper would."""

import json
import math
import re
import statistics
from itertools import count
from tests.brute_force.tree import parse
from tests.brute_force.values import (
    cents,
    group_rows,
    mean,
    select_columns,
    drop_nulls,
    price,
)
from tests.support import read_table_rows

CRAWL_KEY = ("source", "category", "run_date")
PAGE_KEY = (*CRAWL_KEY, "page_no")
TILE_KEY = ("category", "run_date", "page_no", "tile_no")
DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def _parse_json_object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _parse_shop_a_tile(tile):
    details = _parse_json_object(tile.get("data-product-tile-impression")) or {}
    raw_price = details.get("price")
    is_number = type(raw_price) in (int, float) or (
        isinstance(raw_price, str) and DECIMAL.fullmatch(raw_price)
    )
    fields = {
        "product_name": details.get("name"),
        "product_id": details.get("id"),
        "price": float(raw_price) if is_number else None,
        "price_per_unit": tile.first("div", "pwc-tile--price-secondary").tight_text(),
        "brand": details.get("brand"),
        "category_path": details.get("category"),
        "image_url": tile.first("img", "ct-tile-image").get("data-src"),
        "minimum_quantity": tile.first("p", "pwc-tile--quantity").tight_text(),
        "product_link": next(
            iter(drop_nulls(link.get("href") for link in tile.all("a"))), None
        ),
    }
    return fields, {}, fields["price"]


def _parse_shop_b_tile(tile):
    url = tile.first("a", "product-cards__link").get("href")
    fields = {
        "product_id": url.rsplit("/", 2)[-2] if url and "/" in url else None,
        "product_name": tile.first("h3", "product-cards__title").text(),
        "product_price": tile.first("span", "product-cards_price").text(),
        "product_image": tile.first("img", "product-cards__image").get("src"),
        "product_url": url,
        "product_rating": tile.first("div", "bv_text").text(),
    }
    required = select_columns(
        fields,
        "product_url",
        "product_id",
        "product_name",
        "product_price",
        "product_image",
    )
    return fields, required, price(fields["product_price"])


def _parse_shop_c_tile(tile):
    raw_price = tile.first("span", "value").get("content")
    category_levels = _parse_json_object(
        tile.first("div", "product-tile").get("data-gtm-new")
    )
    icons = tile.all("img", "auc-product-labels__icon")
    fields = {
        "product_id": tile.get("data-pid"),
        "product_name": tile.first("div", "pdp-link").first("a").text(),
        "product_price": raw_price,
        **{
            f"product_category{level}": (category_levels or {}).get(
                f"item_category{level}"
            )
            for level in ("", "2", "3")
        },
        "product_image": tile.first("div", "image-container").first("img").get("src"),
        "product_urls": tile.first("div", "product-tile").get("data-urls"),
        "product_ratings": tile.first(
            "div", "auc-product-tile__bazaarvoice--ratings"
        ).get("data-bv-product-id"),
        "product_labels": [
            {"alt": icon.get("alt"), "title": icon.get("title")} for icon in icons
        ],
        "product_promotions": tile.first("div", "auc-price__promotion__label").text(),
    }
    required = {
        **select_columns(fields, "product_id", "product_urls", "product_name"),
        "product_price": (
            float(raw_price) if DECIMAL.fullmatch(raw_price or "") else None
        ),
        "product_category": category_levels,
        **select_columns(fields, "product_image", "product_ratings"),
        "product_labels": all(
            None not in label.values() for label in fields["product_labels"]
        )
        or None,
    }
    return fields, required, required["product_price"]


TILE_PARSERS = {
    "shop_a": ("product-tile", _parse_shop_a_tile),
    "shop_b": ("product-cards", _parse_shop_b_tile),
    "shop_c": ("product", _parse_shop_c_tile),
}


def _parse_size_hint(source, tree):
    def find_divs(exact_class):
        return [div for div in tree.all("div") if div.get("class") == exact_class]

    numbers = []
    if source == "shop_a" and (
        counters := find_divs(
            "search-results-products-counter d-flex justify-content-center"
        )
    ):
        numbers = re.findall("[0-9]+", counters[0].text())
    if source == "shop_b" and (pager := find_divs("page js-change-page")):
        numbers = re.findall(r"\A[0-9]+\Z", pager[-1].get("data-page") or "")
    largest = max(map(int, numbers), default=2**31)
    return largest if largest < 2**31 else None


def _select_tiles(crawl, rejected=False):
    return [
        tile
        for page in crawl["accepted"]
        for tile in page["tiles"]
        if bool(tile["failed_field"]) == rejected
    ]


def _load_configured_categories(data_dir):
    return set(
        group_rows(read_table_rows(data_dir, "crawl_categories"), "source", "category")
    )


def _build_record(spec, page_id, record_no, note=None, **required):
    values = {name: None if value == "" else value for name, value in required.items()}
    failed_field = next((name for name, value in values.items() if value is None), None)
    fields = (
        {"ref": None, "name": None, "price": None}
        | values
        | {"note": note or None, "failed_field": failed_field}
    )
    return {"spec": spec, "page_id": page_id, "record_no": record_no} | fields


def extract_records_by_spec(data_dir):
    for page in read_table_rows(data_dir, "pages"):
        for record_no, item in enumerate(parse(page["html"]).all("li"), 1):
            link = item.first("a")
            yield _build_record(
                "links",
                page["page_id"],
                record_no,
                ref=link.get("href"),
                name=link.text(),
            )
    for page in read_table_rows(data_dir, "listing_pages"):
        for record_no, offer in enumerate(parse(page["html"]).all("div", "product"), 1):
            raw_price = offer.first("span", "value").get("content") or ""
            yield _build_record(
                "offers",
                page["fetch_id"],
                record_no,
                offer.first("div", "auc-price__promotion__label").text(),
                ref=offer.get("data-pid"),
                name=offer.first("a", "link").text(),
                price=float(raw_price) if DECIMAL.fullmatch(raw_price) else None,
            )


def listing_tiles_by_sql(data_dir):
    for page in read_table_rows(data_dir, "listing_pages"):
        if page["http_status"] == 200 and page["source"] in TILE_PARSERS:
            tile_class, parse_tile = TILE_PARSERS[page["source"]]
            for tile_no, node in enumerate(
                parse(page["html"]).all("div", tile_class), 1
            ):
                fields, required, shelf_price = parse_tile(node)
                identifiers = {
                    name: fields[name] or None
                    for name in ("product_id", "product_name")
                }
                failed_field = next(
                    (name for name, value in required.items() if value is None), None
                )
                tile = {
                    "tile_no": tile_no,
                    **identifiers,
                    "price": shelf_price,
                    "failed_field": failed_field,
                }
                yield select_columns(page, *PAGE_KEY, "fetch_id") | tile
