"""Builders for input rows. All products, pages, URLs and log lines in the tests are synthetic."""

import json
from datetime import date, datetime, timedelta
from html import escape
from itertools import count

from aislemeter.shops import SNAPSHOT_COLUMNS

# A Monday. In the test session's time zone, DST starts the following Sunday (02:00 jumps to 03:00).
START_TIME = datetime(2026, 3, 2)
_ids = count(10**10)


def make_timestamp(day: int = 0, seconds: float = 0) -> datetime:
    return START_TIME + timedelta(days=day, seconds=seconds)


def make_date(day: int = 0) -> date:
    return make_timestamp(day).date()


def shop_a_tile_html(
    product_id: str,
    name: str = "Arroz 1 kg",
    price: object = 1.5,
    details: str | None = None,
) -> str:
    impression = {
        "name": name,
        "id": product_id,
        "price": price,
        "brand": "Tavola",
        "category": "Despensa/Arroz",
    }
    return (
        f'<div class="card product-tile" data-product-tile-impression="{escape(details or json.dumps(impression))}">'
        f'<a name="top"></a><a href="/artigo/{product_id}.html">'
        f'<img class="ct-tile-image" data-src="https://img.example/{product_id}.jpg"></a>'
        '<p class="pwc-tile--quantity"><b>emb.</b> 1 kg</p>'
        f'<div class="pwc-tile--price-secondary">\n <span>&euro;{len(name)},50</span> <span> /kg </span></div></div>'
    )


def shop_b_tile_html(
    slug: str,
    name: str = "Leite 1 l",
    price: str = "0,89€ / UN",
    url: str | None = None,
) -> str:
    url = f"https://shop.example/artigo/{slug}/" if url is None else url
    return (
        f"<DIV class='product-cards'><a class='product-cards__link' href='{url}'>"
        f'<img class="product-cards__image" src="https://img.example/{slug}.jpg" />'
        f'<h3 class="product-cards__title"> {escape(name)}&nbsp;</h3></a>'
        f'<span class="product-cards_price">{price}</span></DIV>'
    )


def shop_c_tile_html(
    product_id: str,
    name: str = "sumo 330ml",
    price: str = "0.55",
    details: str = "",
    labels: str = "",
) -> str:
    details = details or json.dumps({"item_category": "bebidas", "item_category3": ""})
    return (
        f'<div class="product" data-pid="{product_id}">'
        f'<div class="product-tile" data-urls=\'{{"productUrl":"/p/{product_id}"}}\' data-gtm-new="{escape(details)}">'
        f'<div class="image-container"><img src="https://img.example/{product_id}.jpg"></div>{labels}'
        f'<div class="pdp-link"><a class="link" href="#">{escape(name)}</a></div>'
        f'<div class="auc-product-tile__bazaarvoice--ratings" data-bv-product-id="rv{product_id}"></div>'
        f'<span class="value" content="{price}"></span></div></div>'
    )


def counter_html(text: object) -> str:
    return f'<div class="search-results-products-counter d-flex justify-content-center">{text}</div>'


def pager_html(*pages: object) -> str:
    return "".join(
        f'<div class="page js-change-page" data-page="{page}">{page}</div>'
        for page in pages
    )


def make_fetch(
    source: str,
    category: str,
    page_no: int,
    *fragments: str,
    day: int = 0,
    seconds: float = 0,
    **other,
) -> dict:
    decoy_tile = '<div class="product product-tile product-cards">molde</div>'
    html = f"<!DOCTYPE html><html><script>var a='{decoy_tile}';</script><body><!-- {decoy_tile} -->{''.join(fragments)}</body></html>"
    return {
        "fetch_id": next(_ids),
        "source": source,
        "category": category,
        "run_date": make_date(day),
        "page_no": page_no,
        "page_size": 2,
        "url": "https://shop.example/grelha",
        "http_status": 200,
        "html": html,
        "fetched_at": make_timestamp(day, seconds),
        **other,
    }


def category(source: str, name: str, page_size: int = 2) -> dict:
    return {
        "category_id": next(_ids),
        "source": source,
        "category": name,
        "page_size": page_size,
    }


def make_product_page(
    product_id: str | None,
    *nutrient_rows: tuple,
    serving: str = "100",
    day: int = 0,
    extra: str = "",
) -> dict:
    table = ""
    for row in [("Nutriente", "Valor", "Medida"), *nutrient_rows]:
        cells = "".join(f'<div class="nutriInfo-details">{cell}</div>' for cell in row)
        table += f'<div class="nutrients-row">{cells}</div>'
    html = f'<div class="serving-size"><p>Porção:</p><p>{serving}</p></div><div class="nutrients-table">{table}</div>'
    return {
        "detail_id": next(_ids),
        "product_id": product_id,
        "url": "https://shop.example/artigo",
        "html": html + extra,
        "fetched_at": make_timestamp(day, 3600),
    }


def csv_header(shop: str) -> str:
    return ",".join(SNAPSHOT_COLUMNS[shop])


def make_file_write(path: str, content: str, seconds: float = 0) -> dict:
    return {
        "file_id": next(_ids),
        "file_path": path,
        "content": content,
        "written_at": make_timestamp(6, seconds),
    }


def make_shop_row(
    shop: str,
    product_id: str | None,
    day: int,
    price: object,
    name: str | None = "Arroz 1 kg",
    **other,
) -> dict:
    """Build a loaded row with every shop's columns; each table selects its own. `late` is the load delay in days."""
    timestamp_formats = {
        "shop_a": "%Y-%m-%d",
        "shop_b": "%Y%m%d_023000",
        "shop_c": "%Y%m%d",
    }
    run_stamp = other.pop(
        "stamp", make_timestamp(day).strftime(timestamp_formats[shop])
    )
    should_format_price = shop == "shop_b" and isinstance(price, int | float)
    return {
        "source": shop,
        "category": "despensa",
        "product_id": product_id,
        "product_name": name,
        "price": price,
        "product_price": (
            f"{price}€ / UN".replace(".", ",") if should_format_price else price
        ),
        "tracking_date": run_stamp,
        "run_stamp": run_stamp,
        "loaded_at": make_timestamp(day + other.pop("late", 0), 9000),
        **other,
    }


def group_by_table(shop_rows: list[dict]) -> dict[str, list[dict]]:
    return {
        f"{shop}_rows": [row for row in shop_rows if row["source"] == shop]
        for shop in SNAPSHOT_COLUMNS
    }


def make_log_record(
    message: str,
    shop: str = "shop_a",
    level: str = "INFO",
    day: int = 0,
    line: int = 10,
) -> str:
    logged_at = f"{make_date(day)} 02:30:{len(message) % 60:02},250"
    return f"{logged_at} - logger - {level} - {shop}.py:{line} - run - {message}"


def log_file(name: str, lines: list[str], step: int = 1) -> list[dict]:
    return [
        {"log_file": name, "line_no": 1 + index * step, "line_text": text}
        for index, text in enumerate(lines)
    ]
