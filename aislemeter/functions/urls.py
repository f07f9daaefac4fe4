"""Build and parse shop URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_string,
    lit,
    split,
    substring_index,
    try_element_at,
    when,
)

from aislemeter.shops import SHOP_A, SHOP_B, SHOP_C

# Query string template for each shop's listing requests. Arguments: category, start offset, page size, page number.
LISTING_QUERIES = {
    SHOP_A: "?cgid=%1$s&pmin=0.01&start=%2$d&sz=%3$d",
    SHOP_B: "?q=&o=maisbaixo&categoria=%1$s&subcategorias=&filtros=&cp=%4$d&novidades=0",
    SHOP_C: "?cgid=%1$s&prefn1=soldInStores&prefv1=000&start=%2$d&sz=%3$d&next=true",
}


def build_listing_query(
    source: Column,
    category: Column,
    start_offset: Column,
    page_size: Column,
    page_no: Column,
) -> Column:
    """Build the query string that requests one page of a category from `source`."""
    format_args = (category, start_offset, page_size, page_no)
    return coalesce(
        *[
            when(source == shop, format_string(template, *format_args))
            for shop, template in LISTING_QUERIES.items()
        ]
    )


def extract_url_slug(url: Column) -> Column:
    """Extract the product slug, the segment before the last slash in '…/artigo/<slug>/'.

    Return null if the URL contains no slash.
    """
    return try_element_at(split(url, "/"), lit(-2))


def to_absolute_url(link: Column, base_url: Column) -> Column:
    """Prefix a link that starts with a slash with the scheme and host of `base_url`, unless `base_url` is null."""
    return when(
        link.startswith("/"), concat_ws("", substring_index(base_url, "/", 3), link)
    ).otherwise(link)
