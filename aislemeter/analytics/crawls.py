"""Crawl analytics: fetch validation, page deduplication, expected page counts and request outcomes.

A crawl is one category of one shop on one run date. Each of its pages may have been fetched several times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from aislemeter.functions.dates import seconds_between
from aislemeter.functions.numbers import block_index, largest_count, parse_count
from aislemeter.functions.urls import build_listing_query
from aislemeter.operators.frames import (
    explode_range,
    first_per_key,
    repartition_if_small,
)
from aislemeter.operators.running import running_sums
from aislemeter.operators.skew import salted_join
from aislemeter.shops import (
    CRAWL_KEY,
    PAGE_KEY,
    SHOP_A,
    SHOP_B,
    SHOPS,
    with_shop_details,
)
from aislemeter.sources.pages import extract_listings
from aislemeter.sources.scratch import materialize

PAGES_PER_BLOCK = 2_000


def is_successful_fetch() -> Column:
    """Return whether a `listing_pages` row is a successful fetch. Never null."""
    return (
        col("source").isin(*SHOPS)
        & col("http_status").eqNullSafe(200)
        & col("html").isNotNull()
        & (col("page_no") > 0)
        & (col("page_size") > 0)
    )


def parse_fetches(listing_pages_df: DataFrame, with_tiles: bool = True) -> DataFrame:
    """Replace each fetch's HTML with is_good, tile_count, announced and, optionally, its raw tiles.

    Pages are parsed before deduplicating to the latest fetch, because parsing the few superseded fetches is cheaper
    than shuffling all the HTML. An unparseable page is treated as a failed fetch with a null tile_count.
    """
    is_successful = is_successful_fetch()
    fetches_df = listing_pages_df.select(
        "fetch_id",
        *PAGE_KEY,
        "page_size",
        "http_status",
        "fetched_at",
        is_successful.alias("is_good"),
        when(is_successful, col("html")).alias("html"),
    )
    total_text = col("announcement")
    reported_total = when(col("source") == SHOP_A, largest_count(total_text)).otherwise(
        parse_count(total_text)
    )
    parsed_df = extract_listings(repartition_if_small(fetches_df), with_tiles)
    is_parsed = col("is_good") & col("tile_count").isNotNull()
    return parsed_df.withColumns(
        {"announced": reported_total.cast("bigint"), "is_good": is_parsed}
    ).drop("announcement")


def materialize_fetches(
    listing_pages_df: DataFrame, with_tiles: bool = True
) -> DataFrame:
    """Materialize the result of `parse_fetches`, so plans that read it several times parse each page only once."""
    return materialize(parse_fetches(listing_pages_df, with_tiles), "fetches")


def parse_fetches_for_extents(listing_pages_df: DataFrame) -> DataFrame:
    """Parse only what `compute_crawl_extents` needs, skipping later pages for shops that report a total on page 1."""
    can_skip_parsing = (
        col("source").isin(SHOP_A, SHOP_B)
        & (col("page_no") > 1)
        & col("html").isNotNull()
    )
    pruned_df = listing_pages_df.withColumn(
        "html", when(can_skip_parsing, "").otherwise(col("html"))
    )
    return parse_fetches(pruned_df, with_tiles=False)


def get_latest_fetches(fetches_df: DataFrame) -> DataFrame:
    """Return the latest fetch of each page, breaking ties by the highest fetch_id (the last one ingested)."""
    return first_per_key(fetches_df, PAGE_KEY, desc("fetched_at"), desc("fetch_id"))


def get_archived_pages(fetches_df: DataFrame) -> DataFrame:
    """Return the latest successful parsed fetch of each page, ignoring any later failures."""
    return get_latest_fetches(fetches_df.filter("is_good"))


def compute_crawl_extents(fetches_df: DataFrame) -> DataFrame:
    """Compute page_size, announced, planned_pages and the first_absent page for each crawl from its parsed fetches.

    On page 1, shop_a reports a product count and shop_b a page count. shop_c reports no total, so its crawl ends at
    the first missing or partial page.
    """
    page_no = col("page_no").cast("bigint")
    is_good = col("is_good")
    # A successful fetch also emits the next page number, so the first gap can be found without sorting the crawl.
    page_numbers = when(is_good, array(page_no, page_no + 1)).otherwise(array(page_no))
    is_fetched_page = col("number") == page_no
    fetch = struct("fetched_at", "fetch_id", "page_size", "tile_count", "announced")
    pages_df = (
        fetches_df.filter(col("source").isin(*SHOPS))
        .withColumn("number", explode(page_numbers))
        .groupBy(*CRAWL_KEY, "number")
        .agg(
            F.max(when(is_fetched_page & is_good, fetch)).alias("page"),
            F.max(struct("fetch_id", "page_size")).alias("last"),
        )
    )

    number, page = col("number"), col("page")
    crawls_df = pages_df.groupBy(*CRAWL_KEY).agg(
        F.max(when(number == 1, page)).alias("first"),
        F.max("last").alias("last"),
        F.min(when(page.isNull() & (number > 0), number)).alias("first_absent"),
        F.min(when(page["tile_count"] < page["page_size"], number)).alias(
            "first_short"
        ),
    )

    is_first_page_missing = col("first").isNull()
    reported_total = col("first.announced")
    page_size = col("first.page_size")
    pages_from_total = when(reported_total.isNull(), 0).otherwise(
        greatest(ceil(reported_total / page_size), lit(1))
    )
    planned_pages = (
        when(is_first_page_missing, 1)
        .when(col("source") == SHOP_A, pages_from_total)
        .when(col("source") == SHOP_B, coalesce(reported_total, lit(1)))
        .otherwise(least("first_absent", "first_short"))
    )
    return crawls_df.select(
        *CRAWL_KEY,
        coalesce(page_size, "last.page_size").alias("page_size"),
        reported_total,
        planned_pages.alias("planned_pages"),
        when(is_first_page_missing, 1)
        .otherwise(col("first_absent"))
        .alias("first_absent"),
    )


def get_accepted_pages(fetches_df: DataFrame) -> DataFrame:
    """Return the archived pages that belong in the daily snapshot, with their crawl extent but without tiles.

    Pages beyond planned_pages are dropped. A missing page ends the crawl, except for shop_b, where it is skipped.
    """
    pages_df = fetches_df.filter("is_good").select(
        *PAGE_KEY, "fetch_id", "fetched_at", "tile_count"
    )
    page_no = col("page_no")
    passes_gap_check = (col("source") == SHOP_B) | (page_no < col("first_absent"))
    with_extent_df = salted_join(
        pages_df, compute_crawl_extents(fetches_df), CRAWL_KEY, ["fetch_id"]
    )
    return get_latest_fetches(
        with_extent_df.filter((page_no <= col("planned_pages")) & passes_gap_check)
    )


def with_raw_tiles(pages_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
    """Join the raw tiles back onto the selected pages. Joining them last keeps them out of all earlier shuffles."""
    # Force a shuffle hash join: Spark underestimates the size of array columns and would otherwise broadcast the tiles.
    return fetches_df.select("fetch_id", *PAGE_KEY, "tiles").join(
        pages_df.hint("shuffle_hash"), ["fetch_id", *PAGE_KEY]
    )


def _explode_planned_pages(fetches_df: DataFrame) -> DataFrame:
    planned_df = explode_range(
        compute_crawl_extents(fetches_df).select(
            *CRAWL_KEY, "page_size", "planned_pages"
        ),
        "planned_pages",
        "page_no",
    )
    return planned_df.withColumn("page_no", col("page_no").cast("int"))


def crawl_plan(fetches_df: DataFrame, shops_df: DataFrame) -> DataFrame:
    """Return one row per planned page request, with its offset and URL."""
    page_no = col("page_no")
    page_size = col("page_size")
    start_offset = (page_no.cast("bigint") - 1) * page_size
    query = build_listing_query(
        col("source"), col("category"), start_offset, page_size, page_no
    )
    return with_shop_details(
        _explode_planned_pages(fetches_df), shops_df, "base_url"
    ).select(
        *PAGE_KEY,
        start_offset.alias("start_offset"),
        concat("base_url", query).alias("url"),
    )


def find_missing_pages(fetches_df: DataFrame) -> DataFrame:
    """Find planned pages with no successful fetch, with their attempt count and the last attempt's status and time."""
    attempts_df = fetches_df.groupBy(*PAGE_KEY).agg(
        count("*").alias("attempts"),
        bool_or("is_good").alias("landed"),
        F.max(struct("fetched_at", "fetch_id", "http_status")).alias("last"),
    )
    missing_df = (
        _explode_planned_pages(fetches_df)
        .join(attempts_df, list(PAGE_KEY), "left")
        .filter(~col("landed").eqNullSafe(True))
    )
    return missing_df.select(
        *PAGE_KEY,
        coalesce("attempts", lit(0)).alias("attempts"),
        col("last.http_status").alias("last_status"),
        col("last.fetched_at").alias("last_tried_at"),
    )


def compute_crawl_progress(accepted_df: DataFrame) -> DataFrame:
    """Compare the cumulative tile count at each accepted page with the count expected from the shop's reported total."""
    page_no = col("page_no")
    block = block_index(page_no, PAGES_PER_BLOCK)
    totals_df = running_sums(
        accepted_df,
        CRAWL_KEY,
        ["page_no"],
        block,
        tiles_so_far=col("tile_count"),
        pages_so_far=lit(1),
    )
    expected_tiles = when(
        col("source") == SHOP_A,
        least(page_no.cast("bigint") * col("page_size"), "announced"),
    )
    return totals_df.select(
        *PAGE_KEY,
        "tile_count",
        "tiles_so_far",
        expected_tiles.alias("expected_so_far"),
        (col("pages_so_far") / col("planned_pages")).alias("share_done"),
    )


def build_retry_report(listing_pages_df: DataFrame) -> DataFrame:
    """Count the pages that succeeded on the first attempt, after retries or never, per shop and run date."""
    fetch_order = struct("fetched_at", "fetch_id")
    fetches_df = listing_pages_df.select(
        *PAGE_KEY, fetch_order.alias("moment"), is_successful_fetch().alias("is_good")
    )
    pages_df = fetches_df.groupBy(*PAGE_KEY).agg(
        count("*").alias("fetches"),
        count_if(~col("is_good")).alias("failures"),
        F.min("moment").alias("first"),
        F.min(when(col("is_good"), col("moment"))).alias("first_good"),
    )
    first_attempt = col("first")
    first_success = col("first_good")
    recovery_seconds = seconds_between(
        first_attempt["fetched_at"], first_success["fetched_at"]
    ).cast("double")
    return pages_df.groupBy("source", "run_date").agg(
        F.sum("fetches").alias("fetch_count"),
        F.sum("failures").alias("failed_fetches"),
        count("*").alias("page_count"),
        count_if(first_success == first_attempt).alias("first_try_pages"),
        count_if(first_success > first_attempt).alias("recovered_pages"),
        count_if(first_success.isNull()).alias("lost_pages"),
        avg(when(first_success > first_attempt, recovery_seconds)).alias(
            "mean_recovery_seconds"
        ),
    )
