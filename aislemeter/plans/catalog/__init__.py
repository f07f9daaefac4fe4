"""Queries about the loaded rows, their quality and the assortment that they show."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aislemeter.analytics import catalog, nutrition, quality, sketches, tiles
from aislemeter.analytics import observations as observed
from aislemeter.analytics.observations import daily_prices, get_valid_observations
from aislemeter.jobs.listings import PriceListings
from aislemeter.jobs.reports import export_catalog
from aislemeter.jobs.stores import (
    Catalog,
    SnapshotStore,
    store_observations,
    store_product_sketches,
)
from aislemeter.shops import CATEGORY_KEY, SHOP_A, SHOP_C
from aislemeter.sources.scratch import materialize, create_scratch_folder
from aislemeter.sources.tables import (
    split_into_load_batches,
    read_shop_rows,
    read_table,
)


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return observed.build_observations(read_shop_rows(spark, data_dir))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all shops' loaded rows and store them in one schema, which every price report builds on.

    Returns the stored rows together with the quarantined ones, which have a `problem`.
    """
    return store_observations(
        _read_observations(spark, data_dir),
        create_scratch_folder(spark, "observations"),
    )


def snapshot_store_replace(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Store each category's day once, however often it was loaded: the latest load wins.

    The store is filled in several batches. Returns for each snapshot the rows kept and the rows replaced.
    """
    store = SnapshotStore(spark, create_scratch_folder(spark, "snapshot-store"))
    for batch in split_into_load_batches(read_shop_rows(spark, data_dir), batches):
        store.add(observed.build_observations(batch))
    return store.summary()


def current_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry the latest known price of every product forward with the freshly ingested pages.

    Returns the whole catalogue, with what the update did to each product.
    """
    stored = Catalog(spark, create_scratch_folder(spark, "catalog"))
    stored.start_from(daily_prices(read_shop_rows(spark, data_dir), details=()))
    stored.upsert(
        tiles.get_valid_tiles(
            tiles.parse_accepted_tiles(read_table(spark, data_dir, "listing_pages"))
        )
    )
    return stored.read()


def product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """shop_c's labels as one row each, since its rows hold them as the text of a list, which can't be queried."""
    return catalog.product_labels(read_table(spark, data_dir, "shop_c_rows"))


def product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The absolute addresses of every product's page and the one in use now, for fetching product details."""
    return catalog.get_product_links(
        read_shop_rows(spark, data_dir), read_table(spark, data_dir, "shops")
    )


def product_catalog_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all that is known of each product as one line of JSON, for readers who don't want to join tables.

    Returns the records as read back from the export.
    """
    rows = read_shop_rows(spark, data_dir)
    details = nutrition.parse_item_details(read_table(spark, data_dir, "product_pages"))
    links = product_links(spark, data_dir)
    labels = catalog.collect_label_names(rows[SHOP_C])
    records = catalog.build_product_records(
        daily_prices(rows, ["category", "product_name", "brand"]),
        links,
        labels,
        details,
    )
    return export_catalog(records, output or create_scratch_folder(spark, "export"))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and price ranges for each branch of the category trees of shop_a and shop_c, for drilling down."""
    return catalog.category_rollup(read_shop_rows(spark, data_dir, [SHOP_A, SHOP_C]))


def cheapest_first_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily price's position and page if its category were listed by rising price, as a shop would show it."""
    daily = daily_prices(read_shop_rows(spark, data_dir), ["category"])
    return catalog.paginate_by_price(
        daily, read_table(spark, data_dir, "crawl_categories")
    )


def requested_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page that the scrapers have asked for by start and size, served from its category's latest stored listing.

    The listings are stored cheapest first with a sparse index, so a page reads only its own files, however deep it is.
    """
    listings = PriceListings(spark, create_scratch_folder(spark, "listings"))
    listings.write(daily_prices(read_shop_rows(spark, data_dir), ["category"]))
    page_no = col("page_no").cast("bigint")
    page_size = col("page_size")
    asked = read_table(spark, data_dir, "listing_pages").filter(
        (page_no > 0) & (page_size > 0)
    )
    requests = asked.select(
        *CATEGORY_KEY, ((page_no - 1) * page_size).alias("start_offset"), page_size
    ).distinct()
    latest = (
        listings.index.read()
        .groupBy(*CATEGORY_KEY)
        .agg(F.max("price_date").alias("price_date"))
    )
    return listings.pages(
        materialize(requests.join(latest, list(CATEGORY_KEY)), "requests")
    )


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each shop started, resumed or stopped selling since its previous snapshot."""
    rows = read_shop_rows(spark, data_dir)
    return catalog.assortment_changes(
        daily_prices(rows, ["category"]), get_valid_observations(rows)
    )


def availability_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely stock-outs: a product went missing and came back, while the rest of its category was still being seen."""
    rows = read_shop_rows(spark, data_dir)
    return catalog.find_availability_gaps(
        daily_prices(rows, ["category"]), get_valid_observations(rows)
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of nulls in every column of each day's loads, to notice a scraper that has lost a field."""
    return quality.profile_load_nulls(read_shop_rows(spark, data_dir))


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each shop's rows are loaded, which tells how long a day's figures may still change."""
    return quality.compute_load_delays(_read_observations(spark, data_dir))


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each configured category's daily row count against its past week, to catch lost, partial and doubled loads."""
    sizes = materialize(
        quality.compute_snapshot_sizes(_read_observations(spark, data_dir)), "sizes"
    )
    return quality.check_snapshot_completeness(
        sizes, read_table(spark, data_dir, "crawl_categories")
    )


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why a product has several rows on one day, so that real price conflicts stand out from harmless copies."""
    return quality.find_duplicate_listings(
        get_valid_observations(read_shop_rows(spark, data_dir))
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty daily prices per category for a person to verify. The draw is random, yet the same on every run."""
    return quality.audit_sample(
        daily_prices(read_shop_rows(spark, data_dir), ["category"])
    )


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated assortment sizes over 1, 7 and 28 days, from stored sketches instead of a scan per window."""
    valid = get_valid_observations(read_shop_rows(spark, data_dir))
    return sketches.estimate_active_products(
        store_product_sketches(valid, create_scratch_folder(spark, "sketches"))
    )
