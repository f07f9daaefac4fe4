"""Queries over the landed listing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length

from aislemeter.analytics import crawls, tiles
from aislemeter.jobs.daily_run import run_daily_pipeline
from aislemeter.jobs.records import write_records
from aislemeter.jobs.stores import PageArchive
from aislemeter.operators.frames import equal_frequency_ranges, union_by_name
from aislemeter.session import run_concurrently
from aislemeter.shops import PAGE_KEY, SHOP_A, SHOP_B, SHOP_C
from aislemeter.sources.scratch import materialize, create_scratch_folder
from aislemeter.sources.specs import load_spec
from aislemeter.sources.tables import read_table
from aislemeter.sql import listing_tiles

_TILE_KEY = ("category", "run_date", "page_no", "tile_no")


def _read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def _load_accepted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawls.get_accepted_pages(
        crawls.materialize_fetches(
            _read_listing_pages(spark, data_dir), with_tiles=False
        )
    )


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline from listing pages through snapshots to the two cleaned price tables.

    Returns counts per shop and day, read back from the output files to verify that no rows were lost.
    """
    categories = read_table(spark, data_dir, "crawl_categories")
    return run_daily_pipeline(
        _read_listing_pages(spark, data_dir),
        categories,
        create_scratch_folder(spark, "daily-run"),
    )


def page_archive(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Archive the HTML of each page's latest successful fetch, so that it can be reparsed without refetching.

    The archive is populated in several batches. Returns the archived fetch's metadata for each page.
    """
    archive = PageArchive(spark, create_scratch_folder(spark, "archive"))
    pages = _read_listing_pages(spark, data_dir)
    for batch_filter in equal_frequency_ranges(pages, "fetch_id", batches):
        archive.add(pages.filter(batch_filter))
    html_bytes = octet_length("html").cast("bigint").alias("html_bytes")
    return archive.read().select(
        *PAGE_KEY, "fetch_id", "fetched_at", "page_size", html_bytes
    )


def crawl_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crawl's page count from the total reported by the shop or the observed end of pagination.

    This is the baseline for the crawl plan, the stop rules and missing-page detection.
    """
    return crawls.compute_crawl_extents(
        crawls.parse_fetches_for_extents(_read_listing_pages(spark, data_dir))
    ).drop("first_absent")


def accepted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages included in each daily snapshot.

    Excludes surplus pages and pages after a gap that would have stopped the scraper.
    """
    return _load_accepted_pages(spark, data_dir).select(
        *PAGE_KEY, "fetch_id", "fetched_at", "tile_count"
    )


def crawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset and URL of every planned page, as input for a fetcher."""
    fetches = crawls.parse_fetches_for_extents(_read_listing_pages(spark, data_dir))
    return crawls.crawl_plan(fetches, read_table(spark, data_dir, "shops"))


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch backlog: planned pages with no successful fetch, and the outcome of their last attempt."""
    return crawls.find_missing_pages(
        materialize(
            crawls.parse_fetches_for_extents(_read_listing_pages(spark, data_dir)),
            "fetches",
        )
    )


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of tiles and pages for each crawl, to show where it fell short of its plan."""
    return crawls.compute_crawl_progress(_load_accepted_pages(spark, data_dir))


def extract_records_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links from all web pages and offers from all listing pages using declarative specs.

    Specs let a new shop or site be ingested without code changes. Returns both the stored and the rejected records.
    """
    output_dir = create_scratch_folder(spark, "records")

    def extract_with_spec(spec_name: str, pages: DataFrame) -> DataFrame:
        records = write_records(
            pages.select("page_id", "html"), load_spec(spec_name), output_dir
        )
        return union_by_name([records.kept, records.rejected]).withColumn(
            "spec", lit(spec_name)
        )

    record_dfs = run_concurrently(
        spark,
        lambda: extract_with_spec("links", read_table(spark, data_dir, "pages")),
        lambda: extract_with_spec(
            "offers",
            _read_listing_pages(spark, data_dir).withColumnRenamed(
                "fetch_id", "page_id"
            ),
        ),
    )
    return union_by_name(record_dfs).select(
        "spec", "page_id", "record_no", "ref", "name", "price", "note", "failed_field"
    )


def listing_tiles_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tiles of every response, as exposed to SQL callers, to trace a price back to its source fetch.

    Unlike the snapshots, this keeps superseded fetches, surplus pages and rejected tiles.
    """
    return listing_tiles(_read_listing_pages(spark, data_dir))


def markup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fill rate of each monitored tile field per crawl. A drop to zero suggests a site redesign."""
    return tiles.markup_drift(
        crawls.parse_fetches(_read_listing_pages(spark, data_dir))
    )


def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each shop's daily pages fetched on the first attempt, after retries or never, to assess the retry policy."""
    return crawls.build_retry_report(_read_listing_pages(spark, data_dir))
