"""Streaming jobs over incoming listing page fetches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    make_dt_interval,
    octet_length,
    struct,
    when,
    window,
)

from aislemeter.analytics.crawls import is_successful_fetch, materialize_fetches
from aislemeter.analytics.tiles import (
    get_valid_tiles,
    parse_tiles,
    get_rejected_tiles,
    find_unparseable_pages,
)
from aislemeter.functions.dates import epoch_seconds, seconds_between
from aislemeter.jobs.ingest import rejects_table
from aislemeter.operators.frames import union_by_name
from aislemeter.operators.skew import filter_latest_version, salted_join
from aislemeter.shops import CATEGORY_KEY, PAGE_KEY
from aislemeter.sources.scratch import materialize
from aislemeter.sources.store import StoredTable
from aislemeter.streaming.job import StreamJob, build_distinct_summary_job

BLOCKED_STATUSES = (403, 429)
# The scrapers' maximum retry backoff.
RETRY_PAUSE_SECONDS = 360


def _time_bucket(seconds: int) -> Column:
    return floor(epoch_seconds(col("fetched_at")) / seconds).cast("bigint")


def page_products(listing_pages: DataFrame, output: str) -> StreamJob:
    """Maintain the products from each page's latest successful fetch, and quarantine that fetch's rejected tiles.

    Each fetch also stores a marker row with a null tile_no, so a fetch with no products still supersedes earlier ones.
    """
    spark = listing_pages.sparkSession
    table = StoredTable(spark, f"{output}/page_products", ["source", "run_date"])
    quarantine = rejects_table(spark, output)
    product_cols = ["product_id", "product_name", "price"]
    version_cols = ["fetched_at", "fetch_id"]

    def merge_latest_fetches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return filter_latest_version(
            existing.unionByName(incoming), PAGE_KEY, version_cols, "tile_no"
        )

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        fetches = materialize_fetches(batch)
        pages = fetches.filter("is_good")
        tiles = parse_tiles(pages)
        rows = union_by_name(
            [
                get_valid_tiles(tiles).select(
                    *PAGE_KEY, *version_cols, "tile_no", *product_cols
                ),
                pages.select(*PAGE_KEY, *version_cols),
            ]
        )
        table.merge(materialize(rows, "products"), merge_latest_fetches, batch_id)

        rejects = get_rejected_tiles(tiles).union(find_unparseable_pages(fetches))
        existing_rejects = quarantine.current(like=rejects).join(
            fetches, list(PAGE_KEY), "left_semi"
        )
        retained_fetches = union_by_name(
            [
                table.read(touched_by=fetches).filter(col("tile_no").isNull()),
                find_unparseable_pages(fetches),
            ]
        )
        quarantine.exchange(
            existing_rejects,
            union_by_name([rejects, existing_rejects])
            .distinct()
            .join(retained_fetches, [*PAGE_KEY, "fetch_id"], "left_semi"),
            PAGE_KEY,
        )

    def read_result() -> DataFrame:
        return (
            table.read()
            .filter(col("tile_no").isNotNull())
            .select(*PAGE_KEY, "tile_no", "fetch_id", *product_cols)
        )

    return StreamJob(
        listing_pages.filter(is_successful_fetch()), output, add_batch, read_result
    )


def error_windows(
    listing_pages: DataFrame,
    output: str,
    length: str = "60 minutes",
    step: str = "15 minutes",
) -> StreamJob:
    """Maintain each shop's failed and blocked request counts over sliding windows.

    There are only about a hundred windows per shop per day, so they all fit in the state store.
    """
    table = StoredTable(
        listing_pages.sparkSession, f"{output}/error_windows", ["window_date"]
    )
    counts = listing_pages.groupBy("source", window("fetched_at", length, step)).agg(
        count("*").alias("fetch_count"),
        count_if(~is_successful_fetch()).alias("failed_count"),
        count_if(col("http_status").isin(*BLOCKED_STATUSES)).alias("blocked_count"),
    )
    windows = counts.select(
        "source",
        col("window.start").alias("window_start"),
        "fetch_count",
        "failed_count",
        "blocked_count",
        (col("failed_count") / col("fetch_count")).alias("failed_share"),
        col("window.start").cast("date").alias("window_date"),
    )

    def add_batch(updated_windows: DataFrame, _: int) -> None:
        table.upsert(
            materialize(updated_windows, "windows"), ["source", "window_start"]
        )

    return StreamJob(
        windows,
        output,
        add_batch,
        lambda: table.read().drop("window_date"),
        state_partitions=2,
    )


def _session_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge several sessions into one."""
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[
            F.sum(name).alias(name)
            for name in ("fetch_count", "failed_count", "html_bytes")
        ],
        F.max("ended_at").cast("date").alias("end_date"),
    ]


def _merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge `sessions` of the same category that overlap or are at most `gap_seconds` apart."""
    category_window = Window.partitionBy(*CATEGORY_KEY).orderBy(
        "started_at", "ended_at"
    )
    max_previous_end = F.max("ended_at").over(
        category_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_gap",
            seconds_between(max_previous_end, col("started_at")) > gap_seconds,
        )
        .withColumn("session", count_if("after_gap").over(category_window))
        .groupBy(*CATEGORY_KEY, "session")
        .agg(*_session_aggregates())
        .drop("session")
    )


def crawl_sessions(
    listing_pages: DataFrame, output: str, gap_seconds: int = RETRY_PAUSE_SECONDS
) -> StreamJob:
    """Sessionize each category's requests, ending a session after more than `gap_seconds` of inactivity.

    Requests in the same time bucket of `gap_seconds` always share a session, so each batch is pre-aggregated by bucket.
    This bounds the rows per category by time span rather than by request volume.
    """
    table = StoredTable(
        listing_pages.sparkSession, f"{output}/crawl_sessions", ["end_date"]
    )
    requests = listing_pages.select(
        *CATEGORY_KEY,
        _time_bucket(gap_seconds).alias("slot"),
        col("fetched_at").alias("started_at"),
        col("fetched_at").alias("ended_at"),
        lit(1).alias("fetch_count"),
        (~is_successful_fetch()).cast("int").alias("failed_count"),
        coalesce(octet_length("html"), lit(0)).alias("html_bytes"),
    )

    def merge_new_sessions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return _merge_sessions(existing.unionByName(incoming), gap_seconds)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        buckets = materialize(
            batch.groupBy(*CATEGORY_KEY, "slot")
            .agg(*_session_aggregates())
            .drop("slot"),
            "slots",
        )
        lookback_start = F.min("started_at") - make_dt_interval(secs=lit(gap_seconds))
        min_end_date = buckets.agg(lookback_start.cast("date")).first()[0]
        table.merge(
            buckets,
            merge_new_sessions,
            batch_id,
            covering=col("end_date") >= lit(min_end_date),
        )

    return StreamJob(requests, output, add_batch, lambda: table.read().drop("end_date"))


def _match_recoveries(fetches: DataFrame, within_seconds: int) -> DataFrame:
    """Match each failed fetch to the next successful fetch of the same page within `within_seconds`, if any.

    A match must fall in the failure's time bucket or the next one, so a page's fetches are only sorted per bucket.
    """
    page_time_key = [*PAGE_KEY, "fetched_at"]
    fetch_times = fetches.groupBy(*page_time_key).agg(
        F.min(when(col("is_good"), col("fetch_id"))).alias("good_id")
    )
    bucketed = fetch_times.withColumn("slots_back", explode(lit([0, 1])))
    bucketed = bucketed.withColumn(
        "slot", _time_bucket(within_seconds) - col("slots_back")
    )
    lookahead_window = (
        Window.partitionBy(*PAGE_KEY, "slot")
        .orderBy(desc("fetched_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_success = F.min(
        when(col("good_id").isNotNull(), struct("fetched_at", "good_id"))
    ).over(lookahead_window)
    is_within_limit = (
        seconds_between(col("fetched_at"), col("next.fetched_at")) <= within_seconds
    )
    recoveries = (
        bucketed.withColumn("next", next_success)
        .filter((col("slots_back") == 0) & is_within_limit)
        .select(
            *page_time_key,
            col("next.good_id").alias("recovered_by"),
            col("next.fetched_at").alias("recovered_at"),
        )
    )
    failures = salted_join(
        fetches.filter(~col("is_good")), recoveries, page_time_key, ["fetch_id"], "left"
    )
    return failures.select(
        "fetch_id", "source", "http_status", "recovered_by", "recovered_at", "run_date"
    )


def retry_recovery(
    listing_pages: DataFrame, output: str, within_seconds: int = RETRY_PAUSE_SECONDS
) -> StreamJob:
    """Match each failed request to its successful retry within `within_seconds`, regardless of arrival order."""
    fetches = listing_pages.select(
        "fetch_id",
        *PAGE_KEY,
        "http_status",
        "fetched_at",
        is_successful_fetch().alias("is_good"),
    )
    return build_distinct_summary_job(
        fetches,
        output,
        lambda distinct_fetches: _match_recoveries(distinct_fetches, within_seconds),
        "run_date",
    )
