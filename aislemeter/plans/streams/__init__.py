"""Queries that replay an input table through a streaming job and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from aislemeter.sources.scratch import create_scratch_folder
from aislemeter.streaming import fetches, logs, prices
from aislemeter.streaming.job import replay_shop_rows, replay_table
from aislemeter.streaming.metrics import BatchMetrics
from aislemeter.streaming.price_report import price_report
from aislemeter.streaming.silent_categories import silent_categories
from aislemeter.streaming.silent_runs import silent_runs


def _replay_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "listing_pages")


def _create_output_folder(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream")


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest listing pages into a product table as they arrive; a refetched page replaces its previous rows."""
    return fetches.page_products(
        _replay_listing_pages(spark, data_dir), _create_output_folder(spark)
    ).catch_up()


def stream_fetch_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per shop in one-hour windows sliding every 15 minutes, to detect outages and blocking early."""
    return fetches.error_windows(
        _replay_listing_pages(spark, data_dir), _create_output_folder(spark)
    ).catch_up()


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each category's crawl timing and volume in session windows with a six-minute inactivity gap."""
    return fetches.crawl_sessions(
        _replay_listing_pages(spark, data_dir), _create_output_folder(spark)
    ).catch_up()


def stream_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed fetch to a successful retry within six minutes. Unmatched failures need attention."""
    return (
        fetches.retry_recovery(
            _replay_listing_pages(spark, data_dir), _create_output_folder(spark)
        )
        .catch_up()
        .drop("run_date")
    )


def stream_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unify prices from snapshot files as they are written, and summarise them by file."""
    return prices.unified_snapshot_prices(
        replay_table(spark, data_dir, "snapshot_files"), _create_output_folder(spark)
    ).catch_up()


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest price per product. Late or duplicate loads never overwrite a newer price."""
    return prices.latest_prices(
        replay_shop_rows(spark, data_dir), _create_output_folder(spark)
    ).catch_up()


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price drops of 20% or more that remain valid after all corrections, for notifying shoppers."""
    return prices.price_drop_alerts(
        replay_shop_rows(spark, data_dir), _create_output_folder(spark)
    ).catch_up()


def stream_daily_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily report of price changes and new products. Late rows update their own day and the next."""
    return price_report(
        replay_shop_rows(spark, data_dir), _create_output_folder(spark)
    ).catch_up()


def stream_category_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts and price ranges per category and day, unaffected by duplicate deliveries."""
    return prices.category_day_stats(
        replay_shop_rows(spark, data_dir), _create_output_folder(spark)
    ).catch_up()


def stream_provider_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly record, warning, error and run counts per scraper as log lines arrive."""
    return (
        logs.provider_health(
            replay_table(spark, data_dir, "log_lines"), _create_output_folder(spark)
        )
        .catch_up()
        .drop("log_date")
    )


def stream_silent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unfinished scraper runs with no log output for 18 minutes, excluding those cleared by a late line."""
    return silent_runs(
        replay_table(spark, data_dir, "log_lines"), _create_output_folder(spark)
    ).catch_up()


def stream_silent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of over 36 hours in which a category had no load, even if its scraper logs nothing."""
    return silent_categories(
        replay_shop_rows(spark, data_dir), _create_output_folder(spark)
    ).catch_up()


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the latest-price stream and return its metrics: each input's row count, nulls per column and elapsed time."""
    output_dir = _create_output_folder(spark)
    metrics = BatchMetrics(spark, output_dir)
    observed_streams = {
        shop: metrics.watch(df, f"{shop}_rows")
        for shop, df in replay_shop_rows(spark, data_dir).items()
    }
    metrics.run(prices.latest_prices(observed_streams, output_dir), availableNow=True)
    return metrics.totals()
