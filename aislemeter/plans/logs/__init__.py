"""Queries over the scraper logs."""

from pyspark.sql import DataFrame, SparkSession

from aislemeter.analytics import logs
from aislemeter.analytics.observations import build_observations
from aislemeter.analytics.quality import compute_snapshot_sizes
from aislemeter.jobs.logs import parse_logs
from aislemeter.sources.scratch import create_scratch_folder
from aislemeter.sources.tables import read_shop_rows, read_table


def _load_parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse_lines(read_table(spark, data_dir, "log_lines"))


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines into structured records, attaching tracebacks and other continuation lines.

    Orphan lines that belong to no record are quarantined.
    """
    return parse_logs(
        read_table(spark, data_dir, "log_lines"), create_scratch_folder(spark, "logs")
    )


def log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per scraper run with its timing, completion status and counts of saved rows and logged problems."""
    return logs.summarize_scraper_runs(
        logs.get_shop_log_records(_load_parsed_logs(spark, data_dir))
    )


def provider_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraper status per shop and log file, for a status dashboard."""
    return logs.provider_status(read_table(spark, data_dir, "log_lines"))


def log_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the exceptions behind logged errors and how widespread each is, to prioritise fixes."""
    return logs.summarize_error_causes(_load_parsed_logs(spark, data_dir))


def log_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loaded row counts with the saved counts in the logs, to detect missing or duplicated files."""
    snapshot_sizes_df = compute_snapshot_sizes(
        build_observations(read_shop_rows(spark, data_dir))
    )
    return logs.reconcile_row_counts(
        logs.get_shop_log_records(_load_parsed_logs(spark, data_dir)), snapshot_sizes_df
    )
