"""Jobs that load a folder of CSV snapshots, unify their prices and compute unit prices."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aislemeter.analytics import cleaning
from aislemeter.analytics.snapshots import (
    bad_records,
    current_files,
    good_records,
    read_records,
    without_good_texts,
)
from aislemeter.session import run_concurrently
from aislemeter.shops import RECORD_COLUMNS
from aislemeter.sources.scratch import materialize
from aislemeter.sources.snapshots import (
    is_selected_day,
    read_snapshot_chunks,
    write_daily_csv,
    write_snapshot_texts,
)
from aislemeter.sources.store import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UnifiedPrices:
    """The unified price table and a summary of its row counts and price statistics per day and shop."""

    rows: DataFrame
    summary: DataFrame


def restore_folder(writes_df: DataFrame, folder: str) -> None:
    """Restore the latest state of the files in the `snapshot_files` table to `folder`."""
    write_snapshot_texts(current_files(writes_df, evenly=False), folder)


def read_snapshots(
    spark: SparkSession,
    folder: str,
    days: Sequence[date] | None = None,
    columns: Sequence[str] = RECORD_COLUMNS,
) -> DataFrame:
    """Read the valid snapshot records in `folder` for the given `days` (all days by default)."""
    return good_records(
        read_records(read_snapshot_chunks(spark, folder, days), columns)
    )


def load_snapshots(
    spark: SparkSession, folder: str, output: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Load snapshots into the `snapshot_records` table and return it. Malformed records go to `bad_records`.

    Reloading a day overwrites it in both tables.
    """
    records_df = materialize(
        without_good_texts(read_records(read_snapshot_chunks(spark, folder, days))),
        "records",
    )
    partition_filter = is_selected_day(spark, folder, days)
    records_table = StoredTable(
        spark, f"{output}/snapshot_records", ["source", "snapshot_date"]
    )
    quarantine_table = StoredTable(
        spark, f"{output}/bad_records", ["source", "snapshot_date"]
    )
    run_concurrently(
        spark,
        lambda: records_table.replace(good_records(records_df), partition_filter),
        lambda: quarantine_table.replace(bad_records(records_df), partition_filter),
    )
    return records_table.read()


def write_unified_prices(
    records: DataFrame,
    output: str,
    days: Sequence[date] | None = None,
    shops: DataFrame | None = None,
) -> DataFrame:
    """Write the unified prices of snapshot `records` to the `unified_prices` CSV table and return them."""
    unified_df = materialize(cleaning.unified_prices(records, shops), "unified")
    write_daily_csv(unified_df, f"{output}/unified_prices", days)
    return unified_df


def write_prices_per_unit(
    records: DataFrame, output: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Write the unit prices of snapshot `records` to the `prices_per_unit` CSV table and return them."""
    unit_prices_df = materialize(cleaning.prices_per_unit(records), "per-unit")
    write_daily_csv(unit_prices_df, f"{output}/prices_per_unit", days)
    return unit_prices_df


def unify_prices(
    spark: SparkSession,
    folder: str,
    output: str,
    days: Sequence[date] | None = None,
    shops: DataFrame | None = None,
) -> UnifiedPrices:
    """Normalize the snapshots in `folder` into a single table of names and numeric prices.

    Row counts and price statistics per shop and day are logged and written to `price_summary`. `shops` provides the
    shop labels. A rerun overwrites the given `days`, or both tables in full if `days` is omitted.
    """
    records_df = read_snapshots(spark, folder, days, cleaning.PRICE_COLUMNS)
    unified_df = materialize(cleaning.unified_prices(records_df, shops), "unified")
    _, summary_df = run_concurrently(
        spark,
        lambda: write_daily_csv(unified_df, f"{output}/unified_prices", days),
        lambda: materialize(cleaning.price_summary(unified_df), "summary"),
    )
    write_daily_csv(summary_df, f"{output}/price_summary", days)
    # Safe to collect: the summary has at most four rows per day.
    for summary_row in sorted(
        summary_df.collect(),
        key=lambda row: (row.snapshot_date, row.is_total, row.source),
    ):
        log.info(
            "Unified prices: %s",
            ", ".join(
                f"{name}={value}" for name, value in summary_row.asDict().items()
            ),
        )
    return UnifiedPrices(unified_df, summary_df)


def compute_prices_per_unit(
    spark: SparkSession, folder: str, output: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Compute and write the price per gram or milliliter for every snapshot record in `folder`.

    Only the shop subfolders are read, so the output is never picked up as input, even if it is inside `folder`.
    """
    return write_prices_per_unit(
        read_snapshots(spark, folder, days, cleaning.PRICE_COLUMNS), output, days
    )
