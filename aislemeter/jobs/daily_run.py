"""End-to-end daily pipeline: landed pages to CSV snapshots, then unified prices, unit prices and a summary."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bit_xor, col, count, when, xxhash64

from aislemeter.analytics.cleaning import PRICE_COLUMNS, describe_prices
from aislemeter.analytics.snapshots import good_records, read_records
from aislemeter.jobs.ingest import ingest, snapshot_folder
from aislemeter.jobs.snapshots import write_prices_per_unit, write_unified_prices
from aislemeter.operators.quantiles import value_counts
from aislemeter.session import run_concurrently
from aislemeter.sources import files
from aislemeter.sources.scratch import materialize
from aislemeter.sources.snapshots import SNAPSHOT_KEY, read_snapshot_chunks
from aislemeter.sources.store import StoredTable

log = logging.getLogger(__name__)

_RUN_KEY = ["source", "snapshot_date"]


def _compute_price_statistics(unified: DataFrame) -> DataFrame:
    stats = describe_prices(value_counts(unified, _RUN_KEY, "price"), _RUN_KEY)
    return stats.select(
        *_RUN_KEY,
        "row_count",
        "price_count",
        "mean_price",
        col("p50").alias("median_price"),
    )


def _compute_per_unit_statistics(priced: DataFrame) -> DataFrame:
    return priced.groupBy(*_RUN_KEY).agg(
        count("price_per_unit").alias("per_unit_count"),
        avg("price_per_unit").alias("mean_per_unit"),
    )


# Post-ingestion stages. Each has a function that writes its table from the snapshot records and one that summarizes it.
_STAGES = {
    "unified_prices": (write_unified_prices, _compute_price_statistics),
    "prices_per_unit": (write_prices_per_unit, _compute_per_unit_statistics),
}


def _compute_fingerprints(outcomes: DataFrame) -> dict[date, str]:
    """Compute a hash for each day that changes whenever the input snapshots of the downstream stages change."""
    digest = bit_xor(
        when(col("status") == "saved", xxhash64(*outcomes.columns)).otherwise(0)
    ).cast("string")
    return dict(sorted(outcomes.groupBy("run_date").agg(digest).collect()))


def run_daily_pipeline(
    listing_pages: DataFrame,
    categories: DataFrame,
    output: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Run every stage for the given `days` (all by default) and return one summary row per shop and day.

    Downstream stages read only the snapshots of saved crawls and ignore anything else in the folder. For each day, a
    completed stage writes its statistics and a marker file with the snapshot fingerprint to `stages/`. Reruns skip
    that stage and day as long as the fingerprint is unchanged.
    """
    spark = listing_pages.sparkSession
    outcomes = ingest(listing_pages, output, categories, days=days)
    saved = outcomes.filter(col("status") == "saved").withColumnRenamed(
        "run_date", "snapshot_date"
    )
    fingerprints = _compute_fingerprints(outcomes)
    stats_tables = {
        name: StoredTable(spark, f"{output}/stages/{name}", ["snapshot_date"])
        for name in _STAGES
    }

    def get_marker_path(name: str, day: date) -> str:
        return f"{stats_tables[name].path}/_finished_days/{day}"

    pending_days = {
        name: [
            day
            for day, digest in fingerprints.items()
            if files.read_marker_file(spark, get_marker_path(name, day)) != digest
        ]
        for name in _STAGES
    }

    def run_stage(name: str, records: DataFrame) -> None:
        write, summarize = _STAGES[name]
        is_pending = col("snapshot_date").isin(pending_days[name])
        stats_tables[name].replace(
            summarize(write(records.filter(is_pending), output, pending_days[name])),
            is_pending,
        )
        for day in pending_days[name]:
            files.write_note(spark, get_marker_path(name, day), fingerprints[day])

    if pending_stages := [
        name
        for name in _STAGES
        if pending_days[name] or not stats_tables[name].exists()
    ]:
        log.info("Running the stages %s", ", ".join(pending_stages))
        runs = read_snapshot_chunks(
            spark, snapshot_folder(output), sorted(set().union(*pending_days.values()))
        )
        records = good_records(
            read_records(
                runs.join(saved, list(SNAPSHOT_KEY), "left_semi"), PRICE_COLUMNS
            )
        )
        records = materialize(records.select(*_RUN_KEY, *PRICE_COLUMNS), "records")
        run_concurrently(
            spark, *[partial(run_stage, name, records) for name in pending_stages]
        )

    price_stats, per_unit_stats = (table.read() for table in stats_tables.values())
    runs = saved.groupBy(*_RUN_KEY).agg(count("*").alias("category_count"))
    return (
        runs.join(price_stats, _RUN_KEY)
        .join(per_unit_stats, _RUN_KEY)
        .withColumnRenamed("snapshot_date", "run_date")
    )
