"""Compute unit prices for CSV files in a flat folder that is not partitioned by shop and day."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat,
    lit,
    regexp_extract,
    size,
)

from aislemeter.analytics.cleaning import prices_per_unit
from aislemeter.analytics.snapshots import (
    bad_records,
    good_records,
    read_loose_records,
    with_missing_columns,
    without_good_texts,
)
from aislemeter.session import run_concurrently
from aislemeter.sources.flat_folders import read_flat_folder
from aislemeter.sources.scratch import materialize
from aislemeter.sources.snapshots import CSV_OPTIONS
from aislemeter.sources.texts import folder_name, replacing_writer

log = logging.getLogger(__name__)

# Matches all CSV files except hidden files and the combined output that legacy tools write next to their inputs.
INPUT_FILE_PATTERN = r"(?!\.|processed_all_products\.csv$)[^/]*\.csv"


@dataclass(frozen=True)
class PricedFiles:
    """Records with unit prices, and a `report` with the path and problem of each rejected file or folder without inputs."""

    rows: DataFrame
    report: DataFrame


def _table_path(output: str) -> str:
    return f"{output.rstrip('/')}/folder_prices"


def price_files(chunks: DataFrame, output: str) -> PricedFiles:
    """Compute prices per gram or millilitre for the records of the input files in `chunks`.

    Writes one CSV table per folder to `folder_prices`, malformed records with their file path to `folder_bad_records`
    and the report to `folder_report`. Files missing a name or price column are rejected. A rerun overwrites all three.
    """
    spark = chunks.sparkSession
    path = col("file_path")
    folder = regexp_extract(path, r"(?s)\A(.*)/", 1)
    is_input = path.rlike(rf"(?:\A|/){INPUT_FILE_PATTERN}\z")
    headers = chunks.groupBy(path).agg(F.max("header").alias("header"))
    is_rejected = size("missing_columns") > 0
    rejected = with_missing_columns(headers.filter(is_input)).filter(is_rejected)
    rejected = rejected.select(
        path, concat(lit("no "), array_join("missing_columns", " or "))
    )
    folders = headers.groupBy(folder.alias("path")).agg(
        bool_or(is_input).alias("has_input")
    )
    report = (
        folders.filter(~col("has_input"))
        .select("path", lit("no inputs").alias("problem"))
        .union(rejected)
    )

    accepted = (
        with_missing_columns(chunks.filter(is_input))
        .filter(~is_rejected)
        .drop("missing_columns")
    )
    # Derive the folder name before splitting files into records, so it is computed per file rather than per record.
    parsed = without_good_texts(
        read_loose_records(accepted.withColumn("folder", folder_name(folder)))
    )
    records, report = run_concurrently(
        spark,
        lambda: materialize(parsed, "records"),
        lambda: materialize(report, "report"),
    )
    unit_prices = materialize(
        prices_per_unit(good_records(records), ["file_path", "folder"]), "per-unit"
    )
    rebalanced = unit_prices.hint("rebalance", "folder")
    run_concurrently(
        spark,
        lambda: replacing_writer(rebalanced, ["folder"], whole=True)
        .options(**CSV_OPTIONS)
        .csv(_table_path(output)),
        lambda: bad_records(records)
        .drop("folder")
        .write.mode("overwrite")
        .parquet(f"{output}/folder_bad_records"),
        lambda: report.write.mode("overwrite").parquet(f"{output}/folder_report"),
    )
    for problem, count, example in (
        report.groupBy("problem").agg(F.count("*"), F.min("path")).collect()
    ):
        log.info("Not priced for having %s: %d, such as %s", problem, count, example)
    return PricedFiles(unit_prices.drop("folder"), report)


def price_flat_folder(spark: SparkSession, path: str, output: str) -> PricedFiles:
    """Run `price_files` on a file or folder. Folders are not read recursively, so `output` may be the input folder."""
    if f"{path}/".startswith(f"{_table_path(output)}/"):
        raise ValueError(f"{path} is this job's own output.")
    return price_files(read_flat_folder(spark, path, INPUT_FILE_PATTERN), output)
