"""Queries over the CSV snapshot files, and over the raw price and pack size strings in the loaded rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislemeter.analytics import cleaning, quality
from aislemeter.jobs import snapshots as jobs
from aislemeter.jobs.flat_folders import price_files
from aislemeter.shops import SHOP_A, SHOP_B
from aislemeter.sources.flat_folders import (
    write_partitioned_files,
    read_partitioned_files,
)
from aislemeter.sources.scratch import create_scratch_folder
from aislemeter.sources.tables import read_shop_rows, read_table


def _read_snapshot_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_files")


def _restore_snapshot_folder(spark: SparkSession, data_dir: str) -> str:
    snapshot_dir = create_scratch_folder(spark, "snapshots")
    jobs.restore_folder(_read_snapshot_writes(spark, data_dir), snapshot_dir)
    return snapshot_dir


def snapshot_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV snapshots into a Parquet table, so downstream jobs don't have to handle headers and quoting.

    Returns the id, name and raw price strings of every valid record. Invalid records are quarantined.
    """
    return jobs.load_snapshots(
        spark,
        _restore_snapshot_folder(spark, data_dir),
        create_scratch_folder(spark, "load"),
    ).select(
        "source",
        "snapshot_date",
        "category",
        "product_id",
        "product_name",
        col("product_price").alias("price_text"),
        col("price_per_unit").alias("unit_price_text"),
    )


def unify_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise all shops' snapshots to name, numeric price and shop label, and write them as one CSV table.

    Every valid record produces a row, even if its price can't be parsed.
    """
    shops_df = read_table(spark, data_dir, "shops")
    return jobs.unify_prices(
        spark,
        _restore_snapshot_folder(spark, data_dir),
        create_scratch_folder(spark, "unify"),
        shops=shops_df,
    ).rows


def compute_price_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide every snapshot record's shelf price by its pack size, so that different packs can be compared.

    The result is also written as one CSV table.
    """
    return jobs.compute_prices_per_unit(
        spark,
        _restore_snapshot_folder(spark, data_dir),
        create_scratch_folder(spark, "per-unit"),
    )


def price_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct price string with its parsed value. Nulls indicate unsupported formats."""
    return cleaning.profile_price_texts(
        read_shop_rows(spark, data_dir, [SHOP_A, SHOP_B])
    )


def pack_size_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pack size from each distinct product name, in its original unit."""
    return cleaning.extract_stated_pack_sizes(read_shop_rows(spark, data_dir))


def pack_size_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each distinct product name's pack size in grams, millilitres or pieces, as used for unit prices."""
    return cleaning.extract_standard_pack_sizes(read_shop_rows(spark, data_dir))


def pack_size_misreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product names whose unit prices are missing or wrong because the pack size is parsed incorrectly."""
    return cleaning.find_pack_size_mismatches(read_shop_rows(spark, data_dir))
