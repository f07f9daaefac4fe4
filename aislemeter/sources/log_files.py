"""Read scraper log files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from aislemeter.operators.running import running_sums


def read_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Recursively read all files under `log_dir` into the `log_lines` schema, one row per line.

    Large files are read in multiple splits, so lines are numbered within each split and then offset by the line
    count of the preceding splits.
    """
    lines_df = spark.read.text(log_dir, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("log_file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    numbered_df = running_sums(
        lines_df, ["log_file"], ["read_order"], col("split_start"), line_no=lit(1)
    )
    return numbered_df.select("log_file", col("line_no").cast("int"), "line_text")
