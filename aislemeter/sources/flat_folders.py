"""I/O for CSV files in flat directories that are not partitioned by shop and day."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, regexp_extract, substring_index

from aislemeter.operators.frames import union_by_name
from aislemeter.sources import files
from aislemeter.sources.csv_files import CsvSizes, read_csv_files
from aislemeter.sources.texts import folder_name, write_texts

_FILE_PARTITION_COLUMNS = ("folder", "file")


def read_flat_folder(
    spark: SparkSession, path: str, pattern: str, sizes: CsvSizes = CsvSizes()
) -> DataFrame:
    """Read CSV chunks from a single file or a directory (non-recursively), filtering file names by the regex `pattern`.

    Adds a path-only placeholder row for each file and for the directory (with a trailing slash), so empty ones appear.
    """
    folder, file_names = path.rstrip("/"), files.list_file_names(spark, path)
    if files.is_folder(spark, path):
        files.require_readable_names(spark, folder)
    else:
        folder = folder.rpartition("/")[0] or "."
    paths = [f"{folder}/{name}" for name in file_names if re.fullmatch(pattern, name)]
    original_path = concat(lit(f"{folder}/"), substring_index("file_path", "/", -1))
    placeholders_df = spark.createDataFrame(
        [(entry_path,) for entry_path in (f"{folder}/", *paths)], "file_path string"
    )
    return union_by_name(
        [
            read_csv_files(spark, paths, sizes=sizes).withColumn(
                "file_path", original_path
            ),
            placeholders_df,
        ]
    )


def write_partitioned_files(files_df: DataFrame, folder: str) -> None:
    """Write the `content` of each distinct `file_path` to `folder=<directory>/file=<name>/`, plus a path manifest."""
    path_parts = {
        column: regexp_extract("file_path", r"(?s)\A(.*/)?(.*)", group)
        for group, column in enumerate(_FILE_PARTITION_COLUMNS, 1)
    }
    partitioned_df = files_df.withColumns(
        {column: folder_name(value) for column, value in path_parts.items()}
    )
    write_texts(partitioned_df, _FILE_PARTITION_COLUMNS, f"{folder}/files")
    partitioned_df.select(*_FILE_PARTITION_COLUMNS, "file_path").write.parquet(
        f"{folder}/paths"
    )


def read_partitioned_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV chunks from the files written by `write_partitioned_files`, restoring their original `file_path`."""
    partition_exprs = {
        column: regexp_extract("file_path", rf".*/{column}=([^/]+)/", 1)
        for column in _FILE_PARTITION_COLUMNS
    }
    paths = [
        f"{folder}/files/{name}"
        for name in files.children(spark, f"{folder}/files")
        if "=" in name
    ]
    chunks_df = read_csv_files(spark, paths)
    manifest_df = spark.read.parquet(f"{folder}/paths")
    return (
        chunks_df.withColumns(partition_exprs)
        .drop("file_path")
        .join(manifest_df, list(_FILE_PARTITION_COLUMNS))
        .select(*chunks_df.columns)
    )
