"""Read and write daily CSV snapshots, one per shop, day and category.

Two layouts can be read: the scrapers' `<shop>/<yyyyMMdd>/<name>.csv` and the partitioned layout written by Spark,
`shop=<shop>/day=<yyyyMMdd>/name=<name>/`. In the latter, a large category can span several files, and a partition
becomes visible only once it is fully written. When the category cannot be derived from the folder name, it is looked
up in the `_names` registry table next to the shop folders.
"""

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    row_number,
    struct,
    to_csv,
    when,
)

from aislemeter.functions.dates import format_compact_date, parse_compact_date
from aislemeter.operators.frames import (
    require_columns,
    union_by_name,
    with_columns_evaluated_once,
)
from aislemeter.session import run_concurrently, get_shuffle_partitions
from aislemeter.shops import SHOP_B, SHOP_C, SHOPS, SNAPSHOT_COLUMNS
from aislemeter.sources import files
from aislemeter.sources.csv_files import CsvSizes, read_csv_files
from aislemeter.sources.small_files import write_new_files
from aislemeter.sources.texts import (
    decode_name,
    digest_name,
    encode_name,
    fits_a_folder,
    folder_name,
    refused_files,
    replacing_writer,
    write_texts,
)

log = logging.getLogger(__name__)

LOCATION_COLUMNS = ("shop", "day", "name")
SNAPSHOT_KEY = ("source", "snapshot_date", "category")
# Escape quotes by doubling them instead of with a backslash, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SHOP_PATTERN = "|".join(SHOPS)
SCRAPER_PATH_PATTERN = rf"({_SHOP_PATTERN})/([0-9]{{8}})/([^/]+)\.csv\z"
_SPARK_PATH_PATTERN = (
    rf"shop=({_SHOP_PATTERN})/day=([0-9]{{8}})/name=([^/]+)/part-[^/]+\z"
)
_NAMES_SCHEMA = "source string, snapshot_date date, category string, name string"


def parse_location(path: Column, pattern: str) -> dict[str, Column]:
    """Extract shop, day and name from `path` using the three capture groups of `pattern`."""
    return {
        column: regexp_extract(path, pattern, group)
        for group, column in enumerate(LOCATION_COLUMNS, 1)
    }


def with_snapshot_key(df: DataFrame) -> DataFrame:
    """Derive source, snapshot_date and category from shop, day and name. All are null if day is not a valid date."""
    shop, day, name = map(col, LOCATION_COLUMNS)
    snapshot_date = parse_compact_date(day)
    suffix = concat(lit("_"), day)
    has_day_suffix = (shop == SHOP_C) & name.endswith(suffix)
    category = when(
        has_day_suffix, left(name, length(name) - length(suffix))
    ).otherwise(name)
    is_valid = snapshot_date.isNotNull()
    return df.withColumns(
        {
            "source": when(is_valid, shop),
            "snapshot_date": snapshot_date,
            "category": when(is_valid, category),
        }
    )


def _get_registered_days(spark: SparkSession, folder: str) -> set[str]:
    return {
        name.removeprefix("day=")
        for name in files.children(spark, f"{folder}/_names")
        if "=" in name
    }


def _read_name_registry(
    spark: SparkSession, folder: str, days: Iterable[str]
) -> DataFrame:
    """Read the `_names` registry entries for the given days."""
    paths = [
        f"{folder}/_names/day={day}"
        for day in sorted(_get_registered_days(spark, folder).intersection(days))
    ]
    registry = spark.read.schema(_NAMES_SCHEMA).parquet(*paths)
    return registry if paths else registry.limit(0)


def _register_names(names: DataFrame, folder: str) -> None:
    entries = names.select(
        *SNAPSHOT_KEY, "name", format_compact_date(col("snapshot_date")).alias("day")
    )
    entries.hint("rebalance", "day").write.partitionBy("day").mode("append").parquet(
        f"{folder}/_names"
    )


def _default_snapshot_name() -> Column:
    """Build the default name from the category: shop_b replaces spaces with underscores and shop_c appends the day."""
    source = col("source")
    category = col("category")
    day = format_compact_date(col("snapshot_date"))
    stem = when(source == SHOP_B, replace(category, lit(" "), lit("_"))).otherwise(
        category
    )
    return concat_ws("_", stem, when(source == SHOP_C, day))


def _needs_registration() -> Column:
    return (col("source") == SHOP_B) & _default_snapshot_name().contains(
        "_"
    ) | ~fits_a_folder(_default_snapshot_name())


def _compact(days: Iterable[date]) -> set[str]:
    return {day.isoformat().replace("-", "") for day in days}


def assign_folder_names(
    snapshots: DataFrame, folder: str, days: Sequence[date]
) -> None:
    """Register a folder name for each unregistered snapshot of `days` that needs one. `snapshots` must be distinct.

    A snapshot uses its default name unless that is too long or collides with another category on the same day (such
    as 'a b' and 'a_b'), in which case it gets a digest. Registered names are never reassigned.
    """
    registry = _read_name_registry(snapshots.sparkSession, folder, _compact(days))
    new_df = (
        snapshots.select(*SNAPSHOT_KEY)
        .filter(_needs_registration())
        .join(registry, list(SNAPSHOT_KEY), "left_anti")
    )
    default_name = col("usual")
    name = col("name")
    category = col("category")
    window = Window.partitionBy("source", "snapshot_date", default_name).orderBy(
        name.isNull(), category != default_name, category
    )
    ranked_df = (
        union_by_name([registry, new_df])
        .withColumn("usual", _default_snapshot_name())
        .withColumn("place", row_number().over(window))
    )
    assigned_name = when(
        (col("place") == 1) & fits_a_folder(default_name), encode_name(default_name)
    ).otherwise(digest_name(category))
    _register_names(
        ranked_df.filter(name.isNull()).withColumn("name", assigned_name), folder
    )


def with_location(snapshots: DataFrame, folder: str, days: Sequence[date]) -> DataFrame:
    """Add the shop, day and name partition columns. The name is null if it still needs to be registered."""
    joined_df = snapshots.join(
        _read_name_registry(snapshots.sparkSession, folder, _compact(days)),
        list(SNAPSHOT_KEY),
        "left",
    )
    name = coalesce(
        "name", when(~_needs_registration(), encode_name(_default_snapshot_name()))
    )
    day = format_compact_date(col("snapshot_date"))
    return joined_df.withColumns({"shop": col("source"), "day": day, "name": name})


def write_snapshots(
    df: DataFrame,
    shop: str,
    folder: str,
    split_key: Column,
    sort_cols: Sequence[str],
    observe: Callable[[DataFrame], DataFrame] = lambda df: df,
    days: Sequence[date] | None = None,
) -> None:
    """Write one shop's rows as CSV, overwriting only the day and category partitions present in `df`.

    `df` must have the location columns and the shop's snapshot columns. Each category is distributed across tasks by
    `split_key` and sorted by `sort_cols`. `observe` is applied after the shuffle, in the write stage. Passing all the
    `days` that `df` may contain makes the first write of those days to a mounted disk much faster.
    """
    header = SNAPSHOT_COLUMNS[shop]
    require_columns(df, [*LOCATION_COLUMNS, *header.values()], f"The rows of {shop}")
    output_df = (
        observe(
            df.repartition(
                get_shuffle_partitions(df.sparkSession), *LOCATION_COLUMNS, split_key
            )
        )
        .sortWithinPartitions(*LOCATION_COLUMNS, *sort_cols)
        .select(
            *LOCATION_COLUMNS,
            *[col(column).alias(csv_name) for csv_name, column in header.items()],
        )
    )
    local_root = files.get_local_path(df.sparkSession, folder)
    if (
        local_root
        and days
        and not list_day_folders(df.sparkSession, folder, [shop], days)
    ):
        record = to_csv(struct(*header), CSV_OPTIONS)
        write_new_files(
            output_df,
            LOCATION_COLUMNS,
            record,
            local_root,
            ".csv",
            ",".join(header) + "\n",
        )
    else:
        replacing_writer(output_df, LOCATION_COLUMNS).options(**CSV_OPTIONS).csv(folder)


def check_shop_folder_writable(spark: SparkSession, shop: str, folder: str) -> None:
    """Raise if the snapshot folder of `shop` is not writable."""
    with files.folder_until_done(spark, f"{folder}/shop={shop}/_probe") as probe_folder:
        files.write_note(spark, f"{probe_folder}/note")


def archive_snapshots(
    snapshots: DataFrame, folder: str, archive_folder: str
) -> list[tuple[Row, Exception]]:
    """Move the `snapshots` that exist in `folder` to `archive_folder` for permanent retention.

    `snapshots` must have the location columns. Each snapshot requires its own file system call.
    Returns the snapshots that could not be moved, with their errors.
    """
    spark, failures = snapshots.sparkSession, []
    path = format_string("shop=%s/day=%s/name=%s", *LOCATION_COLUMNS).alias("path")
    for snapshot in (
        snapshots.dropna(subset=["name"]).select(*SNAPSHOT_KEY, path).toLocalIterator()
    ):
        try:
            if files.exists(spark, f"{folder}/{snapshot.path}"):
                files.move(
                    spark,
                    f"{folder}/{snapshot.path}",
                    f"{archive_folder}/{snapshot.path}",
                )
        except Exception as error:
            failures.append((snapshot, error))
    return failures


def write_snapshot_texts(df: DataFrame, folder: str) -> None:
    """Write each row's `content` as a complete snapshot. Expects the output of `with_snapshot_key`."""
    name = col("name")

    def register_invalid_folder_names() -> None:
        if not (invalid_df := df.filter(~fits_a_folder(name))).isEmpty():
            _register_names(invalid_df.withColumn("name", folder_name(name)), folder)

    output_df = df.withColumn("name", folder_name(name))
    run_concurrently(
        df.sparkSession,
        register_invalid_folder_names,
        lambda: write_texts(output_df, LOCATION_COLUMNS, folder),
    )


def list_day_folders(
    spark: SparkSession, folder: str, shops: Sequence[str], days: Sequence[date] | None
) -> list[str]:
    """List the day folders in either layout for the given `shops` and `days` (all days if None)."""
    selected_days = None if days is None else _compact(days)
    return [
        f"{folder}/{shop}/{day}"
        for shop in files.children(spark, folder)
        if shop.removeprefix("shop=") in shops
        for day in files.children(spark, f"{folder}/{shop}")
        if (day_value := day.removeprefix("day=")).isdigit()
        and (selected_days is None or day_value in selected_days)
    ]


def _parse_folder_days(folders: Iterable[str]) -> set[str]:
    return {re.split("[/=]", path)[-1] for path in folders}


def is_selected_day(
    spark: SparkSession, folder: str, days: Sequence[date] | None
) -> Column:
    """Build a snapshot_date filter for `days` or, if None, for every day with a folder, even if its files are empty."""
    if days is not None:
        return col("snapshot_date").isin(list(days))
    existing_days = _parse_folder_days(list_day_folders(spark, folder, SHOPS, None))
    return format_compact_date(col("snapshot_date")).isin(sorted(existing_days))


def read_snapshot_chunks(
    spark: SparkSession,
    folder: str,
    days: Sequence[date] | None = None,
    shops: Sequence[str] = SHOPS,
    sizes: CsvSizes = CsvSizes(),
) -> DataFrame:
    """Read snapshot files as chunks of records, each with its file_path, source, snapshot_date and category.

    Only the folders of the requested shops and days are listed. Shops or days without files produce no rows. Hidden
    files (names starting with '.') are ignored.
    """
    folders = list_day_folders(spark, folder, shops, days)
    underscore_files = []
    if not folders and days != []:
        log.warning("%s has no sub-folder for the wanted shops and days.", folder)
    for day_folder in folders:
        if day_folder.rpartition("/")[2].isdigit():
            files.require_readable_names(spark, day_folder)
            underscore_files += refused_files(spark, day_folder, "*.csv")
    path = col("file_path")
    scraper_parts = parse_location(path, f"/{SCRAPER_PATH_PATTERN}")
    spark_parts = parse_location(path, f"/{_SPARK_PATH_PATTERN}")
    # A path matches at most one layout; the other pattern yields empty strings.
    location = {
        column: concat(scraper_parts[column], decode_name(spark_parts[column]))
        for column in LOCATION_COLUMNS
    }
    chunks = read_csv_files(spark, folders + underscore_files, "{*.csv,part-*}", sizes)
    keyed_df = with_snapshot_key(
        with_columns_evaluated_once(chunks, **location)
    ).filter(col("snapshot_date").isNotNull())

    registry = (
        _read_name_registry(spark, folder, _parse_folder_days(folders))
        .distinct()
        .withColumnRenamed("category", "listed")
    )
    joined_df = keyed_df.withColumn("name", spark_parts["name"]).join(
        registry, ["source", "snapshot_date", "name"], "left"
    )
    return joined_df.select(
        *chunks.columns,
        "source",
        "snapshot_date",
        coalesce("listed", "category").alias("category"),
    )


def write_daily_csv(df: DataFrame, path: str, days: Sequence[date] | None) -> None:
    """Write `df` as CSV with one partition per snapshot_date, overwriting the given `days` (all days if None)."""
    spark = df.sparkSession
    existing_days = {
        name.removeprefix("day=")
        for name in files.children(spark, path)
        if name.startswith("day=")
    }
    overwrite_days = existing_days if days is None else existing_days & _compact(days)
    output_df = df.withColumn("day", format_compact_date(col("snapshot_date")))
    replacing_writer(output_df, ["day"]).options(**CSV_OPTIONS).csv(path)
    if overwrite_days:
        # Clear stale data by writing a blank file for each selected day that no longer has rows.
        blanks_df = spark.createDataFrame(
            [(day, "") for day in overwrite_days], "day string, content string"
        )
        replacing_writer(
            blanks_df.join(output_df.select("day").distinct(), "day", "left_anti"),
            ["day"],
        ).text(path)
