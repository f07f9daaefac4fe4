"""Offset pagination over each category's daily listing, sorted by ascending price.

A plain sort with an offset has to process every preceding page. Instead, rows are stored in range-partitioned, sorted
files, with a sparse index that records, for each file and listing, how many of the listing's rows precede that file.
A page then maps to known row ranges in a few files, regardless of its offset.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    format_string,
    greatest,
    least,
    monotonically_increasing_id,
    sequence,
)

from aislemeter.functions.numbers import block_index
from aislemeter.session import batched_listing
from aislemeter.shops import CATEGORY_DAY_KEY
from aislemeter.sources.scratch import materialize
from aislemeter.sources.store import StoredTable

ROWS_PER_FILE = 250_000

_SORT_COLUMNS = ("price_date", "source", "category", "cents", "product_id")
_SCHEMA = "source string, category string, cents bigint, product_id string, serial bigint, price_date date"
_REQUEST_SCHEMA = "source string, category string, price_date date, start_offset bigint, page_size bigint"


class PriceListings:
    """Manages the `listings` and `listing_index` tables in `output`, both partitioned by date."""

    def __init__(
        self, spark: SparkSession, output: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self.index = StoredTable(spark, f"{output}/listing_index", ["price_date"])
        self._spark = spark
        self._folder = f"{output}/listings"
        self._rows_per_file = rows_per_file

    def write(self, daily_prices: DataFrame) -> None:
        """Overwrite the date partitions in `daily_prices`, which must have a category column. Rerun if interrupted."""
        prices = materialize(daily_prices.select(*_SORT_COLUMNS), "listed")
        ordered = prices.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
            *_SORT_COLUMNS
        )
        # `serial` increases with the sort order. Unlike the minimum sort key, a file's minimum serial needs no sort.
        writer = ordered.withColumn(
            "serial", monotonically_increasing_id()
        ).write.partitionBy("price_date")
        writer = writer.options(
            maxRecordsPerFile=self._rows_per_file, partitionOverwriteMode="dynamic"
        )
        writer.parquet(self._folder, "overwrite")

        written = self._rows(
            [
                f"price_date={day}"
                for (day,) in prices.select("price_date").distinct().collect()
            ]
        )
        index_entries = written.groupBy(*CATEGORY_DAY_KEY, "file").agg(
            F.min("row").alias("first_row"),
            count("*").alias("row_count"),
            F.min("serial").alias("serial"),
        )
        running_total = F.sum("row_count").over(
            Window.partitionBy(*CATEGORY_DAY_KEY).orderBy("serial")
        )
        self.index.replace(
            index_entries.withColumn(
                "rows_before", running_total - col("row_count")
            ).drop("serial")
        )

    def pages(self, requests: DataFrame) -> DataFrame:
        """Return the 1-based position, product_id and cents of the products on each requested page.

        Each request specifies a source, category, price_date, `start_offset` and `page_size`. Price ties are broken by
        product_id. Out-of-range pages and unknown listings return no rows.
        """
        start = col("start_offset").cast("bigint")
        rows_before = col("rows_before")
        block_size = self._rows_per_file
        page_range = (start, start + col("page_size"))
        file_range = (rows_before, rows_before + col("row_count"))
        # Include the position block in the join key so a request matches only nearby files, regardless of listing size.
        index_entries = self._in_blocks(
            self.index.read(touched_by=requests), *file_range
        )
        candidates = self._in_blocks(requests, *page_range).join(
            index_entries, [*CATEGORY_DAY_KEY, "block"]
        )
        first_position = (
            greatest(page_range[0], file_range[0], col("block") * block_size) + 1
        )
        last_position = least(
            page_range[1], file_range[1], (col("block") + 1) * block_size
        )
        row_ranges = materialize(
            candidates.filter(first_position <= last_position), "stretches"
        )

        file_paths = row_ranges.select(
            format_string("price_date=%s/%s", col("price_date").cast("string"), "file")
        )
        stored = self._rows([path for (path,) in file_paths.distinct().collect()])
        positions = row_ranges.withColumn(
            "position", explode(sequence(first_position, last_position))
        )
        positions = positions.withColumn(
            "row", col("first_row") + col("position") - 1 - rows_before
        )
        # Force a sort-merge join. Spark's size estimate ignores the explode, so it would broadcast `positions`.
        matched = positions.hint("merge").join(
            stored, [*CATEGORY_DAY_KEY, "file", "row"]
        )
        return matched.select(*requests.columns, "position", "product_id", "cents")

    def page(
        self, source: str, category: str, day: date, start_offset: int, page_size: int
    ) -> DataFrame:
        """Return a single page, ordered by position. See `pages`."""
        request = self._spark.createDataFrame(
            [(source, category, day, start_offset, page_size)], _REQUEST_SCHEMA
        )
        return (
            self.pages(request)
            .select("position", "product_id", "cents")
            .orderBy("position")
        )

    def _in_blocks(self, df: DataFrame, start: Column, end: Column) -> DataFrame:
        blocks = sequence(
            block_index(start, self._rows_per_file),
            block_index(end - 1, self._rows_per_file),
        )
        return df.filter(start < end).withColumn("block", explode(blocks))

    def _rows(self, paths: Sequence[str]) -> DataFrame:
        """Read `paths` relative to the table root, adding each row's file name (`file`) and index in that file (`row`)."""
        reader = self._spark.read.schema(_SCHEMA).options(
            **{"basePath": self._folder} if paths else {}
        )
        with batched_listing(self._spark):
            df = reader.parquet(*[f"{self._folder}/{path}" for path in paths])
        return df.withColumns(
            {"file": col("_metadata.file_name"), "row": col("_metadata.row_index")}
        )
