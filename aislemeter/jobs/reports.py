"""Jobs that publish the daily price report and the product catalog."""

import hashlib
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from aislemeter.analytics import prices
from aislemeter.analytics.observations import (
    DETAIL_COLUMNS,
    get_daily_prices_between,
    get_last_prices_before,
)
from aislemeter.jobs.stores import StoredDayRange, get_observations_table
from aislemeter.operators.frames import union_by_name
from aislemeter.shops import PRODUCT_KEY
from aislemeter.sources import files
from aislemeter.sources.store import StoredTable
from aislemeter.sources.texts import replacing_writer

# Number of report days to retain checkpoints for, so a correction within that period still finds an earlier one.
MAX_RETAINED_CHECKPOINTS = 32
# Up to this many days, writing one file per task and day is cheaper than shuffling the daily prices again.
_MAX_DIRECT_WRITE_DAYS = 31


class LastPriceCheckpoints:
    """The `last_prices` table: each product's latest price as of a report's end date, for incremental reporting.

    A checkpoint is valid only while the observation files up to its date match the files it was built from.
    Every write generates new file names, so correcting a day invalidates exactly the checkpoints from that day on.
    """

    def __init__(self, valid_df: DataFrame, output: str):
        self._valid = valid_df
        self._files = sorted(valid_df.inputFiles())
        self._table = StoredTable(
            valid_df.sparkSession, f"{output}/last_prices", ["slot"]
        )
        self._notes = f"{self._table.path}/_made_from"

    def before(self, day: date) -> DataFrame:
        """Return daily prices that include each product's latest price before `day`.

        If a valid checkpoint exists, only the observations after it are read.
        """
        spark = self._table.spark
        markers = [
            files.read_marker_file(spark, f"{self._notes}/{slot}")
            for slot in files.children(spark, self._notes)
        ]
        for marker in sorted(filter(None, markers), reverse=True):
            checkpoint_date = date.fromisoformat(marker.split()[0])
            if checkpoint_date < day and marker == self._note(checkpoint_date):
                recent_df = get_last_prices_before(
                    self._valid.filter(col("price_date") > checkpoint_date), day
                )
                return recent_df.unionByName(
                    self._table.read()
                    .filter(col("slot") == self._slot(checkpoint_date))
                    .drop("slot")
                )
        return get_last_prices_before(self._valid, day)

    def close(self, prices_df: DataFrame, day: date) -> None:
        """Checkpoint the latest daily price per product. `prices_df` must include each product's latest as of `day`."""
        latest_df = prices_df.groupBy(*PRODUCT_KEY).agg(
            F.max(struct("price_date", "cents")).alias("latest")
        )
        spark, slot = self._table.spark, self._slot(day)
        files.write_note(spark, f"{self._notes}/{slot}")
        self._table.replace(
            latest_df.select(*PRODUCT_KEY, "latest.*", lit(slot).alias("slot")),
            col("slot") == slot,
        )
        files.write_note(spark, f"{self._notes}/{slot}", self._note(day))

    @staticmethod
    def _slot(day: date) -> int:
        return day.toordinal() % MAX_RETAINED_CHECKPOINTS

    def _note(self, day: date) -> str:
        input_files = [
            path
            for path in self._files
            if re.findall("price_date=([0-9-]+)", path)[-1] <= day.isoformat()
        ]
        return f"{day} {hashlib.sha256(' '.join(input_files).encode()).hexdigest()}"


def write_price_report(
    spark: SparkSession, day_range: StoredDayRange, output: str
) -> DataFrame:
    """Write the price report for the stored observations in `day_range` and return the full report table.

    `daily_prices` and `price_report` are partitioned by day, and only partitions in the range are overwritten. Later
    days are not read, and earlier days are read only back to the latest valid checkpoint, so a daily run reads one day.
    """
    valid_df = get_observations_table(spark, day_range.store).read()
    in_range = col("price_date").between(day_range.first, day_range.last)
    daily_table = StoredTable(spark, f"{output}/daily_prices", ["price_date"], "zstd")
    report_table = StoredTable(spark, f"{output}/price_report", ["price_date"])
    checkpoints = LastPriceCheckpoints(valid_df, output)
    should_rebalance = (day_range.last - day_range.first).days >= _MAX_DIRECT_WRITE_DAYS
    daily_table.replace(
        get_daily_prices_between(
            valid_df, day_range.first, day_range.last, DETAIL_COLUMNS
        ),
        in_range,
        rebalance=should_rebalance,
    )
    prices_df = union_by_name(
        [daily_table.read().filter(in_range), checkpoints.before(day_range.first)]
    )
    report_table.replace(
        prices.summarize_category_moves(prices_df).filter(in_range), in_range
    )
    if day_range.first <= day_range.last:
        checkpoints.close(prices_df, day_range.last)
    return report_table.read()


def export_catalog(records_df: DataFrame, output: str) -> DataFrame:
    """Overwrite `product_catalog` with `records_df` as JSON Lines, partitioned by source, and read it back."""
    table_path = f"{output}/product_catalog"
    writer = replacing_writer(
        records_df.hint("rebalance", "source"), ["source"], whole=True
    )
    writer.json(table_path, ignoreNullFields=False, encoding="UTF-8")
    return records_df.sparkSession.read.json(
        table_path, records_df.schema, mode="FAILFAST"
    ).select(*records_df.columns)
