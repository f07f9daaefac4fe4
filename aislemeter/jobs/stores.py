"""Incrementally loaded tables. Batch writes are idempotent and order-independent."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    desc,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from aislemeter.analytics.crawls import is_successful_fetch, get_latest_fetches
from aislemeter.analytics.observations import is_valid
from aislemeter.analytics.sketches import build_daily_product_sketches
from aislemeter.functions.dates import week_start
from aislemeter.functions.numbers import to_cents
from aislemeter.operators.frames import first_per_key
from aislemeter.operators.skew import salted_join
from aislemeter.session import run_concurrently
from aislemeter.shops import CATEGORY_KEY, CATEGORY_DAY_KEY, PAGE_KEY, PRODUCT_KEY
from aislemeter.sources import files
from aislemeter.sources.scratch import materialize
from aislemeter.sources.store import StoredTable

# Tables that append each batch as new files are compacted after this many batches.
COMPACTION_INTERVAL = 16
_LOAD_KEY = (*CATEGORY_DAY_KEY, "loaded_at")
_FETCH_KEY = (*PAGE_KEY, "fetched_at", "fetch_id")


def get_observations_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of valid observations, partitioned by shop and day so reports can prune by date."""
    return StoredTable(
        spark, f"{output}/observations", ["source", "price_date"], "zstd"
    )


@dataclass(frozen=True)
class StoredDayRange:
    """An inclusive date range, `first` to `last`, of the observations that `store_observations` wrote to `store`."""

    store: str
    first: date
    last: date

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the valid observations in this range, scanning only the matching partitions."""
        return (
            get_observations_table(spark, self.store)
            .read()
            .filter(col("price_date").between(self.first, self.last))
        )


def store_observations(observations_df: DataFrame, output: str) -> DataFrame:
    """Write valid rows to `observations` and the rest to `invalid_observations`; return the union of both tables.

    Each (shop, day) in the input overwrites its partition, so the input must include all loads for it. In the
    quarantine table, each load replaces only its own rows. All other stored data is preserved.
    """
    spark = observations_df.sparkSession
    problem = col("problem")
    load_key = [*CATEGORY_KEY, "loaded_at"]
    valid_table = get_observations_table(spark, output)
    invalid_table = StoredTable(spark, f"{output}/invalid_observations", ["load_week"])
    with_week_df = observations_df.withColumn(
        "load_week", week_start(col("loaded_at").cast("date"))
    )
    rejected_df, partition_filter = with_week_df.filter(problem.isNotNull()), None
    replaced_df = rejected_df.limit(0)
    if valid_table.exists() or invalid_table.exists():
        loads_df = materialize(
            with_week_df.select(*load_key, "load_week", "price_date").distinct(),
            "loads",
        )
        shop_day = concat_ws("/", "source", "price_date")
        weeks, shop_days = loads_df.agg(
            collect_set("load_week"), collect_set(shop_day)
        ).first()
        partition_filter = shop_day.isin(shop_days)
        replaced_df = (
            invalid_table.current(like=rejected_df)
            .filter(col("load_week").isin(weeks))
            .join(loads_df, load_key, "left_semi")
        )
    run_concurrently(
        spark,
        lambda: valid_table.replace(
            observations_df.filter(problem.isNull()).drop("problem"), partition_filter
        ),
        lambda: invalid_table.exchange(replaced_df, rejected_df, load_key),
    )
    return valid_table.read().unionByName(
        invalid_table.read().drop("load_week"), allowMissingColumns=True
    )


def store_product_sketches(valid_df: DataFrame, output: str) -> DataFrame:
    """Upsert daily sketches of valid observations into `product_sketches` and return the full table."""
    # Sketches take only a few kilobytes per shop and day, too little to partition by day.
    table = StoredTable(valid_df.sparkSession, f"{output}/product_sketches", ["source"])
    table.upsert(
        materialize(build_daily_product_sketches(valid_df), "sketches"),
        ["source", "price_date"],
    )
    return table.read()


def _with_copy_id(pages_df: DataFrame) -> DataFrame:
    """Add a `copy_id` that is unique per stored row, even for duplicate fetches left by an interrupted write."""
    return pages_df.withColumn(
        "copy_id", struct("fetch_id", "_metadata.file_name", "_metadata.row_index")
    )


class PageArchive:
    """The latest successful fetch of each listing page, with its raw HTML. Failed fetches are stored separately.

    The latest fetches are selected using the key columns, and only their HTML is written. Superseded rows are excluded
    from `read` immediately, and physically deleted once they make up a quarter of their (shop, day) partition.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.pages = StoredTable(
            spark, f"{output}/page_archive", ["source", "run_date"]
        )
        self.failures = StoredTable(spark, f"{output}/failed_fetches", ["run_date"])

    def add(self, fetches_df: DataFrame) -> None:
        """Archive a batch of fetches."""
        successful_df = fetches_df.filter(is_successful_fetch())
        failed_df = fetches_df.filter(~is_successful_fetch())
        spark = fetches_df.sparkSession
        run_concurrently(
            spark,
            lambda: self._add_good(successful_df),
            lambda: self.failures.upsert(failed_df, ["fetch_id"]),
        )

    def read(self) -> DataFrame:
        """Return the latest archived fetch of each page."""
        return self._without(
            self.pages.read(),
            materialize(self._displaced(self.pages.read()), "displaced"),
        )

    def _add_good(self, successful_df: DataFrame) -> None:
        self.pages.recover()
        stored_df = (
            self.pages.read(touched_by=successful_df)
            if self.pages.exists()
            else successful_df.limit(0)
        )
        latest_ids_df = get_latest_fetches(
            stored_df.select(*_FETCH_KEY).union(successful_df.select(*_FETCH_KEY))
        ).select("fetch_id")
        new_ids_df = materialize(
            latest_ids_df.join(stored_df, "fetch_id", "left_anti"), "winners"
        )
        self.pages.append(
            successful_df.join(new_ids_df, "fetch_id", "left_semi").select(
                *successful_df.columns
            )
        )

        partition_cols = self.pages.partition_by
        stored_df = self.pages.read(touched_by=successful_df)
        staleness_df = stored_df.groupBy(*partition_cols).agg(
            (count_distinct(*PAGE_KEY) <= 0.75 * count("*")).alias("is_stale")
        )
        to_delete_df = materialize(
            self._displaced(stored_df).join(
                staleness_df.filter("is_stale"), partition_cols, "left_semi"
            ),
            "displaced",
        )
        if not to_delete_df.isEmpty():
            self.pages.merge(to_delete_df, self._without)

    @staticmethod
    def _displaced(stored: DataFrame) -> DataFrame:
        keys_df = _with_copy_id(stored).select(*_FETCH_KEY, "copy_id")
        latest_df = first_per_key(
            keys_df, PAGE_KEY, desc("fetched_at"), desc("copy_id")
        )
        return keys_df.join(latest_df.select("copy_id"), "copy_id", "left_anti")

    @staticmethod
    def _without(stored: DataFrame, superseded_df: DataFrame) -> DataFrame:
        return (
            _with_copy_id(stored)
            .join(superseded_df.select("copy_id"), "copy_id", "left_anti")
            .drop("copy_id")
        )


def _get_latest_loads(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return all rows from each snapshot's latest load. A replayed load replaces its stored copy."""
    combined_df = stored.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    loads_df = combined_df.select(*_LOAD_KEY, "is_new").distinct()
    latest_loads_df = loads_df.groupBy(*CATEGORY_DAY_KEY).agg(
        F.max(struct("loaded_at", "is_new")).alias("load")
    )
    latest_rows_df = salted_join(
        combined_df,
        latest_loads_df.select(*CATEGORY_DAY_KEY, "load.*"),
        loads_df.columns,
        stored.columns,
        "left_semi",
    )
    return latest_rows_df.select(*stored.columns)


class SnapshotStore:
    """Daily snapshots in which a later load for the same category and day overwrites the earlier one."""

    def __init__(self, spark: SparkSession, output: str):
        self.rows = StoredTable(
            spark, f"{output}/snapshot_store", ["source", "price_date"]
        )
        self.loads = StoredTable(spark, f"{output}/snapshot_loads", ["price_date"])
        self.undated = StoredTable(spark, f"{output}/undated_rows", ["source"])

    def add(self, observations_df: DataFrame) -> None:
        """Store a batch of observations, which must consist of complete loads."""
        batch_df = materialize(observations_df, "loads")
        dated_df = batch_df.filter(col("price_date").isNotNull())
        undated_df = batch_df.filter(col("price_date").isNull())
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.rows.merge(dated_df, _get_latest_loads),
            lambda: self.loads.upsert(
                dated_df.groupBy(*_LOAD_KEY).agg(count("*").alias("row_count")),
                _LOAD_KEY,
            ),
            lambda: self.undated.upsert(undated_df, [*CATEGORY_KEY, "loaded_at"]),
        )

    def summary(self) -> DataFrame:
        """Return each snapshot's current load, its load count, and its stored and replaced row counts."""
        stored_counts_df = (
            self.rows.read().groupBy(*_LOAD_KEY).agg(count("*").alias("stored_rows"))
        )
        load_counts_df = (
            self.loads.read()
            .groupBy(*CATEGORY_DAY_KEY)
            .agg(
                count("*").alias("load_count"), F.sum("row_count").alias("loaded_rows")
            )
        )
        replaced_rows = (col("loaded_rows") - col("stored_rows")).alias("replaced_rows")
        return stored_counts_df.join(load_counts_df, list(CATEGORY_DAY_KEY)).select(
            *_LOAD_KEY, "load_count", "stored_rows", replaced_rows
        )


def _get_latest_prices(prices_df: DataFrame) -> DataFrame:
    """Return each product's lowest price in cents on its latest price_date."""
    latest = F.max(struct("price_date", (-col("cents")).alias("negated")))
    return prices_df.groupBy(*PRODUCT_KEY).agg(
        latest["price_date"].alias("price_date"), (-latest["negated"]).alias("cents")
    )


def _get_stored_and_incoming_prices(prices_df: DataFrame, upsert_no: int) -> DataFrame:
    """Return each product's `stored` price before upsert `upsert_no` and its `incoming` price from that upsert."""
    price = struct("price_date", "upsert_no", "cents")
    upsert_col = col("upsert_no")
    return (
        prices_df.filter(upsert_col <= upsert_no)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.max(when(upsert_col < upsert_no, price)).alias("stored"),
            F.max(when(upsert_col == upsert_no, price)).alias("incoming"),
        )
    )


class Catalog:
    """Every product ever seen, with its latest price and the `action` that the last upsert applied to it.

    An upsert appends only its own products under a new sequence number and commits by writing a marker file; rerun it
    if it is interrupted. Every `compact_every` upserts, the table is compacted to drop obsolete prices.
    """

    def __init__(
        self, spark: SparkSession, output: str, compact_every: int = COMPACTION_INTERVAL
    ):
        self.prices = StoredTable(spark, f"{output}/catalog", ["source"])
        self._receipts = f"{self.prices.path}/_upserts"
        self._compact_every = compact_every

    def start_from(self, daily_prices_df: DataFrame) -> None:
        """Overwrite the catalog with each product's latest daily price."""
        self.prices.replace(
            _get_latest_prices(daily_prices_df).withColumn("upsert_no", lit(-1)),
            covering=lit(True),
        )

    def upsert(self, tiles_df: DataFrame) -> None:
        """Upsert the valid rows of newly ingested tiles. Products are never deleted or reverted to an earlier date."""
        valid_df = tiles_df.withColumnRenamed("run_date", "price_date").filter(
            is_valid()
        )
        upsert_no = self._last_upsert() + 1
        incoming_df = _get_latest_prices(
            valid_df.withColumn("cents", to_cents(col("price")))
        )
        self.prices.append(incoming_df.withColumn("upsert_no", lit(upsert_no)))
        files.write_note(tiles_df.sparkSession, f"{self._receipts}/{upsert_no}")
        if upsert_no % self._compact_every == 0:
            retained_prices = inline(array_compact(array("stored", "incoming")))
            self.prices.compact(
                lambda df: _get_stored_and_incoming_prices(df, upsert_no).select(
                    *PRODUCT_KEY, retained_prices
                )
            )

    def read(self) -> DataFrame:
        """Return each product's action, price_date and cents, plus its previous_cents from before the last upsert."""
        stored = col("stored")
        incoming = col("incoming")
        latest = greatest(stored, incoming)
        action = (
            when(stored.isNull(), "inserted")
            .when(latest == stored, "kept")
            .when(incoming["cents"] != stored["cents"], "repriced")
            .otherwise("confirmed")
        )
        return _get_stored_and_incoming_prices(
            self.prices.read(), self._last_upsert()
        ).select(
            *PRODUCT_KEY,
            action.alias("action"),
            *[latest[name].alias(name) for name in ("price_date", "cents")],
            stored["cents"].alias("previous_cents"),
        )

    def _last_upsert(self) -> int:
        return max(
            map(int, files.children(self.prices.spark, self._receipts)), default=0
        )
