"""Streaming jobs over the shops' loaded rows and snapshot files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from aislemeter.analytics.cleaning import unified_price
from aislemeter.analytics.observations import (
    convert_to_daily_prices,
    latest_observation_sort_key,
    get_valid_observations,
)
from aislemeter.analytics.snapshots import (
    bad_records,
    current_files,
    good_records,
    read_records,
)
from aislemeter.functions.dates import week_start
from aislemeter.jobs.history import PriceHistory, explode_versions_to_days
from aislemeter.jobs.stores import COMPACTION_INTERVAL
from aislemeter.operators.frames import union_by_name
from aislemeter.operators.skew import filter_latest_version
from aislemeter.session import run_concurrently
from aislemeter.shops import CATEGORY_DAY_KEY, PRODUCT_KEY, PRODUCT_DAY_KEY
from aislemeter.sources.csv_files import split_texts
from aislemeter.sources.scratch import materialize
from aislemeter.sources.store import StoredTable
from aislemeter.sources.tables import ShopRows
from aislemeter.streaming.job import StreamJob, build_distinct_summary_job

_LATEST_DETAIL_COLUMNS = ("category", "product_name")
_FILE_WRITE_COLUMNS = ("source", "snapshot_date", "file_path", "file_id", "written_at")


def _price_aggregates() -> list[Column]:
    return [
        F.min("price").alias("min_price"),
        avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
    ]


def _get_latest_observations(rows: DataFrame) -> DataFrame:
    """Return each product's latest observation and its first_date. The result can be re-aggregated with new rows."""
    latest = rows.groupBy("product_id", "source").agg(
        F.min(latest_observation_sort_key(_LATEST_DETAIL_COLUMNS)).alias("latest"),
        F.min("first_date").alias("first_date"),
    )
    latest_cols = [
        f"latest.{name}"
        for name in ("price_date", *_LATEST_DETAIL_COLUMNS, "price", "loaded_at")
    ]
    return latest.select(*PRODUCT_KEY, *latest_cols, "first_date")


def latest_prices(
    shop_rows: ShopRows, output: str, compact_every: int = COMPACTION_INTERVAL
) -> StreamJob:
    """Maintain each product's latest price. A late row can change first_date but never overwrites a newer day's price.

    Each batch appends one row per product and the table is deduplicated on read, so replaying a batch is idempotent.
    Every `compact_every` batches, the table is compacted to the latest row per product.
    """
    stream = (
        get_valid_observations(shop_rows)
        .drop("brand", "promotion")
        .withColumn("first_date", col("price_date"))
    )
    table = StoredTable(stream.sparkSession, f"{output}/latest_prices", ["source"])

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(_get_latest_observations(batch))
        if (batch_id + 1) % compact_every == 0:
            table.compact(_get_latest_observations)

    def read_result() -> DataFrame:
        latest = convert_to_daily_prices(_get_latest_observations(table.read()))
        return latest.select(
            *PRODUCT_DAY_KEY, *_LATEST_DETAIL_COLUMNS, "cents", "first_date"
        )

    return StreamJob(stream, output, add_batch, read_result)


def price_drop_alerts(
    shop_rows: ShopRows, output: str, min_drop_percent: int = 20
) -> StreamJob:
    """Maintain alerts for price drops of at least `min_drop_percent`. Late rows can create, update or withdraw them."""
    stream = get_valid_observations(shop_rows).select(
        *PRODUCT_DAY_KEY, "price", "loaded_at"
    )
    history = PriceHistory(stream.sparkSession, output, tracked=())
    alerts = StoredTable(stream.sparkSession, f"{output}/price_drop_alerts", ["week"])
    price_date = col("price_date")
    is_drop = 100 * col("cents") <= (100 - min_drop_percent) * col("previous_cents")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        revision = history.revise(batch)
        daily_prices = explode_versions_to_days(revision.new).select(
            *PRODUCT_DAY_KEY, "cents", "previous_date", "previous_cents"
        )
        drops = daily_prices.filter(is_drop).withColumn("week", week_start(price_date))
        recent_alerts = alerts.current(like=drops).filter(
            col("week") >= week_start(revision.earliest)
        )
        alerts.exchange(revision.touched(recent_alerts), drops, PRODUCT_DAY_KEY)
        history.commit(revision)

    return StreamJob(stream, output, add_batch, lambda: alerts.read().drop("week"))


def category_day_stats(shop_rows: ShopRows, output: str) -> StreamJob:
    """Maintain each category's daily offer count and min, mean and max price. Reloaded offers are deduplicated."""

    def summarize(offers: DataFrame) -> DataFrame:
        return offers.groupBy(*CATEGORY_DAY_KEY).agg(
            count("*").alias("offer_count"), *_price_aggregates()
        )

    offers = get_valid_observations(shop_rows).select(
        *CATEGORY_DAY_KEY, "product_id", "price"
    )
    return build_distinct_summary_job(offers, output, summarize, "price_date")


def unified_snapshot_prices(writes: DataFrame, output: str) -> StreamJob:
    """Maintain the unified prices from each snapshot file's latest write. The result aggregates them by file.

    Each write also stores a marker row with a null record_no, so an empty file still supersedes earlier versions.
    """
    spark = writes.sparkSession
    table = StoredTable(spark, f"{output}/unified_prices", ["source", "snapshot_date"])
    quarantine = StoredTable(
        spark, f"{output}/bad_records", ["source", "snapshot_date"]
    )

    def merge_latest_writes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return filter_latest_version(
            existing.unionByName(incoming),
            ["file_path"],
            ["written_at", "file_id"],
            "record_no",
        )

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        file_contents = current_files(batch).select(*_FILE_WRITE_COLUMNS, "content")
        records = materialize(read_records(split_texts(file_contents)), "records")
        prices = good_records(records).select(
            *_FILE_WRITE_COLUMNS,
            "record_no",
            "product_name",
            unified_price().alias("price"),
        )
        run_concurrently(
            spark,
            lambda: table.merge(
                union_by_name([prices, file_contents.select(*_FILE_WRITE_COLUMNS)]),
                merge_latest_writes,
                batch_id,
            ),
            lambda: quarantine.upsert(bad_records(records), ["file_id"], batch_id),
        )

    def read_result() -> DataFrame:
        counts = [
            count("record_no").alias("row_count"),
            count("price").alias("price_count"),
        ]
        return (
            table.read()
            .groupBy("file_path", "file_id")
            .agg(*counts, *_price_aggregates())
        )

    return StreamJob(writes, output, add_batch, read_result)
