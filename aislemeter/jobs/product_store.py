"""Observations bucketed by product, so per-product time series queries need no shuffle."""

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aislemeter.analytics.observations import deduplicate_daily_observations
from aislemeter.session import get_shuffle_partitions
from aislemeter.sources import files

_SCHEMA = """source string, product_id string, price_date date, category string, product_name string, brand string,
    promotion string, price double, loaded_at timestamp_ntz"""


@dataclass(frozen=True)
class ProductStore:
    """The `observations_by_product` table under the `store` directory, bucketed and sorted by product_id.

    Each batch is shuffled once, on write. Daily price resolution, per-product windows and joins on product then run
    bucket by bucket, and a filter on a single product_id reads only one bucket.

    Spark gets bucketing metadata only from a catalog. The bucket count is saved in a marker file next to the data, so
    any session can register the table without a metastore. Each batch adds one file per bucket; to compact the files
    or change the bucket count, add the result of `read` to a new store.
    """

    store: str

    def add(self, valid_df: DataFrame, num_buckets: int | None = None) -> None:
        """Deduplicate valid observations per day and append them. Late, corrected and replayed batches are supported.

        The first batch fixes `num_buckets`, which defaults to the session's shuffle partition count. Each task reads a
        whole bucket, so choose it based on the table's expected final size.
        """
        spark = valid_df.sparkSession
        if self._buckets(spark) is None:
            files.write_note(
                spark,
                f"{self._path}/_buckets",
                str(num_buckets or get_shuffle_partitions(spark)),
            )
        stored_buckets = self._buckets(spark)
        if num_buckets not in (None, stored_buckets):
            raise ValueError(
                f"{self._path} has {stored_buckets} buckets, not {num_buckets}."
            )
        table_name = self._declared(spark)
        deduplicate_daily_observations(valid_df).repartition(
            stored_buckets, "product_id"
        )[spark.table(table_name).columns].write.insertInto(table_name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the valid candidate observations for each product and day, at most one per batch."""
        return spark.table(self._declared(spark))

    @property
    def _path(self) -> str:
        return f"{self.store}/observations_by_product"

    def _buckets(self, spark: SparkSession) -> int | None:
        marker = files.read_marker_file(spark, f"{self._path}/_buckets")
        return int(marker) if marker else None

    def _declared(self, spark: SparkSession) -> str:
        """Register the table in the session catalog if needed, refresh its file listing and return its name."""
        location = files.qualify_path(spark, self._path)
        num_buckets = self._buckets(spark)
        if num_buckets is None:
            raise FileNotFoundError(f"No table has been written to {self._path}")
        table_name = f"observations_by_product_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        escaped_location = re.sub(r"['\\]", r"\\\g<0>", location)
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {table_name} ({_SCHEMA}) USING parquet
            CLUSTERED BY (product_id) SORTED BY (product_id, source, price_date) INTO {num_buckets} BUCKETS
            LOCATION '{escaped_location}'""")
        spark.catalog.refreshTable(table_name)
        return table_name
