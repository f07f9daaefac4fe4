"""Helpers for writing streams to stored tables and reading input tables as streams."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aislemeter.session import run_concurrently, setting, get_shuffle_partitions
from aislemeter.shops import SHOPS
from aislemeter.sources import files
from aislemeter.sources.scratch import materialize, create_scratch_folder, scratch_step
from aislemeter.sources.store import StoredTable
from aislemeter.sources.tables import SCHEMAS, ShopRows, read_table, table_path

REPLAY_BATCHES = 3
_FILES_PER_REPLAYED_BATCH = 3


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler, and a function that reads the result from `output`.

    Progress is checkpointed to `<output>/checkpoint`, so a job restarted with the same `output` resumes from there.
    Streams that aggregate in the state store set `state_partitions` to the number of partitions they need.
    """

    stream: DataFrame
    output: str
    add_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    state_partitions: int | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the job with the arguments of `DataStreamWriter.trigger`, such as `processingTime="1 minute"`."""
        spark = self.stream.sparkSession
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self._step)
            .trigger(**trigger)
        )
        with setting(
            spark,
            "spark.sql.shuffle.partitions",
            self.state_partitions or get_shuffle_partitions(spark),
        ):
            return writer.option(
                "checkpointLocation", f"{self.output}/checkpoint"
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_step(batch.sparkSession):
            self.add_batch(batch, batch_id)


def build_distinct_summary_job(
    stream: DataFrame,
    output: str,
    summarize: Callable[[DataFrame], DataFrame],
    date_col: str,
) -> StreamJob:
    """Build a job that deduplicates `stream` across all batches and maintains the result of `summarize` on it.

    Both the stream and the summary must contain `date_col`, and a summary row may only depend on rows of the same date.
    """
    distinct_table = StoredTable(stream.sparkSession, f"{output}/seen", [date_col])
    summary_table = StoredTable(stream.sparkSession, f"{output}/summary", [date_col])

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(batch, "batch")
        distinct_table.merge(
            rows,
            lambda existing, incoming: existing.unionByName(incoming).distinct(),
            batch_id,
        )
        summary_table.replace(summarize(distinct_table.read(touched_by=rows)))

    return StreamJob(stream, output, add_batch, summary_table.read)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table from a directory that receives new Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(data_dir, name))


def replay_table(
    spark: SparkSession, data_dir: str, name: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an input table's existing rows as a stream of roughly `batches` micro-batches.

    A batch consists of whole files, so a table with too few files is first split into smaller ones in scratch space.
    """
    table = read_table(spark, data_dir, name)
    if len(table.inputFiles()) < batches:
        data_dir = create_scratch_folder(spark, "replay")
        rows_per_file = math.ceil(table.count() / (batches * _FILES_PER_REPLAYED_BATCH))
        table.write.option("maxRecordsPerFile", rows_per_file).parquet(
            table_path(data_dir, name)
        )
        files.set_mtimes_in_name_order(spark, table_path(data_dir, name))
        table = read_table(spark, data_dir, name)
    return read_table_stream(
        spark, data_dir, name, math.ceil(len(table.inputFiles()) / batches)
    )


def replay_shop_rows(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> ShopRows:
    """Replay each shop's loaded rows as a stream using `replay_table`."""
    replay_tasks = [
        partial(replay_table, spark, data_dir, f"{shop}_rows", batches)
        for shop in SHOPS
    ]
    return dict(zip(SHOPS, run_concurrently(spark, *replay_tasks)))
