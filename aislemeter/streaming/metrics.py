"""Per-batch metrics for streaming jobs: row counts, null counts and elapsed time.

`DataFrame.observe` counts the input as it is read, and a listener stores the counts that Spark reports after each batch
commits. A retried batch is therefore counted once, but a batch's metrics are lost if the job is killed between the
commit and the listener's write.
"""

import json
from dataclasses import replace
from queue import SimpleQueue

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from aislemeter.sources import files
from aislemeter.sources.scratch import materialize
from aislemeter.streaming.job import StreamJob

_SCHEMA = """batch_id bigint, input_name string, column_name string, line_count bigint, null_count bigint,
    elapsed_seconds double"""
_LAST_EVENT_TIMEOUT_SECONDS = 600


class BatchMetrics(StreamingQueryListener):
    """Records a job's metrics in `<output>/batch_metrics`. Build the job on streams from `watch`, then `run` it."""

    def __init__(self, spark: SparkSession, output: str):
        self._session = spark
        self._folder = f"{output}/batch_metrics"
        self._ended_runs: SimpleQueue[str] = SimpleQueue()

    def watch(self, stream: DataFrame, input_name: str) -> DataFrame:
        """Return `stream` with observed metrics for its row count and per-column null counts."""
        null_counts = [
            count_if(stream[name].isNull()).alias(name) for name in stream.columns
        ]
        return stream.observe(
            f"{self._folder}#{input_name}", count("*").alias("_lines"), *null_counts
        )

    def run(self, job: StreamJob, **trigger: str | bool) -> None:
        """Run `job`, blocking until it terminates and the metrics of its last batch are recorded."""
        # Materialize the batch first, or every action on it would count its rows again.
        instrumented_job = replace(
            job,
            add_batch=lambda batch, batch_id: job.add_batch(
                materialize(batch, "batch"), batch_id
            ),
        )
        self._session.streams.addListener(self)
        try:
            query = instrumented_job.start(**trigger)
            try:
                query.awaitTermination()
            finally:
                query.stop()
                while (
                    self._ended_runs.get(timeout=_LAST_EVENT_TIMEOUT_SECONDS)
                    != query.runId
                ):
                    continue
        finally:
            self._session.streams.removeListener(self)

    def read(self) -> DataFrame:
        """Read the recorded metrics, with one row per batch, input and column."""
        return self._session.read.json(
            self._folder if files.exists(self._session, self._folder) else [], _SCHEMA
        )

    def totals(self) -> DataFrame:
        """Sum row counts, null counts and elapsed time per input and column, over that input's non-empty batches."""
        sums = [
            F.sum(name).alias(name)
            for name in ("line_count", "null_count", "elapsed_seconds")
        ]
        return (
            self.read()
            .filter(col("line_count") > 0)
            .groupBy("input_name", "column_name")
            .agg(*sums)
        )

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Do nothing, as there are no metrics to record yet."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Record a batch's metrics if it belongs to this job."""
        progress = event.progress
        rows = [
            {
                "batch_id": progress.batchId,
                "input_name": name.rpartition("#")[2],
                "column_name": column,
                "line_count": counts["_lines"],
                "null_count": null_count,
                "elapsed_seconds": progress.batchDuration / 1000,
            }
            for name, counts in progress.observedMetrics.items()
            for column, null_count in counts.asDict().items()
            if name.startswith(f"{self._folder}#") and column != "_lines"
        ]
        if rows:
            json_lines = "\n".join(map(json.dumps, rows))
            files.write_note(
                self._session,
                f"{self._folder}/batch-{progress.batchId}.json",
                json_lines,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """Signal that the run has ended. Events are delivered in order, so all its batches are already recorded."""
        self._ended_runs.put(str(event.runId))
