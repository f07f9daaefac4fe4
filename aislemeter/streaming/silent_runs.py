"""Alerts for scraper runs that stop logging before they finish.

The event-time clock is the maximum timestamp across all records received, so a run can time out even if its own file
gets no new records. Spark's built-in watermark would drop the late lines needed to withdraw an alert, so state is
stored in tables instead:

- `run_outlines` summarizes each run with three lines: its first, its last and its completion line. New lines are
  merged with these summaries only, unless a late-arriving start line splits a run.
- `run_lines` archives every batch's records. It is only reread on such a split, starting at that file's first batch.
- `unfinished_runs` holds runs that have not timed out yet ('waiting') and runs with an active alert ('silent').
- `alert_events` records each 'raised' or 'withdrawn' event once, under its batch_id.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    inline,
    lead,
    lit,
    struct,
    when,
)

from aislemeter.analytics.logs import (
    LINES_PER_BLOCK,
    RUN_FINISHED,
    RUN_STARTED,
    get_header_lines,
    get_shop_log_records,
    with_record_fields,
)
from aislemeter.functions.dates import seconds_between
from aislemeter.functions.numbers import block_index
from aislemeter.jobs.stores import COMPACTION_INTERVAL
from aislemeter.operators.running import preceding_maxima
from aislemeter.session import run_concurrently
from aislemeter.sources import files
from aislemeter.sources.scratch import materialize
from aislemeter.sources.store import StoredTable
from aislemeter.streaming.fetches import RETRY_PAUSE_SECONDS
from aislemeter.streaming.job import StreamJob

# A scraper attempts a request up to three times, so a healthy run may log nothing for three maximum retry delays.
SILENCE_TIMEOUT_SECONDS = 3 * RETRY_PAUSE_SECONDS

_SCRAPER_KEY = ["log_file", "source"]
_RUN_KEY = [*_SCRAPER_KEY, "start_line"]
_LINE_COLUMNS = ("line_no", "logged_at", "message")
_DETAIL_COLUMNS = ("started_at", "last_at", "last_message", "restarted")


def get_alert_events_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of alert events, each with the batch_id that produced it. Notifiers should consume this."""
    return StoredTable(spark, f"{output}/alert_events", ["batch_id"])


def _start_line_no() -> Column:
    return when(col("message").startswith(RUN_STARTED), col("line_no"))


def _summarize_runs(lines: DataFrame) -> DataFrame:
    """Return each run's `first`, `last` and `finish` lines and earliest batch_id. `lines` may contain duplicates.

    Lines before a scraper's first start line form a run with a null start_line, since its start may arrive late.
    """
    line_struct = struct(*_LINE_COLUMNS)
    block = block_index(col("line_no"), LINES_PER_BLOCK)
    with_start_line = preceding_maxima(
        lines, _SCRAPER_KEY, ["line_no"], block, start_line=_start_line_no()
    )
    return with_start_line.groupBy(
        *_SCRAPER_KEY, greatest("start_line", _start_line_no()).alias("start_line")
    ).agg(
        F.min(line_struct).alias("first"),
        F.max(line_struct).alias("last"),
        F.min(when(col("message") == RUN_FINISHED, line_struct)).alias("finish"),
        F.min("batch_id").alias("batch_id"),
    )


def _explode_run_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.select(
        *_SCRAPER_KEY,
        inline(array_compact(array("first", "last", "finish"))),
        "batch_id",
    )


def _with_lines_of_split_runs(
    lines: DataFrame, archive: StoredTable, batch_id: int
) -> DataFrame:
    """Add all archived lines for scrapers where a start line in this batch precedes an already processed line."""
    is_new = col("batch_id") == batch_id
    is_split = F.min(when(is_new, _start_line_no())) < F.max(
        when(~is_new, col("line_no"))
    )
    split_scrapers = (
        lines.groupBy(*_SCRAPER_KEY)
        .agg(when(is_split, F.min("batch_id")).alias("since"))
        .dropna()
    )
    min_batch_id = split_scrapers.agg(F.min("since")).first()[0]
    if min_batch_id is None:
        return lines
    archived_lines = archive.read().filter(
        col("batch_id").between(min_batch_id, batch_id - 1)
    )
    return lines.unionByName(
        archived_lines.join(split_scrapers, _SCRAPER_KEY, "left_semi")
    )


def _advance_watermark(records: DataFrame, watermark_dir: str, batch_id: int) -> Column:
    """Return the maximum event time seen so far, and persist it under `batch_id` for the next batch to read."""
    spark = records.sparkSession
    previous_watermark = lit(
        files.read_marker_file(spark, f"{watermark_dir}/{batch_id - 1}") or None
    ).cast("timestamp_ntz")
    # Collect the timestamp as a string because Python would interpret a naive one in its local time zone.
    watermark = records.agg(
        greatest(F.max("logged_at"), previous_watermark).cast("string")
    ).first()[0]
    files.write_note(spark, f"{watermark_dir}/{batch_id}", watermark or "")
    return lit(watermark).cast("timestamp_ntz")


def _get_unfinished_runs(summaries: DataFrame) -> DataFrame:
    next_start = lead("start_line").over(
        Window.partitionBy(*_SCRAPER_KEY).orderBy("start_line")
    )
    runs = summaries.dropna(subset="start_line").withColumn(
        "restarted", next_start.isNotNull()
    )
    detail_fields = ("first.logged_at", "last.logged_at", "last.message", "restarted")
    return (
        runs.filter(col("finish").isNull())
        .select(*_RUN_KEY, *detail_fields)
        .toDF(*_RUN_KEY, *_DETAIL_COLUMNS)
    )


def _compute_changelog(
    table: StoredTable, summaries: DataFrame, state: Column
) -> DataFrame:
    """Return the changelog for `table`, with `sign` -1 for deletes and 1 for inserts.

    It covers the runs of the scrapers in `summaries` and the waiting runs of all other scrapers.
    """
    updated_runs = _get_unfinished_runs(summaries).withColumn("state", state)
    stored = table.current(like=updated_runs)
    waiting_runs = stored.filter(col("state") == "waiting").join(
        summaries, _SCRAPER_KEY, "left_anti"
    )
    deletes = stored.join(summaries, _SCRAPER_KEY, "left_semi").unionByName(
        waiting_runs
    )
    inserts = updated_runs.unionByName(waiting_runs.withColumn("state", state))
    return materialize(
        deletes.withColumn("sign", lit(-1)).unionByName(
            inserts.withColumn("sign", lit(1))
        ),
        "changes",
    )


def _apply_changelog(stored: DataFrame, changes: DataFrame) -> DataFrame:
    inserts = changes.filter(col("sign") > 0).drop("sign")
    return inserts.union(
        stored.join(changes.select(*_RUN_KEY), _RUN_KEY, "left_anti")[inserts.columns]
    )


def _derive_alert_events(changes: DataFrame) -> DataFrame:
    """Return an event for each net insert or delete of an alert. Updating its details does not raise it again."""
    event = (
        when(F.sum("sign") > 0, "raised")
        .when(F.sum("sign") < 0, "withdrawn")
        .alias("event")
    )
    alerts = changes.filter(col("state") == "silent").groupBy(*_RUN_KEY)
    return alerts.agg(
        *[F.max(name).alias(name) for name in _DETAIL_COLUMNS], event
    ).dropna(subset="event")


def silent_runs(
    lines: DataFrame,
    output: str,
    patience_seconds: int = SILENCE_TIMEOUT_SECONDS,
    compact_every: int = COMPACTION_INTERVAL,
) -> StreamJob:
    """Maintain one alert per unfinished run that has been inactive for more than `patience_seconds` of event time.

    Late lines can finish, extend or split runs, which may withdraw, update or raise alerts. A restart does not
    withdraw an alert.
    """
    spark = lines.sparkSession
    archive = StoredTable(spark, f"{output}/run_lines", ["batch_id"])
    summary_table = StoredTable(spark, f"{output}/run_outlines", ["source"])
    unfinished_table = StoredTable(spark, f"{output}/unfinished_runs", ["state"])

    def build_summaries(new_lines: DataFrame, batch_id: int) -> DataFrame:
        previous_summaries = summary_table.current(
            like=_summarize_runs(new_lines)
        ).join(new_lines.select(*_SCRAPER_KEY).distinct(), _SCRAPER_KEY, "left_semi")
        combined_lines = _with_lines_of_split_runs(
            new_lines.unionByName(_explode_run_summaries(previous_summaries)),
            archive,
            batch_id,
        )
        return materialize(_summarize_runs(combined_lines), "outlines")

    def update_alerts(summaries: DataFrame, watermark: Column, batch_id: int) -> None:
        is_timed_out = seconds_between(col("last_at"), watermark) > patience_seconds
        changes = _compute_changelog(
            unfinished_table,
            summaries,
            when(is_timed_out, "silent").otherwise("waiting"),
        )
        # A batch replayed after its merge produces no events, so the ones it already wrote are preserved.
        get_alert_events_table(spark, output).replace(
            _derive_alert_events(changes).withColumn("batch_id", lit(batch_id))
        )
        unfinished_table.merge(changes, _apply_changelog, batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        records = materialize(batch, "records")
        new_lines = get_shop_log_records(records).select(
            *_SCRAPER_KEY, *_LINE_COLUMNS, lit(batch_id).alias("batch_id")
        )
        summaries, watermark = run_concurrently(
            spark,
            lambda: build_summaries(new_lines, batch_id),
            lambda: _advance_watermark(records, f"{output}/_clock", batch_id),
        )
        # Summaries consist of actual log lines, so stale or duplicate ones can safely coexist with the new ones.
        run_concurrently(
            spark,
            lambda: archive.replace(new_lines),
            lambda: summary_table.append(summaries),
            lambda: update_alerts(summaries, watermark, batch_id),
        )
        if (batch_id + 1) % compact_every == 0:
            summary_table.compact(
                lambda stored: _summarize_runs(_explode_run_summaries(stored))
            )

    def read_active_alerts() -> DataFrame:
        return unfinished_table.read().filter(col("state") == "silent").drop("state")

    return StreamJob(
        get_header_lines(with_record_fields(lines)),
        output,
        process_batch,
        read_active_alerts,
    )
