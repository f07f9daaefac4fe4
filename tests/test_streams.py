"""Tests for the streaming jobs with out-of-order input and a restart after a crash between batch write and commit."""

import random
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aislemeter.cli import STREAMS
from aislemeter.shops import SHOPS
from aislemeter.sources.tables import table_path
from aislemeter.streaming.fetches import page_products
from aislemeter.streaming.job import StreamJob, replay_table, read_table_stream
from aislemeter.streaming.metrics import BatchMetrics
from aislemeter.streaming.price_report import price_report
from aislemeter.streaming.prices import latest_prices
from aislemeter.streaming.silent_categories import (
    get_silence_events_table,
    silent_categories,
)
from aislemeter.streaming.silent_runs import get_alert_events_table, silent_runs
from tests.builders import make_date, make_timestamp, make_shop_row
from tests.support import make_arrow_table, make_df, read_table_rows

QUERY_BY_STREAM = {
    "page-products": "stream_page_ingest",
    "error-windows": "stream_fetch_error_windows",
    "crawl-sessions": "stream_crawl_sessions",
    "retry-recovery": "stream_retry_recovery",
    "snapshot-prices": "stream_snapshot_files",
    "latest-prices": "stream_latest_price",
    "price-drop-alerts": "stream_price_drop_alerts",
    "price-report": "stream_daily_price_report",
    "category-day-stats": "stream_category_day_stats",
    "provider-health": "stream_provider_health",
    "silent-runs": "stream_silent_runs",
    "silent-categories": "stream_silent_categories",
}


def run_with_restart(spark, stream_name, data_dir, work_dir):
    job_factory, source_table = STREAMS[stream_name]
    tables = [source_table] if source_table else [f"{shop}_rows" for shop in SHOPS]

    def write_input_batch(batch_index):
        for table in tables:
            rows = read_table_rows(data_dir, table)
            random.Random(5).shuffle(rows)
            Path(table_path(work_dir, table)).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows[batch_index::3]),
                f"{table_path(work_dir, table)}/{batch_index}.parquet",
            )

    def create_job():
        streams = [
            read_table_stream(spark, work_dir, table, files_per_batch=1)
            for table in tables
        ]
        return job_factory(
            streams[0] if source_table else dict(zip(SHOPS, streams)),
            f"{work_dir}/output",
        )

    def crash_after_write(batch_df, batch_id):
        initial_job.add_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("killed")

    write_input_batch(0)
    write_input_batch(1)
    initial_job = create_job()
    with pytest.raises(StreamingQueryException, match="killed"):
        replace(initial_job, add_batch=crash_after_write).catch_up()
    write_input_batch(2)
    return create_job().catch_up()


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {name: str(tmp_path_factory.mktemp(name)) for name in STREAMS}


def test_latest_prices_are_appended_and_periodically_compacted(spark, tmp_path):
    def process_batch(batch_id, *rows):
        job = latest_prices(
            {"shop_a": make_df(spark, "shop_a_rows", rows)},
            str(tmp_path),
            compact_every=3,
        )
        job.add_batch(job.stream, batch_id)
        return sorted(
            job.result().select("product_id", "cents", "first_date").collect()
        )

    process_batch(
        0, make_shop_row("shop_a", "1", 5, 1.0), make_shop_row("shop_a", "2", 5, 2.0)
    )
    original_files = list(tmp_path.rglob("part-*.parquet"))
    assert process_batch(1, make_shop_row("shop_a", "1", 0, 9.0, late=9)) == [
        ("1", 100, make_date(0)),
        ("2", 200, make_date(5)),
    ]
    assert all(path.exists() for path in original_files)
    assert process_batch(2, make_shop_row("shop_a", "2", 6, 3.0)) == [
        ("1", 100, make_date(0)),
        ("2", 300, make_date(5)),
    ]
    assert spark.read.parquet(str(tmp_path / "latest_prices")).count() == 2


def test_silent_run_alert_is_raised_once_and_updated_or_retracted_by_late_lines(
    spark, tmp_path
):
    def make_log_line(log_file, line_no, seconds, message):
        """Build a synthetic log line `seconds` after midnight on the day DST starts in the session time zone."""
        source_file = "utils.py" if log_file == "other" else "shop_a.py"
        text = f"{make_timestamp(6, seconds)},000 - logger - INFO - {source_file}:1 - run - {message}"
        return {"log_file": log_file, "line_no": line_no, "line_text": text}

    def process_batch(batch_id, *records):
        lines = [make_log_line(*record) for record in records]
        job = silent_runs(
            make_df(spark, "log_lines", lines), str(tmp_path), compact_every=2
        )
        job.add_batch(job.stream, batch_id)
        return sorted(
            job.result()
            .select("log_file", "start_line", "last_message", "restarted")
            .collect()
        )

    initial_records = [
        ("a", 1, 7000, "Run started"),
        ("a", 2, 7200, "Page 1"),
        ("b", 1, 7000, "Run started"),
    ]
    initial_records += [
        ("b", 2, 7001, "Page 1"),
        ("b", 3, 7002, "Page 2"),
        ("b", 7, 7005, "Run finished"),
    ]
    assert process_batch(0, *initial_records, ("other", 1, 8280, "just in time")) == []
    assert process_batch(1, ("other", 2, 8281, "too late")) == [
        ("a", 1, "Page 1", False)
    ]
    late_records = [
        ("b", 5, 7003, "Run started again"),
        ("a", 3, 7100, "Page 2"),
        initial_records[0],
    ]
    for _ in range(2):
        assert process_batch(2, *late_records) == [
            ("a", 1, "Page 2", False),
            ("b", 1, "Page 2", True),
        ]
    assert (
        process_batch(3, ("a", 4, 7201, "Page 3"), ("b", 4, 7002, "Run finished")) == []
    )
    events = (
        get_alert_events_table(spark, str(tmp_path))
        .read()
        .select("batch_id", "log_file", "event")
        .collect()
    )
    assert sorted(events) == [
        (1, "a", "raised"),
        (2, "b", "raised"),
        (3, "a", "withdrawn"),
        (3, "b", "withdrawn"),
    ]


def test_silent_category_times_out_once_and_late_loads_are_still_processed(
    spark, tmp_path
):
    landing_dir = Path(table_path(tmp_path, "shop_a_rows"))
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()

    def timestamp_at(hour_offset):
        """Return the timestamp `hour_offset` hours after a base time in the session time zone's DST gap."""
        return datetime(2026, 3, 8, 2, 30) + timedelta(hours=hour_offset)

    def restart_with_loads(**load_hours):
        rows = [
            {"source": "shop_a", "category": category, "loaded_at": timestamp_at(hour)}
            for category in load_hours
            for hour in load_hours[category]
        ]
        pq.write_table(
            make_arrow_table("shop_a_rows", rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        job = silent_categories(
            {"shop_a": read_table_stream(spark, str(tmp_path), "shop_a_rows")},
            output_dir,
        )
        return sorted(
            replace(job, state_partitions=2).catch_up().drop("source").collect()
        )

    expected_alerts = [("late", timestamp_at(0), None), ("lost", timestamp_at(0), None)]
    assert (
        restart_with_loads(late=[0], lost=[0], punctual=[1], steady=[1, 37] * 15_000)
        == expected_alerts
    )
    assert restart_with_loads(late=[0, 20], lost=[36.5]) == [
        ("lost", timestamp_at(0), timestamp_at(36.5))
    ]
    events = (
        get_silence_events_table(spark, output_dir)
        .read()
        .orderBy("batch_id", "category")
        .select("category", "event")
        .collect()
    )
    assert events == [
        ("late", "raised"),
        ("lost", "raised"),
        ("late", "withdrawn"),
        ("lost", "ended"),
    ]


def test_late_row_corrects_report_for_its_date_and_the_next_observed_date(
    spark, tmp_path
):
    def process_batch(batch_id, *rows):
        job = price_report(
            {"shop_a": make_df(spark, "shop_a_rows", rows)}, str(tmp_path)
        )
        job.add_batch(job.stream, batch_id)
        return {
            (row.category, (row.price_date - make_date()).days): row[3:]
            for row in job.result().collect()
        }

    initial_rows = [
        make_shop_row("shop_a", "1", 5, 2.0, category="x"),
        make_shop_row("shop_a", "1", 400, 4.0, category="y"),
    ]
    new_product = (1, 1, 0, 0, None, None)
    price_doubled = (1, 0, 1, 0, 2.0, None)
    price_halved = (1, 0, 0, 1, None, 0.5)
    assert process_batch(0, *initial_rows) == {
        ("x", 5): new_product,
        ("y", 400): pytest.approx(price_doubled),
    }
    late_rows = [
        make_shop_row("shop_a", "1", day, price, category="z", late=500)
        for day, price in ((0, 4.0), (5, 8.0))
    ]
    assert process_batch(1, *late_rows) == {
        ("z", 0): new_product,
        ("z", 5): pytest.approx(price_doubled),
        ("y", 400): pytest.approx(price_halved),
    }


def test_metrics_are_recorded_once_per_batch_despite_multiple_actions(
    spark, data_dirs, tmp_path
):
    metrics = BatchMetrics(spark, str(tmp_path))
    stream_df = metrics.watch(
        replay_table(spark, data_dirs["odd"], "listing_pages"), "pages"
    )
    job = StreamJob(
        stream_df,
        str(tmp_path),
        lambda batch_df, _: (batch_df.count(), batch_df.collect()),
        metrics.read,
    )
    metrics.run(job, availableNow=True)

    pages = read_table_rows(data_dirs["odd"], "listing_pages")
    metrics_df = metrics.read().filter("elapsed_seconds > 0")
    totals = (
        metrics_df.groupBy("input_name", "column_name")
        .sum("batch_id", "line_count", "null_count")
        .collect()
    )
    expected = [
        (
            "pages",
            column,
            0 + 1 + 2,
            len(pages),
            sum(page[column] is None for page in pages),
        )
        for column in pages[0]
    ]
    assert sorted(totals) == sorted(expected)


def test_replay_table_emits_all_rows_across_multiple_batches(
    spark, data_dirs, tmp_path
):
    batches = []
    writer = (
        replay_table(spark, data_dirs["sf0.01"], "listing_pages")
        .select("fetch_id")
        .writeStream
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append([row.fetch_id for row in batch_df.collect()])
    )
    writer.option("checkpointLocation", str(tmp_path)).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert len(batches) == 3
    source_rows = read_table_rows(data_dirs["sf0.01"], "listing_pages")
    assert sorted(sum(batches, [])) == sorted(row["fetch_id"] for row in source_rows)
