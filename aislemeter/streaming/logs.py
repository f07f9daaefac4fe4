"""Streaming job over the scrapers' log lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, hour, make_dt_interval

from aislemeter.analytics.logs import (
    RUN_FINISHED,
    RUN_STARTED,
    is_error,
    get_shop_log_records,
    with_record_fields,
)
from aislemeter.streaming.job import StreamJob, build_distinct_summary_job


def provider_health(lines: DataFrame, output: str) -> StreamJob:
    """Maintain each shop's hourly counts of records, warnings, errors and runs. Redelivered lines are deduplicated."""
    logged_at = col("logged_at")
    log_date = logged_at.cast("date")
    count_conditions = {
        "warning_count": col("level") == "WARNING",
        "error_count": is_error(),
        "runs_started": col("message").startswith(RUN_STARTED),
        "runs_finished": col("message") == RUN_FINISHED,
    }
    records = get_shop_log_records(with_record_fields(lines)).select(
        "log_file",
        "line_no",
        "source",
        log_date.alias("log_date"),
        (
            log_date.cast("timestamp_ntz") + make_dt_interval(hours=hour(logged_at))
        ).alias("hour_start"),
        *[condition.alias(name) for name, condition in count_conditions.items()],
    )

    def summarize(distinct_records: DataFrame) -> DataFrame:
        by_hour = distinct_records.groupBy("source", "hour_start", "log_date")
        return by_hour.agg(
            count("*").alias("record_count"),
            *[count_if(name).alias(name) for name in count_conditions],
        )

    return build_distinct_summary_job(records, output, summarize, "log_date")
