"""Parse shipped log lines into records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aislemeter.analytics.logs import get_continuation_lines, log_records, parse_lines
from aislemeter.session import run_concurrently
from aislemeter.sources.scratch import materialize


def parse_logs(lines: DataFrame, output: str) -> DataFrame:
    """Write and return the `log_records` table. Orphan lines before a file's first record go to `stray_log_lines`."""
    spark = lines.sparkSession
    parsed = materialize(parse_lines(lines), "log-lines")
    continuations = materialize(get_continuation_lines(parsed), "further-lines")
    records = log_records(parsed, continuations)
    orphan_lines = continuations.filter(col("record_line").isNull()).drop("record_line")
    run_concurrently(
        spark,
        lambda: records.write.mode("overwrite").parquet(f"{output}/log_records"),
        lambda: orphan_lines.write.mode("overwrite").parquet(
            f"{output}/stray_log_lines"
        ),
    )
    return spark.read.schema(records.schema).parquet(f"{output}/log_records")
