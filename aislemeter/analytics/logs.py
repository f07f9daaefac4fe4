"""Parse scraper logs into records and summarize runs, shop status and error causes.

`lines_df` has the schema of the `log_lines` table, which may contain duplicate lines. A single file can be very long,
so order-dependent operations are partitioned into blocks of lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    left,
    length,
    lit,
    max_by,
    min_by,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    try_element_at,
    when,
)

from aislemeter.functions.dates import DASHED_DATE_PATTERN
from aislemeter.functions.numbers import block_index
from aislemeter.operators.frames import with_columns_evaluated_once
from aislemeter.operators.running import preceding_maxima, running_sums
from aislemeter.shops import CATEGORY_DAY_KEY, SHOPS

LINES_PER_BLOCK = 100_000
RUN_STARTED = "Run started"
RUN_FINISHED = "Run finished"
LEVELS = ("INFO", "WARNING", "ERROR", "CRITICAL")
ERROR_LEVELS = ("ERROR", "CRITICAL")

# Record header format: time - logger - level - file:line - function - message.
_SEPARATOR = " - "
_TIMESTAMP_PATTERN = (
    f"{DASHED_DATE_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9],[0-9]{{3}}"
)
_RECORD_HEADER_PATTERN = r"\A" + _SEPARATOR.join(
    [_TIMESTAMP_PATTERN, "[^ ]++", "[^ ]++", "[^ ]+:[0-9]{1,9}", "[^ ]++", ""]
)
_RECORD_FIELDS = (
    "logged_at",
    "logger",
    "level",
    "code_file",
    "code_line",
    "func",
    "message",
)
_EXCEPTION_PATTERN = r"(?:\A|(?<=\n))([A-Za-z0-9._]*(?:Error|Exception))(?=[:\n]|\z)"
_SAVED_ROWS_PATTERN = r"(?s)\ASaved ([0-9]{1,9}) rows for (.*)\z"


def is_error() -> Column:
    """Return whether a record has an error log level."""
    return col("level").isin(*ERROR_LEVELS)


def with_record_fields(lines_df: DataFrame) -> DataFrame:
    """Add the record fields parsed from each header line. The fields are null for all other lines."""
    text, parts = col("line_text"), col("parts")
    split_df = with_columns_evaluated_once(
        lines_df,
        parts=when(text.rlike(_RECORD_HEADER_PATTERN), split(text, _SEPARATOR, 6)),
    )
    timestamped_df = with_columns_evaluated_once(
        split_df,
        logged_at=replace(parts[0], lit(","), lit(".")).try_cast("timestamp_ntz"),
    )
    code_line = substring_index(parts[3], ":", -1)
    fields = {
        "logger": parts[1],
        "level": parts[2],
        "code_file": left(parts[3], length(parts[3]) - length(code_line) - 1),
        "code_line": code_line.cast("int"),
        "func": parts[4],
        "message": parts[5],
    }
    is_header = col("logged_at").isNotNull()
    return timestamped_df.withColumns(
        {name: when(is_header, value) for name, value in fields.items()}
    ).drop("parts")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines using `with_record_fields` and deduplicate them. Only continuation lines keep their `line_text`."""
    parsed_df = with_record_fields(lines_df.select("log_file", "line_no", "line_text"))
    return parsed_df.withColumn(
        "line_text", when(col("logged_at").isNull(), col("line_text"))
    ).distinct()


def get_header_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that start a record."""
    return parsed_df.filter(col("logged_at").isNotNull()).select(
        "log_file", "line_no", *_RECORD_FIELDS
    )


def get_continuation_lines(parsed_df: DataFrame) -> DataFrame:
    """Return non-header lines with their header's line number as `record_line` (null before a file's first record)."""
    line_no = col("line_no")
    lines_df = parsed_df.select("log_file", "line_no", "line_text")
    header_line_no = when(col("line_text").isNull(), line_no)
    block = block_index(line_no, LINES_PER_BLOCK)
    return preceding_maxima(
        lines_df, ["log_file"], ["line_no"], block, record_line=header_line_no
    ).dropna(subset="line_text")


def _aggregate_per_record(continuation_df: DataFrame, agg_expr: Column) -> DataFrame:
    attached_df = continuation_df.filter(col("record_line").isNotNull())
    return (
        attached_df.groupBy("log_file", "record_line")
        .agg(agg_expr)
        .withColumnRenamed("record_line", "line_no")
    )


def log_records(parsed_df: DataFrame, continuation_df: DataFrame) -> DataFrame:
    """Return one row per record, with its continuation lines (such as a traceback) concatenated in `detail`."""
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    details_df = _aggregate_per_record(
        continuation_df, array_join(sorted_lines["line_text"], "\n").alias("detail")
    )
    return get_header_lines(parsed_df).join(details_df, ["log_file", "line_no"], "left")


def get_shop_log_records(parsed_df: DataFrame) -> DataFrame:
    """Return the header lines logged by shop scrapers, with the shop as `source`."""
    shop_records_df = get_header_lines(parsed_df).filter(
        col("code_file").isin([f"{shop}.py" for shop in SHOPS])
    )
    return shop_records_df.withColumn("source", substring_index("code_file", ".", 1))


def summarize_scraper_runs(records_df: DataFrame) -> DataFrame:
    """Summarize each run in `get_shop_log_records` output. A run lasts until its shop starts again in the same file."""
    message = col("message")
    scraper_key = ["log_file", "source"]
    start_flag = message.startswith(RUN_STARTED).cast("int")
    numbered_df = running_sums(
        records_df,
        scraper_key,
        ["line_no"],
        block_index(col("line_no"), LINES_PER_BLOCK),
        run_no=start_flag,
    )
    return (
        numbered_df.filter(col("run_no") > 0)
        .groupBy(*scraper_key, col("run_no").cast("int").alias("run_no"))
        .agg(
            min_by("logged_at", "line_no").alias("started_at"),
            max_by("logged_at", "line_no").alias("ended_at"),
            bool_or(message == RUN_FINISHED).alias("finished"),
            count_if(message.startswith("Saved ")).alias("saved_files"),
            *[
                count_if(col("level") == level).alias(f"{level.lower()}_count")
                for level in LEVELS
            ],
        )
    )


def provider_status(lines_df: DataFrame) -> DataFrame:
    """Classify each shop's status per log file as 'silent', 'stopped', 'errors', 'warnings' or 'ok'."""
    scraper_key = ["log_file", "source"]
    expected_df = (
        lines_df.select("log_file")
        .distinct()
        .withColumn("source", explode(lit(list(SHOPS))))
    )
    activity_df = (
        get_shop_log_records(parse_lines(lines_df))
        .groupBy(*scraper_key)
        .agg(
            count_if(col("level") == "WARNING").alias("warning_count"),
            count_if(is_error()).alias("error_count"),
            max_by("logged_at", "line_no").alias("last_at"),
            max_by("message", "line_no").alias("last_message"),
        )
    )
    status = (
        when(col("last_at").isNull(), "silent")
        .when(col("last_message") != RUN_FINISHED, "stopped")
        .when(col("error_count") > 0, "errors")
        .when(col("warning_count") > 0, "warnings")
        .otherwise("ok")
    )
    summary_df = expected_df.join(activity_df, scraper_key, "left").fillna(
        0, ["warning_count", "error_count"]
    )
    return summary_df.select(
        *scraper_key,
        status.alias("status"),
        "warning_count",
        "error_count",
        "last_at",
        "last_message",
    )


def summarize_error_causes(parsed_df: DataFrame) -> DataFrame:
    """Aggregate errors by code file and the last exception in their traceback, or 'unknown' if there is none."""
    last_exception = try_element_at(
        regexp_extract_all("line_text", lit(_EXCEPTION_PATTERN), 1), lit(-1)
    )
    exception_lines_df = (
        get_continuation_lines(parsed_df)
        .withColumn("cause", last_exception)
        .dropna(subset="cause")
    )
    causes_df = _aggregate_per_record(
        exception_lines_df, max_by("cause", "line_no").alias("cause")
    )
    errors_df = (
        get_header_lines(parsed_df)
        .filter(is_error())
        .join(causes_df, ["log_file", "line_no"], "left")
    )
    return (
        errors_df.fillna({"cause": "unknown"})
        .groupBy("code_file", "cause")
        .agg(
            count("*").alias("record_count"),
            count_distinct("log_file").alias("file_count"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )


def reconcile_row_counts(
    records_df: DataFrame, snapshot_sizes_df: DataFrame
) -> DataFrame:
    """Compare the saved row counts in `get_shop_log_records` output with the loaded counts, per category and day."""
    saves_df = records_df.filter(col("message").rlike(_SAVED_ROWS_PATTERN)).select(
        "source",
        regexp_extract("message", _SAVED_ROWS_PATTERN, 2).alias("category"),
        col("logged_at").cast("date").alias("price_date"),
        regexp_extract("message", _SAVED_ROWS_PATTERN, 1).cast("bigint").alias("rows"),
    )
    logged_counts_df = saves_df.groupBy(*CATEGORY_DAY_KEY).agg(
        count("*").alias("save_count"), F.sum("rows").alias("logged_rows")
    )
    logged = col("logged_rows")
    loaded = coalesce("row_count", lit(0))
    verdict = (
        when(loaded == logged, "match")
        .when(loaded == 0, "lost")
        .when(loaded < logged, "short")
    )
    return logged_counts_df.join(
        snapshot_sizes_df, list(CATEGORY_DAY_KEY), "left"
    ).select(
        *logged_counts_df.columns,
        loaded.alias("loaded_rows"),
        verdict.otherwise("surplus").alias("verdict"),
    )
