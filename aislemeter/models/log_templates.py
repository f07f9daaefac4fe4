"""Unsupervised extraction of message templates from scraper logs.

Each logging statement emits one template. Messages are grouped by call site and first token. Tokens that occur in
nearly all of a group's messages are treated as constant text, and the rest as parameters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    datediff,
    explode,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from aislemeter.operators.skew import salted_join
from aislemeter.sources.scratch import materialize

PARAMETER_PLACEHOLDER = "<*>"
_NUMERIC_TOKEN_PATTERN = r"(?<!\S)(?=\S*?[0-9])\S++"
_PARAMETER_RUN_PATTERN = r"<\*>(?: <\*>)++"


def _aggregate_masked_messages(records: DataFrame) -> DataFrame:
    """Mask tokens containing digits and aggregate by statement and message, which greatly reduces the row count."""
    tokens = split(
        regexp_replace("message", _NUMERIC_TOKEN_PATTERN, PARAMETER_PLACEHOLDER), " "
    )
    statement = struct(
        "level", "func", "code_line", col("words")[0].alias("first_word")
    )
    messages = (
        records.withColumn("words", tokens)
        .groupBy(statement.alias("statement"), "words")
        .agg(
            count("*").alias("record_count"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            F.min("message").alias("example"),
        )
    )
    return materialize(messages, "shapes")


def _find_constant_tokens(messages: DataFrame, min_support: float) -> DataFrame:
    totals = messages.groupBy("statement").agg(F.sum("record_count").alias("total"))
    token_counts = (
        messages.withColumn("word", explode(array_distinct("words")))
        .groupBy("statement", "word")
        .agg(F.sum("record_count").alias("uses"))
    )
    constants = salted_join(token_counts, totals, ["statement"], ["word"]).filter(
        col("uses") >= min_support * col("total")
    )
    return constants.groupBy("statement").agg(collect_list("word").alias("fixed"))


def extract_log_templates(
    records: DataFrame,
    min_support: float = 0.8,
    rare_threshold: float = 0.001,
    new_window_days: int = 7,
) -> DataFrame:
    """Return one row per log level and template, with its count, first and last timestamps and an example.

    A template `is_rare` if its share of all `records` is below `rare_threshold`, and `is_new` if it first appears in
    the last `new_window_days` days of the logs.
    """
    messages = _aggregate_masked_messages(records)
    masked = transform(
        "words",
        lambda token: when(array_contains("fixed", token), token).otherwise(
            PARAMETER_PLACEHOLDER
        ),
    )
    template = regexp_replace(
        array_join(masked, " "), _PARAMETER_RUN_PATTERN, PARAMETER_PLACEHOLDER
    )
    templates = (
        salted_join(
            messages,
            _find_constant_tokens(messages, min_support),
            ["statement"],
            ["words"],
        )
        .groupBy("statement.level", template.alias("template"))
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.max(struct("record_count", "example"))["example"].alias("example"),
        )
    )
    log_stats = messages.agg(
        struct(F.sum("record_count").alias("records"), F.max("last_at").alias("end"))
    ).scalar()
    share = col("record_count") / col("logs.records")
    age_days = datediff(col("logs.end").cast("date"), col("first_at").cast("date"))
    flags = {
        "share": share,
        "is_rare": share < rare_threshold,
        "is_new": age_days < new_window_days,
    }
    return templates.withColumn("logs", log_stats).withColumns(flags).drop("logs")
