"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from all model training."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0, lit(True)
    )


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def document_key() -> Column:
    """Return a non-null key for identifying and sorting documents: doc_id (nulls last), then a hash of the text."""
    return struct(
        col("doc_id").isNull().alias("no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(values: Column | str) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add each field of the `fields` struct as a column, replacing any existing column with the same name."""
    temp_col = _unique_column_name(df, "fields")
    with_struct_df = df.withColumn(temp_col, fields)
    return with_struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all columns of `df` in a `row` struct to avoid name collisions, and add `columns` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in columns.items()]
    )


def unpack_row(df: DataFrame, fields: Column) -> DataFrame:
    """Restore the columns nested by `pack_row` and add the fields of `fields`, evaluated before unpacking."""
    temp_col = _unique_column_name(df.select("row.*"), "result")
    return with_fields(
        df.select("row", fields.alias(temp_col)).select("row.*", temp_col),
        col(temp_col),
    ).drop(temp_col)
