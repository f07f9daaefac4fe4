"""Salted joins that distribute hot keys across many tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from aislemeter.session import get_shuffle_partitions
from aislemeter.sources.scratch import materialize

ROWS_PER_SPLIT = 200_000
_MIN_ROWS_PER_TASK = 200


def balanced_rows_per_task(df: DataFrame, row_count: int | None = None) -> int:
    """Return the rows per task in a balanced shuffle of the materialized `df`. Larger keys would cause stragglers.

    Triggers a count unless `row_count` is given.
    """
    row_count = df.count() if row_count is None else row_count
    return min(
        max(row_count // get_shuffle_partitions(df.sparkSession), _MIN_ROWS_PER_TASK),
        ROWS_PER_SPLIT,
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], rows_per_split: int) -> DataFrame:
    """Return the keys with more than `rows_per_split` rows, with the number of salt buckets each needs in `_splits`.

    The result is materialized so that Spark knows its size: it broadcasts a small result, uses a shuffle join that
    adaptive query execution (AQE) can split for a large one, and eliminates the join for an empty one.
    """
    split_counts = df.groupBy(*keys).agg(
        ceil(count("*") / rows_per_split).cast("int").alias("_splits")
    )
    hot_keys = materialize(split_counts.filter(col("_splits") > 1), "hot-keys")
    return hot_keys.limit(0) if hot_keys.count() == 0 else hot_keys


def add_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Assign each row to one of its key's `_salt` buckets. Hashing keeps the salt deterministic across task retries."""
    salt = coalesce(pmod(xxhash64(*salt_cols), col("_splits")).cast("int"), lit(0))
    return (
        df.join(hot_keys, list(keys), "left").withColumn("_salt", salt).drop("_splits")
    )


def replicate_across_salts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row once per `_salt` value of its key."""
    salts = explode(sequence(lit(0), coalesce("_splits", lit(1)) - 1))
    return (
        df.join(hot_keys, list(keys), "left").withColumn("_salt", salts).drop("_splits")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Join `lookup` to `df`, salting the hot keys of `df` with a hash of `salt_cols`.

    AQE can't split a skewed join whose other side was just aggregated on the join keys, which is the common case
    here. Only the lookup rows of hot keys are replicated. `how` is any join type that doesn't keep unmatched lookup
    rows. The keys of `df` are counted eagerly, so it should be materialized or cheap to compute.
    """
    hot_keys = find_hot_keys(df, keys, rows_per_split)
    salted_df = add_salt(df, hot_keys, keys, salt_cols)
    return salted_df.join(
        replicate_across_salts(lookup, hot_keys, keys), [*keys, "_salt"], how
    ).drop("_salt")


def filter_latest_version(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Return the rows of each key's latest version, deduplicated by `item_col`. A key may have any number of items."""
    latest = (
        df.groupBy(*keys)
        .agg(F.max(struct(*version_cols)).alias("latest"))
        .select(*keys, "latest.*")
    )
    return salted_join(
        df, latest, latest.columns, [item_col], "left_semi"
    ).dropDuplicates([*keys, item_col])[df.columns]
