"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    percentile,
    when,
)

from aislemeter.operators.skew import ROWS_PER_SPLIT, find_hot_keys
from aislemeter.sources.scratch import materialize

_BUCKETS_PER_DOUBLING = 64
_MIN_EXPONENT = -1075


def _log_bucket(value: Column) -> Column:
    """Return an order-preserving logarithmic bucket index for `value`. Each bucket is about 1% wide."""
    magnitude = ceil((log2(F.abs(value)) - _MIN_EXPONENT) * _BUCKETS_PER_DOUBLING)
    return coalesce(when(value > 0, magnitude).when(value < 0, -magnitude), lit(0))


def _bucketed_quantiles(
    counts: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles by building a histogram per group and sorting only the buckets with a target rank."""
    value = col(column)
    frequency = col("copies")
    start_rank = col("_below")
    group_size = col("_size")
    positions = {
        name: (group_size - 1) * quantile for name, quantile in quantiles.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (start_rank <= rank) & (rank < start_rank + frequency)

    def interpolate(position: Column) -> Column:
        low, high = (
            F.max(when(contains_rank(rank), value))
            for rank in (floor(position), ceil(position))
        )
        return when(low == high, low).otherwise(
            low + (high - low) * F.max(position - floor(position))
        )

    values = (
        counts.groupBy(*keys, column)
        .agg(F.sum(frequency).alias("copies"))
        .withColumn("_band", _log_bucket(value))
    )
    group_window = Window.partitionBy(*keys).orderBy("_band")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_conditions = [
        contains_rank(round_fn(position))
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]
    target_buckets = (
        values.groupBy(*keys, "_band")
        .agg(F.sum(frequency).alias("copies"))
        .withColumns(
            {
                "_below": F.sum(frequency).over(group_window) - frequency,
                "_size": F.sum(frequency).over(full_window),
            }
        )
        .filter(greatest(*rank_conditions))
        .drop("copies")
    )

    bucket_window = Window.partitionBy(*keys, "_band").orderBy(column)
    ranked = values.join(target_buckets, [*keys, "_band"]).withColumn(
        "_below", start_rank + F.sum(frequency).over(bucket_window) - frequency
    )
    return ranked.groupBy(*keys).agg(
        *[interpolate(position).alias(name) for name, position in positions.items()]
    )


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count each value per group as `copies`, including nulls. Scans `df` once and materializes the result."""
    return materialize(
        df.groupBy(*keys, column).agg(count("*").alias("copies")), "value-counts"
    )


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    max_rows: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Compute the named `quantiles` from `value_counts` output, with one row per group that has a non-null value.

    Quantile q lies at position q * (n - 1) of the n sorted values, interpolated linearly. Spark's `percentile` keeps
    all of a group's distinct values in one task's memory, so groups with more than `max_rows` distinct values use the
    bucketed algorithm, which is only planned if such groups exist.
    """
    counts = counts.filter(col(column).isNotNull())
    hot_keys = find_hot_keys(counts, keys, max_rows)
    percentiles = percentile(column, list(quantiles.values()), col("copies"))
    small_group_quantiles = (
        counts.join(hot_keys, list(keys), "left_anti")
        .groupBy(*keys)
        .agg(*[percentiles[index].alias(name) for index, name in enumerate(quantiles)])
    )
    return small_group_quantiles.unionByName(
        _bucketed_quantiles(
            counts.join(hot_keys, list(keys), "left_semi"), keys, column, quantiles
        )
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    max_rows: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Compute exact quantiles of `column` per group. See `quantiles_from_counts`."""
    return quantiles_from_counts(
        value_counts(df, keys, column), keys, column, quantiles, max_rows
    )
