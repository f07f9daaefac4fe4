"""Running aggregates over groups too large for a single window partition.

A window function processes each group in one task. Here each group is split into ordered blocks: one window runs
within each block, and a second window over one row per block supplies the aggregate of all preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, spark_partition_id

from aislemeter.sources.scratch import materialize


def with_range_blocks(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `block`, the id of each row's range partition by `order_by`. Blocks are balanced for any distribution.

    Range boundaries are sampled, so the result is materialized to give all downstream readers the same blocks.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("block", spark_partition_id()),
        "blocks",
    )


def _with_preceding_block_totals(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    agg_fn: Callable[[Column], Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add `_block` and a column per entry in `values`, aggregated with `agg_fn` over the group's preceding blocks."""
    rows_with_block = rows.withColumn("_block", block)
    block_totals = rows_with_block.groupBy(*keys, "_block").agg(
        *[agg_fn(value).alias(name) for name, value in values.items()]
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = block_totals.withColumns(
        {name: agg_fn(col(name)).over(preceding_window) for name in values}
    )
    return rows_with_block.join(preceding_totals, [*keys, "_block"])


def _block_window(
    keys: Sequence[str], order_by: Sequence[str], frame_end: int
) -> WindowSpec:
    return (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    **values: Column
) -> DataFrame:
    """Add the cumulative sum of each of `values` per group. `block` must be non-decreasing along `order_by`."""
    running_window = _block_window(keys, order_by, Window.currentRow)
    sums = {
        name: coalesce(name, lit(0)) + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return (
        _with_preceding_block_totals(rows, keys, block, F.sum, values)
        .withColumns(sums)
        .drop("_block")
    )


def preceding_maxima(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    **values: Column
) -> DataFrame:
    """Add the maximum of each of `values` over the group's preceding rows, excluding the current row.

    `block` must be non-decreasing along `order_by`. For a struct that starts with those columns, this acts like `lag`.
    """
    preceding_window = _block_window(keys, order_by, -1)
    maxima = {
        name: greatest(name, F.max(value).over(preceding_window))
        for name, value in values.items()
    }
    return (
        _with_preceding_block_totals(rows, keys, block, F.max, values)
        .withColumns(maxima)
        .drop("_block")
    )
