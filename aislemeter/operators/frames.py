"""Helpers to union, validate, deduplicate and expand DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def require_columns(rows: DataFrame, required: Sequence[str], description: str) -> None:
    """Raise `ValueError` if `rows` is missing any of the `required` columns."""
    missing = [name for name in required if name not in rows.columns]
    if missing:
        raise ValueError(f"{description} lack the columns {', '.join(missing)}")


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter that uses it, but never through a generator. The
    projection comes first because subexpression elimination only applies there.
    """
    projected = rows.withColumn(
        "_values", struct(*[value.alias(name) for name, value in columns.items()])
    )
    return projected.select("*", inline(array("_values"))).drop("_values")


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores ahead of expensive processing. Large scans aren't shuffled."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < 2 * parallelism
        else rows
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key when sorted by `order_by`."""
    return top_n_per_key(rows, keys, 1, *order_by).drop("place")


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top `n` rows per key, ranked in `place`. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def cross_join_days(
    rows: DataFrame, dates_df: DataFrame, date_column: str
) -> DataFrame:
    """Cross join `rows` with the distinct dates in `dates_df`. Calendar days are few enough to fit in one array."""
    days = (
        dates_df.select(date_column).distinct().agg(collect_list(date_column)).scalar()
    )
    return rows.withColumn(date_column, days).withColumn(
        date_column, explode(date_column)
    )


def explode_range(
    rows: DataFrame, end_column: str, name: str, block_size: int = 100_000
) -> DataFrame:
    """Explode each row over `name` = 1 to `end_column`. Very long ranges are split into blocks across tasks."""
    block_starts = explode(
        sequence(lit(1).cast("bigint"), col(end_column), lit(block_size))
    )
    blocks = rows.filter(col(end_column) > 0).withColumn(name, block_starts)
    blocks = blocks.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *blocks.columns
    )
    return blocks.withColumn(
        name, explode(sequence(name, least(end_column, col(name) + block_size - 1)))
    )


def equal_frequency_ranges(
    rows: DataFrame, column: str, num_ranges: int
) -> list[Column]:
    """Return predicates that split `column` into `num_ranges` ascending ranges with roughly equal row counts."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    # Collect the bounds as strings because Python would interpret a naive timestamp in its local time zone.
    bounds = (
        rows.agg(
            percentile_approx(column, quantiles, 100).cast("array<string>")
        ).first()[0]
        if quantiles
        else None
    )
    above_bounds = [
        col(column) > lit(bound).cast(rows.schema[column].dataType)
        for bound in bounds or []
    ]
    return [
        above_low & ~above_high
        for above_low, above_high in pairwise([lit(True), *above_bounds, lit(False)])
    ]
