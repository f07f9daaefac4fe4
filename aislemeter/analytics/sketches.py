"""Approximate aggregations over the full history, using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
)

from aislemeter.functions.numbers import to_cents

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
ACTIVITY_WINDOWS = (1, 7, 28)
# 2^14 registers give a relative standard error of 0.8%.
_REGISTER_BITS = 14
# With this many counters, the frequent-items sketch's error is below 0.1% of the total row count.
_TRACKED_PRICE_POINTS = 8192


def estimate_price_quantiles(
    valid_observations: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate price `percentiles` to within `rank_error`, per shop and overall (source 'all')."""
    percentile_prices = percentile_approx(
        "price",
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / rank_error),
    )
    shop_stats = valid_observations.rollup("source").agg(
        count("*").alias("price_count"), percentile_prices.alias("prices")
    )
    quantiles = shop_stats.filter(col("price_count") > 0).select(
        "*",
        explode(map_from_arrays(lit(list(percentiles)), "prices")).alias(
            "percentile", "price"
        ),
    )
    return quantiles.select("source", "percentile", "price_count", "price").fillna(
        {"source": "all"}
    )


def build_daily_product_sketches(valid_observations: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of product IDs for each shop and day."""
    return valid_observations.groupBy("source", "price_date").agg(
        count("*").alias("row_count"),
        hll_sketch_agg("product_id", _REGISTER_BITS).alias("sketch"),
    )


def estimate_active_products(
    sketches: DataFrame, window_days: Sequence[int] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Count rows and estimate distinct products over trailing windows ending on each day in `sketches`."""
    grouped_by_window = (
        sketches.withColumn("window_days", explode(lit(list(window_days))))
        .withColumn("age", explode(sequence(lit(0), col("window_days") - 1)))
        .groupBy(
            "source", date_add("price_date", "age").alias("price_date"), "window_days"
        )
    )
    estimates = grouped_by_window.agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("product_estimate"),
        F.min("age").alias("age"),
    )
    return estimates.filter(col("age") == 0).drop("age")


def find_frequent_prices(
    valid_observations: DataFrame, min_share: float = 0.009
) -> DataFrame:
    """Find prices estimated to occur in at least `min_share` of a shop's rows."""
    k = math.ceil(2 / min_share)
    top_prices = call_function(
        "approx_top_k", to_cents(col("price")), lit(k), lit(_TRACKED_PRICE_POINTS)
    )
    shop_stats = valid_observations.groupBy("source").agg(
        count("*").alias("total_rows"), top_prices.alias("points")
    )
    return (
        shop_stats.select("*", inline("points").alias("cents", "row_estimate"))
        .filter(col("row_estimate") >= min_share * col("total_rows"))
        .select("source", "cents", "total_rows", "row_estimate")
    )
