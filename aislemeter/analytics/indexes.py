"""Price indexes per category. Each product is assigned to the category of its latest daily price."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    exp,
    lag,
    last,
    log,
    max_by,
    struct,
    when,
)

from aislemeter.analytics.observations import (
    product_history_window,
    product_timeline_window,
)
from aislemeter.functions.dates import week_start
from aislemeter.operators.panels import fit_panels
from aislemeter.shops import CATEGORY_KEY, CATEGORY_DAY_KEY, PRODUCT_KEY

BASE_LEVEL = 100


def compute_chained_index(daily_df: DataFrame) -> DataFrame:
    """Compute a daily chained Jevons index. Each link compares products priced on a category's consecutive dates."""
    product_window = product_timeline_window()
    log_ratios_df = daily_df.select(
        "source",
        last("category").over(product_history_window()).alias("category"),
        "price_date",
        lag("price_date").over(product_window).alias("seen_before"),
        log(col("cents") / lag("cents").over(product_window)).alias("log_ratio"),
    )
    # seen_before is never later than the category's previous date, so only the latest seen_before can match that date.
    category_days_df = (
        log_ratios_df.groupBy(*CATEGORY_DAY_KEY, "seen_before")
        .agg(count("*").alias("products"), avg("log_ratio").alias("log_ratio"))
        .groupBy(*CATEGORY_DAY_KEY)
        .agg(F.max(struct("seen_before", "products", "log_ratio")).alias("latest"))
    )
    category_window = Window.partitionBy(*CATEGORY_KEY).orderBy("price_date")
    is_link = col("latest.seen_before") == lag("price_date").over(category_window)
    links_df = category_days_df.select(
        *CATEGORY_DAY_KEY,
        when(is_link, col("latest.products")).otherwise(0).alias("matched_products"),
        when(is_link, col("latest.log_ratio")).otherwise(0).alias("log_link"),
    )
    return links_df.select(
        *CATEGORY_DAY_KEY,
        "matched_products",
        exp("log_link").alias("link_ratio"),
        (BASE_LEVEL * exp(F.sum("log_link").over(category_window))).alias(
            "price_index"
        ),
    )


def _collect_log_price_series(
    prices_df: DataFrame, period_column: str, cents: Column
) -> DataFrame:
    series = collect_list(struct(period_column, log(cents).alias("log_price")))
    return prices_df.groupBy(*PRODUCT_KEY).agg(
        max_by("category", period_column).alias("category"), series.alias("series")
    )


def _compute_matched_sums(
    presence: np.ndarray, log_prices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """For each pair of periods, count the products priced in both and sum their log prices in the second."""
    return presence.T @ presence, presence.T @ log_prices


def _solve_geks(matched: np.ndarray, log_totals: np.ndarray) -> tuple[np.ndarray, ...]:
    with np.errstate(invalid="ignore"):
        bilateral_log_index = (log_totals - log_totals.T) / matched
        bridged_log_index = bilateral_log_index[0][:, None] + bilateral_log_index
        bridge_counts = np.count_nonzero(~np.isnan(bridged_log_index), axis=0)
        return bridge_counts, BASE_LEVEL * np.exp(
            np.nansum(bridged_log_index, axis=0) / bridge_counts
        )


def compute_multilateral_index(daily_df: DataFrame) -> DataFrame:
    """Compute a weekly GEKS-Jevons index, which avoids chain drift as promoted products enter and leave the sample.

    Each week is compared with the category's first week through every bridge week that shares products with both.
    """
    weekly_df = (
        daily_df.repartition(*PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY, week_start(col("price_date")).alias("week_start"))
        .agg(
            avg("cents").alias("mean_cents"),
            max_by("category", "price_date").alias("category"),
        )
    )
    series_df = _collect_log_price_series(weekly_df, "week_start", col("mean_cents"))
    output_schema = "week_start date, bridge_weeks bigint, price_index double"
    return fit_panels(
        series_df, CATEGORY_KEY, _compute_matched_sums, _solve_geks, output_schema
    )


def _compute_within_product_sums(
    presence: np.ndarray, log_prices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """For each pair of days, sum the weights and weighted log prices of products priced on both (weight = 1 / days priced)."""
    weighted_presence = presence / presence.sum(axis=1, keepdims=True)
    return weighted_presence.T @ presence, weighted_presence.T @ log_prices


def _find_connected_to_first(adjacency: np.ndarray) -> np.ndarray:
    visited = np.zeros(len(adjacency), dtype=bool)
    frontier = adjacency[0]
    while frontier.any():
        visited |= frontier
        frontier = adjacency[frontier].any(axis=0) & ~visited
    return visited


def _solve_day_effects(
    weights: np.ndarray, log_totals: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Solve for the day effects. With product effects eliminated, the normal equations form a graph Laplacian over days."""
    product_counts = weights.sum(axis=0)
    laplacian = np.diag(product_counts) - weights
    deviations = log_totals.sum(axis=0) - log_totals.sum(axis=1)
    free_indices = np.flatnonzero(_find_connected_to_first(weights > 0))[1:]
    day_effects = np.full(len(weights), np.nan)
    day_effects[0] = 0
    day_effects[free_indices] = np.linalg.solve(
        laplacian[np.ix_(free_indices, free_indices)], deviations[free_indices]
    )
    return np.rint(product_counts).astype(np.int64), BASE_LEVEL * np.exp(day_effects)


def compute_fixed_effects_index(daily_df: DataFrame) -> DataFrame:
    """Compute a daily time-product-dummy index: the exact least-squares fit of ln(cents) = product effect + day effect.

    The index is null on days that are not connected to the category's first day by a chain of shared products.
    """
    series_df = _collect_log_price_series(daily_df, "price_date", col("cents"))
    output_schema = "price_date date, product_count bigint, price_index double"
    return fit_panels(
        series_df,
        CATEGORY_KEY,
        _compute_within_product_sums,
        _solve_day_effects,
        output_schema,
    )
