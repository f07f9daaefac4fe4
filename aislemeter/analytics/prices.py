"""Analyze product price movements over time. `daily_df` is always the output of `observations.daily_prices`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    product,
    sequence,
    size,
    struct,
    when,
)

from aislemeter.analytics.observations import (
    day_range_window,
    product_history_window,
    product_timeline_window,
)
from aislemeter.functions.dates import week_start
from aislemeter.functions.numbers import array_median, geometric_mean
from aislemeter.operators.frames import top_n_per_key
from aislemeter.shops import CATEGORY_DAY_KEY, PRODUCT_KEY, PRODUCT_DAY_KEY


def change_direction() -> Column:
    """Return the direction, 'up' or 'down', of a `price_changes` row."""
    return when(col("cents") > col("previous_cents"), "up").otherwise("down")


def price_changes(daily_df: DataFrame) -> DataFrame:
    """Return daily prices that differ from the product's previous one, with previous_date, previous_cents and ratio."""
    timeline_window = product_timeline_window()
    with_previous_df = daily_df.withColumns(
        {
            "previous_date": lag("price_date").over(timeline_window),
            "previous_cents": lag("cents").over(timeline_window),
        }
    )
    cents = col("cents")
    previous_cents = col("previous_cents")
    return with_previous_df.filter(cents != previous_cents).withColumn(
        "ratio", cents / previous_cents
    )


def summarize_category_moves(daily_df: DataFrame) -> DataFrame:
    """Count products, new products, rises and falls per category and day, with each direction's geometric mean ratio."""
    cents = col("cents")
    previous_cents = col("previous_cents")
    conditions = {"rise": cents > previous_cents, "fall": cents < previous_cents}
    with_previous_df = daily_df.withColumn(
        "previous_cents", lag(cents).over(product_timeline_window())
    )
    return with_previous_df.groupBy(*CATEGORY_DAY_KEY).agg(
        count("*").alias("product_count"),
        count_if(previous_cents.isNull()).alias("new_count"),
        *[
            count_if(condition).alias(f"{direction}_count")
            for direction, condition in conditions.items()
        ],
        *[
            geometric_mean(when(condition, cents / previous_cents)).alias(
                f"{direction}_ratio"
            )
            for direction, condition in conditions.items()
        ],
    )


def find_top_movers(daily_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` largest relative price rises and falls per shop and day."""
    # The quotient has 25 decimal places, enough to distinguish any two ratios of valid prices; a double is not.
    exact_ratio = col("cents").cast("decimal(24, 12)") / col("previous_cents").cast(
        "decimal(12, 0)"
    )
    sort_key = when(col("direction") == "up", -exact_ratio).otherwise(exact_ratio)
    group_cols = ["source", "price_date", "direction"]
    changes_df = price_changes(daily_df).withColumn("direction", change_direction())
    return top_n_per_key(changes_df, group_cols, top_n, sort_key, "product_id").select(
        *group_cols, "place", "product_id", "previous_cents", "cents", "ratio"
    )


def forward_fill_prices(daily_df: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Forward-fill price gaps between each product's first and last date, for at most `max_age_days`."""
    days_to_next = coalesce(
        datediff(lead("price_date").over(product_timeline_window()), "price_date"),
        lit(1),
    )
    spans_df = daily_df.withColumn("oldest", least(days_to_next - 1, lit(max_age_days)))
    filled_df = spans_df.withColumn("age_days", explode(sequence(lit(0), "oldest")))
    return filled_df.select(
        *PRODUCT_KEY,
        date_add("price_date", "age_days").alias("price_date"),
        "cents",
        "age_days",
    )


def compute_prior_lows(daily_df: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Return each daily price with the product's minimum and mean over the preceding `lookback_days` calendar days."""
    lookback_window = day_range_window(-lookback_days, -1)
    prior_stats_df = daily_df.select(
        *PRODUCT_DAY_KEY,
        "cents",
        count("*").over(lookback_window).alias("prior_days"),
        F.min("cents").over(lookback_window).alias("prior_low_cents"),
        avg("cents").over(lookback_window).alias("prior_mean_cents"),
    )
    return prior_stats_df.withColumn(
        "is_new_low", coalesce(col("cents") < col("prior_low_cents"), lit(False))
    )


def compute_weekly_bars(daily_df: DataFrame) -> DataFrame:
    """Compute the open, close, low, high, mean and most frequent price per product and week. Weeks start on Monday."""
    week_key = [*PRODUCT_KEY, "week_start"]
    # A product has at most seven rows per week, so both aggregations can share one shuffle by product and week.
    price_levels_df = (
        daily_df.withColumn("week_start", week_start(col("price_date")))
        .repartition(*week_key)
        .groupBy(*week_key, "cents")
        .agg(
            count("*").alias("days"),
            F.min("price_date").alias("first"),
            F.max("price_date").alias("last"),
        )
    )
    return price_levels_df.groupBy(*week_key).agg(
        F.sum("days").alias("days_seen"),
        min_by("cents", "first").alias("open_cents"),
        max_by("cents", "last").alias("close_cents"),
        F.min("cents").alias("low_cents"),
        F.max("cents").alias("high_cents"),
        (F.sum(col("cents") * col("days")) / F.sum("days")).alias("mean_cents"),
        F.max(struct("days", "cents"))["cents"].alias("usual_cents"),
    )


def find_price_outliers(
    daily_df: DataFrame, radius_days: int = 14, factor: int = 4, min_rows: int = 5
) -> DataFrame:
    """Find prices at least `factor` times above or below the product's rolling median over `radius_days` either side."""
    cents = col("cents")
    median = col("median_cents")
    # Any median lies between the product's minimum and maximum price, so most products can skip the sliding window.
    has_wide_spread = F.max(cents).over(product_history_window()) >= factor * F.min(
        cents
    ).over(product_history_window())
    candidates_df = daily_df.withColumn("is_spread", has_wide_spread).filter(
        "is_spread"
    )
    rolling_stats_df = candidates_df.withColumn(
        "nearby", collect_list(cents).over(day_range_window(-radius_days, radius_days))
    ).select(
        *PRODUCT_DAY_KEY,
        "cents",
        size("nearby").cast("bigint").alias("window_rows"),
        array_median(col("nearby")).alias("median_cents"),
    )
    is_outlier = (cents >= factor * median) | (factor * cents <= median)
    return rolling_stats_df.filter(
        (col("window_rows") >= min_rows) & is_outlier
    ).withColumn("ratio", cents / median)


def estimate_spell_survival(daily_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of how long a new price lasts, by shop and change direction.

    A price still in effect on the product's last observed date is right-censored at that date.
    """
    changes_df = price_changes(
        daily_df.withColumn(
            "last_date", F.max("price_date").over(product_history_window())
        )
    )
    next_change_date = lead("price_date").over(product_timeline_window())
    spells_df = changes_df.select(
        "source",
        change_direction().alias("direction"),
        datediff(coalesce(next_change_date, "last_date"), "price_date").alias(
            "duration_days"
        ),
        next_change_date.isNotNull().alias("ended"),
    )
    durations_df = spells_df.groupBy("source", "direction", "duration_days").agg(
        count_if("ended").alias("changed"), count_if(~col("ended")).alias("censored")
    )
    duration_window = Window.partitionBy("source", "direction").orderBy("duration_days")
    at_risk_window = duration_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        durations_df.withColumn(
            "at_risk", F.sum(col("changed") + col("censored")).over(at_risk_window)
        )
        .withColumn(
            "survival",
            product(1 - col("changed") / col("at_risk")).over(duration_window),
        )
        .select(
            "source",
            "direction",
            "duration_days",
            "at_risk",
            "changed",
            "censored",
            "survival",
        )
    )
