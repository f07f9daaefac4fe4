"""Unit price analytics: prices per kilogram or litre, derived from the pack sizes in product names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    lag,
    last,
    lit,
    log,
    lower,
    struct,
    try_divide,
    when,
)

from aislemeter.analytics.cleaning import (
    apply_per_distinct_name,
    sold_by_weight,
    with_pack_contents,
)
from aislemeter.analytics.observations import (
    product_history_window,
    product_timeline_window,
    get_valid_observations,
)
from aislemeter.functions.dates import week_start
from aislemeter.functions.numbers import parse_price
from aislemeter.functions.text import trim
from aislemeter.operators.frames import top_n_per_key, with_columns_evaluated_once
from aislemeter.operators.quantiles import quantiles_from_counts
from aislemeter.operators.skew import salted_join
from aislemeter.shops import (
    CATEGORY_KEY,
    CATEGORY_DAY_KEY,
    PRODUCT_KEY,
    PRODUCT_DAY_KEY,
    SHOP_A,
)
from aislemeter.sources.scratch import materialize

# A shelf is a comparison group: one category, day and unit, since grams and millilitres aren't comparable.
SHELF_KEY = (*CATEGORY_DAY_KEY, "weight_unit")
# Maps the suffixes of shop_a's stated unit prices to standard units.
STATED_MEASURES = {"/kg": "g", "/lt": "ml"}
# Maps each contents unit to (pricing unit, contents units per pricing unit).
PRICED_UNITS = {"g": ("kg", 1000), "ml": ("l", 1000), "piece": ("piece", 1)}


def _with_amount(rows: DataFrame) -> DataFrame:
    contents = col("contents")
    contents_unit = col("contents_unit")
    size_exprs = [
        when(
            contents_unit == base_unit,
            struct(
                lit(pricing_unit).alias("unit"), (contents / divisor).alias("amount")
            ),
        )
        for base_unit, (pricing_unit, divisor) in PRICED_UNITS.items()
    ]
    with_size = with_pack_contents(rows).withColumn(
        "size", when(contents > 0, coalesce(*size_exprs))
    )
    return with_size.select(*rows.columns, "size.*")


def compute_whole_pack_prices(daily_prices: DataFrame) -> DataFrame:
    """Add the whole pack's `unit` and `amount`, parsed from the product name, and the `unit_price` in euros.

    All three are null if the weight, volume or count is missing from the name or is zero.
    """
    return apply_per_distinct_name(daily_prices, _with_amount).withColumn(
        "unit_price", try_divide(col("cents") / 100, "amount")
    )


def decompose_inflation(pack_prices: DataFrame) -> DataFrame:
    """Decompose each category's weekly unit price change into multiplicative repricing, promotion and pack factors.

    `pack_prices` is the output of `compute_whole_pack_prices`. Each price is paired with the product's previous price
    if their units match. Each factor multiplies its pairs' ratios and takes the nth root, where n is the number of
    products with at least one pair. Products are assigned to their latest category.
    """
    current = struct(
        "unit", "amount", "cents", col("promotion").isNotNull().alias("is_promoted")
    )
    previous = col("before")
    pairs = (
        pack_prices.withColumn(
            "category", last("category").over(product_history_window())
        )
        .filter(col("amount").isNotNull())
        .withColumn("before", lag(current).over(product_timeline_window()))
        .filter(previous["unit"] == col("unit"))
    )
    is_promotional = previous["is_promoted"] | current["is_promoted"]
    log_price_effect = log(col("cents") / previous["cents"])
    log_pack_effect = log(previous["amount"]) - log("amount")
    log_changes = {
        "regular_factor": when(is_promotional, 0).otherwise(log_price_effect),
        "promotion_factor": when(is_promotional, log_price_effect).otherwise(0),
        "pack_factor": log_pack_effect,
        "total_factor": log_price_effect + log_pack_effect,
    }
    grouped_by_product_week = pairs.groupBy(
        *PRODUCT_KEY, "category", week_start(col("price_date")).alias("week_start")
    )
    weekly_changes = grouped_by_product_week.agg(
        *[F.sum(change).alias(name) for name, change in log_changes.items()]
    )
    return weekly_changes.groupBy(*CATEGORY_KEY, "week_start").agg(
        count("*").alias("product_count"),
        *[exp(avg(name)).alias(name) for name in log_changes],
    )


def detect_shrinkflation(daily_prices: DataFrame) -> DataFrame:
    """Find the days on which a product's pack size decreased without a price drop."""
    window = product_timeline_window()
    lag_cols = {
        "previous_date": "price_date",
        "previous_weight": "weight_value",
        "previous_cents": "cents",
        "previous_unit": "weight_unit",
    }
    pairs = sold_by_weight(daily_prices).withColumns(
        {name: lag(input_col).over(window) for name, input_col in lag_cols.items()}
    )
    weight = col("weight_value")
    cents = col("cents")
    previous_weight = col("previous_weight")
    previous_cents = col("previous_cents")
    is_shrinkflation = (
        (col("weight_unit") == col("previous_unit"))
        & (weight < previous_weight)
        & (cents >= previous_cents)
    )
    ratio = try_divide(cents / weight, previous_cents / previous_weight).alias(
        "unit_price_ratio"
    )
    return pairs.filter(is_shrinkflation).select(
        *PRODUCT_DAY_KEY,
        "weight_unit",
        weight,
        cents,
        "previous_date",
        previous_weight,
        previous_cents,
        ratio,
    )


def _compute_unit_prices(daily_prices: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute and materialize euros per kilogram or litre for each daily price with a weight or volume."""
    unit_price = (10 * col("cents") / col("weight_value")).alias("unit_price")
    with_weight = apply_per_distinct_name(daily_prices, sold_by_weight)
    return materialize(
        with_weight.select(*SHELF_KEY, "product_id", unit_price, *passthrough_cols),
        "unit-prices",
    )


def _compute_shelf_medians(unit_prices: DataFrame) -> DataFrame:
    """Compute the median unit price per `SHELF_KEY`.

    Unit prices are materialized and mostly distinct, so each row gets a count of 1 instead of being pre-aggregated.
    """
    counts = unit_prices.withColumn("copies", lit(1))
    return quantiles_from_counts(
        counts, SHELF_KEY, "unit_price", {"median_unit_price": 0.5}
    )


def find_best_value_products(daily_prices: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` lowest prices per kilogram or litre for each category, day and unit, with the median."""
    unit_prices = _compute_unit_prices(daily_prices)
    cheapest = top_n_per_key(unit_prices, SHELF_KEY, top_n, "unit_price", "product_id")
    return cheapest.join(_compute_shelf_medians(unit_prices), list(SHELF_KEY)).select(
        *SHELF_KEY, "place", "product_id", "unit_price", "median_unit_price"
    )


def compute_brand_price_position(daily_prices: DataFrame) -> DataFrame:
    """Compute each brand's price level in one shop: the geometric mean of its unit prices divided by shelf medians."""
    unit_prices = _compute_unit_prices(daily_prices, "brand")
    relative_price = try_divide("unit_price", "median_unit_price")
    product_stats = (
        salted_join(
            unit_prices, _compute_shelf_medians(unit_prices), SHELF_KEY, ["product_id"]
        )
        .groupBy("brand", "product_id")
        .agg(count("*").alias("rows"), F.sum(log(relative_price)).alias("log_total"))
    )
    brand_stats = (
        product_stats.withColumn("brand", lower(trim(col("brand"))))
        .groupBy("brand")
        .agg(
            count_distinct("product_id").alias("product_count"),
            F.sum("rows").alias("row_count"),
            exp(F.sum("log_total") / F.sum("rows")).alias("price_level"),
        )
    )
    return brand_stats.filter(col("brand") != "")


def audit_stated_unit_prices(
    shop_a_rows: DataFrame, tolerance: float = 0.006
) -> DataFrame:
    """Count how often each product's stated unit price matches the one derived from its name and shelf price."""
    offers = (
        get_valid_observations({SHOP_A: shop_a_rows}, ["price_per_unit"])
        .groupBy("product_id", "product_name", "price", "price_per_unit")
        .agg(count("*").alias("rows"))
    )
    unit_price_text = col("price_per_unit")
    stated_unit = coalesce(
        *[
            when(unit_price_text.endswith(suffix), unit)
            for suffix, unit in STATED_MEASURES.items()
        ]
    )
    parsed_offers = with_columns_evaluated_once(
        offers, stated_price=parse_price(unit_price_text), stated_unit=stated_unit
    )
    comparable_offers = sold_by_weight(
        parsed_offers.dropna(subset=["stated_price", "stated_unit"])
    )

    abs_diff = F.abs(col("stated_price") - 1000 * col("price") / col("weight_value"))
    same_unit = col("stated_unit") == col("weight_unit")
    outcomes = {
        "unit_mismatch_rows": ~same_unit,
        "agreeing_rows": same_unit & (abs_diff <= tolerance),
        "differing_rows": same_unit & (abs_diff > tolerance),
    }
    return comparable_offers.groupBy("product_id").agg(
        F.sum("rows").alias("checked_rows"),
        *[
            F.sum(when(condition, col("rows")).otherwise(0)).alias(name)
            for name, condition in outcomes.items()
        ],
        F.max(when(outcomes["differing_rows"], abs_diff)).alias("worst_gap"),
    )
