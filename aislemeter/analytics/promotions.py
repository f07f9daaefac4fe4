"""Promotion spells (runs of consecutive observed days): detection, discount claim audits and recurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from aislemeter.analytics.observations import day_range_window, product_timeline_window
from aislemeter.analytics.prices import find_price_outliers
from aislemeter.functions.dates import week_start
from aislemeter.operators.frames import first_per_key, union_by_name
from aislemeter.operators.skew import salted_join
from aislemeter.operators.stretches import assign_run_ids
from aislemeter.shops import PRODUCT_KEY, PRODUCT_DAY_KEY
from aislemeter.sources.scratch import materialize

_PERCENT_PATTERN = "(?<![0-9])([0-9]{1,2}) *%"
_ROUNDING_TOLERANCE_POINTS = 1


def build_promotion_spells(daily_prices: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per run of a product's consecutive observations with the same `promotion`, plus `extra_aggs`."""
    window = product_timeline_window()
    with_adjacent_prices = daily_prices.withColumns(
        {"before": lag("cents").over(window), "after": lead("cents").over(window)}
    )
    promoted = assign_run_ids(
        with_adjacent_prices, window, ["promotion"], "spell"
    ).filter(col("promotion").isNotNull())
    spells = promoted.groupBy(*PRODUCT_KEY, "spell", "promotion").agg(
        F.min("price_date").alias("start_date"),
        F.max("price_date").alias("end_date"),
        count("*").alias("days_seen"),
        F.min("cents").alias("low_cents"),
        min_by("before", "price_date").alias("cents_before"),
        max_by("after", "price_date").alias("cents_after"),
        *extra_aggs,
    )
    return spells.drop("spell")


def audit_discount_claims(
    daily_prices: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Check each advertised percentage discount against the lowest price in the `lookback_days` before its spell."""
    with_prior_low = daily_prices.withColumn(
        "prior_low", F.min("cents").over(day_range_window(-lookback_days, -1))
    )
    spells = build_promotion_spells(
        with_prior_low, min_by("prior_low", "price_date").alias("prior_low_cents")
    )
    claims = spells.filter(col("promotion").rlike(_PERCENT_PATTERN))
    claimed_percent = regexp_extract("promotion", _PERCENT_PATTERN, 1).try_cast("int")
    spell_low = col("low_cents")
    prior_low = col("prior_low_cents")
    verdict = (
        when(prior_low.isNull(), "no_history")
        .when(
            100 * spell_low
            <= (100 + _ROUNDING_TOLERANCE_POINTS - claimed_percent) * prior_low,
            "genuine",
        )
        .when(spell_low < prior_low, "overstated")
        .otherwise("no_saving")
    )
    return claims.select(
        *PRODUCT_KEY,
        "start_date",
        claimed_percent.alias("claimed_percent"),
        spell_low,
        prior_low,
        verdict.alias("verdict"),
    )


def infer_promotions(
    daily_prices: DataFrame, min_change_percent: int = 9, max_days: int = 21
) -> DataFrame:
    """Infer promotions from prices alone: a significant drop whose next significant change is a rise within `max_days`.

    A change is significant if the lower price is at least `min_change_percent` below the higher; smaller changes don't
    end a spell. Price outliers are excluded first, as they are likely errors.
    """
    window = product_timeline_window()
    cents = col("cents")
    previous_cents = col("before")
    is_significant_change = 100 * least(cents, previous_cents) <= (
        100 - min_change_percent
    ) * greatest(cents, previous_cents)
    price_levels = (
        daily_prices.join(
            find_price_outliers(daily_prices), list(PRODUCT_DAY_KEY), "left_anti"
        )
        .withColumn("before", lag(cents).over(window))
        .withColumn("level", count_if(is_significant_change).over(window))
        .groupBy(*PRODUCT_KEY, "level")
        .agg(
            F.min("price_date").alias("start_date"),
            F.max("price_date").alias("end_date"),
            count("*").alias("days_seen"),
            F.min(cents).alias("low_cents"),
            F.min(struct("price_date", previous_cents, cents)).alias("move"),
        )
    )
    change = col("move")
    next_change = col("next_move")
    spells = price_levels.withColumn(
        "next_move", lead(change).over(product_timeline_window("level"))
    ).filter(
        (change["cents"] < change["before"])
        & (next_change["cents"] > next_change["before"])
        & (datediff(next_change["price_date"], "start_date") <= max_days)
    )
    adjacent_price_cols = [
        change["before"].alias("cents_before"),
        next_change["cents"].alias("cents_after"),
    ]
    return spells.select(
        *PRODUCT_KEY,
        "start_date",
        "end_date",
        "days_seen",
        "low_cents",
        *adjacent_price_cols,
    )


def detect_promotion_cycles(spells: DataFrame, min_repeats: int = 2) -> DataFrame:
    """Return each product's `cycle_weeks`: the most frequent positive gap between spell starts, rounded to weeks.

    Ties go to the shortest gap. Products whose gap occurs fewer than `min_repeats` times are omitted.
    """
    gap_days = datediff(
        "start_date", lag("start_date").over(product_timeline_window("start_date"))
    )
    gaps = spells.select(
        *PRODUCT_KEY, F.round(gap_days / 7).cast("int").alias("cycle_weeks")
    ).filter(col("cycle_weeks") > 0)
    recurring_gaps = (
        gaps.groupBy(*gaps.columns).count().filter(col("count") >= min_repeats)
    )
    return first_per_key(
        recurring_gaps, PRODUCT_KEY, desc("count"), "cycle_weeks"
    ).drop("count")


def _count_promoted_days_per_week(spells: DataFrame) -> DataFrame:
    """Count promoted days per product and week (Monday to Sunday). A product's spells never overlap."""
    first_monday = week_start(col("start_date"))
    monday = col("week_start")
    mondays = sequence(unix_date(first_monday), unix_date("end_date"), lit(7))
    spell_weeks = spells.withColumn("week_start", explode(mondays)).withColumn(
        "week_start", date_from_unix_date(monday)
    )
    overlap_days = (
        datediff(least("end_date", monday + 6), greatest("start_date", monday)) + 1
    )
    return spell_weeks.groupBy(*PRODUCT_KEY, monday).agg(
        F.sum(overlap_days).cast("int").alias("promoted_days")
    )


def build_promotion_calendar(spells: DataFrame, product_names: DataFrame) -> DataFrame:
    """Return one row per product and week in the stored `spells`, with its cycle and name_key from `product_names`.

    `other_sources` lists the other shops that promote a product with the same name_key on any day of that week.
    """
    product_weeks = _count_promoted_days_per_week(spells).join(
        detect_promotion_cycles(spells), list(PRODUCT_KEY), "left"
    )
    product_weeks = materialize(
        product_weeks.join(
            product_names.select(*PRODUCT_KEY, "name_key"), list(PRODUCT_KEY), "left"
        ),
        "promoted-weeks",
    )
    join_keys = ["name_key", "week_start"]
    has_name_key = col("name_key").isNotNull()
    promoting_shops = (
        product_weeks.filter(has_name_key)
        .groupBy(*join_keys)
        .agg(sort_array(collect_set("source")).alias("sources"))
    )
    calendar = union_by_name(
        [
            salted_join(
                product_weeks.filter(has_name_key),
                promoting_shops,
                join_keys,
                PRODUCT_KEY,
            ),
            product_weeks.filter(~has_name_key),
        ]
    )
    other_sources = coalesce(array_remove("sources", col("source")), array())
    return calendar.select(*product_weeks.columns, other_sources.alias("other_sources"))
