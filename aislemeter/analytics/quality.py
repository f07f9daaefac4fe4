"""Data quality checks on loaded rows: missing values, missing snapshots, duplicates and manual audit samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    isnan,
    least,
    lit,
    map_from_arrays,
    size,
    try_element_at,
    unix_date,
    when,
    xxhash64,
)

from aislemeter.functions.numbers import array_median
from aislemeter.operators.frames import cross_join_days, union_by_name, top_n_per_key
from aislemeter.shops import (
    CATEGORY_KEY,
    CATEGORY_DAY_KEY,
    PRODUCT_DAY_KEY,
    RECORD_COLUMNS,
    SNAPSHOT_COLUMNS,
    lookup_by_shop,
)
from aislemeter.sources.tables import ShopRows


def profile_nulls(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count and share of null or NaN values in each non-key column, grouped by `keys`."""
    null_conditions = {
        name: (
            col(name).isNull() | isnan(name)
            if dtype == "double"
            else col(name).isNull()
        )
        for name, dtype in df.dtypes
        if name not in keys
    }
    null_counts = map_from_arrays(
        lit(list(null_conditions)), array(*map(count_if, null_conditions.values()))
    )
    group_counts = df.groupBy(*keys).agg(
        count("*").alias("row_count"), null_counts.alias("nulls")
    )
    column_counts = group_counts.select(
        "*", explode("nulls").alias("column_name", "null_count")
    )
    null_share = (col("null_count") / col("row_count")).alias("null_share")
    return column_counts.select(
        *keys, "column_name", "row_count", "null_count", null_share
    )


def profile_load_nulls(shop_rows: ShopRows) -> DataFrame:
    """Profile nulls per shop and load date."""
    profiles = []
    for shop, df in shop_rows.items():
        with_load_date = df.withColumn("load_date", col("loaded_at").cast("date")).drop(
            "loaded_at"
        )
        profiles.append(
            profile_nulls(with_load_date, ["load_date"]).select(
                lit(shop).alias("source"), "*"
            )
        )
    return union_by_name(profiles)


def profile_snapshot_nulls(records: DataFrame) -> DataFrame:
    """Profile nulls per shop and snapshot date, labelling columns with the shop's own header names."""
    group_keys = ["source", "snapshot_date"]
    header_maps = {
        shop: map_from_arrays(lit(list(header.values())), lit(list(header)))
        for shop, header in SNAPSHOT_COLUMNS.items()
    }
    profile = profile_nulls(records.select(*group_keys, *RECORD_COLUMNS), group_keys)
    return profile.withColumn(
        "column_name", try_element_at(lookup_by_shop(header_maps), "column_name")
    ).dropna()


def compute_load_delays(observations: DataFrame) -> DataFrame:
    """Count each shop's rows by load delay (days after price_date), with the cumulative share loaded."""
    delay = datediff(col("loaded_at").cast("date"), "price_date").alias("delay_days")
    delay_counts = (
        observations.filter(col("price_date").isNotNull())
        .groupBy("source", delay)
        .count()
    )
    shop_window = Window.partitionBy("source")
    share_loaded = F.sum("count").over(shop_window.orderBy("delay_days")) / F.sum(
        "count"
    ).over(shop_window)
    return delay_counts.select(
        "source",
        "delay_days",
        col("count").alias("row_count"),
        share_loaded.alias("share_loaded"),
    )


def compute_snapshot_sizes(observations: DataFrame) -> DataFrame:
    """Count observations per category and day, including invalid ones."""
    dated_observations = observations.filter(col("price_date").isNotNull())
    return dated_observations.groupBy(*CATEGORY_DAY_KEY).agg(
        count("*").alias("row_count")
    )


def check_snapshot_completeness(
    sizes: DataFrame,
    categories: DataFrame,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Compare each configured category's daily count from `compute_snapshot_sizes` with its prior seven-day median."""
    expected = cross_join_days(
        categories.select(*CATEGORY_KEY).distinct(), sizes, "price_date"
    )
    prior_week_window = (
        Window.partitionBy(*CATEGORY_KEY)
        .orderBy(unix_date("price_date"))
        .rangeBetween(-7, -1)
    )
    daily_counts = (
        expected.join(sizes, list(CATEGORY_DAY_KEY), "left")
        .withColumn("usual_rows", collect_list("row_count").over(prior_week_window))
        .withColumn("usual_rows", array_median(col("usual_rows")))
        .fillna({"row_count": 0})
    )
    row_count = col("row_count")
    baseline = col("usual_rows")
    status = (
        when(row_count == 0, "missing")
        .when(row_count < min_ratio * baseline, "low")
        .when(row_count > max_ratio * baseline, "high")
    )
    return daily_counts.withColumn("status", status.otherwise("ok"))


def find_duplicate_listings(valid_observations: DataFrame) -> DataFrame:
    """Find duplicates per product and day, and classify them as conflicts, cross-listings, reloads or repeats."""
    # Two distinct counts would triple the rows and shuffle them twice. collect_set is partially aggregated before a
    # single shuffle, and holds only one product-day's categories and load times, regardless of the duplicate count.
    listings = valid_observations.groupBy(*PRODUCT_DAY_KEY).agg(
        count("*").alias("copies"),
        size(collect_set("category")).cast("bigint").alias("category_count"),
        size(collect_set("loaded_at")).cast("bigint").alias("load_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    duplicate_kind = (
        when(col("min_price") != col("max_price"), "conflict")
        .when(col("category_count") > 1, "cross_listed")
        .when(col("load_count") > 1, "reloaded")
        .otherwise("repeated")
    )
    return listings.filter(col("copies") > 1).withColumn("kind", duplicate_kind)


def audit_sample(
    daily_prices: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to `sample_size` daily prices per category.

    Weights sum to the category's row count. The sample is deterministic for a given input and seed.
    """
    sample = top_n_per_key(
        daily_prices,
        CATEGORY_KEY,
        sample_size,
        xxhash64(lit(seed), *PRODUCT_DAY_KEY),
        *PRODUCT_DAY_KEY
    )
    strata = daily_prices.groupBy(*CATEGORY_KEY).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(sample_size))
    return sample.join(strata, list(CATEGORY_KEY)).select(
        *PRODUCT_DAY_KEY, "category", "cents", "stratum_rows", weight.alias("weight")
    )
