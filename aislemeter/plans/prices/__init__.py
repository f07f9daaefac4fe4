"""Queries about prices over time: changes, promotions, value for money and indexes.

Queries that only need observations accept an input table directory, a `ProductStore` or a `StoredDayRange` as `data`.
A `StoredDayRange` limits the input to its dates, so it should start early enough to cover the query's lookback window.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aislemeter.analytics import (
    indexes,
    observations,
    prices,
    promotions,
    sketches,
    tiles,
    value,
)
from aislemeter.analytics.catalog import collect_label_names
from aislemeter.analytics.matching import build_name_keys
from aislemeter.analytics.premiums import estimate_label_premiums
from aislemeter.jobs.history import PriceHistory
from aislemeter.jobs.product_store import ProductStore
from aislemeter.jobs.reports import write_price_report
from aislemeter.jobs.stores import (
    StoredDayRange,
    get_observations_table,
    store_observations,
)
from aislemeter.operators.frames import union_by_name
from aislemeter.shops import (
    PAGE_KEY,
    PRODUCT_KEY,
    PRODUCT_DAY_KEY,
    SHOP_A,
    SHOP_B,
    SHOP_C,
    SHOPS,
)
from aislemeter.sources.scratch import materialize, create_scratch_folder
from aislemeter.sources.tables import (
    split_into_load_batches,
    read_shop_rows,
    read_table,
)

PriceData = str | StoredDayRange | ProductStore


def _valid(
    spark: SparkSession, data: PriceData, shops: Sequence[str] = SHOPS
) -> DataFrame:
    if isinstance(data, StoredDayRange | ProductStore):
        return data.read(spark).filter(col("source").isin(*shops))
    return observations.get_valid_observations(read_shop_rows(spark, data, shops))


def _load_daily_prices(
    spark: SparkSession, data: PriceData, *details: str, shops: Sequence[str] = SHOPS
) -> DataFrame:
    return observations.convert_to_daily_prices(
        observations.deduplicate_daily_observations(_valid(spark, data, shops), details)
    )


def daily_prices(spark: SparkSession, data: PriceData) -> DataFrame:
    """Deduplicate to one price per product and day, keeping the latest load and breaking ties by lowest price.

    Nearly all price reports build on this, so duplicate rows are never double-counted.
    """
    return _load_daily_prices(spark, data, *observations.DETAIL_COLUMNS)


def price_changes(spark: SparkSession, data: PriceData) -> DataFrame:
    """Find the days on which a product's price differs from its previous observation."""
    return prices.price_changes(_load_daily_prices(spark, data, "category"))


def bucketed_price_changes(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Find price changes without a shuffle, using a store bucketed by product.

    The store is loaded in several batches. Bucketing pays off when many queries run over the same long history.
    """
    store = ProductStore(create_scratch_folder(spark, "by-product"))
    for batch in split_into_load_batches(read_shop_rows(spark, data_dir), batches):
        store.add(observations.get_valid_observations(batch))
    return price_changes(spark, store)


def daily_price_report(
    spark: SparkSession, data_dir: str, ranges: int = 3
) -> DataFrame:
    """Build the buyers' daily report of new products, price increases and price decreases per category.

    Stores the observations, then writes the report one date range at a time. Returns the stored report.
    """
    output_dir = create_scratch_folder(spark, "report")
    store_observations(
        observations.build_observations(read_shop_rows(spark, data_dir)), output_dir
    )
    valid_df = get_observations_table(spark, output_dir).read()
    min_date, max_date = (
        day or date.today()
        for day in valid_df.agg(F.min("price_date"), F.max("price_date")).first()
    )
    day_count = (max_date - min_date).days + 1
    for start, end in pairwise(day_count * i // ranges for i in range(ranges + 1)):
        day_range = StoredDayRange(
            output_dir,
            min_date + timedelta(start),
            min_date + timedelta(max(end - 1, start)),
        )
        report_df = write_price_report(spark, day_range, output_dir)
    return report_df


def price_history_merge(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Merge daily prices into intervals of unchanged price and name (SCD Type 2), for point-in-time lookups.

    The stored history is built in several batches, and late-arriving loads update the intervals they fall in.
    """
    history = PriceHistory(spark, create_scratch_folder(spark, "history"))
    for batch in split_into_load_batches(read_shop_rows(spark, data_dir), batches):
        history.add(observations.get_valid_observations(batch))
    return history.read()


def price_calendar(spark: SparkSession, data: PriceData) -> DataFrame:
    """Forward-fill daily prices across gaps of up to a week, for charts and joins that need a row for every day."""
    return prices.forward_fill_prices(_load_daily_prices(spark, data))


def lowest_price_30_days(spark: SparkSession, data: PriceData) -> DataFrame:
    """Flag prices below the product's minimum over the previous 30 days, to identify genuine discounts."""
    return prices.compute_prior_lows(_load_daily_prices(spark, data))


def weekly_price_bars(spark: SparkSession, data: PriceData) -> DataFrame:
    """Compute each product's weekly open, close, low, high, mean and typical price, for long-range views."""
    return prices.compute_weekly_bars(_load_daily_prices(spark, data))


def top_price_movers(spark: SparkSession, data: PriceData) -> DataFrame:
    """Return the top ten relative price increases and the top ten decreases per shop and day."""
    return prices.find_top_movers(_load_daily_prices(spark, data))


def price_outliers(spark: SparkSession, data: PriceData) -> DataFrame:
    """Find likely errors: prices a factor of four above or below the product's median over the surrounding weeks."""
    return prices.find_price_outliers(_load_daily_prices(spark, data))


def price_spell_survival(spark: SparkSession, data: PriceData) -> DataFrame:
    """Estimate a price's survival probability by days since an increase or cut, to compare how often shops reprice."""
    return prices.estimate_spell_survival(_load_daily_prices(spark, data))


def promotion_spells(spark: SparkSession, data: PriceData) -> DataFrame:
    """Return shop_c's promotion periods, with the prices before and after each to show the size of the discount."""
    return promotions.build_promotion_spells(
        _load_daily_prices(spark, data, "promotion", shops=[SHOP_C])
    ).select(
        "product_id",
        "start_date",
        "end_date",
        "promotion",
        "days_seen",
        "low_cents",
        "cents_before",
        "cents_after",
    )


def promotion_claim_audit(spark: SparkSession, data: PriceData) -> DataFrame:
    """Validate shop_c's advertised discount percentages against the recent lowest price."""
    return promotions.audit_discount_claims(
        _load_daily_prices(spark, data, "promotion", shops=[SHOP_C])
    ).drop("source")


def inferred_promotions(spark: SparkSession, data: PriceData) -> DataFrame:
    """Infer shop_a's and shop_b's unlabelled promotions from short price dips, with the prices before and after."""
    return promotions.infer_promotions(
        _load_daily_prices(spark, data, shops=[SHOP_A, SHOP_B])
    )


def promotion_calendar(spark: SparkSession, data: PriceData) -> DataFrame:
    """Return each product's promotion weeks, how often they recur and which other shops promoted it at the same time.

    Promotions are identified from labels for shop_c and inferred from prices for the other shops.
    """
    daily_df = materialize(
        _load_daily_prices(spark, data, "product_name", "promotion"), "daily"
    )
    labelled_df = promotions.build_promotion_spells(
        daily_df.filter(col("source") == SHOP_C)
    )
    inferred_df = promotions.infer_promotions(daily_df.filter(col("source") != SHOP_C))
    spells_df = materialize(
        union_by_name([labelled_df, inferred_df]).select(
            *PRODUCT_KEY, "start_date", "end_date"
        ),
        "spells",
    )
    return promotions.build_promotion_calendar(spells_df, build_name_keys(daily_df))


def whole_pack_unit_prices(spark: SparkSession, data: PriceData) -> DataFrame:
    """Compute daily prices per kilogram, litre or piece, handling multipacks, decimal commas and spelt-out units."""
    unit_prices_df = value.compute_whole_pack_prices(
        _load_daily_prices(spark, data, "product_name")
    )
    return unit_prices_df.select(
        *PRODUCT_DAY_KEY, "cents", "unit", "amount", "unit_price"
    )


def _load_shop_c_pack_prices(spark: SparkSession, data: PriceData) -> DataFrame:
    return value.compute_whole_pack_prices(
        _load_daily_prices(
            spark, data, "category", "product_name", "promotion", shops=[SHOP_C]
        )
    )


def inflation_breakdown(spark: SparkSession, data: PriceData) -> DataFrame:
    """Decompose the weekly change in shop_c's unit prices into repricing, promotion and pack size effects."""
    return value.decompose_inflation(_load_shop_c_pack_prices(spark, data)).drop(
        "source"
    )


def label_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price premium of each shop_c label, controlling for category, pack size and other labels."""
    return estimate_label_premiums(
        _load_shop_c_pack_prices(spark, data_dir),
        collect_label_names(read_table(spark, data_dir, "shop_c_rows")),
    )


def shrinking_packs(spark: SparkSession, data: PriceData) -> DataFrame:
    """Detect shrinkflation: days on which a product's pack size fell while its price stayed the same or rose."""
    return value.detect_shrinkflation(_load_daily_prices(spark, data, "product_name"))


def best_value_products(spark: SparkSession, data: PriceData) -> DataFrame:
    """Return the three cheapest products by unit price per category and day."""
    return value.find_best_value_products(
        _load_daily_prices(spark, data, "category", "product_name")
    )


def stated_unit_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often shop_a's stated and computed unit prices differ, to find bad labels or misparsed pack sizes."""
    return value.audit_stated_unit_prices(read_table(spark, data_dir, "shop_a_rows"))


def brand_price_position(spark: SparkSession, data: PriceData) -> DataFrame:
    """Compare each shop_a brand's unit prices with the category medians, to identify premium and budget brands."""
    return value.compute_brand_price_position(
        _load_daily_prices(
            spark, data, "category", "product_name", "brand", shops=[SHOP_A]
        )
    )


def chained_price_index(spark: SparkSession, data: PriceData) -> DataFrame:
    """Compute a chained day-over-day price index per category, using the products present on both days."""
    return indexes.compute_chained_index(_load_daily_prices(spark, data, "category"))


def multilateral_price_index(spark: SparkSession, data: PriceData) -> DataFrame:
    """Compute a weekly GEKS price index per category, which avoids the chain drift caused by promotions."""
    return indexes.compute_multilateral_index(
        _load_daily_prices(spark, data, "category")
    )


def fixed_effects_price_index(spark: SparkSession, data: PriceData) -> DataFrame:
    """Estimate each category's daily price level by least squares, including products with gaps in their series."""
    return indexes.compute_fixed_effects_index(
        _load_daily_prices(spark, data, "category")
    )


def approx_price_quantiles(spark: SparkSession, data: PriceData) -> DataFrame:
    """Estimate each shop's price quantiles in a single pass, without sorting the history."""
    return sketches.estimate_price_quantiles(_valid(spark, data))


def approx_price_points(spark: SparkSession, data: PriceData) -> DataFrame:
    """Estimate in a single pass which price points (e.g. 1.99) appear in about 1% or more of a shop's rows."""
    return sketches.find_frequent_prices(_valid(spark, data))
