"""Parse numeric prices, pack sizes and unit prices from the raw text that shops publish."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from aislemeter.functions.contents import find_contents, parse_contents
from aislemeter.functions.numbers import parse_price
from aislemeter.functions.packs import (
    find_pack,
    parse_pack,
    standardize_pack,
    volume_ml,
)
from aislemeter.operators.frames import union_by_name, with_columns_evaluated_once
from aislemeter.operators.quantiles import quantiles_from_counts, value_counts
from aislemeter.shops import PRODUCT_KEY, SHOP_A, SHOP_B, with_shop_details
from aislemeter.sources.tables import ShopRows

PACK_COLUMNS = ("weight_value", "weight_unit", "quantity")
# The only snapshot value columns needed to compute unified prices and unit prices.
PRICE_COLUMNS = ("product_name", "product_price", "price_per_unit")


def _with_parsed_pack(rows: DataFrame) -> DataFrame:
    extracted_df = with_columns_evaluated_once(
        rows, pack_words=find_pack(col("product_name"))
    )
    return with_columns_evaluated_once(extracted_df, pack=parse_pack(col("pack_words")))


def with_stated_pack_size(rows: DataFrame) -> DataFrame:
    """Add weight_value, weight_unit and quantity as `product_name` states them."""
    return _with_parsed_pack(rows).select(*rows.columns, "pack.*")


def with_pack_size(rows: DataFrame) -> DataFrame:
    """Add weight_value, weight_unit and quantity from `product_name`, in grams, millilitres or pieces."""
    return (
        _with_parsed_pack(rows)
        .withColumn("pack", standardize_pack(col("pack")))
        .select(*rows.columns, "pack.*")
    )


def sold_by_weight(rows: DataFrame) -> DataFrame:
    """Keep rows whose product name states a positive weight or volume, adding weight_value and weight_unit."""
    return with_pack_size(rows).filter(col("weight_value") > 0).drop("quantity")


def with_pack_contents(rows: DataFrame) -> DataFrame:
    """Add the contents and contents_unit of the whole pack, as a shopper would read `product_name`."""
    extracted_df = with_columns_evaluated_once(
        rows, contents_words=find_contents(col("product_name"))
    )
    return with_columns_evaluated_once(
        extracted_df, whole=parse_contents(col("contents_words"))
    ).select(*rows.columns, "whole.*")


def apply_per_distinct_name(
    daily_df: DataFrame, parse_name: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return `parse_name(daily_df)`, evaluated once per distinct product and name instead of once per daily row."""
    group_columns = [*PRODUCT_KEY, "product_name"]
    daily_values = collect_list(
        struct(*[column for column in daily_df.columns if column not in group_columns])
    )
    return (
        parse_name(daily_df.groupBy(*group_columns).agg(daily_values.alias("days")))
        .select("*", inline("days"))
        .drop("days")
    )


def unified_price() -> Column:
    """Return a snapshot record's price for the unified table: the unit price for shop_a, otherwise the shelf price."""
    return parse_price(
        when(col("source") == SHOP_A, col("price_per_unit")).otherwise(
            col("product_price")
        )
    )


def unified_prices(records_df: DataFrame, shops: DataFrame | None = None) -> DataFrame:
    """Return each snapshot record's name and numeric price, replacing source with its label from `shops` if present.

    No rows are dropped; unparseable prices become null.
    """
    prices_df = records_df.select(
        "snapshot_date", "product_name", unified_price().alias("price"), "source"
    )
    if shops is None:
        return prices_df
    labelled_df = with_shop_details(prices_df, shops, "label")
    return labelled_df.withColumn("source", coalesce("label", "source")).select(
        *prices_df.columns
    )


def prices_per_unit(
    records_df: DataFrame, origin: Sequence[str] = ("source", "snapshot_date")
) -> DataFrame:
    """Return each record's `origin` columns and shelf price per gram or millilitre (null if it has no weight)."""
    price = parse_price(col("product_price")).alias("product_price")
    return with_pack_size(records_df.select(*origin, "product_name", price)).select(
        *origin,
        *PACK_COLUMNS,
        "product_name",
        "product_price",
        try_divide("product_price", "weight_value").alias("price_per_unit"),
    )


def describe_prices(counts_df: DataFrame, group_columns: list[str]) -> DataFrame:
    """Compute counts, mean, standard deviation, range and exact quartiles per group from price `value_counts`."""
    price = col("price")
    frequency = col("copies")
    price_count = col("price_count")
    totals_df = counts_df.groupBy(*group_columns).agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(price.isNull(), 0).otherwise(frequency)).alias("price_count"),
        F.sum(price * frequency).alias("mean_price"),
    )
    totals_df = totals_df.withColumn(
        "mean_price", try_divide("mean_price", price_count)
    )
    sum_of_squares = F.sum(frequency * (price - col("mean_price")) ** 2)
    moments_df = (
        counts_df.join(broadcast(totals_df), group_columns)
        .groupBy(*totals_df.columns)
        .agg(
            sum_of_squares.alias("squares"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
        )
        .withColumn("std_price", sqrt(try_divide("squares", price_count - 1)))
    )
    quartiles_df = quantiles_from_counts(
        counts_df, group_columns, "price", {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )
    distribution_columns = ["std_price", "min_price", "p25", "p50", "p75", "max_price"]
    return moments_df.join(quartiles_df, group_columns, "left").select(
        *totals_df.columns, *distribution_columns
    )


def price_summary(unified_df: DataFrame) -> DataFrame:
    """Run `describe_prices` on each day's unified prices, per source and for 'all' sources, reading the input once."""
    counts_df = value_counts(unified_df, ["snapshot_date", "source"], "price")
    counts_df = counts_df.withColumn("is_total", explode(lit([False, True])))
    counts_df = counts_df.withColumn(
        "source", when(col("is_total"), "all").otherwise(col("source"))
    )
    return describe_prices(counts_df, ["snapshot_date", "source", "is_total"])


def _count_distinct_rows(texts: DataFrame) -> DataFrame:
    return texts.dropna().groupBy(*texts.columns).agg(count("*").alias("row_count"))


def profile_price_texts(shop_rows: ShopRows) -> DataFrame:
    """Return each distinct price string with its row count and parsed value (null if unparseable)."""
    price_columns = {SHOP_A: "price_per_unit", SHOP_B: "product_price"}
    price_texts_df = union_by_name(
        shop_rows[shop].select(col(column).alias("price_text"))
        for shop, column in price_columns.items()
    )
    return _count_distinct_rows(price_texts_df).withColumn(
        "price", parse_price(col("price_text"))
    )


def _count_product_names(shop_rows: ShopRows) -> DataFrame:
    return _count_distinct_rows(
        union_by_name(df.select("product_name") for df in shop_rows.values())
    )


def extract_stated_pack_sizes(shop_rows: ShopRows) -> DataFrame:
    """Return each distinct product name with its stated pack size."""
    return with_stated_pack_size(_count_product_names(shop_rows).select("product_name"))


def extract_standard_pack_sizes(shop_rows: ShopRows) -> DataFrame:
    """Return each distinct product name with its pack size in standard units and its row count."""
    volume = volume_ml(col("weight_value"), col("weight_unit")).alias("volume_ml")
    return with_pack_size(_count_product_names(shop_rows)).select(
        "product_name", *PACK_COLUMNS, volume, "row_count"
    )


def find_pack_size_mismatches(shop_rows: ShopRows) -> DataFrame:
    """Find product names whose standard pack size differs from the weight or volume parsed by `with_pack_contents`.

    `kind` is 'missed' (false negative), 'invented' (false positive) or 'misread' (wrong value or unit). For 'misread'
    names, the computed unit prices are `price_factor` times the correct value.
    """
    weight = col("weight_value")
    contents = col("contents")
    unit = col("contents_unit")
    metric_contents = {
        name: when(unit.isin("g", "ml"), col(name))
        for name in ("contents", "contents_unit")
    }
    parsed_df = (
        with_pack_contents(with_pack_size(_count_product_names(shop_rows)))
        .drop("quantity")
        .withColumns(metric_contents)
    )
    kind = (
        when(weight.isNull(), "missed")
        .when(contents.isNull(), "invented")
        .otherwise("misread")
    )
    is_match = weight.eqNullSafe(contents) & col("weight_unit").eqNullSafe(unit)
    return parsed_df.filter(~is_match).withColumns(
        {"kind": kind, "price_factor": try_divide(contents, weight)}
    )
