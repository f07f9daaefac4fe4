"""Normalize the shops' loaded rows to one validated schema and deduplicate them to one price per product and day.

Duplicates and reloads can give a product any number of observations, so `daily_prices` reduces them before its
shuffle. The result has at most one row per product and calendar day, which keeps per-product window partitions bounded.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    struct,
    translate,
    unix_date,
    when,
)

from aislemeter.functions.dates import (
    parse_compact_date,
    parse_dashed_date,
    parse_stamp_date,
)
from aislemeter.functions.numbers import null_if_not_finite, parse_price, to_cents
from aislemeter.operators.frames import (
    first_per_key,
    union_by_name,
    with_columns_evaluated_once,
)
from aislemeter.shops import (
    CATEGORY_KEY,
    PRODUCT_KEY,
    PRODUCT_DAY_KEY,
    SHOP_A,
    SHOP_B,
    SHOP_C,
)
from aislemeter.sources.scratch import materialize
from aislemeter.sources.tables import ShopRows

MIN_PRICE = 0.01
MAX_PRICE = 1_000_000_000
# Product attribute columns, in tiebreak order.
DETAIL_COLUMNS = ("category", "product_name", "brand", "promotion")
# Sorting compares a prefix of the leading key first. All sources share the same prefix, so source must not lead.
_SORT_KEY = ("product_id", "price_date", "source")


def _map_shop_columns(shop: str) -> dict[str, Column]:
    """Map shop-specific column names and formats to the common schema."""
    null_string = lit(None).cast("string")
    if shop == SHOP_A:
        price_date = parse_dashed_date(col("tracking_date"))
        price = null_if_not_finite(col("price"))
    elif shop == SHOP_B:
        price_date = parse_stamp_date(col("run_stamp"))
        price = parse_price(col("product_price"))
    else:
        price_date = parse_compact_date(col("run_stamp"))
        price = null_if_not_finite(col("product_price"))
    return {
        "price_date": price_date,
        "price": price,
        "brand": col("brand") if shop == SHOP_A else null_string,
        "promotion": col("product_promotions") if shop == SHOP_C else null_string,
    }


def _validation_error() -> Column:
    return (
        when(coalesce("product_id", lit("")) == "", "no_id")
        .when(col("price_date").isNull(), "no_date")
        .when(col("price").isNull(), "no_price")
        .when(~col("price").between(MIN_PRICE, MAX_PRICE), "price_range")
    )


def is_valid() -> Column:
    """Return whether a row's product_id, price_date and price pass validation."""
    return _validation_error().isNull()


def build_observations(
    shop_rows: ShopRows, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return all loaded rows with a parsed date, a numeric shelf price and a `problem` column (null if valid).

    `extra_cols` lists additional columns to pass through from the shops that have them.
    """
    normalized_dfs = []
    for shop, shop_df in shop_rows.items():
        column_map = _map_shop_columns(shop)
        normalized_dfs.append(
            with_columns_evaluated_once(
                shop_df,
                price_date=column_map["price_date"],
                shelf_price=column_map["price"],
            ).select(
                lit(shop).alias("source"),
                "category",
                "product_id",
                "product_name",
                "price_date",
                col("shelf_price").alias("price"),
                column_map["brand"].alias("brand"),
                column_map["promotion"].alias("promotion"),
                "loaded_at",
                *[name for name in extra_cols if name in shop_df.columns],
            )
        )
    return union_by_name(normalized_dfs).withColumn("problem", _validation_error())


def get_valid_observations(
    shop_rows: ShopRows, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of `build_observations` that pass validation."""
    return (
        build_observations(shop_rows, extra_cols)
        .filter(col("problem").isNull())
        .drop("problem")
    )


def get_tiebreak_columns(requested_cols: Sequence[str]) -> tuple[str, ...]:
    """Return `DETAIL_COLUMNS` up to the last requested one. Later ones can't affect the result, so scans prune them."""
    return DETAIL_COLUMNS[
        : max((DETAIL_COLUMNS.index(name) + 1 for name in requested_cols), default=0)
    ]


def dedup_order(details: Sequence[str] = DETAIL_COLUMNS) -> list[Column]:
    """Return the daily deduplication order: latest load, lowest price, then `DETAIL_COLUMNS` ascending."""
    return [
        desc("loaded_at"),
        asc("price"),
        *map(asc_nulls_last, get_tiebreak_columns(details)),
    ]


def latest_observation_sort_key(details: Sequence[str]) -> Column:
    """Build a struct whose minimum per product is the top-ranked observation of its latest day."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    newest_first = [
        (-unix_date("price_date")).alias("day_order"),
        (epoch - col("loaded_at")).alias("load_order"),
    ]
    nulls_last = [
        field
        for name in details
        for field in (isnull(name).alias(f"no_{name}"), col(name))
    ]
    return struct(*newest_first, "price", *nulls_last, "price_date", "loaded_at")


def deduplicate_daily_observations(
    valid_df: DataFrame, details: Sequence[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Keep one observation per product and day. The result can be deduplicated again with later observations."""
    deduplicated_df = first_per_key(valid_df, _SORT_KEY, *dedup_order(details))
    return deduplicated_df.select(*PRODUCT_DAY_KEY, *details, "price", "loaded_at")


def convert_to_daily_prices(deduplicated_df: DataFrame) -> DataFrame:
    """Convert the output of `deduplicate_daily_observations` to daily prices in cents."""
    return deduplicated_df.withColumn("cents", to_cents(col("price"))).drop(
        "price", "loaded_at"
    )


def daily_prices(
    shop_rows: ShopRows, details: Sequence[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Return one row per product and day, with the `cents` and requested `details` of its top-ranked observation."""
    return convert_to_daily_prices(
        deduplicate_daily_observations(get_valid_observations(shop_rows), details)
    )


def get_daily_prices_between(
    valid_df: DataFrame,
    start_date: date,
    end_date: date,
    details: Sequence[str] = DETAIL_COLUMNS,
) -> DataFrame:
    """Return daily prices for an inclusive date range. If `valid_df` is stored, files for other dates are skipped."""
    return convert_to_daily_prices(
        deduplicate_daily_observations(
            valid_df.filter(col("price_date").between(start_date, end_date)), details
        )
    )


def get_last_prices_before(valid_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return each product's last daily price before `cutoff_date`."""
    latest_df = (
        valid_df.filter(col("price_date") < cutoff_date)
        .groupBy("product_id", "source")
        .agg(F.min(latest_observation_sort_key(())).alias("at"))
    )
    return convert_to_daily_prices(
        latest_df.select(*PRODUCT_KEY, "at.price_date", "at.price", "at.loaded_at")
    )


def _resolve_categories(
    records_df: DataFrame, known_categories_df: DataFrame
) -> DataFrame:
    """Map categories derived from file names, where underscores replace spaces and slashes, to known categories.

    An exact match takes precedence, followed by the lexicographically smallest match.
    """
    category = col("category")
    file_name = translate("category", " /", "__")
    best_match = F.min(struct(category != file_name, category))["category"]
    spellings_df = (
        known_categories_df.distinct()
        .groupBy("source", file_name.alias("category"))
        .agg(best_match.alias("own"))
    )
    joined_df = records_df.join(
        materialize(spellings_df.filter(category != col("own")), "spellings"),
        list(CATEGORY_KEY),
        "left",
    )
    return joined_df.withColumn("category", coalesce("own", category))


def combine_daily_prices(
    shop_rows: ShopRows, records_df: DataFrame, tiles_df: DataFrame
) -> DataFrame:
    """Combine loaded rows, snapshot records and page tiles into daily prices, each tagged with its `origin`.

    Records use their file's write time as the load time, and tiles use their page's fetch time. Category spellings
    are made consistent across all three inputs.
    """
    columns = [*PRODUCT_DAY_KEY, "category", "product_name", "price", "loaded_at"]
    known_categories_df = union_by_name(
        df.select(*CATEGORY_KEY) for df in (*shop_rows.values(), tiles_df)
    )
    priced_records_df = with_columns_evaluated_once(
        _resolve_categories(records_df, known_categories_df),
        price=parse_price(col("product_price")),
    )
    dfs_by_origin = {
        "rows": build_observations(shop_rows),
        "files": priced_records_df.withColumnsRenamed(
            {"snapshot_date": "price_date", "written_at": "loaded_at"}
        ),
        "pages": tiles_df.withColumnsRenamed(
            {"run_date": "price_date", "fetched_at": "loaded_at"}
        ),
    }
    combined_df = union_by_name(
        df.select(*columns, lit(origin).alias("origin"))
        for origin, df in dfs_by_origin.items()
    )
    deduplicated_df = first_per_key(
        combined_df.filter(is_valid()),
        _SORT_KEY,
        *dedup_order(["product_name"]),
        "origin",
    )
    return convert_to_daily_prices(deduplicated_df)


def product_timeline_window(order_col: Column | str = "price_date") -> WindowSpec:
    """Return a window partitioned by product and ordered by `order_col` (by date by default)."""
    return Window.partitionBy("product_id", "source").orderBy(order_col)


def product_history_window() -> WindowSpec:
    """Return an unbounded per-product window, ordered like `product_timeline_window` so that both share one sort."""
    return product_timeline_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-product window between two calendar-day offsets from the current row; negative means earlier."""
    return product_timeline_window(unix_date("price_date")).rangeBetween(
        start_offset, end_offset
    )
