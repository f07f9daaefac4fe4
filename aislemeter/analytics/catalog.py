"""Product catalog analytics: labels, links, category trees, listings and assortment changes."""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    get,
    inline,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
)

from aislemeter.analytics.observations import (
    product_timeline_window,
    get_valid_observations,
)
from aislemeter.functions.embedded import get_json_string, parse_label_list
from aislemeter.functions.numbers import block_index
from aislemeter.functions.text import null_if_empty
from aislemeter.functions.urls import to_absolute_url
from aislemeter.operators.frames import (
    first_per_key,
    union_by_name,
    with_columns_evaluated_once,
)
from aislemeter.operators.running import running_sums, with_range_blocks
from aislemeter.operators.skew import (
    balanced_rows_per_task,
    find_hot_keys,
    replicate_across_salts,
    add_salt,
    salted_join,
)
from aislemeter.shops import (
    CATEGORY_KEY,
    CATEGORY_DAY_KEY,
    PRODUCT_KEY,
    PRODUCT_DAY_KEY,
    SHOP_A,
    SHOP_B,
    SHOP_C,
    with_shop_details,
)
from aislemeter.sources.scratch import materialize
from aislemeter.sources.tables import ShopRows

DEFAULT_PAGE_SIZE = 216
LINK_COLUMNS = {SHOP_A: "product_link", SHOP_B: "product_url", SHOP_C: "product_urls"}
# Maps each category tree level to its shop_c source column.
TREE_LEVELS = {
    "level1": "product_category",
    "level2": "product_category2",
    "level3": "product_category3",
}
_PRICE_SORT_COLUMNS = ("cents", "product_id")


def product_labels(shop_c_df: DataFrame) -> DataFrame:
    """Explode each product's distinct label strings into one row per label. Non-list strings get label_no 0."""
    label_texts_df = (
        shop_c_df.select("product_id", col("product_labels").alias("labels_text"))
        .dropna()
        .groupBy("product_id", "labels_text")
        .agg(count("*").alias("row_count"))
    )
    null_string = lit(None).cast("string")
    parsed_df = label_texts_df.withColumn(
        "labels", parse_label_list(col("labels_text"))
    )
    fallback_labels = array(
        struct(null_string.alias("alt"), null_string.alias("title"))
    )
    exploded_df = parsed_df.select(
        "*", posexplode(coalesce("labels", fallback_labels)).alias("index", "label")
    )
    label_no = when(col("labels").isNull(), 0).otherwise(col("index") + 1)
    return exploded_df.select(
        "product_id", "labels_text", label_no.alias("label_no"), "label.*", "row_count"
    )


def collect_label_names(shop_c_df: DataFrame) -> DataFrame:
    """Collect all distinct label names ever seen for each product_id into a sorted `labels` array."""
    return (
        product_labels(shop_c_df)
        .groupBy("product_id")
        .agg(sort_array(collect_set("alt")).alias("labels"))
    )


def build_product_records(
    daily_df: DataFrame,
    links_df: DataFrame,
    labels_df: DataFrame,
    details_df: DataFrame,
) -> DataFrame:
    """Build one nested record per product with its latest price, current URL, labels, nutrients and price history.

    `links_df` comes from `get_product_links`, `labels_df` (shop_c) from `collect_label_names` and `details_df` (shop_a)
    from `parse_item_details`. Nutrients are taken from the latest page that has any. Missing arrays default to empty.
    """
    latest = F.max(
        struct(
            col("price_date").alias("last_date"),
            "product_name",
            "category",
            "brand",
            "cents",
        )
    )
    flagged_df = daily_df.withColumn(
        "is_change",
        ~col("cents").eqNullSafe(lag("cents").over(product_timeline_window())),
    )
    price_history = sort_array(
        collect_list(when(col("is_change"), struct("price_date", "cents")))
    )
    records_df = flagged_df.groupBy(*PRODUCT_KEY).agg(
        latest.alias("latest"), price_history.alias("price_history")
    )

    nutrient_pages_df = details_df.filter(size("nutrients") > 0)
    nutrients_df = first_per_key(
        nutrient_pages_df, ["product_id"], desc("fetched_at"), desc("detail_id")
    )
    for enrichment_df in (
        links_df.filter("is_current").select(*PRODUCT_KEY, "url"),
        labels_df.withColumn("source", lit(SHOP_C)),
        nutrients_df.select(lit(SHOP_A).alias("source"), "product_id", "nutrients"),
    ):
        # Force a sort-merge join: Spark underestimates the size of array columns and would otherwise broadcast them.
        records_df = records_df.join(
            enrichment_df.hint("merge"), list(PRODUCT_KEY), "left"
        )
    array_columns = [
        coalesce(name, array()).alias(name) for name in ("labels", "nutrients")
    ]
    return records_df.select(
        *PRODUCT_KEY, "latest.*", "url", *array_columns, "price_history"
    )


def get_product_links(shop_rows: ShopRows, shops_df: DataFrame) -> DataFrame:
    """Return every URL seen for each product, flagging the current one with is_current."""
    raw_links_df = union_by_name(
        df.select(
            lit(shop).alias("source"),
            "product_id",
            col(LINK_COLUMNS[shop]).alias("stated"),
            "loaded_at",
        )
        for shop, df in shop_rows.items()
    )
    # The same link repeats day after day, so deduplicate before parsing the JSON.
    deduplicated_df = (
        raw_links_df.filter(col("product_id") != "")
        .groupBy(*PRODUCT_KEY, "stated")
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
    link = when(
        col("source") == SHOP_C, get_json_string(col("stated"), "productUrl")
    ).otherwise(col("stated"))
    links_df = (
        with_shop_details(
            with_columns_evaluated_once(deduplicated_df, link=link).filter(
                col("link") != ""
            ),
            shops_df,
            "base_url",
        )
        .groupBy(
            *PRODUCT_KEY, to_absolute_url(col("link"), col("base_url")).alias("url")
        )
        .agg(F.max("loaded_at").alias("last_loaded_at"))
    )
    current_df = first_per_key(links_df, PRODUCT_KEY, desc("last_loaded_at"), "url")
    current_df = current_df.select(*PRODUCT_KEY, "url", lit(True).alias("is_current"))
    return links_df.join(current_df, [*PRODUCT_KEY, "url"], "left").fillna(
        {"is_current": False}
    )


def category_rollup(shop_rows: ShopRows) -> DataFrame:
    """Aggregate row counts, product counts and prices at every level of the shop_a and shop_c category trees."""
    tree_shop_rows = {shop: shop_rows[shop] for shop in (SHOP_A, SHOP_C)}
    category_columns = ["category_path", *TREE_LEVELS.values()]
    products_df = (
        get_valid_observations(tree_shop_rows, category_columns)
        .groupBy(*PRODUCT_KEY, *category_columns)
        .agg(
            count("*").alias("rows"),
            F.sum("price").alias("total"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
    )
    path = split("category_path", "/")
    levels = {
        level: coalesce(
            null_if_empty(coalesce(get(path, depth), column)), lit("(none)")
        )
        for depth, (level, column) in enumerate(TREE_LEVELS.items())
    }
    grouping_sets = [
        ["source", *list(levels)[:depth]] for depth in range(len(levels) + 1)
    ]
    totals_df = (
        products_df.withColumns(levels)
        .groupingSets(grouping_sets, "source", *levels)
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("product_id").alias("product_count"),
            F.min("low").alias("min_price"),
            (F.sum("total") / F.sum("rows")).alias("mean_price"),
            F.max("high").alias("max_price"),
        )
    )
    depth = size(array_compact(array(*levels))).alias("depth")
    return totals_df.select("source", depth, *totals_df.columns[1:]).fillna(
        "(all)", list(levels)
    )


def _rank_by_category(
    prices_df: DataFrame, page_sizes_df: DataFrame, hot_categories_df: DataFrame
) -> DataFrame:
    """Add page_size and position using one shuffle for both. Hot categories are salted by date to spread the load."""
    salted_key = [*CATEGORY_KEY, "_salt"]
    salted_df = add_salt(
        prices_df, hot_categories_df, CATEGORY_KEY, ["price_date"]
    ).repartition(*salted_key)
    joined_df = salted_df.join(
        replicate_across_salts(page_sizes_df, hot_categories_df, CATEGORY_KEY),
        salted_key,
        "left",
    )
    position = row_number().over(
        Window.partitionBy(*salted_key, "price_date").orderBy(*_PRICE_SORT_COLUMNS)
    )
    return joined_df.withColumn("position", position.cast("bigint")).drop("_salt")


def _rank_by_block(prices_df: DataFrame, page_sizes_df: DataFrame) -> DataFrame:
    """Add page_size and position for categories where even a single day is too large for one task."""
    blocks_df = with_range_blocks(prices_df, [*CATEGORY_DAY_KEY, *_PRICE_SORT_COLUMNS])
    # Join page sizes on the block key, so a very large category is never joined in a single task.
    block_key = [*CATEGORY_DAY_KEY, "block"]
    block_page_sizes_df = (
        blocks_df.select(*block_key).distinct().join(page_sizes_df, list(CATEGORY_KEY))
    )
    joined_df = blocks_df.join(block_page_sizes_df, block_key, "left")
    return running_sums(
        joined_df, CATEGORY_DAY_KEY, _PRICE_SORT_COLUMNS, col("block"), position=lit(1)
    ).drop("block")


def paginate_by_price(
    daily_df: DataFrame, categories_df: DataFrame, rows_per_split: int | None = None
) -> DataFrame:
    """Rank each category's daily prices by price and add the listing page and offset at which they would appear.

    Splitting a listing into blocks costs an extra shuffle, so only listings over `rows_per_split` rows are split.
    The threshold defaults to `balanced_rows_per_task`. Prices without a category are dropped.
    """
    listing_key = list(CATEGORY_DAY_KEY)
    write_metrics = Observation()
    categorized_df = daily_df.select(*PRODUCT_DAY_KEY, "category", "cents").dropna(
        subset=listing_key
    )
    prices_df = materialize(
        categorized_df.observe(write_metrics, count("*").alias("rows")), "prices"
    )
    rows_per_split = rows_per_split or balanced_rows_per_task(
        prices_df, write_metrics.get["rows"]
    )
    page_sizes_df = (
        categories_df.filter(col("page_size") > 0)
        .groupBy(*CATEGORY_KEY)
        .agg(max_by("page_size", "category_id").alias("page_size"))
    )
    hot_categories_df = find_hot_keys(prices_df, CATEGORY_KEY, rows_per_split)
    # Only a hot category can have a hot listing, so skip the per-day counts for the other categories.
    hot_listings_df = find_hot_keys(
        prices_df.join(hot_categories_df, list(CATEGORY_KEY), "left_semi"),
        listing_key,
        rows_per_split,
    )
    ranked_df = union_by_name(
        [
            _rank_by_category(
                prices_df.join(hot_listings_df, listing_key, "left_anti"),
                page_sizes_df,
                hot_categories_df,
            ),
            _rank_by_block(
                prices_df.join(hot_listings_df, listing_key, "left_semi"), page_sizes_df
            ),
        ]
    )

    page_size = coalesce("page_size", lit(DEFAULT_PAGE_SIZE))
    page_index = block_index(col("position") - 1, page_size)
    return ranked_df.select(
        *PRODUCT_DAY_KEY,
        "category",
        "cents",
        "position",
        (page_index + 1).alias("page_no"),
        (page_index * page_size).alias("start_offset"),
    )


def assortment_changes(daily_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Find products that are 'new', 'returned' or 'gone' between a shop's consecutive snapshot dates.

    Snapshot dates come from the observations in `valid_df`, so a day with no data doesn't mark products as gone.
    """
    shop_window = Window.partitionBy("source").orderBy("price_date")
    calendar_df = (
        valid_df.select("source", "price_date")
        .distinct()
        .withColumn("day_before", lag("price_date").over(shop_window))
        .withColumn("day_after", lead("price_date").over(shop_window))
    )
    product_window = product_timeline_window()
    product_days_df = daily_df.withColumns(
        {
            "seen_before": lag("price_date").over(product_window),
            "seen_after": lead("price_date").over(product_window),
        }
    )
    day, day_before, day_after, seen_before = map(
        col, ("price_date", "day_before", "day_after", "seen_before")
    )
    addition_kind = when(seen_before.isNull(), "new").when(
        seen_before != day_before, "returned"
    )
    removal_kind = when(~col("seen_after").eqNullSafe(day_after), "gone")
    changes = array(
        struct(
            day.alias("price_date"),
            day_before.alias("previous_date"),
            addition_kind.alias("kind"),
        ),
        struct(
            day_after.alias("price_date"),
            day.alias("previous_date"),
            removal_kind.alias("kind"),
        ),
    )
    # The calendar is safe to broadcast: it has one row per shop and day, regardless of the number of products.
    joined_df = product_days_df.join(broadcast(calendar_df), ["source", "price_date"])
    return joined_df.select(*PRODUCT_KEY, inline(changes), "category", "cents").dropna(
        subset=["price_date", "previous_date", "kind"]
    )


def find_availability_gaps(daily_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Find gaps in a product's daily prices during which its category still had observations in `valid_df`."""
    product_window = product_timeline_window()
    intervals_df = daily_df.select(
        *PRODUCT_KEY,
        col("price_date").alias("last_seen"),
        lead("price_date").over(product_window).alias("back_on"),
        "category",
        col("cents").alias("cents_before"),
        lead("cents").over(product_window).alias("cents_after"),
    )
    gaps_df = materialize(
        intervals_df.filter(datediff("back_on", "last_seen") > 1), "gaps"
    )
    scraped_days_df = (
        valid_df.select(*CATEGORY_DAY_KEY)
        .distinct()
        .groupBy(*CATEGORY_KEY)
        .agg(collect_list("price_date").alias("days"))
    )
    missed_days = size(
        F.filter("days", lambda day: (day > col("last_seen")) & (day < col("back_on")))
    )
    return (
        salted_join(gaps_df, scraped_days_df, CATEGORY_KEY, ["product_id"])
        .withColumn("missed_days", missed_days.cast("bigint"))
        .filter(col("missed_days") > 0)
        .select(
            *PRODUCT_KEY,
            "last_seen",
            "back_on",
            "category",
            "missed_days",
            "cents_before",
            "cents_after",
        )
    )
