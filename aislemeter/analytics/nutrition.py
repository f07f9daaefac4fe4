"""Parse servings, nutrients and descriptions from product pages and derive nutrition metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    date_sub,
    datediff,
    element_at,
    explode,
    get,
    lit,
    map_from_arrays,
    map_zip_with,
    max_by,
    posexplode,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from aislemeter.analytics.cleaning import sold_by_weight
from aislemeter.functions.numbers import parse_amount
from aislemeter.operators.frames import first_per_key, repartition_if_small
from aislemeter.operators.running import preceding_maxima, with_range_blocks
from aislemeter.operators.skew import salted_join
from aislemeter.sources.pages import SERVING_BLOCKS, extract_product_pages
from aislemeter.sources.scratch import materialize

NOT_FOUND = "Not found"
PROTEIN = "Proteínas"
_NUTRIENT_CELLS = ("nutrient", "quantity", "unit")
_FETCH_COLUMNS = ("detail_id", "product_id", "fetched_at")


def _parse_nutrients(table_rows: Column) -> Column:
    """Convert table rows to nutrient structs, skipping the header and rows with an unexpected number of cells."""
    valid_rows = F.filter(
        table_rows,
        lambda cells, index: (index > 0) & (size(cells) == len(_NUTRIENT_CELLS)),
    )
    return transform(
        valid_rows,
        lambda cells: struct(
            *[cells[index].alias(name) for index, name in enumerate(_NUTRIENT_CELLS)]
        ),
    )


def _parse_description(headers: Column, contents: Column) -> Column:
    """Deduplicate sections by header, keeping the position of the first occurrence and the content of the last."""

    def build_section(header: Column) -> Column:
        position_from_end = array_position(reverse(headers), header).cast("int")
        return struct(
            header.alias("header"),
            element_at(contents, -position_from_end).alias("content"),
        )

    return transform(array_distinct(headers), build_section)


def parse_item_details(product_pages_df: DataFrame) -> DataFrame:
    """Parse each product page fetch into a nested record. A malformed page produces an empty record."""
    pages_df = extract_product_pages(
        repartition_if_small(product_pages_df.select(*_FETCH_COLUMNS, "html"))
    )
    pages_df = pages_df.withColumn(
        "headers",
        transform("sections.header", lambda header: replace(header, lit(":"))),
    )
    return pages_df.select(
        *_FETCH_COLUMNS,
        *[
            coalesce(get(name, 1), lit(NOT_FOUND)).alias(name)
            for name in SERVING_BLOCKS
        ],
        _parse_nutrients(col("table_rows")).alias("nutrients"),
        _parse_description(col("headers"), col("sections.content")).alias(
            "description"
        ),
    )


def parse_nutrient_lines(product_pages_df: DataFrame) -> DataFrame:
    """Return one row per fetch, with each nutrient's numeric amount per serving and per 100 g or ml in `lines`."""

    def parse_line(entry: Column) -> Column:
        amount = parse_amount(regexp_replace(entry["quantity"], r"\A<", ""))
        return struct(
            entry["nutrient"].alias("nutrient"),
            entry["unit"].alias("unit"),
            amount.alias("amount"),
            entry["quantity"].startswith("<").alias("is_upper_bound"),
            try_divide(amount * 100, parse_amount(col("serving_size"))).alias(
                "per_100"
            ),
        )

    return parse_item_details(product_pages_df).select(
        *_FETCH_COLUMNS, transform("nutrients", parse_line).alias("lines")
    )


def grams_per_100(nutrient: str) -> Column:
    """Return `per_100` from the first entry in `lines` that lists `nutrient` in grams."""
    return get(
        F.filter(
            "lines", lambda line: (line["nutrient"] == nutrient) & (line["unit"] == "g")
        ),
        0,
    )["per_100"]


def explode_nutrient_facts(product_pages_df: DataFrame) -> DataFrame:
    """Return one row per nutrient line of each page."""
    lines_df = parse_nutrient_lines(product_pages_df).select(
        "*", posexplode("lines").alias("index", "line")
    )
    return lines_df.select(
        "detail_id", (col("index") + 1).alias("line_no"), "product_id", "line.*"
    )


def find_page_backlog(
    daily_df: DataFrame, product_pages_df: DataFrame, max_age_days: int = 30
) -> DataFrame:
    """Find a single shop's products whose page was 'never' fetched, or was 'stale' when they were last seen."""
    products_df = daily_df.groupBy("product_id").agg(
        max_by("category", "price_date").alias("category"),
        F.max("price_date").alias("last_seen"),
    )
    last_fetches_df = (
        product_pages_df.filter(col("html").isNotNull())
        .groupBy("product_id")
        .agg(F.max("fetched_at").alias("last_fetched_at"))
    )
    age_days = datediff("last_seen", col("last_fetched_at").cast("date"))
    reason = when(age_days.isNull(), "never").when(age_days > max_age_days, "stale")
    return (
        products_df.join(last_fetches_df, "product_id", "left")
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )


def compute_protein_cost(
    daily_df: DataFrame, product_pages_df: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Compute the cost of 100 g of protein for each page fetch.

    Uses a single shop's latest price on the fetch date or up to `max_age_days` before it.
    """
    protein = col("protein_per_100")
    pages_df = parse_nutrient_lines(product_pages_df).select(
        *_FETCH_COLUMNS, grams_per_100(PROTEIN).alias("protein_per_100")
    )
    pages_df = materialize(
        pages_df.filter((protein > 0) & col("product_id").isNotNull()), "protein"
    )

    lookback_df = pages_df.withColumn(
        "age", explode(sequence(lit(0), lit(max_age_days)))
    )
    lookback_df = lookback_df.withColumn(
        "price_date", date_sub(col("fetched_at").cast("date"), "age")
    )
    prices_df = salted_join(
        lookback_df, daily_df, ["product_id", "price_date"], ["detail_id"]
    )
    cost = try_divide(col("cents") * 100, col("weight_value") * protein)
    return sold_by_weight(first_per_key(prices_df, ["detail_id"], "age")).select(
        "detail_id",
        "product_id",
        protein,
        "price_date",
        "cents",
        "weight_value",
        cost.alias("euros_per_100g"),
    )


def _build_nutrient_map(lines: Column) -> Column:
    """Build a map from each (nutrient, unit) key to its last entry in `lines`."""
    reversed_lines = reverse(lines)
    keys = transform(
        reversed_lines,
        lambda line: line.dropFields("amount", "is_upper_bound", "per_100"),
    )
    distinct_keys = array_distinct(keys)
    values = transform(
        distinct_keys,
        lambda key: element_at(reversed_lines, array_position(keys, key).cast("int")),
    )
    return map_from_arrays(distinct_keys, values)


def find_recipe_changes(product_pages_df: DataFrame) -> DataFrame:
    """Find the nutrients 'added', 'removed' or 'changed' between consecutive fetches of a product's page."""
    order_cols = ["fetched_at", "detail_id"]
    pages_df = parse_nutrient_lines(product_pages_df).filter(
        col("product_id").isNotNull() & (size("lines") > 0)
    )
    pages_df = with_range_blocks(
        materialize(pages_df, "recipes"), ["product_id", *order_cols]
    )
    with_previous_df = preceding_maxima(
        pages_df,
        ["product_id"],
        order_cols,
        col("block"),
        previous=struct(*order_cols, "lines"),
    )

    nutrient_pairs = map_zip_with(
        _build_nutrient_map(col("previous.lines")),
        _build_nutrient_map(col("lines")),
        lambda _, old, new: struct(old.alias("old"), new.alias("new")),
    )
    compared_df = with_previous_df.filter(col("previous.lines") != col("lines")).select(
        "detail_id",
        "product_id",
        col("previous.detail_id").alias("previous_detail_id"),
        explode(nutrient_pairs),
    )
    old, new = col("value.old"), col("value.new")
    amount_changed = ~old["amount"].eqNullSafe(new["amount"])
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(amount_changed, "changed")
    )
    return compared_df.filter(change_type.isNotNull()).select(
        "detail_id",
        "key.*",
        "product_id",
        "previous_detail_id",
        change_type.alias("kind"),
        old["amount"].alias("old_amount"),
        new["amount"].alias("new_amount"),
    )
