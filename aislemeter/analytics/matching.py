"""Match identical or similar products across different names and ids.

`products_df` is the output of `build_name_keys`. Many products can share a name, so similarity is computed between
distinct names and then joined back to products. These functions read `products_df` repeatedly, so materialize it first.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    datediff,
    greatest,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from aislemeter.functions.text import name_tokens
from aislemeter.operators.components import connected_components
from aislemeter.operators.frames import top_n_per_key, with_columns_evaluated_once
from aislemeter.operators.similarity import find_nearest_sets, similarity_join_across
from aislemeter.operators.skew import salted_join
from aislemeter.shops import PRODUCT_KEY, SHOPS
from aislemeter.sources.scratch import materialize

MATCH_SIMILARITY_THRESHOLD = Fraction(7, 10)
SUBSTITUTE_SIMILARITY_THRESHOLD = Fraction(1, 2)
_SHOP_NAME_KEY = ("source", "name_key")
# Each row fans out to all products sharing a name, so splits are much smaller than for a lookup join.
_PAIRED_ROWS_PER_SPLIT = 1_000


def build_name_keys(daily_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each product's latest name, first and last date, any `extra_aggs` and its normalized `name_key`.

    The key ignores word order, case and accents. Products without a key are dropped.
    """
    latest_name = max_by(
        "product_name", when(col("product_name").isNotNull(), col("price_date"))
    )
    products_df = daily_df.groupBy("product_id", "source").agg(
        latest_name.alias("product_name"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        *extra_aggs,
    )
    keyed_df = with_columns_evaluated_once(
        products_df, name_key=array_join(name_tokens(col("product_name")), " ")
    )
    return keyed_df.filter(col("name_key") != "").select(
        *PRODUCT_KEY, "product_name", "name_key", *products_df.columns[3:]
    )


def name_key_tokens() -> Column:
    """Split `name_key` into tokens."""
    return split("name_key", " ")


def _get_distinct_shop_names(products_df: DataFrame) -> DataFrame:
    """Return each shop's distinct names. Names can be very long, so each is identified by its smallest product id."""
    return products_df.groupBy(*_SHOP_NAME_KEY).agg(
        F.min("product_id").alias("first_id"), count("*").alias("products")
    )


def _join_name_ids(products_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Map each product_id to the `name` identifier used by `_find_similar_names`."""
    joined_df = salted_join(products_df, names_df, _SHOP_NAME_KEY, ["product_id"])
    return joined_df.select(struct("source", "first_id").alias("name"), "product_id")


def _find_similar_names(names_df: DataFrame, threshold: Fraction) -> DataFrame:
    pairs_df = similarity_join_across(
        names_df.withColumn("tokens", name_key_tokens()),
        ["source", "first_id"],
        threshold,
        "source",
        SHOPS,
    )
    ordered_df = pairs_df.withColumns(
        {"left": least("key", "other_key"), "right": greatest("key", "other_key")}
    )
    return materialize(
        ordered_df.select("left", "right", "shared_tokens", "similarity"),
        "similar-names",
    )


def find_similar_name_pairs(
    products_df: DataFrame, threshold: Fraction = MATCH_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all cross-shop product pairs whose names have a Jaccard similarity of at least `threshold`."""
    names_df = materialize(_get_distinct_shop_names(products_df), "names")
    members_df = materialize(_join_name_ids(products_df, names_df), "members")
    pairs_df = salted_join(
        members_df.toDF("left", "left_id"),
        _find_similar_names(names_df, threshold),
        ["left"],
        ["left_id"],
    )
    pairs_df = salted_join(
        pairs_df,
        members_df.toDF("right", "right_id"),
        ["right"],
        ["left_id"],
        rows_per_split=_PAIRED_ROWS_PER_SPLIT,
    )
    return pairs_df.select(
        col("left.source").alias("left_source"),
        col("left_id").alias("left_product_id"),
        col("right.source").alias("right_source"),
        col("right_id").alias("right_product_id"),
        "shared_tokens",
        "similarity",
    )


def cluster_product_families(
    products_df: DataFrame, threshold: Fraction = MATCH_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Group products into families: connected components of `find_similar_name_pairs`, keyed by smallest member."""
    names_df = materialize(_get_distinct_shop_names(products_df), "names")
    components_df = connected_components(
        _find_similar_names(names_df, threshold).select("left", "right")
    )
    linked_df = materialize(
        names_df.withColumn("node", struct("source", "first_id")).join(
            components_df, "node"
        ),
        "linked",
    )
    families_df = linked_df.groupBy("component").agg(
        F.min("node").alias("smallest"),
        F.sum("products").alias("family_size"),
        size(collect_set("source")).alias("shop_count"),
    )
    name_families_df = salted_join(
        linked_df.select(*_SHOP_NAME_KEY, "component"),
        families_df,
        ["component"],
        _SHOP_NAME_KEY,
    )
    return salted_join(
        products_df, name_families_df, _SHOP_NAME_KEY, ["product_id"], "left"
    ).select(
        *PRODUCT_KEY,
        coalesce("smallest.source", "source").alias("family_source"),
        coalesce("smallest.first_id", "product_id").alias("family_product_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
        coalesce("shop_count", lit(1)).alias("shop_count"),
    )


def find_substitutes(
    products_df: DataFrame,
    top_n: int = 5,
    threshold: Fraction = SUBSTITUTE_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return up to `top_n` substitutes per product, from any shop, ranked by name similarity."""
    # Products sharing a name are equally similar, so `top_n` + 1 per name is enough even after dropping a self-match.
    top_products_df = top_n_per_key(products_df, ["name_key"], top_n + 1, *PRODUCT_KEY)
    names_df = top_products_df.groupBy("name_key").agg(
        sort_array(collect_list(struct(*PRODUCT_KEY))).alias("members")
    )
    names_df = materialize(names_df.withColumn("first", col("members")[0]), "names")

    nearest_df = find_nearest_sets(
        names_df.withColumn("tokens", name_key_tokens()), ["first"], threshold, top_n
    )
    neighbours_df = (
        nearest_df.join(
            names_df.select("first", "members"), col("other_key.first") == col("first")
        )
        .select(col("key.first").alias("first"), "similarity", inline("members"))
        .groupBy("first")
        .agg(
            sort_array(
                collect_list(struct("similarity", *PRODUCT_KEY)), asc=False
            ).alias("neighbours")
        )
    )
    exact_matches = transform(
        "members",
        lambda member: struct(
            lit(1.0).alias("similarity"),
            *[member[key].alias(key) for key in PRODUCT_KEY],
        ),
    )
    candidates = F.slice(
        concat(exact_matches, coalesce("neighbours", array())), 1, top_n + 1
    )
    candidates_df = names_df.join(neighbours_df, "first", "left").select(
        "name_key", candidates.alias("offers")
    )

    substitutes = F.filter(
        "offers",
        lambda candidate: (candidate["source"] != col("source"))
        | (candidate["product_id"] != col("product_id")),
    )
    ranked_df = salted_join(
        products_df, candidates_df, ["name_key"], PRODUCT_KEY
    ).select(
        *PRODUCT_KEY, posexplode(F.slice(substitutes, 1, top_n)).alias("index", "offer")
    )
    return ranked_df.select(
        *PRODUCT_KEY,
        (col("index") + 1).alias("place"),
        col("offer.source").alias("other_source"),
        col("offer.product_id").alias("other_product_id"),
        "offer.similarity",
    )


def resolve_product_lineage(
    products_df: DataFrame, max_gap_days: int = 14
) -> DataFrame:
    """Resolve each product to the id under which its shop currently lists the same name.

    A successor starts 1 to `max_gap_days` days after a product ends, chosen by earliest start, then smallest id. Only
    one product per name and day can therefore be a successor, so one pass in date order resolves a chain of any length.
    """
    starts_df = (
        products_df.groupBy(*_SHOP_NAME_KEY, "first_date")
        .agg(F.min(struct("first_date", "product_id", "last_date")).alias("start"))
        .groupBy(*_SHOP_NAME_KEY)
        .agg(sort_array(collect_list("start")).alias("starts"))
    )

    def make_state(
        successor_id: Column, current_id: Column, hops: Column, last_date: Column
    ) -> Column:
        field_names = ("successor_id", "current_id", "hops", "last_date")
        return struct(
            *[
                value.alias(name)
                for name, value in zip(
                    field_names, (successor_id, current_id, hops, last_date)
                )
            ]
        )

    def advance_state(state: Column, candidate: Column) -> Column:
        is_successor = datediff(candidate["first_date"], state["last_date"]).between(
            1, max_gap_days
        )
        successor_id = coalesce(state["successor_id"], candidate["product_id"])
        next_state = make_state(
            successor_id,
            candidate["product_id"],
            state["hops"] + 1,
            candidate["last_date"],
        )
        return when(is_successor, next_state).otherwise(state)

    initial_state = make_state(
        lit(None).cast("string"), col("product_id"), lit(0), col("last_date")
    )
    with_starts_df = salted_join(products_df, starts_df, _SHOP_NAME_KEY, ["product_id"])
    resolved_df = with_starts_df.withColumn(
        "end", aggregate("starts", initial_state, advance_state)
    )
    return resolved_df.select(
        *PRODUCT_KEY, "end.successor_id", "end.current_id", "end.hops"
    )
