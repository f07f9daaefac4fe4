"""Comparing shops on the goods they share. A good is a `name_key`; `daily` needs its `product_name` column."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    explode_outer,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from aislemeter.analytics.matching import build_name_keys
from aislemeter.analytics.observations import product_timeline_window
from aislemeter.analytics.prices import change_direction
from aislemeter.functions.numbers import geometric_mean
from aislemeter.operators.frames import first_per_key, union_by_name
from aislemeter.operators.running import running_sums, with_range_blocks
from aislemeter.operators.skew import salted_join
from aislemeter.shops import CATEGORY_KEY, PRODUCT_KEY, SHOP_A, SHOP_B, SHOP_C, SHOPS
from aislemeter.sources.scratch import materialize

OFFER_COLUMNS = {SHOP_A: "a_cents", SHOP_B: "b_cents", SHOP_C: "c_cents"}
_OTHER_CATEGORY_KEY = ("other_source", "other_category")
_CATEGORY_PAIR_KEY = (*CATEGORY_KEY, *_OTHER_CATEGORY_KEY)
_REPRESENTATIVE_PAIR_KEY = ("source", "stand_in", "other_source", "other_stand_in")
# Each probe row fans out to every category containing its staple, so splits are much smaller than for a lookup join.
_PROBES_PER_SPLIT = 200


def compute_price_gaps(daily_df: DataFrame) -> DataFrame:
    """Return each shop's lowest price, and the cheapest shop, for every good offered by two or more shops on a day."""
    products_df = build_name_keys(
        daily_df, collect_list(struct("price_date", "cents")).alias("prices")
    )
    shop_prices = {
        column: when(col("source") == shop, col("cents"))
        for shop, column in OFFER_COLUMNS.items()
    }
    offers_df = (
        products_df.select("name_key", "source", inline("prices"))
        .groupBy("name_key", "price_date")
        .agg(*[F.min(price).alias(column) for column, price in shop_prices.items()])
    )
    min_price = least(*shop_prices)
    max_price = greatest(*shop_prices)
    cheapest_source = coalesce(
        *[
            when(col(column) == min_price, shop)
            for shop, column in OFFER_COLUMNS.items()
        ]
    )
    offer_count = sum(col(column).isNotNull().cast("int") for column in shop_prices)
    return offers_df.filter(offer_count > 1).withColumns(
        {"cheapest_source": cheapest_source, "gap_ratio": max_price / min_price}
    )


def compare_baskets(gaps_df: DataFrame) -> DataFrame:
    """Compute daily basket totals and price level per shop pair, over the `compute_price_gaps` goods both offer."""
    shop_pairs = [
        struct(
            lit(left).alias("left_source"),
            lit(right).alias("right_source"),
            col(OFFER_COLUMNS[left]).alias("left"),
            col(OFFER_COLUMNS[right]).alias("right"),
        )
        for left, right in combinations(SHOPS, 2)
    ]
    left, right = col("left"), col("right")
    return (
        gaps_df.select("price_date", inline(array(*shop_pairs)))
        .dropna(subset=["left", "right"])
        .groupBy("price_date", "left_source", "right_source")
        .agg(
            count("*").alias("basket_size"),
            F.sum(left).alias("left_cents"),
            F.sum(right).alias("right_cents"),
            count_if(left < right).alias("left_cheaper"),
            count_if(right < left).alias("right_cheaper"),
            geometric_mean(right / left).alias("price_level"),
        )
    )


def compute_price_follow_lag(daily_df: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Measure how often and how quickly each shop follows another shop's price change on a good that both sell."""
    lagged_df = daily_df.withColumn(
        "previous_cents", lag("cents").over(product_timeline_window())
    )
    price_change = struct("source", "price_date", change_direction().alias("direction"))
    products_df = build_name_keys(
        lagged_df,
        collect_list(when(col("cents") != col("previous_cents"), price_change)).alias(
            "moves"
        ),
    )
    # The arrays stay bounded: a name has at most two distinct moves per shop and day, however many products share it.
    goods_df = (
        products_df.select("name_key", "source", explode_outer("moves").alias("move"))
        .groupBy("name_key")
        .agg(collect_set("source").alias("sellers"), collect_set("move").alias("moves"))
    )
    leader_moves_df = goods_df.select("sellers", "moves", inline("moves"))
    leader_moves_df = leader_moves_df.withColumn(
        "follower", explode(array_remove("sellers", col("source")))
    )
    follower_moves = F.filter(
        "moves",
        lambda move: (move["source"] == col("follower"))
        & (move["direction"] == col("direction"))
        & datediff(move["price_date"], "price_date").between(1, max_lag_days),
    )
    return (
        leader_moves_df.withColumn(
            "lag", datediff(array_min(follower_moves["price_date"]), "price_date")
        )
        .groupBy(col("source").alias("leader"), "follower", "direction")
        .agg(
            count("*").alias("move_count"),
            count("lag").alias("followed_count"),
            avg("lag").alias("mean_lag_days"),
        )
    )


def _prefix_other_columns(df: DataFrame, *excluded_columns: str) -> DataFrame:
    return df.toDF(
        *[name if name in excluded_columns else f"other_{name}" for name in df.columns]
    )


def _count_shared_goods(goods_df: DataFrame) -> DataFrame:
    """Count the goods shared by each pair of categories from different shops. `goods_df` must not contain staples."""
    pairs_df = goods_df.join(
        _prefix_other_columns(goods_df, "name_key"), "name_key"
    ).filter(col("source") != col("other_source"))
    return pairs_df.groupBy(*_CATEGORY_PAIR_KEY).agg(count("*").alias("shared_goods"))


def _select_best_matches(counts_df: DataFrame) -> DataFrame:
    return first_per_key(
        counts_df,
        [*CATEGORY_KEY, "other_source"],
        desc("shared_goods"),
        "other_category",
    )


def _count_shared_staples(
    pairs_df: DataFrame, category_staples_df: DataFrame
) -> DataFrame:
    """Count the staples shared by each distinct category pair in `pairs_df`, omitting pairs that share none."""
    pair_staples_df = salted_join(
        materialize(pairs_df.distinct(), "pairs"),
        category_staples_df,
        CATEGORY_KEY,
        _OTHER_CATEGORY_KEY,
    )
    shared_df = pair_staples_df.join(
        _prefix_other_columns(category_staples_df, "name_key"),
        [*_OTHER_CATEGORY_KEY, "name_key"],
        "left_semi",
    )
    return shared_df.groupBy(*_CATEGORY_PAIR_KEY).agg(count("*").alias("shared_goods"))


def find_staple_candidate_pairs(category_staples_df: DataFrame) -> DataFrame:
    """Return candidate category pairs guaranteed to include each category's best match by staples alone.

    Uses prefix filtering. For each of its staples, a category is first compared with two seed categories of the other
    shop that contain it: the one whose name sorts first and the one with the most staples. If the best seed shares f
    staples, any competing candidate must contain one of the category's staples outside its f - 1 most frequent.
    Candidates that share only the most frequent staple are already covered by the seeds, so a staple found in every
    category never causes a cross join.
    """
    sort_columns = ["rarity", "name_key"]
    blocks_df = with_range_blocks(
        category_staples_df.withColumn("rarity", -col("holders")),
        [*CATEGORY_KEY, *sort_columns],
    )
    with_size_df = salted_join(
        blocks_df,
        blocks_df.groupBy(*CATEGORY_KEY).agg(count("*").alias("size")),
        CATEGORY_KEY,
        ["name_key"],
    )
    ranked_df = running_sums(
        with_size_df, CATEGORY_KEY, sort_columns, col("block"), commoner=lit(1)
    )
    ranked_df = materialize(
        ranked_df.withColumn("commoner", col("commoner") - 1), "ranked"
    )
    category_staples_df = ranked_df.select(*CATEGORY_KEY, "name_key")

    seed_categories = array(
        F.min("category"), F.min(struct(-col("size"), "category"))["category"]
    )
    seeds_df = ranked_df.groupBy(col("source").alias("other_source"), "name_key").agg(
        seed_categories.alias("tries")
    )
    seed_pairs_df = salted_join(
        category_staples_df, seeds_df, ["name_key"], CATEGORY_KEY
    ).filter(col("source") != col("other_source"))
    seed_pairs_df = seed_pairs_df.select(
        *CATEGORY_KEY, "other_source", explode("tries").alias("other_category")
    )
    lower_bounds_df = materialize(
        _select_best_matches(_count_shared_staples(seed_pairs_df, category_staples_df)),
        "floors",
    )

    probes_df = ranked_df.join(
        lower_bounds_df.drop("other_category"), list(CATEGORY_KEY)
    )
    probes_df = probes_df.filter(
        col("commoner") >= greatest(col("shared_goods") - 1, lit(1))
    )
    other_staples_df = _prefix_other_columns(category_staples_df, "name_key")
    candidates_df = salted_join(
        probes_df,
        other_staples_df,
        ["other_source", "name_key"],
        CATEGORY_KEY,
        rows_per_split=_PROBES_PER_SPLIT,
    )
    return candidates_df.select(*_CATEGORY_PAIR_KEY).union(
        lower_bounds_df.select(*_CATEGORY_PAIR_KEY)
    )


def _add_staple_counts(
    counts_df: DataFrame, category_staples_df: DataFrame
) -> DataFrame:
    """Extend `counts_df` with each category's best matches by staples alone, then add shared staples to every count.

    Categories with identical staples, as determined by two 64-bit hashes, are deduplicated to one representative:
    the category whose name sorts first.
    """
    digest = struct(
        *[bit_xor(xxhash64(lit(seed), "name_key")) for seed in range(2)]
    ).alias("digest")
    digests_df = materialize(
        category_staples_df.groupBy(*CATEGORY_KEY).agg(digest), "digests"
    )
    representatives_df = digests_df.groupBy("source", "digest").agg(
        F.min("category").alias("stand_in")
    )
    members_df = materialize(
        salted_join(
            digests_df, representatives_df, ["source", "digest"], ["category"]
        ).drop("digest"),
        "members",
    )
    category_staples_df = category_staples_df.join(
        members_df.filter(col("category") == col("stand_in")),
        list(CATEGORY_KEY),
        "left_semi",
    )

    def to_representative_pairs(df: DataFrame) -> DataFrame:
        return df.select(*_CATEGORY_PAIR_KEY, "shared_goods").toDF(
            *_REPRESENTATIVE_PAIR_KEY, "shared_staples"
        )

    best_matches_df = to_representative_pairs(
        _select_best_matches(
            _count_shared_staples(
                find_staple_candidate_pairs(category_staples_df), category_staples_df
            )
        )
    )
    staple_matches_df = salted_join(
        members_df, best_matches_df, _REPRESENTATIVE_PAIR_KEY[:2], ["category"]
    )
    pairs_df = union_by_name(
        [
            counts_df,
            staple_matches_df.select(*CATEGORY_KEY, *_REPRESENTATIVE_PAIR_KEY[2:]).toDF(
                *_CATEGORY_PAIR_KEY
            ),
        ]
    )
    pairs_df = pairs_df.join(members_df, list(CATEGORY_KEY), "left").join(
        _prefix_other_columns(members_df), list(_OTHER_CATEGORY_KEY), "left"
    )
    pairs_df = materialize(pairs_df, "pairs")
    staple_counts_df = to_representative_pairs(
        _count_shared_staples(
            pairs_df.select(*_REPRESENTATIVE_PAIR_KEY)
            .dropna()
            .toDF(*_CATEGORY_PAIR_KEY),
            category_staples_df,
        )
    )
    joined_df = salted_join(
        pairs_df, staple_counts_df, _REPRESENTATIVE_PAIR_KEY, _CATEGORY_PAIR_KEY, "left"
    ).fillna(0, ["shared_goods", "shared_staples"])
    return joined_df.select(
        *_CATEGORY_PAIR_KEY,
        (col("shared_goods") + col("shared_staples")).alias("shared_goods"),
    )


def build_category_crosswalk(
    valid_df: DataFrame, products_df: DataFrame, staple_threshold: int = 64
) -> DataFrame:
    """Map each category to the category in each other shop that shares the most goods with it.

    A staple is a good found in more than `staple_threshold` categories; self-joining on it would pair all of them with
    each other. Candidate pairs therefore come from non-staple goods, plus the single best match by staples alone, and
    shared staples are then added to those pairs' counts. No other pair can score higher, so the result is exact.
    """
    product_categories_df = (
        valid_df.select(*PRODUCT_KEY, "category")
        .distinct()
        .join(products_df, list(PRODUCT_KEY))
    )
    goods_df = materialize(
        product_categories_df.select(*CATEGORY_KEY, "name_key").distinct(), "goods"
    )
    category_counts_df = goods_df.groupBy("name_key").agg(count("*").alias("holders"))
    staples_df = materialize(
        category_counts_df.filter(col("holders") > staple_threshold), "staples"
    )
    if staples_df.isEmpty():
        counts_df = _count_shared_goods(goods_df)
    else:
        flagged_df = materialize(
            salted_join(goods_df, staples_df, ["name_key"], CATEGORY_KEY, "left"),
            "marked-goods",
        )
        is_staple = col("holders").isNotNull()
        counts_df = _add_staple_counts(
            _count_shared_goods(flagged_df.filter(~is_staple)),
            flagged_df.filter(is_staple),
        )

    sizes_df = materialize(
        goods_df.groupBy(*CATEGORY_KEY).agg(count("*").alias("good_count")),
        "categories",
    )
    best_matches_df = (
        _select_best_matches(counts_df)
        .join(sizes_df, list(CATEGORY_KEY))
        .join(_prefix_other_columns(sizes_df), list(_OTHER_CATEGORY_KEY))
    )
    jaccard_similarity = col("shared_goods") / (
        col("good_count") + col("other_good_count") - col("shared_goods")
    )
    return best_matches_df.select(
        *CATEGORY_KEY,
        "other_source",
        "good_count",
        "other_category",
        "shared_goods",
        jaccard_similarity.alias("overlap"),
    )
