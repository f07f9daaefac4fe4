"""Exact Jaccard similarity joins on token sets, without comparing all pairs.

Uses prefix filtering with k-wise signatures (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, SIGMOD 2016) for k = 3.
Each set is sorted by ascending token frequency. If two sets share at least `overlap` tokens, their first 2c + 1 shared
tokens lie within the first `size - overlap + 2c + 1` of each. When tokens are hashed into c classes, three of those
shared tokens must fall in the same class, so only sets that share such a triple are compared. A triple is far more
selective than any single word of a product name, and c scales with set size so the triple count grows only linearly.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import islice, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    dense_rank,
    desc,
    explode,
    floor,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from aislemeter.operators.frames import union_by_name
from aislemeter.operators.skew import (
    find_hot_keys,
    replicate_across_salts,
    add_salt,
    salted_join,
)
from aislemeter.sources.scratch import materialize

SETS_PER_SPLIT = 200
# When refining hot signatures, compare each set with this many splits at a time to reduce replication.
_SPLITS_PER_BATCH = 10
_MAX_CONCURRENT_BATCHES = 8
_TOKENS_PER_CLASS = 8
# Appended to every set as its two most frequent tokens, so that even single-token sets have a triple.
_PADDING_TOKENS = (0, 1)
_SIGNATURE_KEYS = ["signature"]


def _order_tokens_by_frequency(sets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Encode each set with a surrogate `id`, its `size` and its token `hashes` in ascending frequency order.

    Ids follow key order. Tokens unique to one set get a null hash and are omitted from the integer-encoded `tokens`.
    """
    tokens = sets.select(struct(*keys).alias("key"), explode("tokens").alias("token"))
    token_counts = tokens.groupBy("token").agg(F.count("*").alias("frequency"))
    vocabulary = materialize(
        token_counts.withColumn("number", monotonically_increasing_id()), "vocabulary"
    )
    sorted_tokens = (
        salted_join(tokens, vocabulary, ["token"], ["key"])
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("frequency", "token", "number"))).alias(
                "entries"
            )
        )
    )
    hashes = transform(
        "entries", lambda entry: when(entry["frequency"] > 1, xxhash64(entry["token"]))
    )
    encoded_sets = sorted_tokens.select(
        "key",
        F.size("entries").alias("size"),
        F.filter("entries", lambda entry: entry["frequency"] > 1)["number"].alias(
            "tokens"
        ),
        concat(hashes, lit(list(_PADDING_TOKENS))).alias("hashes"),
    )
    return materialize(
        encoded_sets.orderBy("key").withColumn("id", monotonically_increasing_id()),
        "sets",
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    return ceil(count * fraction.numerator / fraction.denominator).cast("int")


def _min_overlap(size: Column, other_size: Column, threshold: Fraction) -> Column:
    return _ceil_fraction(size + other_size, threshold / (1 + threshold))


def _num_token_classes(size: Column) -> Column:
    """Return the number of token classes (a power of two) for a pair whose smaller set has `size` tokens."""
    return F.pow(2, length(F.bin(floor(size / _TOKENS_PER_CLASS))) - 1).cast("int")


def _prefix_signatures(
    sets: DataFrame, overlap: Column, num_classes: Column, side: Column
) -> DataFrame:
    """Hash each set's prefix triples into signatures. `spare` bounds a pair's overlap if this is its first triple."""
    min_prefix_overlap = 2 * col("classes") + 1
    prefix = transform(
        F.slice("hashes", 1, col("size") - overlap + min_prefix_overlap),
        lambda token, index: struct(token.alias("token"), (index + 1).alias("place")),
    )
    class_tokens = F.filter(
        "prefix", lambda entry: pmod(entry["token"], col("classes")) == col("class")
    )
    triples = (
        sets.withColumn("classes", num_classes)
        .withColumn("prefix", prefix)
        .withColumn("class", explode(sequence(lit(0), col("classes") - 1)))
        .select(
            "id",
            "key",
            "size",
            "tokens",
            "classes",
            explode(array(class_tokens)).alias("members"),
        )
        .select("*", posexplode("members").alias("before_third", "third"))
        .select(
            "*",
            posexplode(F.slice("members", 1, col("before_third"))).alias(
                "before_second", "second"
            ),
        )
        .withColumn("first", explode(F.slice("members", 1, col("before_second"))))
        .withColumn("side", side)
    )
    return triples.select(
        xxhash64("side", "classes", "first.token", "second.token", "third.token").alias(
            "signature"
        ),
        "id",
        "size",
        (col("size") - col("third.place") + min_prefix_overlap).alias("spare"),
        "tokens",
    )


def _build_index_and_probes(
    sets: DataFrame, threshold: Fraction, index_side: Column, probe_sides: Column
) -> tuple[DataFrame, DataFrame]:
    """Return each set's index signatures (as the smaller set of a pair) and probe signatures (as the larger)."""
    if not Fraction(1, 2) <= threshold <= 1:
        raise ValueError("The similarity threshold must lie between 1/2 and 1.")
    size = col("size")
    min_candidate_size = _ceil_fraction(size, threshold)
    probe_class_counts = explode(
        array_distinct(
            array(_num_token_classes(min_candidate_size), _num_token_classes(size))
        )
    )
    index = _prefix_signatures(
        sets, _min_overlap(size, size, threshold), _num_token_classes(size), index_side
    )
    probes = _prefix_signatures(
        sets, min_candidate_size, probe_class_counts, probe_sides
    )
    return index, probes.toDF(
        "signature", "other_id", "other_size", "other_spare", "other_tokens"
    )


def _overlap_upper_bound() -> Column:
    """Return the maximum overlap between a set and a larger one, assuming this is their first shared signature."""
    return least("size", "spare", "other_spare")


def _can_reach_threshold(threshold: Fraction) -> Column:
    size = col("size")
    other_size = col("other_size")
    return (size <= other_size) & (
        _overlap_upper_bound() >= _min_overlap(size, other_size, threshold)
    )


def _join_similar_pairs(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join salted index and probe signatures on their common columns and keep the pairs that meet `threshold`.

    Signature rows include their set's tokens, so the many rejected candidates are never shuffled. A pair appears once
    per matching signature.
    """
    # Force a sort-merge join: Spark underestimates arrays and exploded rows, and would otherwise broadcast them.
    pairs = left.hint("merge").join(
        right, [name for name in left.columns if name in right.columns]
    )
    is_canonical_order = (col("size") < col("other_size")) | (
        col("id") < col("other_id")
    )
    overlap = F.size(array_intersect("tokens", "other_tokens"))
    is_similar = overlap >= _min_overlap(col("size"), col("other_size"), threshold)
    similarity = overlap / (col("size") + col("other_size") - overlap)
    similar_pairs = pairs.filter(
        is_canonical_order & _can_reach_threshold(threshold) & is_similar
    )
    return similar_pairs.withColumns(
        {"shared_tokens": overlap, "similarity": similarity}
    )


def _with_keys(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    key_lookup = sets.select("id", "key").hint("merge")
    return pairs.join(key_lookup, "id").join(
        key_lookup.toDF("other_id", "other_key"), "other_id"
    )


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    reversed_pair = struct(col("other_id").alias("id"), col("id").alias("other_id"))
    return pairs.select(
        inline(array(struct("id", "other_id"), reversed_pair)), "similarity"
    )


def _top_k_neighbours(neighbours: DataFrame, k: int) -> DataFrame:
    """Return the `k` most similar distinct neighbours of each id, with their rank in `place`.

    Spark would sort a whole partition before dropping any rows, so each chunk is first pruned to its local top k.
    """

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _MAX_CONCURRENT_BATCHES)):
            deduplicated = (
                pa.Table.from_batches(chunk)
                .group_by(chunk[0].schema.names, use_threads=False)
                .aggregate([])
            )
            sorted_table = deduplicated.sort_by(
                [
                    ("id", "ascending"),
                    ("similarity", "descending"),
                    ("other_id", "ascending"),
                ]
            )
            ids = sorted_table["id"].to_numpy()
            yield from sorted_table.filter(
                np.arange(len(ids)) - np.searchsorted(ids, ids) < k
            ).to_batches()

    rank = dense_rank().over(
        Window.partitionBy("id").orderBy(desc("similarity"), "other_id")
    )
    pruned = neighbours.mapInArrow(prune_batches, neighbours.schema)
    return pruned.withColumn("place", rank).filter(col("place") <= k).distinct()


def _refine_hot_signature_neighbours(
    index: DataFrame,
    probes: DataFrame,
    hot_signatures: DataFrame,
    lower_bounds: DataFrame,
    threshold: Fraction,
    sets_per_split: int,
) -> DataFrame:
    """Find all neighbours within `hot_signatures` whose similarity exceeds the set's value in `lower_bounds`.

    Candidates with the same signature, size and `spare` share an upper bound, so whole groups are pruned before any
    pairwise comparison. Each query set is then replicated once per `sets_per_split` candidates in a remaining group.
    """
    sides = {
        name: side.join(hot_signatures, _SIGNATURE_KEYS, "left_semi")
        for name, side in [("id", index), ("other_id", probes)]
    }
    sides = {name: materialize(side, "crowded") for name, side in sides.items()}
    upper_bound = _overlap_upper_bound() / (
        col("size") + col("other_size") - _overlap_upper_bound()
    )
    lower_bound = coalesce("floor", lit(0))
    neighbour_dfs = []
    for query_col, candidate_col in permutations(sides):
        group_keys = (
            sides[candidate_col].drop(candidate_col, "tokens", "other_tokens").columns
        )
        hot_groups = find_hot_keys(sides[candidate_col], group_keys, sets_per_split)
        queries = sides[query_col].join(
            lower_bounds.toDF(query_col, "floor"), query_col, "left"
        )
        candidate_groups = replicate_across_salts(
            sides[candidate_col].select(*group_keys).distinct(),
            hot_signatures,
            _SIGNATURE_KEYS,
        )
        query_groups = add_salt(
            queries, hot_signatures, _SIGNATURE_KEYS, [query_col]
        ).join(candidate_groups.hint("merge"), [*_SIGNATURE_KEYS, "_salt"])
        eligible_groups = query_groups.filter(
            _can_reach_threshold(threshold) & (upper_bound > lower_bound)
        ).drop("_salt")
        candidates = add_salt(
            sides[candidate_col], hot_groups, group_keys, [candidate_col]
        )
        pairs = _join_similar_pairs(
            replicate_across_salts(eligible_groups, hot_groups, group_keys),
            candidates,
            threshold,
        )
        closer_pairs = pairs.filter(col("similarity") > lower_bound)
        neighbour_dfs.append(
            closer_pairs.select(
                col(query_col).alias("id"),
                col(candidate_col).alias("other_id"),
                "similarity",
            )
        )
    return union_by_name(neighbour_dfs)


def similarity_join_across(
    sets: DataFrame,
    keys: Sequence[str],
    threshold: Fraction,
    side_col: str,
    sides: Sequence[str],
) -> DataFrame:
    """Return the distinct pairs of sets that differ in key column `side_col` and meet the similarity `threshold`.

    `sets` has one row per value of `keys`, with its distinct `tokens`. `sides` lists the values of `side_col`; sets
    on the same side are never compared. The result has the structs `key` and `other_key`, plus `shared_tokens` and
    `similarity`.
    """
    encoded_sets = _order_tokens_by_frequency(sets, keys)
    index_side = col("key")[side_col]
    probe_sides = explode(array_remove(lit(list(sides)), index_side))
    index, probes = _build_index_and_probes(
        encoded_sets, threshold, index_side, probe_sides
    )
    hot_signatures = find_hot_keys(index, _SIGNATURE_KEYS, SETS_PER_SPLIT)
    salted_index = add_salt(index, hot_signatures, _SIGNATURE_KEYS, ["id"])
    replicated_probes = replicate_across_salts(probes, hot_signatures, _SIGNATURE_KEYS)
    pairs = _join_similar_pairs(salted_index, replicated_probes, threshold)[
        "id", "other_id", "shared_tokens", "similarity"
    ]
    return _with_keys(pairs.distinct(), encoded_sets).select(
        "key", "other_key", "shared_tokens", "similarity"
    )


def find_nearest_sets(
    sets: DataFrame,
    keys: Sequence[str],
    threshold: Fraction,
    k: int,
    sets_per_split: int = SETS_PER_SPLIT,
) -> DataFrame:
    """Return each set's `k` nearest neighbours that meet `threshold`, as `key`, `other_key` and `similarity`.

    For hot signatures, a first pass compares each set only within its salt bucket to get a lower bound on similarity.
    A second pass checks only the candidates that could exceed that bound. The top-k similarities are therefore exact,
    but ties may be broken arbitrarily.
    """
    encoded_sets = _order_tokens_by_frequency(sets, keys)
    index, probes = _build_index_and_probes(encoded_sets, threshold, lit(0), lit(0))
    hot_signatures = find_hot_keys(index, _SIGNATURE_KEYS, sets_per_split)
    salted_index = add_salt(index, hot_signatures, _SIGNATURE_KEYS, ["id"])
    salted_probes = add_salt(probes, hot_signatures, _SIGNATURE_KEYS, ["other_id"])
    neighbours = _top_k_neighbours(
        _symmetrise_pairs(_join_similar_pairs(salted_index, salted_probes, threshold)),
        k,
    )
    if not hot_signatures.isEmpty():
        neighbours = materialize(neighbours, "first-partners")
        lower_bounds = neighbours.filter(col("place") == k).select("id", "similarity")
        refined_neighbours = _refine_hot_signature_neighbours(
            index,
            probes,
            hot_signatures,
            lower_bounds,
            threshold,
            sets_per_split * _SPLITS_PER_BATCH,
        )
        neighbours = _top_k_neighbours(
            union_by_name([neighbours.drop("place"), refined_neighbours]), k
        )
    return _with_keys(neighbours, encoded_sets).select("key", "other_key", "similarity")
