"""Exact maximum inner product search with a pivot-distance index (Jagadish, Ooi, Tan, Yu and Zhang, 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot, and the index is the table sorted by this key.
Any contiguous range of one pivot's vectors forms an annulus, where the triangle inequality bounds a query's score.

The table is range-partitioned into blocks. A query first probes its home block, which contains its own key, to get a
score threshold. It then probes only the blocks whose upper bound reaches that threshold. Within a block, annuli are
scanned in descending order of upper bound and pruned once they cannot improve the results. Neither queries nor vectors
are broadcast, and each task holds at most one block and one batch of queries. The choice of pivots affects only
performance; the amount of pruning depends on how clustered the vectors are.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    raise_error,
    sequence,
    size,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from aislemeter.llm.vectors import to_matrix, is_finite_vector
from aislemeter.operators.frames import top_n_per_key
from aislemeter.operators.skew import find_hot_keys, replicate_across_salts, add_salt
from aislemeter.session import get_shuffle_partitions
from aislemeter.sources.scratch import materialize

SAMPLE_ROWS = 10_000
BLOCK_ROWS = 16_384
QUERIES_PER_TASK = 8_192
# These limits cap the size of the directory held by every task. Beyond MAX_BLOCKS, each block is split across tasks.
MAX_PIVOTS = 1_024
MAX_BLOCKS = 65_536

_ANNULUS_ROWS = 256
_RANGES_PER_BLOCK = 2
_MAX_CELLS_PER_BATCH = 1 << 20
_KMEANS_ITERATIONS = 8
# Relative to the squared norms, and well above any floating-point error in a bound.
_BOUND_TOLERANCE = 1e-6
_MISSING_ID = np.iinfo(np.int64).max
# Integer scores that overflow 64 bits are clamped to plus or minus this value.
_OVERFLOW_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Annuli:
    """Per-annulus metadata: the `pivot`, the `inner` and `outer` radii, and the maximum vector norm (`longest`)."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score of each query q against any vector x in each annulus around a pivot p.

        2 dot(q, x) = |q|^2 + |x|^2 - |q - x|^2, where |q - x| is at least the gap between |q - p| and the annulus.
        Also, dot(q, x) <= dot(q, p) + |q| |x - p|. The tighter of the two bounds is used.
        """
        squared_norms = (queries**2).sum(axis=1, keepdims=True)
        gap_bound = (
            squared_norms
            + self.longest**2
            - self.gaps(_pairwise_distances(queries, pivots)) ** 2
        ) / 2
        radius_bound = (queries @ pivots.T)[:, self.pivot] + np.sqrt(
            squared_norms
        ) * self.outer
        tolerance = _BOUND_TOLERANCE * (
            squared_norms + (self.longest + self.outer) ** 2
        )
        return np.maximum(
            np.minimum(gap_bound, radius_bound) + tolerance, -_OVERFLOW_SENTINEL
        )

    def gaps(self, distances: np.ndarray) -> np.ndarray:
        """Return the distance from each point to each annulus, given the points' `distances` to the pivots."""
        pivot_distances = distances[:, self.pivot]
        return np.abs(pivot_distances - pivot_distances.clip(self.inner, self.outer))


@dataclass(frozen=True)
class PivotIndex:
    """Materialized index `entries`, their `pivots`, and a `directory` with one annulus per (block, pivot) pair."""

    entries: DataFrame
    pivots: np.ndarray
    directory: Annuli
    blocks: np.ndarray
    parts: int


def _pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (vectors**2).sum(axis=1, keepdims=True)
        + (pivots**2).sum(axis=1)
        - 2 * vectors @ pivots.T
    )
    return np.sqrt(squared_distances.clip(min=0))


def _row_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    batch_size = max(_MAX_CELLS_PER_BATCH // max(num_columns, 1), 1)
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    batches = _row_slices(len(vectors), len(pivots))
    return np.concatenate(
        [
            _pairwise_distances(vectors[batch], pivots).argmin(axis=1)
            for batch in batches
        ]
    )


def _has_integral_elements(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("vector").cast(
        "array<bigint>" if _has_integral_elements(vectors) else "array<double>"
    )
    typed = vectors.select(col("vec_id").cast("bigint"), vector)
    return typed.filter(col("vec_id").isNotNull() & is_finite_vector("vector"))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integer results are exact: doubles are used only if no partial sum can round."""
    if queries.dtype == float:
        return queries @ vectors.T
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max() < 2**52:
        return (left @ right.T).astype(np.int64)
    return (
        (queries.astype(object) @ vectors.astype(object).T)
        .clip(-_OVERFLOW_SENTINEL, _OVERFLOW_SENTINEL)
        .astype(np.int64)
    )


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Run k-means seeded with the first distinct vectors of the shuffled `sample`. Return the origin if it is empty."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = sample[
        np.sort(np.unique(sample, axis=0, return_index=True)[1])[:num_pivots]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_pivots(sample, pivots)
        pivots = np.array(
            [
                sample[assignments == pivot_id].mean(axis=0)
                for pivot_id in np.unique(assignments)
            ]
        )
    return pivots


def build_index(
    vectors: DataFrame, sample_rows: int = SAMPLE_ROWS, block_rows: int = BLOCK_ROWS
) -> PivotIndex:
    """Build an index over `vectors` (vec_id, vector), fitting pivots on a hash-based sample of `sample_rows` rows.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded.
    Duplicate vectors are spread across blocks of about `block_rows` rows, however many copies there are.
    """
    vectors = _filter_valid_vectors(vectors)
    num_rows, dim = vectors.agg(
        count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    sample_key = pmod(xxhash64("vec_id"), lit(max(num_rows, 1)))
    sampled_vectors = (
        vectors.filter(sample_key < 2 * sample_rows)
        .orderBy(sample_key, "vec_id")
        .limit(sample_rows)
    )
    sample = to_matrix(sampled_vectors.toArrow()["vector"], dim)
    pivots = _fit_pivots(sample, min(math.ceil(num_rows / _ANNULUS_ROWS), MAX_PIVOTS))

    @arrow_udf("pivot bigint, distance double, length double")
    def compute_index_key(column: pa.Array) -> pa.Array:
        matrix = to_matrix(column, dim)
        pivot_ids = _nearest_pivots(matrix, pivots)
        fields = [
            pivot_ids,
            np.linalg.norm(matrix - pivots[pivot_ids], axis=1),
            np.linalg.norm(matrix, axis=1),
        ]
        return pa.StructArray.from_arrays(fields, ["pivot", "distance", "length"])

    target_blocks = max(math.ceil(num_rows / block_rows), 1)
    num_blocks = min(target_blocks, MAX_BLOCKS)
    num_parts = math.ceil(target_blocks / MAX_BLOCKS)
    partitioned = materialize(
        vectors.withColumn("key", compute_index_key("vector"))
        .select("vec_id", "vector", "key.*")
        .repartitionByRange(
            num_blocks * _RANGES_PER_BLOCK, "pivot", "distance", "vec_id"
        )
        .withColumn("range", spark_partition_id().cast("bigint")),
        "pivot-index",
    )
    # Build blocks from the actual number of range partitions, since an undersized block gives a weak score threshold.
    num_ranges = (partitioned.agg(F.max("range")).first()[0] or 0) + 1
    block_id = floor(col("range") * num_blocks / num_ranges).cast("int")
    entries = partitioned.withColumns(
        {"block": block_id, "part": pmod(F.hash("vec_id"), lit(num_parts))}
    ).drop("range")
    agg_exprs = [
        F.min("distance").alias("inner"),
        F.max("distance").alias("outer"),
        F.max("length").alias("longest"),
    ]
    annulus_stats = entries.groupBy("block", "pivot").agg(*agg_exprs).toArrow()
    block_ids, *fields = (column.to_numpy() for column in annulus_stats.columns)
    return PivotIndex(entries, pivots, Annuli(*fields), block_ids, num_parts)


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
    mask: np.ndarray,
) -> None:
    """Merge the candidates allowed by `mask` into the top-k `scores` and `ids` of rows `query_idx`, in place."""
    kth_score = scores[query_idx, -1:]
    kth_id = ids[query_idx, -1:]
    rows, columns = np.nonzero(
        mask
        & ((new_scores > kth_score) | (new_scores == kth_score) & (new_ids < kth_id))
    )
    updated_idx = query_idx[np.unique(rows)]
    all_query_idx = np.concatenate(
        [np.repeat(updated_idx, scores.shape[1]), query_idx[rows]]
    )
    all_scores = np.concatenate(
        [scores[updated_idx].ravel(), new_scores[rows, columns]]
    )
    all_ids = np.concatenate([ids[updated_idx].ravel(), new_ids[columns]])
    order = np.lexsort((all_ids, -all_scores, all_query_idx))
    top_k = order[
        np.searchsorted(all_query_idx[order], updated_idx)[:, None]
        + np.arange(scores.shape[1])
    ]
    scores[updated_idx], ids[updated_idx] = all_scores[top_k], all_ids[top_k]


def _search_block(
    probes: pa.Table, block: pa.Table, pivots: np.ndarray, k: int, exclude_self: bool
) -> pa.Table:
    """Return each query's top `k` vectors in one block, among those that meet its score threshold (`floor`)."""
    query_ids = probes["query_id"].to_numpy()
    scores = np.repeat(probes["floor"].to_numpy()[:, None], k, axis=1)
    ids = np.full(scores.shape, _MISSING_ID)
    if len(probes) and len(block):
        block = block.sort_by(
            [("pivot", "ascending"), ("distance", "ascending"), ("vec_id", "ascending")]
        )
        queries, vectors = (
            to_matrix(table["vector"], pivots.shape[1], scores.dtype)
            for table in (probes, block)
        )
        vec_ids, pivot_ids, distances, norms = (
            block[name].to_numpy() for name in ("vec_id", "pivot", "distance", "length")
        )
        starts = np.flatnonzero(
            (np.arange(len(block)) - np.searchsorted(pivot_ids, pivot_ids))
            % _ANNULUS_ROWS
            == 0
        )
        ends = np.append(starts[1:], len(block))
        unique_pivot_ids, local_pivot_ids = np.unique(
            pivot_ids[starts], return_inverse=True
        )
        annuli = Annuli(
            local_pivot_ids,
            distances[starts],
            distances[ends - 1],
            np.maximum.reduceat(norms, starts),
        )

        for batch in _row_slices(len(queries), len(starts)):
            bounds = annuli.bounds(queries[batch], pivots[unique_pivot_ids])
            # Each query scans its next best annuli in waves of 1, 2, 4, ... so many queries share each matrix product.
            waves = np.log2(np.argsort(np.argsort(-bounds, axis=1), axis=1) + 1).astype(
                int
            )
            for wave in range(waves.max() + 1):
                should_scan = (waves == wave) & (bounds >= scores[batch, -1:])
                if not should_scan.any():
                    break
                for annulus in np.flatnonzero(should_scan.any(axis=0)):
                    query_idx = np.flatnonzero(should_scan[:, annulus]) + batch.start
                    rows = slice(starts[annulus], ends[annulus])
                    mask = (query_ids[query_idx, None] != vec_ids[rows]) | (
                        not exclude_self
                    )
                    _merge_top_k(
                        scores,
                        ids,
                        query_idx,
                        _inner_products(queries[query_idx], vectors[rows]),
                        vec_ids[rows],
                        mask,
                    )
    is_hit = ids != _MISSING_ID
    return pa.table(
        {
            "query_id": query_ids[np.nonzero(is_hit)[0]],
            "vec_id": ids[is_hit],
            "score": scores[is_hit],
        }
    )


def _probe_blocks(
    index: PivotIndex,
    probes: DataFrame,
    k: int,
    exclude_self: bool,
    queries_per_task: int,
) -> DataFrame:
    """Search the `block` assigned to each query. Hot blocks are salted and replicated across tasks to handle skew."""
    pivots = index.pivots
    group_keys = ["block", "part", "_salt"]
    hot_blocks = find_hot_keys(probes, ["block"], queries_per_task)
    queries = add_salt(probes, hot_blocks, ["block"], ["query_id"])
    queries = queries.withColumn(
        "part", explode(sequence(lit(0), lit(index.parts - 1)))
    )
    inputs = (queries, replicate_across_salts(index.entries, hot_blocks, ["block"]))
    queries, entries = (
        df.repartition(get_shuffle_partitions(df.sparkSession), *group_keys).groupBy(
            *group_keys
        )
        for df in inputs
    )
    schema = f"query_id bigint, vec_id bigint, score {dict(probes.dtypes)['floor']}"
    return queries.cogroup(entries).applyInArrow(
        lambda batch, block: _search_block(batch, block, pivots, k, exclude_self),
        schema,
    )


def top_inner_products(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    queries_per_task: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Return the top `k` vectors for each of `queries` (vec_id, vector) as `query_id`, `rank`, `vec_id` and `score`.

    Ties are broken by ascending vec_id, and `exclude_self` skips vectors with the query's own id. If both sides are
    integer arrays, scores are exact and a result that overflows 64 bits raises an error. Otherwise scores are doubles.

    Queries that `build_index` would drop produce no rows, nor do queries against an empty index. Queries are
    deduplicated by id, keeping the lexicographically smallest vector; duplicate index rows are matched separately.
    Extra columns are ignored.
    """
    if k < 1:
        raise ValueError("At least one result must be asked for.")
    pivots = index.pivots
    directory = index.directory
    block_ids = index.blocks
    is_integral = _has_integral_elements(index.entries) and _has_integral_elements(
        queries
    )
    no_threshold = lit(-_OVERFLOW_SENTINEL if is_integral else -math.inf)

    def iter_batches(column: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        batches = _row_slices(len(column), max(len(block_ids), len(pivots)))
        return ((batch, to_matrix(column[batch], pivots.shape[1])) for batch in batches)

    @arrow_udf("int")
    def find_home_block(column: pa.Array) -> pa.Array:
        home_blocks = []
        for _, matrix in iter_batches(column):
            distances = _pairwise_distances(matrix, pivots)
            home_blocks.append(
                block_ids[
                    (
                        2 * distances[:, directory.pivot] + directory.gaps(distances)
                    ).argmin(axis=1)
                ]
            )
        return pa.array(np.concatenate(home_blocks), pa.int32())

    @arrow_udf("array<int>")
    def find_candidate_blocks(column: pa.Array, thresholds: pa.Array) -> pa.Array:
        candidate_blocks = []
        for batch, matrix in iter_batches(column):
            is_candidate = (
                directory.bounds(matrix, pivots)
                >= thresholds[batch].to_numpy()[:, None]
            )
            candidate_blocks += [np.unique(block_ids[mask]) for mask in is_candidate]
        return pa.array(candidate_blocks, pa.list_(pa.int32()))

    probes = (
        _filter_valid_vectors(queries)
        .filter(lit(len(block_ids) > 0))
        .groupBy(col("vec_id").alias("query_id"))
    )
    probes = materialize(
        probes.agg(F.min("vector").alias("vector")).withColumn(
            "block", find_home_block("vector")
        ),
        "queries",
    )
    initial_hits = _probe_blocks(
        index,
        probes.withColumn("floor", no_threshold),
        k,
        exclude_self,
        queries_per_task,
    )
    initial_hits = materialize(initial_hits, "first-hits")

    thresholds = initial_hits.groupBy("query_id").agg(
        when(count("*") >= k, F.min("score")).alias("floor")
    )
    next_probes = probes.join(thresholds, "query_id", "left").withColumn(
        "floor", coalesce("floor", no_threshold)
    )
    next_probes = next_probes.withColumn(
        "block",
        explode(array_remove(find_candidate_blocks("vector", "floor"), col("block"))),
    )
    hits = initial_hits.union(
        _probe_blocks(index, next_probes, k, exclude_self, queries_per_task)
    )
    ranked = top_n_per_key(hits, ["query_id"], k, desc("score"), "vec_id")
    score = col("score")
    if is_integral:
        score = when(F.abs(score) < _OVERFLOW_SENTINEL, score).otherwise(
            raise_error("A score doesn't fit 64 bits.")
        )
    return ranked.select(
        "query_id", col("place").alias("rank"), "vec_id", score.alias("score")
    )
