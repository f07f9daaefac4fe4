"""Tests for the pivot index, checked against brute-force inner product search."""

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from aislemeter.llm.queries import nearest_embeddings
from aislemeter.llm.search import build_index, top_inner_products
from aislemeter.llm.tables import SCHEMAS
from aislemeter.sources.tables import table_path
from tests.llm.support import run_reference_sql, with_clashing_columns
from tests.support import assert_same_rows


def vectors(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    )


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 30, (12, 6))
    return (
        centroids[rng.integers(12, size=count)] + rng.normal(0, 2, (count, 6))
    ).round()


@pytest.mark.parametrize(
    "k, block_rows, queries_per_task",
    [(7, 10_000, 1000), (1, 500, 1000), (450, 400, 10)],
)
def test_top_k_is_exact_with_clusters_duplicates_and_varying_norms(
    spark, k, block_rows, queries_per_task
):
    matrix = make_clustered_vectors(3000)
    matrix[::3], matrix[1:200:7], matrix[50] = matrix[0], 5 * matrix[1:200:7], 0
    df = vectors(spark, list(enumerate(matrix.tolist())))
    index = build_index(df, sample_rows=500, block_rows=block_rows)
    result_df = top_inner_products(
        index, df.filter("vec_id % 50 = 0"), k, queries_per_task=queries_per_task
    )

    expected = []
    for query_id in range(0, len(matrix), 50):
        scores = matrix @ matrix[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert sorted(result_df.collect()) == expected


def test_upper_bounds_prune_most_of_clustered_index(spark):
    matrix = make_clustered_vectors(4000)
    index = build_index(
        vectors(spark, list(enumerate(matrix.tolist()))), block_rows=200
    )
    thresholds = np.sort(matrix[:100] @ matrix.T)[:, -10:-9]
    assert (
        np.mean(index.directory.bounds(matrix[:100], index.pivots) < thresholds) > 0.7
    )


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = vectors(
        spark, [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [-3.0]), (3, []), *invalid_rows]
    )
    actual = (
        top_inner_products(build_index(df), df, 5)
        .orderBy("query_id", "rank")
        .drop("rank")
        .collect()
    )
    assert actual == [
        (1, 3, 0),
        (1, 2, -3),
        (2, 3, 0),
        (2, 1, -3),
        (2, 1, -3),
        (3, 1, 0),
        (3, 1, 0),
        (3, 2, 0),
    ]


def test_empty_inputs(spark):
    single_row_df = vectors(spark, [(1, [1.0])])
    empty_df = vectors(spark, [])
    assert top_inner_products(build_index(empty_df), single_row_df, 3).collect() == []
    assert top_inner_products(build_index(single_row_df), empty_df, 3).collect() == []


def test_quantization_floors_components_and_drops_non_finite_vectors(spark, tmp_path):
    rows = [
        (-20, [0.5, -0.001]),
        (1, [-0.01, 0.03]),
        (2, [math.nan, 1.0]),
        (3, [math.inf, 1.0]),
        (40, [None, 1.0]),
    ]
    spark.createDataFrame(rows, SCHEMAS["embeddings"]).write.parquet(
        table_path(tmp_path, "embeddings")
    )
    assert nearest_embeddings(spark, str(tmp_path)).collect() == [
        (-20, 1, 1, 32 * -1 + -1 * 1)
    ]


def test_scores_are_exact_beyond_double_precision(spark, tmp_path):
    rows = [
        (20, [2.0**21, 1 / 64]),
        (1, [2.0**21, 0.0]),
        (2, [2.0**21, 1 / 64]),
        (3, [-(2.0**21), 1 / 64]),
    ]
    spark.createDataFrame(rows, SCHEMAS["embeddings"]).write.parquet(
        table_path(tmp_path, "embeddings")
    )
    expected = [(20, 1, 2, 2**54 + 1), (20, 2, 1, 2**54), (20, 3, 3, 1 - 2**54)]
    assert sorted(nearest_embeddings(spark, str(tmp_path)).collect()) == expected


def test_score_overflow_raises_only_within_top_k(spark):
    df = spark.createDataFrame(
        [(0, [2**40]), (1, [3]), (2, [-(2**40)])], "vec_id bigint, vector array<bigint>"
    )
    index = build_index(df)
    query_df = df.filter("vec_id = 0")
    assert top_inner_products(index, query_df, 1).collect() == [(0, 1, 1, 3 * 2**40)]
    with pytest.raises(SparkRuntimeException, match="64 bits"):
        top_inner_products(index, query_df, 2).collect()


def test_sample_data_matches_reference_sql(spark, data_dirs):
    assert_same_rows(
        nearest_embeddings(spark, data_dirs["sf0.1"]),
        run_reference_sql("nearest_embeddings", data_dirs["sf0.1"]),
    )
