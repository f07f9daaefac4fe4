"""Compare rank-one updates and whitening with a direct eigendecomposition."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from aislemeter.llm.queries import whitened_embeddings
from aislemeter.llm.spectra import Spectrum
from aislemeter.llm.tables import SCHEMAS
from aislemeter.llm.whitening import (
    fit_whitening,
    identity_error,
    incremental_spectrum,
    whiten,
)
from aislemeter.sources.tables import table_path
from tests.llm.support import collect_checking_passthrough, with_clashing_columns
from tests.support import read_table_rows

# Duplicates and zeros produce repeated eigenvalues and zero update components; extreme values put roots near a pole.
MATRIX_ENTRIES = st.sampled_from(
    [0.0, 0.0, 1.0, -1.0, 2.0, 1 + 1e-15, 1e-8, 1e-15, 1e8]
) | st.floats(-10, 10, width=32)


def vectors(spark, rows, partitions=3):
    df = spark.createDataFrame(
        list(enumerate(rows)), "vec_id bigint, vector array<double>"
    )
    return with_clashing_columns(df.repartition(partitions, "vec_id"))


def make_correlated_vectors(count, dim):
    rng = np.random.default_rng(dim)
    return rng.normal(size=(count, dim)) @ rng.normal(size=(dim, dim))


def assert_decomposes(spectrum, scatter):
    tolerance = 1e-12 * np.abs(scatter).max()
    assert np.allclose(
        spectrum.axes @ spectrum.axes.T, np.eye(len(scatter)), rtol=0, atol=1e-12
    )
    assert np.allclose(
        spectrum.axes.T * spectrum.values @ spectrum.axes,
        scatter,
        rtol=0,
        atol=tolerance,
    )
    assert np.allclose(
        spectrum.values, np.linalg.eigvalsh(scatter), rtol=0, atol=tolerance
    )


@settings(max_examples=300, deadline=None)
@given(
    arrays(
        float, st.tuples(st.integers(1, 12), st.integers(1, 8)), elements=MATRIX_ENTRIES
    )
)
def test_rank_one_updates_decompose_scatter_matrix(updates):
    spectrum = Spectrum.empty(updates.shape[1])
    spectrum.apply(updates)
    assert_decomposes(spectrum, updates.T @ updates)


@pytest.mark.parametrize("partitions, fold_rows", [(1, 1), (3, 25), (20, 1000)])
def test_merged_spectrum_is_accurate_without_refinement(spark, partitions, fold_rows):
    matrix = make_correlated_vectors(300, 10)
    matrix[::3] = matrix[0]
    spectrum = incremental_spectrum(
        vectors(spark, matrix.tolist(), partitions).select("vector"),
        matrix[1],
        fold_rows,
    )
    assert spectrum.count == 300
    assert np.allclose(spectrum.mean + matrix[1], matrix.mean(axis=0))
    assert_decomposes(spectrum, 300 * np.cov(matrix.T, bias=True))


def test_whitening_keeps_double_precision_with_large_offset(spark):
    base_vectors = np.round(100 * make_correlated_vectors(400, 24))
    df = vectors(spark, (base_vectors + 1e12).tolist())
    model = fit_whitening(df, 5)
    variances, axes = np.linalg.eigh(np.cov(base_vectors.T, bias=True))
    assert np.allclose(model.variances, variances[:-6:-1], rtol=1e-12)
    assert np.allclose(
        np.abs(model.axes @ axes[:, ::-1]), np.eye(5, 24), rtol=0, atol=1e-12
    )
    assert identity_error(df, model) < 1e-12
    assert identity_error(
        vectors(spark, (2 * base_vectors + 1e12).tolist()), model
    ) == pytest.approx(3)


def test_handles_ragged_or_invalid_vectors_and_equal_variances(spark):
    invalid_vectors = [
        None,
        [1.0, None, 0.0],
        [math.nan, 1.0, 0.0],
        [-math.inf, 1.0, 0.0],
    ]
    df = vectors(
        spark,
        [
            [2.0],
            [-2.0, 0.0, 0.0],
            [0.0, 2.0],
            [0.0, -2.0],
            [],
            [],
            [],
            [],
            *invalid_vectors,
        ],
    )
    model = fit_whitening(df, 3)
    assert (model.count, model.explained.tolist()) == (8, pytest.approx([0.5, 0.5]))
    results = collect_checking_passthrough(
        whiten(df.selectExpr("*", "0 AS whitened"), model).orderBy("vec_id")
    )
    assert [math.hypot(*row["whitened"]) for row in results[:8]] == pytest.approx(
        [2] * 4 + [0] * 4
    )
    assert [row["whitened"] for row in results[8:]] == [None] * 4


@pytest.mark.parametrize("given_rows", [[], [None], [[]], [[0.1, 0.7]] * 7])
def test_zero_variance_yields_no_components(spark, tmp_path, given_rows):
    df = vectors(spark, given_rows)
    whitened = collect_checking_passthrough(whiten(df, fit_whitening(df, 2)))
    assert [row["whitened"] for row in whitened] == [
        None if vector is None else [] for vector in given_rows
    ]
    embeddings_df = spark.createDataFrame(
        list(enumerate(given_rows)), SCHEMAS["embeddings"]
    )
    embeddings_df.coalesce(1).write.parquet(table_path(tmp_path, "embeddings"))
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_sample_data_matches_direct_eigendecomposition(spark, data_dirs):
    rows = sorted(
        read_table_rows(data_dirs["sf0.1"], "embeddings"), key=lambda row: row["vec_id"]
    )
    quantized = (
        np.floor(64 * np.array([row["embedding"] for row in rows])).astype(int)
        + 1_000_000
    )
    scaled = len(quantized) * quantized - quantized.sum(axis=0)
    centred = scaled / len(quantized)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(quantized))
    expected = (centred @ axes / np.sqrt(variances))[:, :-33:-1]

    result = (
        whitened_embeddings(spark, data_dirs["sf0.1"])
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 32) for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(quantized)
    ).all()
    assert (actual["deviation"] == (scaled**2).sum(axis=1, keepdims=True)).all()
    assert np.allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]),
        expected,
        rtol=0,
        atol=1e-9,
    )
    assert np.allclose(
        actual["explained"], variances[:-33:-1] / variances.sum(), rtol=1e-12, atol=0
    )
    assert actual["identity_error"].max() < 1e-12
