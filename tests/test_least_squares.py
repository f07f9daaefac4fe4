"""Tests for sparse least squares on DataFrames, using NumPy's dense solution as the reference."""

import numpy as np
import pytest

from aislemeter.operators.least_squares import sparse_least_squares

CELLS_SCHEMA = "row int, weight double, term string, value double"


def make_cells_df(spark, weights, **terms):
    rows = [
        (row_index, float(weight), term, float(value))
        for term, values in terms.items()
        for row_index, (weight, value) in enumerate(zip(weights, values))
        if value or row_index == 0
    ]
    return spark.createDataFrame(rows, CELLS_SCHEMA).coalesce(2)


def test_matches_dense_solution_and_nulls_unidentifiable_effects_with_split_hot_keys(
    spark,
):
    rng = np.random.default_rng(0)
    weights, price, rare, collinear = (
        rng.integers(1, 9, 60),
        rng.normal(size=60),
        *(rng.random((2, 60)) < 0.2),
    )
    terms = {
        "large": rng.normal(size=60) * 1e6,
        "rare": rare,
        "twin": collinear,
        "double": 2 * collinear,
        "zero": 0 * collinear,
    }
    sqrt_weights = np.sqrt(weights)
    dense_solution = np.linalg.lstsq(
        np.column_stack(list(terms.values())) * sqrt_weights[:, None],
        price * sqrt_weights,
    )[0]
    effects_df = sparse_least_squares(
        make_cells_df(spark, weights, price=price, **terms), "price", rows_per_split=4
    )
    identifiable = {
        term: pytest.approx(effect, rel=1e-7)
        for term, effect in zip(("large", "rare"), dense_solution)
    }
    assert dict(effects_df.collect()) == dict.fromkeys(terms) | identifiable


def test_raises_when_solver_does_not_converge(spark):
    with pytest.raises(ArithmeticError):
        sparse_least_squares(
            make_cells_df(spark, [1, 1], price=[1, 3], size=[1, 2]),
            "price",
            max_steps=0,
        )


def test_empty_input_returns_no_effects(spark):
    assert sparse_least_squares(make_cells_df(spark, []), "price").collect() == []
