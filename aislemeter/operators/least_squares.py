"""Conjugate gradient least squares (Hestenes and Stiefel, 1952) for more unknowns than fit in one task.

The normal equations are never formed. Each iteration computes the matrix-vector product with two joins and two
aggregations over the design matrix entries, then materializes the unknowns. Only a few inner products reach the driver.

Identifiability is checked in the same iterations, by also solving for targets generated from synthetic effects. An
effect is not identifiable if its synthetic value isn't recovered.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    explode,
    get,
    greatest,
    lit,
    sqrt,
    when,
    xxhash64,
)

from aislemeter.operators.skew import (
    ROWS_PER_SPLIT,
    find_hot_keys,
    replicate_across_salts,
    add_salt,
)
from aislemeter.sources.scratch import materialize

MAX_ITERATIONS = 10_000

# System 0 uses the real target. The others use synthetic effects to check identifiability.
_NUM_SYSTEMS = 3
# A residual below this, relative to the magnitude of the sums it is computed from, is rounding error.
_CONVERGENCE_TOLERANCE = 1e-12
_IDENTIFIABILITY_TOLERANCE = 1e-5


def _make_salted_joiner(
    entries: DataFrame, key: str, rows_per_split: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that does a salted join to `entries`. Hot keys are computed once for all iterations."""
    hot_keys = find_hot_keys(entries, [key], rows_per_split)
    salted = add_salt(entries, hot_keys, [key], ["row", "term"])
    return lambda lookup: salted.join(
        replicate_across_salts(lookup, hot_keys, [key]), [key, "_salt"]
    )


def _make_matvec(
    entries: DataFrame, rows_per_split: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that materializes `image` (normal matrix times `direction`) and `bulk` (sum of magnitudes)."""
    join_on_term, join_on_row = (
        _make_salted_joiner(entries, key, rows_per_split) for key in ("term", "row")
    )
    value, scale = col("value"), col("scale")
    contribution = col("weight") * value * col("fit")
    sums = {"image": F.sum(contribution), "bulk": F.sum(F.abs(contribution))}

    def matvec(unknowns: DataFrame) -> DataFrame:
        directions = unknowns.select(
            "term", "system", (col("direction") / scale).alias("move")
        )
        fitted = (
            join_on_term(directions)
            .groupBy("row", "system")
            .agg(F.sum(value * col("move")).alias("fit"))
        )
        product = (
            join_on_row(fitted)
            .groupBy("term", "system")
            .agg(*[expr.alias(name) for name, expr in sums.items()])
        )
        joined = unknowns.drop(*sums).join(product, ["term", "system"])
        return materialize(
            joined.withColumns({name: col(name) / scale for name in sums}), "unknowns"
        )

    return matvec


def _init_unknowns(entries: DataFrame, is_target: Column) -> DataFrame:
    """Return one row per term and system, with its `scale` and the `direction` that maps to the right-hand side."""
    sq_norm = F.sum(greatest("weight", lit(0)) * col("value") ** 2)
    system = col("system")
    terms = entries.groupBy("term").agg(
        when(~is_target & (sq_norm > 0), sqrt(sq_norm)).otherwise(1).alias("scale")
    )
    synthetic_effect = when(is_target, 0).otherwise(xxhash64("term", system) / 2.0**63)
    direction = when(system == 0, is_target.cast("double")).otherwise(synthetic_effect)
    systems = terms.withColumn("system", explode(lit(list(range(_NUM_SYSTEMS)))))
    return systems.withColumns({"made_up": synthetic_effect, "direction": direction})


def _sum_per_system(unknowns: DataFrame, value: Column) -> np.ndarray:
    totals = dict(unknowns.groupBy("system").agg(F.sum(value)).collect())
    return np.array([totals.get(system, 0.0) for system in range(_NUM_SYSTEMS)])


def _ratio_per_system(
    numerator: np.ndarray, denominator: np.ndarray, is_active: np.ndarray
) -> Column:
    """Return the ratio for each row's system, or 0 if that system has converged."""
    return get(
        lit(
            np.divide(
                numerator, denominator, out=np.zeros(_NUM_SYSTEMS), where=is_active
            ).tolist()
        ),
        "system",
    )


def _extract_effects(unknowns: DataFrame) -> DataFrame:
    solution = col("solution")
    is_real = col("system") == 0
    is_identifiable = bool_and(
        is_real | (F.abs(solution - col("made_up")) < _IDENTIFIABILITY_TOLERANCE)
    )
    effect = when(is_identifiable, F.max(when(is_real, solution / col("scale"))))
    return unknowns.groupBy("term").agg(effect.alias("effect"))


def sparse_least_squares(
    entries: DataFrame,
    target: str,
    max_steps: int = MAX_ITERATIONS,
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Return the weighted least squares `effect` of each `term` on the term `target`, or null if not identifiable.

    `entries` holds at most one finite `value` per `row` and `term`, with the row's `weight`; missing entries are 0.
    For a per-group intercept, add a row of the group's weighted sums, with weight −1 / (total group weight).
    Raise `ArithmeticError` if the solver hasn't converged after `max_steps` iterations.
    """
    entries = materialize(entries.select("row", "weight", "term", "value"), "cells")
    is_target = col("term") == target
    matvec = _make_matvec(entries, rows_per_split)
    solution, residual, direction, product = map(
        col, ("solution", "residual", "direction", "image")
    )
    unknowns = matvec(_init_unknowns(entries, is_target)).filter(~is_target)
    unknowns = unknowns.withColumns(
        {"solution": lit(0.0), "residual": product, "direction": product}
    )
    sq_norms = _sum_per_system(unknowns, residual**2)
    thresholds = _sum_per_system(unknowns, (_CONVERGENCE_TOLERANCE * col("bulk")) ** 2)
    steps = 0
    while (is_active := sq_norms > thresholds).any():
        if (steps := steps + 1) > max_steps:
            raise ArithmeticError(f"The equations didn't settle in {max_steps} steps.")
        unknowns = matvec(unknowns)
        step_size = _ratio_per_system(
            sq_norms, _sum_per_system(unknowns, direction * product), is_active
        )
        updated = unknowns.withColumns(
            {
                "solution": solution + step_size * direction,
                "residual": residual - step_size * product,
            }
        )
        prev_sq_norms = sq_norms
        sq_norms = _sum_per_system(updated, residual**2)
        unknowns = updated.withColumn(
            "direction",
            residual
            + _ratio_per_system(sq_norms, prev_sq_norms, is_active) * direction,
        )
    return _extract_effects(unknowns)
