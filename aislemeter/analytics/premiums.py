"""Estimate the regular-price premium of labels such as 'organic' by hedonic regression with shelf fixed effects.

A shelf is a (category, unit) group. Its fixed effect is never fitted: by the Frisch-Waugh theorem it is enough to
partial it out of the cross-product sums of the other terms. Spark does all the work that scales with the row count,
leaving a system with one equation per label. Up to a few thousand equations are solved in a single task, and larger
systems by distributed conjugate gradients.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    exp,
    explode,
    inline,
    lit,
    log,
    struct,
    transform,
)

from aislemeter.operators.frames import union_by_name
from aislemeter.operators.least_squares import sparse_least_squares
from aislemeter.operators.skew import salted_join
from aislemeter.sources.scratch import materialize

# At this many labels, each dense matrix takes 128 MB.
MAX_LABELS_PER_TASK = 4_000

_SHELF_KEY = ["category", "unit"]
_OFFER_KEY = [*_SHELF_KEY, "product_id", "amount"]
# Names of the non-label regression terms, and the prefix shared by all label terms.
_SIZE = "size"
_PRICE = "value"
_LABEL_PREFIX = "label "
# Values below this, relative to a term's own sum of squares, are treated as rounding error.
_ZERO_TOLERANCE = 1e-11


def _make_term(name: Column | str, value: Column | float) -> Column:
    return struct(lit(name).alias("term"), lit(value).alias("value"))


def _shelf_weight() -> Column:
    """Return the weight that partials a shelf's fixed effect out of the sums.

    Every row has a price term, so the maximum term weight is the shelf's total weight.
    """
    return (-1 / F.max("weight")).alias("weight")


def _compute_cross_products(vectors_df: DataFrame) -> DataFrame:
    """Compute the weighted product of every pair of `terms` in each row."""
    left_df = vectors_df.select("weight", "terms", explode("terms").alias("left"))
    pairs_df = left_df.select("weight", "left", explode("terms").alias("right"))
    product = col("weight") * col("left.value") * col("right.value")
    return pairs_df.select(
        col("left.term").alias("left"),
        col("right.term").alias("right"),
        product.alias("product"),
    )


def _solve_least_squares(sums: pa.Table) -> pa.Table:
    """Estimate each term's effect by least squares. The effect is null if it is not identifiable."""
    terms, indices = np.unique(
        np.array([sums["left"], sums["right"]], object), return_inverse=True
    )
    within, raw = np.zeros((2, len(terms), len(terms)))
    within[tuple(indices.reshape(2, -1))], raw[tuple(indices.reshape(2, -1))] = (
        sums["within"],
        sums["raw"],
    )
    # The price term (the response variable) sorts last.
    scales = np.sqrt(np.where(raw.diagonal() > 0, raw.diagonal(), 1))[:-1]
    eigenvalues, eigenvectors = np.linalg.eigh(
        within[:-1, :-1] / np.outer(scales, scales)
    )
    is_nonzero = eigenvalues > _ZERO_TOLERANCE
    effects = (
        eigenvectors[:, is_nonzero]
        @ (
            eigenvectors[:, is_nonzero].T
            @ (within[:-1, -1] / scales)
            / eigenvalues[is_nonzero]
        )
        / scales
    )
    is_unidentifiable = np.linalg.norm(eigenvectors[:, ~is_nonzero], axis=1) > 1e-6
    return pa.table(
        {
            "term": pa.array(terms[:-1], pa.string()),
            "effect": pa.array(effects, mask=is_unidentifiable),
        }
    )


def _solve_effects_directly(rows: DataFrame, shelf_sums: DataFrame) -> DataFrame:
    shelves_df = shelf_sums.groupBy(*_SHELF_KEY).agg(
        _shelf_weight(), collect_list(struct("term", "value")).alias("terms")
    )
    sums = (
        _compute_cross_products(rows)
        .withColumn("raw", col("product"))
        .unionByName(_compute_cross_products(shelves_df).withColumn("raw", lit(0.0)))
        .groupBy("left", "right")
        .agg(F.sum("product").alias("within"), F.sum("raw").alias("raw"))
    )
    return (
        sums.withColumn("system", lit(0))
        .groupBy("system")
        .applyInArrow(_solve_least_squares, "term string, effect double")
    )


def _solve_effects_iteratively(rows: DataFrame, shelf_sums: DataFrame) -> DataFrame:
    """Estimate the same effects as the direct solver, without pairing a shelf's terms or collecting them in one task."""
    shelf_sums = materialize(
        shelf_sums.withColumn("shelf", struct(*_SHELF_KEY)), "shelf-sums"
    )
    weights_df = shelf_sums.groupBy("shelf").agg(_shelf_weight())
    shelves_df = salted_join(shelf_sums.drop("weight"), weights_df, ["shelf"], ["term"])
    matrix_entries_df = union_by_name(
        [rows.select(*_OFFER_KEY, "weight", inline("terms")), shelves_df]
    )
    return sparse_least_squares(
        matrix_entries_df.withColumn("row", struct(*_OFFER_KEY)), _PRICE
    )


def estimate_label_premiums(
    prices_df: DataFrame,
    labels_df: DataFrame,
    max_labels_per_task: int = MAX_LABELS_PER_TASK,
) -> DataFrame:
    """Estimate each label's `price_factor`, controlling for category, unit, pack size and other labels.

    `prices_df` is one shop's `compute_whole_pack_prices` output with category and promotion; promoted rows and rows
    without a pack size are excluded. `labels_df` holds each product_id's `labels`. The factor is null if it is not
    identifiable, as for labels that only occur together. Any number of labels is supported; `max_labels_per_task` only
    selects the solver.
    """
    regular_df = prices_df.filter(col("promotion").isNull() & col("amount").isNotNull())
    offers_df = regular_df.groupBy(*_OFFER_KEY).agg(
        count("*").alias("weight"), avg(log("cents")).alias("log_cents")
    )
    offers_df = offers_df.join(labels_df, "product_id", "left").withColumn(
        "labels", coalesce("labels", array())
    )
    offers_df = materialize(offers_df, "offers")
    label_counts = offers_df.withColumn("label", explode("labels")).groupBy("label")
    label_counts = label_counts.agg(
        count_distinct("product_id").alias("product_count"),
        F.sum("weight").alias("row_count"),
    )

    # Measure size relative to the shelf minimum so that a constant size gives a term of exactly 0.
    with_min_size_df = salted_join(
        offers_df,
        offers_df.groupBy(*_SHELF_KEY).agg(F.min("amount").alias("smallest")),
        _SHELF_KEY,
        ["product_id"],
    )
    base_terms = array(
        _make_term(_SIZE, log("amount") - log("smallest")),
        _make_term(_PRICE, col("log_cents")),
    )
    label_terms = transform(
        "labels", lambda label: _make_term(concat(lit(_LABEL_PREFIX), label), 1.0)
    )
    rows = with_min_size_df.select(
        *_OFFER_KEY, "weight", concat(base_terms, label_terms).alias("terms")
    )
    shelf_sums = (
        rows.select(*_SHELF_KEY, "weight", inline("terms"))
        .groupBy(*_SHELF_KEY, "term")
        .agg(
            F.sum(col("weight") * col("value")).alias("value"),
            F.sum("weight").alias("weight"),
        )
    )
    solve = (
        _solve_effects_directly
        if label_counts.count() <= max_labels_per_task
        else _solve_effects_iteratively
    )
    effects_df = solve(rows, shelf_sums)
    estimates_df = label_counts.join(
        effects_df, concat(lit(_LABEL_PREFIX), "label") == col("term")
    )
    return estimates_df.select(
        *label_counts.columns, exp("effect").alias("price_factor")
    )
