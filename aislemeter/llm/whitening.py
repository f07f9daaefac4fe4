"""PCA whitening of embeddings using an incremental eigendecomposition.

Each partition computes the spectrum of its rows with centred rank-one updates. A tree reduction merges the spectra,
also with rank-one updates, so no task handles more than `FAN_IN` of them. A second pass projects all rows onto the
leading eigenvectors, and a Rayleigh-Ritz step removes the updates' rounding error from the axes and variances. Vectors
are never shuffled, and task and driver memory is bounded by the square of the vector dimension.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, min_by, size, when, xxhash64

from aislemeter.llm.spectra import Spectrum
from aislemeter.llm.vectors import to_matrix, is_finite_vector

FAN_IN = 8
# Extra components included in the refinement step, because eigenvectors with near-equal eigenvalues mix.
OVERSAMPLING_COMPONENTS = 8

# Variances below this fraction of the largest are treated as rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-13
_SPECTRUM_SCHEMA = "node bigint, count bigint, mean array<double>, values array<double>, axes array<double>"


@dataclass(frozen=True)
class WhiteningModel:
    """The `mean` of `count` vectors, their principal `axes` as unit rows, and the matching descending `variances`."""

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance


def _finite_vector_or_null(column: str) -> Column:
    vector = col(column).cast("array<double>")
    return when(is_finite_vector(vector), vector)


def _spectrum_to_batch(node: int, spectrum: Spectrum) -> pa.RecordBatch:
    arrays = {
        "mean": [spectrum.mean],
        "values": [spectrum.values],
        "axes": [spectrum.axes.ravel()],
    }
    return pa.record_batch({"node": [node], "count": [spectrum.count], **arrays})


def _partition_spectra(
    vectors: DataFrame, origin: np.ndarray, block_rows: int
) -> DataFrame:
    """Compute the spectrum of each non-empty partition, with means relative to `origin`."""
    dim = len(origin)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(dim)
        pending = np.empty((0, dim))
        applied_count = 0
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = (
                    to_matrix(batch["vector"].slice(start, block_rows), dim) - origin
                )
                pending = np.vstack(
                    [pending, spectrum.admit(np.ones(len(block), int), block)]
                )
                if len(pending) > dim:
                    pending = np.linalg.qr(pending, mode="r")
                if spectrum.count - applied_count >= block_rows:
                    spectrum.apply(pending)
                    pending = pending[:0]
                    applied_count = spectrum.count
        if spectrum.count:
            spectrum.apply(pending)
            yield _spectrum_to_batch(TaskContext.get().partitionId(), spectrum)

    return vectors.mapInArrow(summarise, _SPECTRUM_SCHEMA)


def _iter_spectra(table: pa.Table) -> Iterator[Spectrum]:
    table = table.sort_by("node")
    for count, *arrays in zip(
        *[table[name] for name in ("count", "mean", "values", "axes")]
    ):
        mean, eigvals, eigvecs = (array.values.to_numpy() for array in arrays)
        yield Spectrum(count.as_py(), mean, eigvals, eigvecs.reshape(len(mean), -1))


def _merge_siblings(table: pa.Table) -> pa.Table:
    merged, *others = _iter_spectra(table)
    for other in others:
        merged.absorb(other)
    return pa.table(_spectrum_to_batch(table["parent"][0].as_py(), merged))


def incremental_spectrum(
    vectors: DataFrame, origin: np.ndarray, block_rows: int
) -> Spectrum:
    """Compute the spectrum of the finite `vectors` relative to `origin`, using only rank-one updates."""
    spectra = _partition_spectra(vectors, origin, block_rows)
    num_nodes = vectors.rdd.getNumPartitions()
    while True:
        num_nodes = math.ceil(num_nodes / FAN_IN)
        # Spectra are small but slow to merge, so AQE must not coalesce a whole tree level into one task.
        siblings = (
            spectra.withColumn("parent", col("node") % num_nodes)
            .repartition(num_nodes, "parent")
            .groupBy("parent")
        )
        spectra = siblings.applyInArrow(_merge_siblings, _SPECTRUM_SCHEMA)
        if num_nodes == 1:
            return next(_iter_spectra(spectra.toArrow()))


def _projected_covariance(
    vectors: DataFrame, centre: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute the covariance of `vectors` projected onto the rows of `basis`.

    `centre` is subtracted first and should be close to their mean.
    """

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((len(basis) + 1,) * 2)
        for batch in batches:
            # Append a column of ones so the same matrix also accumulates the count and the sums.
            projected = np.column_stack(
                [
                    (to_matrix(batch["vector"], len(centre)) - centre) @ basis.T,
                    np.ones(len(batch)),
                ]
            )
            gram += projected.T @ projected
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    cells = (
        vectors.mapInArrow(compute_gram_matrix, "cell bigint, product double")
        .groupBy("cell")
        .agg(F.sum("product").alias("sum"))
    )
    sums = cells.toArrow().sort_by("cell")["sum"].to_numpy().reshape(len(basis) + 1, -1)
    moments = sums / sums[-1, -1]
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def fit_whitening(
    df: DataFrame,
    num_components: int,
    column: str = "vector",
    block_rows: int | None = None,
) -> WhiteningModel:
    """Fit the top `num_components` principal components of the vectors in `column`, using the population covariance.

    Vectors that are null or contain a null or non-finite element are skipped, shorter ones are zero-padded, and
    duplicates all count. Zero-variance components are dropped, so too few or identical vectors give fewer axes, and
    empty input gives none. Axes with equal variance are orthogonal but otherwise arbitrary. Signs are chosen so that
    each axis's largest-magnitude element is positive.

    An update costs O(dim^3), so each block of `block_rows` rows (dim^2 by default) is first reduced by QR decomposition
    to at most one update per dimension, with the same scatter matrix. With `block_rows=1`, rows are applied one by one.
    """
    if num_components < 1:
        raise ValueError("At least one component must be asked for.")
    vectors = df.select(_finite_vector_or_null(column).alias("vector")).dropna()
    dim, sample_vector = vectors.agg(
        F.max(size("vector")), min_by("vector", xxhash64("vector"))
    ).first()
    if sample_vector is None:
        return WhiteningModel(0, np.zeros(1), np.zeros((0, 1)), np.zeros(0), 0.0)
    # Shift by one of the input vectors to avoid losing precision when they share a large offset.
    origin = np.pad(
        np.array(sample_vector, float), (0, max(dim, 1) - len(sample_vector))
    )
    spectrum = incremental_spectrum(vectors, origin, block_rows or len(origin) ** 2)

    mean = origin + spectrum.mean
    basis = np.linalg.qr(
        spectrum.axes[::-1][: num_components + OVERSAMPLING_COMPONENTS].T
    ).Q.T
    variances, rotation = np.linalg.eigh(_projected_covariance(vectors, mean, basis))
    top_indices = np.flatnonzero(
        variances > _ZERO_VARIANCE_TOLERANCE * abs(variances[-1])
    )[::-1][:num_components]
    axes = rotation[:, top_indices].T @ basis
    axes *= np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    return WhiteningModel(
        spectrum.count,
        mean,
        axes,
        variances[top_indices],
        float(spectrum.values.sum() / spectrum.count),
    )


def whiten(df: DataFrame, model: WhiteningModel, column: str = "vector") -> DataFrame:
    """Add a `whitened` column: each vector centred, projected onto the model's axes and scaled to unit variance.

    The result is null for vectors that `fit_whitening` would skip. Others are zero-padded or truncated to the fitted
    dimension. Duplicate rows are preserved, and an existing `whitened` column is overwritten.
    """
    mean = model.mean
    projection = model.axes.T / np.sqrt(model.variances)

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        projected = (to_matrix(vectors, len(mean)) - mean) @ projection
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projected.shape[1]
        return pa.ListArray.from_arrays(
            offsets, projected.ravel(), mask=vectors.is_null()
        )

    return df.withColumn("whitened", project(_finite_vector_or_null(column)))


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "vector"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity; 0 without axes or rows.

    On the training data this validates the fit. On new data it measures embedding drift.
    """
    identity = np.eye(len(model.axes))
    vectors = df.select(_finite_vector_or_null(column).alias("vector")).dropna()
    if not len(identity) or vectors.isEmpty():
        return 0.0
    covariance = _projected_covariance(
        vectors, model.mean, model.axes / np.sqrt(model.variances)[:, None]
    )
    return float(np.abs(covariance - identity).max())
