"""Incremental eigendecomposition of a scatter matrix using rank-one updates (Bunch, Nielsen and Sorensen, 1978).

In the current eigenbasis, adding u u^T gives diag(d) + z z^T. Its eigenvalues are the roots of the secular equation
1 + sum(z^2 / (d - lambda)) = 0, one above each pole d. Eigenvectors orthogonal to the update, and all but one
eigenvector of each repeated eigenvalue, are deflated: they are left unchanged and excluded from the equation.
"""

from dataclasses import dataclass

import numpy as np

_ROUNDING_TOLERANCE = 8 * np.finfo(float).eps
# Interpolation converges in about six iterations. Even pure bisection would exhaust double precision within this limit.
_MAX_ITERATIONS = 200


def _secular_root_distances(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a matrix whose row i is the ascending `poles` minus the i-th root of 1 + sum(weights / (poles - lambda)).

    Each root is computed as an offset from its nearest pole, so even tiny distances keep full precision. Each iteration
    interpolates a rational function using the two adjacent poles, and falls back to bisection if the estimate lies
    outside the bracket.
    """
    widths = np.append(np.diff(poles), 2 * weights.sum())
    is_below = np.tri(len(poles), dtype=bool)
    in_upper_half = (
        1 + (weights / (poles - poles[:, None] - widths[:, None] / 2)).sum(axis=1) < 0
    )
    in_upper_half[-1] = False
    shifted = poles - poles[np.arange(len(poles)) + in_upper_half, None]
    left = np.where(in_upper_half, -widths, 0)
    right = left + widths

    low = left
    high = right
    offsets = left + widths / 2
    for _ in range(_MAX_ITERATIONS):
        distances = shifted - offsets[:, None]
        terms = weights / distances
        residuals = 1 + terms.sum(axis=1)
        low = np.where(residuals < 0, offsets, low)
        high = np.where(residuals < 0, high, offsets)
        unconverged = np.abs(residuals) > _ROUNDING_TOLERANCE * (
            1 + np.abs(terms).sum(axis=1)
        )
        unconverged &= high - low > _ROUNDING_TOLERANCE * np.abs(offsets)
        if not unconverged.any():
            return distances

        slopes = terms / distances
        left_term = (left - offsets) * slopes.sum(axis=1, where=is_below)
        right_term = (right - offsets) * slopes.sum(axis=1, where=~is_below)
        left_weight = (left - offsets) * left_term
        right_weight = (right - offsets) * right_term
        quadratic = residuals - left_term - right_term
        linear = quadratic * (left + right) + left_weight + right_weight
        constant = left_weight * right + right_weight * left
        radical = np.sqrt(np.abs(linear**2 - 4 * quadratic * constant))
        with np.errstate(divide="ignore", invalid="ignore"):
            fitted = np.where(
                linear > 0,
                2 * constant / (linear + radical),
                (linear - radical) / (2 * quadratic),
            )
        offsets = np.where(
            unconverged,
            np.where((low < fitted) & (fitted < high), fitted, (low + high) / 2),
            offsets,
        )
    raise ArithmeticError("The secular equation didn't converge.")


def _deflate_repeated_eigenvalues(
    eigvals: np.ndarray, eigvecs: np.ndarray, coeffs: np.ndarray
) -> None:
    """Householder-reflect each group of `eigvecs` with equal `eigvals` in place, zeroing all its `coeffs` but the last."""
    boundaries = np.flatnonzero(
        np.diff(np.diff(eigvals) <= _ROUNDING_TOLERANCE, prepend=False, append=False)
    )
    for first, last in boundaries.reshape(-1, 2):
        group = slice(first, last + 1)
        signed_norm = np.copysign(np.linalg.norm(coeffs[group]), coeffs[last])
        if abs(signed_norm) > _ROUNDING_TOLERANCE:
            reflector = np.append(coeffs[first:last], coeffs[last] + signed_norm)
            eigvecs[group] -= np.outer(
                reflector, reflector @ eigvecs[group] * (2 / (reflector @ reflector))
            )
            coeffs[first:last], coeffs[last] = 0, -signed_norm


def rank_one_update(
    eigvals: np.ndarray, eigvecs: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and row eigenvectors after adding `outer(update, update)` to the matrix."""
    if not update @ update:
        return eigvals, eigvecs
    scale = max(eigvals[-1], update @ update)
    eigvals, eigvecs, coeffs = (
        eigvals / scale,
        eigvecs.copy(),
        eigvecs @ update / np.sqrt(scale),
    )
    _deflate_repeated_eigenvalues(eigvals, eigvecs, coeffs)
    active = np.flatnonzero(
        np.abs(coeffs) * np.linalg.norm(coeffs) > _ROUNDING_TOLERANCE
    )
    if len(active):
        poles = eigvals[active]
        distances = _secular_root_distances(poles, coeffs[active] ** 2)
        # Coefficients for which the computed roots are exact keep the eigenvectors orthogonal (Gu and Eisenstat, 1994).
        ratios = distances / (poles - poles[:, None] - np.eye(len(poles)))
        rotation = np.copysign(np.sqrt(ratios.prod(axis=0)), coeffs[active]) / distances
        eigvecs[active] = (
            rotation / np.linalg.norm(rotation, axis=1, keepdims=True) @ eigvecs[active]
        )
        eigvals[active] = poles - distances.diagonal()
    order = np.argsort(eigvals, kind="stable")
    return eigvals[order] * scale, eigvecs[order]


@dataclass
class Spectrum:
    """The `count` and `mean` of a set of vectors, and the eigenpairs (`values`, `axes`) of their centred scatter matrix."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> "Spectrum":
        """Create an empty spectrum for vectors of dimension `dim`."""
        return cls(0, np.zeros(dim), np.zeros(dim), np.eye(dim))

    def admit(self, counts: np.ndarray, means: np.ndarray) -> np.ndarray:
        """Add groups of vectors to the running count and mean in order, and return a centred update for each group.

        Each update is the group's mean minus the preceding running mean, weighted as in Welford's algorithm.
        """
        running_counts = (self.count + np.cumsum(counts))[:, None]
        deltas = means - self.mean
        mean_shifts = np.cumsum(counts[:, None] * deltas, axis=0) / running_counts
        deltas[1:] -= mean_shifts[:-1]
        self.count, self.mean = int(running_counts[-1, 0]), self.mean + mean_shifts[-1]
        return deltas * np.sqrt(
            counts[:, None] * ((running_counts - counts[:, None]) / running_counts)
        )

    def apply(self, updates: np.ndarray) -> None:
        """Apply each row of `updates` to the scatter matrix as a rank-one update."""
        for update in updates:
            self.values, self.axes = rank_one_update(self.values, self.axes, update)

    def absorb(self, other: "Spectrum") -> None:
        """Merge `other` into this spectrum, using one update per eigenvector and one for its mean."""
        self.apply(np.sqrt(other.values)[:, None] * other.axes)
        self.apply(self.admit(np.array([other.count]), other.mean[None]))
