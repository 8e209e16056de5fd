"""Dimensionality reduction for spectra: PCA, truncated SVD, and independent component analysis of their output."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pixelspark.functions.matrices import chunks
from pixelspark.operators.folding import add_entries
from pixelspark.operators.moments import Moments
from pixelspark.operators.shards import Shards
from pixelspark.operators.splits import SEED
from pixelspark.operators.vectors import Vectors

METHODS = ("pca", "svd")
ICA_TOLERANCE = 1e-4
NEGLIGIBLE_VARIANCE = 1e-12


class UnknownMethodError(ValueError):
    """The reduction method is neither 'pca' nor 'svd'."""


def check_method(method: str | None) -> None:
    if method not in METHODS:
        raise UnknownMethodError(
            f"unknown reduction method {method!r}; choose from {', '.join(METHODS)}"
        )


@dataclass(frozen=True)
class ReductionModel:
    """A fitted projection ``(row - centre) @ axes.T``, with the moments of its ``n_rows`` projected training rows."""

    n_rows: int
    centre: np.ndarray
    axes: np.ndarray
    component_mean: np.ndarray
    component_covariance: np.ndarray
    total_variance: float

    @property
    def variances(self) -> np.ndarray:
        return np.maximum(np.diag(self.component_covariance), 0)

    @property
    def explained_ratio(self) -> float | None:
        return (
            float(self.variances.sum() / self.total_variance)
            if self.total_variance
            else None
        )

    def apply(self, vectors: Vectors) -> Vectors:
        return _project(vectors, self.centre, self.axes)


@dataclass(frozen=True)
class ICAModel:
    """A fitted ICA transform ``(components - centre) @ axes.T`` to sources with zero mean and identity covariance."""

    centre: np.ndarray
    axes: np.ndarray
    iterations: int
    converged: bool

    def apply(self, vectors: Vectors) -> Vectors:
        return _project(vectors, self.centre, self.axes)


def _project(vectors: Vectors, centre: np.ndarray, axes: np.ndarray) -> Vectors:
    if axes.shape[1] != vectors.width:
        raise ValueError(
            f"the projection expects {axes.shape[1]} inputs, the vectors have {vectors.width}"
        )
    return vectors.map(lambda matrix: (matrix - centre) @ axes.T, len(axes))


def fit_reduction(moments: Moments, method: str, n_components: int) -> ReductionModel:
    """Fit the leading axes of the centred ('pca') or uncentred ('svd') rows, each with its largest loading positive."""
    check_method(method)
    width = len(moments.mean)
    covariance = moments.covariance
    if not 0 < n_components <= width:
        raise ValueError(
            f"cannot take {n_components} components from vectors of {width} entries"
        )
    centre = moments.mean if method == "pca" else np.zeros(width)
    _, eigenvectors = np.linalg.eigh(
        covariance if method == "pca" else moments.uncentred
    )
    axes = normalise_signs(eigenvectors.T[::-1][:n_components])
    return ReductionModel(
        moments.n,
        centre,
        axes,
        axes @ (moments.mean - centre),
        axes @ covariance @ axes.T,
        float(covariance.trace()),
    )


def normalise_signs(axes: np.ndarray) -> np.ndarray:
    return axes * np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], axis=1)
    )


def randomised_svd(
    vectors: Vectors, n_components: int, n_passes: int = 3, seed: int = SEED
) -> tuple[int, np.ndarray, np.ndarray]:
    """Approximate the uncentred SVD by randomised subspace iteration (Halko et al., 2011).

    Return the row count, singular values and axes. Each task holds about ``width * 2 * n_components`` values instead
    of the ``width ** 2`` needed for the exact fit.
    """
    sketch = np.random.default_rng(seed).standard_normal(
        (vectors.width, min(2 * n_components + 8, vectors.width))
    )
    for _ in range(n_passes):
        basis, _ = np.linalg.qr(sketch)
        stats = vectors.fold(
            lambda matrix, basis=basis: [len(matrix), matrix.T @ (matrix @ basis)],
            add_entries,
        )
        if stats is None:
            return 0, np.empty(0), np.empty((0, vectors.width))
        n_rows, sketch = stats
    eigenvalues, rotation = np.linalg.eigh(basis.T @ sketch)
    axes = (basis @ rotation).T[::-1][:n_components]
    return (
        n_rows,
        np.sqrt(np.maximum(eigenvalues[::-1][:n_components], 0)),
        normalise_signs(axes),
    )


def fit_ica(
    components: Vectors,
    reduction: ReductionModel,
    max_iterations: int,
    seed: int = SEED,
) -> ICAModel:
    """Fit symmetric FastICA with the log-cosh contrast (Hyvärinen, 1999) on the output of ``reduction``.

    Whitening is derived from the reduction's moments. Each iteration is one pass over the cached whitened rows.
    """
    variances, eigenvectors = np.linalg.eigh(reduction.component_covariance)
    has_variance = variances > NEGLIGIBLE_VARIANCE * variances.max()
    whitening = (
        eigenvectors.T / np.sqrt(np.where(has_variance, variances, np.inf))[:, None]
    )
    whitened = _project(
        components.carrying("pixel_id"), reduction.component_mean, whitening
    )

    rotation = _symmetric_decorrelation(
        np.random.default_rng(seed).standard_normal(whitening.shape)
    )
    iterations, converged = 0, False
    with Shards(whitened, reduction.n_rows, np.float32) as shards:
        while reduction.n_rows and not converged and iterations < max_iterations:
            gradient_sum, derivative_sum = shards.fold(
                _contrast_sums, add_entries, rotation.astype(np.float32)
            )
            previous, rotation = rotation, _symmetric_decorrelation(
                gradient_sum - derivative_sum[:, None] * rotation
            )
            iterations += 1
            converged = bool(
                (1 - np.abs((previous * rotation).sum(axis=1))).max() < ICA_TOLERANCE
            )
    return ICAModel(
        reduction.component_mean, rotation @ whitening, iterations, converged
    )


def _contrast_sums(records: np.ndarray, rotation: np.ndarray) -> list[np.ndarray]:
    gradient_sum = np.zeros(rotation.shape)
    derivative_sum = np.zeros(len(rotation))
    for chunk in chunks(len(records), 2048):
        rows = np.ascontiguousarray(records["x"][chunk])
        activations = np.tanh(rows @ rotation.T)
        gradient_sum += activations.T @ rows
        derivative_sum += len(rows) - np.einsum(
            "ij,ij->j", activations, activations, dtype=np.float64
        )
    return [gradient_sum, derivative_sum]


def _symmetric_decorrelation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix)
    return u @ vt
