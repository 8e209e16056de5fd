"""Single-machine reference implementations of the numerical jobs, sharing no code with the library."""

import math

import numpy as np
import pandas as pd

from pixelspark.plans import load_sql
from tests.comparing import run_sql, query_columns

QUADRATURE = np.polynomial.legendre.leggauss(400)


def prepared_spectra(folder):
    """Return ``pixel_id``, ``run``, the preprocessed ``features`` matrix and ``density_cd8``, ordered by ID."""
    preprocess_sql = load_sql("spectra_preprocess")
    return query_columns(
        folder,
        f"SELECT p.*, density_cd8 FROM ({preprocess_sql}) p LEFT JOIN pixels USING (pixel_id) ORDER BY 1",
    )


def load_feature_rows(folder, condition):
    sql = "SELECT pixel_id, run, density_cd8, $truth AS truth, features FROM pixels JOIN $features USING (pixel_id)"
    return query_columns(
        folder, f"{sql} WHERE finite AND {condition} ORDER BY pixel_id"
    )


def load_saved_layers(folder, model):
    """Return ``(weights, bias)`` per layer, with one row of weights per unit."""
    sql = "SELECT list(weights ORDER BY unit), list(bias ORDER BY unit) FROM model_weights"
    layers = run_sql(
        folder, f"{sql} WHERE model = '{model}' GROUP BY layer ORDER BY layer"
    )
    return [tuple(map(np.array, layer.values())) for layer in layers.to_pylist()]


def leading_axes(matrix, n_components):
    axes = np.linalg.svd(matrix, full_matrices=False)[2][:n_components]
    return np.array(
        [axis if axis[np.abs(axis).argmax()] > 0 else -axis for axis in axes]
    )


def least_squares(inputs, target):
    """Fit ordinary least squares and return ``(coefficients, intercept)``."""
    coefficients = np.linalg.lstsq(
        inputs - inputs.mean(axis=0), target - target.mean(), rcond=1e-9
    )[0]
    return coefficients, target.mean() - inputs.mean(axis=0) @ coefficients


def pearson(first, second):
    return (
        np.corrcoef(first, second)[0, 1]
        if np.ptp(first) > 0 and np.ptp(second) > 0
        else None
    )


def spearman(first, second):
    return pearson(pd.Series(first).rank(), pd.Series(second).rank())


def p_value(r, n):
    """Compute the two-sided p-value by integrating the null density of r, a power of ``cos(asin(r))``."""
    if r is None or abs(r) > 1 - 1e-15:
        return None if r is None else 0.0
    nodes, weights = QUADRATURE
    start = math.asin(abs(r))
    half_span = min(math.pi / 2 - start, 12 / math.sqrt(n)) / 2
    log_norm = math.lgamma((n - 1) / 2) - math.lgamma((n - 2) / 2) - math.lgamma(0.5)
    p = (
        2
        * half_span
        * weights
        @ np.exp(log_norm + (n - 3) * np.log(np.cos(start + half_span * (nodes + 1))))
    )
    return p if p >= 1e-300 else 0.0


def r_squared(target, predicted):
    return (
        1 - np.mean((target - predicted) ** 2) / np.var(target)
        if np.ptp(target) > 0
        else None
    )


def roc_area(labels, scores):
    pos = scores[labels == 1]
    neg = np.sort(scores[labels == 0])
    return (
        np.searchsorted(neg, pos, "left") + np.searchsorted(neg, pos, "right")
    ).sum() / (2 * len(pos) * len(neg))


def convolve(image, weights, bias):
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(image, ((1, 1), (1, 1), (0, 0))), (3, 3), axis=(0, 1)
    )
    return np.maximum(
        [row.reshape(len(row), -1) @ weights.T + bias for row in windows], 0
    )


def max_pool(image):
    cropped = image[: len(image) // 2 * 2, : image.shape[1] // 2 * 2]
    return np.maximum.reduce([cropped[i::2, j::2] for i in (0, 1) for j in (0, 1)])


def upsample(image, weights, bias):
    upsampled = np.zeros((2 * len(image), 2 * image.shape[1], len(bias)))
    for i, j in np.ndindex(2, 2):
        upsampled[i::2, j::2] = image @ weights[:, 2 * i + j :: 4].T + bias
    return upsampled


def unet(image, layers):
    encoded = convolve(convolve(image, *layers[0]), *layers[1])
    bottleneck = convolve(convolve(max_pool(encoded), *layers[2]), *layers[3])
    decoded = convolve(
        convolve(np.dstack([upsample(bottleneck, *layers[4]), encoded]), *layers[5]),
        *layers[6],
    )
    return decoded @ layers[7][0][0] + layers[7][1][0]
