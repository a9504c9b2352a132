"""Kernel SVM training when the support rows are a large distributed table.

The weights always have the form w₀ + Kᵀc for the kernel block K between
the support rows and a batch of B rows, so one batch needs only
m = K·w₀ (B values) and G = K·Kᵀ (B × B values).  Both are sums over the
support rows, computed partition by partition with NumPy and added by a
grouped sum; the B-step recurrence then runs on those few numbers, and a
second pass over the support rows applies w = w₀ + Kᵀc.  The batch
itself (B rows) is the only thing shipped to the tasks.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run in Python workers; ship them by value so
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def kernel_values(support: np.ndarray, x: np.ndarray, gamma: float) -> np.ndarray:
    """K(sᵢ, xⱼ) = exp(−γ‖sᵢ − xⱼ‖²), summed feature by feature."""
    sq = np.zeros((len(support), len(x)))
    for f in range(x.shape[1]):
        difference = support[:, f, None] - x[None, :, f]
        sq += difference * difference
    return np.exp(-gamma * sq)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    return np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, width))


def _kernel_block(features: pd.Series, batch_x: np.ndarray, gamma: float) -> np.ndarray:
    return kernel_values(matrix(features, batch_x.shape[1]), batch_x, gamma)


def gram_sums(support: DataFrame, batch_x: np.ndarray, gamma: float) -> tuple[np.ndarray, np.ndarray]:
    """m = K·w and G = K·Kᵀ over all support rows (features, w)."""
    b = batch_x.shape[0]

    def partial(it):
        m = np.zeros(b)
        g = np.zeros((b, b))
        for pdf in it:
            k = _kernel_block(pdf["features"], batch_x, gamma)
            m += k.T @ pdf["w"].to_numpy(dtype=float)
            g += k.T @ k
        yield pd.DataFrame({"v": [np.concatenate([m, g.ravel()])]})

    parts = support.select("features", "w").mapInPandas(partial, "v array<double>")
    sums = (parts.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x"))
            .collect())
    v = np.zeros(b + b * b)
    for r in sums:
        v[r.i] = r.x
    return v[:b], v[b:].reshape(b, b)


def recurrence(m: np.ndarray, g: np.ndarray, y: np.ndarray, eta: float, carry: bool = True) -> np.ndarray:
    """Coefficients c of w = w₀ + Kᵀc after the batch's sequential steps."""
    c = np.zeros(len(y))
    a = np.zeros(len(y))
    for t in range(len(y)):
        if y[t] * (m[t] + g[t] @ c) < 1.0:
            if carry:
                a[t] = y[t]
            else:
                c[t] += eta * y[t]
        if carry:
            c += eta * a
    return c


def apply_coefficients(support: DataFrame, batch_x: np.ndarray, c: np.ndarray, gamma: float) -> DataFrame:
    """w ← w + Kᵀc for every support row; other columns pass through."""
    schema = support.schema

    def update(it):
        for pdf in it:
            k = _kernel_block(pdf["features"], batch_x, gamma)
            pdf = pdf.copy()
            pdf["w"] = pdf["w"].to_numpy(dtype=float) + k @ c
            yield pdf

    return support.mapInPandas(update, schema)
