"""Linear regression from aggregated moments.

For a design vector ``v = [1, x_1 .. x_d, y]`` the matrix ``M = sum v v^T``
holds ``X^T X``, ``X^T y`` and ``y^T y``.  One Spark pass builds ``M``
(per group where folds or splits matter); every gradient step, penalty,
grid point and cross-validation fold then follows exactly from that small
matrix on the driver:

    gradient = (X^T X theta - X^T y) / n
    loss     = (theta^T X^T X theta - 2 theta^T X^T y + y^T y) / (2 n)

Feature scaling is affine, so scaled moments are ``A M A^T`` for the
scaling matrix ``A``; no second pass over the rows is needed to rescale.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.moments import Moments, moments


def design(features: Sequence[str], target: str) -> Column:
    return F.array(F.lit(1.0), *[F.col(f).cast("double") for f in features], F.col(target).cast("double"))


def design_moments(df: DataFrame, features: Sequence[str], target: str, group=None) -> dict:
    """``{group: Moments}`` of ``[1, features..., target]``."""
    return moments(df, design(features, target), group)


@dataclass
class Normal:
    """The pieces of the normal equations for one set of rows."""

    n: int
    xtx: np.ndarray
    xty: np.ndarray
    yty: float

    @classmethod
    def of(cls, m: Moments) -> "Normal":
        g = m.g
        return cls(m.n, g[:-1, :-1], g[:-1, -1], float(g[-1, -1]))

    def loss(self, theta: np.ndarray) -> float:
        return float(theta @ self.xtx @ theta - 2 * theta @ self.xty + self.yty) / (2 * self.n)

    def mse(self, theta: np.ndarray) -> float:
        return 2 * self.loss(theta)

    def __sub__(self, other: "Normal") -> "Normal":
        return Normal(self.n - other.n, self.xtx - other.xtx, self.xty - other.xty, self.yty - other.yty)


def affine_moments(m: Moments, a: np.ndarray) -> Moments:
    """Moments of ``a @ v`` given moments of ``v`` (``a`` keeps the 1 first)."""
    return Moments(m.n, a @ m.s, a @ m.g @ a.T)


def min_max_matrix(lo: Sequence[float], hi: Sequence[float]) -> np.ndarray:
    """Affine map ``[1, x, y] -> [1, (x - lo) / (hi - lo), y]``; a constant
    column maps to 0."""
    d = len(lo)
    a = np.zeros((d + 2, d + 2))
    a[0, 0] = 1.0
    a[-1, -1] = 1.0
    for i, (l, h) in enumerate(zip(lo, hi)):
        if h is None or l is None or h == l:
            continue
        a[i + 1, i + 1] = 1.0 / (h - l)
        a[i + 1, 0] = -l / (h - l)
    return a


def gradient_descent(
    normal: Normal,
    alpha: float = 0.01,
    steps: int = 500,
    penalty: str | None = None,
    lam: float = 0.0,
    theta0: np.ndarray | None = None,
) -> tuple[np.ndarray, list[float]]:
    """Batch descent from ``theta0`` (zeros); returns theta and the loss
    recorded before each step followed by the final loss.

    ``penalty`` 'l2' adds ``(lam / n) theta`` and 'l1' adds
    ``(lam / n) sign(theta)`` to the gradient, never on the intercept.
    """
    theta = np.zeros(normal.xtx.shape[0]) if theta0 is None else theta0.astype(float).copy()
    losses = []
    for _ in range(steps):
        losses.append(normal.loss(theta))
        grad = (normal.xtx @ theta - normal.xty) / normal.n
        if penalty == "l2":
            reg = (lam / normal.n) * theta
        elif penalty == "l1":
            reg = (lam / normal.n) * np.sign(theta)
        else:
            reg = None
        if reg is not None:
            reg[0] = 0.0
            grad = grad + reg
        theta = theta - alpha * grad
    losses.append(normal.loss(theta))
    return theta, losses


def least_squares(normal: Normal) -> np.ndarray:
    """Coefficients minimising the squared residuals (intercept first)."""
    theta, *_ = np.linalg.lstsq(normal.xtx, normal.xty, rcond=None)
    return theta


def prediction(theta: Sequence[float], features: Sequence[str]) -> Column:
    expr = F.lit(float(theta[0]))
    for t, f in zip(theta[1:], features):
        expr = expr + F.lit(float(t)) * F.col(f).cast("double")
    return expr


def regression_metrics(df: DataFrame, actual: str, predicted: Column, by: Sequence[str] = ()) -> DataFrame:
    """MSE, MAE and R-squared (``1 - mse / var_pop(y)``, null at zero variance)."""
    e = predicted - F.col(actual)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(F.col(actual)).alias("_v"),
    ]
    g = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return g.withColumn("r2", F.when(F.col("_v") > 0, 1 - F.col("mse") / F.col("_v"))).drop("_v")
