"""First and second moments of vector rows, aggregated on the cluster.

Regression, PCA, discriminant analysis and low-rank approximation all need
only ``n``, the column sums ``s = X^T 1`` and the cross-product matrix
``G = X^T X`` (per group when classes matter).  Each partition folds its
rows into one partial ``(n, s, G)`` with NumPy inside an Arrow batch task;
the partials are then summed element-wise by MLlib's ``Summarizer``, a JVM
aggregate with map-side combining.  Only the d x d result reaches the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    n: int
    s: np.ndarray  # (d,)
    g: np.ndarray  # (d, d)

    @property
    def mean(self) -> np.ndarray:
        return self.s / self.n

    def covariance(self) -> np.ndarray:
        """Population covariance."""
        m = self.mean
        return self.g / self.n - np.outer(m, m)


def _fold(batches):
    acc: dict = {}
    for pdf in batches:
        if pdf.empty:
            continue
        for key, sub in pdf.groupby("g", sort=False, dropna=False):
            x = np.vstack(sub["v"].to_numpy()).astype(np.float64)
            n, s, g = acc.get(key, (0, 0.0, 0.0))
            acc[key] = (n + x.shape[0], s + x.sum(axis=0), g + x.T @ x)
    if acc:
        keys = list(acc)
        yield pd.DataFrame(
            {
                "g": keys,
                "n": [acc[k][0] for k in keys],
                "s": [np.asarray(acc[k][1]).tolist() for k in keys],
                "m": [np.asarray(acc[k][2]).ravel().tolist() for k in keys],
            }
        )


def moments(
    df: DataFrame, vector: Column | str, group: Column | str | None = None
) -> dict:
    """``{group: Moments}`` of the array column ``vector`` (all rows non-null).

    Without ``group`` the single key is ``None``.
    """
    vec = F.col(vector) if isinstance(vector, str) else vector
    grp = F.lit("").cast("string") if group is None else (
        F.col(group) if isinstance(group, str) else group
    ).cast("string")
    src = df.select(grp.alias("g"), vec.cast("array<double>").alias("v"))
    parts = src.mapInPandas(_fold, "g string, n long, s array<double>, m array<double>")
    agg = parts.groupBy("g").agg(
        F.sum("n").alias("n"),
        Summarizer.sum(array_to_vector("s")).alias("s"),
        Summarizer.sum(array_to_vector("m")).alias("m"),
    )
    out = {}
    for r in agg.collect():
        s = np.asarray(r["s"].toArray())
        d = s.shape[0]
        key = None if group is None else r["g"]
        out[key] = Moments(int(r["n"]), s, np.asarray(r["m"].toArray()).reshape(d, d))
    return out


def total_moments(df: DataFrame, vector: Column | str) -> Moments:
    res = moments(df, vector)
    if not res:
        raise ValueError("no rows to aggregate")
    return res[None]


def fold_sums(df: DataFrame, fold, shuffle: bool = True) -> np.ndarray | None:
    """Add up one vector per partition; null without rows.

    ``fold`` maps a pandas batch of ``df`` to a NumPy vector.  Partials are
    summed on the executors, so only one vector reaches the driver.  Without
    ``shuffle`` it gets a vector from each partition: that halves the time of
    loops over short vectors, whose number of partitions the caller bounds.
    """
    def partial(batches):
        total = None
        for batch in batches:
            if len(batch):
                part = np.asarray(fold(batch), dtype=np.float64)
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"v": [total.tolist()]})

    parts = df.mapInPandas(partial, "v array<double>")
    if not shuffle:
        parts = parts.toPandas()["v"]
        return sum(map(np.asarray, parts)) if len(parts) else None
    total = parts.agg(Summarizer.sum(array_to_vector("v")).alias("v")).first()[0]
    return None if total is None or not total.size else np.asarray(total.toArray())
