"""Clustering: Lloyd's k-means from a given start, k-prototypes, indices.

Iterative fits run one aggregate job per round over a cached table; only
the k centres and their sums travel to the driver and back.  Inputs may carry a weight column, so identical
points can be collapsed into one weighted row first.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.moments import fold_sums


def nearest(coords: Sequence[str], centres: np.ndarray) -> Column:
    """Index of the nearest centre (squared Euclidean), ties to the lower index."""
    dists = []
    for j, c in enumerate(centres):
        d2 = sum((F.col(x).cast("double") - F.lit(float(v))) ** 2 for x, v in zip(coords, c))
        dists.append(F.struct(d2.alias("d"), F.lit(j).alias("j")))
    return F.array_min(F.array(*dists))["j"]


def sq_dist_to(coords: Sequence[str], centres: np.ndarray, idx: Column) -> Column:
    expr = None
    for j, c in enumerate(centres):
        d2 = sum((F.col(x).cast("double") - F.lit(float(v))) ** 2 for x, v in zip(coords, c))
        expr = F.when(idx == j, d2) if expr is None else expr.when(idx == j, d2)
    return expr


def kmeans(df: DataFrame, coords: Sequence[str], init: np.ndarray, weight: str | None = None,
           max_iter: int = 300) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Lloyd's algorithm from ``init``; an empty centre stays where it is.

    Stops when no assignment changes, which is exactly when the centres stop
    moving.  Returns ``(centres, sizes, inertia per centre, rounds)``.
    """
    return kmeans_fits(df, coords, [init], weight, max_iter)[0]


def kmeans_fits(df: DataFrame, coords: Sequence[str], inits: Sequence[np.ndarray], weight: str | None = None,
                max_iter: int = 300) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """``kmeans`` from several starts, which share one pass over the data in each round."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    cores = df.sparkSession.sparkContext.defaultParallelism
    data = df.select(*[F.col(c).cast("double").alias(c) for c in coords], w.alias("_w")).coalesce(cores).persist()
    fits = [np.asarray(init, dtype=float).copy() for init in inits]
    done, moving = [None] * len(fits), list(range(len(fits)))
    for rnd in range(1, max_iter + 2):

        def measure(batch, now=[fits[i] for i in moving]):
            return np.concatenate([_cluster_sums(batch[list(coords)].to_numpy(), batch["_w"].to_numpy(), c) for c in now], axis=None)

        sums = fold_sums(data, measure, shuffle=False)
        ends = np.cumsum([len(fits[i]) * (len(coords) + 2) for i in moving])[:-1]
        parts = [None] * len(moving) if sums is None else np.split(sums, ends)
        for i, part in list(zip(moving, parts)):
            centres = fits[i]
            part = np.zeros((len(centres), len(coords) + 2)) if part is None else part.reshape(len(centres), -1)
            sizes, inertia = part[:, 0], part[:, 1]
            fits[i] = np.where(sizes[:, None] > 0, part[:, 2:] / np.where(sizes > 0, sizes, 1)[:, None], centres)
            if rnd > max_iter or np.array_equal(fits[i], centres, equal_nan=True):
                done[i] = centres, sizes, inertia, min(rnd, max_iter)
                moving.remove(i)
        if not moving:
            break
    data.unpersist()
    return done


def _cluster_sums(x: np.ndarray, w: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Weight, weighted squared distances and weighted coordinates of each centre's points."""
    d2 = sum((x[:, i, None] - centres[None, :, i]) ** 2 for i in range(x.shape[1]))
    # Points without a coordinate go to the first centre, as in ``nearest``.
    near = np.where(np.isnan(d2), np.inf, d2).argmin(axis=1)
    total = lambda v: np.bincount(near, np.nan_to_num(v * w), len(centres))
    return np.column_stack([total(np.ones(len(x))), total(d2[np.arange(len(x)), near]), *map(total, x.T)])


def davies_bouldin_calinski(df: DataFrame, coords: Sequence[str], label: str) -> tuple:
    """Davies-Bouldin and Calinski-Harabasz indices (None below 2 clusters)."""
    stats = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{c}") for c in coords]).collect()
    k = len(stats)
    if k < 2:
        return None, None, k
    cent = {r[label]: np.array([r[f"m_{c}"] for c in coords]) for r in stats}
    sizes = {r[label]: r["n"] for r in stats}
    cmap = F.create_map(*[x for l, v in cent.items() for x in (F.lit(l), F.array(*[F.lit(float(t)) for t in v]))])
    cv = cmap[F.col(label)]
    d2 = sum((F.col(c).cast("double") - cv[i]) ** 2 for i, c in enumerate(coords))
    per = df.groupBy(label).agg(F.avg(F.sqrt(d2)).alias("s"), F.sum(d2).alias("w")).collect()
    s = {r[label]: r["s"] for r in per}
    within = sum(r["w"] for r in per)
    n = sum(sizes.values())
    overall = sum(cent[l] * sizes[l] for l in cent) / n
    between = sum(sizes[l] * float(((cent[l] - overall) ** 2).sum()) for l in cent)
    db = 0.0
    for i in cent:
        db += max((s[i] + s[j]) / float(np.sqrt(((cent[i] - cent[j]) ** 2).sum())) for j in cent if j != i)
    db /= k
    ch = (between / (k - 1)) / (within / (n - k)) if within > 0 and n > k else None
    return db, ch, k
