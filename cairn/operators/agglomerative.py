"""Ward clustering by parallel merges of mutual nearest clusters.

Merging two clusters that are each other's nearest never depends on what
happens elsewhere, so many merges can run side by side and still give the tree
of the one-at-a-time method.  Space is cut into tiles; within a tile, a pair is
merged once no cluster beyond the border can be nearer.  Then the tiles grow,
until one tile covers what is left.  Every merge is recorded with both sides,
so the tree can be cut at any number of clusters afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import cut_lineage

#: Clusters of a starting tile at most; later tiles hold fewer, as merges thin them out.
TILE = 1024
_ROWS = 256
_SIDE = "id long, n long, sums array<double>, wss double"
_SCHEMA = _SIDE + ", cost double, other struct<id: long, n: long, sums: array<double>, wss: double>"


def _nearest(rows: np.ndarray, alive: np.ndarray, n: np.ndarray, mid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest cluster of each of ``rows`` and the cost of that merge.

    Clusters are sorted by id, so the first minimum is the smallest id.
    """
    near, cost = np.zeros(len(rows), np.int64), np.full(len(rows), np.inf)
    for at in range(0, len(rows), _ROWS):
        part = rows[at : at + _ROWS]
        gap = sum((mid[part, None, d] - mid[None, alive, d]) ** 2 for d in range(mid.shape[1]))
        # Rounded, so equal costs tie whatever the order of additions was.
        price = np.round(n[part, None] * n[None, alive] / (n[part, None] + n[None, alive]) * gap, 9)
        price[part[:, None] == alive[None]] = np.inf
        best = price.argmin(axis=1)
        near[at : at + _ROWS], cost[at : at + _ROWS] = alive[best], price[np.arange(len(part)), best]
    return near, cost


def merge_tile(tile: pd.DataFrame, low: np.ndarray, high: np.ndarray) -> pd.DataFrame:
    """All merges that the clusters of one tile allow, and the clusters left."""
    tile = tile.sort_values("id")
    ids, n, wss = (tile[c].to_numpy(copy=True) for c in ("id", "n", "wss"))
    sums = np.array(tile["sums"].tolist(), dtype=float)
    mid, merged = sums / n[:, None], []
    living = np.ones(len(ids), dtype=bool)
    near, cost = np.full(len(ids), -1), np.full(len(ids), np.inf)
    stale = np.arange(len(ids))
    side = lambda i: {"id": int(ids[i]), "n": int(n[i]), "sums": sums[i].tolist(), "wss": float(wss[i])}
    while True:
        alive = np.flatnonzero(living)
        if len(alive) < 2:
            break
        near[stale], cost[stale] = _nearest(stale, alive, n, mid)
        # A cluster beyond the border has at least one point and this distance.
        border = np.minimum(mid[alive] - low, high - mid[alive]).min(axis=1)
        sure = np.zeros(len(ids), dtype=bool)
        sure[alive] = cost[alive] < np.where(np.isinf(border), np.inf, n[alive] / (n[alive] + 1) * border**2)
        first = alive[(near[near[alive]] == alive) & sure[alive] & sure[near[alive]] & (alive < near[alive])]
        if not len(first):
            break
        for i in first:
            merged.append({**side(i), "cost": float(cost[i]), "other": side(near[i])})
        second = near[first]
        wss[first] += wss[second] + cost[first]
        n[first] += n[second]
        sums[first] += sums[second]
        mid[first] = sums[first] / n[first, None]
        living[second] = False
        # Others keep their nearest: a merged cluster is no nearer than its parts were.
        changed = np.concatenate([first, second])
        stale = np.flatnonzero(living & (np.isin(near, changed) | np.isin(np.arange(len(ids)), first)))
    left = [{**side(i), "cost": None, "other": None} for i in np.flatnonzero(living)]
    return pd.DataFrame(merged + left, columns=["id", "n", "sums", "wss", "cost", "other"])


def ward_tree(points: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The merges of Ward's method, and the one cluster that is left.

    Rows hold a cluster (smallest ``key``, size, coordinate sums, sum of squares)
    and, for a merge, the ``other`` cluster and the ``cost``.  Of merges with
    equal cost the one with the smaller keys comes first.  Equal points form one
    cluster from the start.  Points with a null coordinate are left out.
    """
    cells = points.dropna(subset=list(columns)).groupBy(*columns).agg(F.min(key).alias("id"), F.count("*").alias("n"))
    clusters = cut_lineage(cells.select("id", "n", F.array(*[F.col(c) * F.col("n") for c in columns]).alias("sums"),
                                        F.lit(0.0).alias("wss")))
    mids = [F.col("sums")[d] / F.col("n") for d in range(len(columns))]
    ranges = clusters.agg(*[f(m) for m in mids for f in (F.min, F.max)]).first()
    if ranges[0] is None:
        return clusters.select("*", F.lit(None).cast("double").alias("cost")).withColumn(
            "other", F.struct("id", "n", "sums", "wss"))
    start = np.array(ranges[::2])
    span = width = float(max(np.array(ranges[1::2]) - start)) * (1 + 1e-9) + 1e-9
    tile = lambda w: [F.floor((m - F.lit(float(s))) / w).alias(f"t{d}") for d, (m, s) in enumerate(zip(mids, start))]
    while clusters.groupBy(*tile(width)).count().agg(F.max("count")).first()[0] > TILE:
        width /= 2
    done = []
    while True:
        last = width >= span

        def grow(place, rows):
            low = np.full(len(start), -np.inf) if last else start + np.array(place) * width
            return merge_tile(rows, low, -low if last else low + width)

        tiles = clusters.select("*", *tile(width)).groupBy(*[f"t{d}" for d in range(len(start))])
        grown = cut_lineage(tiles.applyInPandas(grow, _SCHEMA))
        done.append(grown if last else grown.filter("cost IS NOT NULL"))
        if last:
            break
        clusters, width = grown.filter("cost IS NULL").select("id", "n", "sums", "wss"), width * 2
    tree = done[0]
    for part in done[1:]:
        tree = tree.unionByName(part)
    return tree


def cut_tree(tree: DataFrame, k: int) -> list[dict]:
    """The clusters when ``k`` are left: dictionaries of id, n, sums and wss.

    The last ``k - 1`` merges are undone.  Only merges as dear as those reach the
    driver; they are taken in order, each after the merges that made its sides.
    """
    root = [r.asDict(True) for r in tree.filter("cost IS NULL").collect()]
    dear = tree.filter("cost IS NOT NULL").orderBy(F.desc("cost")).limit(k - 1).agg(F.min("cost")).first()[0] if k > 1 else None
    if dear is None:
        return root
    waiting = [r.asDict(True) for r in tree.filter(F.col("cost") >= dear).collect()]
    made = lambda m: (m["id"], m["n"] + m["other"]["n"])
    while len(waiting) > k - 1:
        pending = {made(m) for m in waiting}
        ready = [m for m in waiting if (m["id"], m["n"]) not in pending and (m["other"]["id"], m["other"]["n"]) not in pending]
        waiting.remove(min(ready, key=lambda m: (m["cost"], m["id"], m["other"]["id"])))
    pending = {made(m) for m in waiting}
    sides = [s for m in waiting for s in (m, m["other"])]
    return [s for s in sides if (s["id"], s["n"]) not in pending]
