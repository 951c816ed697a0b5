"""Random forests for two classes that grow with the distinct rows of a table.

Features are cut into a few bins, and equal rows are counted once.  A tree
draws each row a Poisson number of times, and such numbers add up, so a
counted row draws one number for all its copies.  Nodes with many distinct
rows are split from histograms that every task adds to.  The rows of smaller
nodes are dealt out by tree and node, and a task finishes each of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import cut_lineage

BINS = 32
#: One task finishes a node of at most so many distinct rows.
SMALL = 1 << 16
#: Distinct rows that are kept together.
BLOCK = 1 << 14
NODES = "tree int, node long, feature int, border double, share double, gain double"


class Forest(Model, MLWritable):
    """A fitted forest as a table of nodes.

    The root of a tree is node 1, and the children of ``i`` are ``2 * i`` (up
    to the border) and ``2 * i + 1``.  ``share`` is the weighted share of class
    1, and ``gain`` the impurity that a split removes.  Leaves have no feature.
    """

    def __init__(self, nodes: DataFrame, features: int):
        super().__init__()
        self.nodes, self.features = nodes, features

    def _transform(self, rows: DataFrame) -> DataFrame:
        chance = scorer(self.nodes, [(None, None)])(vector_to_array("features"))[0]
        return rows.withColumn("_chance", chance).withColumn(
            "probability", array_to_vector(F.array(1 - F.col("_chance"), F.col("_chance")))).drop("_chance")

    def importances(self) -> np.ndarray:
        """Each feature's share of the removed impurity, averaged over trees."""
        gains = self.nodes.filter("feature IS NOT NULL").groupBy("tree", "feature").agg(F.sum("gain").alias("gain"))
        found = np.zeros(self.features)
        for _, tree in gains.toPandas().sort_values(["tree", "feature"]).groupby("tree"):
            found[tree["feature"]] += tree["gain"] / tree["gain"].sum()
        return found / max(found.sum(), 1e-300)

    def write(self) -> MLWriter:
        return _ForestWriter(self.nodes)


class _ForestWriter(MLWriter):
    def __init__(self, nodes: DataFrame):
        super().__init__()
        self.nodes = nodes

    def saveImpl(self, path: str) -> None:
        self.nodes.write.parquet(path)


def scorer(nodes: DataFrame, settings: Sequence[tuple[int | None, int | None]]):
    """A function of a feature array that gives one score per (trees, depth).

    The first trees of a forest, followed down to a lesser depth, are a forest
    of that size.  The nodes, at most trees x 2 ** depth, go to every task.
    """
    table = nodes.toPandas().sort_values(["tree", "node"])
    forest = []
    for _, tree in table.groupby("tree"):
        ids, inner = tree["node"].to_numpy(), tree["feature"].notna().to_numpy()
        left = np.where(inner, np.searchsorted(ids, 2 * ids), np.arange(len(ids))).astype("int32")
        # A leaf leads to itself whatever the row says.
        forest.append((left, tree["feature"].fillna(0).to_numpy().astype("int32"),
                       np.where(inner, tree["border"], np.inf), tree["share"].to_numpy()))
    deepest = int(table["node"].max()).bit_length() - 1 if len(table) else 0
    wanted = [(len(forest) if t is None else t, deepest if d is None else min(d, deepest)) for t, d in settings]

    @F.pandas_udf("array<double>")
    def score(features: pd.Series) -> pd.Series:
        x = np.vstack(features.to_numpy()).astype(float) if len(features) else np.zeros((0, 1))
        flat, start = x.ravel(), np.arange(len(x)) * x.shape[1]
        found = np.zeros((len(x), len(wanted)))
        for number, (left, feature, border, share) in enumerate(forest):
            at = np.zeros(len(x), dtype="int32")
            for depth in range(deepest + 1):
                for i, (trees, most) in enumerate(wanted):
                    if most == depth and number < trees:
                        found[:, i] += share[at]
                if depth < deepest:
                    at = left[at] + (flat[start + feature[at]] > border[at])
        return pd.Series(list(found / [max(1, min(t, len(forest))) for t, _ in wanted]), dtype=object)

    return score


def _borders(rows: DataFrame, features: Sequence[str]) -> list[list[float]]:
    """Where to cut each feature: between all its values, or at quantiles if it has many."""
    value = {f: F.col(f).cast("double") for f in features}
    grid = [i / BINS for i in range(1, BINS)]
    seen = rows.agg(*[F.percentile_approx(v, grid, 2000).alias(f"q_{f}") for f, v in value.items()],
                    *[F.approx_count_distinct(v).alias(f"n_{f}") for f, v in value.items()]).first()
    few = [f for f in features if seen[f"n_{f}"] <= BINS * 3 // 4]
    sets = rows.agg(F.count("*"), *[F.collect_set(value[f]).alias(f) for f in few]).first()
    borders = []
    for f in features:
        values = np.unique(sets[f] if f in few else seen[f"q_{f}"] or [])
        borders.append(((values[1:] + values[:-1]) / 2 if f in few else values)[: BINS - 1].tolist())
    return borders


def _chosen(seed: int, tree: int, nodes: np.ndarray, features: int, count: int) -> np.ndarray:
    """``count`` features at random for each node, the same whoever asks."""
    start = np.uint64((seed * 1_000_003 + tree) * 0x9E3779B97F4A7C15 % 2**64)
    h = (nodes.astype("uint64") * np.uint64(64))[:, None] + np.arange(features, dtype="uint64") ^ start
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return np.argsort(h ^ (h >> np.uint64(31)), axis=1)[:, :count]


def _histograms(x, at, y, weight, counts, node, chosen) -> np.ndarray:
    """Sums by chosen feature, node and bin: the weight of both classes, then each of ``counts``."""
    size, cells = x.shape[1], len(chosen) * BINS
    sums = np.empty((chosen.shape[1], cells, 2 + len(counts)))
    flat, first = x.ravel(), node * BINS
    for i, feature in enumerate(chosen.T):
        key = first + flat[(feature * size)[node] + at]
        sums[i, :, :2] = np.bincount(2 * key + y, weight, 2 * cells).reshape(-1, 2)
        for j, count in enumerate(counts):
            sums[i, :, 2 + j] = np.bincount(key, count, cells)
    return sums.reshape(chosen.shape[1], len(chosen), BINS, -1)


def _best(sums: np.ndarray, chosen: np.ndarray, least: int):
    """Each node's best split: feature (-1: none), last bin on the left, gain, and sums on both sides."""
    left = sums.cumsum(axis=2)
    total = left[:, :, -1:]
    left = left[:, :, :-1]
    right = total - left

    def impure(s):
        a, b = s[..., 0], s[..., 1]
        return 2 * a * b / np.maximum(a + b, 1e-300)

    gain = impure(total) - impure(left) - impure(right)
    gain = np.where((left[..., 2] >= least) & (right[..., 2] >= least), gain, 0).transpose(1, 0, 2)
    nodes = np.arange(len(chosen))
    slot, cut = np.divmod(gain.reshape(len(chosen), -1).argmax(axis=1), BINS - 1)
    most = gain[nodes, slot, cut]
    # Rounding alone is no gain.
    real = most > 1e-9 * total[0, :, 0, :2].sum(axis=1)
    return np.where(real, chosen[nodes, slot], -1), cut, np.where(real, most, 0), left[slot, nodes, cut], right[slot, nodes, cut]


def fit_forest(rows: DataFrame, features: Sequence[str], label: str, weight: str, trees: int, depth: int,
               least: int = 3, share: float = 0.3, seed: int = 42, small: int = SMALL) -> Forest:
    """Grow ``trees`` Gini trees of at most ``depth`` levels below the root.

    Each tree draws rows with replacement, each split looks at a ``share`` of
    the features, and each leaf has at least ``least`` drawn rows.
    """
    spark, width = rows.sparkSession, len(features)
    borders, count = _borders(rows, features), int(np.ceil(share * width))
    bins = [reduce(add, [(F.col(f).cast("double") > b).cast("int") for b in cuts], F.lit(0)).alias(f"x{i}")
            for i, (f, cuts) in enumerate(zip(features, borders))]
    cells = rows.select(*bins, F.col(label).cast("int").alias("y"), F.col(weight).cast("double").alias("w"))
    cells = cut_lineage(cells.groupBy(*cells.columns).agg(F.count("*").alias("n")))
    total = cells.count()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = pd.concat([pd.DataFrame(), *batches])
        if len(part):
            if part.isna().any(axis=None):
                raise ValueError("features, label and weight must not be null")
            x = part[[f"x{i}" for i in range(width)]].to_numpy().T.astype("uint8")
            yield pd.DataFrame({"block": [TaskContext.get().partitionId()], "x": [x.tobytes()], "y": [part["y"].to_numpy("uint8").tobytes()],
                                "w": [part["w"].to_numpy(float).tobytes()], "n": [part["n"].to_numpy("int64").tobytes()]})

    # Sorted, so that a seed gives the same forest again.
    keys = cells.columns[:-1]
    blocks = cut_lineage(cells.repartition(max(24, total // BLOCK), *keys).sortWithinPartitions(*keys).mapInPandas(
        pack, "block int, x binary, y binary, w binary, n binary"))

    # What the splits so far say of each node: a feature, -1 for an open node, -2 for a leaf.
    known = np.full((trees, 2), -1, dtype="int16")
    cuts = np.zeros((trees, 2), dtype="uint8")
    top, large = [], {t: np.array([1]) for t in range(trees)} if total > small else {}

    def drawn(batches: Iterator[pd.DataFrame], wanted) -> Iterator[tuple]:
        """The drawn rows of each block and tree with the nodes that they have reached."""
        for batch in batches:
            for row in batch.itertuples():
                x = np.frombuffer(row.x, "uint8").reshape(width, -1)
                y, w, n = np.frombuffer(row.y, "uint8"), np.frombuffer(row.w), np.frombuffer(row.n, "int64")
                for tree in wanted:
                    times = np.random.default_rng([seed, row.block, tree]).poisson(n)
                    at = np.flatnonzero(times)
                    node = np.ones(len(at), dtype="int64")
                    while len(node):
                        feature = known[tree][node]
                        if (feature < 0).all():
                            break
                        node = np.where(feature < 0, node, 2 * node + (x[feature, at] > cuts[tree][node]))
                    yield tree, x, at, y[at], w[at], times[at], node

    level = 0
    while large:
        def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for tree, x, at, y, w, n, node in drawn(batches, large):
                ids = large[tree]
                place = np.minimum(np.searchsorted(ids, node), len(ids) - 1)
                own = ids[place] == node
                sums = _histograms(x, at[own], y[own], (w * n)[own], [n[own], np.ones(own.sum())], place[own],
                                   _chosen(seed, tree, ids, width, count))
                yield pd.DataFrame({"tree": [tree], "sums": [sums.tobytes()]})

        def split(part: pd.DataFrame) -> pd.DataFrame:
            tree = int(part["tree"].iloc[0])
            ids = large[tree]
            chosen = _chosen(seed, tree, ids, width, count)
            sums = sum(np.frombuffer(s) for s in part["sums"]).reshape(count, len(ids), BINS, 4)
            feature, cut, gain, left, right = _best(sums, chosen, least)
            whole = sums[0].sum(axis=1)
            return pd.DataFrame({"tree": tree, "node": ids, "feature": feature if level < depth else -1, "cut": cut, "gain": gain,
                                 "share": whole[:, 1] / whole[:, :2].sum(axis=1), "left": left[:, 3], "right": right[:, 3]})

        found = blocks.mapInPandas(measure, "tree int, sums binary").groupBy("tree").applyInPandas(
            split, "tree int, node long, feature int, cut int, gain double, share double, left double, right double").toPandas()
        level += 1
        known = np.pad(known, ((0, 0), (0, 2**level)), constant_values=-1)
        cuts = np.pad(cuts, ((0, 0), (0, 2**level)))
        known[found["tree"], found["node"]] = np.where(found["feature"] < 0, -2, found["feature"])
        cuts[found["tree"], found["node"]] = found["cut"]
        top.append(found)
        inner = found[found["feature"] >= 0]
        below = pd.concat([pd.DataFrame({"tree": inner["tree"], "node": 2 * inner["node"] + side, "cells": inner[name]})
                           for side, name in enumerate(("left", "right"))])
        large = {int(t): np.sort(g["node"].to_numpy()) for t, g in below[below["cells"] > small].groupby("tree")}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready = []
        for tree, x, at, y, w, n, node in drawn(batches, range(trees)):
            order = np.argsort(node, kind="stable")
            order = order[known[tree][node[order]] == -1]
            for some in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
                if len(some):
                    ready.append((tree, node[some[0]], x[:, at[some]].tobytes(), y[some].tobytes(), w[some].tobytes(),
                                  n[some].astype("int32").tobytes()))
            if len(ready) >= 64:
                yield pd.DataFrame(ready, columns=["tree", "node", "x", "y", "w", "n"])
                ready = []
        if ready:
            yield pd.DataFrame(ready, columns=["tree", "node", "x", "y", "w", "n"])

    def finish(part: pd.DataFrame) -> pd.DataFrame:
        tree, ids = int(part["tree"].iloc[0]), part["node"].to_numpy()[:1]
        x = np.concatenate([np.frombuffer(b, "uint8").reshape(width, -1) for b in part["x"]], axis=1)
        y, w, n = (np.frombuffer(b"".join(part[c]), kind) for c, kind in (("y", "uint8"), ("w", float), ("n", "int32")))
        n = n.astype(float)
        w, at, node, found = w * n, np.arange(len(n)), np.zeros(len(n), dtype="int64"), []
        while len(ids):
            both = np.bincount(2 * node + y, w, 2 * len(ids)).reshape(-1, 2)
            feature, cut, gain = np.full(len(ids), -1), np.zeros(len(ids), dtype=int), np.zeros(len(ids))
            if int(ids[0]).bit_length() <= depth:
                chosen = _chosen(seed, tree, ids, width, count)
                feature, cut, gain, _, _ = _best(_histograms(x, at, y, w, [n], node, chosen), chosen, least)
            found.append(pd.DataFrame({"tree": tree, "node": ids, "feature": feature, "cut": cut, "gain": gain,
                                       "share": both[:, 1] / both.sum(axis=1)}))
            inner = feature >= 0
            own = inner[node]
            at, y, w, n, node = at[own], y[own], w[own], n[own], node[own]
            node = 2 * (np.cumsum(inner) - 1)[node] + (x[feature[node], at] > cut[node])
            ids = (2 * ids[inner][:, None] + [0, 1]).ravel()
        return pd.concat(found)

    schema = "tree int, node long, feature int, cut int, gain double, share double"
    nodes = blocks.mapInPandas(deal, "tree int, node long, x binary, y binary, w binary, n binary").groupBy(
        "tree", "node").applyInPandas(finish, schema)
    if top:
        nodes = nodes.unionByName(spark.createDataFrame(pd.concat(top)[["tree", "node", "feature", "cut", "gain", "share"]], schema))
    border = F.array(*[F.array(*[F.lit(float(b)) for b in cuts]).cast("array<double>") for cuts in borders])
    inner = F.col("feature") >= 0
    return Forest(cut_lineage(nodes.select(
        "tree", "node", F.when(inner, F.col("feature")).alias("feature"),
        F.when(inner, F.get(F.get(border, F.col("feature")), F.col("cut"))).alias("border"), "share",
        F.when(inner, F.col("gain")).otherwise(0.0).alias("gain"))), width)
