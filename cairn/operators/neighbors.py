"""Distance work over value cells instead of rows.

Points that share all coordinates are interchangeable for every distance
question, so rows are first grouped into *cells* (one per distinct
coordinate tuple) with their weight and their few smallest ids.  A million
shoppers with integer income and score still form at most a few thousand
cells, but nothing here depends on that: cells stay distributed.  Radius and
nearest-neighbour questions are joins on boxes of space, and sums of
distances to all points meet block by block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import cut_lineage

#: Cells of a block; two blocks meet in one task.
BLOCK = 4096
CHUNK = 256
#: Distances that agree to this many decimals are ties.
TIE_DECIMALS = 9


def cells(df: DataFrame, id_col: str, coords: Sequence[str], keep_ids: int = 6,
          label: str | None = None) -> DataFrame:
    """``(cell, coords..., [label], w, ids)``: one row per distinct point.

    ``cell`` is the smallest id in it; ``ids`` holds at most ``keep_ids``
    smallest ids (a window top-k, so a crowded cell is never collected
    whole).
    """
    key = list(coords) + ([label] if label else [])
    w = Window.partitionBy(*key).orderBy(id_col)
    ranked = df.select(id_col, *key).withColumn("_rn", F.row_number().over(w))
    firsts = ranked.filter(F.col("_rn") <= keep_ids).groupBy(*key).agg(
        F.sort_array(F.collect_list(id_col)).alias("ids"))
    sizes = df.groupBy(*key).agg(F.count(F.lit(1)).alias("w"), F.min(id_col).alias("cell"))
    return sizes.join(firsts, key).select("cell", *key, "w", "ids")


def _near(queries: DataFrame, c: DataFrame, coords: Sequence[str], radius: float, carry: Sequence[str] = ("w",),
          mismatch: tuple[str, float] | None = None) -> DataFrame:
    """``(a, b, distance, carry...)``: cells ``b`` of ``c`` at distance <=
    radius of the query cell ``a``, with columns of ``b``.

    ``mismatch`` names a column and what its difference adds to the distance.
    Space is cut into boxes a little wider than the radius, so partners lie
    in the same or an adjacent box and an equi-join on boxes finds them all,
    whatever the number of cells.
    """
    width = radius * (1 + 1e-9) if radius > 0 else 1.0
    boxes = [f"_box{i}" for i in range(len(coords))]
    box = [F.floor(F.col(x) / width).alias(k) for x, k in zip(coords, boxes)]
    kinds = [mismatch[0]] if mismatch else []
    side = lambda df, name: df.select(
        F.col("cell").alias(name), *(F.col(x).alias(f"_{name}{i}") for i, x in enumerate([*coords, *kinds])), *box,
        *(carry if name == "b" else ()))
    left, right = side(queries, "a"), side(c, "b")
    for k in boxes:
        left = left.withColumn(k, F.explode(F.array(F.col(k) - 1, F.col(k), F.col(k) + 1)))
    gaps = [F.col(f"_a{i}").cast("double") - F.col(f"_b{i}") for i in range(len(coords))]
    distance = F.sqrt(sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]))
    if mismatch:
        n = len(coords)
        distance = distance + F.when(F.col(f"_a{n}").eqNullSafe(F.col(f"_b{n}")), 0.0).otherwise(mismatch[1])
    return left.join(right, boxes).withColumn("distance", distance).filter(F.col("distance") <= radius).select(
        "a", "b", "distance", *carry)


def knn_lists(c: DataFrame, coords: Sequence[str], k: int, mismatch: tuple[str, float] | None = None) -> DataFrame:
    """``(cell, cand)``: each cell's ``k + 1`` nearest ``(d, id)``, its own
    ids (at distance 0) included, ties broken by smaller id.

    Removing a point itself from its cell's list leaves its exact k nearest
    other points.  The search radius starts near the mean spacing of cells
    and doubles for those that haven't found enough points yet, so a round
    compares a cell with few more points than it needs.  ``c`` must keep at
    least ``k + 1`` ids; cells with a null coordinate have no neighbours and
    are left out.
    """
    c = cut_lineage(c.dropna(subset=list(coords)))
    size = c.agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("points"),
                 *[(F.max(x) - F.min(x)).cast("double").alias(f"span{i}") for i, x in enumerate(coords)]).first()
    need = min(k + 1, size["points"] or 0)
    spans = [size[f"span{i}"] or 0.0 for i in range(len(coords))]
    farthest = math.hypot(*spans) + (mismatch[1] if mismatch else 0.0)
    radius = max(spans) / max(1, size["n"]) ** (1 / len(coords)) or 1.0
    slack = 10.0 ** (1 - TIE_DECIMALS)
    nearest = Window.partitionBy("a").orderBy(F.round("d", TIE_DECIMALS), "id")
    waiting, found = c, []
    while True:
        near = _near(waiting, c, coords, radius + slack, ("ids",), mismatch)
        ranked = near.select("a", F.col("distance").alias("d"), F.explode("ids").alias("id")).withColumn(
            "rank", F.row_number().over(nearest)).filter(F.col("rank") <= need)
        lists = ranked.groupBy(F.col("a").alias("cell")).agg(F.sort_array(F.collect_list(F.struct("rank", "d", "id"))).alias("r"))
        settled = (F.size("r") == need) & (F.element_at("r", -1)["d"] <= radius)
        lists = cut_lineage(lists.select(
            "cell", F.transform("r", lambda x: F.struct(x["d"].alias("d"), x["id"].alias("id"))).alias("cand"),
            (settled | F.lit(radius > farthest)).alias("settled")))
        found.append(lists.filter("settled").drop("settled"))
        rest = lists.filter("not settled").select("cell")
        if rest.isEmpty():
            break
        waiting, radius = c.join(rest, "cell", "left_semi"), 2 * radius
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def count_within(c: DataFrame, coords: Sequence[str], radius: float) -> DataFrame:
    """``(cell, within)``: points (own cell included) at distance <= radius."""
    return _near(c, c, coords, radius).groupBy(F.col("a").alias("cell")).agg(F.sum("w").cast("long").alias("within"))


def pairs_within(c: DataFrame, coords: Sequence[str], radius: float, flag: str | None = None) -> DataFrame:
    """Cell pairs ``(a, b)`` with ``a != b`` at distance <= radius (a radius
    join), optionally only between cells whose boolean ``flag`` is set."""
    c = c.filter(flag) if flag else c
    return _near(c, c, coords, radius).filter("a != b").select("a", "b")


def _distance_sums(queries: DataFrame, c: DataFrame, coords: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """``(cell, labeling, other, total)``: summed distances from a query cell
    to all points whose label in column ``labels[labeling]`` is ``other``.

    The work is quadratic by definition.  Query blocks meet blocks of ``c``
    one pair at a time, so memory depends on the block size alone, and all
    labelings share the distances.
    """
    blocks = max(1, math.ceil(c.count() / BLOCK))
    own = F.pmod(F.xxhash64("cell"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    xs = [F.col(x).cast("double").alias(x) for x in coords]
    names = [f"_label{i}" for i in range(len(labels))]
    left = queries.select("cell", *xs, own.alias("a"), every.alias("b"))
    right = c.select(*xs, F.col("w").cast("double").alias("w"), *[F.col(x).cast("long").alias(n) for x, n in zip(labels, names)],
                     own.alias("b"), every.alias("a"))

    def meet(one: pd.DataFrame, many: pd.DataFrame) -> pd.DataFrame:
        if not len(one) or not len(many):
            return pd.DataFrame({"cell": [], "labeling": [], "other": [], "total": []})
        theirs, weight, mine = many[list(coords)].to_numpy(), many["w"].to_numpy(), one[list(coords)].to_numpy()
        orders = [np.argsort(many[n].to_numpy(), kind="stable") for n in names]
        groups = [np.unique(many[n].to_numpy()[order], return_index=True) for n, order in zip(names, orders)]
        totals = [[] for _ in names]
        for at in range(0, len(mine), CHUNK):
            gap = mine[at:at + CHUNK, None, :] - theirs[None, :, :]
            far = np.sqrt((gap * gap).sum(axis=2)) * weight
            for total, order, (_, starts) in zip(totals, orders, groups):
                total.append(np.add.reduceat(far[:, order], starts, axis=1))
        return pd.concat([pd.DataFrame({
            "cell": np.repeat(one["cell"].to_numpy(), len(found)), "labeling": i, "other": np.tile(found, len(one)),
            "total": np.concatenate(total).ravel()}) for i, (total, (found, _)) in enumerate(zip(totals, groups))])

    # Blocks are few bytes and much work, so they are dealt out by number and not by size.
    tasks = min(blocks * blocks, 8 * c.sparkSession.sparkContext.defaultParallelism)
    left, right = (df.repartition(tasks, "a", "b") for df in (left, right))
    met = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(
        meet, "cell long, labeling int, other long, total double")
    return met.groupBy("cell", "labeling", "other").agg(F.sum("total").alias("total"))


def _silhouettes(c: DataFrame, coords: Sequence[str], labels: Sequence[str], queries: DataFrame) -> DataFrame:
    """``(cell, w, labeling, silhouette)``; see ``silhouettes``."""
    each = F.inline(F.array(*[F.struct(F.lit(i).alias("labeling"), F.col(x).cast("long").alias("label")) for i, x in enumerate(labels)]))
    sizes = c.select("w", each).groupBy("labeling", F.col("label").alias("other")).agg(F.sum("w").alias("n"))
    sums = _distance_sums(queries, c, coords, labels).join(sizes, ["labeling", "other"])
    own = F.col("other") == F.col("label")
    per = queries.select("cell", "w", each).join(sums, ["cell", "labeling"]).groupBy("cell", "w", "labeling").agg(
        F.max(F.when(own, F.col("n"))).alias("own"),
        F.max(F.when(own & (F.col("n") > 1), F.col("total") / (F.col("n") - 1))).alias("near"),
        F.min(F.when(~own, F.col("total") / F.col("n"))).alias("far"))
    widest = F.greatest("near", "far")
    value = F.when(F.col("far").isNull(), F.lit(None)).when((F.col("own") > 1) & (widest > 0), (F.col("far") - F.col("near")) / widest)
    return per.select("cell", "w", "labeling", value.otherwise(0.0).cast("double").alias("silhouette"))


def silhouettes(c: DataFrame, coords: Sequence[str], label: str, queries: DataFrame | None = None) -> DataFrame:
    """``(cell, w, silhouette)`` of the points in each cell, or in the cells
    ``queries`` of ``c``, among all labelled points.

    A point alone in its cluster scores 0; with a single cluster the value
    is null.
    """
    return _silhouettes(c, coords, [label], c if queries is None else queries).drop("labeling")


def mean_silhouettes(c: DataFrame, coords: Sequence[str], labels: Sequence[str]) -> list[float | None]:
    """Exact mean silhouette over all points for each label column; None below two clusters."""
    means = _silhouettes(c, coords, labels, c).groupBy("labeling").agg(
        (F.sum(F.col("w") * F.col("silhouette")) / F.sum("w")).alias("s")).collect()
    found = {r["labeling"]: r["s"] for r in means}
    return [found.get(i) for i in range(len(labels))]


def mean_silhouette(c: DataFrame, coords: Sequence[str], label: str) -> float | None:
    """Exact mean silhouette over all points; None below two clusters."""
    return mean_silhouettes(c, coords, [label])[0]
