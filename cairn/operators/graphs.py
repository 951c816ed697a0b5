"""Weighted undirected graphs as edge tables, processed in rounds of joins.

Edges are ``(src, dst, weight)`` rows with both directions present.  Each
algorithm is a loop of DataFrame joins and aggregations that stops when a
round changes nothing; each round's state is checkpointed to the shared
folder so plans stay short and a lost executor recomputes a round,
not the whole history.  A round limit raises instead of looping forever.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import cut_lineage

MAX_ROUNDS = 10_000
# Rounds between checkpoints.  Checkpointing every round keeps each plan
# small; re-analysing a growing cached lineage costs more than the write.
CHECKPOINT_EVERY = 1


class _Rounds:
    """Keeps one round's state cached and cuts lineage every few rounds."""

    def __init__(self):
        self.prev = None
        self.n = 0

    def settle(self, df: DataFrame) -> DataFrame:
        self.n += 1
        out = cut_lineage(df) if self.n % CHECKPOINT_EVERY == 0 else df.persist()
        return out

    def release(self, df: DataFrame) -> None:
        if self.prev is not None and self.prev is not df:
            self.prev.unpersist()
        self.prev = df


def nodes_of(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def simple_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and keep the lightest of parallel edges."""
    return edges.filter(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.min("weight").alias("weight"))


def _contract(edges: DataFrame) -> DataFrame:
    """Replace the edges of each partition by stars around its smallest ids.

    What was connected stays connected, with at most one edge for each node
    of a partition, and chains inside a partition vanish in this one pass.
    The first pass takes the partitions as they are balanced.  A node that
    many partitions hold then has as many edges; the second pass brings them
    together and leaves one, besides links among the stars' centres, most of
    which repeat and are merged.
    """
    def stars(batches):
        parent = {}

        def root(x):
            while parent.setdefault(x, x) != x:
                parent[x] = x = parent[parent[x]]
            return x

        for rows in batches:
            for a, b in zip(rows["src"], rows["dst"]):
                a, b = root(a), root(b)
                parent[max(a, b)] = min(a, b)
        nodes = list(parent)
        for at in range(0, len(nodes), 100_000):
            part = nodes[at : at + 100_000]
            yield pd.DataFrame({"src": part, "dst": [root(x) for x in part]})

    pairs = edges.select("src", "dst")
    return pairs.hint("rebalance").mapInPandas(stars, pairs.schema).repartition("src").mapInPandas(
        stars, pairs.schema).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` with the smallest node id of each component.

    Edges are contracted within each partition first.  Then, in each round,
    every node takes the smallest label among itself and its neighbours and
    jumps to its label's own label, so the number of rounds grows with the
    logarithm of the diameter.  Labels only ever decrease and stay inside
    the component; when none changes, each node carries its component's
    minimum.
    """
    stars = cut_lineage(_contract(edges.filter("src is not null and dst is not null")))
    links = stars.filter("src != dst")
    adj = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = stars.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("label"))
    for _ in range(1, MAX_ROUNDS):
        heard = labels.join(adj, labels.node == adj.src).select(
            F.col("dst").alias("node"), "label", F.lit(None).cast(adj.schema["dst"].dataType).alias("old"))
        hooked = labels.select("node", "label", F.col("label").alias("old")).unionByName(heard).groupBy("node").agg(
            F.min("label").alias("label"), F.min("old").alias("old"))
        parent = hooked.select(F.col("node").alias("label"), F.col("label").alias("up"))
        new = cut_lineage(hooked.join(parent, "label").select("node", F.least("label", "up").alias("label"), "old"))
        labels = new.select("node", "label")
        # Not an Observation: a session that has made one can't serialise MLlib's forest models (Spark 4.1.2).
        if new.filter("label != old").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError("connected_components did not converge")


def shortest_paths(edges: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Multi-source shortest paths with deterministic ties.

    Returns ``(source, target, distance, hops, predecessor)`` for every
    reachable pair; among equal distances the path with fewest hops wins,
    then the smallest predecessor name.  Bellman-Ford rounds over the
    changed frontier; the state of a pair is ``min(struct(dist, hops, pred))``.
    Self-loops are ignored and the lightest parallel edge counts.
    """
    adj = simple_edges(edges).persist()
    if sources is None:
        sources = nodes_of(edges)
    state = cut_lineage(sources.select(
        F.col("node").alias("source"), F.col("node").alias("target"),
        F.struct(F.lit(0).cast("long").alias("d"), F.lit(0).alias("h"), F.lit(None).cast("string").alias("p")).alias("s"),
        F.lit(True).alias("changed"),
    ))
    rounds = _Rounds()
    for _ in range(1, MAX_ROUNDS):
        frontier = state.filter("changed")
        cand = frontier.join(adj, frontier.target == adj.src).select(
            "source", F.col("dst").alias("target"),
            F.struct((F.col("s.d") + F.col("weight")).alias("d"), (F.col("s.h") + 1).alias("h"),
                     F.col("src").alias("p")).alias("c"),
        )
        best = cand.groupBy("source", "target").agg(F.min("c").alias("c"))
        joined = state.drop("changed").join(best, ["source", "target"], "full_outer")
        better = F.col("c").isNotNull() & (F.col("s").isNull() | (F.col("c") < F.col("s")))
        # Only a shorter distance or fewer hops changes what a pair sends on;
        # a smaller predecessor alone does not.
        moved = better & (F.col("s").isNull() | (F.col("c.d") < F.col("s.d")) |
                          ((F.col("c.d") == F.col("s.d")) & (F.col("c.h") < F.col("s.h"))))
        state = rounds.settle(joined.select(
            "source", "target", F.when(better, F.col("c")).otherwise(F.col("s")).alias("s"), moved.alias("changed")))
        done = state.filter("changed").limit(1).count() == 0
        rounds.release(state)
        if done:
            break
    else:
        raise RuntimeError("shortest_paths did not converge")
    return state.select("source", "target", F.col("s.d").alias("distance"), F.col("s.h").cast("int").alias("hops"),
                        F.col("s.p").alias("predecessor"))


def path_table(paths: DataFrame) -> DataFrame:
    """Node sequences of every pair from the predecessor table, built hop
    layer by hop layer: ``path(s, t) = path(s, pred) + [t]``."""
    layer = paths.filter(F.col("hops") == 0).select("source", "target", F.array("target").alias("path"))
    done = layer
    max_h = paths.agg(F.max("hops")).first()[0] or 0
    for h in range(1, max_h + 1):
        nxt = paths.filter(F.col("hops") == h).alias("n").join(
            layer.alias("l"), (F.col("n.source") == F.col("l.source")) & (F.col("n.predecessor") == F.col("l.target"))
        ).select(F.col("n.source").alias("source"), F.col("n.target").alias("target"),
                 F.concat(F.col("l.path"), F.array(F.col("n.target"))).alias("path"))
        nxt = cut_lineage(nxt)
        done = done.unionByName(nxt)
        layer = nxt
    return done


def _roots(parent: DataFrame) -> DataFrame:
    """Pointer jumping on ``(c, p)`` until every ``c`` points at its root."""
    for _ in range(1, MAX_ROUNDS):
        up = parent.select(F.col("c").alias("p"), F.col("p").alias("pp"))
        nxt = cut_lineage(parent.join(up, "p", "left").select(
            "c", F.coalesce("pp", "p").alias("p"), (F.coalesce("pp", "p") != F.col("p")).alias("moved")))
        parent = nxt.drop("moved")
        if nxt.filter("moved").limit(1).count() == 0:
            return parent
    raise RuntimeError("pointer jumping did not converge")


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Borůvka rounds: every component takes its lightest outgoing edge by
    ``(weight, a, b)`` (a strict order, so the forest equals Kruskal's).

    Each component then points at the component across its edge; a pair
    that picked the same edge keeps the smaller id as root, and pointer
    jumping contracts the chains, so a round costs a few small joins on
    the component table (which at least halves every round).

    Returns ``(a, b, weight)`` with ``a < b``.
    """
    und = edges.filter(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "weight"
    ).groupBy("a", "b").agg(F.min("weight").alias("weight")).persist()
    comp = cut_lineage(nodes_of(edges).select("node", F.col("node").alias("comp")))
    chosen = None
    for _ in range(1, MAX_ROUNDS):
        e = und.join(comp.select(F.col("node").alias("a"), F.col("comp").alias("ca")), "a").join(
            comp.select(F.col("node").alias("b"), F.col("comp").alias("cb")), "b").filter(F.col("ca") != F.col("cb"))
        key = F.struct("weight", "a", "b")
        both = e.select(F.col("ca").alias("c"), key.alias("k"), F.col("cb").alias("o")).unionByName(
            e.select(F.col("cb").alias("c"), key.alias("k"), F.col("ca").alias("o")))
        picks = cut_lineage(both.groupBy("c").agg(F.min(F.struct("k", "o")).alias("x")).select(
            "c", F.col("x.k.a").alias("a"), F.col("x.k.b").alias("b"), F.col("x.k.weight").alias("weight"),
            F.col("x.o").alias("o")))
        if picks.limit(1).count() == 0:
            break
        new_edges = picks.select("a", "b", "weight").distinct()
        chosen = new_edges if chosen is None else chosen.unionByName(new_edges)
        chosen = cut_lineage(chosen)
        back = picks.select(F.col("c").alias("o"), F.col("o").alias("oo"))
        parent = picks.join(back, "o", "left").select(
            "c", F.when((F.col("oo") == F.col("c")) & (F.col("c") < F.col("o")), F.col("c"))
            .otherwise(F.col("o")).alias("p"))
        roots = _roots(cut_lineage(parent))
        comp = cut_lineage(comp.join(roots.withColumnRenamed("c", "comp"), "comp", "left").select(
            "node", F.coalesce("p", "comp").alias("comp")))
    und.unpersist()
    if chosen is None:
        return und.limit(0).select("a", "b", "weight")
    return chosen.select("a", "b", "weight")
