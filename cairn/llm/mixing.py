"""Mix sources to target weights, exactly and without a global shuffle order.

Every source is cut into blocks of texts by a seeded hash.  A source that
must give more than it has repeats its blocks, one that gives less leaves
some out.  A splitting tree then halves the list of output shards again and
again and deals each source's block quota to both halves by the multivariate
hypergeometric law, as if all blocks were shuffled together.  Shards draw
disjoint ranges of the permuted blocks, and rows are shuffled inside a shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.columns import set_aside
from cairn.llm.words import count_words
from cairn.session import cut_lineage
from cairn.sources.tables import read_table

#: Blocks in an output shard.
SHARD = 8
MOST_REPEATS = 3


def text_size(text: str = "text") -> Column:
    """Number of words; 0 for null."""
    return F.arrow_udf(lambda texts: pa.array(count_words(texts), pa.int64()), "long")(text)


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_REPEATS) -> list[float]:
    """Share the total size by weight; none above ``most`` times its own size.

    What a source can't take is shared again among the others by weight.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    limits, out, free = most * sizes, np.zeros(len(sizes)), np.ones(len(sizes), bool)
    left = sizes.sum()
    while free.any():
        share = left * weights / weights[free].sum()
        full = free & (share > limits)
        if not full.any():
            out[free] = share[free]
            break
        out[full] = limits[full]
        left -= limits[full].sum()
        free &= ~full
    return out.tolist()


def split_quotas(quotas: Sequence[int], shards: int, seed: int = 1) -> np.ndarray:
    """Blocks of each source (column) in each shard (row); columns add up to ``quotas``.

    All shards get the same number of blocks, give or take one.
    """
    rng = np.random.default_rng(seed)
    out = np.zeros((shards, len(quotas)), dtype=np.int64)

    def deal(low: int, high: int, own: np.ndarray) -> None:
        if high - low == 1:
            out[low] = own
            return
        middle = (low + high) // 2
        left = int(own.sum()) * (middle - low) // (high - low)
        first = rng.multivariate_hypergeometric(own, left, method="marginals") if own.sum() else own
        deal(low, middle, first)
        deal(middle, high, own - first)

    deal(0, shards, np.asarray(quotas, dtype=np.int64))
    return out


def cycle_weights(sources: Sequence[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, 2, 3, ... for sources by code point, null last."""
    ordered = sorted((s for s in sources if s is not None)) + [None] * (None in sources)
    return {s: 1.0 + i % 3 for i, s in enumerate(ordered)}


def plan_mix(docs: DataFrame, weights=cycle_weights, most: float = MOST_REPEATS, seed: int = 1) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``shards`` to each row.

    ``shards`` has the output shard of each time that the row is taken.
    ``weights`` maps the list of sources to their weights.  A source with n
    texts has about sqrt(n) blocks of sqrt(n) texts, so neither list grows
    large; the driver sees one row for each source.  Rows without words are
    taken like others and add nothing.  Identical rows are taken alike, and
    runs over the same rows agree.
    """
    spark = docs.sparkSession
    names = docs.columns
    keyed = docs.withColumn("size", text_size()).withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "text"))
    totals = {r["source"]: (r["n"], r["texts"]) for r in keyed.groupBy("source").agg(
        F.sum("size").alias("n"), F.count(F.lit(1)).alias("texts")).collect()}
    weight = weights(list(totals))
    aims = targets([totals[s][0] for s in weight], list(weight.values()), most)
    plan = []
    for number, (source, aim) in enumerate(zip(weight, aims)):
        n, texts = totals[source]
        times = int(aim // n) if n else 0
        plan.append((number, source, n, aim, times, aim - times * n, math.isqrt(texts) + 1))
    columns = "number int, source_name string, source_size long, target double, times int, rest double, blocks int"
    numbered = lambda rows, more="": keyed.join(  # one row for each source
        F.broadcast(spark.createDataFrame(rows, columns + more)), F.col("source").eqNullSafe(F.col("source_name"))
    ).withColumn("block", F.pmod("key", "blocks").cast("int"))

    # The last, partial pass ends inside one block: find it, then the place in it.
    narrow = cut_lineage(numbered(plan).select("number", "block", "key", "size", "rest"))
    blocks = narrow.groupBy("number", "block", "rest").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("number").orderBy("block")
    last = blocks.withColumn("upto", F.sum("words").over(upto)).filter("upto > rest").groupBy("number").agg(
        F.min("block").alias("block"), F.min(F.col("upto")).alias("upto"), F.min_by("words", "block").alias("words"))
    texts = narrow.join(F.broadcast(last), ["number", "block"]).groupBy("number", "block", "key").agg(
        F.sum("size").alias("size"), F.first(F.col("rest") - F.col("upto") + F.col("words")).alias("room"))
    kept = texts.withColumn("upto", F.sum("size").over(Window.partitionBy("number").orderBy("key")))
    ends = {r["number"]: (r["block"], r["key"]) for r in kept.groupBy("number", "block").agg(
        F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("room"), F.col("key"))).alias("key")).collect()}

    quotas = [r[4] * r[6] + (ends.get(r[0], (r[6] - 1,))[0] + 1 if r[5] > 0 else 0) for r in plan]
    shards = max(1, sum(quotas) // SHARD)
    dealt = split_quotas(quotas, shards, seed)
    full = []
    for r in plan:
        block, key = ends.get(r[0], (r[6], None)) if r[5] > 0 else (-1, None)
        full.append((*r, block, key, np.repeat(np.arange(shards), dealt[:, r[0]]).tolist()))
    rows = numbered(full, ", last_block int, last_key long, draws array<int>")
    partial = (F.col("block") < F.col("last_block")) | (
        (F.col("block") == F.col("last_block")) & F.coalesce(F.col("key") <= F.col("last_key"), F.lit(False)))
    passes = F.col("times") + partial.cast("int")
    shard = F.transform(F.sequence(F.lit(1), passes), lambda i: F.get("draws", (i - 1) * F.col("blocks") + F.col("block")))
    return rows.select(*names, "size", "source_size", "target",
                       F.when(passes > 0, shard).otherwise(F.array().cast("array<int>")).alias("shards"))


def mix_sources(docs: DataFrame, weights=cycle_weights, most: float = MOST_REPEATS, seed: int = 1) -> DataFrame:
    """The mixture itself: each row as often as it is taken, with its ``shard``.

    Rows of a shard stand together in shuffled order.  If ``docs`` has a column
    ``shard`` of its own, that stays and the new one is named ``mix_shard``.
    """
    plain, restore = set_aside(docs, ["doc_id", "text", "source"])
    taken = plan_mix(plain, weights, most, seed).select(*plain.columns, F.posexplode("shards").alias("repeat", "shard"))
    dealt = taken.repartition("shard").sortWithinPartitions(
        "shard", F.xxhash64(F.lit(seed), "repeat", "doc_id", "text"))
    name = "shard"
    while name in map(str.lower, docs.columns):
        name = f"mix_{name}"
    return restore(dealt, F.col("shard").alias(name))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mixture takes from each document, repeats counted.

    ``shards`` names the output shard of each time that the document is taken.
    """
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "source"])
    return plan_mix(docs).select("doc_id", "size", "source_size", "target",
                                 (F.col("size") * F.size("shards")).alias("taken"), "shards")
