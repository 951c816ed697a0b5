"""Near-duplicate groups from SetSketch registers.

A text's word shingles are reduced to registers: minima of hashes on an
exponential scale, truncated to 16 bits.  Register-wise maxima give the
sketch of a union, and equal registers are as likely as the sets are alike.
The job runs in three steps, each spread over the cluster:

1. Texts with equal shingle sets are one class, whatever their number.
2. Classes that share a band of registers meet in a bucket.  Registers and
   set sizes are judged jointly by likelihood; texts that may be alike form
   loose groups.
3. Inside a loose group full shingle sets are compared.  Only these exact
   links decide the result.

Buckets and groups of any size are cut into blocks and every two blocks meet
in one task, which reports a spanning forest of its links, not all pairs.
"""

from __future__ import annotations

import bisect
import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import odd_multipliers, shingles, slices, word_hashes
from cairn.operators.graphs import connected_components
from cairn.session import cut_lineage
from cairn.sources.tables import read_table

#: 24 bands of 4 registers miss a pair of likeness 0.8 with a chance of 3e-6.
BANDS, ROWS = 24, 4
#: Scale of the registers: value k stands for a minimum near RATE * BASE ** -k.
BASE, RATE, TOP = 1.001, 20.0, 65_535
BLOCK = 1024


def registers(hashes: np.ndarray, starts: np.ndarray, m: int = BANDS * ROWS) -> np.ndarray:
    """Sketches (one row each) of the non-empty hash sets beginning at ``starts``."""
    lowest = np.empty((len(starts), m), dtype=np.uint64)
    scratch = np.empty_like(hashes)
    for k, factor in enumerate(odd_multipliers(m, 5)):
        np.multiply(hashes, factor, out=scratch)
        lowest[:, k] = np.minimum.reduceat(scratch, starts)
    exponential = -np.log1p(-(lowest.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(np.maximum(exponential, 1e-300)) / math.log(BASE)), 0, TOP).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union."""
    return np.maximum(a, b)


def likely(one: np.ndarray, size: int, many: np.ndarray, sizes: np.ndarray, likeness: float) -> np.ndarray:
    """Whether the likelihood of the true likeness peaks at ``likeness`` or above.

    Given both set sizes, the counts of larger, smaller and equal registers
    have a log-likelihood that is concave in the likeness, so the sign of its
    slope at ``likeness`` tells on which side the maximum lies.
    """
    above, below = (one > many).sum(1), (one < many).sum(1)
    equal = many.shape[1] - above - below
    u, v = size / (size + sizes), sizes / (size + sizes)
    fraction = (BASE - 1) / BASE
    x, y = np.maximum(u - v * likeness, 1e-9), np.maximum(v - u * likeness, 1e-9)
    p, q = -np.log1p(-x * fraction) / math.log(BASE), -np.log1p(-y * fraction) / math.log(BASE)
    dp, dq = (fraction / (1 - z * fraction) / math.log(BASE) for z in (x, y))
    slope = equal * (v * dp + u * dq) / np.maximum(1 - p - q, 1e-9) - above * v * dp / p - below * u * dq / q
    return (slope >= 0) & (np.minimum(size, sizes) >= likeness * np.maximum(size, sizes))


def forest(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Spanning forest of the links among ``n`` members.

    ``near(i, others)`` tells which of ``others`` link with ``i``.  A member
    is compared only with those that no earlier link has reached.
    """
    left, links = np.arange(n), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            found = near(i, left)
            links += [(i, j) for j in left[found]]
            queue += list(left[found])
            left = left[~found]
    return links


def block_pairs(rows: DataFrame, group: list[str], member: str, size: int = BLOCK) -> DataFrame:
    """Give each row the pairs of blocks of its group in which it takes part.

    Groups with one member are left out.  Adds ``a`` and ``b``, the blocks.
    """
    counts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")
    blocks = F.ceil(F.col("group_size") / size).cast("int")
    own = F.pmod(F.xxhash64(member), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (rows.join(counts, group).withColumn("blocks", blocks).withColumn("own", own).withColumn("other", other)
            .withColumn("a", F.least("own", "other")).withColumn("b", F.greatest("own", "other"))
            .drop("group_size", "blocks", "own", "other"))


def shingle_sets(docs: DataFrame, words: int, sketched: bool) -> DataFrame:
    """``digest`` and ``n_shingles`` of each text's set, with all columns but the text.

    Adds ``sketch`` if ``sketched``, else the ``members`` themselves, both as
    binary.  Texts without words have a null digest.
    """
    added = "sketch" if sketched else "members"
    kept = [c for c in docs.columns if c != "text"]

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            hashes, bounds = shingles(*word_hashes(part["text"]), words)
            sets = [np.unique(hashes[s:e]) for s, e in zip(bounds, bounds[1:])]
            full = [s for s in sets if len(s)]
            if sketched:
                starts = np.cumsum([0, *map(len, full)])[:-1]
                data = iter(registers(np.concatenate(full), starts) if full else ())
            else:
                data = iter(full)
            columns = [
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest() if len(s) else None for s in sets], pa.string()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([next(data).tobytes() if len(s) else None for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *columns], [*kept, "digest", "n_shingles", added])

    schema = docs.select(*kept).schema.add("digest", "string").add("n_shingles", "long").add(added, "binary")
    return docs.mapInArrow(make, schema)


def link_groups(rows: DataFrame, keys: list[str], judge: Callable[[dict[str, list]], list[tuple[int, int]]]) -> DataFrame:
    """``src`` and ``dst`` of the links that ``judge`` finds in each group of rows.

    Rows are dealt and sorted by ``keys`` and read as a stream, which costs
    far less than a call for each of very many small groups.  One group is
    held at a time.
    """
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, current, links = {n: [] for n in names}, None, []

        def settle() -> None:
            if len(group["digest"]) > 1:
                links.extend((group["digest"][a], group["digest"][b]) for a, b in judge(group))

        for batch in batches:
            columns = [batch[n].to_pylist() for n in names]
            marks = list(zip(*(batch[k].to_pylist() for k in keys)))
            at = 0
            while at < len(marks):
                end = bisect.bisect_right(marks, marks[at], at)
                if marks[at] != current:
                    settle()
                    group, current = {n: [] for n in names}, marks[at]
                for n, values in zip(names, columns):
                    group[n].extend(values[at:end])
                at = end
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.string()) for k in (0, 1)], ["src", "dst"])
            links.clear()
        settle()
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.string()) for k in (0, 1)], ["src", "dst"])

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "src string, dst string")


def loose_links(classes: DataFrame, likeness: float) -> DataFrame:
    """Links between classes whose registers make ``likeness`` plausible.

    The bar lies four standard errors below ``likeness``.
    """
    bar = likeness - 4 * math.sqrt(likeness * (1 - likeness) / (BANDS * ROWS))
    width = 2 * ROWS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        k, F.substring("sketch", k * width + 1, F.lit(width))))
    buckets = classes.select("digest", F.explode(bands).alias("bucket"))
    met = block_pairs(buckets, ["bucket"], "digest").join(classes.select("digest", "n_shingles", "sketch"), "digest")

    def judge(rows: dict[str, list]) -> list[tuple[int, int]]:
        sizes = np.array(rows["n_shingles"])
        sketches = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint16).reshape(len(sizes), -1)
        return forest(len(sizes), lambda i, js: likely(sketches[i], sizes[i], sketches[js], sizes[js], bar))

    return link_groups(met, ["bucket", "a", "b"], judge)


def exact_links(sets: DataFrame, at_least: tuple[int, int]) -> DataFrame:
    """Links between sets of one ``component`` with ``intersection / union >= at_least``."""
    top, bottom = at_least

    def compare(rows: dict[str, list]) -> list[tuple[int, int]]:
        parts = [np.frombuffer(x, dtype=np.uint64) for x in rows["members"]]
        sizes = np.array([len(p) for p in parts])
        starts = np.cumsum([0, *sizes])
        values, tokens = np.unique(np.concatenate(parts), return_inverse=True)
        mark = np.zeros(len(values), dtype=bool)
        kept = {"ids": np.arange(len(parts)), "tokens": tokens, "starts": starts[:-1]}

        def near(i: int, others: np.ndarray) -> np.ndarray:
            if len(others) < 0.7 * len(kept["ids"]):  # forget the tokens of those already reached
                kept["tokens"] = np.concatenate([tokens[starts[j] : starts[j + 1]] for j in others])
                kept["ids"], kept["starts"] = others, np.cumsum([0, *sizes[others]])[:-1]
            own = tokens[starts[i] : starts[i + 1]]
            mark[own] = True
            shared = np.add.reduceat(mark[kept["tokens"]], kept["starts"], dtype=np.int64)
            mark[own] = False
            shared = shared[np.searchsorted(kept["ids"], others)]
            return bottom * shared >= top * (sizes[i] + sizes[others] - shared)

        return forest(len(parts), near)

    return link_groups(block_pairs(sets, ["component"], "digest"), ["component", "a", "b"], compare)


def _row_key() -> list[Column]:
    """Columns that tell rows of ``doc_id`` and ``text_key`` apart, null ids too; smaller ids come first."""
    return [F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), F.col("text_key")]


def grouped_rows(docs: DataFrame, words: int, at_least: tuple[int, int]) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``first_row`` for each row.

    ``first_row`` is the smallest row key of the component, null for texts
    without shingles.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    rows = cut_lineage(shingle_sets(texts, words, sketched=True))
    classes = rows.filter("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key"), F.min(F.struct(*_row_key())).alias("first_row"),
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    classes = cut_lineage(classes)
    groups = connected_components(loose_links(classes, at_least[0] / at_least[1])).withColumnRenamed("node", "digest")
    wanted = groups.join(classes.select("digest", "text_key"), "digest")
    again = texts.join(wanted.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
    sets = shingle_sets(again.select("text"), words, sketched=False)
    found = connected_components(exact_links(sets.join(groups, "digest"), at_least)).withColumnRenamed("node", "digest")
    named = classes.select("digest", "first_id", "first_row").join(found, "digest", "left").withColumn(
        "component", F.coalesce("component", "digest"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"), F.min("first_row").alias("first_row"))
    named = named.drop("first_row").join(names, "component").select("digest", "component_id", "first_row")
    return rows.select("doc_id", "text_key", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "first_row")


def near_duplicates(docs: DataFrame, words: int = 5, at_least: tuple[int, int] = (4, 5)) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Texts are linked if their sets of ``words``-word shingles have a Jaccard
    similarity of ``at_least`` (a fraction) or more; a component is what
    links reach, named by its smallest ``doc_id``, which is the one kept.
    A text with fewer words is one shingle.  Null, empty and blank texts have
    no shingles and are kept, each on its own.  Of several rows with the kept
    id all stay; a component without any id has a null name and is kept.
    """
    return grouped_rows(docs, words, at_least).select("doc_id", "n_shingles", "component_id").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, at_least: tuple[int, int] = (4, 5)) -> DataFrame:
    """Exactly one row of each group of near duplicates, and all rows without words.

    The row with the smallest id stays.  Rows are told apart by id and text,
    so an id that occurs with another text doesn't drop that too.
    """
    rows = grouped_rows(docs, words, at_least).filter("first_row is not null")
    keys = ["no_id", "id", "text_key"]
    spare = rows.select(F.struct(*_row_key()).alias("row"), "first_row").filter("row != first_row").select("row.*").distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", F.xxhash64("text").alias("text_key"),
                        F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("has_words"))
    left = keyed.select("doc", "has_words", *_row_key()).join(spare, keys, "left_anti")
    # Repeated rows share their key; each row without words gets its own.
    own = F.when(~F.col("has_words"), F.monotonically_increasing_id())
    return left.withColumn("own", own).dropDuplicates([*keys, "own"]).select("doc.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree to 85 % or more."""
    return near_duplicates(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), words=3, at_least=(17, 20))
