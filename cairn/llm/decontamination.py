"""Find benchmark passages in documents, edited copies included.

Three words that a test item shares with a document are a seed; one word may
stand before the last of them, in either text.  Passages meet items by rare
seeds: an item's commonest ones, those that most other items have too, are left
out as long as every copy keeps enough others.  Smith-Waterman then aligns the
pairs; it tolerates replaced, added and missing words.

An aligned copy with M equal words and C errors has at least M - C - 2 seeds.
If words were only replaced or left out, a score of one half makes this a
third of the item's length less two, so even every third word may differ.
That many seeds, less those that a pair must share, can be left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.columns import set_aside
from cairn.llm.words import PUNCTUATION, mix, odd_multipliers, slices, word_hashes
from cairn.session import cut_lineage
from cairn.sources.tables import read_table

#: Places of a seed's words, counted from its first.
SHAPES = ((0, 1, 2), (0, 1, 3))
#: Items of fewer words can't be told from chance.
LEAST_WORDS = 4
#: Items from this length on share two seeds with each copy, shorter ones one.
TWO_SEEDS_FROM = 12
#: Share of an item's best possible alignment from which a text is contaminated.
THRESHOLD = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
#: The filter that every task gets has 2 to this power bits at most (32 MB).
MOST_FILTER_BITS = 28
#: Passages of more words are cut into parts that overlap by two item lengths.
PASSAGE = 1024
#: Words of all texts that are aligned side by side, padding included.
CELLS = 1 << 18


def align(items: list[np.ndarray], texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman for each pair: share of the item's best score, and where it ends.

    Pairs are aligned side by side, one item word at a time.
    """
    n, width = len(items), max(map(len, texts), default=0)
    item = np.zeros((n, max(map(len, items), default=0)), np.uint32)
    text = np.zeros((n, width), np.uint32)
    for i in range(n):
        item[i, : len(items[i])], text[i, : len(texts[i])] = items[i], texts[i]
    lengths = np.array([len(x) for x in items])
    slope = np.arange(width, dtype=np.int32) * -GAP
    above, best, end = np.zeros((n, width + 1), np.int32), np.zeros(n, np.int32), np.zeros(n, np.int64)
    for k in range(item.shape[1]):
        step = np.where((text == item[:, k, None]) & (text != 0), MATCH, MISMATCH)
        row = np.maximum(np.maximum(above[:, :-1] + step, above[:, 1:] + GAP), 0)
        row = np.maximum.accumulate(row + slope, axis=1) - slope
        row[lengths <= k] = 0
        top = row.argmax(1)
        value = row[np.arange(n), top]
        end = np.where(value > best, top, end)
        best = np.maximum(best, value)
        above[:, 1:] = row
    return best / np.maximum(1, MATCH * lengths), end


def align_all(items: list[np.ndarray], texts: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """``align`` in groups of bounded size; 0 for pairs that can't reach ``threshold``.

    A score needs at least that share of the item's words in the text.
    """
    score, end = np.zeros(len(items)), np.zeros(len(items), np.int64)
    able = [i for i, (x, y) in enumerate(zip(items, texts)) if np.isin(x, y).sum() >= threshold * len(x)]
    able.sort(key=lambda i: len(texts[i]), reverse=True)
    while able:
        n = max(1, CELLS // max(1, len(texts[able[0]])))
        group, able = able[:n], able[n:]
        score[group], end[group] = align([items[i] for i in group], [texts[i] for i in group])
    return score, end


def _seeds(column: pa.Array) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Word hashes of each text, and its seeds of each shape by first word."""
    words, bounds = word_hashes(column, PUNCTUATION, latin=True)
    padded = np.concatenate([words, np.zeros(SHAPES[-1][-1], np.uint64)])
    factors = odd_multipliers(len(SHAPES[0]), 11)
    grams = [mix(sum(padded[k : k + len(words)] * f for k, f in zip(shape, factors))) for shape in SHAPES]
    for s, e in zip(bounds, bounds[1:]):
        yield words[s:e], [g[s : max(s, e - shape[-1])] for g, shape in zip(grams, SHAPES)]


def _pack(words: np.ndarray) -> bytes:
    """Half of each hash, which is enough to compare two passages."""
    return (words >> np.uint64(32)).astype(np.uint32).tobytes()


def item_seeds(items: DataFrame) -> DataFrame:
    """``item_id``, ``item`` (its words' hashes) and ``seeds`` of each test item."""
    def read(batches):
        for part in (p for b in batches for p in slices(b, "text")):
            found = list(_seeds(part["text"]))
            seeds = [np.concatenate(g).view(np.int64) if len(w) >= LEAST_WORDS else [] for w, g in found]
            yield pa.RecordBatch.from_arrays([
                part["item_id"], pa.array([_pack(w) for w, _ in found], pa.binary()),
                pa.array(seeds, pa.list_(pa.int64()))], ["item_id", "item", "seeds"])

    return items.select("item_id", "text").mapInArrow(read, "item_id long, item binary, seeds array<long>")


def seed_filter(tests: DataFrame) -> np.ndarray:
    """Packed bits, about 16 for each seed of the items; a seed's bit is set."""
    total = tests.agg(F.sum(F.size("seeds"))).first()[0] or 0
    bits = min(MOST_FILTER_BITS, max(10, (16 * total).bit_length()))
    seen = np.zeros(1 << bits, dtype=bool)
    places = tests.select(F.explode("seeds").alias("seed")).select(
        F.shiftrightunsigned("seed", 64 - bits).alias("bit")).distinct()  # at most 2 ** bits
    seen[places.toPandas()["bit"].to_numpy(dtype=np.int64)] = True
    return np.packbits(seen)


def rare_seeds(tests: DataFrame, threshold: float) -> DataFrame:
    """``item_id``, ``needed``, ``seed`` and ``times`` of the seeds to search for.

    Seeds of one item only always stay: they give at most one pair for each
    place in the texts.  Of the others the commonest go, but never so many
    that a copy could share fewer than ``needed``.
    """
    length = F.length("item") / 4
    needed = F.when(length >= TWO_SEEDS_FROM, 2).otherwise(1)
    # An item's repeated seeds count each, as they do in a copy.
    listed = cut_lineage(tests.select(
        "item_id", needed.alias("needed"), F.floor(length * (4 * threshold - 1) / 3 - 2 - needed).alias("spare"),
        F.explode("seeds").alias("seed")).groupBy("item_id", "needed", "spare", "seed").agg(F.count("*").alias("times")))
    common = listed.groupBy("seed").agg(F.count_distinct("item_id").alias("items"))
    order = Window.partitionBy("item_id", "needed", "spare").orderBy(F.desc("items"), "seed")
    upto = F.sum("times").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return listed.join(common, "seed").withColumn("upto", upto).filter(
        "items = 1 or upto > spare").select("item_id", "needed", "seed", "times")


def passages(docs: DataFrame, seen: np.ndarray, reach: int) -> DataFrame:
    """Parts of texts within ``reach`` words of a seed that passes the filter ``seen``.

    Long parts are cut where they overlap by ``2 * reach`` words.  Returns
    ``doc_id``, ``text_key``, ``start`` (a word number), ``words`` and ``seeds``.
    """
    shift, step = np.uint64(62 - len(seen).bit_length()), PASSAGE + 2 * reach

    def known(grams: np.ndarray) -> np.ndarray:
        bit = grams >> shift
        return np.flatnonzero(seen[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8) & 1)

    def search(batches):
        for part in (p for b in batches for p in slices(b, "text")):
            rows = []
            for doc_id, key, (words, grams) in zip(part["doc_id"], part["text_key"], _seeds(part["text"])):
                hits = [known(g) for g in grams]
                at = np.unique(np.concatenate(hits))
                if not len(at):
                    continue
                for run in np.split(at, np.flatnonzero(np.diff(at) > 2 * reach) + 1):
                    first, last = max(0, int(run[0]) - reach), int(run[-1]) + SHAPES[-1][-1] + 1 + reach
                    for start in range(first, max(first + 1, last - 2 * reach), step):
                        end = min(last, start + step + 2 * reach)
                        own = np.concatenate([g[h[slice(*np.searchsorted(h, (start, end)))]] for g, h in zip(grams, hits)])
                        if len(own):
                            rows.append((doc_id.as_py(), key.as_py(), start, _pack(words[start:end]),
                                         np.unique(own).view(np.int64)))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "text_key", "start", "words", "seeds"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        search, "doc_id long, text_key long, start long, words binary, seeds array<long>")


def find_contamination(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row for each document and test item that it holds a copy of.

    Returns ``doc_id``, ``text_key``, ``item_id``, ``score`` (0 to 1) and
    ``end_word``, where the best alignment ends.  Null and empty texts hold
    nothing, and items of fewer than four words can't be told from chance and
    are not searched.  Repeated rows are reported once.  Only a copy that
    scores less than two thirds because of words put in between, or one of an
    item of less than nine words, can lack seeds.
    """
    tests = cut_lineage(item_seeds(items))
    reach = tests.agg(F.max(F.length("item"))).first()[0] or 0
    found = cut_lineage(passages(docs, seed_filter(tests), reach // 4))
    listed = rare_seeds(tests, threshold)
    pairs = found.select("doc_id", "text_key", "start", F.explode("seeds").alias("seed")).join(listed, "seed").groupBy(
        "doc_id", "text_key", "start", "item_id", "needed").agg(F.sum("times").alias("shared")).filter(
        "shared >= needed").select("doc_id", "text_key", "start", "item_id").distinct()
    meet = pairs.join(found.select("text_key", "start", "words").dropDuplicates(["text_key", "start"]), ["text_key", "start"])
    meet = meet.join(tests.select("item_id", "item").dropDuplicates(["item_id", "item"]), "item_id")

    def judge(batches):
        for batch in batches:
            unpack = lambda name: [np.frombuffer(x.as_py(), np.uint32) for x in batch[name]]
            score, end = align_all(unpack("item"), unpack("words"), threshold)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["text_key"], batch["item_id"], pa.array(score, pa.float64()),
                pa.array(end + np.asarray(batch["start"]), pa.int64())],
                ["doc_id", "text_key", "item_id", "score", "end_word"])

    scored = meet.select("doc_id", "text_key", "item_id", "start", "words", "item").mapInArrow(
        judge, "doc_id long, text_key long, item_id long, score double, end_word long")
    return scored.filter(F.col("score") >= threshold).groupBy("doc_id", "text_key", "item_id").agg(
        F.max("score").alias("score"), F.max_by("end_word", F.struct("score", "end_word")).alias("end_word"))


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows that hold no copy of a test item."""
    found = find_contamination(docs, items, threshold).select(
        F.struct(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).alias("bad")).distinct()
    plain, restore = set_aside(docs, ["doc_id", "text"])
    return restore(plain.join(found, (F.xxhash64("text") == F.col("bad.key")) & F.col("doc_id").eqNullSafe(F.col("bad.id")),
                              "left_anti"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold passages of the ``benchmark`` table, with scores."""
    return find_contamination(read_table(spark, sf_dir, "documents", ["doc_id", "text"]),
                              read_table(spark, sf_dir, "benchmark", ["item_id", "text"])).drop("text_key")
