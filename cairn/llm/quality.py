"""Quality rules: boosted trees over statistics of each document.

A few plain rules turn away texts that are too short or mostly repetition.
The rest is judged by gradient-boosted trees over counts of words, symbols,
capitals and repeated lines, learned from labelled texts.  On features where
more can only be worse (symbols, repeated lines, repeated words) the trees
are held to a falling score.  A fitted model is a handful of flat arrays, so
a task scores all texts of a batch together.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cairn.llm.toxicity import held_out
from cairn.llm.words import SPACE, slices
from cairn.sources.tables import read_table

#: Labelled texts that a fit reads at most.
SAMPLE = 16_000
#: Texts with fewer words, or a larger percentage of repeated ones, fail.
LEAST_WORDS, MOST_REPEATED = 50, 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Each feature with its direction: -1 lets the score only fall as it rises.
FEATURES = {
    "words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1,
    "distinct_words": 0, "capitals": 0, "digits": 0, "marks_per_word": 0, "words_per_line": 0,
}


def _bytes(characters: bytes) -> np.ndarray:
    chosen = np.zeros(256, dtype=bool)
    chosen[list(characters)] = True
    return chosen


_SPACE, _SYMBOLS = _bytes(SPACE), _bytes(b"#*$%&|<>")
_CAPITALS, _DIGITS = _bytes(bytes(range(65, 91))), _bytes(bytes(range(48, 58)))
_MARKS = _bytes(bytes(c for c in range(33, 128) if not chr(c).isalnum()))
_LETTERS = _bytes(bytes(c for c in range(128) if chr(c).isalpha()))
_FOLLOWING = _bytes(bytes(range(0x80, 0xC0)))


def repeated_words(words: np.ndarray, size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found twice or more."""
    if len(words) <= size:
        return 0
    keys, base = words[: len(words) - size + 1], int(words.max()) + 1
    for k in range(1, size):  # number the windows of k + 1 words
        keys = np.unique(keys * base + words[k : len(words) - size + 1 + k], return_inverse=True)[1]
    twice = np.flatnonzero(np.bincount(keys)[keys] > 1)
    inside = np.zeros(len(words), dtype=bool)
    for k in range(size):
        inside[twice + k] = True
    return int(inside.sum())


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """``COUNTS`` and ``FEATURES`` of one text; null counts as empty."""
    raw = (text or "").encode()
    words = raw.split()
    numbers = defaultdict(itertools.count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    found = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n, letters = max(1, len(words)), max(1, found[_LETTERS].sum())
    chars = int(found.sum() - found[_FOLLOWING].sum() - found[_SPACE].sum())
    symbols, copies, again = int(found[_SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(ids)
    return [len(words), chars, symbols, copies, again], [
        np.log1p(len(words)), chars / n, symbols / n, copies / max(1, len(lines)), again / n, len(numbers) / n,
        found[_CAPITALS].sum() / letters, found[_DIGITS].sum() / max(1, chars), found[_MARKS].sum() / n,
        len(words) / max(1, len(lines))]


@dataclass
class Trees:
    """Nodes of all trees in flat arrays.

    A row goes from node ``i`` to ``below[i]``, or to the next one if its
    ``feature[i]`` exceeds ``border[i]``.  Leaves lead to themselves.
    """

    prior: float
    roots: np.ndarray
    feature: np.ndarray
    border: np.ndarray
    below: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        own = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = self.below[at] + (rows[own, self.feature[at]] > self.border[at])
        return 1 / (1 + np.exp(-(self.prior + self.value[at].sum(axis=1))))


def fit(rows: np.ndarray, labels: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3,
        rate: float = 0.2, bins: int = 64, least: float = 2.0, ridge: float = 1.0) -> Trees:
    """Boost ``trees`` on the log loss, each step by first and second derivatives.

    Borders are quantiles of each feature.  ``directions`` holds 1, -1 or 0 per
    feature: a split on a directed feature must order its two sides, and each
    side is then confined to its half of the values between them, so deeper
    splits cannot undo that order.  ``least`` is the smallest sum of second
    derivatives on a side.  With one class only, every score is its share.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    prior = float(np.log(share / (1 - share)))
    borders = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(rows) else np.zeros(0)
               for f in range(len(directions))]
    binned = [np.searchsorted(b, rows[:, f], side="left") for f, b in enumerate(borders)]
    margin, nodes, roots = np.full(len(rows), prior), [], []

    def leaf(gradient: float, weight: float, low: float, high: float) -> float:
        return min(max(-gradient / (weight + ridge), low), high)

    def grow(at: int, here: np.ndarray, low: float, high: float, levels: int) -> None:
        g, h = gradients[here], weights[here]
        total_g, total_h = g.sum(), h.sum()
        own = leaf(total_g, total_h, low, high)
        best = (1e-9, None)
        for f, direction in enumerate(directions if levels else []):
            size = len(borders[f]) + 1
            left_g = np.cumsum(np.bincount(binned[f][here], g, size))[:-1]
            left_h = np.cumsum(np.bincount(binned[f][here], h, size))[:-1]
            right_g, right_h = total_g - left_g, total_h - left_h
            left = np.clip(-left_g / (left_h + ridge), low, high)
            right = np.clip(-right_g / (right_h + ridge), low, high)
            gain = -(left_g * left + (left_h + ridge) * left**2 / 2) - (right_g * right + (right_h + ridge) * right**2 / 2)
            gain += total_g * own + (total_h + ridge) * own**2 / 2
            gain[(left_h < least) | (right_h < least) | (direction * (right - left) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (f, k, left[k], right[k]))
        if best[1] is None:
            nodes[at] = (0, np.inf, at, rate * own)
            margin[here] += rate * own
            return
        f, k, left, right = best[1]
        below = len(nodes)
        nodes[at] = (f, borders[f][k], below, 0.0)
        nodes.extend([None, None])
        middle, side = (left + right) / 2, binned[f][here] > k
        rising, falling = directions[f] > 0, directions[f] < 0
        grow(below, here[~side], middle if falling else low, middle if rising else high, levels - 1)
        grow(below + 1, here[side], middle if rising else low, middle if falling else high, levels - 1)

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        gradients, weights = chance - labels, chance * (1 - chance)
        roots.append(len(nodes))
        nodes.append(None)
        grow(roots[-1], np.arange(len(rows)), -np.inf, np.inf, depth)
    feature, border, below, value = map(np.array, zip(*nodes))
    return Trees(prior, np.array(roots), feature, border, below, value, depth)


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> Trees:
    """Fit trees on up to ``sample`` labelled texts that are not held out.

    Labels that are null or name no text are ignored; of repeated labels the
    smallest counts.  The sample is the same on every run.
    """
    chosen = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(
        F.min(label).cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t.as_py())[1] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(rows, pa.list_(pa.float64()))], ["label", "features"])

    # At most ``sample`` ids are broadcast, and as many rows of ten numbers come back.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text").mapInArrow(
        extract, "label double, features array<double>").toPandas()
    features = np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    order = np.lexsort((*features.T, rows["label"]))  # the same trees however the rows arrive
    return fit(features[order], (rows["label"].to_numpy()[order] > 0).astype(float), list(FEATURES.values()))


def rate(docs: DataFrame, trees: Trees) -> DataFrame:
    """Add ``COUNTS``, ``score``, ``base_failed`` and ``kept`` to every row.

    ``score`` is the chance of a good text; ``kept`` needs one half and no
    failed rule.  Words are parted by ASCII white space.  Null and empty texts
    have no words and fail.  Columns of these names are replaced.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            counts, features = zip(*(statistics(t.as_py()) for t in part["text"]))
            columns = [pa.array(c, pa.int64()) for c in zip(*counts)] + [pa.array(trees.score(np.array(features)))]
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *COUNTS, "score"])

    docs = docs.drop(*COUNTS, "score", "base_failed", "kept")
    new = [StructField(c, LongType()) for c in COUNTS] + [StructField("score", DoubleType())]
    rated = docs.mapInArrow(add, StructType([*docs.schema, *new]))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return rated.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= 0.5))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document, learned from four fifths of the labels."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    trees = learn(docs, read_table(spark, sf_dir, "labels", ["doc_id", "quality"]))
    return rate(docs, trees).select("doc_id", *COUNTS, "base_failed", "kept", "score")
