"""Toxicity scores from a factorization machine over hashed terms.

A linear weight for each term finds insults; a short vector for each term
adds a weight to every pair, so that two terms can matter together where
neither does alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import PUNCTUATION, slices, word_hashes
from cairn.sources.tables import read_table

BITS, FACTORS = 20, 4
#: Labelled texts that a fit reads at most.
SAMPLE = 16_000
#: Standard errors above chance from which a term takes part by itself.
EVIDENCE = 4.5
#: Standard errors from which a term takes part for what it changes beside others.
PAIR_EVIDENCE = 3.0


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed id of each distinct term of each text."""
    hashes, bounds = word_hashes(column, PUNCTUATION, latin=True)
    owner = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(bounds))
    pairs = np.unique(owner << np.uint64(BITS) | hashes >> np.uint64(64 - BITS))
    return (pairs >> np.uint64(BITS)).astype(np.int64), (pairs & np.uint64((1 << BITS) - 1)).astype(np.int64)


@dataclass
class Machine:
    """Bias, a weight and ``FACTORS`` loadings for each known term."""

    bias: float
    ids: np.ndarray
    weights: np.ndarray
    loadings: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        owner, ids = terms(column)
        place = np.searchsorted(self.ids, ids)
        known = place < len(self.ids)
        known[known] = self.ids[place[known]] == ids[known]
        return _sigmoid(_margins(self, owner[known], place[known], len(column))[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _margins(m: Machine, owner: np.ndarray, place: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    total = m.bias + np.bincount(owner, m.weights[place], n)
    sums = np.empty((n, m.loadings.shape[1]))
    for f in range(m.loadings.shape[1]):
        v = m.loadings[place, f]
        sums[:, f] = np.bincount(owner, v, n)
        total += (sums[:, f] ** 2 - np.bincount(owner, v * v, n)) / 2
    return total, sums


def fit(owner: np.ndarray, ids: np.ndarray, labels: np.ndarray, evidence: float = EVIDENCE,
        pair_evidence: float = PAIR_EVIDENCE) -> Machine:
    """Choose terms in two steps and fit a machine to them.

    ``owner`` and ``ids`` list the distinct terms of each text by text number.
    First come terms that labelled texts have ``evidence`` standard errors more
    often than chance.  A first machine of these is wrong where another word
    makes an insult harmless or a harmless word an insult; terms whose texts it
    misjudges to one side by ``pair_evidence`` standard errors join them.  The
    many rare words of long texts would only add noise.  With one class only,
    the scores say so for every text.
    """
    known, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    share = labels.mean() if len(labels) else 0.0
    expected = share * counts
    excess = np.bincount(place, labels[owner], len(known)) - expected
    keep = excess > evidence * np.sqrt(expected * (1 - share))
    first = _descend(owner, place, labels, known, keep)
    own = keep[place]
    judged = _sigmoid(_margins(first, owner[own], (np.cumsum(keep) - 1)[place[own]], len(labels))[0])
    missed = np.bincount(place, (labels - judged)[owner], len(known))
    spread = np.bincount(place, (judged * (1 - judged))[owner], len(known))
    # One more text's worth of spread keeps words of a few odd texts out.
    more = np.abs(missed) > pair_evidence * np.sqrt(spread + 1)
    return _descend(owner, place, labels, known, keep | more) if (more & ~keep).any() else first


def _descend(owner: np.ndarray, place: np.ndarray, labels: np.ndarray, known: np.ndarray, keep: np.ndarray,
             epochs: int = 30, batch: int = 128, rate: float = 0.3, decay: float = 1e-3, seed: int = 1) -> Machine:
    """Fit the terms marked in ``keep`` by AdaGrad on mini-batches."""
    rng = np.random.default_rng(seed)
    number = np.cumsum(keep) - 1
    used = keep[place]
    owner, place, known = owner[used], number[place[used]], known[keep]
    n, size = len(labels), len(known)
    share = (labels.sum() + 0.5) / (n + 1)
    m = Machine(float(np.log(share / (1 - share))), known, np.zeros(size), rng.normal(0, 0.05, (size, FACTORS)))
    starts = np.searchsorted(owner, np.arange(n + 1))
    seen_w, seen_v, seen_b = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2), 1e-2
    for _ in range(epochs):
        order = rng.permutation(n)
        for at in range(0, n, batch):
            docs = order[at : at + batch]
            rows = np.concatenate([np.arange(starts[d], starts[d + 1]) for d in docs])
            own = np.repeat(np.arange(len(docs)), starts[docs + 1] - starts[docs])
            terms_here, at_term = np.unique(place[rows], return_inverse=True)
            margin, sums = _margins(m, own, place[rows], len(docs))
            error = _sigmoid(margin) - labels[docs]
            g = np.bincount(at_term, error[own], len(terms_here)) + decay * m.weights[terms_here]
            seen_w[terms_here] += g * g
            step = rate / np.sqrt(seen_w[terms_here])
            m.weights[terms_here] -= step * g
            for f in range(FACTORS):
                v = m.loadings[terms_here, f]
                g = np.bincount(at_term, error[own] * (sums[own, f] - v[at_term]), len(terms_here))
                g += decay * v
                seen_v[terms_here, f] += g * g
                m.loadings[terms_here, f] = v - rate / 2 * g / np.sqrt(seen_v[terms_here, f])
            g = error.mean()
            seen_b += g * g
            m.bias -= rate * g / np.sqrt(seen_b)
    return m


def held_out(doc_id: str = "doc_id"):
    """One row in five, by checksum of the id, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE) -> Machine:
    """Fit a machine on up to ``sample`` labelled texts that are not held out.

    Labels that are null or name no text are ignored; of repeated labels the
    largest counts.  The sample is the same on every run.
    """
    chosen = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(
        F.max(label).cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            owner, ids = terms(part["text"])
            cuts = np.searchsorted(owner, np.arange(part.num_rows + 1))
            packed = [ids[s:e].astype(np.int32).tobytes() for s, e in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["label"], pa.array(packed, pa.binary())],
                                             ["doc_id", "label", "terms"])

    # At most ``sample`` ids are broadcast, and as many rows of term ids come back.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(
        extract, "doc_id long, label double, terms binary").toPandas().sort_values(["doc_id", "terms"])
    lists = [np.frombuffer(t, dtype=np.int32) for t in rows["terms"]]
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists]).astype(np.int64)
    ids = np.concatenate(lists).astype(np.int64) if lists else np.zeros(0, np.int64)
    return fit(owner, ids, (rows["label"].to_numpy() > 0).astype(float))


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row.

    Null and empty texts get the score of a text without known terms.
    """
    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        table = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [machine.score(p["text"]) for p in slices(table, "text")]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return docs.withColumn("score", rate("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    machine = learn(docs, read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]))
    return score(docs, machine).select("doc_id", held_out().alias("held_out"), "score", "predicted")
