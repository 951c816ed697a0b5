"""Language of words and texts from a linear-chain conditional random field.

Every word is a position of the chain and every learned language a state.
Affixes, letter n-grams and a lexicon of frequent words vote for states,
learned transitions tie neighbours together, and forward-backward gives each
word's probability of each language, so that mixed texts are told apart word
by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.toxicity import held_out
from cairn.llm.words import mix, odd_multipliers
from cairn.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
BITS = 17
#: Texts of each language that a fit reads, about, and words taken from each.
SAMPLE, SEGMENT = 1_500, 40
_MEMO = 300_000
_FACTORS = odd_multipliers(8, 17)


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word number and hashed id of each feature of each (lower-case) word.

    Two and three letters anywhere, the first and last three and four, which
    the word's borders mark, and the whole word.
    """
    points = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words])
    owner = np.repeat(np.arange(len(words)), lengths)
    first = np.cumsum(lengths) - lengths
    padded = np.concatenate([points, np.zeros(5, np.uint64)])
    owners, ids = [], []
    gram = points.copy()
    for n in range(2, 6):
        gram = gram * _FACTORS[0] + padded[n - 1 : n - 1 + len(points)]
        at = np.flatnonzero(owner[: len(points) - n + 1] == owner[n - 1 :]) if len(points) >= n else np.zeros(0, int)
        if n > 3:  # longer ones count as affixes only
            at = at[(points[at] == 2) | (points[at + n - 1] == 3)]
        owners.append(owner[at])
        ids.append(mix(gram[at] + _FACTORS[n]))
    whole = np.add.reduceat(mix(points + (np.arange(len(points)) - first[owner]).astype(np.uint64) * _FACTORS[1]), first)
    owners.append(np.arange(len(words)))
    ids.append(mix(whole))
    return np.concatenate(owners), (np.concatenate(ids) >> np.uint64(64 - BITS)).astype(np.int64)


def forward_backward(emit: np.ndarray, begins: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the states at each position, and expected transitions.

    ``emit`` (positions x states) and ``moves`` (states x states) hold log
    potentials; ``begins`` marks positions that start a new text.  All texts
    form one sequence, cut into equal blocks.  Products of the blocks' matrices
    are taken side by side and give each block its incoming messages, so a very
    long text costs as many steps as many short ones, with the exact result.
    """
    n, k = emit.shape
    steps = max(1, int(np.sqrt(n) / 4))
    blocks = -(-n // steps)
    psi = np.ones((blocks * steps, k))
    psi[:n] = np.exp(emit - emit.max(1, keepdims=True))
    fresh = np.ones(blocks * steps, dtype=bool)
    fresh[:n] = begins
    psi, fresh = psi.reshape(blocks, steps, k), fresh.reshape(blocks, steps)
    change = np.exp(moves - moves.max())
    step = lambda t: np.where(fresh[:, t, None, None], 1.0, change) * psi[:, t, None, :]
    product = np.broadcast_to(np.eye(k), (blocks, k, k))
    for t in range(steps):
        product = product @ step(t)
        product = product / product.max((1, 2), keepdims=True)
    inward, outward = np.ones((blocks, k)), np.ones((blocks, k))
    for b in range(1, blocks):
        v = inward[b - 1] @ product[b - 1]
        inward[b] = v / v.max()
    for b in range(blocks - 2, -1, -1):
        v = product[b + 1] @ outward[b + 1]
        outward[b] = v / v.max()
    alpha, beta = np.empty_like(psi), np.empty_like(psi)
    before = inward
    for t in range(steps):
        before = np.where(fresh[:, t, None], before.sum(1, keepdims=True), before @ change) * psi[:, t]
        before = before / before.max(1, keepdims=True)
        alpha[:, t] = before
    after = outward
    for t in range(steps - 1, -1, -1):
        beta[:, t] = after
        after = psi[:, t] * after
        after = np.where(fresh[:, t, None], after.sum(1, keepdims=True), after @ change.T)
        after = after / after.max(1, keepdims=True)
    alpha, beta, psi = (x.reshape(-1, k)[:n] for x in (alpha, beta, psi))
    chance = alpha * beta
    chance /= chance.sum(1, keepdims=True)
    inner = np.flatnonzero(~begins[1:]) + 1
    left, right = alpha[inner - 1], psi[inner] * beta[inner]
    scale = np.einsum("ni,ij,nj->n", left, change, right, optimize=True)
    return chance, change * ((left / scale[:, None]).T @ right)


@dataclass
class Chain:
    """Learned languages, feature weights for each, and transitions."""

    langs: list[str]
    weights: np.ndarray
    moves: np.ndarray
    memo: dict = field(default_factory=dict, repr=False)
    rows: list = field(default_factory=list, repr=False)

    def emissions(self, words: list[str]) -> np.ndarray:
        """Votes of each word; those of words seen before are remembered, up to a limit."""
        memo = self.memo
        new = [w for w in {*words} if w not in memo]
        if len(memo) + len(new) > _MEMO:
            memo.clear()
            self.rows.clear()
            new = [*{*words}]
        if new:
            owner, ids = features(new)
            votes = np.stack([np.bincount(owner, w[ids], len(new)) for w in self.weights], 1)
            base = sum(map(len, self.rows))
            memo.update(zip(new, range(base, base + len(new))))
            self.rows[:] = [np.concatenate([*self.rows, votes])]
        return self.rows[0][np.fromiter(map(memo.__getitem__, words), np.int64, len(words))]

    def label(self, texts: list[str | None]) -> tuple[list[list[str]], list[np.ndarray]]:
        """Words of each text, and their probabilities by language."""
        split = [WORD.findall((t or "").lower()) for t in texts]
        words = [w for ws in split for w in ws]
        if not words or not self.langs:
            return split, [np.zeros((len(ws), len(self.langs))) for ws in split]
        cuts = np.cumsum([0, *map(len, split)])
        begins = np.zeros(len(words) + 1, dtype=bool)
        begins[cuts] = True
        chance, _ = forward_backward(self.emissions(words), begins[:-1], self.moves)
        return split, [chance[s:e] for s, e in zip(cuts, cuts[1:])]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language with the largest mean probability over a text's words."""
        langs, scores = [], []
        for words, chance in zip(*self.label(texts)):
            if not len(chance) or not self.langs or not any(c.isalpha() for w in words for c in w):
                langs.append("und")
                scores.append(0.0)
                continue
            mean = chance.mean(0)
            langs.append(self.langs[int(mean.argmax())])
            scores.append(float(min(1.0, mean.max())))
        return langs, scores


def fit(segments: list[tuple[str, list[str]]], epochs: int = 40, rate: float = 0.3, seed: int = 1) -> Chain:
    """Fit on word runs of known language, strung together in random order.

    The joints between runs are what the transitions learn code switches from.
    """
    langs = sorted({lang for lang, _ in segments})
    order = np.random.default_rng(seed).permutation(len(segments))
    words = [w for i in order for w in segments[i][1]]
    truth = np.repeat([langs.index(segments[i][0]) for i in order], [len(segments[i][1]) for i in order])
    k = len(langs)
    chain = Chain(langs, np.zeros((k, 1 << BITS)), np.zeros((k, k)))
    if k < 2 or not words:
        return chain
    distinct, place = np.unique(np.array(words, dtype=object), return_inverse=True)
    owner, ids = features(list(distinct))
    known, ids = np.unique(ids, return_inverse=True)
    weights, seen = np.zeros((k, len(known))), np.full((k, len(known)), 1e-8)
    moved, seen_moves = np.zeros((k, k)), np.full((k, k), 1e-8)
    np.add.at(moved, (truth[:-1], truth[1:]), 1)
    begins = np.zeros(len(words), dtype=bool)
    begins[0] = True
    wanted = np.eye(k)[truth]
    for _ in range(epochs):
        votes = np.stack([np.bincount(owner, w[ids], len(distinct)) for w in weights], 1)
        chance, moves = forward_backward(votes[place], begins, chain.moves)
        error = wanted - chance
        for s in range(k):
            by_word = np.bincount(place, error[:, s], len(distinct))
            g = np.bincount(ids, by_word[owner], len(known)) - 0.5 * weights[s]
            seen[s] += g * g
            weights[s] += rate * g / np.sqrt(seen[s])
        g = moved - moves - 0.5 * chain.moves
        seen_moves += g * g
        chain.moves = chain.moves + rate * g / np.sqrt(seen_moves)
    chain.weights[:, known] = weights
    return chain


def learn(docs: DataFrame, sample: int = SAMPLE, segment: int = SEGMENT) -> Chain:
    """Fit on about ``sample`` texts of each language, ``segment`` words from each.

    Texts are chosen by a hash of their id, the place of the words by one of
    the text.  Held-out rows and those with null ``lang`` or text are ignored.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))  # one row for each language
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.join(F.broadcast(sizes), "lang").filter(part * F.col("n") < sample).select("doc_id", "lang", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = []
            for text in batch["text"]:
                words = WORD.findall(text.as_py().lower())
                at = hash(len(text.as_py())) * 7919 % max(1, len(words) - segment + 1)
                runs.append(" ".join(words[at : at + segment]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], pa.array(runs, pa.string())],
                                             ["doc_id", "lang", "words"])

    rows = chosen.mapInArrow(cut, "doc_id long, lang string, words string").toPandas().sort_values(["doc_id", "lang", "words"])
    return fit([(lang, words.split()) for lang, words in zip(rows["lang"], rows["words"]) if words])


def identify(docs: DataFrame, chain: Chain) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row.

    Texts that are null or have no letter, and all texts if no language was
    learned, are ``und`` with score 0.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def find(texts: pa.Array) -> pa.Array:
        langs, scores, at = [], [], 0
        ends = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)), dtype=np.int64)
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + (2 << 20))))
            found = chain.predict(texts[at:to].to_pylist())
            langs, scores, at = langs + found[0], scores + found[1], to
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return docs.withColumn("found", find("text")).withColumn("lang_pred", F.col("found.lang")).withColumn(
        "score", F.col("found.score")).drop("found")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the texts that are not held out."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang"])
    return identify(docs.select("doc_id", "text"), learn(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
