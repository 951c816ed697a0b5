"""Spelling variants: words one letter apart, grouped under the commonest form.

Words are arranged in a trie by length and then by how many letters they have
of each letter group.  One edit moves a word's counts by a surplus of one, a
deficit of one, or both, so a depth-first search that spends at most one of
each reaches every near word and skips the rest; the words it ends at are
compared letter by letter.  The top levels of the trie deal the words out to
tasks, and crowded branches are cut into blocks, so no task holds more than a
block of words however large the vocabulary is.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.session import cut_lineage

LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A form is at least this many times as frequent as its variant.
RATIO = 5

#: Letters whose codes are a multiple of this apart share a group.
GROUPS = 12
#: Groups whose counts choose the branch, beside the word's length.
_TOP = 2
#: Words of a branch that one task holds at a time, queries that meet them at once.
_BLOCK, _QUERIES = 1 << 16, 1 << 16
#: A node with this few words is searched no deeper.
_LEAF = 24
_FLUSH = 1 << 20

_letter = np.zeros(256, dtype=bool)
_letter[[*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]] = True
#: Bytes of Latin-1 text: A-Z become a-z, everything but letters a space.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if _letter[c] else 32 for c in range(256))


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` for every frequent word of all texts.

    Words are maximal runs of ASCII and Latin-1 letters; only A-Z count as a-z.
    Each task adds up its own texts first.
    """
    def rows(counts: Counter) -> Iterator[pa.RecordBatch]:
        words = [w for w in counts if len(w) >= least_letters]
        for at in range(0, len(words), 1 << 16):
            part = words[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in part], pa.string()), pa.array([counts[w] for w in part], pa.int64())],
                ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for value in batch[text]:
                # Characters outside Latin-1 become question marks, which part words too.
                counts.update((value.as_py() or "").encode("latin-1", "replace").translate(_WORDS).split())
                if len(counts) > _FLUSH:
                    yield from rows(counts)
                    counts = Counter()
        yield from rows(counts)

    found = docs.select(text).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _counts(letters: np.ndarray) -> np.ndarray:
    """Letters of each group, one row per word."""
    return np.stack([(letters % GROUPS == g).sum(axis=1) for g in range(GROUPS)], axis=1).astype(np.int16)


def near_pairs(queries: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of both arrays that are one edit apart.

    Each array holds words of one length as Latin-1 codes; ``words`` are as
    long as the queries or longer by one letter.  Of two words of one length,
    only the query with the fewer letters of the first unequal group (or, if
    the groups agree, the smaller letter) finds the other.
    """
    longer = words.shape[1] > queries.shape[1]
    asked, held = _counts(queries), _counts(words)
    order = np.lexsort(held.T[::-1])
    held, words = held[order], words[order]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    # Depth first: level, range of words, queries here, and which of them have spent a surplus, a deficit.
    stack = [(0, 0, len(words), np.arange(len(queries)), np.zeros(len(queries), np.int8))]
    while stack:
        level, low, high, here, spent = stack.pop()
        if level == GROUPS or high - low <= _LEAF:
            for at in range(0, len(here), max(1, (1 << 22) // ((high - low) * words.shape[1]))):
                part = here[at : at + max(1, (1 << 22) // ((high - low) * words.shape[1]))]
                q, w = np.repeat(part, high - low), np.tile(np.arange(low, high), len(part))
                right = _one_edit(queries[q], words[w], longer)
                found.append((q[right], order[w[right]]))
            continue
        cuts = [low, *(np.flatnonzero(np.diff(held[low:high, level])) + low + 1), high]
        own = asked[here, level]
        for begin, end in zip(cuts, cuts[1:]):
            change = held[begin, level] - own
            ok = (change == 0) | (change == 1) & (spent == 0)
            if not longer:
                ok |= (change == -1) & (spent == 1)
            if ok.any():
                stack.append((level + 1, begin, end, here[ok], spent[ok] + np.abs(change[ok]).astype(np.int8)))
    return tuple(np.concatenate(side) for side in zip(*found))


def _one_edit(q: np.ndarray, w: np.ndarray, longer: bool) -> np.ndarray:
    n = q.shape[1]
    if longer:  # equal up to some letter, and behind it one place on
        head = np.cumprod(q == w[:, :-1], axis=1, dtype=np.int8).sum(axis=1)
        tail = np.cumprod((q == w[:, 1:])[:, ::-1], axis=1, dtype=np.int8).sum(axis=1)
        return head + tail >= n
    differs = q != w
    one = np.flatnonzero(differs.sum(axis=1) == 1)
    place = differs[one].argmax(axis=1)
    a, b = q[one, place].astype(int), w[one, place].astype(int)
    right = np.zeros(len(q), dtype=bool)
    right[one] = (b % GROUPS < a % GROUPS) | (b % GROUPS == a % GROUPS) & (a < b)
    return right


def _matrix(column: pa.Array) -> np.ndarray:
    """Binary values of one length as rows of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of each place, whose words come before its queries.

    Queries of two lengths may follow, the shorter first.  Both directions of
    a pair are given.
    """
    schema = pa.schema([("word", pa.binary()), ("near", pa.binary()), ("near_n", pa.int64())])
    place, kind, held, waiting = None, None, [], []

    def answer() -> Iterator[pa.RecordBatch]:
        if waiting and held and kind:
            asked, known = pa.Table.from_batches(waiting).combine_chunks(), pa.Table.from_batches(held).combine_chunks()
            q, w = near_pairs(_matrix(asked["letters"].chunk(0)), _matrix(known["letters"].chunk(0)))
            for at in range(0, len(q), 1 << 16):
                a, b = asked.take(q[at : at + (1 << 16)]), known.take(w[at : at + (1 << 16)])
                for own, other in ((a, b), (b, a)):
                    table = pa.Table.from_arrays([own["letters"], other["letters"], other["n"]], schema=schema)
                    yield from table.combine_chunks().to_batches()

    for batch in batches:
        places, kinds = batch["place"].to_numpy(), batch["kind"].to_numpy()
        cuts = np.flatnonzero((np.diff(places) != 0) | (np.diff(kinds) != 0)) + 1
        for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end == begin:
                continue
            if (places[begin], kinds[begin]) != (place, kind) or sum(map(len, waiting)) > _QUERIES:
                yield from answer()
                waiting = []
            if places[begin] != place:
                held = []
            place, kind = places[begin], kinds[begin]
            (waiting if kind else held).append(batch.slice(begin, end - begin))
    yield from answer()


def near_words(counts: DataFrame) -> DataFrame:
    """All ordered pairs of words one edit apart, as ``word``, ``near``, ``near_n``.

    ``counts`` holds distinct words of Latin-1 letters with their ``n``.
    """
    letters = F.encode("word", "ISO-8859-1")
    size = F.length(letters)

    def of_group(g: int) -> Column:
        """How many letters of the group a word has."""
        members = "".join(chr(c) for c in range(256) if _letter[c] and c % GROUPS == g)
        return size - F.length(F.translate("word", members, ""))

    words = counts.select(letters.alias("letters"), "n", size.alias("size"), *[of_group(g).alias(f"g{g}") for g in range(_TOP)])
    levels = [f"g{g}" for g in range(_TOP)]
    branch = ["size", *levels]
    crowds = words.groupBy(*branch).agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))

    # Branches that one edit may lead to: (added length, surplus or deficit of each top group).
    still, up = (0,) * _TOP, [tuple(int(g == k) for g in range(_TOP)) for k in range(_TOP)]
    both = [tuple(int(g == k) - int(g == j) for g in range(_TOP)) for k in range(_TOP) for j in range(k + 1, _TOP)]
    moves = [(0, *m) for m in [still, *up, *both]] + [(1, *m) for m in [still, *up]]
    asked = words.withColumn("move", F.explode(F.array(*[F.struct(*[F.lit(v).alias(f"m{i}") for i, v in enumerate(m)])
                                                         for m in moves])))
    asked = asked.select("letters", "n", *[(F.col(c) + F.col(f"move.m{i}")).alias(c) for i, c in enumerate(branch)],
                         (2 - F.col("move.m0")).alias("kind"))
    asked = asked.join(crowds, branch).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    held = words.join(crowds, branch).withColumn("kind", F.lit(0)).withColumn(
        "block", F.pmod(F.xxhash64("letters"), F.col("blocks")).cast("int"))
    columns = ["letters", "n", "kind", F.xxhash64(*branch, "block").alias("place")]
    both = held.select(*columns).unionByName(asked.select(*columns))
    pairs = both.repartition("place").sortWithinPartitions("place", "kind").mapInArrow(
        _search, "word binary, near binary, near_n long")
    return pairs.select(*[F.decode(c, "ISO-8859-1").alias(c) for c in ("word", "near")], "near_n")


def variants(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """The commoner form of every word, if it has one.

    ``form`` is the most frequent word one edit away (ties: the first in
    code-point order) if it is at least ``ratio`` times as frequent, with its
    count ``form_n``; else both are null.  ``root`` is the last word when forms
    are followed, and ``n_near`` counts the words one edit away.
    """
    counts = cut_lineage(counts.select("word", "n"))
    best = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    near = counts.join(best, "word", "left")
    common = -F.col("best.rank") >= ratio * F.col("n")
    near = cut_lineage(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                   F.when(common, F.col("best.near")).alias("form"),
                                   F.when(common, -F.col("best.rank")).alias("form_n")))
    # Each step multiplies the count by ``ratio``, which bounds the steps; joins double them.
    most = counts.agg(F.max("n")).first()[0] or 1
    roots = near.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, math.log(most, ratio)))) if ratio > 1 else 0):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
