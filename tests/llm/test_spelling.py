"""Spelling variants against a comparison of every two words."""

import numpy as np
import pytest

from cairn.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def wanted(words, ratio):
    close = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(close[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("block", [1 << 16, 5])
def test_variants_equal_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "_BLOCK", block)  # small blocks: crowded branches are split
    rng = np.random.default_rng(3)
    letters = list("abmné÷")
    words = {"".join(rng.choice(letters, rng.integers(1, 8))): int(5 ** rng.uniform(1, 7)) for _ in range(700)}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = [tuple(r) for r in spelling.variants(table).collect()]
    assert len(found) == len(words) and set(found) == wanted(words, 5)


def test_counts_on_odd_texts(spark):
    texts = ["Colour,colour COLOUR", "ÉCOLES écoles École", None, "", "漢colour漢colour", "short " * 9, "x" * 50_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    count = lambda least: {r.word: r.n for r in spelling.word_counts(docs, least_count=least).collect()}
    assert count(1) == {"colour": 5, "Écoles": 1, "écoles": 1, "x" * 50_000: 1}
    assert count(5) == {"colour": 5}
    assert spelling.variants(spelling.word_counts(docs.limit(0))).count() == 0
