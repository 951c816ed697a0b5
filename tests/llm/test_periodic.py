"""Periodic runs against a search of every period."""

import numpy as np
import pytest

from cairn.llm import periodic


def runs(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(least, 2 * q) and end > at:
                found.setdefault((at, end + q - at), q)
            at = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


@pytest.mark.parametrize("least", [1, 5, 12])
def test_runs_equal_search_of_every_period(least):
    rng = np.random.default_rng(least)
    for _ in range(150):
        texts = [rng.integers(0, rng.integers(1, 6), rng.integers(0, 100)) for _ in range(rng.integers(1, 5))]
        for text in texts[::2]:  # every other text loops from some word on
            if len(text):
                start = rng.integers(len(text))
                text[start:] = text[start + np.arange(len(text) - start) % rng.integers(1, 30).clip(max=len(text) - start)]
        bounds = np.cumsum([0, *map(len, texts)])
        if bounds[-1]:
            rows = periodic.find_runs(np.concatenate(texts), bounds, least)
            for i, text in enumerate(texts):
                own = sorted(map(tuple, rows[rows[:, 0] == i][:, 1:].tolist()))
                assert own == runs(text.tolist(), least)


@pytest.mark.parametrize("period", [1, 7, 50_000])
def test_long_loops_take_seconds(period):
    words = np.arange(300_000) % period
    assert periodic.find_runs(words, np.array([0, len(words)])).tolist() == [[0, 0, len(words), period]]


def test_extensions_equal_comparison():
    rng = np.random.default_rng(4)
    words = np.append(np.tile(rng.integers(0, 3, 40), 8), 99)
    x, y = np.array([(a, b) for a in range(0, 320, 7) for b in range(a + 1, 320, 5)]).T
    wanted = [next(k for k in range(400) if words[a + k] != words[b + k]) for a, b in zip(x, y)]
    assert periodic.Grammar(words).extend(x, y).tolist() == wanted


def test_odd_texts(spark):
    loop = "one two three " * 6
    rows = [(1, None, "a"), (2, "", "b"), (3, " \n\t ", "c"), (4, loop, "d"), (4, loop, "d"), (None, f"start {loop}end", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic.periodic_runs(docs).collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        (1, [], ""), (2, [], ""), (3, [], ""), *[(4, [(0, 18, 3)], "one two three")] * 2,
        (None, [(1, 18, 3)], "start one two three end")]
    assert periodic.periodic_runs(docs.limit(0)).count() == 0
