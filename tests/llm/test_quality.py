"""Quality statistics against plain counting, and the trees on made-up rows."""

import re
from collections import Counter

import numpy as np

from cairn.llm import quality
from cairn.llm.toxicity import held_out


def counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_counts_and_held_out_verdicts(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = quality.document_quality(spark, sf_dir)
    both = found.join(docs, "doc_id").collect()
    assert all(tuple(r[c] for c in quality.COUNTS) == counts(r.text) for r in both)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.kept and r.base_failed) for r in both)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows = found.join(labels, "doc_id").filter(held_out()).select((found.score >= 0.5).cast("int").alias("good"), "quality").collect()
    assert np.mean([r.good == r.quality for r in rows]) > 0.9


def test_trees_keep_their_direction():
    # Made-up rows: good texts become fewer as the first value rises, except by noise in the middle.
    rng = np.random.default_rng(1)
    rows = rng.uniform(size=(3000, 3))
    chance = np.where((rows[:, 0] > 0.4) & (rows[:, 0] < 0.6), 0.9, 0.8 - 0.6 * rows[:, 0]) * (rows[:, 1] > 0.3)
    labels = (rng.uniform(size=3000) < chance).astype(float)
    free, held = quality.fit(rows, labels, [0, 0, 0]), quality.fit(rows, labels, [-1, 0, 0])
    grid = np.array([[x, y, z] for y in (0.1, 0.5, 0.9) for z in (0.2, 0.8) for x in np.linspace(0, 1, 200)])
    rises = lambda trees: np.diff(trees.score(grid).reshape(6, 200), axis=1).max()
    assert rises(held) <= 1e-12 < 0.05 < rises(free)
    assert held.score(np.array([[0.1, 0.9, 0.5]])) > 0.5 > held.score(np.array([[0.1, 0.1, 0.5]]))


def test_odd_rows(spark):
    good, bad = "calm words tell of a quiet river and of its green banks " * 2, "### $$$ ||| <a> " * 20
    texts = [(i, (good if i % 2 else bad) + " ".join(f"w{i * 50 + k}" for k in range(50)), i % 2) for i in range(80)]
    docs = spark.createDataFrame([(i, t, 9.5) for i, t, _ in texts] + [(None, None, None), (90, "", 1.0), (90, "", 1.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in texts] + [(5, None), (None, 1), (999, 0)], "doc_id long, quality int")
    trees = quality.learn(docs, labels)
    rows = quality.rate(docs, trees).collect()
    assert len(rows) == 83 and docs.columns[:2] == ["doc_id", "text"]
    assert all(r.kept == (r.doc_id is not None and r.doc_id < 80 and r.doc_id % 2 == 1) for r in rows)
    nothing = quality.learn(docs, labels.limit(0))
    assert quality.rate(docs.limit(0), nothing).count() == 0 and nothing.score(np.zeros((1, 10)))[0] == 0.5
