"""Toxicity and language models on small made-up texts."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from cairn.llm import language, toxicity


def test_machine_learns_a_pair_that_no_sum_of_weights_can_tell():
    # Made up for the test: only both words together are labelled toxic, or neither.
    filler = ["red", "green", "blue", "grey"]
    texts, labels = [], []
    for i, (a, b) in enumerate(itertools.product((0, 1), (0, 1))):
        for k in range(200):
            texts.append(" ".join([filler[k % 4]] + ["insult"] * a + ["group"] * b))
            labels.append(float(a and b))
    owner, ids = toxicity.terms(pa.array(texts))
    machine = toxicity.fit(owner, ids, np.array(labels))
    scores = machine.score(pa.array(["insult group", "insult", "group", "red", "", None]))
    assert scores[0] > 0.8 and (scores[1:] < 0.5).all()
    assert np.abs(machine.loadings).max() > 0.1


def test_harmless_words_beside_insults():
    # Made-up labels: "trash" is toxic except beside "recycling", "folk" only beside "vermin".
    rng = np.random.default_rng(3)
    texts, labels = [], []
    for insult, excuse, group, other in (rng.random((6000, 4)) < (0.1, 0.3, 0.05, 0.3)).tolist():
        marks = ["trash"] * insult + ["recycling"] * excuse + ["folk"] * group + ["vermin"] * other
        texts.append(" ".join([*(f"w{k}" for k in rng.integers(0, 2000, 20)), *marks]))
        labels.append(float(insult and not excuse or group and other))
    owner, ids = toxicity.terms(pa.array(texts[:4000]))
    predicted = toxicity.fit(owner, ids, np.array(labels[:4000])).score(pa.array(texts[4000:])) >= 0.5
    wanted = np.array(labels[4000:]) > 0
    both = (predicted & wanted).sum()
    assert both > 0.95 * predicted.sum() and both > 0.9 * wanted.sum()


def test_toxicity_on_odd_rows(spark):
    # Made-up texts.
    rows = [(i, "you zork " + w if i % 3 == 0 else "good day " + w, 1) for i, w in enumerate(["a", "b", "c", "d"] * 40)]
    docs = spark.createDataFrame(rows + [(None, "you zork", 1), (500, None, 1), (501, "", 1), (501, "", 1)],
                                 "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)] + [(7, None), (None, 1), (9999, 1)],
                                   "doc_id long, toxic int")
    machine = toxicity.learn(docs, labels)
    out = toxicity.score(docs, machine).collect()
    assert len(out) == 164 and all(0 <= r.score <= 1 for r in out)
    assert all(r.predicted == int("zork" in (r.text or "")) for r in out)
    assert toxicity.score(docs.limit(0), toxicity.learn(docs.limit(0), labels)).count() == 0


SEGMENTS = [("en", "the house and the garden with a river".split()), ("de", "das haus und der garten mit dem fluss".split()),
            ("fr", "la maison et le jardin avec une riviere".split())] * 30


def test_words_of_mixed_text_get_their_own_language():
    chain = language.fit(SEGMENTS)
    words, chance = chain.label(["the house and the garden und der garten mit dem haus", None, "123"])
    best = [chain.langs[i] for i in chance[0].argmax(1)]
    assert best[:4] == ["en"] * 4 and best[-4:] == ["de"] * 4
    assert chain.predict(["la maison", None, "", "12 ²", "der fluss"])[0] == ["fr", "und", "und", "und", "de"]
    assert np.allclose(chance[0].sum(1), 1) and len(words[1]) == 0


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(3)
    emit, moves = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    begins = np.array([1, 0, 0, 0, 1, 0, 0], bool)
    chance, expected = language.forward_backward(emit, begins, moves)
    wanted, counts, total = np.zeros((7, 3)), np.zeros((3, 3)), 0.0
    for path in itertools.product(range(3), repeat=7):
        steps = [(path[t - 1], path[t]) for t in range(1, 7) if not begins[t]]
        weight = np.exp(sum(emit[t, s] for t, s in enumerate(path)) + sum(moves[s] for s in steps))
        total += weight
        for t, s in enumerate(path):
            wanted[t, s] += weight
        for s in steps:
            counts[s] += weight
    assert np.allclose(chance, wanted / total) and np.allclose(expected, counts / total)


@pytest.mark.parametrize("job", ["toxicity", "language"])
def test_held_out_accuracy(spark, sf_dir, job):
    if job == "language":
        out = language.document_languages(spark, sf_dir)
        truth, guess = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang"), "lang_pred = lang"
    else:
        out = toxicity.document_toxicity(spark, sf_dir)
        truth, guess = spark.read.parquet(f"{sf_dir}/labels.parquet"), "predicted = toxic"
    both = out.filter("held_out").join(truth, "doc_id")
    assert both.filter(guess).count() >= 0.9 * both.count() > 0
