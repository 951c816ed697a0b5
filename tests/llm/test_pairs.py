"""Near duplicates and benchmark copies against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cairn.llm import decontamination, mixing, setsketch, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, n):
    found = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def test_words_and_shingles_match_python(monkeypatch):
    monkeypatch.setattr(words, "_BLOCK", 16)
    random.seed(1)
    texts = [None, "", " "] + ["".join(random.choices("ab \té\n", k=random.randint(0, 60))) for _ in range(200)]
    hashes, bounds = words.word_hashes(pa.array(texts))
    assert np.diff(bounds).tolist() == [len(WORD.findall(t or "")) for t in texts] == words.count_words(pa.array(texts)).tolist()
    grams, cuts = words.shingles(hashes, bounds, 3)
    assert [len({*grams[a:b]}) for a, b in zip(cuts, cuts[1:])] == [len(shingle_set(t, 3)) for t in texts]


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(setsketch, "BLOCK", 4)
    random.seed(2)
    base = [random.choices("abcdefghijklmnopqrstuvwxyz", k=120) for _ in range(4)]
    rows = [(0, None, "x"), (1, "", "x"), (2, " \t", "x"), (3, "One", "x"), (4, "one", "x"), (5, "one two", "x"), (5, "one two", "x")]
    for i in range(10, 90):  # copies with up to four changed words
        text = list(base[i % 4])
        for _ in range(random.randint(0, 4)):
            text[random.randrange(120)] = random.choice("abcdefgh") * 2
        rows.append((i, " ".join(text), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    sets = {i: shingle_set(t, 3) for i, t, _ in rows}
    name = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 20 * len(sets[a] & sets[b]) >= 17 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    out = setsketch.near_duplicates(docs, 3, (17, 20)).collect()
    assert len(out) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in out} == {
        (i, len(s), name[i], name[i] == i) for i, s in sets.items()}
    assert setsketch.near_duplicates(docs.limit(0)).count() == 0


def test_merged_sketch_is_the_sketch_of_the_union():
    a, b = (np.random.default_rng(i).integers(0, 1 << 63, 500, dtype=np.uint64) for i in (1, 2))
    one, two = setsketch.registers(np.concatenate([a, b]), np.array([0, 500]))
    both = setsketch.registers(np.concatenate([a, b]), np.array([0]))[0]
    assert (setsketch.merge(one, two) == both).all()


def test_edited_copies_of_test_items_are_found(spark):
    random.seed(3)
    vocabulary = ["".join(random.choices("abcdefghij", k=5)) for _ in range(3000)]
    items = [(i, " ".join(random.choices(vocabulary, k=40))) for i in range(5)] + [(8, None), (9, "too short")]
    prose = lambda n: " ".join(random.choices(vocabulary, k=n))
    edited = items[1][1].split()
    edited[7:8], edited[20], edited[31:31] = [], "changed", ["added"]
    rows = [(1, f"{prose(300)} {items[0][1].upper()} {prose(50)}"), (2, f"{prose(9)} {' '.join(edited)}. {prose(400)}"),
            (3, prose(500)), (4, None), (5, ""), (6, "too short"), (7, items[2][1]), (7, items[2][1]), (None, prose(90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    out = decontamination.find_contamination(docs, tests).collect()
    assert sorted((r.doc_id, r.item_id) for r in out) == [(1, 0), (2, 1), (7, 2)]
    assert {r.doc_id: r.score for r in out}[7] == 1.0
    kept = decontamination.drop_contaminated(docs, tests)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 5, 6]
    assert decontamination.drop_contaminated(docs, tests.limit(0)).count() == len(rows)


def test_edited_copies_are_found_beside_verbatim_ones(spark):
    random.seed(4)
    vocabulary = ["".join(random.choices("abcdefghij", k=5)) for _ in range(3000)]
    item = random.choices(vocabulary, k=40)
    prose = lambda: " ".join(random.choices(vocabulary, k=100))
    # Deliberately changed copies: every third, fourth or fifth word is another one, missing or added.
    change = lambda n, new: " ".join(new(w) if i % n == n - 1 else w for i, w in enumerate(item))
    edits = [change(n, new) for n in (3, 4, 5) for new in (lambda w: "changed", lambda w: "", lambda w: f"added {w}")]
    rows = list(enumerate([f"{prose()} {text} {prose()}" for text in [" ".join(item)] * 3 + edits] + [prose()]))
    out = decontamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"),
                                             spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert sorted(r.doc_id for r in out.collect()) == list(range(12))


def test_common_phrases_add_few_alignments(spark):
    random.seed(5)
    vocabulary = ["".join(random.choices("abcdefghij", k=5)) for _ in range(5000)]
    phrase = "as every one of them knows"
    tests = [(i, f"{phrase} {' '.join(random.choices(vocabulary, k=60))}") for i in range(40)]
    # A made-up copy with every fourth word changed, and texts that share only the phrase.
    copy = " ".join("changed" if i % 4 == 3 else w for i, w in enumerate(tests[7][1].split()))
    rows = [(0, copy)] + [(i, f"{' '.join(random.choices(vocabulary, k=50))} {phrase}") for i in range(1, 100)]
    docs, items = (spark.createDataFrame(r, f"{c} long, text string") for r, c in ((rows, "doc_id"), (tests, "item_id")))
    searched = decontamination.rare_seeds(decontamination.item_seeds(items), 0.5)
    assert searched.groupBy("seed").agg(F.count("*").alias("n")).filter("n > 1").count() == 0
    assert [(r.doc_id, r.item_id) for r in decontamination.find_contamination(docs, items).collect()] == [(0, 7)]


def test_copies_in_very_long_texts(spark, monkeypatch):
    random.seed(6)
    monkeypatch.setattr(decontamination, "CELLS", 4096)
    words = ["".join(random.choices("abcdefghij", k=2)) for _ in range(30)]  # seeds occur everywhere
    item = random.choices(words, k=30)
    text = random.choices(words, k=300_000)
    text[200_000:200_030] = item
    docs = spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string")
    found = decontamination.find_contamination(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).first()
    assert (found.score, found.end_word) == (1.0, 200_029)


@pytest.mark.parametrize("length", [9, 12, 20, 50])
def test_recall_by_item_length(spark, length):
    random.seed(length)
    vocabulary = ["".join(random.choices("abcdefghij", k=5)) for _ in range(5000)]
    items = [(i, random.choices(vocabulary, k=length)) for i in range(60)]
    rows = []
    for i, item in items:  # made-up copies: up to a third of the words replaced or left out, anywhere
        lost = set(random.sample(range(length), length // 3))
        text = [random.choice(["", "changed"]) if k in lost else w for k, w in enumerate(item)]
        rows.append((i, " ".join(random.choices(vocabulary, k=40) + text + random.choices(vocabulary, k=40))))
    out = decontamination.find_contamination(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in out.collect()) == [(i, i) for i in range(60)]


def test_own_columns_of_the_documents_stay(spark):
    names = ["score", "Size", "key", "target", "number", "shard", "text_key", "block", "a.b"]
    rows = [(i, f"some words of text {i}", "s", *range(len(names))) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame([(1, "quite another text here")], "item_id long, text string"))
    mixed = mixing.mix_sources(kept)
    assert kept.columns == docs.columns and mixed.columns == [*docs.columns, "mix_shard"]
    assert {tuple(r) for r in kept.collect()} == set(rows) == {tuple(r)[:-1] for r in mixed.collect()}


def test_one_row_of_each_group_stays(spark):
    text = lambda w: " ".join(f"{w}{i}" for i in range(30))
    rows = [(1, text("a")), (1, text("a")), (2, text("a")), (2, text("b")), (None, text("a")), (None, text("c")), (None, text("c")),
            (None, text("d")), (3, ""), (3, ""), (None, None), (None, None), (4, text("e")), (5, text("e") + " more")]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, id string")
    out = setsketch.drop_near_duplicates(docs)
    assert out.columns == docs.columns
    wanted = [(1, text("a")), (2, text("b")), (None, text("c")), (None, text("d")), (3, ""), (3, ""), (None, None), (None, None), (4, text("e"))]
    assert sorted(map(str, ((r.doc_id, r.text) for r in out.collect()))) == sorted(map(str, wanted))
