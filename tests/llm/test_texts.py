"""Operators that treat each text on its own, and the mixture."""

import os
import re
from datetime import datetime

import numpy as np
import pytest

from cairn.llm import fingerprints, licenses, mixing, pseudonyms, secrets, tokens


def test_fingerprints_estimate_containment_and_merge():
    rng = np.random.default_rng(1)
    text = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    short, long = text(4000), text(60_000)
    a, b = fingerprints.sketch(short), fingerprints.sketch(long + short)
    assert fingerprints.containment(a, b) > 0.95 > 0.2 > fingerprints.likeness(a, b)
    assert fingerprints.likeness(b, fingerprints.merge(fingerprints.sketch(long), a)) > 0.99
    assert (fingerprints.decode(fingerprints.encode(a)) == a).all()
    lines = [fingerprints.fingerprint_text(chr(200 + i) * 14) for i in range(20)]
    assert all(lines) and len(set(lines)) == 20
    assert fingerprints.fingerprint_text(None) == fingerprints.fingerprint_text("") == "" != fingerprints.fingerprint_text("x")


def test_short_texts_keep_containment(spark):
    rng = np.random.default_rng(2)
    long = "".join(rng.choice(list("abcdefgh "), 50_000))
    whole = fingerprints.sketch(long)
    shares = [fingerprints.containment(fingerprints.sketch(long[i : i + 20]), whole) for i in range(0, 40_000, 100)]
    assert {x for x in shares if x == x} == {1.0} and any(x != x for x in shares)
    rows = [("abcdefgh", "abcdefgh"), ("abcdefgh", "hgfedcba"), (None, ""), ("", long), (long, long[:40_000]), ("x", long)]
    near = fingerprints.likeness_of(fingerprints.fingerprint_of("a"), fingerprints.fingerprint_of("b"))
    out = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(near).collect()]
    assert out[:4] == [1, 0, 1, 0] and 0.7 < out[4] < 0.9 and out[5] == 0


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return tokens.Encoder(file.read())


@pytest.mark.parametrize("chunk, overlap", [(1 << 18, 1 << 10), (50, 5), (97, 1), (1000, 10)])
def test_spliced_counts_equal_whole_encoding(encoder, chunk, overlap):
    texts = ["", "a  b \n\n  word", "x" * 3000, " " * 2000 + "a", " lead", "trail ", "a<|endoftext|> b <|endoftext|>",
             "\x1c\x1d a \x85 b　 c", "don't we'll  'll ", "日本語 テスト " * 50, "a\n b\t c  \n d" * 300]
    wanted = [len(encoder.tokenizer.encode(t, add_special_tokens=False)) for t in texts]
    assert [encoder.count(t, chunk, overlap) for t in texts] == wanted


def test_secrets():
    # All credentials here are made up for the test.
    find = lambda text: [(text[a:b], kind) for a, b, kind in secrets.find_secrets(text)]
    assert find('Token = "abc123"') == [('Token = "abc123', "assign")]
    assert find("secret: token: abcdefgh") == []
    assert find("AKIA" + "A1" * 8) == [("AKIA" + "A1" * 8, "access")]
    assert find("x" + "0f" * 12) == [("0f" * 12, "hex")]
    assert find("auth header Zx81kfLq09ZmPw3RtYb7Qe5Na2") == [("Zx81kfLq09ZmPw3RtYb7Qe5Na2", "novel")]
    value = "Zx81kfLq09ZmPw3RtYb7Qe5Na2"
    for before in ("signing_key=", "export AWS_SECRET_ACCESS_KEY=", "credential=", "https://example.com/?access_key=",
                   "token for SIGNING_KEY_OF_PRODUCTION="):
        assert find(f"{before}{value}==\nnext") == [(value + "==", "novel")]
    assert find("the session_configuration_identifier_manager") == find(None) == find("") == []


def test_masked_text(spark):
    rows = [(1, "password=hunter22 end", 0), (2, None, 0), (3, "", 0), (4, "clean", 0), (None, "passwd: abcdef", 0)]  # made up
    out = secrets.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()
    assert [r.text for r in out] == ["[secret] end", None, "", "clean", "[secret]"]


def test_licenses(spark):
    texts = ["Under the GNU Lesser General Public License, version 2.1; all rights reserved", "CC.BY cc by occ by",
             "Released under the MIT License.", None, "", "?!", "a\u2028b cc by"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    out = [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.scan_licenses(docs).collect()]
    assert out == [(13, 2, 4, 10, "gpl,reserved", "gpl,lgpl-2.1,reserved"), (6, 2, 0, 2, "cc-by", "cc-by"),
                   (5, 0, None, None, "", "mit"), (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (0, 0, None, None, "", ""),
                   (3, 1, 1, 1, "cc-by", "cc-by")]


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    texts = ["ann.7@mail.example.com paid with 4539578763621486 on 2024-02-29 from 10.0.0.255", "4539578763621486", None, "", "item 12345"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    out = [r.text for r in pseudonyms.pseudonymise(docs, "key").collect()]
    new = out[0].split()
    assert new[3] == out[1] != texts[1] and len(out[1]) == 16 and out[2:] == texts[2:]
    assert spark.range(1).selectExpr(f"luhn_check('{out[1]}') a", f"date'{new[5]}' b").first().a
    assert new[0].endswith("@mail.example.com") and all(0 <= int(x) < 256 for x in new[7].split("."))
    numbers = spark.range(1000).selectExpr("lpad(id, 3, '0') n")
    assert numbers.select(pseudonyms.permute(numbers.n, 10, "key", "test")).distinct().count() == 1000


def test_quotas_and_targets():
    assert mixing.targets([100, 100, 1], [1, 2, 3]) == pytest.approx([66, 132, 3])
    assert mixing.targets([0, 0], [1, 2]) == [0, 0]
    quotas = mixing.split_quotas([50, 7, 0, 43], 9)
    assert quotas.sum(0).tolist() == [50, 7, 0, 43] and np.ptp(quotas.sum(1)) <= 1 and (quotas >= 0).all()


def test_mixture(spark):
    rows = [(i, "w " * (1 + i % 7), ["a", "b", None][i % 3] if i % 10 else "c", 1) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(9000, None, "a", 1), (None, "x", "a", 1)], "doc_id long, text string, source string, n int")
    planned = mixing.plan_mix(docs)
    by = planned.selectExpr("source", "target", "size * size(shards) taken", "size").groupBy("source", "target").agg(
        {"taken": "sum", "size": "sum"}).collect()
    assert all(abs(r["sum(taken)"] - r.target) <= 8 for r in by) and planned.count() == 3002
    assert sum(r.target for r in by) == pytest.approx(sum(r["sum(size)"] for r in by))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "shard"]
    assert mixed.count() == planned.selectExpr("sum(size(shards)) n").first().n
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_every_license_name_counts(spark):
    texts = {"Licensed under the GNU Lesser General Public License version 3 or the GNU General Public License version 3": "gpl,gpl-3,lgpl-3",
             "Copyright 2020 " + "word " * 22 + "MIT License": "copyright,mit", "BSD-3-Clause": "bsd-3",
             "Released under Apache 2.0": "apache-2.0", "Attribution non-commercial 4.0": "cc-by-nc-4.0",
             "released under the Acme License, or under the MIT license; available under the Zork licence": "mit,other-license",
             "released under the MIT license": "mit", "an example of success": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.text: r.labels for r in licenses.scan_licenses(docs).collect()} == texts


def test_pseudonyms_of_other_formats(spark):
    # Made-up personal data.
    texts = ["03/14/1985", "14/03/1985", "14.03.1985", "1985/03/14", "14-03-1985", "3/4/1985", "3782 822463 10005", "+44 20 7946 0958",
             "5550123456", "020 7946 0958", "01 23 45 67 89", "+1 (555) 012-3456"]
    docs = spark.createDataFrame([(i, f"see {t}, ok") for i, t in enumerate(texts)], "doc_id long, text string")
    out = [r.text[4:-4] for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    shape = lambda t: re.sub(r"\d", "0", t)
    assert all(a != b for a, b in zip(texts, out))
    assert [shape(t) for i, t in enumerate(out) if i != 5] == [shape(t) for i, t in enumerate(texts) if i != 5]
    for text, form in zip(out, ("%m/%d/%Y", "%d/%m/%Y", "%d.%m.%Y", "%Y/%m/%d", "%d-%m-%Y", "%m/%d/%Y")):
        datetime.strptime(text, form)
    assert int(out[1][:2]) > 12
    same = ["31/31/1985", "99.99.2000"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(same)], "doc_id long, text string")
    assert [r.text for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()] == same
    days = spark.range(146_097).selectExpr("date_format(date_add(date'1700-01-01', int(id)), 'dd/MM/yyyy') d").filter("int(substr(d, 1, 2)) > 12").limit(3000)
    assert days.select(pseudonyms.pseudonym_date(days.d, "key")).distinct().count() == 3000


@pytest.mark.parametrize("text", ["x" * 1_000_000, "x@" + "a." * 100_000 + "b", "a@" * 100_000, "1-" * 200_000])
def test_pseudonyms_of_long_unbroken_texts(spark, text):
    # Made-up mail address at the end; the search must not start anew from every letter.
    docs = spark.createDataFrame([(text + " ann.lee@example.com",)], "text string")
    found = pseudonyms.pseudonymise(docs, "key").first()
    assert found.text.endswith("@example.com") and "ann.lee" not in found.text and len(found.text) == len(text) + 20
