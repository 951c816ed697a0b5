from cairn.operators import phrases as index
from cairn.operators.phrases import match_phrases
from cairn.plans import guide
from oracle import assert_same


def test_answers_match_sql(spark, duck, sf_dir):
    assert_same(guide.faq_keyword_answer(spark, sf_dir), duck, guide.FAQ_KEYWORD_ANSWER_SQL)


def test_phrases_equal_every_pair(spark):
    # Made-up texts: short phrases, repeats, wild-card signs, nulls.
    texts = ["the old mill", "the old kiln", "mill", "mil", "a%b_c", "", None, "the old mill", "éa é", "aaaa"]
    phrases = ["mill", "the", "old mill", "%b_", "é", "a", "aa", "aaa", "", None, "mill", "xyz", "the old mill!"]
    found = match_phrases(spark.createDataFrame([(t,) for t in texts], "text string"),
                          spark.createDataFrame([(p,) for p in phrases], "phrase string"), "text", "phrase")
    wanted = {(t, p) for t in texts for p in phrases if t and p and p in t}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == wanted
    empty = spark.createDataFrame([], "phrase string")
    assert match_phrases(found.select("text"), empty, "text", "phrase").count() == 0


def test_runs_of_texts_are_never_sent_to_every_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(index, "SPREAD", 0, raising=False)
    # Small files, so that Spark expects little of them.
    spark.createDataFrame([("the old mill",), ("a kiln",)], "text string").write.parquet(f"{tmp_path}/texts")
    spark.createDataFrame([("mill",), ("kil",)], "phrase string").write.parquet(f"{tmp_path}/phrases")
    found = match_phrases(spark.read.parquet(f"{tmp_path}/texts"), spark.read.parquet(f"{tmp_path}/phrases"), "text", "phrase")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {("the old mill", "mill"), ("a kiln", "kil")}
