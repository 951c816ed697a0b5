"""Visitor guide: answers to typed questions from a knowledge base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.phrases import match_phrases
from cairn.sources.tables import read_table

_BLANK = " \t\r\n\v\f"


def exact_answers(questions: DataFrame, entries: DataFrame) -> DataFrame:
    """The first entry (by ``entry_id``) whose question is exactly the text."""
    first = entries.filter("question IS NOT NULL").groupBy(F.col("question").alias("text")).agg(F.min("entry_id").alias("entry_id"))
    return questions.select("text").distinct().join(first, "text")


def keyword_answers(questions: DataFrame, entries: DataFrame) -> DataFrame:
    """The first entry that a text mentions, and the phrase that led to it.

    An entry is mentioned if one of its comma-separated keywords, trimmed, is
    in the text whatever the case, or if its whole question is in the text as
    written.  Of one entry, keywords come first, in code-point order.
    """
    # Texts outgrow what their files suggest; the hint keeps them from being sent to every task.
    texts = questions.select("text", F.lower("text").alias("lower")).filter("text IS NOT NULL").distinct().hint("merge")
    keywords = entries.select("entry_id", F.explode(F.split("keywords", ",")).alias("item")).select(
        "entry_id", F.lower(F.btrim("item", F.lit(_BLANK))).alias("phrase")).filter("phrase <> ''").distinct()
    by_keyword = match_phrases(texts, keywords, "lower", "phrase").join(keywords, "phrase").join(texts, "lower")
    whole = entries.select("entry_id", F.col("question").alias("phrase")).filter("phrase <> ''")
    by_question = match_phrases(texts, whole, "text", "phrase").join(whole, "phrase")
    found = by_keyword.select("text", "entry_id", F.lit("keyword").alias("matched"), "phrase").unionByName(
        by_question.select("text", "entry_id", F.lit("question").alias("matched"), "phrase"))
    best = found.groupBy("text").agg(F.min(F.struct("entry_id", "matched", "phrase")).alias("best"))
    return best.select("text", "best.*")


def faq_keyword_answer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """An answer for every visitor question, or the tag ``fallback``.

    Only enabled entries count.  A question that an entry holds word for word
    takes that entry (``exact``); else the first entry with a keyword in the
    text (``keyword``) or whose question is part of it (``question``).  What is
    left, null texts included, has no answer and is tagged for the assistant.
    Repeated rows count once.
    """
    questions = read_table(spark, sf_dir, "visitor_questions", ["question_id", "text"]).distinct()
    entries = read_table(spark, sf_dir, "knowledge_base", ["entry_id", "question", "keywords", "answer"], "enabled = 1")
    exact = exact_answers(questions, entries).select("text", F.col("entry_id").alias("exact_id"))
    found = questions.join(exact, "text", "left").join(keyword_answers(questions, entries), "text", "left")
    found = found.select(
        "question_id", "text", F.coalesce("exact_id", "entry_id").alias("entry_id"),
        F.when(F.col("exact_id").isNotNull(), "exact").otherwise(F.coalesce("matched", F.lit("fallback"))).alias("matched"),
        F.when(F.col("exact_id").isNotNull(), F.col("text")).otherwise(F.col("phrase")).alias("phrase"))
    answers = entries.groupBy("entry_id").agg(F.min("answer").alias("answer"))
    return found.join(answers, "entry_id", "left").select("question_id", "text", "matched", "entry_id", "phrase", "answer")


FAQ_KEYWORD_ANSWER_SQL = """
WITH q AS (SELECT DISTINCT question_id, text FROM visitor_questions),
e AS (SELECT * FROM knowledge_base WHERE enabled = 1),
k AS (SELECT entry_id, lower(trim(unnest(string_split(keywords, ',')), ' ' || chr(9) || chr(10) || chr(13))) AS phrase FROM e),
x AS (SELECT question, min(entry_id) AS entry_id FROM e GROUP BY question),
m AS (SELECT text, entry_id, 'keyword' AS matched, phrase FROM (SELECT DISTINCT text FROM q) t
        JOIN k ON phrase <> '' AND contains(lower(text), phrase)
      UNION ALL
      SELECT text, entry_id, 'question', question FROM (SELECT DISTINCT text FROM q) t
        JOIN e ON question <> '' AND contains(text, question)),
b AS (SELECT text, min((entry_id, matched, phrase)) AS best FROM m GROUP BY text),
r AS (SELECT question_id, q.text,
        CASE WHEN x.entry_id IS NOT NULL THEN 'exact' ELSE coalesce(best[2], 'fallback') END AS matched,
        coalesce(x.entry_id, best[1]) AS entry_id,
        CASE WHEN x.entry_id IS NOT NULL THEN q.text ELSE best[3] END AS phrase
      FROM q LEFT JOIN x ON q.text = x.question LEFT JOIN b ON q.text = b.text)
SELECT r.*, (SELECT min(answer) FROM e WHERE e.entry_id = r.entry_id) AS answer FROM r
"""
