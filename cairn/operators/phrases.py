"""Find many phrases in many texts through an index of letter runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.session import cut_lineage

#: Letters of an index run; shorter phrases are their own run.
RUN = 3
#: Index rows that go to every task; a larger index is shuffled.
SPREAD = 100_000


def _runs(text: Column, size: Column | int) -> Column:
    """Distinct substrings of ``size`` characters."""
    last = F.length(text) - size + 1
    return F.when(last < 1, F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(text, i, F.lit(size)))))


def _look_up(held: DataFrame, index: DataFrame) -> DataFrame:
    """The rows of ``held`` whose run is in ``index``, with the columns of both.

    ``held`` has a row for every run of every text, far more than the size of
    the texts suggests, so it is never the side that goes to every task.
    """
    return held.join(index.hint("broadcast" if index.count() <= SPREAD else "merge"), "run")


def match_phrases(texts: DataFrame, phrases: DataFrame, text: str, phrase: str) -> DataFrame:
    """Every (text, phrase) pair in which the text contains the phrase.

    Both are compared as they stand.  Each distinct phrase is filed under the
    one of its letter runs that fewest texts hold, so a text meets only phrases
    that share a telling run with it, however common their other words are.
    Null and empty texts and phrases match nothing.
    """
    texts = texts.select(F.col(text).alias("text")).filter("text <> ''").distinct()
    phrases = phrases.select(F.col(phrase).alias("phrase")).filter("phrase <> ''").distinct()
    size = F.least(F.length("phrase"), F.lit(RUN))
    filed = cut_lineage(phrases.select("phrase", F.explode(_runs(F.col("phrase"), size)).alias("run")))
    # At most RUN different lengths occur.
    sizes = sorted(r[0] for r in phrases.select(size).distinct().collect())
    if not sizes:
        return texts.crossJoin(phrases).limit(0)
    held = texts.select("text", F.explode(F.concat(*[_runs(F.col("text"), s) for s in sizes])).alias("run"))
    known = _look_up(held, filed.select("run").distinct())
    common = known.groupBy("run").agg(F.count("*").alias("texts"))
    filed = filed.join(common, "run").groupBy("phrase").agg(
        F.count("*").alias("found"), F.min(F.struct("texts", "run")).alias("rarest"),
        F.first(F.size(_runs(F.col("phrase"), size))).alias("runs"))
    # A phrase with a run that no text holds is in none of them.
    filed = cut_lineage(filed.filter("found = runs").select("phrase", F.col("rarest.run").alias("run")))
    return _look_up(held, filed).filter(F.contains("text", "phrase")).select(
        F.col("text").alias(text), F.col("phrase").alias(phrase))
