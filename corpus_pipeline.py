"""Prepare a training mixture from the ``documents`` table.

Five stages run in order, each on all that its predecessor kept: toxic texts
go, one of each group of near duplicates stays, texts with benchmark passages
go, secrets are masked, and the sources are mixed to target weights.  Every
stage's result is written as Parquet to the shared checkpoint folder and read
again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import decontamination, mixing, secrets, setsketch, toxicity
from cairn.llm.columns import set_aside
from cairn.session import cut_lineage
from cairn.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts whose toxicity score is below one half."""
    texts = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    machine = toxicity.learn(texts, read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]))
    plain, restore = set_aside(docs, ["text"])
    return restore(toxicity.score(plain, machine).filter("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the text with the smallest id of each group of near duplicates."""
    return setsketch.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts without passages of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mask; ``n_chars`` follows the text."""
    masked = secrets.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    length = F.when(F.col("n_chars").isNotNull(), F.char_length("text")).cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", length)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture: texts as often as their source's weight asks, by output shard."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mixture."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
