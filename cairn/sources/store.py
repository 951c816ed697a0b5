"""Persisted features and fitted parameters.

Fitted models are small parameter tables written as Parquet next to each
other in one folder, so that a scoring job can reload exactly what a
training job produced.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def cached_features(
    spark: SparkSession,
    path: str,
    build,
    expected_width: int,
    features_col: str = "features",
) -> DataFrame:
    """Reuse stored features when their width matches, else build and store.

    ``build()`` returns a DataFrame with ``features_col``.  The stored table
    carries a ``width`` column; a stored width other than ``expected_width``
    raises instead of silently feeding a model the wrong layout.
    """
    try:
        stored = spark.read.parquet(path)
    except Exception:
        stored = None
    if stored is not None:
        widths = [r[0] for r in stored.select("width").distinct().limit(2).collect()]
        if widths and widths != [expected_width]:
            raise ValueError(
                f"feature cache at {path} has width {widths}, expected {expected_width}"
            )
        if widths:
            return stored
    fresh = build().withColumn("width", F.size(features_col).cast("int"))
    fresh.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    bad = out.filter(F.col("width") != expected_width).limit(1).count()
    if bad:
        raise ValueError(f"built features do not have width {expected_width}")
    return out


def save_params(spark: SparkSession, path: str, params: dict) -> str:
    """Store a dictionary of named arrays and scalars as a one-table model."""
    rows = [(k, json.dumps(v)) for k, v in params.items()]
    spark.createDataFrame(rows, "name string, value string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(path)
    return path


def load_params(spark: SparkSession, path: str) -> dict:
    return {r["name"]: json.loads(r["value"]) for r in spark.read.parquet(path).collect()}
