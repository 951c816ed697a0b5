"""Feature transforms with a separate fit (a small table) and transform.

Fitted tables are bounded by the number of categories or columns, so they
are broadcast into the transform; everything row-level stays a column
expression inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POOLED = "__pooled__"


def frequency_fit(train: DataFrame, col: str, min_count: int = 10) -> DataFrame:
    """Category counts on training rows; categories under ``min_count`` are
    pooled.  Returns ``(col, train_count, kept)`` plus one pooled row."""
    counts = train.groupBy(col).agg(F.count(F.lit(1)).alias("train_count"))
    counts = counts.withColumn("kept", F.col("train_count") >= min_count)
    pooled = counts.filter(~F.col("kept")).agg(F.coalesce(F.sum("train_count"), F.lit(0)).alias("train_count"))
    pooled = pooled.select(F.lit(POOLED).alias(col), F.col("train_count").cast("long"), F.lit(False).alias("kept"))
    return counts.unionByName(pooled)


def frequency_transform(df: DataFrame, fitted: DataFrame, col: str, out: str) -> DataFrame:
    """Replace a category with its training count; rare or unseen categories
    get the pooled count (0 when nothing was pooled)."""
    pooled = fitted.filter(F.col(col) == POOLED).select("train_count").first()
    pooled_count = int(pooled[0]) if pooled else 0
    table = fitted.filter(F.col(col) != POOLED)
    joined = df.join(F.broadcast(table), on=col, how="left")
    return joined.withColumn(
        out, F.when(F.col("kept"), F.col("train_count")).otherwise(F.lit(pooled_count)).cast("long")
    ).drop("kept")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights ``n / (classes * count)`` per class."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    tot = counts.agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("k")).first()
    return counts.withColumn("weight", F.lit(tot["n"]) / (F.lit(tot["k"]) * F.col("rows")))


def label_vocabulary(df: DataFrame, col: str) -> DataFrame:
    """Codes 0..k-1 for the distinct values in binary string order.

    The vocabulary is as large as the number of distinct values; the code
    comes from a window over that (small) table.
    """
    values = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return values.withColumn("code", (F.row_number().over(Window.orderBy(col)) - 1).cast("int"))


def one_hot_columns(categories: Sequence[str], col: str, drop_first: bool = True) -> list:
    """Indicator expressions for sorted ``categories``, optionally without the first."""
    cats = sorted(categories)
    if drop_first:
        cats = cats[1:]
    return [(F.col(col) == F.lit(c)).cast("int").alias(f"{col}={c}") for c in cats]


def standardize_fit(train: DataFrame, cols: Sequence[str]) -> dict:
    """Means and population deviations of ``cols`` over non-null training values."""
    r = train.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    return {c: (r[f"m_{c}"], r[f"s_{c}"]) for c in cols}


def standardize_expr(col: str, mean: float | None, std: float | None, eps: float = 0.0):
    """``(x - mean) / (std + eps)``; 0 for a constant column, null stays null."""
    if mean is None:
        return F.lit(None).cast("double")
    if not std and not eps:
        return F.when(F.col(col).isNotNull(), F.lit(0.0))
    return (F.col(col) - F.lit(mean)) / F.lit((std or 0.0) + eps)


def min_max_fit(train: DataFrame, cols: Sequence[str]) -> dict:
    r = train.agg(*[x for c in cols for x in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).first()
    return {c: (r[f"lo_{c}"], r[f"hi_{c}"]) for c in cols}


def min_max_expr(col: str, lo, hi):
    """``(x - min) / (max - min)``; 0 for a constant column."""
    if lo is None or hi is None or hi == lo:
        return F.when(F.col(col).isNotNull(), F.lit(0.0))
    return (F.col(col).cast("double") - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
