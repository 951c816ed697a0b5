"""Ordered changes to keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACTIONS = ("insert", "update", "delete")


def fold_changes(table: DataFrame, changes: DataFrame, key: str, values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Run each key's changes in order and tell what became of each.

    ``changes`` has ``action``, ``key``, the new ``values`` (null: unchanged),
    the ``order`` columns and ``reason``, which is set where a change is
    refused beforehand.  An insert needs an absent key, an update or delete a
    present one; otherwise ``reason`` becomes ``exists`` or ``unknown_key``.
    Returns the rows of ``table`` (action null) and the changes, each with
    ``reason``, ``present`` (the key exists afterwards) and the values then.

    A refused insert finds the key present and leaves it so, and a refused
    delete finds it absent, so the last of them tells whether the key exists.
    """
    begin = table.select(key, *values, *[F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in (*order, "action", "reason")])
    rows = begin.unionByName(changes.select(key, *values, *order, "action", "reason"))
    ordered = Window.partitionBy(key).orderBy(*[F.asc_nulls_first(c) for c in order])
    open_ = F.col("reason").isNull()
    sets = F.when(open_ & (F.col("action").isNull() | (F.col("action") == "insert")), True).when(
        open_ & (F.col("action") == "delete"), False)
    before = F.coalesce(F.last(sets, True).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    rows = rows.withColumn("was", before).withColumn("reason", F.coalesce(
        "reason", F.when((F.col("action") == "insert") & F.col("was"), "exists").when(
            F.col("action").isin("update", "delete") & ~F.col("was"), "unknown_key")))
    rows = rows.withColumn("present", F.when(F.col("action").isNull(), True).when(
        F.col("reason").isNotNull(), F.col("was")).otherwise(F.col("action") != "delete"))
    # Each accepted insert starts a new row; later updates fill or replace its values.
    starts = F.col("action").isNull() | (F.col("action") == "insert") & F.col("reason").isNull()
    rows = rows.withColumn("life", F.sum(starts.cast("int")).over(ordered))
    within = Window.partitionBy(key, "life").orderBy(*[F.asc_nulls_first(c) for c in order])
    given = lambda c: F.when(F.col("reason").isNull(), F.col(c))
    return rows.select(key, *order, "action", "reason", "present", *[F.last(given(c), True).over(within).alias(c) for c in values])


def snapshot(folded: DataFrame, key: str, values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The table after all changes of ``fold_changes``."""
    last = folded.groupBy(key).agg(F.max(F.struct(*order, "present", *values)).alias("last"))
    return last.filter("last.present").select(key, *[f"last.{c}" for c in values])
