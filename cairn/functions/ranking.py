"""Global ranks and running totals without a single-partition window.

A window with no ``partitionBy`` moves every row into one task.  The helpers
here split the ordering key into ranges first, total each range, broadcast
the (small) table of range offsets and finish with a window inside each
range, so the work stays spread over the cluster however large the input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import seeded_hash

# Rows aimed for in one range of a ranking window.
ROWS_PER_RANGE = 1 << 20
# Largest offset table that is broadcast; beyond it a shuffle join is used.
BROADCAST_ROWS = 1 << 20


def _join_small(df: DataFrame, small: DataFrame, on: list[str], rows: int) -> DataFrame:
    side = F.broadcast(small) if rows <= BROADCAST_ROWS else small
    return df.join(side, on=on, how="left")


def hash_rank(
    df: DataFrame,
    keys: Sequence[str],
    seed: int,
    by: Sequence[str] = (),
    rank_col: str = "hash_rank",
    group_size_col: str | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add a 0-based rank of each row within ``by`` in seeded-hash order.

    The order is ``(seeded_hash(keys, seed), keys)``, so it is a uniform
    pseudo-random permutation that does not depend on partitioning.  The
    hash's top bits split each group into ranges of about ``rows_per_range``
    rows, each of which one task sorts, so wide rows need shorter ranges; ``by`` should have few values (classes, not ids).
    """
    by = list(by)
    h = df.withColumn("_hash_rank_key", seeded_hash(list(keys), seed))
    sizes = h.groupBy(*by).agg(F.count(F.lit(1)).alias("_hash_rank_size")) if by else h.agg(
        F.count(F.lit(1)).alias("_hash_rank_size")
    )
    size_rows = sizes.collect()
    largest = max([r["_hash_rank_size"] for r in size_rows] or [0])
    bits = 0 if largest <= rows_per_range else min(16, math.ceil(math.log2(largest / rows_per_range)))
    h = h.withColumn("_hash_rank_range", F.shiftright("_hash_rank_key", 60 - bits) if bits else F.lit(0).cast("long"))
    counts = h.groupBy(*by, "_hash_rank_range").agg(F.count(F.lit(1)).alias("_hash_rank_count"))
    before = Window.partitionBy(*by).orderBy("_hash_rank_range").rowsBetween(
        Window.unboundedPreceding, -1
    ) if by else Window.orderBy("_hash_rank_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_hash_rank_offset", F.coalesce(F.sum("_hash_rank_count").over(before), F.lit(0))).drop("_hash_rank_count")
    if group_size_col and by:
        offsets = offsets.join(sizes.withColumnRenamed("_hash_rank_size", group_size_col), on=by, how="left")
    elif group_size_col:
        offsets = offsets.withColumn(group_size_col, F.lit(largest).cast("long"))
    n_small = len(size_rows) * (1 << bits)
    ranked = _join_small(h, offsets, by + ["_hash_rank_range"], n_small)
    w = Window.partitionBy(*by, "_hash_rank_range").orderBy("_hash_rank_key", *keys)
    return ranked.withColumn(rank_col, F.col("_hash_rank_offset") + F.row_number().over(w) - 1).drop(
        "_hash_rank_key", "_hash_rank_range", "_hash_rank_offset"
    )


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
    with_next: bool = False,
    ranges: int = 64,
    prefix: str = "cum_",
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Running sums of ``sum_cols`` in ``order_col`` order within ``by``.

    Each row gets ``cum_<c>`` = total of ``c`` over rows of its group whose
    key is at or before its own (equal keys share a value).  With
    ``with_next`` (rows distinct in ``by`` + key) it also gets
    ``next_<order_col>``, the following key of its group, or null.  Ranges
    come from approximate quantiles of the key; exactness does not depend on
    them, only the spread of work does.  With ``then_by`` (columns that make
    the order strict) sums are per row in ``(key, then_by)`` order instead of
    per key.
    """
    by = list(by)
    sign = -1 if descending else 1
    keyed = df.withColumn("_k", (F.col(order_col) * sign).cast("double"))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = keyed.agg(F.percentile_approx("_k", probs, 10000).alias("c")).first()["c"] or []
    cuts = sorted(set(float(c) for c in cuts if c is not None))
    cut_arr = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    keyed = keyed.withColumn("_b", F.size(F.filter(cut_arr, lambda c: c < F.col("_k"))).cast("int"))
    totals = keyed.groupBy(*by, "_b").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_cols], F.min("_k").alias("_first")
    )
    order = Window.partitionBy(*by).orderBy("_b") if by else Window.orderBy("_b")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "_b",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
        F.lead("_first").over(order).alias("_next_first"),
    )
    n_small = ranges * max(1, offsets.select(*by).distinct().count() if by else 1)
    out = keyed.join(F.broadcast(offsets) if n_small <= BROADCAST_ROWS else offsets,
                     on=by + ["_b"], how="left")
    inside = Window.partitionBy(*by, "_b").orderBy("_k", *then_by)
    if then_by:
        w = inside.rowsBetween(Window.unboundedPreceding, 0)
    else:
        w = inside.rangeBetween(Window.unboundedPreceding, 0)
    for c in sum_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_o_{c}") + F.sum(c).over(w))
    if with_next:
        nxt = F.coalesce(F.lead("_k").over(inside), F.col("_next_first")) * sign
        out = out.withColumn(f"next_{order_col}", nxt)
    return out.drop("_k", "_b", "_next_first", *[f"_o_{c}" for c in sum_cols])
