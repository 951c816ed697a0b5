"""Model evaluation: curves, thresholds, confusion counts and reports.

Curves are built from one count per distinct score, then distributed running
sums (``running_totals``) in descending score order; no step gathers the
rows of a whole table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.ranking import running_totals


def score_counts(df: DataFrame, actual: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score."""
    y = F.col(actual).cast("int")
    return df.groupBy(F.col(score).cast("double").alias("t")).agg(
        F.sum(y).cast("long").alias("p"), F.sum(1 - y).cast("long").alias("n")
    )


def _curve_points(df: DataFrame, actual: str, score: str) -> tuple[DataFrame, int, int]:
    counts = score_counts(df, actual, score)
    totals = counts.agg(F.sum("p").alias("P"), F.sum("n").alias("N")).first()
    pos, neg = int(totals["P"] or 0), int(totals["N"] or 0)
    pts = running_totals(counts.withColumn("one", F.lit(1)), "t", ["p", "n", "one"], descending=True)
    return pts, pos, neg


def roc_curve(df: DataFrame, actual: str, score: str) -> DataFrame:
    """ROC points at each distinct score, plus the (0, 0) start, and the AUC.

    ``idx`` 0 is the start point; then thresholds in descending order.  The
    trapezoid area is summed per distinct score as
    ``n_t * (TP_above + p_t / 2) / (N * P)``, which needs no ordering step.
    """
    pts, pos, neg = _curve_points(df, actual, score)
    P, N = F.lit(float(pos)), F.lit(float(neg))
    auc_row = pts.agg(
        F.try_divide(F.sum(F.col("n") * (F.col("cum_p") - F.col("p") / 2.0)), P * N).alias("auc")
    )
    auc = auc_row.first()["auc"]
    curve = pts.select(
        F.col("cum_one").cast("int").alias("idx"),
        F.col("t").alias("threshold"),
        F.try_divide(F.col("cum_n").cast("double"), N).alias("fpr"),
        F.try_divide(F.col("cum_p").cast("double"), P).alias("tpr"),
    )
    start = df.sparkSession.createDataFrame(
        [(0, None, 0.0 if neg else None, 0.0 if pos else None)],
        "idx int, threshold double, fpr double, tpr double",
    )
    return curve.unionByName(start).withColumn("auc", F.lit(auc).cast("double"))


def pr_curve(df: DataFrame, actual: str, score: str) -> DataFrame:
    """Precision and recall of ``score >= t`` at every distinct score ``t``."""
    pts, pos, _ = _curve_points(df, actual, score)
    return pts.select(
        F.col("t").alias("threshold"),
        (F.col("cum_p") / (F.col("cum_p") + F.col("cum_n"))).alias("precision"),
        (F.col("cum_p") / F.lit(pos) if pos else F.lit(0.0)).cast("double").alias("recall"),
        (F.col("cum_p") + F.col("cum_n")).cast("long").alias("predicted_positive"),
    )


def pick_threshold(
    df: DataFrame, actual: str, score: str, min_precision: float = 0.3, default: float = 0.5
) -> DataFrame:
    """Lowest threshold meeting the precision floor whose recall beats the
    recall at ``default``; else ``default``.  Also returns the base rate."""
    y = F.col(actual).cast("int")
    s = F.col(score).cast("double")
    base = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(y).alias("P"),
        F.sum(F.when(s >= default, y)).alias("tp0"),
        F.count_if(s >= default).alias("pp0"),
    ).first()
    pos = int(base["P"] or 0)
    r0 = (base["tp0"] or 0) / pos if pos else 0.0
    p0 = (base["tp0"] or 0) / base["pp0"] if base["pp0"] else 0.0
    curve = pr_curve(df, actual, score)
    best = (
        curve.filter((F.col("precision") >= min_precision) & (F.col("recall") > F.lit(r0)))
        .agg(F.min_by(F.struct("threshold", "precision", "recall"), "threshold").alias("b"))
        .first()["b"]
    )
    if best is None:
        t, p, r = default, p0, r0
    else:
        t, p, r = best["threshold"], best["precision"], best["recall"]
    rate = pos / base["rows"] if base["rows"] else None
    return df.sparkSession.createDataFrame(
        [(float(t), float(p), float(r), float(r0), rate)],
        "threshold double, precision double, recall double, default_recall double, base_rate double",
    )


def classification_report(df: DataFrame, actual: str, predicted: str, classes=(0, 1)) -> DataFrame:
    """Confusion cells, per-class precision/recall/F1, macro and weighted
    means and accuracy, as one long table keyed by ``kind``.  0/0 gives 0."""
    spark = df.sparkSession
    cells = df.groupBy(F.col(actual).cast("int").alias("a"), F.col(predicted).cast("int").alias("p")).agg(
        F.count(F.lit(1)).alias("c")
    )
    got = {(r["a"], r["p"]): r["c"] for r in cells.collect()}
    rows = []
    total = sum(got.values())
    for a in classes:
        for p in classes:
            rows.append(("cell", a, p, got.get((a, p), 0), None, None, None, None))
    stats = []
    for c in classes:
        tp = got.get((c, c), 0)
        pred = sum(v for (a, p), v in got.items() if p == c)
        sup = sum(v for (a, p), v in got.items() if a == c)
        prec = tp / pred if pred else 0.0
        rec = tp / sup if sup else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        stats.append((prec, rec, f1, sup))
        rows.append(("class", c, None, None, prec, rec, f1, sup))
    k = len(classes)
    macro = [sum(s[i] for s in stats) / k for i in range(3)]
    weighted = [sum(s[i] * s[3] for s in stats) / total if total else 0.0 for i in range(3)]
    rows.append(("macro", None, None, None, *macro, total))
    rows.append(("weighted", None, None, None, *weighted, total))
    acc = sum(got.get((c, c), 0) for c in classes) / total if total else 0.0
    rows.append(("accuracy", None, None, None, acc, acc, acc, total))
    return spark.createDataFrame(
        rows,
        "kind string, actual int, predicted int, count long, precision double, recall double, f1 double, support long",
    )


def binary_metrics(df: DataFrame, actual: str, prob: str, threshold: float) -> dict:
    """Accuracy, precision, recall and F1 of class 1 at ``prob >= threshold``."""
    y = F.col(actual).cast("int")
    yhat = (F.col(prob) >= threshold).cast("int")
    r = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(y).alias("P"),
        F.sum(y * yhat).alias("tp"),
        F.sum(yhat).alias("pp"),
        F.sum((y == yhat).cast("int")).alias("ok"),
    ).first()
    n, P, tp, pp = r["n"], r["P"] or 0, r["tp"] or 0, r["pp"] or 0
    prec = tp / pp if pp else 0.0
    rec = tp / P if P else 0.0
    f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
    return {"rows": n, "positives": P, "accuracy": (r["ok"] or 0) / n if n else 0.0,
            "precision": prec, "recall": rec, "f1": f1}


def auc_of(df: DataFrame, actual: str, score: str) -> float | None:
    """Area under the ROC curve with ties handled as trapezoids."""
    return roc_curve(df, actual, score).select("auc").first()["auc"]
