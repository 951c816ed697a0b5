"""House prices: profiling, scaling, folds and regression by gradient descent.

All fits share one pattern: a single Spark pass aggregates the moments of
``[1, features, price]`` (per fold or split where needed), a second tiny
pass finds scaling ranges, and the descent itself runs on the 14 x 14
summary.  Work on the rows is therefore two scans however many steps,
grid points or folds a study asks for.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.moments import Moments, moments
from cairn.functions.ranking import hash_rank
from cairn.operators import profiling
from cairn.operators.regression import (
    Normal, affine_moments, design, design_moments, gradient_descent, least_squares,
    min_max_matrix, prediction, regression_metrics,
)
from cairn.operators.transforms import standardize_expr, standardize_fit
from cairn.session import output_dir, prepare
from cairn.sources.store import save_params
from cairn.sources.tables import read_table

FEATURES = ["crime_rate", "zoned_share", "industry_share", "river", "nox", "rooms", "house_age",
            "distance", "highway", "tax", "pupil_ratio", "lower_status"]
NUMERIC = FEATURES + ["price"]
TARGET = "price"
FOLD_SEED = 42
MINIBATCH_SEED = 7
# Batches that one task shuffles and steps through (half a million rows).
BATCHES_PER_RANGE = 128


def load(spark: SparkSession, sf_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, sf_dir, "housing")


def complete_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct rows with every feature and the price present."""
    df = load(spark, sf_dir).distinct()
    return df.dropna(subset=NUMERIC)


def _ranges(df: DataFrame, cols, group=None) -> dict:
    aggs = [x for c in cols for x in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]
    rows = (df.groupBy(group).agg(*aggs) if group is not None else df.agg(*aggs)).collect()
    out = {}
    for r in rows:
        key = r[0] if group is not None else None
        out[key] = ([r[f"lo_{c}"] for c in cols], [r[f"hi_{c}"] for c in cols])
    return out


def _merge_ranges(parts):
    lo = [min(v) for v in zip(*[p[0] for p in parts])]
    hi = [max(v) for v in zip(*[p[1] for p in parts])]
    return lo, hi


def _add(a: Moments, b: Moments) -> Moments:
    return Moments(a.n + b.n, a.s + b.s, a.g + b.g)


def scaled_normal(spark: SparkSession, sf_dir: str) -> tuple[Normal, np.ndarray]:
    rows = complete_rows(spark, sf_dir)
    m = design_moments(rows, FEATURES, TARGET)[None]
    lo, hi = _ranges(rows, FEATURES)[None]
    a = min_max_matrix(lo, hi)
    return Normal.of(affine_moments(m, a)), a


# ------------------------------------------------------------- profiling

def housing_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column."""
    return profiling.describe_numeric(load(spark, sf_dir), NUMERIC).select(
        "column", F.col("count").cast("long"), "mean", "std", "min", "q1", "median", "q3", "max")


HOUSING_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c})::DOUBLE AS min,
  quantile_cont({c}, 0.25)::DOUBLE AS q1, quantile_cont({c}, 0.5)::DOUBLE AS median,
  quantile_cont({c}, 0.75)::DOUBLE AS q3, max({c})::DOUBLE AS max FROM housing"""
    for c in NUMERIC
)


def housing_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson correlation of every pair, lower triangle with diagonal."""
    return profiling.correlation_pairs(load(spark, sf_dir), NUMERIC)


def _corr_sql(a, b):
    return (f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 THEN "
            f"covar_pop(CASE WHEN {b} IS NOT NULL THEN {a} END, CASE WHEN {a} IS NOT NULL THEN {b} END) / "
            f"nullif(stddev_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) * "
            f"stddev_pop(CASE WHEN {a} IS NOT NULL THEN {b} END), 0) END")


HOUSING_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {_corr_sql(a, b)} AS corr FROM housing"
    for i, a in enumerate(NUMERIC) for b in NUMERIC[: i + 1]
)


def price_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Box-plot numbers of price per river flag."""
    return profiling.box_stats(load(spark, sf_dir), "price", by=["river"]).select(
        "river", "n", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers")


PRICE_BOX_STATS_SQL = """
WITH q AS (SELECT river, count(price) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM housing WHERE price IS NOT NULL GROUP BY river)
SELECT q.river, q.n, q.q1, q.median, q.q3,
  min(h.price) FILTER (WHERE h.price >= q.q1 - 1.5 * (q.q3 - q.q1) AND h.price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS low_whisker,
  max(h.price) FILTER (WHERE h.price >= q.q1 - 1.5 * (q.q3 - q.q1) AND h.price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high_whisker,
  count(*) FILTER (WHERE h.price < q.q1 - 1.5 * (q.q3 - q.q1) OR h.price > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM housing h JOIN q ON h.river IS NOT DISTINCT FROM q.river WHERE h.price IS NOT NULL
GROUP BY q.river, q.n, q.q1, q.median, q.q3
"""


def price_correlation_top_k(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """The five features most correlated (in absolute value) with price."""
    return profiling.correlation_top_k(load(spark, sf_dir), FEATURES, TARGET, k).select("feature", "corr", "rank")


PRICE_CORRELATION_TOP_K_SQL = "WITH c AS (" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, {_corr_sql(f, 'price')} AS corr FROM housing" for f in FEATURES
) + """)
SELECT feature, corr, row_number() OVER (ORDER BY abs(corr) DESC, feature)::INTEGER AS rank
FROM c WHERE corr IS NOT NULL QUALIFY rank <= 5
"""


# ------------------------------------------------------------- transforms

def housing_standardize(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Z-scores of every feature fitted on even house ids; the fit is stored."""
    rows = load(spark, sf_dir).distinct()
    fit = standardize_fit(rows.filter(F.col("house_id") % 2 == 0), FEATURES)
    out = out or output_dir(spark, "housing_standardize")
    save_params(spark, f"{out}/scaler", {c: list(v) for c, v in fit.items()})
    return rows.select("house_id", F.array(*[standardize_expr(c, *fit[c]) for c in FEATURES]).alias("z"))


HOUSING_STANDARDIZE_SQL = """
WITH d AS (SELECT DISTINCT * FROM housing),
f AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURES) + """
      FROM d WHERE house_id % 2 = 0)
SELECT house_id, [""" + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END" for c in FEATURES
) + """] AS z FROM d, f
"""


def housing_folds(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Five seeded folds of distinct rows whose sizes differ by at most one."""
    rows = load(spark, sf_dir).distinct()
    ranked = hash_rank(rows.select("house_id"), ["house_id"], FOLD_SEED, rank_col="_rank")
    return ranked.select("house_id", (F.col("_rank") % k).cast("int").alias("fold"))


HOUSING_FOLDS_SQL = """
WITH d AS (SELECT DISTINCT house_id FROM (SELECT DISTINCT * FROM housing)),
h AS (SELECT house_id, ('0x' || substr(md5('42' || '|' || CAST(house_id AS VARCHAR)), 1, 15))::BIGINT AS h FROM d)
SELECT house_id, ((row_number() OVER (ORDER BY h, house_id) - 1) % 5)::INTEGER AS fold FROM h
"""


# ------------------------------------------------------------- regression

def price_ols(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least-squares coefficients and intercept of price on all features."""
    m = design_moments(complete_rows(spark, sf_dir), FEATURES, TARGET)[None]
    theta = least_squares(Normal.of(m))
    terms = ["intercept"] + FEATURES
    return spark.createDataFrame([(t, float(c)) for t, c in zip(terms, theta)], "term string, coef double")


def price_gd(spark: SparkSession, sf_dir: str, alpha: float = 0.01, steps: int = 500) -> DataFrame:
    """500 steps of batch descent on min-max scaled features, with losses."""
    normal, _ = scaled_normal(spark, sf_dir)
    theta, losses = gradient_descent(normal, alpha, steps)
    th = [float(x) for x in theta]
    return spark.createDataFrame(
        [(i, float(l), th) for i, l in enumerate(losses)], "step int, loss double, theta array<double>")


def price_penalized(spark: SparkSession, sf_dir: str, lam: float = 0.1) -> DataFrame:
    """Ridge and lasso-style descent, intercept unpenalised; unpenalised loss."""
    normal, _ = scaled_normal(spark, sf_dir)
    rows = []
    for pen in ("l2", "l1"):
        theta, losses = gradient_descent(normal, 0.01, 500, penalty=pen, lam=lam)
        rows.append((pen, [float(x) for x in theta], float(losses[-1])))
    return spark.createDataFrame(rows, "penalty string, theta array<double>, loss double")


def price_tuning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learning rate x step count grid; the lowest final loss wins."""
    normal, _ = scaled_normal(spark, sf_dir)
    rows = []
    for a in (0.001, 0.005, 0.01, 0.05):
        for s in (200, 500, 1000):
            _, losses = gradient_descent(normal, a, s)
            rows.append([a, s, float(losses[-1])])
    best = min(range(len(rows)), key=lambda i: (rows[i][2], i))
    return spark.createDataFrame([(a, s, l, i == best) for i, (a, s, l) in enumerate(rows)],
                                 "alpha double, steps int, loss double, best boolean")


def _descent_map(x: np.ndarray, batch_size: int, alpha: float, order: np.ndarray | None = None) -> np.ndarray:
    """The steps over consecutive batches of ``[1, features, price]`` rows as one matrix.

    Rows may be taken in another ``order``, a batch at a time, without a second copy.

    A step is affine in theta, so the matrix takes ``[theta, 1]`` before the
    first batch to ``[theta, 1]`` after the last.
    """
    total = np.eye(x.shape[1])
    for at in range(0, len(x), batch_size):
        part = x[at : at + batch_size] if order is None else x[order[at : at + batch_size]]
        gram = part.T @ part / len(part)
        step = np.eye(x.shape[1])
        step[:-1, :-1] -= alpha * gram[:-1, :-1]
        step[:-1, -1] = alpha * gram[:-1, -1]
        total = step @ total
    return total


def price_minibatch(spark: SparkSession, sf_dir: str, batch_size: int = 4096, alpha: float = 0.01,
                    epochs: int = 100) -> DataFrame:
    """Mini-batch descent reshuffled per epoch; full loss after each epoch.

    Rows are dealt once, in seeded random order, to ranges of
    ``BATCHES_PER_RANGE`` batches.  Each epoch shuffles the rows inside every
    range and the order of the ranges; the last range has what is left and
    stays last, so every batch but the last is full.  Tasks compose the steps
    of a range, then those of an epoch, and one small matrix for each epoch
    reaches the driver.
    """
    normal, a = scaled_normal(spark, sf_dir)
    size, d = batch_size * BATCHES_PER_RANGE, len(FEATURES) + 2
    values = [*FEATURES, TARGET]
    ranked = hash_rank(complete_rows(spark, sf_dir), ["house_id", *NUMERIC], MINIBATCH_SEED, rank_col="pos")
    rows = ranked.select(F.floor(F.col("pos") / size).alias("part"), "pos", *[F.col(c).cast("double").alias(c) for c in values])
    last = (normal.n - 1) // size

    def steps(pdf: pd.DataFrame) -> pd.DataFrame:
        part = int(pdf["part"].iloc[0])
        # Plain columns: an array for every row would take several times the memory.
        place = np.argsort(pdf["pos"].to_numpy())
        x = np.column_stack([np.ones(len(pdf)), pdf[values].to_numpy()])[place] @ a.T
        shuffles = [np.random.default_rng((MINIBATCH_SEED, part, e)) for e in range(1, epochs + 1)]
        maps = [_descent_map(x, batch_size, alpha, rng.permutation(len(x))).ravel() for rng in shuffles]
        return pd.DataFrame({"epoch": range(1, epochs + 1), "part": part, "map": maps})

    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        epoch = int(pdf["epoch"].iloc[0])
        pdf = pdf.sort_values("part")
        order = np.random.default_rng((MINIBATCH_SEED, epoch)).permutation(last).tolist() + [last]
        total = np.eye(d)
        for i in order:
            total = pdf["map"].iloc[i].reshape(d, d) @ total
        return pd.DataFrame({"epoch": [epoch], "map": [total.ravel()]})

    maps = rows.groupBy("part").applyInPandas(steps, "epoch int, part long, map array<double>").groupBy(
        "epoch").applyInPandas(compose, "epoch int, map array<double>").collect()
    state, out = np.append(np.zeros(d - 1), 1.0), []
    for r in sorted(maps, key=lambda r: r["epoch"]):
        state = np.reshape(r["map"], (d, d)) @ state
        out.append((r["epoch"], normal.loss(state[:-1])))
    return spark.createDataFrame(out, "epoch int, loss double")


def price_cv(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Five-fold CV (fold = house_id mod 5) of min-max scaled descent.

    One pass gives per-fold moments and ranges; each fold's training
    moments are the total minus the fold, rescaled by its own ranges.
    """
    rows = complete_rows(spark, sf_dir).withColumn("_fold", (F.col("house_id") % k).cast("int"))
    per = design_moments(rows, FEATURES, TARGET, group="_fold")
    ranges = _ranges(rows, FEATURES, group="_fold")
    out = []
    folds = sorted(int(f) for f in per)
    for f in folds:
        others = [o for o in folds if o != f]
        if not others:
            continue
        tot = per[str(others[0])]
        for o in others[1:]:
            tot = _add(tot, per[str(o)])
        lo, hi = _merge_ranges([ranges[o] for o in others])
        a = min_max_matrix(lo, hi)
        theta, _ = gradient_descent(Normal.of(affine_moments(tot, a)), 0.01, 500)
        held = per[str(f)]
        out.append((f, held.n, Normal.of(affine_moments(held, a)).mse(theta)))
    mean = float(np.mean([m for _, _, m in out])) if out else None
    out.append((-1, sum(n for _, n, _ in out), mean))
    return spark.createDataFrame(out, "fold int, rows long, mse double")


def _split_moments(spark, sf_dir):
    rows = complete_rows(spark, sf_dir).withColumn(
        "_split", F.when((F.col("house_id") % 10) <= 2, "test").otherwise("train"))
    return rows, design_moments(rows, FEATURES, TARGET, group="_split")


def price_pca_regression(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Descent on the first five principal components of unscaled features.

    PCA comes from the training moments; score ranges need one pass; test
    error comes from the test moments mapped through the same affine map.
    """
    rows, per = _split_moments(spark, sf_dir)
    tr = per["train"]
    d = len(FEATURES)
    mu = tr.s[1:d + 1] / tr.n
    cov = tr.g[1:d + 1, 1:d + 1] / tr.n - np.outer(mu, mu)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    w = vecs[:, :k]
    explained = float(vals[:k].sum() / vals.sum())
    score_cols = [sum((F.col(f).cast("double") - float(mu[i])) * float(w[i, j]) for i, f in enumerate(FEATURES))
                  for j in range(k)]
    train_rows = rows.filter(F.col("_split") == "train")
    r = train_rows.agg(*[x for j, c in enumerate(score_cols) for x in (F.min(c).alias(f"lo{j}"), F.max(c).alias(f"hi{j}"))]).first()
    lo = [r[f"lo{j}"] for j in range(k)]
    hi = [r[f"hi{j}"] for j in range(k)]
    # [1, x, y] -> [1, scores, y] -> [1, scaled scores, y]
    proj = np.zeros((k + 2, d + 2))
    proj[0, 0] = 1.0
    proj[-1, -1] = 1.0
    for j in range(k):
        proj[j + 1, 1:d + 1] = w[:, j]
        proj[j + 1, 0] = -float(mu @ w[:, j])
    a = min_max_matrix(lo, hi) @ proj
    ntr = Normal.of(affine_moments(tr, a))
    theta, _ = gradient_descent(ntr, 0.01, 500)
    test_mse = Normal.of(affine_moments(per["test"], a)).mse(theta) if "test" in per else None
    return spark.createDataFrame([(explained, ntr.mse(theta), test_mse)],
                                 "explained double, train_mse double, test_mse double")


def price_selected_regression(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Top-5 correlated features on training rows, scaled, fitted, scored."""
    rows, per = _split_moments(spark, sf_dir)
    tr = per["train"]
    d = len(FEATURES)
    cov = tr.g / tr.n - np.outer(tr.s / tr.n, tr.s / tr.n)
    corr = []
    for i, f in enumerate(FEATURES):
        denom = math.sqrt(max(cov[i + 1, i + 1], 0) * max(cov[d + 1, d + 1], 0))
        if denom > 0:
            corr.append((f, cov[i + 1, d + 1] / denom))
    chosen = sorted(corr, key=lambda t: (-abs(t[1]), t[0]))[:k]
    names = [c[0] for c in chosen]
    idx = [FEATURES.index(n) + 1 for n in names]
    sel = np.zeros((len(idx) + 2, d + 2))
    sel[0, 0] = 1.0
    sel[-1, -1] = 1.0
    for j, i in enumerate(idx):
        sel[j + 1, i] = 1.0
    lo, hi = _ranges(rows.filter(F.col("_split") == "train"), names)[None]
    a = min_max_matrix(lo, hi) @ sel
    ntr = Normal.of(affine_moments(tr, a))
    theta, _ = gradient_descent(ntr, 0.01, 500)
    test_mse = Normal.of(affine_moments(per["test"], a)).mse(theta) if "test" in per else None
    return spark.createDataFrame([(n, j + 1, ntr.mse(theta), test_mse) for j, n in enumerate(names)],
                                 "feature string, rank int, train_mse double, test_mse double")


def price_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """MSE, MAE and R-squared of the least-squares fit per river and overall."""
    rows = complete_rows(spark, sf_dir)
    theta = least_squares(Normal.of(design_moments(rows, FEATURES, TARGET)[None]))
    pred = prediction(theta, FEATURES)
    per = regression_metrics(rows, TARGET, pred, by=["river"])
    overall = regression_metrics(rows, TARGET, pred).withColumn("river", F.lit(None).cast("int"))
    return per.unionByName(overall).select("river", "rows", "mse", "mae", "r2")


def housing_low_rank(spark: SparkSession, sf_dir: str, max_k: int = 5) -> DataFrame:
    """Uncentred rank-k approximations: relative error and storage ratio.

    ``||A - A_k||_F^2`` is the sum of the dropped eigenvalues of ``A^T A``,
    so the error follows exactly from the 12 x 12 Gram matrix.
    """
    rows = complete_rows(spark, sf_dir)
    m = moments(rows, F.array(*[F.col(f).cast("double") for f in FEATURES]))[None]
    vals = np.sort(np.clip(np.linalg.eigvalsh(m.g), 0, None))[::-1]
    total = vals.sum()
    n = len(FEATURES)
    out = []
    for k in range(1, max_k + 1):
        err = math.sqrt(max(vals[k:].sum(), 0.0) / total) if total > 0 else 0.0
        out.append((k, err, k * (m.n + n + 1) / (m.n * n)))
    return spark.createDataFrame(out, "k int, rel_error double, ratio double")


def housing_regression_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole price study as one comparison table ``(method, metric, value)``.

    Explore (top correlations), scale, fit by descent, tune, select
    features, fit on principal components and cross-validate; each method
    reports the error it is judged by.
    """
    rows = []
    gd = price_gd(spark, sf_dir).orderBy(F.col("step").desc()).first()
    rows.append(("gradient_descent", "train_mse", 2 * gd["loss"]))
    tuned = price_tuning(spark, sf_dir).filter("best").first()
    rows.append(("tuned", "train_mse", 2 * tuned["loss"]))
    rows.append(("tuned", "alpha", tuned["alpha"]))
    rows.append(("tuned", "steps", float(tuned["steps"])))
    sel = price_selected_regression(spark, sf_dir).first()
    rows.append(("selected_features", "test_mse", sel["test_mse"]))
    pca = price_pca_regression(spark, sf_dir).first()
    rows.append(("principal_components", "test_mse", pca["test_mse"]))
    cv = price_cv(spark, sf_dir).filter("fold = -1").first()
    rows.append(("cross_validated", "mse", cv["mse"]))
    for r in price_metrics(spark, sf_dir).filter(F.col("river").isNull()).collect():
        rows.append(("least_squares", "mse", r["mse"]))
        rows.append(("least_squares", "r2", r["r2"]))
    return spark.createDataFrame(rows, "method string, metric string, value double")
