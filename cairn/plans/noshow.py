"""No-show prediction: exact Gini splits and trees, weighted forest and
logistic models, and the whole train-and-evaluate study.

Exact split search needs, per feature, class counts at every distinct value
in value order.  Counts are a partial aggregation; the ordered running sums
come from ``running_totals``, which spreads one feature's values over many
tasks, so neither a hot value nor a continuous feature lands in one task.
A tree grows one level per job: rows carry their node id and the split
table of a level is broadcast (it has at most 2^depth rows).
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.columns import norm_upper
from cairn.functions.ranking import running_totals
from cairn.operators import evaluation, forests
from cairn.operators.transforms import class_weights, frequency_fit, frequency_transform
from cairn.plans.appointments import TREE_FEATURES, clean, load, stratified_split
from cairn.session import cut_lineage, output_dir
from cairn.sources.store import save_params, write_table

FLAGS = ["scholarship", "hipertension", "diabetes", "alcoholism", "handcap", "sms_received"]
MODEL_FEATURES = ["age_band", "area_freq", *FLAGS, "flag_sum", "date_diff", "scheduled_wd", "appointment_wd"]


def _gini(p, n):
    tot = p + n
    return F.lit(1.0) - (p / tot) ** 2 - (n / tot) ** 2


def split_candidates(rows: DataFrame, features, label: str = "no_show", node: str | None = None) -> DataFrame:
    """Every candidate split ``(node, feature, threshold, gain, left, right)``.

    Thresholds are midpoints of adjacent distinct values; ``<=`` goes left.
    """
    by = [node] if node else []
    long = rows.select(*by, F.col(label).cast("long").alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("fi"), F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
        for i, f in enumerate(features)])).alias("r")).select(*by, "r.fi", "r.feature", "r.v", "_y")
    counts = long.groupBy(*by, "fi", "feature", "v").agg(F.sum("_y").alias("p"), F.sum(1 - F.col("_y")).alias("n"))
    tot = counts.groupBy(*by, "fi").agg(F.sum("p").alias("all_p"), F.sum("n").alias("all_n"))
    run = running_totals(counts, "v", ["p", "n"], by=by + ["fi"], with_next=True)
    c = run.join(F.broadcast(tot), by + ["fi"]).filter(F.col("next_v").isNotNull())
    lp, ln_ = F.col("cum_p"), F.col("cum_n")
    rp, rn = F.col("all_p") - lp, F.col("all_n") - ln_
    total = F.col("all_p") + F.col("all_n")
    gain = _gini(F.col("all_p"), F.col("all_n")) - (lp + ln_) / total * _gini(lp, ln_) - (rp + rn) / total * _gini(rp, rn)
    return c.select(*by, "fi", "feature", ((F.col("v") + F.col("next_v")) / 2).alias("threshold"),
                    gain.alias("gain"), (lp + ln_).cast("long").alias("left_rows"),
                    (rp + rn).cast("long").alias("right_rows"))


def best_per_feature(cands: DataFrame, by=()) -> DataFrame:
    return cands.groupBy(*by, "fi", "feature").agg(
        F.min_by(F.struct("threshold", "gain", "left_rows", "right_rows"),
                 F.struct(-F.col("gain"), F.col("threshold"))).alias("b")
    ).select(*by, "fi", "feature", "b.*")


def noshow_best_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Best Gini threshold per numeric feature, and the overall winner."""
    rows = clean(load(spark, sf_dir))
    best = best_per_feature(split_candidates(rows, TREE_FEATURES)).persist()
    win = best.orderBy(F.col("gain").desc(), "fi").first()
    return best.select("feature", "threshold", "gain", "left_rows", "right_rows",
                       ((F.col("fi") == (win["fi"] if win else -1))).alias("best"))


def grow_tree(rows: DataFrame, features, label: str = "no_show", max_depth: int = 4,
              min_samples_split: int = 2) -> list[dict]:
    """Exact CART by Gini, one level per job.  Returns the node table."""
    data = cut_lineage(rows.select(*features, F.col(label).cast("long").alias("_y")).withColumn("node", F.lit(1).cast("long")))
    nodes = []
    frontier_ids = [1]
    for depth in range(max_depth + 1):
        stats = {r["node"]: r for r in data.groupBy("node").agg(
            F.count(F.lit(1)).alias("n"), F.sum("_y").alias("p")).collect()}
        splittable = []
        level = []
        for nid in frontier_ids:
            st = stats.get(nid)
            if st is None:
                continue
            n, p = st["n"], st["p"]
            imp = 1.0 - (p / n) ** 2 - ((n - p) / n) ** 2
            level.append({"node_id": nid, "depth": depth, "size": n, "impurity": imp,
                          "feature": None, "threshold": None, "prediction": 1 if p > n - p else 0})
            if depth < max_depth and n >= min_samples_split and 0 < p < n:
                splittable.append(nid)
        splits = {}
        if splittable:
            sub = data.filter(F.col("node").isin(splittable)).withColumnRenamed("_y", label)
            best = best_per_feature(split_candidates(sub, features, label, node="node"), by=["node"])
            for r in best.filter(F.col("gain") > 0).groupBy("node").agg(
                    F.min_by(F.struct("feature", "threshold"), F.struct(-F.col("gain"), F.col("fi"), F.col("threshold"))).alias("s")).collect():
                splits[r["node"]] = (r["s"]["feature"], r["s"]["threshold"])
        for rec in level:
            if rec["node_id"] in splits:
                rec["feature"], rec["threshold"] = splits[rec["node_id"]]
        nodes.extend(level)
        if not splits:
            break
        route = None
        for nid, (f, t) in splits.items():
            cond = (F.col("node") == nid)
            child = F.when(F.col(f).cast("double") <= t, 2 * nid).otherwise(2 * nid + 1)
            route = F.when(cond, child) if route is None else route.when(cond, child)
        data = cut_lineage(data.filter(F.col("node").isin(list(splits))).withColumn("node", route.cast("long")))
        frontier_ids = [c for nid in splits for c in (2 * nid, 2 * nid + 1)]
    return nodes


def tree_predict(nodes: list[dict], df: DataFrame):
    """Route each row down the node table (a nested ``when``)."""
    by_id = {n["node_id"]: n for n in nodes}

    def expr(nid):
        n = by_id[nid]
        if n["feature"] is None:
            return F.lit(n["prediction"])
        return F.when(F.col(n["feature"]).cast("double") <= n["threshold"], expr(2 * nid)).otherwise(expr(2 * nid + 1))

    return expr(1)


def noshow_tree_job(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Exact Gini tree of depth 4 on clean rows; node table and accuracy stored."""
    rows = clean(load(spark, sf_dir)).persist()
    nodes = grow_tree(rows, TREE_FEATURES)
    table = spark.createDataFrame(
        [(n["node_id"], n["depth"], n["size"], n["impurity"], n["feature"], n["threshold"], n["prediction"]) for n in nodes],
        "node_id long, depth int, size long, impurity double, feature string, threshold double, prediction int")
    out = out or output_dir(spark, "noshow_tree_job")
    write_table(table, f"{out}/nodes")
    acc = rows.agg(F.avg((tree_predict(nodes, rows) == F.col("no_show")).cast("double"))).first()[0]
    save_params(spark, f"{out}/training_accuracy", {"accuracy": acc})
    return spark.read.parquet(f"{out}/nodes")


# ----------------------------------------------------------------- models

def model_frame(spark: SparkSession, sf_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Clean, split and featurise appointments; returns (train, test).

    Quarantines rows failing the label or range rules, writes the split
    column and the fitted area-frequency table.
    """
    from cairn.plans.appointments import validated

    raw = load(spark, sf_dir)
    v = validated(raw)
    write_table(v.filter(F.col("reason").isin("bad_label", "missing_age", "age_range", "negative_lead")),
                f"{out}/quarantine")
    rows = clean(raw)
    keys = rows.columns[:-1]
    split = stratified_split(rows, "no_show", keys)
    write_table(split, f"{out}/split")
    split = spark.read.parquet(f"{out}/split").withColumn("area", norm_upper("neighbourhood"))
    train = split.filter(F.col("split") == "train")
    fitted = frequency_fit(train, "area", 10)
    write_table(fitted, f"{out}/area_counts")
    enc = frequency_transform(split, spark.read.parquet(f"{out}/area_counts"), "area", "area_freq")
    a = F.col("age")
    feats = enc.select(
        "appointment_id", F.col("no_show").cast("int").alias("no_show"), "split",
        F.when(a < 18, 0).when(a < 35, 1).when(a < 60, 2).otherwise(3).alias("age_band"),
        F.col("area_freq").cast("double").alias("area_freq"),
        *[(F.col(f) > 0).cast("int").alias(f) for f in FLAGS],  # handcap counts up to 4
        sum((F.col(f) > 0).cast("int") for f in FLAGS).alias("flag_sum"),
        "date_diff", F.weekday("scheduled_day").alias("scheduled_wd"),
        F.weekday("appointment_day").alias("appointment_wd"),
    )
    w = class_weights(feats.filter(F.col("split") == "train"), "no_show").select("no_show", F.col("weight").alias("w"))
    feats = feats.join(F.broadcast(w), "no_show", "left").fillna({"w": 1.0})
    # Small as the table is, fitting and scoring it keep every core busy.
    cores = spark.sparkContext.defaultParallelism
    write_table(feats.repartition(cores, "appointment_id", "sms_received"), f"{out}/features")
    feats = spark.read.parquet(f"{out}/features")
    return feats.filter(F.col("split") == "train"), feats.filter(F.col("split") == "test")


def _assemble(df: DataFrame, cols=MODEL_FEATURES):
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(df)


def fit_forest(train: DataFrame, trees: int = 300, depth: int = 12, seed: int = 42) -> forests.Forest:
    return forests.fit_forest(train, MODEL_FEATURES, "no_show", "w", trees, depth, seed=seed)


def forest_scores(rows: DataFrame, folder: str, settings: Sequence[tuple[int, int]]) -> DataFrame:
    """Score ``rows`` by a stored forest and by smaller forests within it.

    Adds ``p0``, ``p1``, ... for the (trees, depth) ``settings``.
    """
    score = forests.scorer(rows.sparkSession.read.parquet(folder), settings)
    scored = rows.withColumn("_p", score(F.array(*[F.col(f).cast("double") for f in MODEL_FEATURES])))
    return scored.select(*rows.columns, *[F.col("_p")[i].alias(f"p{i}") for i in range(len(settings))])


def _p1(df):
    from pyspark.ml.functions import vector_to_array

    return df.withColumn("probability", vector_to_array("probability")[1])


def noshow_forest(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Class-weighted forest; impurity importances with rank and test AUC."""
    out = out or output_dir(spark, "noshow_forest")
    train, test = model_frame(spark, sf_dir, out)
    model = fit_forest(train)
    model.write().overwrite().save(f"{out}/forest")
    scored = cut_lineage(_p1(model.transform(_assemble(test))).select("no_show", "probability"))
    auc = evaluation.auc_of(scored, "no_show", "probability")
    rows = sorted(zip(MODEL_FEATURES, model.importances().tolist()), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(f, v, i + 1, auc) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int, test_auc double")


def fit_logistic(spark, train: DataFrame, out: str | None, C: float = 100.0):
    """Standardise by training mean and population deviation, then fit a
    class-weighted L2 logistic model (``regParam = 1 / (C * sum w)``)."""
    from pyspark.ml.classification import LogisticRegression

    st = train.agg(*[x for c in MODEL_FEATURES for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))],
                   F.sum("w").alias("sw")).first()
    scaler = {c: (st[f"m_{c}"], st[f"s_{c}"]) for c in MODEL_FEATURES}

    def scale(df):
        return df.select("*", *[((F.col(c) - m) / s if s else F.lit(0.0)).alias(f"z_{c}") for c, (m, s) in scaler.items()])

    zcols = [f"z_{c}" for c in MODEL_FEATURES]
    lr = LogisticRegression(labelCol="no_show", featuresCol="features", weightCol="w", maxIter=1000,
                            regParam=1.0 / (C * st["sw"]), elasticNetParam=0.0, standardization=False)
    model = lr.fit(_assemble(scale(train), zcols))
    if out:
        save_params(spark, f"{out}/logistic", {"scaler": scaler, "coefficients": model.coefficients.toArray().tolist(),
                                               "intercept": model.intercept})
    return model, lambda df: _p1(model.transform(_assemble(scale(df), zcols)))


def noshow_logistic(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Held-out probabilities of the weighted logistic model."""
    out = out or output_dir(spark, "noshow_logistic")
    train, test = model_frame(spark, sf_dir, out)
    _, score = fit_logistic(spark, train, out)
    s = score(test)
    return s.select("appointment_id", "sms_received", F.col("no_show").alias("actual"), "probability",
                    (F.col("probability") >= 0.5).cast("int").alias("predicted"))


def noshow_cv(spark: SparkSession, sf_dir: str, out: str | None = None, k: int = 5,
              trees: Sequence[int] = (100, 300), depths: Sequence[int] = (8, 12)) -> DataFrame:
    """Forest settings by five-fold stratified CV AUC on training rows; the
    winner is refitted on all training rows and stored.

    Each fold fits the largest forest once and scores the others within it.
    """
    from cairn.functions.ranking import hash_rank

    out = out or output_dir(spark, "noshow_cv")
    train, _ = model_frame(spark, sf_dir, out)
    folded = hash_rank(train, ["appointment_id", "sms_received"], 7, by=["no_show"], rank_col="_r")
    folded = cut_lineage(folded.withColumn("fold", (F.col("_r") % k).cast("int")).drop("_r"))
    settings = [(t, d) for t in sorted(trees) for d in sorted(depths)]

    def fold_aucs(fold: int) -> list[float]:
        forest = fit_forest(folded.filter(F.col("fold") != fold), max(trees), max(depths))
        forest.write().overwrite().save(f"{out}/fold-{fold}")
        scored = cut_lineage(forest_scores(folded.filter(F.col("fold") == fold), f"{out}/fold-{fold}", settings))
        return [evaluation.auc_of(scored, "no_show", f"p{i}") for i in range(len(settings))]

    # Side by side, the folds fill the gaps between the many short jobs of a fit.
    with ThreadPool(k) as pool:
        aucs = np.array(pool.map(fold_aucs, range(k), chunksize=1))
    means, spreads = aucs.mean(axis=0), aucs.std(axis=0)
    best = min(range(len(settings)), key=lambda i: (-means[i], settings[i]))
    fit_forest(train, *settings[best]).write().overwrite().save(f"{out}/forest")
    return spark.createDataFrame(
        [(t, d, float(means[i]), float(spreads[i]), i == best) for i, (t, d) in enumerate(settings)],
        "trees int, depth int, mean_auc double, std_auc double, chosen boolean")


def noshow_model_job(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Whole study: clean, split, featurise, fit forest and logistic model,
    and evaluate both on held-out rows at the chosen threshold."""
    out = out or output_dir(spark, "noshow_model_job")
    train, test = model_frame(spark, sf_dir, out)
    forest = fit_forest(train)
    forest.write().overwrite().save(f"{out}/forest")
    _, score = fit_logistic(spark, train, out)
    results = []
    for name, scored in (("forest", _p1(forest.transform(_assemble(test)))), ("logistic", score(test))):
        scored = scored.select("no_show", "probability").persist()
        auc = evaluation.auc_of(scored, "no_show", "probability")
        t = evaluation.pick_threshold(scored, "no_show", "probability", 0.3, 0.5).first()["threshold"]
        m = evaluation.binary_metrics(scored, "no_show", "probability", t)
        results.append((name, m["rows"], m["positives"], auc, m["accuracy"], m["precision"], m["recall"], m["f1"], t))
    res = spark.createDataFrame(results, "model string, test_rows long, positives long, auc double, accuracy double, "
                                         "precision double, recall double, f1 double, threshold double")
    write_table(res, f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")
