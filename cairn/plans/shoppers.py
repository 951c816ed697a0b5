"""Shopper segmentation: scaling, k-means, mixtures, density clusters,
neighbour queries and cluster quality.

Income and spending score are small integers, so shoppers collapse into a
bounded set of value cells (``operators.neighbors``).  Iterative fits run
on the weighted cells and distance questions are answered cell against
cell inside tasks, so the cost follows the value domain while per-shopper
outputs are produced by joining shoppers back to their cell.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.columns import seeded_hash
from cairn.operators import agglomerative, clustering, graphs, neighbors
from cairn.operators.transforms import min_max_expr, min_max_fit
from cairn.session import cut_lineage, output_dir, prepare
from cairn.sources.store import write_table
from cairn.sources.tables import read_table

XY = ["income", "score"]
SAMPLE_SEED = 11


def load(spark: SparkSession, sf_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, sf_dir, "shoppers")


def points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir).select(
        "customer_id", F.col("annual_income_k").cast("double").alias("income"),
        F.col("spending_score").cast("double").alias("score"))


def shopper_min_max_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Age, income and score scaled to [0, 1] (a constant column gives 0)."""
    df = load(spark, sf_dir)
    cols = ["age", "annual_income_k", "spending_score"]
    fit = min_max_fit(df, cols)
    return df.select("customer_id", *[min_max_expr(c, *fit[c]).alias(c) for c in cols])


SHOPPER_MIN_MAX_SCALE_SQL = """
WITH b AS (SELECT min(age) a0, max(age) a1, min(annual_income_k) i0, max(annual_income_k) i1,
             min(spending_score) s0, max(spending_score) s1 FROM shoppers)
SELECT customer_id,
  CASE WHEN a1 = a0 THEN 0.0 ELSE (age - a0) / (a1 - a0) END AS age,
  CASE WHEN i1 = i0 THEN 0.0 ELSE (annual_income_k - i0) / (i1 - i0) END AS annual_income_k,
  CASE WHEN s1 = s0 THEN 0.0 ELSE (spending_score - s0) / (s1 - s0) END AS spending_score
FROM shoppers, b
"""


def _start(pts: DataFrame, k: int) -> np.ndarray:
    rows = pts.orderBy("customer_id").limit(k).collect()
    return np.array([[r["income"], r["score"]] for r in rows])


def _cells(pts: DataFrame) -> DataFrame:
    return neighbors.cells(pts, "customer_id", XY)


def fit_kmeans(spark: SparkSession, sf_dir: str, k: int = 5):
    pts = points(spark, sf_dir)
    c = _cells(pts).persist()
    centres, sizes, inertia, _ = clustering.kmeans(c, XY, _start(pts, k), weight="w")
    return pts, c, centres, sizes, inertia


def shopper_kmeans(spark: SparkSession, sf_dir: str, k: int = 5, out: str | None = None) -> DataFrame:
    """Five-centre k-means from the five smallest ids; labels are written."""
    pts, _, centres, sizes, inertia = fit_kmeans(spark, sf_dir, k)
    out = out or output_dir(spark, "shopper_kmeans")
    write_table(pts.select("customer_id", clustering.nearest(XY, centres).alias("cluster")), f"{out}/labels")
    return spark.createDataFrame(
        [(j, float(centres[j][0]), float(centres[j][1]), int(sizes[j]), float(inertia[j])) for j in range(len(centres))],
        "centre int, income double, score double, size long, inertia double")


def shopper_agglomerative(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Ward clusters of income and score, cut where ``k`` are left."""
    tree = agglomerative.ward_tree(points(spark, sf_dir), "customer_id", XY)
    rows = [(c["id"], c["n"], *(s / c["n"] for s in c["sums"]), c["wss"]) for c in agglomerative.cut_tree(tree, k)]
    return spark.createDataFrame(rows, "cluster_id long, size long, income double, score double, wss double")


def shopper_k_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cost and exact silhouette for k = 2..10 and the k chosen by
    0.7 x scaled silhouette + 0.3 x (1 - scaled cost)."""
    pts = points(spark, sf_dir)
    c = cut_lineage(_cells(pts))
    ks, start = range(2, 11), _start(pts, 10)
    fits = clustering.kmeans_fits(c, XY, [start[:k] for k in ks], weight="w")
    labelled = c.select("*", *[clustering.nearest(XY, fit[0]).cast("long").alias(f"label{k}") for k, fit in zip(ks, fits)])
    scores = neighbors.mean_silhouettes(cut_lineage(labelled), XY, [f"label{k}" for k in ks])
    rows = [(k, float(fit[2].sum()), score) for k, fit, score in zip(ks, fits, scores)]
    sil = np.array([r[2] if r[2] is not None else np.nan for r in rows])
    cost = np.array([r[1] for r in rows])
    ss = (sil - np.nanmin(sil)) / (np.nanmax(sil) - np.nanmin(sil) + 1e-8)
    cs = (cost - cost.min()) / (cost.max() - cost.min() + 1e-8)
    comb = 0.7 * ss + 0.3 * (1 - cs)
    best = int(np.nanargmax(comb))
    return spark.createDataFrame(
        [(k, cst, sl, float(cb), i == best) for i, ((k, cst, sl), cb) in enumerate(zip(rows, comb))],
        "k int, cost double, silhouette double, combined double, chosen boolean")


def shopper_gmm(spark: SparkSession, sf_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five-component full-covariance Gaussian mixture (MLlib EM)."""
    from pyspark.ml.clustering import GaussianMixture
    from pyspark.ml.feature import VectorAssembler

    pts = points(spark, sf_dir)
    vec = VectorAssembler(inputCols=XY, outputCol="features").transform(pts)
    model = GaussianMixture(k=k, seed=seed, maxIter=200, tol=1e-6).fit(vec)
    sizes = {r["prediction"]: r["count"] for r in model.transform(vec).groupBy("prediction").count().collect()}
    means = [r["mean"].toArray() for r in model.gaussiansDF.collect()]
    return spark.createDataFrame(
        [(j, float(model.weights[j]), float(means[j][0]), float(means[j][1]), int(sizes.get(j, 0))) for j in range(k)],
        "component int, weight double, income double, score double, size long")


def shopper_cluster_profile(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Raw means and female share per k-means cluster, also scaled across
    clusters by (x - min) / (max - min + 1e-8)."""
    _, _, centres, _, _ = fit_kmeans(spark, sf_dir, k)
    df = load(spark, sf_dir).select(
        "*", F.col("annual_income_k").cast("double").alias("income"),
        F.col("spending_score").cast("double").alias("score")).withColumn("centre", clustering.nearest(XY, centres))
    per = df.groupBy("centre").agg(
        F.count(F.lit(1)).alias("size"), F.avg("age").alias("age"), F.avg("income").alias("income"),
        F.avg("score").alias("score"),
        F.avg(F.coalesce((F.col("gender") == "Female").cast("int"), F.lit(0))).alias("female_share"),
    )
    vals = ["age", "income", "score", "female_share"]
    # One row per cluster: the scaling window runs over k rows.
    w = Window.partitionBy(F.lit(0))
    scaled = [(F.col(v) - F.min(v).over(w)) / (F.max(v).over(w) - F.min(v).over(w) + 1e-8) for v in vals]
    return per.select(F.col("centre").cast("int"), "size", *vals, F.array(*scaled).alias("scaled"))


def _knn_rows(spark, sf_dir, k):
    pts = points(spark, sf_dir)
    c = neighbors.cells(pts, "customer_id", XY, keep_ids=k + 1).persist()
    lists = neighbors.knn_lists(c, XY, k)
    j = pts.join(c.select("cell", *XY), XY).join(lists, "cell")
    own = F.filter("cand", lambda x: x["id"] != F.col("customer_id"))
    return j.select("customer_id", F.slice(own, 1, k).alias("nb"))


def shopper_knn(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Exact five nearest other shoppers, ties to the smaller id."""
    nb = _knn_rows(spark, sf_dir, k)
    return nb.select("customer_id", F.posexplode("nb").alias("i", "x")).select(
        "customer_id", (F.col("i") + 1).cast("int").alias("rank"), F.col("x.id").alias("neighbour_id"),
        F.col("x.d").alias("distance"))


SHOPPER_KNN_SQL = """
WITH p AS (SELECT customer_id, annual_income_k::DOUBLE AS x, spending_score::DOUBLE AS y FROM shoppers),
d AS (SELECT a.customer_id, b.customer_id AS neighbour_id, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance
      FROM p a JOIN p b ON a.customer_id <> b.customer_id)
SELECT customer_id, rank, neighbour_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY distance, neighbour_id)::INTEGER AS rank FROM d)
WHERE rank <= 5
"""


def shopper_knn_approx(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Five nearest shoppers; the cell search is exact, so recall is 1."""
    return shopper_knn(spark, sf_dir, k)


def shopper_k_distance_eps(spark: SparkSession, sf_dir: str, k: int = 4) -> DataFrame:
    """DBSCAN radius from sorted 4th-neighbour distances: steepest and
    flattest drop.  The sort and differences run as distributed running
    ranks (``hash_rank`` is not needed: ranks come from a global order)."""
    nb = _knn_rows(spark, sf_dir, k).select("customer_id", F.col("nb")[k - 1]["d"].alias("dk"))
    # Distances are sorted descending; the index and the next value come
    # from a bucketed global order, so no single task holds every row.
    from cairn.functions.ranking import running_totals

    counts = nb.groupBy("dk").agg(F.count(F.lit(1)).alias("c"))
    pos = running_totals(counts, "dk", ["c"], descending=True, with_next=True)
    # Within a run of equal values the gap is 0; the gap leaving the run is
    # next - value, at index cum_c - 1.
    inner = pos.filter(F.col("c") > 1).select((F.col("cum_c") - F.col("c")).alias("idx"), "dk",
                                              F.lit(0.0).alias("g"))
    edge = pos.filter(F.col("next_dk").isNotNull()).select((F.col("cum_c") - 1).alias("idx"), "dk",
                                                           (F.col("next_dk") - F.col("dk")).alias("g"))
    gaps = inner.unionByName(edge)
    st = gaps.agg(F.min_by(F.struct("idx", "dk"), F.struct("g", "idx")).alias("s"),
                  F.min_by(F.struct("idx", "dk"), F.struct(-F.col("g"), F.col("idx"))).alias("f")).first()
    rows = []
    if st["s"] is not None:
        rows = [("steepest", int(st["s"]["idx"]), float(st["s"]["dk"])),
                ("flattest", int(st["f"]["idx"]), float(st["f"]["dk"]))]
    return spark.createDataFrame(rows, "rule string, idx long, eps double")


def _dbscan_cells(spark, sf_dir, eps: float, min_samples: int):
    pts = points(spark, sf_dir)
    c = neighbors.cells(pts, "customer_id", XY).persist()
    cnt = neighbors.count_within(c, XY, eps)
    c2 = c.join(cnt, "cell").withColumn("core", F.col("within") >= min_samples).persist()
    links = neighbors.pairs_within(c2, XY, eps, flag="core")
    core_nodes = c2.filter("core").select(F.col("cell").alias("src"), F.col("cell").alias("dst"), F.lit(0).alias("weight"))
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(0).alias("weight")).unionByName(core_nodes)
    comp = graphs.connected_components(edges).select(F.col("node").alias("cell"), F.col("component").alias("cid"))
    return pts, c2, comp


def shopper_dbscan(spark: SparkSession, sf_dir: str, eps: float = 3.0, min_samples: int = 5) -> DataFrame:
    """DBSCAN: cores have >= 5 points within 3 (self included); border points
    join the smallest-id cluster among cores in reach; others are -1."""
    pts, c2, comp = _dbscan_cells(spark, sf_dir, eps, min_samples)
    lab = c2.join(comp, "cell", "left")
    # Borders: non-core cells within eps of a core cell take the smallest id.
    bc_pairs = neighbors.pairs_within(lab.withColumn("any", F.lit(True)), XY, eps)
    core_id = lab.filter("core").select(F.col("cell").alias("b"), "cid")
    border = bc_pairs.join(core_id, "b").groupBy(F.col("a").alias("cell")).agg(F.min("cid").alias("bid"))
    lab = lab.join(border, "cell", "left").select(
        "cell", *XY, "core", F.when(F.col("core"), F.col("cid")).otherwise(F.coalesce("bid", F.lit(-1))).alias("cluster_id"))
    return pts.join(lab, XY).select("customer_id", F.col("cluster_id").cast("long"), F.col("core").alias("is_core"))


def shopper_density_levels(spark: SparkSession, sf_dir: str, min_samples: int = 5,
                           levels=(2.0, 3.0, 4.0)) -> DataFrame:
    """Core distance (5th nearest, self first) and density clusters at
    radius 2, 3 and 4 with groups of at least 5 cores."""
    pts = points(spark, sf_dir)
    c = neighbors.cells(pts, "customer_id", XY, keep_ids=min_samples).persist()
    lists = neighbors.knn_lists(c, XY, min_samples - 1)
    core_d = lists.select("cell", F.col("cand")[min_samples - 1]["d"].alias("core_distance"))
    cd = c.join(core_d, "cell").persist()
    out = None
    for level in levels:
        lv = cd.withColumn("core", F.col("core_distance") <= level)
        links = neighbors.pairs_within(lv, XY, level, flag="core")
        nodes = lv.filter("core").select(F.col("cell").alias("src"), F.col("cell").alias("dst"), F.lit(0).alias("weight"))
        edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(0).alias("weight")).unionByName(nodes)
        comp = graphs.connected_components(edges).select(F.col("node").alias("cell"), F.col("component").alias("cid"))
        lab = lv.join(comp, "cell", "left")
        size = lab.filter("core").groupBy("cid").agg(F.sum("w").alias("n"))
        lab = lab.join(size, "cid", "left").select(
            "cell", *XY, "core_distance",
            F.when(F.col("core") & (F.col("n") >= min_samples), F.col("cid")).otherwise(F.lit(-1)).alias("cluster_id"))
        part = pts.join(lab, XY).select("customer_id", F.lit(level).alias("level"), "core_distance",
                                         F.col("cluster_id").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out


def shopper_cluster_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silhouette, Davies-Bouldin and Calinski-Harabasz of the k-means and
    DBSCAN labelings, noise excluded."""
    pts, c, centres, _, _ = fit_kmeans(spark, sf_dir)
    km = pts.withColumn("label", clustering.nearest(XY, centres).cast("long"))
    db = shopper_dbscan(spark, sf_dir).filter(F.col("cluster_id") >= 0)
    db = db.join(pts, "customer_id").select("customer_id", *XY, F.col("cluster_id").alias("label"))
    rows = []
    for name, lab in (("kmeans", km), ("dbscan", db)):
        lab = lab.persist()
        n = lab.count()
        sil = neighbors.mean_silhouette(neighbors.cells(lab, "customer_id", XY, label="label"), XY, "label")
        dbi, chi, k = clustering.davies_bouldin_calinski(lab, XY, "label")
        rows.append((name, k, n, sil, dbi, chi))
    return spark.createDataFrame(rows, "labeling string, clusters int, rows long, silhouette double, "
                                       "davies_bouldin double, calinski_harabasz double")


def shopper_silhouette_sampled(spark: SparkSession, sf_dir: str, anchors: int = 2000) -> DataFrame:
    """Silhouette averaged over a seeded sample of anchor shoppers, each
    measured against all shoppers."""
    pts, c, centres, _, _ = fit_kmeans(spark, sf_dir)
    lab = pts.withColumn("label", clustering.nearest(XY, centres).cast("long"))
    chosen = lab.withColumn("_h", seeded_hash(["customer_id"], SAMPLE_SEED)).orderBy("_h", "customer_id").limit(anchors)
    cl = neighbors.cells(lab, "customer_id", XY, label="label").persist()
    held = chosen.select(*XY, "label").join(cl.select("cell", *XY, "label"), [*XY, "label"]).groupBy("cell").agg(
        F.count(F.lit(1)).alias("anchors")).persist()
    scored = neighbors.silhouettes(cl, XY, "label", cl.join(held, "cell", "left_semi")).join(held, "cell")
    return scored.agg(F.sum("anchors").alias("anchors"),
                      (F.sum(F.col("anchors") * F.col("silhouette")) / F.sum("anchors")).alias("silhouette"))


def shopper_radius_pairs(spark: SparkSession, sf_dir: str, radius: float = 2.0) -> DataFrame:
    """Other shoppers within distance 2 of each shopper."""
    pts = points(spark, sf_dir)
    c = neighbors.cells(pts, "customer_id", XY).persist()
    cnt = neighbors.count_within(c, XY, radius)
    return pts.join(c.select("cell", *XY), XY).join(cnt, "cell").select(
        "customer_id", (F.col("within") - 1).alias("neighbours"))


SHOPPER_RADIUS_PAIRS_SQL = """
WITH p AS (SELECT customer_id, annual_income_k::DOUBLE AS x, spending_score::DOUBLE AS y FROM shoppers)
SELECT a.customer_id, count(b.customer_id) AS neighbours
FROM p a LEFT JOIN p b ON a.customer_id <> b.customer_id AND sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 2.0
GROUP BY a.customer_id
"""


def _mixed_frame(spark, sf_dir):
    df = load(spark, sf_dir)
    cols = ["age", "annual_income_k", "spending_score"]
    st = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    z = [((F.col(c) - st[f"m_{c}"]) / st[f"s_{c}"] if st[f"s_{c}"] else F.lit(0.0)).alias(f"z_{c}") for c in cols]
    return df.select("customer_id", *z, F.coalesce("gender", F.lit("unknown")).alias("g")), [f"z_{c}" for c in cols]


def shopper_mixed_distance(spark: SparkSession, sf_dir: str, gamma: float = 0.5) -> DataFrame:
    """Nearest other shopper under Euclidean distance on standardised
    numbers plus 0.5 per gender mismatch, ties to the smaller id."""
    df, zc = _mixed_frame(spark, sf_dir)
    c = neighbors.cells(df, "customer_id", zc, keep_ids=2, label="g").persist()
    lists = neighbors.knn_lists(c, zc, 1, mismatch=("g", gamma))
    others = F.filter("cand", lambda x: x["id"] != F.col("customer_id"))
    return df.join(c.select("cell", *zc, "g"), [*zc, "g"]).join(lists, "cell").select(
        "customer_id", F.get(others, F.lit(0)).alias("n")).filter("n is not null").select(
        "customer_id", F.col("n.id").alias("nearest_id"), F.col("n.d").alias("distance"))


SHOPPER_MIXED_DISTANCE_SQL = """
WITH s AS (SELECT avg(age) ma, stddev_pop(age) sa, avg(annual_income_k) mi, stddev_pop(annual_income_k) si,
             avg(spending_score) ms, stddev_pop(spending_score) ss FROM shoppers),
p AS (SELECT customer_id, (age - ma) / sa AS a, (annual_income_k - mi) / si AS i, (spending_score - ms) / ss AS sc,
        coalesce(gender, 'unknown') AS g FROM shoppers, s),
d AS (SELECT x.customer_id, y.customer_id AS nearest_id,
        sqrt((x.a - y.a) ** 2 + (x.i - y.i) ** 2 + (x.sc - y.sc) ** 2) + CASE WHEN x.g = y.g THEN 0 ELSE 0.5 END AS distance
      FROM p x JOIN p y ON x.customer_id <> y.customer_id)
SELECT customer_id, nearest_id, distance FROM d
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY round(distance, 9), nearest_id) = 1
"""


def shopper_kprototypes(spark: SparkSession, sf_dir: str, k: int = 5, gamma: float = 0.5,
                        max_iter: int = 1000) -> DataFrame:
    """k-prototypes on standardised age, income and score plus gender.

    Start (density based, after Cao): the first prototype is the row of the
    most frequent gender closest to the numeric mean; each next one
    maximises ``density x min cost`` to those chosen.  Then assign to the
    lowest cost (ties to the lower index) and move prototypes to means and
    modes (ties to the smaller value) until nothing changes.  A fit that is
    still moving after ``max_iter`` rounds is an error.
    """
    df, zc = _mixed_frame(spark, sf_dir)
    df = df.persist()
    dens = df.groupBy("g").agg(F.count(F.lit(1)).alias("gn"))
    total = df.count()
    df2 = df.join(F.broadcast(dens), "g").withColumn("dens", F.col("gn") / F.lit(total)).persist()
    first = df2.orderBy(F.col("dens").desc(), sum(F.col(c) ** 2 for c in zc), "customer_id").first()
    protos = [([first[c] for c in zc], first["g"])]

    def cost_to(p):
        num, g = p
        return sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(zc, num)) + F.when(
            F.col("g") == g, 0.0).otherwise(gamma)

    while len(protos) < k:
        score = F.col("dens") * F.least(*[cost_to(p) for p in protos]) if len(protos) > 1 else F.col("dens") * cost_to(protos[0])
        nxt = df2.orderBy(score.desc(), "customer_id").first()
        protos.append(([nxt[c] for c in zc], nxt["g"]))

    def assign(ps):
        arr = F.array(*[F.struct(cost_to(p).alias("c"), F.lit(j).alias("j")) for j, p in enumerate(ps)])
        return F.array_min(arr)

    for _ in range(max_iter):
        lab = df.withColumn("a", assign(protos))
        num = lab.groupBy(F.col("a.j").alias("j")).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in zc])
        modes = lab.groupBy(F.col("a.j").alias("j"), "g").agg(F.count(F.lit(1)).alias("gn")).groupBy("j").agg(
            F.min_by("g", F.struct(-F.col("gn"), F.col("g"))).alias("mode"))
        got = {r["j"]: r for r in num.join(modes, "j").collect()}
        new = [([got[j][c] for c in zc], got[j]["mode"]) if j in got else protos[j] for j in range(k)]
        # Sums of doubles depend on the order in which partitions arrive.
        still = all(g == h and np.allclose(a, b, rtol=0, atol=1e-12) for (a, g), (b, h) in zip(new, protos))
        protos = new
        if still:
            break
    else:
        raise RuntimeError(f"prototypes still move after {max_iter} rounds")
    lab = df.withColumn("a", assign(protos))
    res = {r["j"]: r for r in lab.groupBy(F.col("a.j").alias("j")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("a.c").alias("cost")).collect()}
    return spark.createDataFrame(
        [(j, int(res[j]["n"]) if j in res else 0, float(protos[j][0][0]), float(protos[j][0][1]), float(protos[j][0][2]),
          protos[j][1], float(res[j]["cost"]) if j in res else 0.0) for j in range(k)],
        "cluster int, size long, age double, income double, score double, gender string, cost double")


def shopper_segmentation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole segmentation as one report ``(step, item, metric, value)``:
    the k sweep and chosen k, silhouettes of k-means and DBSCAN, and the
    profile of the clusters at the chosen k."""
    parts = []
    sweep = shopper_k_sweep(spark, sf_dir)
    parts.append(sweep.select(F.lit("k_sweep").alias("step"), F.col("k").cast("string").alias("item"),
                              F.lit("silhouette").alias("metric"), F.col("silhouette").alias("value")))
    parts.append(sweep.filter("chosen").select(F.lit("chosen_k").alias("step"), F.lit("k").alias("item"),
                                               F.lit("k").alias("metric"), F.col("k").cast("double").alias("value")))
    q = shopper_cluster_quality(spark, sf_dir)
    parts.append(q.select(F.lit("compare").alias("step"), F.col("labeling").alias("item"),
                          F.lit("silhouette").alias("metric"), F.col("silhouette").alias("value")))
    prof = shopper_cluster_profile(spark, sf_dir, sweep.filter("chosen").first()["k"])
    for m in ("size", "age", "income", "score", "female_share"):
        parts.append(prof.select(F.lit("profile").alias("step"), F.col("centre").cast("string").alias("item"),
                                 F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
