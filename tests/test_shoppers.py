import numpy as np
import pytest

from cairn.operators import clustering, neighbors
from cairn.plans import shoppers as sh
from oracle import assert_same

ORACLES = [
    (sh.shopper_min_max_scale, sh.SHOPPER_MIN_MAX_SCALE_SQL),
    (sh.shopper_knn, sh.SHOPPER_KNN_SQL),
    (sh.shopper_radius_pairs, sh.SHOPPER_RADIUS_PAIRS_SQL),
    (sh.shopper_mixed_distance, sh.SHOPPER_MIXED_DISTANCE_SQL),
]


@pytest.mark.parametrize("fn,sql", ORACLES, ids=[f.__name__ for f, _ in ORACLES])
def test_matches_sql(spark, duck, sf_dir, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


@pytest.fixture(scope="module")
def pts(duck):
    df = duck.execute("select customer_id, annual_income_k::double x, spending_score::double y from shoppers order by customer_id").df()
    return df["customer_id"].to_numpy(), df[["x", "y"]].to_numpy()


def lloyd(xy, k):
    c = xy[:k].copy()
    for _ in range(300):
        d = ((xy[:, None, :] - c[None]) ** 2).sum(2)
        lab = d.argmin(1)
        new = c.copy()
        for j in range(k):
            if (lab == j).any():
                new[j] = xy[lab == j].mean(0)
        if np.array_equal(new, c):
            break
        c = new
    d = ((xy[:, None, :] - c[None]) ** 2).sum(2)
    return c, d.argmin(1), d.min(1)


def silhouette(xy, lab):
    d = np.sqrt(((xy[:, None, :] - xy[None]) ** 2).sum(2))
    ks = np.unique(lab)
    s = np.zeros(len(xy))
    for i in range(len(xy)):
        own = lab == lab[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == k].mean() for k in ks if k != lab[i])
        s[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0
    return s.mean()


def test_kmeans_matches_numpy(spark, sf_dir, pts):
    _, xy = pts
    c, lab, d = lloyd(xy, 5)
    got = sorted(sh.shopper_kmeans(spark, sf_dir).collect(), key=lambda r: r["centre"])
    for j, r in enumerate(got):
        assert np.allclose([r["income"], r["score"]], c[j])
        assert r["size"] == (lab == j).sum()
        assert np.isclose(r["inertia"], d[lab == j].sum())


def test_sweep_silhouette_matches_numpy(spark, sf_dir, pts):
    _, xy = pts
    rows = {r["k"]: r for r in sh.shopper_k_sweep(spark, sf_dir).collect()}
    assert sum(r["chosen"] for r in rows.values()) == 1
    for k in (2, 5):
        c, lab, d = lloyd(xy, k)
        assert np.isclose(rows[k]["cost"], d.sum())
        assert np.isclose(rows[k]["silhouette"], silhouette(xy, lab), atol=1e-9)


def test_dbscan_matches_numpy(spark, sf_dir, pts):
    ids, xy = pts
    d = np.sqrt(((xy[:, None, :] - xy[None]) ** 2).sum(2))
    near = d <= 3.0
    core = near.sum(1) >= 5
    label = {}
    for i in np.nonzero(core)[0]:
        if i in label:
            continue
        stack, comp = [i], set()
        while stack:
            u = stack.pop()
            if u in comp:
                continue
            comp.add(u)
            stack.extend(v for v in np.nonzero(near[u] & core)[0] if v not in comp)
        cid = min(ids[u] for u in comp)
        for u in comp:
            label[u] = cid
    expect = {}
    for i in range(len(ids)):
        if core[i]:
            expect[ids[i]] = (label[i], True)
        else:
            cs = [label[j] for j in np.nonzero(near[i] & core)[0]]
            expect[ids[i]] = (min(cs) if cs else -1, False)
    got = {r["customer_id"]: (r["cluster_id"], r["is_core"]) for r in sh.shopper_dbscan(spark, sf_dir).collect()}
    assert got == expect


def test_k_distance_eps_matches_numpy(spark, sf_dir, pts):
    _, xy = pts
    d = np.sqrt(((xy[:, None, :] - xy[None]) ** 2).sum(2))
    np.fill_diagonal(d, np.inf)
    s = np.sort(np.sort(d, axis=1)[:, 3])[::-1]
    g = np.diff(s)
    got = {r["rule"]: (r["idx"], r["eps"]) for r in sh.shopper_k_distance_eps(spark, sf_dir).collect()}
    i = int(np.argmin(g))
    assert got["steepest"] == (i, s[i])
    i = int(np.argmax(g))
    assert got["flattest"] == (i, s[i])


def test_cluster_quality_and_sampled(spark, sf_dir, pts):
    _, xy = pts
    _, lab, _ = lloyd(xy, 5)
    q = {r["labeling"]: r for r in sh.shopper_cluster_quality(spark, sf_dir).collect()}
    exact = silhouette(xy, lab)
    assert np.isclose(q["kmeans"]["silhouette"], exact)
    samp = sh.shopper_silhouette_sampled(spark, sf_dir).first()
    assert abs(samp["silhouette"] - exact) <= 0.02


def test_gmm_and_kprototypes_laws(spark, sf_dir, pts):
    ids, xy = pts
    g = sh.shopper_gmm(spark, sf_dir).collect()
    assert np.isclose(sum(r["weight"] for r in g), 1.0) and sum(r["size"] for r in g) == len(ids)
    kp = sh.shopper_kprototypes(spark, sf_dir).collect()
    assert sum(r["size"] for r in kp) == len(ids)


def test_density_levels_nest(spark, sf_dir):
    rows = sh.shopper_density_levels(spark, sf_dir).collect()
    by = {}
    for r in rows:
        by.setdefault(r["level"], {})[r["customer_id"]] = r["cluster_id"]
    lv = sorted(by)
    for lo, hi in zip(lv, lv[1:]):
        groups = {}
        for cid, c in by[lo].items():
            if c >= 0:
                groups.setdefault(c, set()).add(by[hi][cid])
        assert all(len(v) == 1 and -1 not in v for v in groups.values())


def test_fits_from_several_starts_share_their_rounds(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(c, 4, (60, 2)) for c in ((0, 0), (30, 5), (10, 40), (50, 50))])
    df = spark.createDataFrame([(i, float(a), float(b), i % 3 + 1) for i, (a, b) in enumerate(x)], "cell long, x double, y double, w int")
    context = spark.sparkContext
    context.setJobGroup("several starts", "k-means from several starts")
    fits = clustering.kmeans_fits(df, ["x", "y"], [x[:k] for k in range(2, 9)], weight="w")
    jobs = len(context.statusTracker().getJobIdsForGroup("several starts"))
    context.setJobGroup("other tests", "")
    assert jobs <= max(f[3] for f in fits) + 1 < sum(f[3] for f in fits)
    for k, (centres, sizes, inertia, _) in zip(range(2, 9), fits):
        d2 = ((x[:, None] - centres) ** 2).sum(axis=2)
        near, w = d2.argmin(axis=1), np.arange(len(x)) % 3 + 1
        assert np.allclose(sizes, np.bincount(near, w, k)) and np.isclose(inertia.sum(), (d2.min(axis=1) * w).sum())
        assert all(np.allclose(np.average(x[near == j], axis=0, weights=w[near == j]), centres[j]) for j in set(near))
    labelled = df.select("*", *[clustering.nearest(["x", "y"], f[0]).alias(f"l{i}") for i, f in enumerate(fits)])
    labels = [f"l{i}" for i in range(len(fits))]
    one_by_one = [neighbors.mean_silhouette(labelled, ["x", "y"], name) for name in labels[:2]]
    assert np.allclose(neighbors.mean_silhouettes(labelled, ["x", "y"], labels)[:2], one_by_one)
