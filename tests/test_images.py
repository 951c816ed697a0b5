import numpy as np
import pytest

from cairn.plans import images as im
from oracle import assert_same

ORACLES = [
    (im.image_validation, im.IMAGE_VALIDATION_SQL),
    (im.image_catalogue, im.IMAGE_CATALOGUE_SQL),
    (im.crop_windows, im.CROP_WINDOWS_SQL),
    (im.recognition_enrichment, im.RECOGNITION_ENRICHMENT_SQL),
]


@pytest.mark.parametrize("fn,sql", ORACLES, ids=[f.__name__ for f, _ in ORACLES])
def test_matches_sql(spark, duck, sf_dir, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


@pytest.fixture(scope="module")
def valid(duck):
    df = duck.execute("select * from images").df()
    ext = df["path"].str.extract(r"\.([^./]*)$")[0].str.lower()
    ok = ext.isin(["jpg", "jpeg", "png"]) & (df["n_bytes"] <= 2097152) & df["channels"].isin([1, 3])
    ok &= [d is not None and len(d) == h * w * c for d, h, w, c in zip(df["data"], df["height"], df["width"], df["channels"])]
    out = {}
    for _, r in df[ok].iterrows():
        a = np.asarray(r["data"], dtype=np.int64).reshape(r["height"], r["width"], r["channels"])
        if r["channels"] == 3:
            g = np.clip((299 * a[..., 0] + 587 * a[..., 1] + 114 * a[..., 2]) // 1000, 0, 255)
        else:
            g = a[..., 0]
        out[r["image_id"]] = (a, g)
    return out


def resize(g, th, tw):
    H, W = g.shape
    out = np.zeros((th, tw), dtype=np.int64)
    for y in range(th):
        for x in range(tw):
            sy, sx = y * H / th, x * W / tw
            y0, x0 = int(np.floor(sy)), int(np.floor(sx))
            fy, fx = sy - y0, sx - x0
            y1, x1 = min(y0 + 1, H - 1), min(x0 + 1, W - 1)
            v = ((1 - fy) * (1 - fx) * g[y0, x0] + (1 - fy) * fx * g[y0, x1] + fy * (1 - fx) * g[y1, x0]
                 + fy * fx * g[y1, x1])
            out[y, x] = int(np.floor(v))
    return out


def test_grayscale_and_histogram(spark, sf_dir, valid):
    got = {r["image_id"]: r for r in im.image_grayscale(spark, sf_dir).collect()}
    assert set(got) == set(valid)
    for i, (_, g) in valid.items():
        assert list(got[i]["gray"]) == g.ravel().tolist()
    hist = im.intensity_histogram(spark, sf_dir).collect()
    for r in hist[:200]:
        assert (valid[r["image_id"]][1] == r["level"]).sum() == r["count"]


def test_resize(spark, sf_dir, valid):
    got = {r["image_id"]: np.array(r["pixels"]) for r in im.image_resize(spark, sf_dir).collect()}
    for i, (_, g) in valid.items():
        assert np.array_equal(got[i], resize(g, 32, 32).ravel())


def test_equalize(spark, sf_dir, valid):
    got = {r["image_id"]: np.array(r["equalized"]) for r in im.image_equalize(spark, sf_dir).collect()}
    for i, (_, g) in valid.items():
        v = g.ravel()
        levels = np.unique(v)
        if len(levels) == 1:
            exp = v
        else:
            cdf = {l: (v <= l).sum() for l in levels}
            cmin = cdf[levels[0]]
            exp = np.array([np.round(255 * (cdf[x] - cmin) / (v.size - cmin)) for x in v])
        assert np.array_equal(got[i], exp)


def test_lbp_worked_case(spark):
    # A flat 3 x 3 made-up image: centre code 255, border codes 0.
    df = spark.createDataFrame([(1, 3, 3, [7] * 9)], "image_id long, height int, width int, gray array<int>")
    rows = {(r["block"], r["code"]): r["frequency"] for r in im.lbp_frequencies(df, grid=1).collect()}
    assert rows == {(0, 255): 1 / 9, (0, 0): 8 / 9}


def test_lbp_and_profile(spark, sf_dir, valid):
    lbp = {}
    for r in im.lbp_features(spark, sf_dir).collect():
        lbp.setdefault(r["image_id"], {})[(r["block"], r["code"])] = r["frequency"]
    prof = {r["image_id"]: np.array(r["profile"]) for r in im.width_profile(spark, sf_dir).collect()}
    offs = [(-1, -1), (-1, 0), (-1, 1), (0, 1), (1, 1), (1, 0), (1, -1), (0, -1)]
    for i, (_, g) in list(valid.items())[:15]:
        H, W = g.shape
        codes = np.zeros_like(g)
        for y in range(1, H - 1):
            for x in range(1, W - 1):
                codes[y, x] = sum(1 << p for p, (dy, dx) in enumerate(offs) if g[y + dy, x + dx] >= g[y, x])
        bh, bw = H // 4, W // 4
        exp = {}
        for by in range(4):
            for bx in range(4):
                blk = codes[by * bh:(by + 1) * bh, bx * bw:(bx + 1) * bw].ravel()
                for c in np.unique(blk):
                    exp[(4 * by + bx, int(c))] = (blk == c).sum() / (bh * bw)
        assert lbp.get(i, {}).keys() == exp.keys()
        assert all(np.isclose(lbp[i][k], v) for k, v in exp.items())
        rows = (g > 30).sum(1)
        bands = []
        for b in range(20):
            lo, hi = b * H // 20, (b + 1) * H // 20
            bands.append(rows[lo:hi].max() if hi > lo else 0)
        e = np.array(bands) / rows.max() if rows.max() > 0 else np.zeros(20)
        assert np.allclose(prof[i], e)


def test_color_moments_and_cache(spark, sf_dir, valid):
    got = {r["image_id"]: np.array(r["moments"]) for r in im.color_moments(spark, sf_dir).collect()}
    assert set(got) == {i for i, (a, _) in valid.items() if a.shape[2] == 3}
    cache = im.image_feature_cache(spark, sf_dir)
    assert cache.filter("width != 29").count() == 0 and cache.count() == len(got)


def test_glcm_and_topk(spark, sf_dir, valid):
    g = {r["image_id"]: r for r in im.glcm_features(spark, sf_dir).collect()}
    i, (_, gray) = next(iter(valid.items()))
    p = resize(gray, 128, 128)
    feats = []
    for dy, dx in ((0, 1), (-1, 1)):
        m = np.zeros((256, 256))
        for y in range(128):
            for x in range(128):
                yy, xx = y + dy, x + dx
                if 0 <= yy < 128 and xx < 128:
                    m[p[y, x], p[yy, xx]] += 1
        m = m + m.T
        m /= m.sum()
        ii, jj = np.indices(m.shape)
        mu = (m * ii).sum()
        sd = np.sqrt((m * (ii - mu) ** 2).sum())
        corr = 1.0 if sd == 0 else ((m * (ii - mu) * (jj - mu)).sum()) / (sd * sd)
        feats.append([np.sqrt((m ** 2).sum()), (m * (ii - jj) ** 2).sum(), (m / (1 + (ii - jj) ** 2)).sum(), corr])
    exp = np.mean(feats, axis=0)
    assert np.allclose([g[i]["energy"], g[i]["contrast"], g[i]["homogeneity"], g[i]["correlation"]], exp)
    top = im.top_k_classes(spark, sf_dir).collect()
    per = {}
    for r in top:
        per.setdefault(r["image_id"], []).append(r)
    assert set(per) == set(valid)
    for rows in per.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(a["probability"] >= b["probability"] for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("fn", [im.lbp_features, im.glcm_features, im.top_k_classes, im.image_resize])
def test_no_expression_runs_pixel_by_pixel(spark, sf_dir, fn):
    assert "lambda" not in fn(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
