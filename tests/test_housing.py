import numpy as np
import pytest

from cairn.plans import housing as ho
from oracle import assert_same

ORACLES = [
    (ho.housing_describe, ho.HOUSING_DESCRIBE_SQL),
    (ho.housing_correlation, ho.HOUSING_CORRELATION_SQL),
    (ho.price_box_stats, ho.PRICE_BOX_STATS_SQL),
    (ho.price_correlation_top_k, ho.PRICE_CORRELATION_TOP_K_SQL),
    (ho.housing_standardize, ho.HOUSING_STANDARDIZE_SQL),
    (ho.housing_folds, ho.HOUSING_FOLDS_SQL),
]


@pytest.mark.parametrize("fn,sql", ORACLES, ids=[f.__name__ for f, _ in ORACLES])
def test_matches_sql(spark, duck, sf_dir, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


@pytest.fixture(scope="module")
def matrix(duck):
    cols = ", ".join(ho.FEATURES + ["price", "house_id"])
    df = duck.execute(f"select distinct * from housing").df().dropna(subset=ho.FEATURES + ["price"])
    return df


def _scaled(x):
    lo, hi = x.min(0), x.max(0)
    rng = np.where(hi > lo, hi - lo, 1.0)
    return np.where(hi > lo, (x - lo) / rng, 0.0)


def _gd(x, y, alpha, steps, pen=None, lam=0.0):
    X = np.hstack([np.ones((len(x), 1)), x])
    th = np.zeros(X.shape[1])
    losses = []
    n = len(y)
    for _ in range(steps):
        e = X @ th - y
        losses.append((e @ e) / (2 * n))
        g = X.T @ e / n
        if pen == "l2":
            r = lam / n * th
            r[0] = 0
            g = g + r
        if pen == "l1":
            r = lam / n * np.sign(th)
            r[0] = 0
            g = g + r
        th = th - alpha * g
    e = X @ th - y
    losses.append((e @ e) / (2 * n))
    return th, losses


def test_gd_matches_numpy(spark, sf_dir, matrix):
    x = _scaled(matrix[ho.FEATURES].to_numpy(float))
    y = matrix["price"].to_numpy(float)
    th, losses = _gd(x, y, 0.01, 500)
    got = ho.price_gd(spark, sf_dir).orderBy("step").collect()
    assert len(got) == 501
    assert np.allclose([r["loss"] for r in got], losses, rtol=1e-7)
    assert np.allclose(got[0]["theta"], th, rtol=1e-6, atol=1e-9)


def test_penalized_matches_numpy(spark, sf_dir, matrix):
    x = _scaled(matrix[ho.FEATURES].to_numpy(float))
    y = matrix["price"].to_numpy(float)
    got = {r["penalty"]: r for r in ho.price_penalized(spark, sf_dir).collect()}
    for pen in ("l1", "l2"):
        th, losses = _gd(x, y, 0.01, 500, pen, 0.1)
        assert np.allclose(got[pen]["theta"], th, rtol=1e-6, atol=1e-9)
        assert np.isclose(got[pen]["loss"], losses[-1], rtol=1e-7)


def test_ols_residual_laws(spark, sf_dir, matrix):
    coef = {r["term"]: r["coef"] for r in ho.price_ols(spark, sf_dir).collect()}
    x = matrix[ho.FEATURES].to_numpy(float)
    y = matrix["price"].to_numpy(float)
    pred = coef["intercept"] + x @ np.array([coef[f] for f in ho.FEATURES])
    e = y - pred
    assert abs(e.sum()) < 1e-6 * len(y)
    assert np.all(np.abs(x.T @ e) < 1e-5 * np.abs(x).sum(0) + 1e-6)


def test_cv_matches_numpy(spark, sf_dir, matrix):
    got = {r["fold"]: r["mse"] for r in ho.price_cv(spark, sf_dir).collect()}
    x_all = matrix[ho.FEATURES].to_numpy(float)
    y_all = matrix["price"].to_numpy(float)
    fold = matrix["house_id"].to_numpy() % 5
    mses = []
    for f in range(5):
        tr, te = fold != f, fold == f
        lo, hi = x_all[tr].min(0), x_all[tr].max(0)
        rng = np.where(hi > lo, hi - lo, 1.0)
        def sc(x):
            return np.where(hi > lo, (x - lo) / rng, 0.0)

        th, _ = _gd(sc(x_all[tr]), y_all[tr], 0.01, 500)
        pred = np.hstack([np.ones((te.sum(), 1)), sc(x_all[te])]) @ th
        mses.append(np.mean((pred - y_all[te]) ** 2))
        assert np.isclose(got[f], mses[-1], rtol=1e-6)
    assert np.isclose(got[-1], np.mean(mses), rtol=1e-6)


def test_minibatch_with_one_batch_is_full_descent(spark, sf_dir, matrix):
    # Under 4096 rows every epoch is one full batch, so epoch e equals
    # e steps of batch descent.
    assert len(matrix) <= 4096
    mb = ho.price_minibatch(spark, sf_dir).orderBy("epoch").collect()
    gd = ho.price_gd(spark, sf_dir).orderBy("step").collect()
    assert len(mb) == 100
    for r in mb:
        assert np.isclose(r["loss"], gd[r["epoch"]]["loss"], rtol=1e-9)


def test_minibatch_many_batches_beats_descent(spark, sf_dir):
    mb = ho.price_minibatch(spark, sf_dir, batch_size=256).orderBy("epoch").collect()
    gd = ho.price_gd(spark, sf_dir).orderBy("step").collect()
    assert mb[-1]["loss"] <= 1.05 * gd[-1]["loss"]


def test_minibatch_over_ranges(spark, sf_dir, monkeypatch):
    # Several ranges and a last one with what is left.
    monkeypatch.setattr(ho, "BATCHES_PER_RANGE", 3)
    losses = [r["loss"] for r in ho.price_minibatch(spark, sf_dir, batch_size=100, epochs=20).orderBy("epoch").collect()]
    gd = ho.price_gd(spark, sf_dir).orderBy("step").collect()
    assert len(losses) == 20 and losses[-1] < losses[0] < gd[0]["loss"]
    assert losses == [r["loss"] for r in ho.price_minibatch(spark, sf_dir, batch_size=100, epochs=20).orderBy("epoch").collect()]


def test_descent_map_equals_steps():
    rng = np.random.default_rng(1)
    x = np.column_stack([np.ones(25), rng.random((25, 3))])
    theta = np.zeros(3)
    for part in (x[:10], x[10:20], x[20:]):
        theta -= 0.1 * part[:, :3].T @ (part[:, :3] @ theta - part[:, 3]) / len(part)
    assert np.allclose(ho._descent_map(x, 10, 0.1) @ [0, 0, 0, 1], [*theta, 1])


def test_tuning_has_one_best(spark, sf_dir):
    rows = ho.price_tuning(spark, sf_dir).collect()
    assert len(rows) == 12 and sum(r["best"] for r in rows) == 1
    best = [r for r in rows if r["best"]][0]
    assert best["loss"] == min(r["loss"] for r in rows)


def test_low_rank_matches_svd(spark, sf_dir, matrix):
    a = matrix[ho.FEATURES].to_numpy(float)
    got = {r["k"]: r["rel_error"] for r in ho.housing_low_rank(spark, sf_dir).collect()}
    u, s, vt = np.linalg.svd(a, full_matrices=False)
    for k in range(1, 6):
        ak = (u[:, :k] * s[:k]) @ vt[:k]
        assert np.isclose(got[k], np.linalg.norm(a - ak) / np.linalg.norm(a), rtol=1e-5, atol=1e-9)


def test_pca_and_selected_regression_run(spark, sf_dir):
    p = ho.price_pca_regression(spark, sf_dir).first()
    assert 0 < p["explained"] <= 1 and p["test_mse"] > 0
    s = ho.price_selected_regression(spark, sf_dir).collect()
    assert [r["rank"] for r in sorted(s, key=lambda r: r["rank"])] == [1, 2, 3, 4, 5]


def test_metrics_overall_row(spark, sf_dir):
    rows = ho.price_metrics(spark, sf_dir).collect()
    overall = [r for r in rows if r["river"] is None][0]
    assert sum(r["rows"] for r in rows if r["river"] is not None) == overall["rows"]
    assert 0 < overall["r2"] <= 1


def test_descent_map_takes_rows_in_order():
    rng = np.random.default_rng(4)
    x, order = rng.normal(size=(25, 4)), rng.permutation(25)
    assert np.array_equal(ho._descent_map(x, 10, 0.1, order), ho._descent_map(x[order], 10, 0.1))
