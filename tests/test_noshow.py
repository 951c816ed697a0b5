import numpy as np
import pytest

from cairn.operators.graphs import connected_components
from cairn.plans import noshow as ns
from cairn.plans.appointments import TREE_FEATURES


@pytest.fixture(scope="module")
def clean_rows(duck):
    return duck.execute("""
        select distinct * from appointments""").df().assign(
        lab=lambda d: d["showed_up"].str.strip(" \t").str.upper()
    ).query("lab in ('TRUE', 'FALSE') and age >= 0 and age <= 100 and date_diff >= 0").assign(
        y=lambda d: (d["lab"] == "TRUE").astype(int))


def gini(p, n):
    t = p + n
    return 1 - (p / t) ** 2 - (n / t) ** 2


def best_split(x, y):
    vals = np.unique(x)
    P, N = y.sum(), len(y) - y.sum()
    best = None
    for a, b in zip(vals, vals[1:]):
        t = (a + b) / 2
        left = x <= t
        lp, ln = y[left].sum(), left.sum() - y[left].sum()
        rp, rn = P - lp, N - ln
        g = gini(P, N) - (lp + ln) / len(y) * gini(lp, ln) - (rp + rn) / len(y) * gini(rp, rn)
        if best is None or g > best[1] + 1e-12:
            best = (t, g, int(lp + ln), int(rp + rn))
    return best


def test_best_split_matches_brute_force(spark, sf_dir, clean_rows):
    got = {r["feature"]: r for r in ns.noshow_best_split(spark, sf_dir).collect()}
    y = clean_rows["y"].to_numpy()
    wins = []
    for f in TREE_FEATURES:
        b = best_split(clean_rows[f].to_numpy(float), y)
        if b is None:
            assert f not in got
            continue
        r = got[f]
        assert np.isclose(r["threshold"], b[0]) and np.isclose(r["gain"], b[1])
        assert (r["left_rows"], r["right_rows"]) == (b[2], b[3])
        wins.append((b[1], f))
    assert sum(r["best"] for r in got.values()) == 1


def test_tree_worked_case(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (3.0, 1), (4.0, 1)], "x double, no_show int")
    nodes = ns.grow_tree(df, ["x"], max_depth=4)
    root = nodes[0]
    assert root["feature"] == "x" and root["threshold"] == 2.5
    assert [n["prediction"] for n in nodes if n["feature"] is None] == [0, 1]


def test_tree_job_sizes(spark, sf_dir, clean_rows):
    nodes = {r["node_id"]: r for r in ns.noshow_tree_job(spark, sf_dir).collect()}
    assert nodes[1]["size"] == len(clean_rows)
    for nid, r in nodes.items():
        if r["feature"] is not None:
            assert nodes[2 * nid]["size"] + nodes[2 * nid + 1]["size"] == r["size"]
        assert r["depth"] <= 4


def test_model_job_laws(spark, sf_dir):
    rows = {r["model"]: r for r in ns.noshow_model_job(spark, sf_dir).collect()}
    assert set(rows) == {"forest", "logistic"}
    for r in rows.values():
        assert 0 <= r["auc"] <= 1 and 0 <= r["accuracy"] <= 1


def test_forest_scores_after_graph_rounds(spark, sf_dir, tmp_path):
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y")], "src string, dst string")
    assert {tuple(r) for r in connected_components(links).collect()} == {
        ("a", "a"), ("b", "a"), ("c", "a"), ("x", "x"), ("y", "x")}
    train, test = ns.model_frame(spark, sf_dir, str(tmp_path))
    model = ns.fit_forest(train, trees=3, depth=3)
    scored = ns._p1(model.transform(ns._assemble(test))).agg({"probability": "min"}).first()[0]
    assert 0 <= scored <= 1


def test_stored_forest_scores_like_the_model(spark, sf_dir, tmp_path):
    train, test = ns.model_frame(spark, sf_dir, str(tmp_path))
    model = ns.fit_forest(train, trees=6, depth=5)
    model.write().save(str(tmp_path / "forest"))
    own = ns.forest_scores(test, str(tmp_path / "forest"), [(2, 3), (6, 5)])
    both = ns._p1(model.transform(ns._assemble(own))).select("probability", "p0", "p1").toPandas()
    assert len(both) and np.allclose(both["probability"], both["p1"]) and both["p0"].between(0, 1).all()


def test_cross_validation_with_few_trees(spark, sf_dir, tmp_path):
    rows = ns.noshow_cv(spark, sf_dir, str(tmp_path), k=3, trees=(2, 5), depths=(2, 4)).collect()
    assert [(r.trees, r.depth) for r in rows] == [(2, 2), (2, 4), (5, 2), (5, 4)]
    assert sum(r.chosen for r in rows) == 1 and all(0.4 < r.mean_auc <= 1 and r.std_auc >= 0 for r in rows)
    assert max(rows, key=lambda r: r.mean_auc).chosen


def test_logistic_ranks_no_shows_first(spark, sf_dir):
    rows = ns.noshow_logistic(spark, sf_dir).toPandas()
    assert (rows["predicted"] == (rows["probability"] >= 0.5)).all()
    assert rows.loc[rows["actual"] == 1, "probability"].mean() > rows.loc[rows["actual"] == 0, "probability"].mean()
