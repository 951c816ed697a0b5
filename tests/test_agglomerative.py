import numpy as np
import pytest

from cairn.operators import agglomerative
from cairn.plans import shoppers


def one_by_one(points, k):
    """Ward's method as stated: the cheapest pair first, ties by smallest ids."""
    groups = {i: [np.array(p, float)] for i, p in enumerate(points)}
    while len(groups) > k:
        best = None
        ids = sorted(groups)
        mid = {i: np.mean(groups[i], axis=0) for i in ids}
        for a in ids:
            for b in ids:
                if a < b:
                    n, m = len(groups[a]), len(groups[b])
                    cost = round(float(n * m / (n + m) * ((mid[a] - mid[b]) ** 2).sum()), 9)
                    if best is None or (cost, a, b) < best:
                        best = (cost, a, b)
        groups[best[1]] += groups.pop(best[2])
    return sorted((i, len(g), round(float(((g - np.mean(g, axis=0)) ** 2).sum()), 6)) for i, g in groups.items())


@pytest.mark.parametrize("seed, tile", [(1, 1024), (2, 12), (3, 6)])
def test_tiles_equal_one_by_one(spark, monkeypatch, seed, tile):
    monkeypatch.setattr(agglomerative, "TILE", tile)
    # Whole numbers on a small grid, so many merges cost the same.
    points = np.random.default_rng(seed).integers(0, 14, (60, 2)).tolist()
    table = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(points)], "id long, x double, y double")
    tree = agglomerative.ward_tree(table, "id", ["x", "y"])
    for k in (2, 5, 9):
        found = sorted((c["id"], c["n"], round(c["wss"], 6)) for c in agglomerative.cut_tree(tree, k))
        assert found == one_by_one(points, k)


def test_few_and_no_points(spark):
    rows = [(4, 1.0, 1.0), (2, 1.0, 1.0), (3, None, 1.0)]
    table = spark.createDataFrame(rows, "id long, x double, y double")
    clusters = lambda t: [(c["id"], c["n"]) for c in agglomerative.cut_tree(agglomerative.ward_tree(t, "id", ["x", "y"]), 5)]
    assert clusters(table) == [(2, 2)] and clusters(table.limit(0)) == []


def test_shoppers_all_belong(spark, sf_dir):
    rows = shoppers.shopper_agglomerative(spark, sf_dir).collect()
    assert len(rows) == 5 and sum(r["size"] for r in rows) == spark.read.parquet(f"{sf_dir}/shoppers.parquet").count()
