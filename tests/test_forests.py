import numpy as np
import pandas as pd
import pytest

from cairn.operators import forests


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    frame = pd.DataFrame({"a": rng.integers(0, 90, 6000), "b": rng.integers(0, 3, 6000), "c": rng.random(6000).round(2)})
    frame["y"] = (rng.random(6000) < np.where(frame["a"] > 40, 0.8, 0.2)).astype(int)
    frame["w"] = 1.0 + frame["y"]
    return spark.createDataFrame(frame)


def grown(rows, **other):
    forest = forests.fit_forest(rows, ["a", "b", "c"], "y", "w", trees=5, depth=6, share=0.6, **other)
    return forest, forest.nodes.toPandas().sort_values(["tree", "node"], ignore_index=True)


def test_large_nodes_are_split_like_small_ones(rows):
    _, whole = grown(rows)
    for small in (400, 0):  # the upper levels, then all of them, from histograms of all tasks
        _, parts = grown(rows, small=small)
        pd.testing.assert_frame_equal(whole, parts)


def test_trees_are_whole(rows):
    forest, nodes = grown(rows)
    assert set(nodes["tree"]) == set(range(5)) and nodes["node"].max() < 2**7 and nodes["share"].between(0, 1).all()
    for _, tree in nodes.groupby("tree"):
        inner = tree.loc[tree["feature"].notna(), "node"]
        assert set(tree["node"]) == {1, *(2 * inner), *(2 * inner + 1)}
    assert forest.importances().argmax() == 0 and np.isclose(forest.importances().sum(), 1)


def test_copies_of_rows_are_counted_once_and_weigh_fully(spark):
    few = spark.createDataFrame([(1.0, 0, 1.0), (2.0, 0, 1.0), (3.0, 1, 1.0), (4.0, 1, 1.0)], "x double, y int, w double")
    many = few.crossJoin(spark.range(500)).drop("id")
    nodes = forests.fit_forest(many, ["x"], "y", "w", trees=20, depth=3, share=1.0).nodes.toPandas()
    roots = nodes[nodes["node"] == 1]
    assert len(nodes) == 60 and (roots["border"] == 2.5).all()
    # Each tree draws about 1000 rows of each class, not one number for all copies.
    assert roots["share"].between(0.42, 0.58).all() and roots["share"].nunique() > 1
