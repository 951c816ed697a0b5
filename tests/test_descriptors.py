import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cairn.functions.ranking import hash_rank


@pytest.fixture(scope="module")
def desc(duck):
    df = duck.execute("select image_id, keypoint, vec from descriptors order by image_id, keypoint").df()
    x = np.vstack(df["vec"].to_numpy()).astype(float)
    return df, x


@pytest.fixture(scope="module")
def train(duck):
    df = duck.execute("""select d.image_id, d.keypoint, d.vec, lower(trim(i.label)) as cls from descriptors d
                         join images i using (image_id) where i.split = 'train'""").df()
    return df


def test_short_ranges_give_the_same_ranks(spark):
    rows = spark.range(5000).withColumn("wide", F.array_repeat(F.col("id"), 8))
    one, many = (hash_rank(rows, ["id"], 5, rank_col="pos", **more) for more in ({}, {"rows_per_range": 100}))
    assert one.exceptAll(many).isEmpty() and sorted(r.pos for r in many.collect()) == list(range(5000))
