import pytest
from pyspark.sql import functions as F

from cairn.plans import members as me
from oracle import assert_same

ORACLES = [
    (me.signup_orphans, me.SIGNUP_ORPHANS_SQL),
    (me.member_permissions, me.MEMBER_PERMISSIONS_SQL),
    (me.member_register, me.MEMBER_REGISTER_SQL),
    (me.activity_listing, me.ACTIVITY_LISTING_SQL),
    (me.activity_page, me.ACTIVITY_PAGE_SQL),
    (me.roll_call_sample, me.ROLL_CALL_SAMPLE_SQL),
    (me.signup_lateness, me.SIGNUP_LATENESS_SQL),
    (me.signup_admission_job, me.SIGNUP_ADMISSION_JOB_SQL),
    (me.activity_fill, me.ACTIVITY_FILL_SQL),
]


@pytest.mark.parametrize("fn,sql", ORACLES, ids=[f.__name__ for f, _ in ORACLES])
def test_matches_sql(spark, duck, sf_dir, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


def test_admission_worked_case(spark):
    # Made-up activity with cap 2 and five on-time requests.
    acts = spark.createDataFrame(
        [(1, "a", "registration", 2, None)],
        "registration_id long, title string, type string, max_participants int, deadline timestamp_ntz")
    users = spark.createDataFrame([(u, "student") for u in (1, 2, 3)], "user_id long, role string")
    req = spark.createDataFrame(
        [(i + 1, 1, u, f"2024-01-01 00:00:0{i}") for i, u in enumerate([1, 1, 2, 1, 3])],
        "request_id long, registration_id long, user_id long, ts string",
    ).withColumn("requested_at", F.to_timestamp_ntz("ts")).drop("ts")
    got = {r["request_id"]: (r["status"], r["reason"]) for r in me.decide_signups(req, acts, users).collect()}
    assert got == {1: ("signed_up", None), 2: ("rejected", "repeat"), 3: ("signed_up", None),
                   4: ("rejected", "full"), 5: ("rejected", "full")}


def test_admission_cap_law(spark, sf_dir):
    dec = me.signup_admission_job(spark, sf_dir)
    acts = me._read(spark, sf_dir, "activities")
    per = dec.filter(F.col("status") != "rejected").groupBy("registration_id").count().join(acts, "registration_id")
    assert per.filter((F.col("max_participants") > 0) & (F.col("count") > F.col("max_participants"))).count() == 0
    assert dec.filter(F.col("status") != "rejected").groupBy("registration_id", "user_id").count().filter("count > 1").count() == 0
