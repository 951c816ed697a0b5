import pytest
from pyspark.sql import functions as F

from cairn.plans import appointments as ap
from oracle import assert_same

ORACLES = [
    (ap.appointment_validation, ap.APPOINTMENT_VALIDATION_SQL),
    (ap.appointment_range_report, ap.APPOINTMENT_RANGE_REPORT_SQL),
    (ap.appointment_dedup, ap.APPOINTMENT_DEDUP_SQL),
    (ap.appointment_categories, ap.APPOINTMENT_CATEGORIES_SQL),
    (ap.label_mapping, ap.LABEL_MAPPING_SQL),
    (ap.age_bands, ap.AGE_BANDS_SQL),
    (ap.noshow_rate_by_area, ap.NOSHOW_RATE_BY_AREA_SQL),
    (ap.appointment_calendar, ap.APPOINTMENT_CALENDAR_SQL),
    (ap.area_frequency_encode, ap.AREA_FREQUENCY_ENCODE_SQL),
    (ap.area_rate_log_loss, ap.AREA_RATE_LOG_LOSS_SQL),
    (ap.noshow_class_weights, ap.NOSHOW_CLASS_WEIGHTS_SQL),
    (ap.lead_time_roc, ap.LEAD_TIME_ROC_SQL),
    (ap.lead_time_pr_curve, ap.LEAD_TIME_PR_CURVE_SQL),
    (ap.lead_time_threshold, ap.LEAD_TIME_THRESHOLD_SQL),
    (ap.reminder_rule_report, ap.REMINDER_RULE_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", ORACLES, ids=[f.__name__ for f, _ in ORACLES])
def test_matches_sql(spark, duck, sf_dir, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


def test_missing_report(spark, duck, sf_dir):
    got = {r["column"]: (r["missing"], r["pct"]) for r in ap.appointment_missing_report(spark, sf_dir).collect()}
    n = duck.execute("select count(*) from appointments").fetchone()[0]
    for col in got:
        m = duck.execute(f"select count(*) from appointments where {col} is null").fetchone()[0]
        assert got[col][0] == m
        assert got[col][1] == round(100 * m / n + 1e-12, 2)


def test_area_patients_within_five_percent(spark, duck, sf_dir):
    got = {r["area"]: (r["patients"], r["rows"]) for r in ap.area_patients_approx(spark, sf_dir).collect()}
    exact = duck.execute(
        "select upper(trim(neighbourhood, ' ' || chr(9))), count(distinct patient_id), count(*) from appointments group by 1"
    ).fetchall()
    assert len(exact) == len(got)
    for a, p, n in exact:
        assert got[a][1] == n
        assert abs(got[a][0] - p) <= 0.05 * p


def test_stratified_split_is_exact_and_stable(spark, sf_dir):
    df = ap.noshow_stratified_split(spark, sf_dir)
    counts = {(r["class"], r["split"]): r["count"] for r in df.groupBy("class", "split").count().collect()}
    for c in (0, 1):
        n = counts.get((c, "test"), 0) + counts.get((c, "train"), 0)
        assert counts.get((c, "test"), 0) == -(-3 * n // 10)
    again = ap.noshow_stratified_split(spark, sf_dir).repartition(3)
    assert df.exceptAll(again).count() == 0


def test_stratified_split_on_made_up_rows(spark):
    rows = [(i, i % 3 == 0) for i in range(101)]
    df = spark.createDataFrame(rows, "id long, y boolean")
    out = ap.stratified_split(df, "y", ["id"])
    got = {(r["y"], r["split"]): r["count"] for r in out.groupBy("y", "split").count().collect()}
    assert got[(True, "test")] == 11 and got[(False, "test")] == 21
