from datetime import datetime

from cairn.plans import patients
from oracle import assert_same


def test_history_matches_sql(spark, duck, sf_dir):
    assert_same(patients.patient_history(spark, sf_dir), duck, patients.PATIENT_HISTORY_SQL)


def test_visits_dated_before_their_booking(spark, tmp_path):
    # Made-up visits of one patient; the first two are dated before they were booked.
    day = lambda d: datetime(2024, 1, d)
    rows = [(1, 7, day(9), day(5), "TRUE"), (2, 7, day(8), day(4), "FALSE"), (3, 7, day(5), day(20), "FALSE"), (4, None, day(9), day(1), "TRUE"),
            (5, None, day(9), day(2), "TRUE"), (6, 8, None, day(3), "TRUE"), (7, 8, day(9), None, "FALSE")]
    spark.createDataFrame(rows * 2, "appointment_id long, patient_id long, scheduled_day timestamp_ntz, appointment_day timestamp_ntz, "
                                    "showed_up string").write.parquet(f"{tmp_path}/appointments.parquet")
    found = {r.appointment_id: (r.earlier_visits, r.earlier_no_shows, r.last_visit) for r in patients.patient_history(spark, str(tmp_path)).collect()}
    assert found == {1: (1, 0, day(4)), 2: (1, 1, day(5)), 3: (1, 0, day(4)), 4: (0, 0, None), 5: (0, 0, None), 6: (0, 0, None), 7: (1, 1, day(3))}
