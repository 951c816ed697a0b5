"""What was known of a patient when an appointment was booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.columns import flag_label
from cairn.sources.tables import read_table

VISIT = ["appointment_id", "patient_id", "scheduled_day", "appointment_day", "no_show"]


def patient_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Earlier visits, missed ones and the last visit day for each visit.

    A visit is earlier if its day comes before the day of booking.  Every visit
    stands twice on its patient's time line, as a booking and as a visit, so one
    ordered pass answers all bookings without comparing visits pairwise.  A
    visit dated before its own booking doesn't count for itself.  Without a
    patient or a booking day, nothing is known.  Repeated rows and re-sent
    corrections count once.
    """
    visits = read_table(spark, sf_dir, "appointments", ["appointment_id", "patient_id", "scheduled_day", "appointment_day", "showed_up"])
    visits = visits.withColumn("no_show", flag_label("showed_up")).filter("no_show IS NOT NULL").select(*VISIT).distinct()
    booked, visited = F.to_date("scheduled_day"), F.to_date("appointment_day")
    line = visits.withColumn("at", F.explode(F.array(
        F.struct(booked.alias("day"), F.lit(0).alias("kind")), F.struct(visited.alias("day"), F.lit(1).alias("kind")))))
    # Rows without a patient have nothing in common and are spread.
    spread = F.when(F.col("patient_id").isNull(), F.xxhash64(*VISIT)).otherwise(F.lit(0))
    line = line.withColumn("spread", spread).filter("at.kind = 0 OR at.day IS NOT NULL")
    past = Window.partitionBy("patient_id", "spread").orderBy("at.day", "at.kind", "appointment_day", *VISIT[:3], "no_show")
    before = past.rowsBetween(Window.unboundedPreceding, -1)
    own = F.struct(*VISIT)
    seen = F.col("at.kind") == 1
    line = line.withColumn("previous", F.last(F.when(seen, F.col("appointment_day")), True).over(before))
    line = line.select("*", F.last(F.when(seen, F.struct(own.alias("visit"), "appointment_day", "previous")), True).over(before).alias("last"),
                       F.count(F.when(seen, 1)).over(before).alias("n"), F.coalesce(F.sum(F.when(seen, F.col("no_show"))).over(before), F.lit(0)).alias("missed"))
    # The visit itself is among them if it is dated before its booking.
    self = F.coalesce((visited < booked) & F.col("patient_id").isNotNull(), F.lit(False)).cast("int")
    known = F.col("patient_id").isNotNull()
    n = F.when(known, F.col("n") - self).otherwise(F.lit(0))
    missed = F.when(known, F.col("missed") - self * F.col("no_show")).otherwise(F.lit(0))
    last = F.when(F.col("last.visit") == own, F.col("last.previous")).otherwise(F.col("last.appointment_day"))
    return line.filter("at.kind = 0").select(
        *VISIT, n.cast("long").alias("earlier_visits"), missed.cast("long").alias("earlier_no_shows"),
        F.when(n > 0, missed / n).alias("no_show_rate"), F.when(n > 0, last).alias("last_visit"))


PATIENT_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT appointment_id, patient_id, scheduled_day, appointment_day,
             CASE upper(trim(showed_up, ' ' || chr(9))) WHEN 'TRUE' THEN 1 WHEN 'FALSE' THEN 0 END AS no_show
           FROM appointments WHERE upper(trim(showed_up, ' ' || chr(9))) IN ('TRUE', 'FALSE')),
i AS (SELECT *, row_number() OVER () AS k FROM v)
SELECT a.appointment_id, a.patient_id, a.scheduled_day, a.appointment_day, a.no_show,
  count(b.k) AS earlier_visits, coalesce(sum(b.no_show), 0)::BIGINT AS earlier_no_shows,
  CASE WHEN count(b.k) > 0 THEN sum(b.no_show) / count(b.k) END AS no_show_rate, max(b.appointment_day) AS last_visit
FROM i a LEFT JOIN i b ON a.patient_id = b.patient_id AND a.k <> b.k AND b.appointment_day::DATE < a.scheduled_day::DATE
GROUP BY a.k, a.appointment_id, a.patient_id, a.scheduled_day, a.appointment_day, a.no_show
"""
