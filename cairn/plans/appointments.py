"""Appointment log: cleaning, profiling and no-show label analysis.

The appointment log is the largest table (one row per booking) and is dirty:
exact repeats, re-sent rows, padded and mixed-case labels, out-of-range ages
and one clinic area holding about a tenth of all rows.  Every job here is a
scan plus partial aggregations, so the hot area is combined map-side before
any shuffle; lookups against per-area tables are broadcast joins because the
number of areas is bounded and checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.columns import flag_label, norm_upper, strip_blanks
from cairn.functions.ranking import hash_rank
from cairn.operators import evaluation, profiling
from cairn.session import output_dir, prepare
from cairn.sources.store import write_table
from cairn.sources.tables import read_table

FLAGS = ["scholarship", "hipertension", "diabetes", "alcoholism", "handcap", "sms_received"]
# Numeric features of the no-show tree, in tie-break order.
TREE_FEATURES = ["age", "date_diff", "scholarship", "hipertension", "diabetes",
                 "alcoholism", "handcap", "sms_received"]
# Most areas a per-area table may have and still be broadcast.
MAX_BROADCAST_AREAS = 200_000

SPLIT_SEED = 42


def load(spark: SparkSession, sf_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, sf_dir, "appointments")


def area(c="neighbourhood"):
    return norm_upper(c)


def labelled(df: DataFrame) -> DataFrame:
    """Distinct rows whose label text is TRUE or FALSE, with ``no_show`` 0/1."""
    return df.distinct().withColumn("no_show", flag_label("showed_up")).filter(
        F.col("no_show").isNotNull()
    )


def clean(df: DataFrame) -> DataFrame:
    """Labelled distinct rows with age 0..100 and non-negative lead time."""
    return labelled(df).filter(F.col("age").between(0, 100) & (F.col("date_diff") >= 0))


# ---------------------------------------------------------------- validation

def validation_reason(prefix: str = ""):
    """First failed intake rule of a row, or null when it is valid."""
    def c(name):
        return F.col(prefix + name)

    label = norm_upper(c("showed_up"))
    gender = norm_upper(c("gender"))
    return (
        F.when(label.isNull() | ~label.isin("TRUE", "FALSE"), F.lit("bad_label"))
        .when(c("age").isNull(), F.lit("missing_age"))
        .when((c("age") < 0) | (c("age") > 100), F.lit("age_range"))
        .when(c("date_diff") < 0, F.lit("negative_lead"))
        .when(gender.isNull() | ~gender.isin("F", "M"), F.lit("bad_gender"))
        .when(strip_blanks(c("neighbourhood")) == "", F.lit("missing_area"))
    )


def validated(df: DataFrame) -> DataFrame:
    return df.distinct().withColumn("reason", validation_reason())


def appointment_validation(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """First failed intake rule per distinct row; writes clean and quarantine.

    The verdict table is persisted once and both outputs are written from
    it, so the rules are evaluated a single time.
    """
    checked = validated(load(spark, sf_dir))
    out = out or output_dir(spark, "appointment_validation")
    write_table(checked, f"{out}/verdicts")
    verdicts = spark.read.parquet(f"{out}/verdicts")
    write_table(verdicts.filter(F.col("reason").isNull()).drop("reason"), f"{out}/clean")
    write_table(verdicts.filter(F.col("reason").isNotNull()), f"{out}/quarantine")
    return verdicts.select(
        "appointment_id", "patient_id", "sms_received",
        F.col("reason").isNull().alias("valid"), "reason",
    )


APPOINTMENT_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM appointments),
v AS (
  SELECT appointment_id, patient_id, sms_received,
    CASE
      WHEN upper(trim(showed_up, ' ' || chr(9))) IS NULL
        OR upper(trim(showed_up, ' ' || chr(9))) NOT IN ('TRUE', 'FALSE') THEN 'bad_label'
      WHEN age IS NULL THEN 'missing_age'
      WHEN age < 0 OR age > 100 THEN 'age_range'
      WHEN date_diff < 0 THEN 'negative_lead'
      WHEN upper(trim(gender, ' ' || chr(9))) IS NULL
        OR upper(trim(gender, ' ' || chr(9))) NOT IN ('F', 'M') THEN 'bad_gender'
      WHEN trim(neighbourhood, ' ' || chr(9)) = '' THEN 'missing_area'
    END AS reason
  FROM d)
SELECT appointment_id, patient_id, sms_received, reason IS NULL AS valid, reason FROM v
"""


def appointment_range_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violations, nulls and kept rows of the age and lead-time range rules."""
    df = load(spark, sf_dir)
    age_bad = (F.col("age") < 0) | (F.col("age") > 100)
    lead_bad = F.col("date_diff") < 0
    age_ok = F.col("age").between(0, 100)
    lead_ok = F.col("date_diff") >= 0
    r = df.agg(
        F.count_if(age_bad).alias("v_age"), F.count_if(F.col("age").isNull()).alias("n_age"),
        F.count_if(age_ok).alias("k_age"),
        F.count_if(lead_bad).alias("v_lead"), F.count_if(F.col("date_diff").isNull()).alias("n_lead"),
        F.count_if(lead_ok).alias("k_lead"),
        F.count_if(age_bad | lead_bad).alias("v_all"),
        F.count_if(F.col("age").isNull() | F.col("date_diff").isNull()).alias("n_all"),
        F.count_if(age_ok & lead_ok).alias("k_all"),
    )
    structs = [
        F.struct(F.lit(n).alias("rule"), F.col(f"v_{n}").alias("violations"),
                 F.col(f"n_{n}").alias("nulls"), F.col(f"k_{n}").alias("kept"))
        for n in ("age", "lead", "all")
    ]
    return r.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


APPOINTMENT_RANGE_REPORT_SQL = """
SELECT 'age' AS rule,
  count(*) FILTER (WHERE age < 0 OR age > 100) AS violations,
  count(*) FILTER (WHERE age IS NULL) AS nulls,
  count(*) FILTER (WHERE age BETWEEN 0 AND 100) AS kept
FROM appointments
UNION ALL
SELECT 'lead', count(*) FILTER (WHERE date_diff < 0), count(*) FILTER (WHERE date_diff IS NULL),
  count(*) FILTER (WHERE date_diff >= 0) FROM appointments
UNION ALL
SELECT 'all', count(*) FILTER (WHERE age < 0 OR age > 100 OR date_diff < 0),
  count(*) FILTER (WHERE age IS NULL OR date_diff IS NULL),
  count(*) FILTER (WHERE age BETWEEN 0 AND 100 AND date_diff >= 0) FROM appointments
"""


def appointment_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per distinct row with the number of stored copies."""
    df = load(spark, sf_dir)
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).select(
        "appointment_id", "patient_id", "sms_received", "copies"
    )


APPOINTMENT_DEDUP_SQL = """
SELECT appointment_id, patient_id, sms_received, count(*) AS copies
FROM appointments
GROUP BY patient_id, appointment_id, gender, scheduled_day, appointment_day, age, neighbourhood,
  scholarship, hipertension, diabetes, alcoholism, handcap, sms_received, date_diff, showed_up
"""


def appointment_missing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null count and percentage for every appointment column."""
    return profiling.missing_report(load(spark, sf_dir))


def appointment_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, distinct count, mode and its frequency of the text columns."""
    return profiling.describe_categorical(
        load(spark, sf_dir), ["gender", "neighbourhood", "showed_up"]
    ).select("column", "count", "unique", "top", "freq")


APPOINTMENT_CATEGORIES_SQL = """
WITH long AS (
  SELECT 'gender' AS "column", gender AS value FROM appointments
  UNION ALL SELECT 'neighbourhood', neighbourhood FROM appointments
  UNION ALL SELECT 'showed_up', showed_up FROM appointments),
f AS (SELECT "column", value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT "column", sum(n)::BIGINT AS count, count(*) AS "unique",
  arg_min(value, (-n, value)) AS top, max(n) AS freq
FROM f GROUP BY "column"
"""


def label_mapping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw label text, its boolean reading and row count."""
    from cairn.functions.columns import bool_label

    df = load(spark, sf_dir)
    return df.groupBy(F.col("showed_up").alias("raw")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw", bool_label("raw").alias("no_show"), "rows"
    )


LABEL_MAPPING_SQL = """
SELECT showed_up AS raw,
  CASE upper(trim(showed_up, ' ' || chr(9))) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS no_show,
  count(*) AS rows
FROM appointments GROUP BY showed_up
"""


def age_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Child, young, middle and senior bands with half-open bounds."""
    df = load(spark, sf_dir)
    a = F.col("age")
    band = (
        F.when(a.isNull() | (a < 0) | (a >= 120), F.lit(None).cast("int"))
        .when(a < 18, 0).when(a < 35, 1).when(a < 60, 2).otherwise(3)
    )
    return df.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("age").alias("min_age"), F.max("age").alias("max_age")
    )


AGE_BANDS_SQL = """
SELECT CASE WHEN age IS NULL OR age < 0 OR age >= 120 THEN NULL
            WHEN age < 18 THEN 0 WHEN age < 35 THEN 1 WHEN age < 60 THEN 2 ELSE 3 END::INTEGER AS band,
  count(*) AS rows, min(age) AS min_age, max(age) AS max_age
FROM appointments GROUP BY 1
"""


def noshow_rate_by_area(spark: SparkSession, sf_dir: str) -> DataFrame:
    """No-show count and share per area, and each area's share of rows."""
    rows = labelled(load(spark, sf_dir)).withColumn("area", area())
    per = rows.groupBy("area").agg(
        F.count(F.lit(1)).alias("appointments"), F.sum("no_show").cast("long").alias("no_shows")
    )
    total = rows.count()
    return per.select(
        "area", "appointments", "no_shows",
        (F.col("no_shows") / F.col("appointments")).alias("no_show_share"),
        (F.col("appointments") / F.lit(total)).alias("area_share"),
    )


_LABELLED_SQL = """
WITH d AS (SELECT DISTINCT * FROM appointments),
l AS (SELECT *, CASE upper(trim(showed_up, ' ' || chr(9))) WHEN 'TRUE' THEN 1 WHEN 'FALSE' THEN 0 END AS no_show,
        upper(trim(neighbourhood, ' ' || chr(9))) AS area FROM d)
"""

NOSHOW_RATE_BY_AREA_SQL = _LABELLED_SQL + """
, r AS (SELECT * FROM l WHERE no_show IS NOT NULL)
SELECT area, count(*) AS appointments, sum(no_show)::BIGINT AS no_shows,
  sum(no_show) / count(*) AS no_show_share,
  count(*) / (SELECT count(*) FROM r) AS area_share
FROM r GROUP BY area
"""


def appointment_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekday (Monday 0) and weekend flag of both dates, with no-shows."""
    rows = labelled(load(spark, sf_dir))
    long = rows.select(
        "no_show",
        F.explode(F.array(
            F.struct(F.lit("scheduled").alias("which"), F.weekday("scheduled_day").alias("weekday")),
            F.struct(F.lit("appointment").alias("which"), F.weekday("appointment_day").alias("weekday")),
        )).alias("r"),
    ).select("r.which", "r.weekday", "no_show")
    return long.groupBy("which", "weekday").agg(
        F.count(F.lit(1)).alias("appointments"), F.sum("no_show").cast("long").alias("no_shows")
    ).select("which", F.col("weekday").cast("int"), (F.col("weekday") >= 5).alias("weekend"),
             "appointments", "no_shows")


APPOINTMENT_CALENDAR_SQL = _LABELLED_SQL + """
, r AS (SELECT * FROM l WHERE no_show IS NOT NULL),
long AS (
  SELECT 'scheduled' AS which, (isodow(scheduled_day) - 1)::INTEGER AS weekday, no_show FROM r
  UNION ALL SELECT 'appointment', (isodow(appointment_day) - 1)::INTEGER, no_show FROM r)
SELECT which, weekday, weekday >= 5 AS weekend, count(*) AS appointments, sum(no_show)::BIGINT AS no_shows
FROM long GROUP BY which, weekday
"""


def area_frequency_encode(spark: SparkSession, sf_dir: str, out: str | None = None,
                          min_count: int = 10) -> DataFrame:
    """Fit area counts on training rows (rare areas pooled) and encode all.

    Training rows are distinct rows with an even appointment id.  The fitted
    table (one row per area, plus the pooled count) is stored for scoring.
    """
    from cairn.operators.transforms import frequency_fit, frequency_transform

    rows = load(spark, sf_dir).distinct().withColumn("area", area())
    train = rows.filter(F.col("appointment_id") % 2 == 0)
    fitted = frequency_fit(train, "area", min_count)
    out = out or output_dir(spark, "area_frequency_encode")
    write_table(fitted, f"{out}/area_counts")
    fitted = spark.read.parquet(f"{out}/area_counts")
    encoded = frequency_transform(rows, fitted, "area", "encoded")
    per = encoded.groupBy("area", "train_count", "encoded").agg(F.count(F.lit(1)).alias("rows"))
    return per.select("area", F.coalesce("train_count", F.lit(0)).cast("long").alias("train_count"),
                      F.col("encoded").cast("long"), "rows")


AREA_FREQUENCY_ENCODE_SQL = """
WITH d AS (SELECT DISTINCT *, upper(trim(neighbourhood, ' ' || chr(9))) AS area FROM appointments),
fit AS (SELECT area, count(*) AS c FROM d WHERE appointment_id % 2 = 0 GROUP BY area),
pool AS (SELECT coalesce(sum(c), 0) AS pooled FROM fit WHERE c < 10)
SELECT d.area, coalesce(fit.c, 0)::BIGINT AS train_count,
  (CASE WHEN fit.c >= 10 THEN fit.c ELSE (SELECT pooled FROM pool) END)::BIGINT AS encoded,
  count(*) AS rows
FROM d LEFT JOIN fit ON d.area = fit.area
GROUP BY 1, 2, 3
"""


def area_patients_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct patients per area by HyperLogLog++ (about 1% error), exact rows.

    Sketches are merged map-side, so the hot area never moves its rows.
    """
    df = load(spark, sf_dir).withColumn("area", area())
    return df.groupBy("area").agg(
        F.approx_count_distinct("patient_id", rsd=0.01).cast("long").alias("patients"),
        F.count(F.lit(1)).alias("rows"),
    )


def area_rate_log_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log loss of predicting each row by its area's no-show rate.

    Per area: rows, the clipped rate p, the area's share of the overall log
    loss (its rows' terms divided by all rows, so areas add up to the total)
    and misclassified rows at ``p >= 0.5``.  A final row with a null area
    holds the totals.
    """
    rows = labelled(load(spark, sf_dir)).withColumn("area", area())
    per = rows.groupBy("area").agg(F.count(F.lit(1)).alias("rows"), F.sum("no_show").alias("pos"))
    eps = 1e-12
    per = per.withColumn("p", F.least(F.greatest(F.col("pos") / F.col("rows"), F.lit(eps)), F.lit(1 - eps)))
    total = per.agg(F.sum("rows")).first()[0] or 0
    neg = F.col("rows") - F.col("pos")
    loss = -(F.col("pos") * F.log("p") + neg * F.log(1 - F.col("p"))) / F.lit(total)
    wrong = F.when(F.col("p") >= 0.5, neg).otherwise(F.col("pos"))
    per = per.select("area", "rows", "p", loss.alias("log_loss"), wrong.cast("long").alias("misclassified"))
    overall = per.agg(
        F.lit(None).cast("string").alias("area"), F.sum("rows").cast("long").alias("rows"),
        F.lit(None).cast("double").alias("p"), F.sum("log_loss").alias("log_loss"),
        F.sum("misclassified").cast("long").alias("misclassified"),
    )
    return per.unionByName(overall)


AREA_RATE_LOG_LOSS_SQL = _LABELLED_SQL + """
, r AS (SELECT * FROM l WHERE no_show IS NOT NULL),
per AS (SELECT area, count(*) AS rows, sum(no_show) AS pos FROM r GROUP BY area),
p AS (SELECT *, least(greatest(pos / rows, 1e-12), 1 - 1e-12) AS p FROM per),
t AS (SELECT sum(rows) AS n FROM per),
a AS (SELECT area, rows, p,
  -(pos * ln(p) + (rows - pos) * ln(1 - p)) / (SELECT n FROM t) AS log_loss,
  (CASE WHEN p >= 0.5 THEN rows - pos ELSE pos END)::BIGINT AS misclassified FROM p)
SELECT * FROM a
UNION ALL
SELECT NULL, sum(rows)::BIGINT, NULL, sum(log_loss), sum(misclassified)::BIGINT FROM a
"""


def noshow_class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Balanced weights ``n / (classes * class count)`` of the no-show label."""
    from cairn.operators.transforms import class_weights

    return class_weights(labelled(load(spark, sf_dir)), "no_show").select(
        F.col("no_show").cast("int").alias("class"), "rows", "weight"
    )


NOSHOW_CLASS_WEIGHTS_SQL = _LABELLED_SQL + """
, c AS (SELECT no_show AS class, count(*) AS rows FROM l WHERE no_show IS NOT NULL GROUP BY 1)
SELECT class::INTEGER AS class, rows,
  (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight
FROM c
"""


def stratified_split(df: DataFrame, label: str, keys: list[str], test_fraction: float = 0.3,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Exactly ``ceil(test_fraction * n)`` test rows per class, chosen by a
    seeded hash of ``keys`` (independent of partitioning)."""
    ranked = hash_rank(df, keys, seed, by=[label], rank_col="_rank", group_size_col="_n")
    test = F.col("_rank") < F.ceil(F.col("_n") * F.lit(test_fraction))
    return ranked.withColumn("split", F.when(test, "test").otherwise("train")).drop("_rank", "_n")


def noshow_stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seeded 70/30 split of labelled distinct rows, exact per class."""
    rows = labelled(load(spark, sf_dir))
    keys = rows.columns[:-1]
    split = stratified_split(rows, "no_show", keys)
    return split.select("appointment_id", "sms_received", F.col("no_show").cast("int").alias("class"), "split")


def lead_time_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return labelled(load(spark, sf_dir)).filter(F.col("date_diff").isNotNull())


def lead_time_roc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ROC curve and trapezoid AUC of lead time as a no-show score."""
    return evaluation.roc_curve(lead_time_rows(spark, sf_dir), "no_show", "date_diff")


LEAD_TIME_ROC_SQL = _LABELLED_SQL + """
, r AS (SELECT * FROM l WHERE no_show IS NOT NULL AND date_diff IS NOT NULL),
tot AS (SELECT sum(no_show) AS P, count(*) - sum(no_show) AS N FROM r),
s AS (SELECT date_diff::DOUBLE AS t, sum(no_show) AS p, count(*) - sum(no_show) AS n FROM r GROUP BY 1),
c AS (SELECT t, p, n,
        sum(p) OVER (ORDER BY t DESC) AS cp, sum(n) OVER (ORDER BY t DESC) AS cn,
        row_number() OVER (ORDER BY t DESC) AS idx FROM s),
auc AS (SELECT sum(n * (cp - p / 2.0)) / ((SELECT P FROM tot) * (SELECT N FROM tot)) AS auc FROM c)
SELECT idx::INTEGER AS idx, t AS threshold, cn / (SELECT N FROM tot) AS fpr, cp / (SELECT P FROM tot) AS tpr,
  (SELECT auc FROM auc) AS auc FROM c
UNION ALL SELECT 0, NULL, 0.0, 0.0, (SELECT auc FROM auc)
"""


def lead_time_pr_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precision and recall of lead time at every distinct threshold."""
    return evaluation.pr_curve(lead_time_rows(spark, sf_dir), "no_show", "date_diff")


LEAD_TIME_PR_CURVE_SQL = _LABELLED_SQL + """
, r AS (SELECT * FROM l WHERE no_show IS NOT NULL AND date_diff IS NOT NULL),
s AS (SELECT date_diff::DOUBLE AS t, sum(no_show) AS p, count(*) - sum(no_show) AS n FROM r GROUP BY 1),
c AS (SELECT t, sum(p) OVER (ORDER BY t DESC) AS cp, sum(n) OVER (ORDER BY t DESC) AS cn FROM s)
SELECT t AS threshold, cp / (cp + cn) AS precision,
  coalesce(cp / nullif((SELECT sum(no_show) FROM r), 0), 0.0) AS recall,
  (cp + cn)::BIGINT AS predicted_positive FROM c
"""


def lead_time_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Threshold on ``d / (d + 10)`` meeting a 0.3 precision floor."""
    rows = lead_time_rows(spark, sf_dir).filter(F.col("date_diff") >= 0).withColumn(
        "s", F.col("date_diff") / (F.col("date_diff") + F.lit(10.0))
    )
    return evaluation.pick_threshold(rows, "no_show", "s", 0.3, 0.5)


LEAD_TIME_THRESHOLD_SQL = _LABELLED_SQL + """
, r AS (SELECT no_show, date_diff / (date_diff + 10.0) AS s FROM l
        WHERE no_show IS NOT NULL AND date_diff IS NOT NULL AND date_diff >= 0),
tot AS (SELECT count(*) AS rows, sum(no_show) AS P,
          sum(no_show) FILTER (WHERE s >= 0.5) AS tp0, count(*) FILTER (WHERE s >= 0.5) AS pp0 FROM r),
g AS (SELECT s AS t, sum(no_show) AS p, count(*) - sum(no_show) AS n FROM r GROUP BY 1),
c AS (SELECT t, sum(p) OVER (ORDER BY t DESC) AS cp, sum(n) OVER (ORDER BY t DESC) AS cn FROM g),
pr AS (SELECT t, cp / (cp + cn) AS precision, cp / (SELECT P FROM tot) AS recall FROM c),
r0 AS (SELECT coalesce(tp0 / nullif(P, 0), 0.0) AS r0, coalesce(tp0 / nullif(pp0, 0), 0.0) AS p0,
              P / rows AS base FROM tot),
best AS (SELECT t, precision, recall FROM pr
         WHERE precision >= 0.3 AND recall > (SELECT r0 FROM r0) ORDER BY t LIMIT 1)
SELECT coalesce((SELECT t FROM best), 0.5) AS threshold,
  coalesce((SELECT precision FROM best), (SELECT p0 FROM r0)) AS precision,
  coalesce((SELECT recall FROM best), (SELECT r0 FROM r0)) AS recall,
  (SELECT r0 FROM r0) AS default_recall, (SELECT base FROM r0) AS base_rate
"""


def reminder_rule_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Confusion counts and report of 'no SMS and booked > 7 days ahead'."""
    rows = labelled(load(spark, sf_dir)).withColumn(
        "predicted", ((F.col("sms_received") == 0) & (F.col("date_diff") > 7)).cast("int")
    ).fillna({"predicted": 0})
    return evaluation.classification_report(rows, "no_show", "predicted")


REMINDER_RULE_REPORT_SQL = _LABELLED_SQL + """
, r AS (SELECT no_show AS a, CASE WHEN sms_received = 0 AND date_diff > 7 THEN 1 ELSE 0 END AS p
        FROM l WHERE no_show IS NOT NULL),
g AS (SELECT x.a, y.p, (SELECT count(*) FROM r WHERE r.a = x.a AND r.p = y.p) AS c
      FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p)),
n AS (SELECT sum(c) AS total FROM g),
cls AS (SELECT k.c AS cls,
          (SELECT c FROM g WHERE a = k.c AND p = k.c) AS tp,
          (SELECT sum(c) FROM g WHERE p = k.c) AS pred,
          (SELECT sum(c) FROM g WHERE a = k.c) AS sup
        FROM (VALUES (0), (1)) k(c)),
m AS (SELECT cls, CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS pr,
             CASE WHEN sup > 0 THEN tp / sup ELSE 0.0 END AS rc, sup FROM cls),
f AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0.0 END AS f1 FROM m)
SELECT 'cell' AS kind, a::INTEGER AS actual, p::INTEGER AS predicted, c::BIGINT AS count,
  NULL::DOUBLE AS precision, NULL::DOUBLE AS recall, NULL::DOUBLE AS f1, NULL::BIGINT AS support FROM g
UNION ALL SELECT 'class', cls, NULL, NULL, pr, rc, f1, sup::BIGINT FROM f
UNION ALL SELECT 'macro', NULL, NULL, NULL, avg(pr), avg(rc), avg(f1), sum(sup)::BIGINT FROM f
UNION ALL SELECT 'weighted', NULL, NULL, NULL, sum(pr * sup) / sum(sup), sum(rc * sup) / sum(sup),
  sum(f1 * sup) / sum(sup), sum(sup)::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, NULL,
  (SELECT sum(c) FROM g WHERE a = p) / (SELECT total FROM n),
  (SELECT sum(c) FROM g WHERE a = p) / (SELECT total FROM n),
  (SELECT sum(c) FROM g WHERE a = p) / (SELECT total FROM n), (SELECT total FROM n)::BIGINT
"""
