"""Campus app records: members, activities and the sign-up request log.

Sign-up decisions depend on order (capacity fills up, repeats follow an
admission), yet they need no sequential loop: within an activity a request
is admitted exactly when it is its user's first eligible request and the
running number of such first requests is still within the cap.  The
running number comes from ``running_totals``, which spreads even the
busiest activity (a tenth of all requests) over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.columns import seeded_hash
from cairn.functions.ranking import running_totals
from cairn.operators.joins import flag_exists, small_side
from cairn.session import output_dir, prepare
from cairn.sources.store import write_table
from cairn.sources.tables import read_table

# Role levels of the permission model; any other role text has level 0.
ROLE_LEVELS = {"admin": 100, "teacher": 80, "monitor": 60, "leader": 40, "student": 20}
# Each action and the lowest role allowed to perform it.
ACTION_ROLES = {
    "manage_users": "admin",
    "edit_course": "teacher",
    "send_notice": "leader",
    "create_activity": "leader",
    "sign_up": "student",
    "view": "student",
}
ROLL_CALL_SEED = 2024


def _read(spark, sf_dir, name, cols=None):
    prepare(spark)
    return read_table(spark, sf_dir, name, columns=cols)


def requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct sign-up requests (a re-delivery counts once)."""
    return _read(spark, sf_dir, "signup_requests").distinct()


# ------------------------------------------------------------ references

def signup_orphans(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Which reference of each request is missing; orphans are quarantined."""
    req = requests(spark, sf_dir).select("request_id", "registration_id", "user_id")
    acts = _read(spark, sf_dir, "activities", ["registration_id"])
    users = _read(spark, sf_dir, "members", ["user_id"])
    req = flag_exists(req, acts, "registration_id", "registration_id", "_act")
    req = flag_exists(req, users, "user_id", "user_id", "_usr")
    res = req.select(
        "request_id", "registration_id", "user_id",
        F.when(~F.col("_act"), "activity").when(~F.col("_usr"), "user").alias("missing"),
    )
    out = out or output_dir(spark, "signup_orphans")
    write_table(res, f"{out}/decisions")
    res = spark.read.parquet(f"{out}/decisions")
    write_table(res.filter(F.col("missing").isNotNull()), f"{out}/quarantine")
    return res


SIGNUP_ORPHANS_SQL = """
WITH r AS (SELECT DISTINCT * FROM signup_requests)
SELECT request_id, registration_id, user_id,
  CASE WHEN registration_id NOT IN (SELECT registration_id FROM activities) THEN 'activity'
       WHEN user_id NOT IN (SELECT user_id FROM members) THEN 'user' END AS missing
FROM r
"""


def member_permissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(member, action) pairs allowed by role level.

    The action table is six literal rows, so each member's allowed actions
    are filtered from an array in place: no join and no shuffle.
    """
    m = _read(spark, sf_dir, "members", ["user_id", "role"])
    level_map = F.create_map(*[x for k, v in ROLE_LEVELS.items() for x in (F.lit(k), F.lit(v))])
    level = F.coalesce(level_map[F.col("role")], F.lit(0))
    acts = F.array(*[F.struct(F.lit(a).alias("action"), F.lit(ROLE_LEVELS[r]).alias("need"))
                     for a, r in ACTION_ROLES.items()])
    return m.select("user_id", level.alias("level"), acts.alias("a")).select(
        "user_id", F.explode(F.filter("a", lambda x: x["need"] <= F.col("level"))).alias("x"), "level"
    ).select("user_id", F.col("x.action").alias("action"), F.col("level").cast("int"))


MEMBER_PERMISSIONS_SQL = """
WITH lv AS (SELECT * FROM (VALUES ('admin', 100), ('teacher', 80), ('monitor', 60), ('leader', 40),
                                  ('student', 20)) t(role, level)),
ac AS (SELECT * FROM (VALUES ('manage_users', 100), ('edit_course', 80), ('send_notice', 40),
                             ('create_activity', 40), ('sign_up', 20), ('view', 20)) t(action, need)),
m AS (SELECT m.user_id, coalesce(lv.level, 0) AS level FROM members m LEFT JOIN lv ON m.role = lv.role)
SELECT m.user_id, ac.action, m.level::INTEGER AS level FROM m JOIN ac ON ac.need <= m.level
"""


def member_register(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Insert accounts for unknown users seen in requests; merged table out.

    A candidate is rejected when its id or generated username already
    exists.  Rejections are written next to the merged table.
    """
    members = _read(spark, sf_dir, "members", ["user_id", "username", "role", "class_id", "created_at"])
    cands = requests(spark, sf_dir).groupBy("user_id").agg(F.min("requested_at").alias("created_at"))
    cands = cands.withColumn("username", F.concat(F.lit("user_"), F.col("user_id").cast("string")))
    by_id = cands.join(members.select("user_id"), "user_id", "left_anti")
    fresh = by_id.join(members.select("username"), "username", "left_anti")
    rejected = cands.join(fresh.select("user_id"), "user_id", "left_anti").withColumn("reason", F.lit("exists"))
    inserted = fresh.select(
        "user_id", "username", F.lit("student").alias("role"), F.lit(None).cast("int").alias("class_id"),
        "created_at", F.lit(True).alias("inserted"),
    )
    merged = members.withColumn("inserted", F.lit(False)).unionByName(inserted)
    out = out or output_dir(spark, "member_register")
    write_table(merged, f"{out}/members")
    write_table(rejected, f"{out}/rejected")
    return spark.read.parquet(f"{out}/members")


MEMBER_REGISTER_SQL = """
WITH c AS (SELECT user_id, min(requested_at) AS created_at, 'user_' || CAST(user_id AS VARCHAR) AS username
           FROM (SELECT DISTINCT * FROM signup_requests) GROUP BY user_id),
f AS (SELECT * FROM c WHERE user_id NOT IN (SELECT user_id FROM members)
        AND username NOT IN (SELECT username FROM members))
SELECT user_id, username, role, class_id, created_at, false AS inserted FROM members
UNION ALL
SELECT user_id, username, 'student', NULL::INTEGER, created_at, true FROM f
"""


# ------------------------------------------------------------ listings

def activity_listing(spark: SparkSession, sf_dir: str, limit: int = 20) -> DataFrame:
    """First 20 activities by deadline (open-ended first), then id.

    ``orderBy().limit()`` plans as a top-k per partition; the rank is then
    numbered over those 20 rows only.
    """
    a = _read(spark, sf_dir, "activities", ["registration_id", "title", "type", "deadline"])
    top = a.orderBy(F.col("deadline").asc_nulls_first(), "registration_id").limit(limit)
    w = Window.orderBy(F.col("deadline").asc_nulls_first(), "registration_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "registration_id", "title", "type", "deadline")


ACTIVITY_LISTING_SQL = """
SELECT row_number() OVER (ORDER BY deadline ASC NULLS FIRST, registration_id)::INTEGER AS rank,
  registration_id, title, type, deadline
FROM activities QUALIFY rank <= 20
"""


def activity_page(spark: SparkSession, sf_dir: str, kind: str = "checkin", page: int = 3,
                  per_page: int = 20) -> DataFrame:
    """One page of activities, newest first; an unknown kind means no filter."""
    a = _read(spark, sf_dir, "activities", ["registration_id", "title", "type", "created_at"])
    if kind in ("registration", "checkin"):
        a = a.filter(F.col("type") == kind)
    order = [F.col("created_at").desc(), F.col("registration_id").desc()]
    top = a.orderBy(*order).limit(page * per_page)
    w = Window.orderBy(*order)
    ranked = top.select(F.row_number().over(w).cast("int").alias("position"), "registration_id", "title", "created_at")
    return ranked.filter(F.col("position") > (page - 1) * per_page)


ACTIVITY_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC, registration_id DESC)::INTEGER AS position,
    registration_id, title, created_at
  FROM activities WHERE type = 'checkin')
WHERE position BETWEEN 41 AND 60
"""


def roll_call_sample(spark: SparkSession, sf_dir: str, n: int = 30, seed: int = ROLL_CALL_SEED) -> DataFrame:
    """30 distinct students drawn by a seeded hash of their id (a top-k)."""
    m = _read(spark, sf_dir, "members", ["user_id", "username", "role"]).filter(F.col("role") == "student")
    h = seeded_hash(["user_id"], seed)
    top = m.select("user_id", "username", h.alias("_h")).orderBy("_h", "user_id").limit(n)
    w = Window.orderBy("_h", "user_id")
    return top.select(F.row_number().over(w).cast("int").alias("draw"), "user_id", "username")


ROLL_CALL_SAMPLE_SQL = """
SELECT row_number() OVER (ORDER BY h, user_id)::INTEGER AS draw, user_id, username FROM (
  SELECT user_id, username, ('0x' || substr(md5('2024' || '|' || CAST(user_id AS VARCHAR)), 1, 15))::BIGINT AS h
  FROM members WHERE role = 'student')
QUALIFY draw <= 30
"""


def signup_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Arrival delay bands per request day, to size a lateness allowance."""
    r = requests(spark, sf_dir)
    delay = F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(F.col("requested_at").cast("timestamp"))
    secs = delay / 1e6
    band = (F.when(secs < 60, "on_time").when(secs < 3600, "minutes").when(secs < 86400, "hours")
            .otherwise("days"))
    return r.select(F.to_date("requested_at").alias("day"), band.alias("band"), secs.alias("d")).groupBy(
        "day", "band").agg(F.count(F.lit(1)).alias("requests"), F.max("d").alias("max_delay_s"))


SIGNUP_LATENESS_SQL = """
WITH r AS (SELECT DISTINCT * FROM signup_requests),
d AS (SELECT CAST(requested_at AS DATE) AS day,
        (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 AS s FROM r)
SELECT day, CASE WHEN s < 60 THEN 'on_time' WHEN s < 3600 THEN 'minutes' WHEN s < 86400 THEN 'hours'
                 ELSE 'days' END AS band,
  count(*) AS requests, max(s) AS max_delay_s
FROM d GROUP BY 1, 2
"""


# ------------------------------------------------------------ admissions

def decide_signups(req: DataFrame, activities: DataFrame, members: DataFrame,
                   admitted: DataFrame | None = None) -> DataFrame:
    """Admission decisions for requests taken in ``(requested_at, request_id)``
    order within each activity.

    Checks, first failure wins: unknown activity, unknown user, not exactly
    a student, past the deadline, capacity reached, user already admitted.
    ``admitted`` holds the ``(registration_id, user_id)`` of earlier
    admissions, which use up capacity and make further requests repeats.
    """
    acts = activities.select(
        "registration_id", F.col("type").alias("_type"), F.col("max_participants").alias("_cap"),
        F.col("deadline").alias("_deadline"), F.lit(True).alias("_act"))
    users = members.select("user_id", F.col("role").alias("_role"), F.lit(True).alias("_usr"))
    r = req.join(small_side(acts), "registration_id", "left").join(users, "user_id", "left")
    reason0 = (
        F.when(F.col("_act").isNull(), "unknown_activity")
        .when(F.col("_usr").isNull(), "unknown_user")
        .when(F.col("_role") != "student", "not_student")
        .when(F.col("_deadline").isNotNull() & (F.col("requested_at") > F.col("_deadline")), "past_deadline")
    )
    r = r.withColumn("_reason0", reason0)
    eligible = F.col("_reason0").isNull()
    first = Window.partitionBy("registration_id", "user_id", eligible).orderBy("requested_at", "request_id")
    r = r.withColumn("_new", eligible & (F.row_number().over(first) == 1))
    if admitted is None:
        r = r.withColumn("_taken", F.lit(0))
    else:
        held = admitted.select("registration_id", "user_id", F.lit(True).alias("_held")).distinct()
        taken = held.groupBy("registration_id").agg(F.count(F.lit(1)).alias("_taken"))
        r = r.join(held, ["registration_id", "user_id"], "left").join(taken, "registration_id", "left").withColumn(
            "_new", F.col("_new") & F.col("_held").isNull()).fillna(0, subset=["_taken"])
    r = r.withColumn("_f", F.col("_new").cast("int"))
    r = r.withColumn("_t", F.unix_micros(F.col("requested_at").cast("timestamp")))
    r = running_totals(r, "_t", ["_f"], by=["registration_id"], then_by=["request_id"])
    capped = F.col("_cap").isNotNull() & (F.col("_cap") > 0)
    before = F.col("_taken") + F.col("cum__f") - F.col("_f")
    accepted = eligible & (F.col("_f") == 1) & (~capped | (before < F.col("_cap")))
    full = eligible & capped & (before >= F.col("_cap"))
    reason = (F.when(~eligible, F.col("_reason0")).when(accepted, F.lit(None))
              .when(full, "full").otherwise("repeat"))
    status = F.when(accepted, F.when(F.col("_type") == "registration", "signed_up").otherwise("checked_in")) \
        .otherwise("rejected")
    return r.select("request_id", "registration_id", "user_id", "requested_at",
                    status.alias("status"), reason.alias("reason"))


def signup_admission_job(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Decide every distinct request; writes the decision table and orphans."""
    dec = decide_signups(requests(spark, sf_dir), _read(spark, sf_dir, "activities"), _read(spark, sf_dir, "members"))
    out = out or output_dir(spark, "signup_admission_job")
    write_table(dec, f"{out}/decisions", mode="overwrite")
    dec = spark.read.parquet(f"{out}/decisions")
    write_table(dec.filter(F.col("reason").isin("unknown_activity", "unknown_user")), f"{out}/orphans")
    return dec


SIGNUP_ADMISSION_JOB_SQL = """
WITH r AS (SELECT DISTINCT * FROM signup_requests),
j AS (SELECT r.*, a.type, a.max_participants AS cap, a.deadline, a.registration_id IS NOT NULL AS has_act,
        m.user_id IS NOT NULL AS has_usr, m.role
      FROM r LEFT JOIN activities a ON r.registration_id = a.registration_id
             LEFT JOIN members m ON r.user_id = m.user_id),
e AS (SELECT *, CASE WHEN NOT has_act THEN 'unknown_activity' WHEN NOT has_usr THEN 'unknown_user'
                     WHEN role <> 'student' THEN 'not_student'
                     WHEN deadline IS NOT NULL AND requested_at > deadline THEN 'past_deadline' END AS r0
      FROM j),
f AS (SELECT *, CASE WHEN r0 IS NULL AND row_number() OVER (PARTITION BY registration_id, user_id, r0 IS NULL
                      ORDER BY requested_at, request_id) = 1 THEN 1 ELSE 0 END AS f FROM e),
c AS (SELECT *, sum(f) OVER (PARTITION BY registration_id ORDER BY requested_at, request_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cf FROM f),
d AS (SELECT *, r0 IS NULL AND f = 1 AND (cap IS NULL OR cap <= 0 OR cf <= cap) AS adm,
             r0 IS NULL AND cap > 0 AND cf - f >= cap AS is_full FROM c)
SELECT request_id, registration_id, user_id, requested_at,
  CASE WHEN adm THEN CASE WHEN type = 'registration' THEN 'signed_up' ELSE 'checked_in' END
       ELSE 'rejected' END AS status,
  CASE WHEN r0 IS NOT NULL THEN r0 WHEN adm THEN NULL WHEN is_full THEN 'full' ELSE 'repeat' END AS reason
FROM d
"""


def activity_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per activity: requests, admissions, rejections by reason, fill rate."""
    dec = decide_signups(requests(spark, sf_dir), _read(spark, sf_dir, "activities"), _read(spark, sf_dir, "members"))
    per = dec.groupBy("registration_id").agg(
        F.count_distinct("request_id").alias("requests"),
        F.count_if(F.col("status") != "rejected").alias("admitted"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in ("full", "repeat", "past_deadline", "not_student")],
    )
    acts = _read(spark, sf_dir, "activities", ["registration_id", "max_participants"])
    j = acts.join(per, "registration_id", "left").fillna(0, subset=["requests", "admitted", "full", "repeat",
                                                                  "past_deadline", "not_student"])
    cap = F.col("max_participants")
    return j.select("registration_id", *[F.col(c).cast("long") for c in
                                          ("requests", "admitted", "full", "repeat", "past_deadline", "not_student")],
                    F.when(cap > 0, F.col("admitted") / cap).alias("fill"))


ACTIVITY_FILL_SQL = "WITH dec AS (" + SIGNUP_ADMISSION_JOB_SQL + """),
per AS (SELECT registration_id, count(DISTINCT request_id) AS requests,
          count(*) FILTER (WHERE status <> 'rejected') AS admitted,
          count(*) FILTER (WHERE reason = 'full') AS n_full, count(*) FILTER (WHERE reason = 'repeat') AS n_repeat,
          count(*) FILTER (WHERE reason = 'past_deadline') AS past_deadline,
          count(*) FILTER (WHERE reason = 'not_student') AS not_student
        FROM dec GROUP BY registration_id)
SELECT a.registration_id, coalesce(requests, 0)::BIGINT AS requests, coalesce(admitted, 0)::BIGINT AS admitted,
  coalesce(n_full, 0)::BIGINT AS "full", coalesce(n_repeat, 0)::BIGINT AS "repeat",
  coalesce(past_deadline, 0)::BIGINT AS past_deadline, coalesce(not_student, 0)::BIGINT AS not_student,
  CASE WHEN max_participants > 0 THEN coalesce(admitted, 0) / max_participants END AS fill
FROM activities a LEFT JOIN per ON a.registration_id = per.registration_id
"""
