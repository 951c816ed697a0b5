"""Changes to activities and accounts, and who may see which event.

A change counts only if its requester may make it at that moment, and an
earlier change may have given or taken that right.  The rights are therefore
found in rounds: decide all account changes with the roles known so far, read
the roles over time from the accepted ones, and decide again until nothing
changes.  A round settles at least the next change of the feed for good, and
usually all of them, as few changes touch the role of someone who makes some.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.changes import ACTIONS, fold_changes, snapshot
from cairn.plans.members import ACTION_ROLES, ROLE_LEVELS
from cairn.session import cut_lineage, output_dir
from cairn.sources.store import write_table
from cairn.sources.tables import read_table

ORDER = ["requested_at", "request_id"]
ACTIVITY_VALUES = ["title", "type", "max_participants", "deadline"]
MEMBER_VALUES = ["username", "role"]


def _role_times(folded: DataFrame) -> DataFrame:
    """Each account's role from one accepted change to the next."""
    steps = folded.filter("action IS NULL OR reason IS NULL")
    now = F.struct(*ORDER)
    later = F.lead(now).over(Window.partitionBy("user_id").orderBy(*[F.asc_nulls_first(c) for c in ORDER]))
    return steps.select(F.col("user_id").alias("requester_id"), F.when(F.col("present"), F.col("role")).alias("held"),
                        F.when(F.col("action").isNotNull(), now).alias("since"), later.alias("until"))


def _with_role(changes: DataFrame, roles: DataFrame) -> DataFrame:
    """Add ``held``: the requester's role when the change was asked for, if any.

    Almost every account has one role throughout, so busy requesters don't
    multiply rows.
    """
    now = F.struct(*ORDER)
    match = (changes["requester_id"] == roles["requester_id"]) & (roles["since"].isNull() | (roles["since"] < now)) & (
        roles["until"].isNull() | (now <= roles["until"]))
    return changes.join(roles, match, "left").select(changes["*"], roles["held"])


def _refusal(need: str):
    """Why a change is refused before its key is looked at, or null."""
    levels = F.create_map(*[F.lit(x) for pair in ROLE_LEVELS.items() for x in pair])
    return F.when(~F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False)), "unknown_action").when(
        F.col("held").isNull(), "unknown_requester").when(
        F.coalesce(levels[F.col("held")], F.lit(0)) < ROLE_LEVELS[ACTION_ROLES[need]], "forbidden")


def decide_member_changes(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Fold the changes to accounts, each judged by its requester's role then.

    Only administrators change accounts, and never their own.  A user name
    stays with the account that had it first.
    """
    def settle(folded: DataFrame) -> DataFrame:
        named = folded.filter("username IS NOT NULL AND (action IS NULL OR reason IS NULL)")
        owners = named.groupBy("username").agg(F.min_by("user_id", F.struct(*ORDER)).alias("owner"),
                                               F.min(F.struct(*ORDER)).alias("taken"))
        judged = _with_role(changes, _role_times(folded)).join(owners, "username", "left")
        taken = (F.col("owner") != F.col("user_id")) & (F.col("taken") < F.struct(*ORDER))
        reason = F.coalesce(_refusal("manage_users"), F.when(F.col("requester_id") == F.col("user_id"), "own_account"),
                            F.when(taken, "name_taken"))
        return judged.select(*changes.columns, reason.alias("reason"))

    fold = lambda judged: cut_lineage(fold_changes(members, judged, "user_id", MEMBER_VALUES, ORDER))
    folded = fold(changes.limit(0).withColumn("reason", F.lit(None).cast("string")))
    refused = None
    while True:
        judged = cut_lineage(settle(folded))
        folded = fold(judged)
        if refused is not None and not judged.select("request_id", "reason").exceptAll(refused).take(1):
            return folded
        refused = judged.select("request_id", "reason")


def activity_changes(spark: SparkSession, sf_dir: str, out: str | None = None, previous: str | None = None) -> DataFrame:
    """Apply the feed of changes to activities and accounts; decisions out.

    Writes the new tables ``activities`` and ``members`` and all ``decisions``
    to ``out``.  With ``previous``, the folder of an earlier run, work goes on
    from its tables and requests it decided are left alone, so running the same
    feed again changes nothing.  Repeated requests count once.  A request names
    an activity or else an account; one that names neither is ``unknown_key``.
    Activities may be changed by those who may create them.
    """
    table = lambda name: spark.read.parquet(f"{previous}/{name}") if previous else read_table(spark, sf_dir, name)
    changes = read_table(spark, sf_dir, "change_requests").distinct()
    decided = table("decisions") if previous else None
    if previous:
        changes = changes.join(decided.select("request_id"), "request_id", "left_anti")
    activities, members = table("activities"), table("members")
    of_activities = changes.filter("registration_id IS NOT NULL")
    folded_members = decide_member_changes(members, changes.filter("registration_id IS NULL"))
    judged = _with_role(of_activities, _role_times(folded_members)).withColumn("reason", _refusal("create_activity"))
    folded = cut_lineage(fold_changes(activities, judged, "registration_id", ACTIVITY_VALUES, ORDER))
    out = out or output_dir(spark, "activity_changes")
    for name, base, rows, key, values in (("activities", activities, folded, "registration_id", ACTIVITY_VALUES),
                                          ("members", members, folded_members, "user_id", MEMBER_VALUES)):
        # Columns that no change names stay as they were; new rows have none.
        fixed = base.drop(*values)
        new = snapshot(rows.filter(F.col(key).isNotNull()), key, values, ORDER).join(fixed, key, "left")
        write_table(new.select(*base.columns), f"{out}/{name}")
    decisions = None
    for target, rows, key in (("activity", folded, "registration_id"), ("member", folded_members, "user_id")):
        part = rows.filter("action IS NOT NULL OR request_id IS NOT NULL").select(
            "request_id", "requested_at", F.lit(target).alias("target"), F.col(key).alias("key"), "action",
            F.when(F.col("reason").isNull(), "applied").otherwise("rejected").alias("status"), "reason")
        decisions = part if decisions is None else decisions.unionByName(part)
    write_table(decisions.unionByName(decided) if previous else decisions, f"{out}/decisions")
    return spark.read.parquet(f"{out}/decisions")


def visible_events(events: DataFrame, members: DataFrame) -> DataFrame:
    """Events with the one member who may see them, or null for everyone.

    Public and class events are for all; a private one is for its creator, if
    that account exists.  Events of other visibility are for nobody.  Naming
    the audience once keeps the result as large as the calendar instead of
    members times events.
    """
    shared = events.filter(F.col("visibility").isin("public", "class")).withColumn("user_id", F.lit(None).cast("long"))
    own = events.filter("visibility = 'private'").withColumn("user_id", F.col("creator_id"))
    return shared.unionByName(own.join(members.select("user_id").distinct(), "user_id", "left_semi").select(*shared.columns))


def schedule_visibility(spark: SparkSession, sf_dir: str, viewer: int | None = None) -> DataFrame:
    """The calendar by start time, with each event's audience.

    With ``viewer``, only what this member may see.
    """
    events = visible_events(read_table(spark, sf_dir, "calendar_events").distinct(), read_table(spark, sf_dir, "members", ["user_id"]))
    if viewer is not None:
        events = events.filter(F.col("user_id").isNull() | (F.col("user_id") == viewer))
    return events.select("user_id", "event_id", "title", "type", "start_time", "end_time", "visibility").orderBy(
        F.asc_nulls_last("start_time"), "event_id")
