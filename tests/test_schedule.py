from datetime import datetime, timedelta

import pytest

from cairn.plans import schedule
from cairn.plans.members import ROLE_LEVELS

ACTIVITIES = ["title", "type", "max_participants", "deadline"]


def one_by_one(activities, members, changes):
    """The same rules, applied to dictionaries one request at a time."""
    tables = {"activity": activities, "member": members}
    names = {m["username"]: k for k, m in members.items()}
    decisions = {}
    for c in sorted(changes, key=lambda c: (c["requested_at"], c["request_id"])):
        target = "activity" if c["registration_id"] is not None else "member"
        key = c["registration_id"] if target == "activity" else c["user_id"]
        table, role = tables[target], members.get(c["requester_id"], {}).get("role")
        if c["action"] not in ("insert", "update", "delete"):
            reason = "unknown_action"
        elif role is None:
            reason = "unknown_requester"
        elif ROLE_LEVELS.get(role, 0) < (40 if target == "activity" else 100):
            reason = "forbidden"
        elif target == "member" and key == c["requester_id"]:
            reason = "own_account"
        elif target == "member" and c["username"] is not None and names.get(c["username"], key) != key:
            reason = "name_taken"
        elif c["action"] == "insert":
            reason = "exists" if key in table else None
        else:
            reason = None if key in table else "unknown_key"
        decisions[c["request_id"]] = reason
        if reason is None:
            if c["action"] == "delete":
                del table[key]
            else:
                columns = ACTIVITIES if target == "activity" else ["username", "role"]
                row = table.setdefault(key, dict.fromkeys(columns))
                row.update({k: c[k] for k in columns if c[k] is not None})
                if target == "member" and c["username"] is not None:
                    names.setdefault(c["username"], key)
    return decisions


def test_changes_equal_one_by_one(spark, sf_dir, tmp_path):
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{sf_dir}/{name}.parquet").distinct().collect()]
    activities = {r["registration_id"]: {k: r[k] for k in ACTIVITIES} for r in read("activities")}
    members = {r["user_id"]: {k: r[k] for k in ("username", "role")} for r in read("members")}
    wanted = one_by_one(activities, members, read("change_requests"))
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    found = {r["request_id"]: r["reason"] for r in schedule.activity_changes(spark, sf_dir, first).collect()}
    assert found == wanted and None in wanted.values()
    assert {r["registration_id"]: {k: r[k] for k in ACTIVITIES} for r in spark.read.parquet(f"{first}/activities").collect()} == activities
    assert {r["user_id"]: {k: r[k] for k in ("username", "role")} for r in spark.read.parquet(f"{first}/members").collect()} == members
    # A replay on the new tables changes nothing.
    again = schedule.activity_changes(spark, sf_dir, second, previous=first)
    assert {r["request_id"]: r["reason"] for r in again.collect()} == wanted
    for name in ("activities", "members"):
        old, new = spark.read.parquet(f"{first}/{name}"), spark.read.parquet(f"{second}/{name}")
        assert old.exceptAll(new).count() == new.exceptAll(old).count() == 0


def test_rights_given_and_taken_on_the_way(spark):
    # Made-up accounts: 1 raises 2, who raises 3, who lowers 1.
    members = spark.createDataFrame([(1, "a", "admin"), (2, "b", "student"), (3, "c", "student"), (4, "d", None)],
                                    "user_id long, username string, role string")
    start = datetime(2024, 1, 1)
    feed = [(1, "update", 2, None, "admin"), (2, "update", 3, None, "admin"), (3, "update", 1, None, "student"),
            (1, "delete", 4, None, None), (3, "delete", 2, None, None), (2, "insert", 9, "x", None), (3, "insert", 8, "a", None),
            (3, "insert", 7, "x", "leader"), (3, "delete", 7, None, None), (3, "insert", 7, "y", None), (None, "delete", 7, None, None)]
    changes = [(i, start + timedelta(minutes=i // 2), *c) for i, c in enumerate(feed)]
    changes = spark.createDataFrame(changes, "request_id long, requested_at timestamp_ntz, requester_id long, action string, "
                                             "user_id long, username string, role string")
    folded = schedule.decide_member_changes(members, changes).filter("action IS NOT NULL")
    assert [r.reason for r in folded.orderBy("request_id").collect()] == [
        None, None, None, "forbidden", None, "unknown_requester", "name_taken", None, None, None, "unknown_requester"]


@pytest.mark.parametrize("viewer", [None, 3000000000488])
def test_visible_events(spark, sf_dir, viewer):
    events = {tuple(r) for r in spark.read.parquet(f"{sf_dir}/calendar_events.parquet").select(
        "event_id", "visibility", "creator_id").collect()}
    known = {r[0] for r in spark.read.parquet(f"{sf_dir}/members.parquet").select("user_id").collect()}
    wanted = sorted(e for e, v, c in events if v in ("public", "class") or v == "private" and c in known and viewer in (None, c))
    rows = schedule.schedule_visibility(spark, sf_dir, viewer).collect()
    assert sorted(r.event_id for r in rows) == wanted
    starts = [r.start_time for r in rows if r.start_time]
    assert starts == sorted(starts)
