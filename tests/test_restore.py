"""Restoring silver: every kind of damage is found by day, mended, and sound days are left alone."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from siltworks.operators import ACTIVITY
from siltworks.operators.tables import data_files, overwrite_table, staged
from siltworks.plans import refinery as R
from siltworks.plans.restore import restore_silver
from siltworks.workspace import Workspace

PEOPLE = "name string, address string, phone_number string, user_id string, device_id long, snapshot_at timestamp"


def person(user, device, day):
    return "n", "a", "p", user, device, dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)


def reading(device, day, steps=5):
    # Made up for the test; day 0 gives no time.
    at = {"time": f"2024-01-{day:02} 10:00:00"} if day else {}
    return (json.dumps({"name": "A", "device_id": device, "steps": steps} | at),)


def run(spark, label, readings, people):
    ws = Workspace.fresh(spark, label)
    R.activity_run(spark, ws, spark.createDataFrame(readings, "value string"), spark.createDataFrame(people, PEOPLE))
    return ws


def silver(spark, ws):
    return Counter(map(tuple, R.read_silver(spark, ACTIVITY, ws).collect()))


def files(spark, ws, day):
    found = data_files(spark, ACTIVITY.silver, R.tables(ACTIVITY, ws)[1]).where(F.dayofmonth("p_eventdate") == day)
    return {row.path for row in found.collect()}


def test_only_damaged_days_are_rewritten(spark):
    readings = [reading("1", day) for day in (0, 0, 1, 1, 2, 3, 4, 4)] + [reading("u1", 2), reading("nobody", 2)]
    ws = run(spark, "restore", readings, [person("u1", 7, 1)])
    whole = silver(spark, ws)
    day = F.coalesce(F.dayofmonth("p_eventdate"), F.lit(0))
    rows = R.read_silver(spark, ACTIVITY, ws, technical=True)
    # Day 1 is gone, day 2 is altered, day 3 is doubled, day 9 should not be there; of the rows without a day one is lost.
    stray = rows.where(day == 3).withColumn("p_eventdate", F.lit(dt.date(2024, 1, 9)))
    undated = rows.where(day == 0).limit(1)
    damaged = rows.where(~day.isin(0, 1)).withColumn("steps", F.when(day != 2, F.col("steps")))
    for part in (rows.where(day == 3), stray, undated):
        damaged = damaged.unionByName(part)
    with staged(damaged, ws, "damaged") as damaged:
        overwrite_table(damaged, ACTIVITY.silver, R.tables(ACTIVITY, ws)[1])
    sound = files(spark, ws, 4)
    report = {row.p_eventdate and row.p_eventdate.day: tuple(row)[1:] for row in restore_silver(spark, ws).collect()}
    assert report == {
        None: (1, 1, 0, True), 1: (0, 2, 0, True), 2: (2, 2, 2, True), 3: (2, 0, 1, True), 4: (2, 0, 0, False), 9: (1, 0, 1, True)}
    assert silver(spark, ws) == whole and files(spark, ws, 4) == sound
    assert not restore_silver(spark, ws).where("rewritten").count()


def test_readings_take_the_device_of_their_time(spark):
    # u1 has left since; u2 had two devices at first; u3 had none; u4 came back with another device.
    people = [person("u1", 11, 5), person("u2", 21, 5), person("u2", 22, 5), person("u3", None, 5), person("u1", 12, 10), person("u9", 9, 20)]
    readings = [reading(user, day) for user in ("u1", "u2", "u3", "U1") for day in (0, 4, 6, 10, 25)]
    ws = run(spark, "in-time", readings, people)
    snapshots = spark.createDataFrame(people, PEOPLE)
    found = R.load_repaired_in_time(spark, ws, snapshots).collect()
    assert sorted((row.device_id, row.p_eventdate.day) for row in found) == [(11, 6), (12, 10)]
    statuses = R.read_bronze(spark, ACTIVITY, ws).groupBy("status").count().collect()
    assert {row.status: row["count"] for row in statuses} == {"loaded": 2, "quarantined": 18}
    assert R.load_repaired_in_time(spark, ws, snapshots).count() == 0 and sum(silver(spark, ws).values()) == 2
