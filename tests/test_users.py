"""User-dimension jobs: erasure invariants and snapshot changes on rows the tests build."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from siltworks.jobs import users as user_jobs
from siltworks.operators import ACTIVITY
from siltworks.plans import refinery as R
from siltworks.plans import users
from siltworks.workspace import Workspace

UTC = dt.timezone.utc
OLD = dt.datetime(2024, 1, 1, tzinfo=UTC)
NEW = dt.datetime(2024, 2, 15, tzinfo=UTC)


def test_erasure_removes_every_trace(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    report = {r.table_name: r for r in user_jobs.erase_deleted_users(spark, folder).collect()}
    assert set(report) == {"users", "bronze", "silver"}
    for row in report.values():
        assert row.rows_after == row.rows_before - row.rows_erased
    # One deletion-list row per current-dimension row of a requested user.
    assert report["users"].rows_erased == user_jobs.build_deletion_list(spark, folder).count()
    impact = {r.user_id: r.bronze_rows for r in user_jobs.deletion_impact_report(spark, folder).collect()}
    assert report["bronze"].rows_erased == sum(impact.values())


def test_no_stored_file_keeps_an_erased_user(spark):
    # Made-up users and readings for the test; the erased user owns a whole partition.
    ws = Workspace.fresh(spark, "trace")
    people = spark.createDataFrame(
        [("gone-user", 5001, "Erased Person", "a", "p", NEW), ("other-user", 7, "Other Person", "a", "p", NEW)],
        "user_id STRING, device_id BIGINT, name STRING, address STRING, phone_number STRING, snapshot_at TIMESTAMP")

    def lines(*devices):
        return spark.createDataFrame([(
            f'{{"time":"{time}","name":"of {device}","device_id":"{device}","steps":5}}',) for device, time in devices], "value STRING")

    first = lines(("5001", "2024-01-05 10:00:00.000000"), ("gone-user", "never"))
    second = lines(("7", "2024-01-06 10:00:00.000000"), ("5001", "2024-01-06 11:00:00.000000"))
    R.activity_run(spark, ws, first, people, OLD)
    R.activity_run(spark, ws, second, people, NEW)
    requests = spark.createDataFrame([("gone-user",)], "user_id STRING")
    bronze, silver = R.tables(ACTIVITY, ws)
    report = users.erase_users(spark, ws, requests, ACTIVITY.bronze, bronze, ACTIVITY.silver, silver)
    assert {r.table_name: (r.rows_erased, r.rows_after) for r in report.collect()} == {
        "users": (1, 1), "bronze": (3, 1), "silver": (3, 1)}

    found = 0
    for folder, _, names in os.walk(ws.root.removeprefix("file:")):
        for name in names:
            if name.endswith(".parquet"):
                rows = pq.read_table(os.path.join(folder, name), partitioning=None).to_pylist()
                assert not any(trace in str(row) for row in rows for trace in ("gone-user", "5001", "Erased Person")), folder
                found += len(rows)
    assert found


def test_snapshot_changes(spark):
    # Made-up users for the test.
    rows = [
        ("kept", 1, "A", OLD), ("kept", 1, "A", NEW),
        ("moved", 2, "B", OLD), ("moved", 2, "B2", NEW),
        ("gone", 3, "C", OLD),
        ("new", 4, "D", NEW),
        ("twice", 5, "E", NEW), ("twice", 5, "E", NEW),
        ("nulls", None, None, OLD), ("nulls", None, None, NEW),
        ("ancient", 9, "Z", dt.datetime(2023, 1, 1, tzinfo=UTC)),
    ]
    people = spark.createDataFrame(
        [(u, d, "n", a, "p", t) for u, d, a, t in rows],
        "user_id STRING, device_id BIGINT, name STRING, address STRING, phone_number STRING, "
        "snapshot_at TIMESTAMP")
    got = {r.user_id: r.change for r in users.snapshot_changes(spark, people).collect()}
    assert got == {"moved": "changed", "gone": "removed", "new": "added", "twice": "ambiguous"}
