"""Physical plans: filters reach the scan, no Python evaluation, no cartesian products."""

from __future__ import annotations

import os

import pytest

from siltworks.jobs import activity, movies, users

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    activity.parse_activity_payloads, activity.repair_quarantined_activity,
    activity.unrepairable_quarantine, activity.duplicate_payloads, activity.raw_file_inventory,
    activity.late_activity_readings, movies.derive_movie_genre_bridge, movies.movie_key_failures,
    movies.derive_movie_genres, movies.movie_genre_catalog, users.deletion_impact_report,
    users.user_snapshot_changes,
]


def plan_of(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_status_filter_reaches_the_scan(spark, data_dir, capsys):
    plan = plan_of(activity.read_bronze_by_status(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,quarantined)]" in plan
    assert "ReadSchema: struct<datasource:string,ingesttime:timestamp,value:string,status:string,p_ingestdate:date>" in plan


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plans_stay_in_the_jvm(spark, data_dir, capsys, job):
    plan = plan_of(job(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert not [word for word in FORBIDDEN if word in plan]


def test_interpolation_plan(spark, data_dir, capsys):
    from siltworks.plans.reports import interpolate_broken

    silver = activity.parse_activity_payloads(spark, os.path.join(data_dir, "sf0.001")).drop("value")
    plan = plan_of(interpolate_broken(silver), capsys)
    assert not [word for word in FORBIDDEN if word in plan]
    # The per-reading windows are partitioned by device and time bucket.
    assert "Window" in plan and "_bucket" in plan


def test_status_merge_reads_only_the_batch_partitions(spark, capsys):
    import datetime as dt

    from siltworks.operators import ACTIVITY, adopt_bronze
    from siltworks.operators.status import status_rewrite
    from siltworks.plans import refinery as R
    from siltworks.workspace import Workspace

    ws = Workspace.fresh(spark, "merge-plan")
    R.ensure_tables(spark, ACTIVITY, ws)
    days = [dt.date(2024, 3, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame(
        [(None, dt.datetime(2024, 3, 1), f"v{d.day}", "new", d) for d in days],
        "datasource STRING, ingesttime TIMESTAMP, value STRING, status STRING, p_ingestdate DATE")
    adopt_bronze(spark, rows, ACTIVITY.bronze, R.tables(ACTIVITY, ws)[0])
    pairs = spark.createDataFrame([("v2", "loaded")], "value STRING, status STRING")
    rewrite = status_rewrite(spark, ACTIVITY.bronze, R.tables(ACTIVITY, ws)[0], pairs, "new",
                             partitions=[days[1]])
    plan = plan_of(rewrite, capsys)
    assert "PartitionFilters: [isnotnull(p_ingestdate" in plan and "2024-03-02" in plan
    assert {(r.value, r.status) for r in rewrite.collect()} == {("v2", "loaded")}


def test_marking_a_batch_joins_on_row_ids_only(spark, capsys):
    import datetime as dt

    from siltworks.operators import ACTIVITY, adopt_bronze
    from siltworks.operators.status import marked_rows
    from siltworks.plans import refinery as R
    from siltworks.workspace import Workspace

    ws = Workspace.fresh(spark, "mark-plan")
    R.ensure_tables(spark, ACTIVITY, ws)
    rows = spark.createDataFrame(
        [(None, dt.datetime(2024, 3, 2), "v", "new", dt.date(2024, 3, 2))],
        "datasource STRING, ingesttime TIMESTAMP, value STRING, status STRING, p_ingestdate DATE")
    adopt_bronze(spark, rows, ACTIVITY.bronze, R.tables(ACTIVITY, ws)[0])
    marks = spark.createDataFrame([("a", "loaded")], "_row_id STRING, status STRING")
    plan = plan_of(marked_rows(spark, ACTIVITY.bronze, R.tables(ACTIVITY, ws)[0], marks, [dt.date(2024, 3, 2)]), capsys)
    assert "PartitionFilters: [isnotnull(p_ingestdate" in plan
    keys = [line for line in plan.splitlines() if "keys [" in line]
    assert keys and all("_row_id" in line and "value" not in line for line in keys)


def test_only_rows_without_a_key_are_looked_up(spark, capsys):
    from siltworks.plans.refinery import resolve_activity_keys

    bronze = spark.createDataFrame([('{"device_id":"7"}', "a"), ('{"device_id":"u1"}', "b")], "value STRING, _row_id STRING")
    people = spark.createDataFrame([("u1", 9)], "user_id STRING, device_id BIGINT")
    resolved = resolve_activity_keys(bronze, people, ("_row_id",))
    tree = plan_of(resolved, capsys).split("\n\n")[0]
    assert "Union" in tree and tree.count("Join") == 1
    assert {(r._row_id, r.device_id, r._origin) for r in resolved.collect()} == {("a", 7, "parse"), ("b", 9, "repair")}
