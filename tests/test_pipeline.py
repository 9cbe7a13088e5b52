"""Loads, status merges, repair, reruns and rebuilds on small tables built by the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from siltworks.operators import (
    ACTIVITY,
    AmbiguousDimension,
    SchemaMismatch,
    StatusConflict,
    adopt_bronze,
    append_checked,
    merge_status,
)
from siltworks.plans import refinery as R
from siltworks.workspace import Workspace

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=UTC)
T1 = dt.datetime(2024, 3, 2, 12, 0, tzinfo=UTC)

# Made-up user ids and readings for the tests.
USER_A = "aaaaaaaa-0000-0000-0000-000000000001"
USER_B = "bbbbbbbb-0000-0000-0000-000000000002"


def reading(device, steps=10, time="2024-02-01 10:00:00", name="x"):
    device_text = device if isinstance(device, str) else str(device)
    return ('{"time":"%s","name":"%s","device_id":"%s","steps":%d}' % (time, name, device_text, steps))


def bronze_rows(spark, rows):
    return spark.createDataFrame(
        [(None, T0, v, s, T0.date()) for v, s in rows],
        "datasource STRING, ingesttime TIMESTAMP, value STRING, status STRING, p_ingestdate DATE",
    )


def people(spark, rows):
    return spark.createDataFrame(
        [(u, d, "n", "a\nb", "p", at) for u, d, at in rows],
        "user_id STRING, device_id BIGINT, name STRING, address STRING, phone_number STRING, "
        "snapshot_at TIMESTAMP",
    )


def workspace_with(spark, rows, label):
    ws = Workspace.fresh(spark, label)
    R.ensure_tables(spark, ACTIVITY, ws)
    adopt_bronze(spark, bronze_rows(spark, rows), ACTIVITY.bronze, R.tables(ACTIVITY, ws)[0])
    spark.catalog.refreshByPath(R.tables(ACTIVITY, ws)[0])
    return ws


def statuses(spark, ws):
    return Counter((r.value, r.status) for r in R.read_bronze(spark, ACTIVITY, ws).collect())


def silver_rows(spark, ws):
    return Counter(tuple(r) for r in R.read_silver(spark, ACTIVITY, ws).collect())


def test_bronze_to_silver_marks_every_new_row(spark):
    same = reading(5)
    bad_date = reading(6, time="never")
    rows = [(same, "new"), (same, "new"), ("", "new"), ('{"device_id":"7"', "new"),
            (bad_date, "new"), (reading(USER_A), "new"), (reading(8), "loaded"),
            (same, "quarantined")]
    ws = workspace_with(spark, rows, "b2s")
    appended = R.bronze_to_silver(spark, ACTIVITY, ws)
    assert appended.count() == 3
    got = statuses(spark, ws)
    assert got[(same, "loaded")] == 2
    assert got[(same, "quarantined")] == 1  # rows with another status never change
    assert got[("", "quarantined")] == 1 and got[('{"device_id":"7"', "quarantined")] == 1
    assert got[(bad_date, "loaded")] == 1
    assert got[(reading(USER_A), "quarantined")] == 1
    assert sum(got.values()) == len(rows)
    silver = R.read_silver(spark, ACTIVITY, ws)
    assert silver.where(F.col("p_eventdate").isNull()).count() == 1
    assert silver.count() == 3
    # A second run has no new rows and appends nothing.
    assert R.bronze_to_silver(spark, ACTIVITY, ws).count() == 0
    assert R.read_silver(spark, ACTIVITY, ws).count() == 3


def test_rerun_after_stop_between_append_and_status(spark):
    rows = [(reading(1), "new"), (reading(1), "new"), (reading(2), "new"), ("junk", "new")]
    ws = workspace_with(spark, rows, "rerun")
    batch = R.stage_new_batch(spark, ACTIVITY, ws)
    R.append_clean(spark, ACTIVITY, ws, batch)
    # Stopped here: statuses are still 'new'.
    assert statuses(spark, ws)[(reading(1), "new")] == 2
    R.bronze_to_silver(spark, ACTIVITY, ws)
    assert R.read_silver(spark, ACTIVITY, ws).count() == 3
    assert not any(s == "new" for (_, s) in statuses(spark, ws))


def test_repair_loads_once_and_keeps_other_rows(spark):
    rows = [(reading(USER_A, 3), "quarantined"), (reading(USER_A, 3), "quarantined"),
            (reading(USER_B, 4), "quarantined"), (reading(USER_A.upper(), 5), "quarantined"),
            (reading(USER_A, 3), "loaded"), ("", "quarantined")]
    ws = workspace_with(spark, rows, "repair")
    R.refresh_dimension(spark, ws, people(spark, [
        (USER_A, 101, T0), (USER_B, None, T1), (USER_A, 101, T1)]))
    repaired = R.load_repaired(spark, ws)
    assert repaired.count() == 2
    silver = silver_rows(spark, ws)
    assert sum(silver.values()) == 2 and all(k[0] == 101 for k in silver)
    got = statuses(spark, ws)
    assert got[(reading(USER_A, 3), "loaded")] == 3
    assert got[(reading(USER_B, 4), "quarantined")] == 1
    assert got[(reading(USER_A.upper(), 5), "quarantined")] == 1
    # A second run finds nothing left to repair.
    assert R.load_repaired(spark, ws).count() == 0
    assert R.read_silver(spark, ACTIVITY, ws).count() == 2


def test_repair_refuses_an_ambiguous_dimension(spark):
    ws = workspace_with(spark, [(reading(USER_A), "quarantined")], "ambiguous")
    R.refresh_dimension(spark, ws, people(spark, [(USER_A, 1, T1), (USER_A, 2, T1)]))
    with pytest.raises(AmbiguousDimension):
        R.load_repaired(spark, ws)
    assert R.read_silver(spark, ACTIVITY, ws).count() == 0


def test_merge_status_conflict_leaves_table_unchanged(spark):
    rows = [(reading(1), "new"), (reading(2), "new")]
    ws = workspace_with(spark, rows, "conflict")
    source = spark.createDataFrame(
        [(reading(1), "loaded"), (reading(1), "quarantined")], "value STRING, status STRING")
    with pytest.raises(StatusConflict):
        merge_status(spark, ACTIVITY.bronze, R.tables(ACTIVITY, ws)[0], source, "new")
    assert statuses(spark, ws) == Counter({(reading(1), "new"): 1, (reading(2), "new"): 1})


def test_merge_status_rewrites_only_matched_partitions(spark):
    ws = Workspace.fresh(spark, "partitions")
    R.ensure_tables(spark, ACTIVITY, ws)
    df = spark.createDataFrame(
        [(None, T0, reading(1), "new", T0.date()), (None, T1, reading(2), "new", T1.date())],
        "datasource STRING, ingesttime TIMESTAMP, value STRING, status STRING, p_ingestdate DATE")
    adopt_bronze(spark, df, ACTIVITY.bronze, R.tables(ACTIVITY, ws)[0])
    before = {r.p_ingestdate: r._row_id for r in R.read_bronze(spark, ACTIVITY, ws, technical=True)
              .select("p_ingestdate", "_row_id").collect()}
    source = spark.createDataFrame([(reading(2), "loaded"), (None, "loaded")], "value STRING, status STRING")
    merge_status(spark, ACTIVITY.bronze, R.tables(ACTIVITY, ws)[0], source, "new")
    after = R.read_bronze(spark, ACTIVITY, ws, technical=True).collect()
    assert {(r.value, r.status) for r in after} == {(reading(1), "new"), (reading(2), "loaded")}
    assert {r.p_ingestdate: r._row_id for r in after} == before


def test_append_checked_rejects_mismatched_batches(spark):
    ws = Workspace.fresh(spark, "checked")
    path = R.tables(ACTIVITY, ws)[1]
    R.ensure_tables(spark, ACTIVITY, ws)
    batch = spark.createDataFrame(
        [(1, 2, T0, "n", T0.date())],
        "device_id INT, steps INT, eventtime TIMESTAMP, name STRING, p_eventdate DATE")
    append_checked(batch, ACTIVITY.silver, path)
    for bad in (batch.withColumn("device_id", F.col("device_id").cast("bigint")),
                batch.withColumn("extra", F.lit(1)),
                batch.withColumnRenamed("name", "Name"),
                batch.select("steps", "device_id", "eventtime", "name", "p_eventdate")):
        with pytest.raises(SchemaMismatch):
            append_checked(bad, ACTIVITY.silver, path)
    assert R.read_silver(spark, ACTIVITY, ws).count() == 1


def test_rebuild_is_repeatable(spark):
    rows = [(reading(1), "loaded"), (reading(USER_A), "quarantined"), (reading(USER_A), "new"),
            ("", "loaded"), (reading(2), "quarantined")]
    ws = workspace_with(spark, rows, "rebuild")
    R.refresh_dimension(spark, ws, people(spark, [(USER_A, 9, T1)]))
    R.rebuild_activity(spark, ws)
    first = silver_rows(spark, ws)
    first_status = statuses(spark, ws)
    R.rebuild_activity(spark, ws)
    assert silver_rows(spark, ws) == first
    assert statuses(spark, ws) == first_status
    assert sum(first.values()) == 4
    assert first_status[("", "quarantined")] == 1
    assert first_status[(reading(USER_A), "loaded")] == 2


def test_ingest_keeps_lines_and_stamps_metadata(spark):
    ws = Workspace.fresh(spark, "ingest")
    # An ingest instant late in the UTC day: its date must be the UTC date.
    at = dt.datetime(2024, 3, 21, 23, 30, tzinfo=UTC)
    lines = ["", "   ", '{"time":', reading(1), reading(1), "café à l'ouest"]
    raw = spark.createDataFrame([(v,) for v in lines], "value STRING")
    R.raw_to_bronze(spark, ACTIVITY, ws, raw, at, "activity-feed")
    rows = R.read_bronze(spark, ACTIVITY, ws).collect()
    assert Counter(r.value for r in rows) == Counter(lines)
    assert {(r.datasource, r.status, r.p_ingestdate) for r in rows} == {
        ("activity-feed", "new", dt.date(2024, 3, 21))}
    assert {int(r.ingesttime.timestamp()) for r in rows} == {int(at.timestamp())}
    R.raw_to_bronze(spark, ACTIVITY, ws, raw.limit(0), at)
    assert R.read_bronze(spark, ACTIVITY, ws).count() == len(lines)


def test_empty_stored_table_reads_with_its_schema(spark):
    ws = Workspace.fresh(spark, "empty")
    R.ensure_tables(spark, ACTIVITY, ws)
    silver = R.read_silver(spark, ACTIVITY, ws)
    assert silver.count() == 0
    assert silver.columns == ["device_id", "steps", "eventtime", "name", "p_eventdate"]
    assert [f.dataType.simpleString() for f in silver.schema.fields] == [
        "int", "int", "timestamp", "string", "date"]
