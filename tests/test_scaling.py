"""Steps of a load whose cost must stay in proportion to their rows: parsing, marking and many small batches; and reports after it."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from siltworks.functions.casts import utc_timestamp
from siltworks.functions.payloads import parse_activity
from siltworks.operators import ACTIVITY
from siltworks.operators.status import marked_rows
from siltworks.operators.tables import overwrite_partitions
from siltworks.plans import gold, reports
from siltworks.plans import refinery as R
from siltworks.schemas import TableSpec
from siltworks.workspace import Workspace

DAY = dt.datetime(2024, 1, 6, tzinfo=dt.timezone.utc)


def lines(spark, *devices):
    # Made up for the test.
    return spark.createDataFrame([(json.dumps({"time": "2024-01-05 10:00:00", "device_id": d, "steps": 5}),) for d in devices], "value string")


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_a_filter_on_parsed_fields_parses_no_text_again(spark, capsys):
    parsed = parse_activity(lines(spark, "1", "u")).where("device_id IS NOT NULL AND eventtime IS NOT NULL")
    assert plan_of(parsed, capsys).count("from_json(") == 1
    assert parsed.count() == 1


def test_marking_new_rows_moves_none_between_tasks(spark, capsys, monkeypatch):
    ws = Workspace.fresh(spark, "marking")
    R.raw_to_bronze(spark, ACTIVITY, ws, lines(spark, "1", "u"))
    written, plain = [], R.overwrite_partitions
    monkeypatch.setattr(R, "overwrite_partitions", lambda rows, *a, **b: written.append(plan_of(rows, capsys)) or plain(rows, *a, **b))
    R.bronze_to_silver(spark, ACTIVITY, ws)
    assert len(written) == 1 and "Exchange" not in written[0] and "Join" not in written[0]
    assert sorted(row.status for row in R.read_bronze(spark, ACTIVITY, ws).collect()) == ["loaded", "quarantined"]


def test_only_rows_of_the_old_status_are_looked_up(spark, capsys):
    ws = Workspace.fresh(spark, "old-status")
    R.raw_to_bronze(spark, ACTIVITY, ws, lines(spark, "1", "u", "v"), DAY)
    R.bronze_to_silver(spark, ACTIVITY, ws)
    ids = R.read_bronze(spark, ACTIVITY, ws, technical=True).where("value LIKE '%\"u\"%'").selectExpr("_row_id", "'loaded' AS status")
    rows = marked_rows(spark, ACTIVITY.bronze, R.tables(ACTIVITY, ws)[0], ids, [DAY.date()], None, "quarantined")
    assert "Union" in plan_of(rows, capsys)
    assert sorted(row.status for row in rows.collect()) == ["loaded", "loaded", "quarantined"]


def test_one_load_covers_many_batches_and_is_completed_after_a_stop(spark, monkeypatch):
    ws = Workspace.fresh(spark, "days")
    R.refresh_dimension(spark, ws, spark.createDataFrame(
        [], "name string, address string, phone_number string, user_id string, device_id long, snapshot_at timestamp"))
    R.ensure_tables(spark, ACTIVITY, ws)
    load = R.start_load(spark, ACTIVITY, ws)
    for batch, devices in (("day-a", ("1", "u")), ("day-b", ("2",))):
        R.raw_to_bronze(spark, ACTIVITY, ws, lines(spark, *devices), DAY, batch=batch)
        if batch == "day-b":
            monkeypatch.setattr(R, "mark_batch", lambda *a, **b: (_ for _ in ()).throw(InterruptedError))
            with pytest.raises(InterruptedError):
                R.load_activity_batch(spark, ws, DAY.date(), batch, load)
            monkeypatch.undo()
        else:
            R.load_activity_batch(spark, ws, DAY.date(), batch, load)
    R.load_new_activity(spark, ws)
    assert sorted(row.device_id for row in R.read_silver(spark, ACTIVITY, ws).collect()) == [1, 2]
    assert sorted(row.status for row in R.read_bronze(spark, ACTIVITY, ws).collect()) == ["loaded", "loaded", "quarantined"]


def test_times_are_cast_not_parsed_by_a_pattern(spark, capsys):
    assert "gettimestamp(" not in plan_of(parse_activity(lines(spark, "1")).select("eventtime"), capsys)
    texts = ["2024-01-05 10:00:00.1234567", "2024-01-05T10:00:00", "2024-01-05 10:00:00\n", "2024-02-30 10:00:00", "2024-01-05 24:00:00", "2024-01-05"]
    found = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, t string").select("n", F.unix_micros(utc_timestamp(F.col("t"))).alias("t"))
    assert [row.t for row in found.orderBy("n").collect()] == [1704448800123456, 1704448800000000, None, None, None, None]


def test_rows_written_as_dealt_out_are_not_sorted_first(spark, monkeypatch):
    ws, setting, seen, save = Workspace.fresh(spark, "unsorted"), "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.save
    path = ws.path("table")
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *a, **b: seen.append(int(spark.conf.get(setting))) or save(self, *a, **b))
    rows = spark.range(40, numPartitions=1).selectExpr("CAST(id AS INT) AS n", "CAST(id % 20 AS INT) AS part")
    overwrite_partitions(rows, TableSpec("unsorted", "n INT, part INT", "part"), path, rebalance=False)
    assert seen[0] > 0 and int(spark.conf.get(setting)) == 0
    assert sorted(map(tuple, spark.read.parquet(path).select("n", "part").collect())) == [(n, n % 20) for n in range(40)]
    assert all(".zstd." in name for name in spark.read.parquet(path).inputFiles())


def test_interpolation_moves_each_reading_twice_at_most(spark, capsys):
    # Made-up readings of three devices in two hours and a late one, many of them at the same time.
    random = np.random.default_rng(3)
    rows = [(int(random.integers(3)), int(random.choice([-1, -1, -5, 0, 7, 20])), int(random.integers(40)) * 180 + int(random.integers(2)) * 40_000) for _ in range(250)]
    silver = spark.createDataFrame(rows, "device_id int, steps int, t long").selectExpr("device_id", "steps", "timestamp_seconds(t) AS eventtime")
    found = reports.interpolate_broken(silver)
    assert plan_of(found, capsys).count("Exchange") == 2

    def near(device, pick, times):
        times = [t for t in times if any(s >= 0 and (d, t) == (device, u) for d, s, u in rows)]
        return max(s for d, s, u in rows if (d, u) == (device, pick(times))) if times else None

    expected = [(d, t, near(d, max, [u for _, _, u in rows if u < t]), near(d, min, [u for _, _, u in rows if u > t])) for d, s, t in rows if s == -1]
    got = found.selectExpr("device_id", "unix_seconds(eventtime)", "prev_steps", "next_steps").collect()
    assert Counter(map(tuple, got)) == Counter(expected)


def test_gold_totals_make_all_readings_distinct_once(spark, capsys):
    silver = spark.createDataFrame([(1, 5, DAY, "n", DAY.date())], ACTIVITY.silver.ddl)
    users = spark.createDataFrame([("u", 1)], "user_id string, device_id long")
    shuffles = [line for line in plan_of(gold.daily_user_steps(silver, users), capsys).splitlines() if "Exchange hash" in line and "name#" in line]
    # One for the readings with steps of their own, and one for the few broken ones.
    assert len(shuffles) == 2
