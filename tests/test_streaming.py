"""Streaming ingest: files consumed once across restarts, and replayed micro-batches."""

from __future__ import annotations

import os
from siltworks.workspace import Workspace


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write("".join(line + "\n" for line in lines))


def reading(device, steps):
    # A made-up activity reading for the test.
    return '{"time":"2024-02-01 10:00:00","name":"x","device_id":"%s","steps":%d}' % (device, steps)


def test_daily_totals_count_late_lines_once(spark):
    from siltworks.streaming import add_totals, batch_totals, read_daily_steps

    ws = Workspace.fresh(spark, "daily-test")
    path = ws.path("daily_steps")
    early = spark.createDataFrame([(reading(1, 5),), (reading(1, 7),), (reading(2, 1),)], "value STRING")
    # The same reading redelivered months later, in a later micro-batch.
    late = spark.createDataFrame([(reading(1, 5),), ("",), (reading("x", 3),)], "value STRING")
    add_totals(spark, batch_totals(early), path, 0)
    add_totals(spark, batch_totals(late), path, 1)
    add_totals(spark, batch_totals(late), path, 1)  # a replayed micro-batch
    got = {(r.device_id, r.readings, r.total_steps) for r in read_daily_steps(spark, ws).collect()}
    assert got == {(1, 3, 17), (2, 1, 1)}
