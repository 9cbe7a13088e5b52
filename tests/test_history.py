"""The history of the user dimension, snapshot by snapshot."""

from __future__ import annotations

import datetime as dt

import pytest

from siltworks.plans.history import SnapshotOrder, apply_snapshot, read_history
from siltworks.workspace import Workspace

DAYS = [dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) for day in range(1, 5)]


def snapshot(spark, *rows):
    # Made-up users for the test.
    return spark.createDataFrame([(u, d, "n", a, None) for u, d, a in rows],
                                 "user_id string, device_id long, name string, address string, phone_number string")


def periods(spark, ws):
    day = lambda at: at and at.astimezone(dt.timezone.utc).day
    return sorted((r.user_id, r.device_id or 0, r.address, day(r.valid_from), day(r.valid_to) or 0) for r in read_history(spark, ws).collect())


def test_states_get_the_periods_of_their_snapshots(spark):
    ws = Workspace.fresh(spark, "history")
    apply_snapshot(spark, ws, snapshot(spark, ("a", 1, "x"), ("b", None, "y"), ("b", None, "y")), DAYS[0])
    apply_snapshot(spark, ws, snapshot(spark, ("a", 1, "z"), ("b", None, "y"), ("c", 3, "q"), ("c", 4, "q")), DAYS[1])
    expected = [("a", 1, "x", 1, 2), ("a", 1, "z", 2, 0), ("b", 0, "y", 1, 0), ("c", 3, "q", 2, 0), ("c", 4, "q", 2, 0)]
    assert periods(spark, ws) == expected
    # The latest snapshot again changes nothing.
    apply_snapshot(spark, ws, snapshot(spark, ("a", 1, "z"), ("b", None, "y"), ("c", 3, "q"), ("c", 4, "q")), DAYS[1])
    assert periods(spark, ws) == expected
    # A state that returns begins a new period; a snapshot without users ends all.
    apply_snapshot(spark, ws, snapshot(spark, ("a", 1, "x")), DAYS[2])
    apply_snapshot(spark, ws, snapshot(spark), DAYS[3])
    assert periods(spark, ws) == [
        ("a", 1, "x", 1, 2), ("a", 1, "x", 3, 4), ("a", 1, "z", 2, 3), ("b", 0, "y", 1, 3), ("c", 3, "q", 2, 3), ("c", 4, "q", 2, 3)]
    with pytest.raises(SnapshotOrder):
        apply_snapshot(spark, ws, snapshot(spark, ("a", 1, "x")), DAYS[1])


def test_an_interrupted_update_can_be_repeated(spark, monkeypatch):
    from siltworks.plans import history

    ws = Workspace.fresh(spark, "history-stop")
    apply_snapshot(spark, ws, snapshot(spark, ("a", 1, "x")), DAYS[0])
    write, calls = history.overwrite_partitions, []

    def stop_before_the_second(*args):
        if calls:
            raise InterruptedError
        calls.append(write(*args))

    monkeypatch.setattr(history, "overwrite_partitions", stop_before_the_second)
    with pytest.raises(InterruptedError):
        apply_snapshot(spark, ws, snapshot(spark, ("b", 2, "y")), DAYS[1])
    monkeypatch.setattr(history, "overwrite_partitions", write)
    apply_snapshot(spark, ws, snapshot(spark, ("b", 2, "y")), DAYS[1])
    assert periods(spark, ws) == [("a", 1, "x", 1, 2), ("b", 2, "y", 2, 0)]
