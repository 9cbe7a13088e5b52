"""The gold table of daily steps: batches in any cut give one table, and touch only the days they affect."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np

from siltworks.operators import ACTIVITY
from siltworks.plans import gold
from siltworks.sources.tables import read_table
from siltworks.workspace import Workspace

UTC = dt.timezone.utc


def silver(spark, readings):
    """Made-up readings (device, day, hour, steps) as silver rows; a NULL day gives no time."""
    rows = []
    for device, day, hour, steps in readings:
        at = day and dt.datetime(2024, 1, day, hour, tzinfo=UTC)
        rows.append((device, steps, at, f"n{device}", at and at.date()))
    return spark.createDataFrame(rows, ACTIVITY.silver.ddl)


def users(spark):
    rows = [("n", "a", "p", user, device) for user, device in (("u1", 1), ("u1b", 1), ("u2", 2), ("nobody", None))]
    return spark.createDataFrame(rows, "name string, address string, phone_number string, user_id string, device_id long")


def stored(spark, ws):
    rows = read_table(spark, gold.DAILY_STEPS, ws.path("gold", "user_daily_steps")).collect()
    return Counter((r.device_id, r.user_id, r.p_eventdate.day, r.readings, r.total_steps) for r in rows)


def expected(readings):
    """Totals by reading every device's readings in order of time."""
    rows, owners = Counter(), {1: ["u1", "u1b"], 2: ["u2"]}
    found = {r for r in readings if r[1]}
    for device, day in {r[:2] for r in found}:
        steps = []
        for _, _, hour, value in (r for r in found if r[:2] == (device, day)):
            if value == -1:
                times = {(d, h): max(s for q, e, g, s in found if (q, e, g) == (device, d, h) and s is not None)
                         for q, d, h, s in found if q == device and s is not None and s >= 0}
                near = [times[pick(t)] for pick, t in ((max, [t for t in times if t < (day, hour)]), (min, [t for t in times if t > (day, hour)])) if t]
                value = sum(near) // len(near) if near else None
            steps += [value] if value is not None and value >= 0 else []
        count = sum(r[:2] == (device, day) for r in found)
        for user in owners.get(device, [None]):
            rows[device, user, day, count, sum(steps) if steps else None] += 1
    return rows


def test_batches_in_any_cut_give_the_same_table(spark):
    random = np.random.default_rng(5)
    steps = [None, -1, -1, -5, 0, 7, 20]
    readings = [(int(random.integers(1, 4)), int(random.integers(1, 15)), int(random.integers(0, 4)), steps[random.integers(7)]) for _ in range(120)]
    readings += readings[:10] + [(1, None, 0, 5)]
    ws, loaded = Workspace.fresh(spark, "gold-batches"), []
    for batch in (readings[:5], readings[5:60], readings[60:], readings[:3]):
        loaded += batch
        gold.update_daily_steps(spark, ws, silver(spark, loaded), silver(spark, batch), users(spark))
        assert stored(spark, ws) == expected(loaded)


def test_only_affected_days_are_replaced(spark):
    ws = Workspace.fresh(spark, "gold-days")
    loaded = [(1, 1, 0, 10), (1, 3, 0, -1), (1, 6, 0, 20), (1, 8, 0, -1), (2, 4, 0, 5)]
    days = gold.update_daily_steps(spark, ws, silver(spark, loaded), silver(spark, loaded), users(spark))
    assert [day.day for day in days] == [1, 3, 4, 6, 8]
    # A valid reading on day 2 is the new neighbour of the broken one on day 3, but not of that on day 8.
    late = [(1, 2, 0, 30)]
    days = gold.update_daily_steps(spark, ws, silver(spark, loaded + late), silver(spark, late), users(spark))
    assert [day.day for day in days] == [2, 3]
    assert stored(spark, ws) == expected(loaded + late)
    assert gold.update_daily_steps(spark, ws, silver(spark, loaded), silver(spark, []), users(spark)) == []
