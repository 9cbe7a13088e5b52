"""Reports checked against brute-force computations on rows the tests build."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from siltworks.plans import reports

UTC = dt.timezone.utc
SILVER_DDL = "device_id INT, steps INT, eventtime TIMESTAMP, name STRING, p_eventdate DATE"


def silver(spark, rows):
    return spark.createDataFrame(
        [(d, s, t, "n", t.date() if t else None) for d, s, t in rows], SILVER_DDL)


def brute_interpolate(rows):
    valid = defaultdict(dict)
    for d, s, t in rows:
        if t is not None and s is not None and s >= 0:
            valid[d][t] = max(s, valid[d].get(t, s))
    out = []
    for d, s, t in rows:
        if s != -1 or t is None:
            continue
        before = [x for x in valid[d] if x < t]
        after = [x for x in valid[d] if x > t]
        prev = valid[d][max(before)] if before else None
        nxt = valid[d][min(after)] if after else None
        if prev is not None and nxt is not None:
            rep = math.floor((prev + nxt) / 2)
        else:
            rep = prev if prev is not None else nxt
        out.append((d, t, prev, nxt, rep))
    return Counter(out)


def test_interpolate_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for _ in range(600):
        device = rng.choice([1, 1, 1, 2, 3])  # device 1 is hot
        t = base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5, 7))
        steps = rng.choice([-1, -1, 0, 5, 17, 300, None])
        rows.append((device, steps, t))
    rows += [(4, -1, base), (4, -1, base), (5, -1, None), (5, 3, base + dt.timedelta(hours=1)),
             (1, 900, base + dt.timedelta(minutes=7)), (1, 4, base + dt.timedelta(minutes=7))]
    out = reports.interpolate_broken(silver(spark, rows), bucket_seconds=3 * 3600)
    got = Counter((r.device_id, r.at, r.prev_steps, r.next_steps, r.repaired_steps)
                  for r in out.selectExpr("device_id", "unix_micros(eventtime) AS at", "prev_steps",
                                          "next_steps", "repaired_steps").collect())
    want = Counter({(d, int(t.timestamp() * 1_000_000), p, n, r): c
                    for (d, t, p, n, r), c in brute_interpolate(rows).items()})
    assert got == want


def test_daily_estimates_are_exact_when_small(spark):
    base = dt.datetime(2024, 1, 1, 10, tzinfo=UTC)
    rows = [(d, d * 3 % 11, base + dt.timedelta(days=day)) for day in range(3)
            for d in range(day * 40 + 1)]
    df = silver(spark, rows)
    got = {r.p_eventdate: (r.readings, r.active_devices)
           for r in reports.daily_active_devices(df).collect()}
    want = Counter(t.date() for _, _, t in rows)
    for day, n in want.items():
        assert got[day] == (n, n)


def test_step_quantiles_rank_bound(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1, 10, tzinfo=UTC)
    rows = [(1, rng.randrange(0, 5000), base) for _ in range(3000)] + [(1, None, base)]
    (row,) = reports.daily_step_quantiles(silver(spark, rows)).collect()
    values = sorted(s for _, s, _ in rows if s is not None)
    assert row.n == len(values)
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        target = math.ceil(q * len(values))
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert any(abs(r - target) <= 0.01 * len(values) for r in ranks)


def test_device_stats_and_copies(spark):
    base = dt.datetime(2024, 1, 1, 10, tzinfo=UTC)
    rows = [(1, 2, base), (1, 2, base), (1, None, base), (2, None, None)]
    df = silver(spark, rows)
    stats = {r.device_id: r for r in reports.device_step_stats(df).collect()}
    assert (stats[1].readings, stats[1].step_readings, stats[1].mean_steps, stats[1].max_steps) == (3, 2, 2.0, 2)
    assert stats[1].stddev_steps == 0.0
    assert stats[2].mean_steps is None and stats[2].stddev_steps is None
    copies = reports.distinct_with_copies(df).collect()
    assert sorted(r.copies for r in copies) == [1, 1, 2]


def test_quarantine_backlog_agrees_with_repair(spark, data_dir):
    import os


    from siltworks.jobs import activity

    folder = os.path.join(data_dir, "sf0.01")
    backlog = activity.quarantine_backlog(spark, folder).collect()
    assert all(r.quarantined_rows == r.repairable + r.no_key + r.unknown_user + r.no_device
               for r in backlog)
    assert sum(r.repairable for r in backlog) == activity.repair_quarantined_activity(spark, folder).count()
    reasons = Counter(r.reason for r in activity.unrepairable_quarantine(spark, folder).collect())
    assert reasons == Counter({
        "no_key": sum(r.no_key for r in backlog),
        "unknown_user": sum(r.unknown_user for r in backlog),
        "no_device": sum(r.no_device for r in backlog),
    }) - Counter()
    quarantined = activity.read_bronze_by_status(spark, folder).groupBy("p_ingestdate").count()
    assert {(r.p_ingestdate, r["count"]) for r in quarantined.collect()} == {
        (r.p_ingestdate, r.quarantined_rows) for r in backlog}
