"""Gaps, price versions, field types and movie repair on rows the tests build."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from siltworks.operators import ACTIVITY, MOVIES
from siltworks.plans import movies, reports
from siltworks.plans import refinery as R
from siltworks.workspace import Workspace

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def test_gaps_end_with_valid_readings_only(spark):
    # Made-up readings: device, seconds after the start, steps.
    day = 86400
    readings = [(1, 0, 5), (1, day, 0), (1, 2 * day + 1, 1), (2, 0, 5), (2, 10, -1), (2, day, None), (3, 5 * day, 2), (4, 7, -1), (5, None, 3)]
    rows = [(d, s, None if t is None else T0 + dt.timedelta(seconds=t), "n", None) for d, t, s in readings] * 2
    found = reports.reading_gaps(spark.createDataFrame(rows, ACTIVITY.silver.ddl)).collect()
    seconds = lambda at: at and int((at.astimezone(UTC) - T0).total_seconds())
    assert {(r.device_id, seconds(r.gap_start), seconds(r.gap_end), r.gap_seconds) for r in found} == {
        (1, day, 2 * day + 1, day + 1), (1, 2 * day + 1, None, 3 * day - 1), (2, 0, None, 5 * day)}
    assert reports.reading_gaps(spark.createDataFrame([], ACTIVITY.silver.ddl)).count() == 0


def test_fields_are_listed_by_their_json_type(spark):
    values = ['{"a":1,"a b":"1","n":null}', '{"a":"1","o":{"x":1},"l":[]}', '{"a":2.5,"b":true,"o":{}}', '{"a":1e300}', "{}", "[1]", '{"a":1} x', ""]
    lines = spark.createDataFrame([(value,) for value in values], "value string")
    found = reports.field_inventory(lines, "f", ["a", "o"]).collect()
    assert {(r.field, r.json_type, r.lines, r.declared) for r in found} == {
        ("a", "number", 3, True), ("a", "string", 1, True), ("a b", "string", 1, False), ("n", "null", 1, False),
        ("o", "object", 2, True), ("l", "array", 1, False), ("b", "boolean", 1, False)}


def test_movies_are_repaired_by_an_unambiguous_page(spark, monkeypatch):
    # Made-up movies: page p belongs to one id, page q to two.
    records = [(1, "p"), (1, "p"), (2, "q"), (3, "q"), (4, ""), (None, "p"), (None, "p"), (None, "q"), (None, ""), (None, None), ("x", "new")]
    values = [json.dumps({"Id": i, "TmdbUrl": page, "CreatedDate": "2021-01-01", "Title": str(n // 7)}) for n, (i, page) in enumerate(records)]
    ws = Workspace.fresh(spark, "repair-movies")
    R.raw_to_bronze(spark, MOVIES, ws, spark.createDataFrame([(value,) for value in values], "value string"))
    R.bronze_to_silver(spark, MOVIES, ws)
    # The first repair stops between the append and the status update.
    with monkeypatch.context() as patched:
        patched.setattr(R, "mark_rows", lambda *a: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            movies.load_repaired_movies(spark, ws)
    assert [row.movie_id for row in movies.load_repaired_movies(spark, ws).collect()] == [1, 1]
    assert movies.load_repaired_movies(spark, ws).count() == 0
    assert R.read_silver(spark, MOVIES, ws).count() == 7
    statuses = R.read_bronze(spark, MOVIES, ws).groupBy("status").count().collect()
    assert {row.status: row["count"] for row in statuses} == {"loaded": 7, "quarantined": 4}
