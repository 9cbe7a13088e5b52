"""Column functions: lenient casts, UTC time parsing and payload parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from siltworks.functions import (
    leading_date,
    lenient_int,
    parse_activity,
    parse_movies,
    utc_date,
    utc_hour,
    utc_timestamp,
)

INT_CASES = [
    ("7", 7), (" 7 ", 7), ("+7", 7), ("007", 7), ("7.0", 7), ("7.", 7), ("7.9", 7),
    ("-7.9", -7), (".5", 0), (".", None), ("1e2", None), ("2147483647", 2147483647),
    ("2147483648", None), ("-2147483648", -2147483648), ("ab-12", None), ("", None),
    (None, None), ("12 3", None), ("d7599677-879f-4aea-a7ab-56057c8da907", None),
]


def test_lenient_int(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(INT_CASES)], "i INT, t STRING")
    got = dict(df.select("i", lenient_int(F.col("t")).alias("v")).collect())
    assert [got[i] for i in range(len(INT_CASES))] == [want for _, want in INT_CASES]


def test_leading_date(spark):
    cases = [
        ("2021-04-03T16:51:30.1633333", dt.date(2021, 4, 3)), ("1997-06-15", dt.date(1997, 6, 15)),
        ("unknown", None), ("2021-02-30T00:00:00", None), ("2021-04-03 junk", None),
        ("2021", None), (None, None),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i INT, t STRING")
    got = dict(df.select("i", leading_date(F.col("t")).alias("d")).collect())
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_utc_timestamp_ignores_session_zone(spark):
    # The test session runs in America/New_York; parsing must still read UTC.
    cases = ["2024-01-16 19:50:40.292931", "2024-01-16T19:50:40", "2024-01-16 23:59:59.1234567",
             "2024-02-30 10:00:00", "16/01/2024 10:00:00", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "i INT, t STRING")
    ts = utc_timestamp(F.col("t"))
    rows = df.select("i", F.unix_micros(ts).alias("us"), utc_date(ts).alias("d"),
                     utc_hour(ts).alias("h")).collect()
    got = {r.i: (r.us, r.d, r.h) for r in rows}
    assert got[0] == (1705434640292931, dt.date(2024, 1, 16), 19)
    assert got[1] == (1705434640000000, dt.date(2024, 1, 16), 19)
    assert got[2] == (1705449599123456, dt.date(2024, 1, 16), 23)
    assert all(got[i] == (None, None, None) for i in (3, 4, 5, 6))


def test_parse_activity_fields(spark):
    # Made-up payloads for the test, including truncated and non-object lines.
    payloads = [
        '{"time":"2024-01-02 08:39:10.054419","name":"Ann","device_id":"12","steps":147}',
        '{"time": "2024-01-02T08:39:10", "name": "Bo", "device_id": " 12.9 ", "steps": "14"}',
        '{"time":"2024-01-02 08:39:10","name":"Cy","device_id":17,"steps":-1,"extra":1}',
        '{"time":"bad","name":"Di","device_id":"0f1e2d3c-aaaa-bbbb-cccc-000000000000","steps":3}',
        '{"time":"2024-01-02 08:39:10","name":"Ed","device_id":"12","steps":',
        '', '   ', '[{"device_id":"1"}]', 'not json',
        '{"Device_id":"5","steps":2.5}',
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "value STRING")
    rows = {r.value: r for r in parse_activity(df).collect()}
    first = rows[payloads[0]]
    assert (first.device_id, first.steps, first.name) == (12, 147, "Ann")
    assert first.p_eventdate == dt.date(2024, 1, 2)
    second = rows[payloads[1]]
    assert (second.device_id, second.steps) == (12, None)
    assert second.eventtime is not None
    assert (rows[payloads[2]].device_id, rows[payloads[2]].steps) == (17, -1)
    fourth = rows[payloads[3]]
    assert (fourth.device_id, fourth.eventtime, fourth.p_eventdate, fourth.steps) == (None, None, None, 3)
    for bad in payloads[4:9]:
        r = rows[bad]
        assert (r.device_id, r.steps, r.eventtime, r.name) == (None, None, None, None)
    assert (rows[payloads[9]].device_id, rows[payloads[9]].steps) == (None, None)

    quarantine = {r.value: r.device_id for r in parse_activity(df, quarantine=True).collect()}
    assert quarantine[payloads[1]] == " 12.9 "
    assert quarantine[payloads[2]] == "17"
    assert quarantine[payloads[3]] == "0f1e2d3c-aaaa-bbbb-cccc-000000000000"
    assert quarantine[payloads[4]] is None


def test_parse_movies(spark):
    # Made-up movie lines for the test.
    lines = [
        '{"Id":12.7,"Title":"A","Price":19.99,"Budget":160000000,"CreatedDate":"2021-04-03T16:51:30.1633333",'
        '"ReleaseDate":"unknown","genres":[{"id":1,"name":"Drama"}]}',
        '{"Id":"  42 ","Title":"B"}',
        '{"Id":"A-123","Title":"C"}',
        '{"Id":4294967296,"Title":"D"}',
        '{"id":5,"Title":"E"}',
        '{"Id":5,"Title":"F"',
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value STRING")
    parsed = parse_movies(df)
    assert len(parsed.columns) == 20
    rows = {r.value: r for r in parsed.collect()}
    a = rows[lines[0]]
    assert a.movie_id == 12 and float(a.Price) == 19.99 and float(a.Budget) == 160000000
    assert a.CreatedDate == dt.date(2021, 4, 3) and a.ReleaseDate is None
    assert a.genres.replace(" ", "") == '[{"id":1,"name":"Drama"}]'
    assert rows[lines[1]].movie_id == 42
    assert rows[lines[2]].movie_id is None and rows[lines[3]].movie_id is None
    assert rows[lines[4]].movie_id is None and rows[lines[4]].Title == "E"
    assert rows[lines[5]].Title is None
