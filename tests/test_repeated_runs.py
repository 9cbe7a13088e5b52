"""Whole runs repeated on the same workspace, and keys as delivered."""

import json
from types import SimpleNamespace

from siltworks.functions.payloads import parse_activity, parse_movies
from siltworks.operators import ACTIVITY, MOVIES, bronze
from siltworks.plans import movies, refinery, users
from siltworks.workspace import Workspace

PEOPLE = "name string, address string, phone_number string, user_id string, device_id long, snapshot_at timestamp"


def reading(device, steps=5):
    # Made up for the test.
    return json.dumps({"time": "2024-01-05 10:00:00.000000", "name": "A", "device_id": device, "steps": steps})


def test_activity_run_ingests_each_file_once(spark):
    workspace = Workspace.fresh(spark, "test-repeat")
    people = spark.createDataFrame([], PEOPLE)
    first = [(reading("1"), "a.json"), (reading("2"), "a.json")]
    for rows, expected in ((first, 2), (first, 2), ([*first, (reading("3"), "b.json")], 3)):
        lines = spark.createDataFrame(rows, "value string, _source_file string")
        silver = refinery.activity_run(spark, workspace, lines, people)
        assert silver.count() == expected
        assert refinery.read_bronze(spark, ACTIVITY, workspace).count() == expected


def test_files_are_known_again_whatever_their_batch_drew(spark, monkeypatch):
    # Random digits that read as a number must not hide a batch.
    monkeypatch.setattr(bronze.uuid, "uuid4", lambda: SimpleNamespace(hex="01234567e891" + "0" * 20))
    workspace = Workspace.fresh(spark, "test-digits")
    lines = spark.createDataFrame([(reading("1"), "a.json")], "value string, _source_file string")
    refinery.raw_to_bronze(spark, ACTIVITY, workspace, lines)
    assert refinery.unseen_files(spark, ACTIVITY, workspace, lines).count() == 0


def test_movie_run_can_be_repeated(spark):
    workspace = Workspace.fresh(spark, "test-repeat-movies")
    document = json.dumps({"movie": [{"Id": 7, "Title": "Made up", "CreatedDate": "2021-04-03T10:00:00"}, None]})
    documents = spark.createDataFrame([("movie_1.json", document)], "file_path string, content string")
    assert [movies.movie_run(spark, workspace, documents).count() for _ in range(2)] == [1, 1]


def test_a_later_movie_run_takes_new_documents(spark):
    workspace = Workspace.fresh(spark, "test-new-movies")
    # Made up for the test.
    rows = [(f"movie_{i}.json", json.dumps({"movie": [{"Id": i, "Title": "Made up", "CreatedDate": "2021-04-03T10:00:00"}]})) for i in (1, 2)]
    for n in (1, 2, 2):
        documents = spark.createDataFrame(rows[:n], "file_path string, content string")
        assert movies.movie_run(spark, workspace, documents).count() == n
        assert refinery.read_bronze(spark, MOVIES, workspace).count() == n


def test_keys_keep_their_digits_and_need_one_object(spark):
    lines = ['{"Id":12345678.5,"device_id":12345678.5}', '{"Id":7,"device_id":7} junk', '{"Id":7,"device_id":7}{"Id":8}', '{"Id":".","device_id":"."}']
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    assert [row.movie_id for row in parse_movies(df).collect()] == [12345678, None, None, None]
    assert [row.device_id for row in parse_activity(df).collect()] == [12345678, None, None, None]
    assert parse_activity(df, quarantine=True).first().device_id == "12345678.5"


def test_erasure_empties_whole_partitions(spark):
    workspace = Workspace.fresh(spark, "test-erase")
    people = spark.sql(
        "SELECT 'N' AS name, 'S' AS address, '1' AS phone_number, id AS user_id, device_id, timestamp'2024-01-01' AS snapshot_at"
        " FROM VALUES ('u1', 1L), ('u2', 2L) AS t(id, device_id)"
    )
    undated = json.dumps({"name": "A", "device_id": "1", "steps": 5})
    rows = [(reading("1"), "a"), (undated, "a")]
    lines = spark.createDataFrame(rows, "value string, _source_file string")
    refinery.activity_run(spark, workspace, lines, people)
    bronze, silver = refinery.tables(ACTIVITY, workspace)
    deletions = spark.createDataFrame([("u1",)], "user_id string")
    report = users.erase_users(spark, workspace, deletions, ACTIVITY.bronze, bronze, ACTIVITY.silver, silver).collect()
    assert {row.table_name: (row.rows_erased, row.rows_after) for row in report} == {
        "users": (1, 1), "bronze": (2, 0), "silver": (2, 0)
    }
