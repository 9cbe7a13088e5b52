"""Loads touch only what is new: bronze batches of their own, and no look at silver without need."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from siltworks.functions.payloads import parse_activity
from siltworks.operators import ACTIVITY
from siltworks.operators.tables import data_files
from siltworks.plans import refinery as R
from siltworks.sources.files import documents_from_table, read_document_files
from siltworks.workspace import Workspace


def lines(spark, *devices):
    # Made up for the test.
    rows = [(json.dumps({"time": "2024-01-05 10:00:00", "name": "A", "device_id": d, "steps": 5}), f"{d}.json") for d in devices]
    return spark.createDataFrame(rows, "value string, _source_file string")


def bronze_files(spark, ws):
    return {row.path for row in data_files(spark, ACTIVITY.bronze, R.tables(ACTIVITY, ws)[0]).where("_batch IS NOT NULL").collect()}


def test_only_a_load_after_an_interrupted_one_looks_into_silver(spark, monkeypatch):
    ws = Workspace.fresh(spark, "looks")
    R.raw_to_bronze(spark, ACTIVITY, ws, lines(spark, "1"))
    R.bronze_to_silver(spark, ACTIVITY, ws)
    looked = []
    plain = R._not_yet_loaded
    monkeypatch.setattr(R, "_not_yet_loaded", lambda *a: looked.append(1) or plain(*a))
    R.raw_to_bronze(spark, ACTIVITY, ws, lines(spark, "2"))
    assert R.bronze_to_silver(spark, ACTIVITY, ws).count() == 1 and not looked

    R.raw_to_bronze(spark, ACTIVITY, ws, lines(spark, "3"))
    R.append_clean(spark, ACTIVITY, ws, R.stage_new_batch(spark, ACTIVITY, ws))
    # The load stops here; the next one completes it.
    assert [row.device_id for row in R.bronze_to_silver(spark, ACTIVITY, ws).collect()] == [3] and looked
    assert R.read_silver(spark, ACTIVITY, ws).count() == 3
    assert R.bronze_to_silver(spark, ACTIVITY, ws).count() == 0


def test_names_of_ingested_files_come_from_new_batches_only(spark):
    ws = Workspace.fresh(spark, "names")
    for devices, unseen in ((["1"], 1), (["1", "2"], 1), (["1", "2"], 0), (["1", "2", "3"], 1)):
        new = R.unseen_files(spark, ACTIVITY, ws, lines(spark, *devices))
        assert new.count() == unseen
        R.raw_to_bronze(spark, ACTIVITY, ws, new)
    names = spark.read.schema(R.INGESTED_FILES.ddl).parquet(ws.path("activity", "ingested_files"))
    assert sorted(row._source_file for row in names.where("_source_file IS NOT NULL").collect()) == ["1.json", "2.json"]


def test_text_after_a_closing_bracket_is_no_object(spark):
    good = '{"device_id":7,"name":"]}],[{"}'
    rows = [(good,), ('{"device_id":7}] junk',), ('{"device_id":7}],[{"device_id":8}',), ('{"device_id":7},0] x',)]
    parsed = parse_activity(spark.createDataFrame(rows, "value string"))
    assert [row.device_id for row in parsed.collect()] == [7, None, None, None]


def test_a_folder_name_can_mark_movie_documents(spark, tmp_path):
    paths = ["movie_2021/part1.json", "old_movie_1.json", "movies1.json", "other/part1.json"]
    base = tmp_path / "movie_exports"  # the name of the folder itself tells nothing
    for path in paths:
        (base / path).parent.mkdir(parents=True, exist_ok=True)
        (base / path).write_text('{"movie":[]}')
    found = [row.file_path for row in read_document_files(spark, str(base)).collect()]
    assert sorted(path.split("movie_exports/")[1] for path in found) == paths[:2]
    table = spark.createDataFrame([(path, "") for path in paths], "file_path string, content string")
    assert sorted(row.file_path for row in documents_from_table(table).collect()) == paths[:2]
