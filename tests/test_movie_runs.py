"""Movie runs that take new documents only keep what one run over all documents gives."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from siltworks.operators import MOVIES
from siltworks.plans import movies
from siltworks.plans import refinery as R
from siltworks.workspace import Workspace


def movie(number, title, *genres):
    return {"Id": number, "Title": title, "CreatedDate": "2021-04-03T10:00:00", "genres": [{"id": g, "name": f"g{g}"} for g in genres]}


# Made-up documents: exact copies, later versions, a number too large for an id, and a movie without one.
DOCUMENTS = {
    "a/movie_1.json": [movie(1, "One", 5, 6), movie(2, "Two", 5), movie(None, "None", 5)],
    "a/movie_2.json": [movie(1, "One", 5, 6), movie(1, "One, again", 7), movie(3_000_000_000, "Far", 5)],
    "a/movie_3.json": [movie(2, "Two", 5), movie(2, "Two", 5), movie(3, "Three")],
    "a/movie_4.json": [movie(3, "Three, again", 8, 8)],
}


def documents(spark, count):
    rows = [(path, json.dumps({"movie": found})) for path, found in list(DOCUMENTS.items())[:count]]
    return spark.createDataFrame(rows, "file_path string, content string")


def contents(spark, ws):
    tables = {"bridge": movies.read_bridge(spark, ws), "silver": R.read_silver(spark, MOVIES, ws)}
    for spec, folder in ((movies.GENRES, "genres"), (movies.LANGUAGES, "languages")):
        tables[folder] = movies.read_table(spark, spec, ws.path(folder)).drop("_run")
    return {name: Counter(map(tuple, table.collect())) for name, table in tables.items()}


def expected_bridge():
    elements = [element for found in DOCUMENTS.values() for element in found]
    genres = {(json.dumps(e), e["Id"], g["id"]) for e in elements for g in e["genres"]}
    return Counter((e["Id"], g) for e in elements for _, i, g in genres if i == e["Id"] and i and i < 2**31)


def test_runs_in_steps_equal_one_run(spark, monkeypatch):
    whole, steps = Workspace.fresh(spark, "movies-whole"), Workspace.fresh(spark, "movies-steps")
    movies.movie_run(spark, whole, documents(spark, 4))
    once = contents(spark, whole)
    assert once["bridge"] == expected_bridge()

    movies.movie_run(spark, steps, documents(spark, 1))
    # The second run stops after the load; what it had begun is completed before newer documents.
    with monkeypatch.context() as patched:
        patched.setattr(movies, "_add_relations", lambda *a: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            movies.movie_run(spark, steps, documents(spark, 2))
    monkeypatch.setattr(movies, "NAMED_DOCUMENTS", 0)
    for count in (3, 4, 4, 4):
        movies.movie_run(spark, steps, documents(spark, count))
    assert contents(spark, steps) == once
    statuses = {row.status for row in R.read_bronze(spark, MOVIES, steps).select("status").distinct().collect()}
    assert statuses == {"loaded", "quarantined"}
