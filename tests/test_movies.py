"""Movie jobs without reference SQL: export round trip and current versions by brute force."""

from __future__ import annotations

import os

from siltworks.functions.payloads import parse_movies
from siltworks.jobs import movies
from siltworks.jobs.inputs import load


def test_current_versions_match_a_brute_force_pick(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, scale)
        got = {r.movie_id: r.value for r in movies.movie_current_versions(spark, folder).collect()}
        rows = parse_movies(load(spark, folder, "movie_lines"),
                            keep=("landed_at", "file_name", "line_no")).where("movie_id IS NOT NULL")
        best = {}
        for r in rows.collect():
            key = (r.UpdatedDate is not None, r.UpdatedDate or "", r.landed_at, r.file_name, r.line_no)
            if r.movie_id not in best or key > best[r.movie_id][0]:
                best[r.movie_id] = (key, r.value)
        assert got == {k: v for k, (_, v) in best.items()}
