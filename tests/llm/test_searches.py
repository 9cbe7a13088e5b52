"""Duplicates, vectors, mixing and archives against brute force or on made-up cases."""

import gzip

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siltworks.llm import legacy_archives, mixing, near_duplicates, vector_search
from siltworks.llm.components import components
from siltworks.workspace import Workspace


def test_copies_share_a_class(spark, docs, no_docs):
    found = near_duplicates.near_duplicate_classes(docs, Workspace.fresh(spark, "test-copies"))
    assert {row.doc_id: row.class_id for row in found.collect()} == {i: 0 if i in (1, 2) else i for i in range(12)}
    assert near_duplicates.near_duplicate_classes(no_docs, Workspace.fresh(spark, "test-none")).count() == 0


@pytest.mark.parametrize("first, gap", [("가", " "), ("क", " "), ("가", "\u3000"), ("一", "")])
def test_near_copies_are_found_in_any_script(spark, first, gap):
    # Made-up words: Korean, Hindi, Korean between wide blanks, and Chinese without any.
    words = [chr(ord(first) + i % 20) + chr(ord(first) + i // 20) if gap else chr(ord(first) + i) for i in range(400)]
    changed = [word * 2 if i in (100, 300) else word for i, word in enumerate(words)]
    texts = spark.createDataFrame([(1, gap.join(words)), (2, gap.join(changed)), (3, gap.join(words[::-1]))], "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(texts, Workspace.fresh(spark, "test-scripts"))
    assert {row.doc_id: row.class_id for row in found.collect()} == {1: 1, 2: 1, 3: 3}


def test_one_row_of_each_class_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(50)) for name in "abc")
    rows = [(1, one), (1, one), (2, one), (2, two), (None, two), (None, three), (None, three), (4, None), (4, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each(docs, Workspace.fresh(spark, "test-keep")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (2, two), (None, three), (4, None), (5, None)], key=str)


def test_a_chain_is_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(101, 100), (7, 7)], "a long, b long")
    roots = components(links, Workspace.fresh(spark, "test-links").path("links"))
    assert {row.node: row.root for row in roots.collect()} == {i: 0 for i in range(1, 41)} | {101: 100}


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = random.integers(-5, 6, (200, 40)).astype(float)
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)] + [(500, None), (501, [float("nan")]), (502, [None])]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    expected = set()
    for query in range(0, 200, 50):
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(200) if i != query), key=lambda i: (-scores[i], i))[:5]
        expected |= {(query, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert set(map(tuple, found.collect())) == expected


def test_shortages_go_to_siblings_first():
    held = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "z"): 100.0}
    assert mixing.budgets(held, {}, 100, 1) == pytest.approx({("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50})


def test_every_document_stays_in_a_whole_mix(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'abcd' AS text", "IF(id < 3000, 'big', 'small') AS source")
    mixed = mixing.mix(docs, {"source": F.col("source")}, {("big",): 2.0}, share=None, max_epochs=3)
    assert dict(mixed.groupBy("source").count().collect()) == {"big": 3000, "small": 1500}
    assert mixed.select("doc_id").distinct().count() == 4000


def test_mix_keeps_to_the_budget(spark, no_docs):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'abcd' AS text", "IF(id < 3000, 'big', 'small') AS source")
    mixed = mixing.mix(docs, {"source": F.col("source")}, {}, share=0.5, max_epochs=1)
    assert dict(mixed.groupBy("source").count().collect()) == {"big": 1000, "small": 1000}
    assert mixing.mix(no_docs, {"source": F.col("source")}, {}).count() == 0


@pytest.mark.parametrize("packed", [False, True])
def test_arc_records_become_warc_records(spark, tmp_path, packed):
    body = b"HTTP/1.1 200 OK\r\nX-Capture-Id: %d\r\n\r\nsame\n\npayload"
    block = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
    data = b"filedesc://t 0.0.0.0 20080101000000 text/plain %d\n%s\n" % (len(block), block)
    for number in (8, 5):
        data += b"http://a/ 192.0.2.1 20080102030405 text/html %d\n%s\n" % (len(body % number), body % number)
    path = tmp_path / "old.arc"
    path.write_bytes(gzip.compress(data) if packed else data)
    archives = spark.createDataFrame([(str(path),)], "file string")
    rows = legacy_archives.read_warc(legacy_archives.convert(archives, str(tmp_path / "warc")))
    found = legacy_archives.captures_with_originals(rows).select("capture_id", "record_type", "refers_to", "payload_bytes")
    assert set(map(tuple, found.collect())) == {(5, "response", None, 13), (8, "revisit", 5, 13)}


def test_many_different_near_copies_are_one_class(spark):
    # Made-up texts: 600 versions of one with a word changed each, some repeated ids, and texts of their own.
    words = [f"w{i}" for i in range(200)]
    versions = [(i, " ".join(words[:i % 200] + [f"new{i}"] + words[i % 200 + 1 :])) for i in range(600)]
    others = [(i, " ".join(f"other{i}x{k}" for k in range(50))) for i in range(1000, 1010)]
    docs = spark.createDataFrame(versions + others + [(1009, " ".join(words)), (2000, others[0][1])], "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(docs, Workspace.fresh(spark, "test-many"))
    classes = {row.doc_id: row.class_id for row in found.collect()}
    assert classes == {i: 0 if i < 600 or i == 1009 else i for i in range(600)} | {i: i for i in range(1000, 1009)} | {1009: 0, 2000: 1000}


def test_a_large_band_is_compared_in_proportion_to_its_texts(spark):
    members = spark.range(10_000).selectExpr("id", "7L AS band", "10000L AS n")
    assert near_duplicates.first_blocks(members).count() < 15_000
    one_class = spark.range(1, 10_000).selectExpr("id AS node", "0L AS root")
    assert near_duplicates.remaining_blocks(members, one_class).count() == 0
    # Two texts are outside the class: each meets all chunks, and every other text meets them once.
    rest = near_duplicates.remaining_blocks(members, one_class.where("node NOT IN (5, 6)"))
    blocks = {}
    for row in rest.collect():
        blocks.setdefault(row.block, []).append(row)
    met = {(a.id, b.id) for rows in blocks.values() for a in rows if a.id in (5, 6) for b in rows if a.side != b.side or a.side == 0}
    assert {(5, i) for i in range(10_000)} | {(6, i) for i in range(10_000)} == met


def test_similar_pairs_of_a_brute_force_share_a_class(spark):
    random = np.random.default_rng(11)
    texts = []
    for _ in range(25):
        words = [f"w{i}" for i in random.integers(0, 3000, 150)]
        for changes in range(6):  # each version has more words changed than the one before
            texts.append(" ".join(words))
            words = [f"v{random.integers(3000)}" if i in random.integers(0, 150, 1 + changes) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = near_duplicates.document_frequencies(docs.select("text"))
    bags = [dict(zip(runs.tolist(), (counts * weight).tolist())) for runs, counts, weight in weights.bags(pa.array(texts))]
    found = near_duplicates.near_duplicate_classes(docs, Workspace.fresh(spark, "test-recall"))
    classes = {row.doc_id: row.class_id for row in found.collect()}
    similar = []
    for a in range(len(texts)):
        for b in range(a):
            common = sum(min(w, bags[b][run]) for run, w in bags[a].items() if run in bags[b])
            if common >= 0.8 * (sum(bags[a].values()) + sum(bags[b].values()) - common):
                similar.append(classes[a] == classes[b])
    assert len(similar) > 20 and np.mean(similar) >= 0.9


def test_rows_that_share_an_id_are_candidates_each(spark):
    rows = [(50, [1.0, 0.0]), (7, [3.0, 0.0]), (7, [9.0, 0.0]), (8, [4.0, 0.0])]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 50)
    assert sorted(map(tuple, found.collect())) == [(50, 1, 7, 9), (50, 2, 8, 4), (50, 3, 7, 3)]


def test_a_source_of_weight_0_gives_nothing(spark):
    docs = spark.createDataFrame([(1, "", "a"), (2, "text", "b"), (3, "", "c")], "doc_id long, text string, source string")
    mixed = mixing.mix(docs, {"source": F.col("source")}, {("a",): 0.0}, share=None, max_epochs=1)
    assert sorted(row.doc_id for row in mixed.collect()) == [2, 3]
