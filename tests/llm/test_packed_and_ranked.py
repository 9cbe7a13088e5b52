"""Packing, ranked search and vector codes against plain versions of the same rules."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siltworks.llm import lexical_search, packing, token_files, vector_codes
from siltworks.workspace import Workspace


def _fill_one_by_one(counts, capacity):
    """Best-two-fit as it is described, sequence by sequence."""
    free, sequences = dict(counts), []
    while any(free.values()):
        gap, lengths = capacity, []
        while fitting := [length for length, count in free.items() if count and length <= gap]:
            free[max(fitting)] -= 1
            gap -= max(fitting)
            lengths.append(max(fitting))
        left = sorted((length for length, count in free.items() if count), reverse=True)
        pairs = [(a, b) for a in left for b in left if a > b or a == b and free[a] > 1]
        pairs = [pair for pair in pairs if lengths[-1] < sum(pair) <= gap + lengths[-1]]
        if pairs:
            free[lengths.pop()] += 1
            lengths += max(pairs, key=sum)
            for length in lengths[-2:]:
                free[length] -= 1
        sequences.append(lengths)
    return sequences


def test_planned_fillings_equal_filling_one_by_one():
    random = np.random.default_rng(0)
    for _ in range(200):
        capacity = int(random.integers(5, 40))
        counts = {int(n): int(random.integers(1, 30)) for n in random.integers(1, capacity + 1, 8)}
        planned = [f.lengths for f in packing.plan(counts, capacity) for _ in range(f.repeats)]
        assert planned == _fill_one_by_one(counts, capacity)


def test_long_documents_are_cut_after_a_short_first_piece():
    assert packing.cut(5, 8).tolist() == [0, 5]
    assert packing.cut(8, 8).tolist() == [0, 8]
    assert packing.cut(17, 8).tolist() == [0, 1, 9, 17]


def test_packed_sequences_hold_every_token_once(spark, docs, no_docs):
    rows = docs.select("doc_id", "text").collect()
    with open(token_files.default_tokenizer_path(), encoding="utf-8") as definition:
        encoder = token_files._Encoder(definition.read())
    expected = {row.doc_id: ids.tolist() + [2] for row, ids in zip(rows, encoder(pa.array([row.text for row in rows])))}

    repeated = docs.union(docs.where("doc_id < 4")).withColumn("offset", F.lit("x"))
    pieces = packing.pack(repeated, Workspace.fresh(spark, "test-packing"), capacity=64, end_id=2).cache()
    sequences = {row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist() for row in packing.assemble(pieces).collect()}
    assert max(map(len, sequences.values())) <= 64
    assert sum(map(len, sequences.values())) == sum(len(ids) * (1 + (i < 4)) for i, ids in expected.items())
    found = {}
    for row in pieces.orderBy("doc_id", "piece").collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert ids == np.frombuffer(row.token_ids, "<u4").tolist() and (row.piece == 0 or len(ids) == 64)
        if row.doc_id >= 4:  # the others are there twice
            assert row.start == len(found.setdefault(row.doc_id, []))
            found[row.doc_id] += ids
    assert found == {i: ids for i, ids in expected.items() if i >= 4}
    assert packing.pack(no_docs, Workspace.fresh(spark, "test-no-packing"), 64, 2).count() == 0


def _rank_plainly(texts, queries, k):
    terms = lambda text: [t.translate({c: c + 32 for c in range(65, 91)})
                          for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    counts = [(i, Counter(terms(text))) for i, text in texts]
    holding = Counter(term for _, found in counts for term in found)
    documents, occurrences = sum(1 for _, found in counts if found), sum(sum(found.values()) for _, found in counts)
    rows = []
    for query, text in queries:
        scores = []
        for i, found in counts:
            length = 50 + 50 * sum(found.values()) * documents // max(1, occurrences)
            gain = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (
                10**9 * found[t] // (1000 * found[t] + 20 * length))
            score = sum(gain(t) for t in set(terms(text)) if t in found)
            if score and i is not None:
                scores.append((-score, i))
        rows += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("at_once", [200_000, 5])
def test_ranked_search_equals_scoring_every_document(spark, at_once):
    random = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(60)] + ["É", "é", "ABC", "abc", "日本", "x-y"])
    draw = lambda: " ".join(random.choice(words, random.integers(1, 40), p=np.arange(66, 0, -1) / 2211))
    texts = [(i, draw()) for i in range(300)] + [(i, "w1 w2 same") for i in range(300, 340)]
    texts += [(7, "w1"), (None, "w3 w50"), (400, None), (401, ""), (402, "--- ...")]
    queries = [(i, draw()) for i in range(12)] + [(20, "same"), (21, None), (22, "unheard"), (None, "w1 abc")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(5)
    found = lexical_search.top_k(docs, spark.createDataFrame(queries, "item_id long, text string"), 10, terms_at_once=at_once)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_rank_plainly(texts, queries, 10), key=str)


def test_ranked_search_of_nothing(spark, docs, no_docs):
    queries = spark.createDataFrame([(1, "word1")], "item_id long, text string")
    assert lexical_search.top_k(no_docs, queries).count() == 0
    assert lexical_search.top_k(docs, queries.where("false")).count() == 0


def test_nearest_entries_equal_brute_force():
    random = np.random.default_rng(1)
    for _ in range(200):
        n, k, width, scale = (int(random.choice(c)) for c in ([1, 40, 300], [1, 7, 60], [1, 3, 5], [1, 4, 50, 2**27]))
        points, entries = random.integers(-scale, scale + 1, (n, width)), random.integers(-scale, scale + 1, (k, width))
        tree = vector_codes.plant(points, 4)
        found = vector_codes.assign(tree, vector_codes.plant(entries, 1))
        nearest = ((tree.points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)
        sums = np.zeros((k, width), np.int64)
        np.add.at(sums, nearest, tree.points)
        assert (found.codes == nearest).all() and (found.sums == sums).all()
        assert (found.counts == np.bincount(nearest, minlength=k)).all()


def _compress_plainly(vectors, parts, entries, rounds):
    codes, error, books = [], 0, []
    for part in np.split(vectors, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            distances = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            if turn < rounds:
                for entry in set(nearest.tolist()):
                    book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        codes.append(nearest)
        error = error + distances.min(axis=1)
        books.append(book)
    return ["".join(f"{code[i]:02x}" for code in codes) for i in range(len(vectors))], error.tolist(), np.array(books)


def test_codes_equal_plain_rounds(spark):
    random = np.random.default_rng(2)
    vectors = random.integers(-30, 31, (300, 12))
    vectors[100:150] = vectors[100]  # repeated vectors
    rows = [(i, vector.astype(float).tolist(), "a" if i % 3 else None) for i, vector in enumerate(vectors)]
    rows += [(900, None, "a"), (901, [None] * 12, "b"), (902, [float("nan")] * 12, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").repartition(4)
    codes = vector_codes.compress(table, Workspace.fresh(spark, "test-codes"), ("label",), parts=4, entries=20, rounds=3)
    found = vector_codes.add_group_error(codes.rows, "label", "label_error").orderBy("vec_id").collect()
    expected, error, books = _compress_plainly(vectors, 4, 20, 3)
    assert [row.code for row in found] == expected and [row.error for row in found] == error
    assert (codes.codebooks == books).all()
    assert {row.label_error for row in found if row.label is None} == {sum(error[::3])}


def test_few_and_no_vectors_have_codes(spark):
    table = spark.createDataFrame([(2, [1.0, 2.0, 3.0]), (None, [1.0]), (2, [0.0])], "vec_id long, embedding array<double>")
    few = vector_codes.compress(table, Workspace.fresh(spark, "test-few"))
    assert sorted(row.error for row in few.rows.collect()) == [0, 0, 0] and few.codebooks.shape == (4, 3, 1)
    none = vector_codes.compress(table.where("false"), Workspace.fresh(spark, "test-none"))
    assert none.rows.count() == 0
