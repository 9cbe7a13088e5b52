"""Ranked lexical search: BM25 scores of all documents for a set of query texts.

Scores grow term by term, the rarest term of a query first. A document gets an accumulator
when a term first finds it. Once the terms still to come cannot lift a new document to the
k-th best score so far, no accumulators are added, and those at hand are updated to the end.
So common terms, which most documents hold, cost little, and the best k scores stay exact.

All weights are whole numbers, so scores do not depend on the order of summing. The documents
are read twice: once for the statistics of the whole corpus, once for the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltworks.llm.words import Words, _bytes, slices

#: BM25's k1, and its b in percent.
SATURATION, LENGTH_PERCENT = 2, 50
#: Terms of the queries that are searched in one pass over the documents, about.
TERMS_AT_ONCE = 200_000

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_IN_TERM = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LOWER = np.array([byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)], np.uint8)


def split_terms(texts: pa.Array) -> Words:
    """Cut every text into its terms, A to Z in lower case. `distinct` holds them all, in order."""
    data, offsets = _bytes(texts)
    inside = _IN_TERM[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    filled = offsets[:-1][np.diff(offsets) > 0]
    first[filled] = inside[filled]
    at = np.flatnonzero(first)
    folded = _LOWER[data[inside]]
    starts = np.append(np.cumsum(inside)[at] - 1, len(folded))
    terms = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(starts), pa.py_buffer(folded)])
    return Words(terms, np.arange(len(at)), np.searchsorted(at, offsets))


@dataclass(frozen=True)
class Postings:
    """Where known terms occur in a batch: those of term t lie at `bounds[t]:bounds[t + 1]`, by row."""

    bounds: np.ndarray
    rows: np.ndarray
    counts: np.ndarray
    #: All terms of each row, known or not.
    lengths: np.ndarray


def find_postings(texts: pa.Array, vocabulary: pa.Array) -> Postings:
    """The occurrences of the terms of `vocabulary` in a batch of texts."""
    terms = split_terms(texts)
    lengths = np.diff(terms.starts)
    known = pc.index_in(terms.distinct, value_set=vocabulary).fill_null(-1).to_numpy().astype(np.int64)
    rows = np.repeat(np.arange(len(lengths)), lengths)[known >= 0]
    width = max(1, len(lengths))
    pairs, counts = np.unique(known[known >= 0] * width + rows, return_counts=True)
    term, rows = np.divmod(pairs, width)
    return Postings(np.searchsorted(term, np.arange(len(vocabulary) + 1)), rows, counts, lengths)


def accumulate(terms: np.ndarray, postings: Postings, gains: np.ndarray, most: np.ndarray, k: int, needed: int) -> np.ndarray:
    """Score of each row for a query, exact for all rows that can be among the k best.

    `terms` come rarest first, `gains` are what each posting adds, `most` the greatest gain of
    each term. `needed` is a score that k other rows are known to reach (0: none).
    """
    scores = np.zeros(len(postings.lengths), np.int64)
    coming = np.cumsum(most[terms][::-1])[::-1]
    growing = True
    for term, possible in zip(terms.tolist(), coming.tolist()):
        at = slice(postings.bounds[term], postings.bounds[term + 1])
        rows, gain = postings.rows[at], gains[at]
        if growing and len(scores) > k:
            needed = max(needed, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
        # A row that only ties with the k-th best may still come before it, by its id.
        growing = growing and possible >= needed
        if not growing:
            met = scores[rows] > 0
            rows, gain = rows[met], gain[met]
        scores[rows] += gain
    return scores


@dataclass(frozen=True)
class _Queries:
    """Queries of one pass: ids, the vocabulary, each query's terms (rarest first) and the terms' weights."""

    ids: pa.Array
    vocabulary: pa.Array
    terms: list[np.ndarray]
    weights: np.ndarray
    documents: int
    occurrences: int


def _statistics(docs: DataFrame, vocabulary: pa.Array) -> tuple[np.ndarray, int, int]:
    """Documents holding each term of the vocabulary, documents with any term, and all occurrences of all terms."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, totals = np.zeros(len(known.value), np.int64), np.zeros(2, np.int64)
        for batch in (part for batch in batches for part in slices(batch, "text")):
            postings = find_postings(batch["text"], known.value)
            holding += np.diff(postings.bounds)
            totals += np.count_nonzero(postings.lengths), postings.lengths.sum()
        counts = np.concatenate([totals, holding])
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"place": found, "number": counts[found]})

    rows = docs.select("text").mapInArrow(count, "place long, number long").groupBy("place").agg(F.sum("number").alias("number")).toArrow()
    counts = np.zeros(len(vocabulary) + 2, np.int64)
    counts[rows["place"].to_numpy()] = rows["number"].to_numpy()
    return counts[2:], int(counts[0]), int(counts[1])


def _prepare(docs: DataFrame, terms: pa.Table) -> _Queries:
    """Queries from rows of `query` and `term`, with weights from all documents."""
    vocabulary = terms["term"].combine_chunks().unique()
    holding, documents, occurrences = _statistics(docs, vocabulary)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
    queries = terms["query"].combine_chunks().dictionary_encode(null_encoding="encode")
    query, term = queries.indices.to_numpy(), pc.index_in(terms["term"].combine_chunks(), value_set=vocabulary).to_numpy()
    order = np.lexsort((term, holding[term], query))
    order = order[holding[term[order]] > 0]
    bounds = np.searchsorted(query[order], np.arange(len(queries.dictionary) + 1))
    of = [term[order[a:b]] for a, b in zip(bounds[:-1], bounds[1:])]
    return _Queries(queries.dictionary, vocabulary, of, np.array(weights, np.int64), documents, occurrences)


def _search(docs: DataFrame, queries: _Queries, k: int, query_type: str) -> DataFrame:
    """For each query the k best documents of every task."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.terms)
        for batch in (part for batch in batches for part in slices(batch, "text")):
            postings = find_postings(batch["text"], queries.vocabulary)
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * postings.lengths * queries.documents // max(1, queries.occurrences)
            counts = postings.counts
            weights = np.repeat(queries.weights, np.diff(postings.bounds))
            gains = weights * (10**9 * counts // (1000 * counts + 10 * SATURATION * length[postings.rows]))
            most = np.zeros(len(queries.weights), np.int64)
            np.maximum.at(most, np.repeat(np.arange(len(most)), np.diff(postings.bounds)), gains)
            ids = batch["id"].to_numpy()
            for number, terms in enumerate(queries.terms):
                known_ids, known = best[number]
                needed = int(known[-1]) if len(known) == k else 0
                scores = accumulate(terms, postings, gains, most, k, needed)
                rows = np.flatnonzero(scores >= max(1, needed))
                if len(rows) > k:
                    rows = rows[scores[rows] >= np.partition(scores[rows], len(rows) - k)[len(rows) - k]]
                if len(rows):
                    all_ids, scores = np.append(known_ids, ids[rows]), np.append(known, scores[rows])
                    order = np.lexsort((all_ids, -scores))[:k]
                    best[number] = all_ids[order], scores[order]
        query = np.repeat(np.arange(len(best)), [len(found) for found, _ in best])
        if len(query):
            yield pa.RecordBatch.from_pydict({
                "query": queries.ids.take(pa.array(query)),
                "id": np.concatenate([found for found, _ in best]),
                "score": np.concatenate([scores for _, scores in best]),
            })

    return docs.where("id IS NOT NULL").mapInArrow(search, f"query {query_type}, id long, score long")


def top_k(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", query_col: str = "item_id",
          text_col: str = "text", terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """For each query its k best documents with a score above 0: `query_col`, `rank`, `id_col`, `score`.

    Equal scores go by ascending id, a whole number. Documents without an id count in the
    statistics but are never found; rows that repeat an id are found each for itself. Queries
    with the same id, NULL included, are one query. NULL and empty texts have no terms, and a
    query without terms finds nothing. Many queries are searched in several passes, so
    that no task needs the terms of all.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.select(F.col(query_col).alias("query"), F.col(text_col).cast("string").alias("text"))
    query_type = asked.schema["query"].dataType.simpleString()

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch, "text")):
            terms = split_terms(batch["text"])
            query = batch["query"].take(pa.array(np.repeat(np.arange(len(batch)), np.diff(terms.starts))))
            yield pa.RecordBatch.from_pydict({"query": query, "term": terms.distinct.cast(pa.binary())})

    terms = asked.mapInArrow(distinct_terms, f"query {query_type}, term binary").distinct()
    passes = max(1, math.ceil(terms.count() / terms_at_once))
    found = []
    for number in range(passes):
        of_pass = terms.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == number).toArrow()
        found.append(_search(texts, _prepare(texts, of_pass), k, query_type))
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    ranked = found[0].withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")
