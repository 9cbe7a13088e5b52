"""Exact top-k search by inner product, in blocks of dimensions with pruning.

The vectors are dealt into even parts, and each part of the candidates meets each block of
the queries once. Inside, the candidates lie dimension by dimension. For a query, scores
grow one block of dimensions at a time. What the missing dimensions can still add or take
is bounded by the lengths of the remaining pieces (Cauchy-Schwarz), and candidates that
can no longer reach the best k are dropped before the next block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one part and queries of one block, at most; few enough for a task's memory.
PART, QUERY_BLOCK = 50_000, 4_000
#: Parts made at least, so that small tables use all cores too.
LEAST_PARTS = 32
DIMENSIONS = 16


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the columns of a matrix of `width` rows; shorter ones end in zeros."""
    lengths = np.array(pc.list_value_length(vectors), np.int64)
    matrix = np.zeros((width, len(lengths)))
    column = np.repeat(np.arange(len(lengths)), lengths)
    row = np.arange(len(column)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix[row, column] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _rest(matrix: np.ndarray) -> np.ndarray:
    """Row b: the length of each column from dimension b * DIMENSIONS on."""
    squares = np.add.reduceat(matrix**2, np.arange(0, len(matrix), DIMENSIONS), axis=0)
    return np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros(matrix.shape[1])]))


def best_columns(
    query: np.ndarray, matrix: np.ndarray, query_rest: np.ndarray, rest: np.ndarray, k: int, skip: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Columns that may be among the k best, all ties included, and their exact scores."""
    alive = np.flatnonzero(~skip)
    scores = np.zeros(len(alive))
    for block in range(len(query_rest) - 1):
        at = slice(block * DIMENSIONS, (block + 1) * DIMENSIONS)
        scores += query[at] @ (matrix[at] if len(alive) == matrix.shape[1] else matrix[at, alive])
        if len(alive) > k:
            # Scores are integers, so half a unit and a little more covers the rounding of the lengths.
            open_part = query_rest[block + 1] * rest[block + 1][alive] * (1 + 1e-9) + 0.25
            needed = np.partition(scores - open_part, len(alive) - k)[len(alive) - k]
            stay = scores + open_part >= needed
            alive, scores = alive[stay], scores[stay]
    return alive, scores


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query row its k best other rows: `query_id`, `rank`, `vec_id`, `score`.

    Vectors hold whole numbers; a score is their inner product, the higher the better, ties
    going to the smaller id. Missing last components count as zero. NULL vectors and ones
    with NULL or non-finite components take no part. Rows that share an
    id are candidates each, also for one another. Scores that a double cannot hold exactly (2^53) fail the job.
    """
    number = F.col(vector_col).cast("array<double>")
    usable = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), number.alias("vector"), is_query.alias("is_query"))
        .where(F.col("id").isNotNull() & usable)
        .withColumn("nth", F.row_number().over(Window.partitionBy("id").orderBy("vector", "is_query")))
    )
    size = rows.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))).first()
    parts, blocks = max(LEAST_PARTS, math.ceil(size[0] / PART)), max(1, math.ceil(size[1] / QUERY_BLOCK))
    width = max(1, size[2] or 0)

    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where("is_query").select("id", "nth", "vector", deal(blocks).alias("block"), every(parts).alias("part"))
    candidates = rows.select("id", "nth", "vector", deal(parts).alias("part"), every(blocks).alias("block"))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, query_ids = candidates["id"].to_numpy(), queries["id"].to_numpy()
        nth, query_nth = candidates["nth"].to_numpy(), queries["nth"].to_numpy()
        found: list[tuple[int, int, int, int]] = []
        if len(ids) and len(query_ids):
            matrix, asked = _matrix(candidates["vector"], width), _matrix(queries["vector"], width)
            rest, asked_rest = _rest(matrix), _rest(asked)
            if rest[0].max() * asked_rest[0].max() >= 2**53:
                raise OverflowError("vectors too long for exact scores")
            for n, query_id in enumerate(query_ids):
                columns, scores = best_columns(asked[:, n], matrix, asked_rest[:, n], rest, k, (ids == query_id) & (nth == query_nth[n]))
                order = np.lexsort((ids[columns], -scores))[:k]
                found += zip([int(query_id)] * len(order), [int(query_nth[n])] * len(order), ids[columns[order]].tolist(), scores[order].astype(int).tolist())
        columns = list(zip(*found)) or [[], [], [], []]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("query_id", "nth", "vec_id", "score"), columns)})

    found = (
        queries.groupBy("part", "block")
        .cogroup(candidates.groupBy("part", "block"))
        .applyInArrow(search, "query_id long, nth long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id", "nth").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
