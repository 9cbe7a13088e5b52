"""Packing tokenised documents into sequences of fixed length, by best-two-fit.

Each sequence is first filled greedily, the longest document that fits going in next. Then
its smallest document is taken out again if two unpacked ones fill the gap more tightly.

Only lengths decide where a document goes. So the plan is made from the number of documents
of each length, of which there are no more than a sequence has tokens, and a filling that
can be repeated is planned once with the number of its repeats. The plan thus stays small
for any corpus, and each document then finds its own place in it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltworks.llm.token_files import _encoder, default_tokenizer_path
from siltworks.llm.words import slices
from siltworks.workspace import Workspace


@dataclass(frozen=True)
class Filling:
    """Lengths of the documents of one sequence, in their order, and how many sequences are filled so."""

    lengths: list[int]
    repeats: int


def _best_pair(free: np.ndarray, room: int, above: int) -> tuple[int, int] | None:
    """Two free lengths with the greatest sum that is over `above` and not over `room`."""
    lengths = np.flatnonzero(free[: room + 1])
    best, pair = above, None
    for long in lengths[::-1].tolist():
        if 2 * long <= best:
            break
        # The largest partner that is no longer than `long` and still fits; the same length needs two.
        partners = lengths[: np.searchsorted(lengths, min(long, room - long), side="right")]
        if len(partners) and partners[-1] == long and free[long] < 2:
            partners = partners[:-1]
        if len(partners) and long + partners[-1] > best:
            best, pair = long + int(partners[-1]), (long, int(partners[-1]))
            if best == room:
                break
    return pair


def plan(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Fill sequences of `capacity` tokens with `counts[length]` documents of each length."""
    free = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        free[length] = count
    fillings = []
    while free.any():
        start, lengths, gap = free.copy(), [], capacity
        while gap and (fitting := np.flatnonzero(free[: gap + 1])).size:
            longest = int(fitting[-1])
            taken = min(gap // longest, int(free[longest]))
            free[longest] -= taken
            gap -= taken * longest
            lengths += [longest] * taken
        needed = start - free
        pair = _best_pair(free, gap + lengths[-1], lengths[-1]) if gap else None
        if pair:
            free[lengths.pop()] += 1
            for length in pair:
                free[length] -= 1
                needed[length] += 1
            lengths += pair
        # The next sequences are filled alike for as long as all the lengths met here are there.
        used = start - free
        at = np.flatnonzero(used > 0)
        repeats = 1 + int(((start - needed)[at] // used[at]).min())
        free = start - repeats * used
        fillings.append(Filling(lengths, repeats))
    return fillings


def _places(fillings: list[Filling]) -> list[tuple[int, int, int, int, int]]:
    """For each document of a filling: its length, the number of the first such document, repeats, first sequence and offset."""
    rows, met, sequence = [], {}, 0
    for filling in fillings:
        offset = 0
        for length in filling.lengths:
            rows.append((length, met.get(length, 0), filling.repeats, sequence, offset))
            met[length] = met.get(length, 0) + filling.repeats
            offset += length
        sequence += filling.repeats
    return rows


def cut(n_tokens: int, capacity: int) -> np.ndarray:
    """Where the pieces of a document start and end: whole sequences, after a first piece with the rest."""
    first = n_tokens % capacity or capacity
    return np.concatenate([[0], np.arange(first, n_tokens + 1, capacity)])


def tokenise_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append `end_id`, and cut what is longer than `capacity` tokens into pieces.

    `task` and `nth` number the pieces of each length: `nth` counts those of one task. The packed
    ids take two bytes each if the vocabulary allows, else four.
    """
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as definition:
        definition = docs.sparkSession.sparkContext.broadcast(definition.read())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        task, met = uuid.uuid4().hex, np.zeros(capacity + 1, np.int64)
        for batch in (part for batch in batches for part in slices(batch, "text")):
            owner, piece, start, length, nth, data = [], [], [], [], [], []
            for row, ids in enumerate(encoder(batch["text"])):
                ids = np.append(ids, encoder.width.type(end_id))
                bounds = cut(len(ids), capacity).tolist()
                for number, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    owner.append(row)
                    piece.append(number)
                    start.append(a)
                    length.append(b - a)
                    nth.append(int(met[b - a]))
                    data.append(ids[a:b].tobytes())
                    met[b - a] += 1
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"].take(pa.array(owner, pa.int64())),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "task": pa.array([task] * len(owner), pa.string()),
                "nth": pa.array(nth, pa.int64()),
                "token_ids": pa.array(data, pa.binary()),
            })

    schema = f"id {id_type}, piece int, start long, length long, task string, nth long, token_ids binary"
    return texts.mapInArrow(pieces, schema).withColumnRenamed("id", id_col)


def pack(docs: DataFrame, workspace: Workspace, capacity: int, end_id: int, tokenizer_path: str | None = None,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a place in as few sequences of `capacity` tokens as best-two-fit needs.

    Returns a row for each piece: `id_col`, `piece` (from 0), `start` (tokens of the document
    before it), `length`, `token_ids` (packed unsigned 32-bit integers), `sequence_id` and
    `offset`. The pieces of a sequence lie side by side from offset 0. A NULL or empty text is
    its end token alone. Rows that repeat an id, or have none, are documents of their own.
    Other columns of `docs` are not read.
    """
    spark, path = docs.sparkSession, workspace.path("pieces")
    tokenise_pieces(docs, capacity, end_id, tokenizer_path, id_col, text_col).write.parquet(path)
    pieces = spark.read.parquet(path)

    # Number the pieces of each length over all tasks, from one row for each task and length.
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}

    # Places by length and the number of their first document; a search finds a document's own.
    places = spark.sparkContext.broadcast(np.array(sorted(_places(plan(counts, capacity))), np.int64).reshape(-1, 5))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        widest = int(table[:, 1:3].max(initial=0)) * 2 + 1
        keys = table[:, 0] * widest + table[:, 1]
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            at = np.searchsorted(keys, length * widest + number, side="right") - 1
            found = table[at]
            ids = [np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4") for ids, n in zip(batch["token_ids"].to_pylist(), length)]
            batch = batch.set_column(batch.schema.names.index("token_ids"), "token_ids", pa.array(map(bytes, ids), pa.binary()))
            batch = batch.append_column("sequence_id", pa.array(found[:, 3] + number - found[:, 1]))
            yield batch.append_column("offset", pa.array(found[:, 4]))

    numbered = pieces.join(by_task, ["length", "task"]).withColumn("number", F.col("nth") + F.col("before"))
    numbered = numbered.select(id_col, "piece", "start", "length", "number", "token_ids")
    schema = numbered.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return numbered.mapInArrow(place, schema).drop("number")


def assemble(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: `sequence_id`, `n_tokens` and `token_ids`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["token_ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("token_ids"))
