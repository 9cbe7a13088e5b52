"""Byte-level BPE over a corpus that encodes each distinct word once.

`encode` cuts the texts into words, sends every block's distinct words to one global
shuffle by word, encodes each there once, sends the ids back to the blocks and puts each
text together by word position. `decode` looks the ids up in the table of token bytes.
Only distinct words and compressed positions are shuffled, never the texts.

Ids are kept as packed little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.words import SMALL_SLICE, Words, pack, slices, split_words, spread, unpack

#: The split pattern that belongs to the rank files of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Words of a shard that a task remembers; beyond it they are encoded anew.
MAX_WORDS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (a base64 token and its rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _split(texts: pa.Array, shards: int) -> tuple[Words, np.ndarray]:
    """The words of a block, with the distinct ones in order of shard and then of bytes.

    Also returns where each shard starts. A word's shard depends on the word alone.
    """
    words = split_words(texts)
    shard = pd.util.hash_array(np.array(words.distinct.to_pylist() or [b""], object), categorize=False) % np.uint64(shards)
    shard = shard[: len(words.distinct)].astype(np.int32)
    order = pc.sort_indices(
        pa.table({"shard": shard, "word": words.distinct}), [("shard", "ascending"), ("word", "ascending")]
    ).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    starts = np.searchsorted(shard[order], np.arange(shards + 1))
    return Words(words.distinct.take(pa.array(order)), rank[words.codes], words.starts), starts


def _block_key(words: Words) -> int:
    """A key that two reads of the same texts agree on, and no two blocks of other words or order."""
    digest = hashlib.blake2b(words.codes.tobytes(), digest_size=8)
    digest.update(words.starts.tobytes())
    distinct = words.distinct.cast(pa.large_binary())
    bounds = np.frombuffer(distinct.buffers()[1], np.int64)[distinct.offset : distinct.offset + len(distinct) + 1]
    digest.update(np.diff(bounds).tobytes())
    if len(distinct):
        digest.update(memoryview(distinct.buffers()[2])[bounds[0] : bounds[-1]])
    return int.from_bytes(digest.digest(), "little", signed=True)


def _squeeze(codes: np.ndarray) -> bytes:
    return pa.compress(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unsqueeze(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * count, "zstd"), np.uint8).reshape(4, count)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(count)


def encode(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: columns `id_col` and `token_ids`, one row per input row.

    NULL and empty texts give no ids. Other columns of `docs` are not read. The input is
    read twice and must give the same rows both times, as stored tables do; otherwise the
    job fails rather than mixing up words.

    Words travel packed: a row holds all words of one block that fall into one shard of the
    vocabulary, and what comes back are their ids in the same order.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))
    shards = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in slices(batch, "text", SMALL_SLICE)):
            words, _ = _split(block["text"], shards)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([_block_key(words)], pa.int64()),
                "ids": pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block["id"]),
                "starts": pa.array([words.starts.astype(np.int32)], pa.list_(pa.int32())),
                "positions": pa.array([_squeeze(words.codes)], pa.binary()),
            })

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in slices(batch, "text", SMALL_SLICE)):
            words, starts = _split(block["text"], shards)
            filled = np.flatnonzero(np.diff(starts))
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(np.full(len(filled), _block_key(words)), pa.int64()),
                "shard": pa.array(filled, pa.int32()),
                "words": pa.array([pack(words.distinct.slice(starts[s], starts[s + 1] - starts[s])) for s in filled], pa.binary()),
            })

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        # The words are cut already where the pattern cuts, so a word's own matches are the text's.
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        shard, known = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard or len(known) > MAX_WORDS:
                    shard, known = row["shard"], {}
                bounds, data = unpack(row["words"])
                ids = []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    word = data[a:b]
                    if word not in known:
                        known[word] = np.array(encoding.encode_ordinary(word.decode()), "<u4").tobytes()
                    ids.append(known[word])
                yield pa.RecordBatch.from_pylist([{"block": row["block"], "shard": shard, "ids": pack(pa.array(ids, pa.binary()))}], packed)

    def assemble(blocks: pa.Table, words: pa.Table) -> pa.Table:
        parts = {row["shard"]: unpack(row["ids"]) for row in words.select(["shard", "ids"]).to_pylist()}
        parts = [parts[shard] for shard in sorted(parts)]
        table = np.frombuffer(b"".join(data for _, data in parts), "<u4")
        bounds = np.append(0, np.cumsum(np.concatenate([np.diff(b) for b, _ in parts] or [np.zeros(0, np.int64)]))) // 4
        ids, token_ids = [], []
        for block in blocks.to_pylist():
            starts = block["starts"]
            codes = _unsqueeze(block["positions"], starts[-1])
            if len(codes) and int(codes.max()) + 2 != len(bounds):
                raise RuntimeError("the texts changed between two reads; store them before encoding")
            ids += block["ids"]
            token_ids += [spread(table, bounds, codes[a:b])[0].tobytes() for a, b in zip(starts[:-1], starts[1:])]
        return pa.table({"id": pa.array(ids, blocks["ids"].type.value_type), "token_ids": pa.array(token_ids, pa.binary())})

    packed = pa.schema([("block", pa.int64()), ("shard", pa.int32()), ("ids", pa.binary())])
    blocks = texts.mapInArrow(positions, f"block long, ids array<{id_type}>, starts array<int>, positions binary")
    words = (
        texts.mapInArrow(distinct_words, "block long, shard int, words binary")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(encode_words, "block long, shard int, ids binary")
    )
    encoded = blocks.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(assemble, f"id {id_type}, token_ids binary")
    return encoded.withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, ranks_path: str | None = None, ids_col: str = "token_ids") -> DataFrame:
    """Add `decoded`, the bytes that the packed ids of `ids_col` stand for (NULL ids: no bytes).

    A column of that name is replaced. An id outside the vocabulary fails the job.
    """
    ranks = read_ranks(ranks_path or default_ranks_path())
    by_id = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        by_id[rank] = token
    table = tokens.sparkSession.sparkContext.broadcast(by_id)
    tokens = tokens.drop("decoded")
    schema = tokens.withColumn("decoded", F.lit(b"")).schema

    def token_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = np.array(table.value, object)
        for batch in batches:
            decoded = [b"".join(by_id[np.frombuffer(ids or b"", "<u4")]) for ids in batch[ids_col].to_pylist()]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    return tokens.mapInArrow(token_bytes, schema)
