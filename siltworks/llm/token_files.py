"""Token sequences in length-delimited binary files with an offset index.

A file is a run of records. Each frames one sequence of token ids:

    length     unsigned 64-bit, the bytes of `data`
    checksum   unsigned 32-bit, masked CRC-32 of the 8 length bytes
    data       the ids, little-endian, 2 bytes each if the vocabulary allows, else 4
    checksum   unsigned 32-bit, masked CRC-32 of `data`

A mask (a rotation and a constant) keeps checksums of data that holds checksums sound.
The index, a Parquet table beside the files, says where each record lies, so a reader can
take the records in any order. Only files that the index names count: what a lost or
repeated task left behind is never read.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltworks.llm.words import slices, split_words, spread

_FRAME = struct.Struct("<QI")
_CHECKSUM = struct.Struct("<I")


def default_tokenizer_path() -> str:
    """The 50k byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def masked_checksum(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits plus a constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record around `data`."""
    length = struct.pack("<Q", len(data))
    return length + _CHECKSUM.pack(masked_checksum(length)) + data + _CHECKSUM.pack(masked_checksum(data))


def unframe(record: bytes) -> bytes:
    """The data of one record; a ValueError if a length or a checksum is wrong."""
    length, checksum = _FRAME.unpack_from(record)
    data = record[_FRAME.size : _FRAME.size + length]
    if checksum != masked_checksum(record[:8]) or len(record) != _FRAME.size + length + _CHECKSUM.size:
        raise ValueError("damaged record length")
    if _CHECKSUM.unpack_from(record, _FRAME.size + length)[0] != masked_checksum(data):
        raise ValueError("damaged record data")
    return data


#: Words that are one match of the split pattern: letters, digits or other signs after at most one space.
_PLAIN = re.compile(rb" ?(?:(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+|[0-9]+|[!-/:-@\[-`{-~]+)")


def _byte_signs() -> dict[int, str]:
    """The sign that stands for each byte in a byte-level vocabulary: itself if it can be seen, else the next from U+0100 on."""
    hidden = [*range(33), *range(127, 161), 173]
    return {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class _Encoder:
    """Encodes batches of texts with a byte-level BPE tokenizer file, each new word once.

    Plain words go straight to the tokenizer's BPE model, all others through its whole course.
    """

    #: Words kept from batch to batch; beyond it, the words are forgotten and met anew.
    MAX_WORDS = 800_000

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.width.itemsize == 2 else "I"
        self.signs = _byte_signs()
        self.known: dict[bytes, bytes] = {}

    def _encode(self, word: bytes) -> bytes:
        if _PLAIN.fullmatch(word):
            ids = [token.id for token in self.model.tokenize(word.decode("latin-1").translate(self.signs))]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = split_words(texts, by_kind=True)
        if len(self.known) > self.MAX_WORDS:
            self.known = {}
        parts = []
        for word in words.distinct.to_pylist():
            ids = self.known.get(word)
            if ids is None:
                ids = self.known[word] = self._encode(word)
            parts.append(ids)
        bounds = np.append(0, np.cumsum([len(part) for part in parts], dtype=np.int64)) // self.width.itemsize
        table = np.frombuffer(b"".join(parts), self.width)
        for a, b in zip(words.starts[:-1], words.starts[1:]):
            yield spread(table, bounds, words.codes[a:b])[0]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    """One encoder for all tasks of a Python worker, so that they share the words they know."""
    return _Encoder(definition)


def write_sequences(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every text and write the sequences in ascending order of `id_col`.

    Each sequence ends with `end_id`; a NULL or empty text is that id alone. Rows with
    equal ids all stay, in any order; NULL ids come first. `folder` must be one that all
    executors share and that holds no such files yet. Returns the index: `id_col`, `file`,
    `offset`, `length` (of the record), `width` (bytes of an id), `n_tokens` and `start`,
    the number of ids in all records before.
    """
    spark = docs.sparkSession
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as definition:
        definition = spark.sparkContext.broadcast(definition.read())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        store, path = fs.FileSystem.from_uri(folder)
        name, offset, start, out = f"{uuid.uuid4().hex}.tokens", 0, 0, None
        for batch in (part for batch in batches for part in slices(batch, "text")):
            out = out or store.open_output_stream(f"{path}/{name}", buffer_size=1 << 20)
            lengths, counts = [], []
            for ids in encoder(batch["text"]):
                record = frame(np.append(ids, encoder.width.type(end_id)).tobytes())
                out.write(record)
                lengths.append(len(record))
                counts.append(len(ids) + 1)
            offsets, starts = np.cumsum([offset, *lengths]), np.cumsum([start, *counts])
            offset, start = int(offsets[-1]), int(starts[-1])
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"],
                "file": pa.array([name] * len(batch)),
                "offset": pa.array(offsets[:-1], pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "width": pa.array([encoder.width.itemsize] * len(batch), pa.int32()),
                "n_tokens": pa.array(counts, pa.int64()),
                "start_in_file": pa.array(starts[:-1], pa.int64()),
            })
        if out:
            out.close()

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    (
        texts.repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(write, f"id {id_type}, file string, offset long, length long, width int, n_tokens long, start_in_file long")
        .write.parquet(f"{folder}/index")
    )
    return read_index(spark, folder).withColumnRenamed("id", id_col)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the files in `folder`, with `start` counted over all files."""
    index = spark.read.parquet(f"{folder}/index")
    # One row for each file, of which there are as many as tasks that wrote.
    files = index.groupBy("file").agg(F.min("id").alias("first_id"), F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return (
        index.join(F.broadcast(files), "file")
        .withColumn("start", F.col("before") + F.col("start_in_file"))
        .drop("before", "start_in_file")
    )


def read_sequences(index: DataFrame, folder: str) -> DataFrame:
    """Add `token_ids`, the ids of each index row's record as packed unsigned 32-bit integers.

    `index` may be filtered or shuffled first. Damaged records fail the job.
    """
    schema = index.withColumn("token_ids", F.lit(b"")).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            found = []
            for row in batch.select(["file", "offset", "length", "width"]).to_pylist():
                if row["file"] != name:
                    name = row["file"]
                    source = store.open_input_file(f"{path}/{name}")
                data = unframe(source.read_at(row["length"], row["offset"]))
                found.append(np.frombuffer(data, f"<u{row['width']}").astype("<u4").tobytes())
            yield batch.append_column("token_ids", pa.array(found, pa.binary()))

    return index.mapInArrow(read, schema)
