"""Converting legacy ARC web archives to WARC, and reading WARC.

An ARC file opens with a record that names its version and the fields of all header lines;
each record then declares its own length. The converter walks the records by those lengths
and writes WARC records with the identifiers, dates, types and digests that ARC lacks.
Captures of equal payloads become `revisit` records that refer to the first `response`.

Files may be gzipped. They are read and written as streams, one record in memory at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that archives are dealt out to, at most.
MAX_TASKS = 4096

#: Header fields of the two ARC versions, in order.
FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

_CAPTURE = re.compile(rb"^x-capture-id:[ \t]*(-?\d+)", re.I | re.M)


def _open(url: str) -> IO[bytes]:
    store, path = fs.FileSystem.from_uri(url)
    source = io.BufferedReader(store.open_input_file(path), 1 << 20)
    return gzip.GzipFile(fileobj=source) if source.peek(2)[:2] == b"\x1f\x8b" else source


def read_arc(url: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of every capture in an ARC file; a ValueError if it is cut short."""
    with _open(url) as source:
        fields = None
        while line := source.readline():
            if not line.strip():
                continue
            names = fields or FIELDS[b"1"]
            values = line.split()
            if fields is None and len(values) == len(FIELDS[b"2"]):
                names = FIELDS[b"2"]
            if len(values) != len(names):
                raise ValueError(f"{url}: a header line of {len(values)} fields")
            header = {name: value.decode("utf-8", "replace") for name, value in zip(names, values)}
            content = source.read(int(header["length"]))
            if len(content) != int(header["length"]):
                raise ValueError(f"{url}: a record ends early")
            if fields is None:
                fields = FIELDS[content.split(None, 1)[0]]  # the version block
            else:
                yield header, content


def payload_of(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP headers (with the blank line) and the payload of a response."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    end = content.find(b"\r\n\r\n")
    return (content[: end + 4], content[end + 4 :]) if end >= 0 else (content, b"")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(file: str, number: int) -> str:
    """The same identifier for the same capture on every run."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{number}').urn}>"


def captures(archives: DataFrame) -> DataFrame:
    """One row for each capture in the ARC files named by the column `file`.

    `number` counts within the file; `capture_id` is the number in the HTTP header
    X-Capture-Id, if there is one.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["file"].to_pylist():
                rows = []
                for number, (header, content) in enumerate(read_arc(file)):
                    head, payload = payload_of(content)
                    found = _CAPTURE.search(head)
                    rows.append((file, number, header["date"], int(found[1]) if found else None, digest_of(payload)))
                names = ("file", "number", "date", "capture_id", "digest")
                types = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)], names)

    return _by_file(archives.select("file"), archives).mapInArrow(scan, "file string, number long, date string, capture_id long, digest string")


def _warc_record(header: dict[str, str], content: bytes, row: dict) -> bytes:
    head, payload = payload_of(content)
    date = header["date"].ljust(14, "0")
    lines = [
        "WARC/1.0",
        f"WARC-Type: {'revisit' if row['first'] else 'response'}",
        f"WARC-Record-ID: {record_id(row['file'], row['number'])}",
        f"WARC-Date: {date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        f"WARC-Target-URI: {header['url']}",
        f"WARC-IP-Address: {header['ip']}",
        f"WARC-Payload-Digest: sha1:{row['digest']}",
        f"X-Payload-Length: {len(payload)}",
    ]
    if row["first"]:
        lines += [f"WARC-Refers-To: {record_id(row['first']['file'], row['first']['number'])}", f"WARC-Profile: {REVISIT_PROFILE}"]
        content = head
    kind = "application/http; msgtype=response" if head else header["content_type"]
    lines += [f"Content-Type: {kind}", f"Content-Length: {len(content)}", "", ""]
    return "\r\n".join(lines).encode() + content + b"\r\n\r\n"


def _by_file(rows: DataFrame, archives: DataFrame) -> DataFrame:
    """Deal the rows out by `file`, to as many tasks as there are archives, up to `MAX_TASKS`.

    A row stands for a whole capture or archive, so Spark must not join tasks by the size of their rows.
    """
    return rows.repartition(min(MAX_TASKS, max(1, archives.count())), "file")


def convert(archives: DataFrame, folder: str) -> DataFrame:
    """Write the ARC files named by the column `file` as gzipped WARC files; returns their names.

    Of captures with equal payloads the earliest is the response, ties going to the smaller
    capture id, then file and number; captures without an id come first. `folder` must be shared by all executors. The names
    are stored in Parquet below it, and only files named there count.
    """
    spark, archives = archives.sparkSession, archives.select("file")
    captures(archives).write.parquet(f"{folder}/captures")  # scanned once, used twice
    index = spark.read.parquet(f"{folder}/captures")
    order = F.struct("date", "capture_id", "file", "number")
    firsts = index.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    is_first = (F.col("first.file") == F.col("file")) & (F.col("first.number") == F.col("number"))
    planned = index.join(firsts, "digest", "left").select(
        "file", "number", "digest", F.when(~is_first, F.struct("first.file", "first.number")).alias("first")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, out, file, source = f"{uuid.uuid4().hex}.warc.gz", None, None, None
        for batch in batches:
            out = out or store.open_output_stream(f"{path}/{name}", compression=None, buffer_size=1 << 20)
            for row in batch.to_pylist():
                if row["file"] != file:
                    file, source = row["file"], enumerate(read_arc(row["file"]))
                header, content = next(capture for number, capture in source if number == row["number"])
                out.write(gzip.compress(_warc_record(header, content, row), 6, mtime=0))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"]})

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    _by_file(planned, archives).sortWithinPartitions("file", "number").mapInArrow(write, "file string").write.parquet(f"{folder}/names")
    return spark.read.parquet(f"{folder}/names")


def read_warc(archives: DataFrame) -> DataFrame:
    """One row for each record of the WARC files named by the column `file`.

    `record_id`, `record_type`, `refers_to` (a record id), `capture_id`, `payload_bytes` and
    `payload_digest`. The digest of a response is computed anew and must be the one stated.
    A record without a capture id has NULL there. Each use of the result reads the files again.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            rows = []
            with _open(file) as source:
                while line := source.readline():
                    if not line.strip():
                        continue
                    header = {}
                    while (line := source.readline()).strip():
                        name, _, value = line.decode().partition(":")
                        header[name.lower()] = value.strip()
                    head, payload = payload_of(source.read(int(header["content-length"])))
                    digest = header["warc-payload-digest"].removeprefix("sha1:")
                    if header["warc-type"] == "response" and digest_of(payload) != digest:
                        raise ValueError(f"{file}: damaged payload of {header['warc-record-id']}")
                    found = _CAPTURE.search(head)
                    rows.append({
                        "record_id": header["warc-record-id"],
                        "record_type": header["warc-type"],
                        "refers_to": header.get("warc-refers-to"),
                        "capture_id": int(found[1]) if found else None,
                        "payload_bytes": int(header["x-payload-length"]),
                        "payload_digest": digest,
                    })
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema([
        ("record_id", text), ("record_type", text), ("refers_to", text),
        ("capture_id", number), ("payload_bytes", number), ("payload_digest", text),
    ])
    return _by_file(archives.select("file"), archives).mapInArrow(
        scan,
        "record_id string, record_type string, refers_to string, capture_id long, payload_bytes long, payload_digest string",
    )


def captures_with_originals(records: DataFrame) -> DataFrame:
    """Records with `refers_to` as the capture id of the response that a revisit refers to."""
    originals = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("capture_id").alias("original")
    )
    revisits = records.where("record_type = 'revisit'").join(originals, "refers_to", "left")
    columns = ("capture_id", "payload_bytes", "payload_digest", "record_type")
    responses = records.where("record_type = 'response'").select(*columns, F.lit(None).cast("long").alias("refers_to"))
    return responses.union(revisits.select(*columns, "original"))
