"""WARC archives whose records are compressed one by one with a dictionary stored in the file.

Web pages of one crawl share most of their mark-up, which compressing each record on
its own cannot use.  Every archive therefore starts with a skippable frame that holds a
Zstandard dictionary trained on its own records; each record is then one frame, so a reader
can start at any of them.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.skew import attach_groups
from panelkit.session import JobTables

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 112 * 1024
# Records are held back until this much text, or the end, before the dictionary is trained on them.
TRAINING_BYTES = 8 * 1024 * 1024
LEAST_TRAINING_RECORDS = 16
LEVEL = 3
PAGE_URN = "urn:page:"
ARCHIVES = T.StructType([T.StructField("path", T.StringType()), T.StructField("n_records", T.LongType()),
                         T.StructField("n_bytes", T.LongType())])
RECORDS = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("record_type", T.StringType()), T.StructField("refers_to", T.LongType()),
    T.StructField("payload_bytes", T.LongType()), T.StructField("payload_digest", T.StringType()),
    T.StructField("payload", T.BinaryType())])


def file_at(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def page_urn(page_id: int | None) -> str:
    return f"<{PAGE_URN}{'' if page_id is None else page_id}>"


def page_of(urn: str | None) -> int | None:
    digits = (urn or "").strip("<>").removeprefix(PAGE_URN)
    return int(digits) if digits else None


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but leaves the payload out."""
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {page_urn(page_id)}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if revisit:
        head += [f"WARC-Refers-To: {page_urn(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """The fields of one record, in the order of RECORDS; a payload must match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    n_bytes = int(http.rpartition(b"Content-Length: ")[2])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != n_bytes or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return (page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, page_of(fields.get("WARC-Refers-To")),
            n_bytes, digest, payload if kind == "response" else None)


def trained_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from the first records; too few to train on serve as raw content."""
    if len(records) >= LEAST_TRAINING_RECORDS:
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
        except zstandard.ZstdError:
            pass  # such as records that are nearly all alike
    return zstandard.ZstdCompressionDict((b"".join(records) or b"WARC/1.1\r\n")[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(records: Iterator[bytes], path: str) -> tuple[int, int]:
    """Write one archive file; returns its number of records and its size."""
    held, size = [], 0
    for data in records:
        held.append(data)
        size += len(data)
        if size >= TRAINING_BYTES:
            break
    dictionary = trained_dictionary(held)
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
    store, at = file_at(path)
    content, n = dictionary.as_bytes(), 0
    with store.open_output_stream(at, compression=None) as out:
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        for part in (held, records):
            for data in part:
                out.write(compressor.compress(data))
                n += 1
        return n, out.tell()


def read_archive(path: str) -> Iterator[bytes]:
    """The records of one archive, streamed."""
    store, at = file_at(path)
    with store.open_input_stream(at, compression=None) as source:
        magic, length = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not start with a dictionary frame")
        content = source.read(length)
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        data, frame, parts = source.read(1 << 20), decompressor.decompressobj(), []
        while data:
            parts.append(frame.decompress(data))
            data = frame.unused_data
            if frame.eof:
                yield b"".join(parts)
                frame, parts = decompressor.decompressobj(), []
            data = data or source.read(1 << 20)
        if parts:
            raise ValueError(f"{path} ends inside a record")


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Archive every row of ``pages(page_id, url, html)``; one file per task, in the shared ``folder``.

    Of rows with one payload of at least ``least_revisit_bytes`` bytes, that with the smallest
    page_id is stored in full as a response and the others as revisits of it.  NULL html is an
    empty payload.  Rows that repeat a page_id and its payload are judged alike.  A row with a NULL
    page_id is stored in full unless another page has its payload.  Other columns are ignored.

    Returns the archives written, ``path, n_records, n_bytes``.  Each attempt of a task writes a file
    of its own and only those listed count, so lost executors leave no half-written archive in the list.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    # Equal SHA-1 digests can be forged, so payloads are matched by a stronger one.
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("_key"))
    groups = rows.groupBy("_key").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    tables = JobTables(pages.sparkSession, "archives")
    rows = attach_groups(rows, tables.write(groups, "payloads"), "_key", "copies", "page_id")
    revisit = (F.octet_length("html") >= least_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    rows = rows.select("page_id", "url", "html", "first_id", revisit.alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        records = (record(*(v.as_py() for v in row)) for batch in batches for row in zip(*batch.columns))
        first = next(records, None)
        if first is not None:
            n, size = write_archive((r for part in ([first], records) for r in part), path)
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64()), pa.array([size], pa.int64())],
                                             names=ARCHIVES.names)

    make_folder(pages.sparkSession, folder)
    return tables.write(rows.mapInArrow(write, ARCHIVES), "written")


def make_folder(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the listed archives, one row each; revisits have no payload of their own."""
    names = RECORDS.names[:len(RECORDS.names) - (not with_payload)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.name, {"bigint": pa.int64(), "string": pa.string()}.get(f.dataType.simpleString(), pa.binary()))
                            for f in RECORDS.fields[:len(names)]])
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, size = [], 0
                for data in read_archive(path):
                    rows.append(parse(data)[:len(names)])
                    size += len(data) if with_payload else 200
                    if size >= TRAINING_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    # A given number of partitions is not merged, however small the list of paths is: each archive gets a task.
    spread = archives.select("path").repartition(max(archives.count(), 1))
    return spread.mapInArrow(read, T.StructType(RECORDS.fields[:len(names)]))
