"""WARC archives: one gzip member per record, written and read by Spark tasks.

Each task writes its rows into archive files of its own under a shared folder
and reports their names; the list is stored through Spark's commit protocol,
so files left behind by a lost or repeated attempt are never read. The reader
goes through an archive front to back: it inflates one member at a time in
small pieces, cuts the record by its ``Content-Length`` and checks the block
and payload digests.

The folder may be anything that :mod:`pyarrow.fs` opens by URI (a mounted
path, ``file:``, ``s3:``, ``gs:``, ``hdfs:``) and must be visible to every
executor.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm.arrow import rows_to_batches, slices

CHUNK = 1 << 16
# An archive file is closed once it holds this many compressed bytes.
ARCHIVE_BYTES = 1 << 30
ID_PREFIX = "urn:row:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_COLUMNS = ("record_id string, record_type string, refers_to string, target_uri string, "
                  "payload_bytes bigint, payload_digest string, valid boolean, payload binary")
RECORD_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("target_uri", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("valid", pa.bool_()), ("payload", pa.binary())])


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode("ascii")


def mark_revisits(pages: DataFrame, id_col: str, uri_col: str, payload_col: str,
                  min_bytes: int = 0) -> DataFrame:
    """Rows ``id, uri, payload, refers_to``: which records repeat an earlier payload.

    Of the rows with equal payloads of at least ``min_bytes`` bytes, the one
    with the smallest id keeps the payload and the others refer to it. A NULL
    payload counts as an empty one; rows without an id never refer to others.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    keyed = rows.withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    repeated = (keyed.where(F.octet_length("payload") >= min_bytes)
                .groupBy("digest").agg(F.min("id").alias("first_id"), F.count("id").alias("n"))
                .where(F.col("n") > 1).drop("n"))
    refers_to = F.when(F.col("id") != F.col("first_id"), F.col("first_id"))
    return (keyed.join(repeated, "digest", "left")
            .select("id", "uri", "payload", refers_to.alias("refers_to")))


def format_record(record_id: str, uri: str, payload: bytes, refers_to: str | None,
                  date: str) -> bytes:
    """One WARC/1.1 record; a revisit keeps the HTTP headers and leaves out the payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode("ascii")
    block = http if refers_to else http + payload
    fields = [("WARC-Type", "revisit" if refers_to else "response"),
              ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", uri),
              ("WARC-Payload-Digest", f"sha1:{base32_sha1(payload)}"),
              ("WARC-Block-Digest", f"sha1:{base32_sha1(block)}"),
              ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(block)))]
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8") + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, date: str,
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``id, uri, payload, refers_to`` rows as gzipped WARC files under ``folder``.

    ``date`` is the capture time (``2024-05-01T00:00:00Z``). An empty input
    leaves an empty list of archives. Line breaks in a URI are dropped.
    """
    schema = pa.schema([("archive", pa.string()), ("records", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/archives", recursive=True)
        done, out, name, held, count = [], None, "", 0, 0
        for batch in slices(batches):
            for row in batch.to_pylist():
                if out is None:
                    name, held, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/archives/{name}", compression=None)
                own = f"{ID_PREFIX}{row['id']}" if row["id"] is not None else f"urn:uuid:{uuid.uuid4()}"
                first = None if row["refers_to"] is None else f"{ID_PREFIX}{row['refers_to']}"
                uri = (row["uri"] or "").replace("\r", "").replace("\n", "")
                gz = zlib.compressobj(wbits=31)
                member = gz.compress(format_record(own, uri, row["payload"].encode("utf-8"), first, date))
                member += gz.flush()
                out.write(member)
                held, count = held + len(member), count + 1
                if held >= archive_bytes:
                    out.close()
                    done, out = [*done, (name, count)], None
        if out is not None:
            out.close()
            done.append((name, count))
        yield from rows_to_batches(iter(done), schema)

    (records.select("id", "uri", "payload", "refers_to")
     .mapInArrow(write, "archive string, records bigint")
     .write.parquet(f"{folder}/list"))


def inflate(source: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as an iterator over pieces of its content."""
    rest = source.read(CHUNK)
    while rest:
        gz = zlib.decompressobj(wbits=31)

        def member(gz=gz) -> Iterator[bytes]:
            nonlocal rest
            while not gz.eof:
                if not rest:
                    raise ValueError("archive ends inside a record")
                piece = gz.decompress(rest)
                rest = gz.unused_data if gz.eof else source.read(CHUNK)
                if piece:
                    yield piece

        pieces = member()
        yield pieces
        if any(pieces):
            raise ValueError("a gzip member holds more than one record")
        rest = rest or source.read(CHUNK)


def parse_record(pieces: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Header fields (lower-case names) and block of one record, framed by Content-Length."""
    data = bytearray()
    while (end := data.find(b"\r\n\r\n")) < 0:
        data += next(pieces, b"") or _short()
    lines = data[:end].decode("utf-8").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    stop = end + 4 + int(fields["content-length"])
    while len(data) < stop + 4:
        data += next(pieces, b"") or _short()
    if data[stop:] != b"\r\n\r\n":
        raise ValueError("Content-Length does not match the record")
    return fields, bytes(data[end + 4:stop])


def _short() -> bytes:
    raise ValueError("record is shorter than its Content-Length")


def describe_record(fields: dict[str, str], block: bytes, payloads: bool) -> tuple:
    """A row of ``RECORD_SCHEMA``; ``valid`` tells whether the digests match the content."""
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    length = next((int(line.split(b":")[1]) for line in http.split(b"\r\n")
                   if line.lower().startswith(b"content-length:")), len(payload))
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    valid = fields["warc-block-digest"] == f"sha1:{base32_sha1(block)}"
    if not revisit:
        valid = valid and length == len(payload) and digest == base32_sha1(payload)
    own = fields["warc-record-id"].strip("<>")
    first = fields.get("warc-refers-to", "").strip("<>").removeprefix(ID_PREFIX)
    return (own.removeprefix(ID_PREFIX) if own.startswith(ID_PREFIX) else None, fields["warc-type"],
            first or None, fields["warc-target-uri"], length, digest, valid,
            payload if payloads and not revisit else None)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives listed under ``folder`` (``RECORD_COLUMNS``).

    ``payload_bytes`` and ``payload_digest`` describe the full payload, for
    revisits too. Without ``payloads`` the payload column stays NULL. A
    damaged archive fails the job; a wrong digest only clears ``valid``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)

        def records() -> Iterator[tuple]:
            for batch in batches:
                for name in batch.column(0).to_pylist():
                    with store.open_input_stream(f"{root}/archives/{name}", compression=None) as source:
                        for pieces in inflate(source):
                            yield describe_record(*parse_record(pieces), payloads)

        yield from rows_to_batches(records(), RECORD_SCHEMA, lambda r: 300 + len(r[-1] or b""))

    names = spark.read.parquet(f"{folder}/list").select("archive")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return names.repartition(tasks, "archive").mapInArrow(read, RECORD_COLUMNS)
