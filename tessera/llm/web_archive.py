"""Write web pages as WARC archives with an index, and read selected records back by byte ranges.

Each record is a gzip member of its own, so any record can be read alone.  Writing gives an index
with file, offset, length, URL and digest per record.  Reading sorts the wanted records by place,
joins ranges that lie close together into one read and cuts the records out of it.

Tasks reach the archive folder through ``pyarrow.fs``, which takes local paths and the addresses of
common object stores and of HDFS.  The folder must be shared by all executors.  A repeated task
writes a new file; the index names only files of tasks that succeeded.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import new_run_dir

#: Ranges at most this far apart are read together, up to so many bytes at once.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
#: Archived bytes that one task reads back.
TASK_BYTES = 32 << 20

INDEX = T.StructType(
    [
        T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()), T.StructField("digest", T.StringType()),
        T.StructField("file", T.StringType()), T.StructField("offset", T.LongType()), T.StructField("length", T.LongType()),
    ]
)
RECORDS = T.StructType(
    [
        T.StructField("page_id", T.LongType()), T.StructField("payload_bytes", T.LongType()), T.StructField("payload_digest", T.StringType()),
        T.StructField("record_type", T.StringType()), T.StructField("refers_to", T.LongType()), T.StructField("payload", T.BinaryType()),
    ]
)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, date: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record with the response's HTTP header but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}"]
    head += [f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}"] if url else []
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The archive fields, the HTTP fields and the payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder`` and return the stored index.

    The payload is the html in UTF-8, empty for null.  Of pages with equal payloads of at least
    ``revisit_from`` bytes, the one with the largest page_id holds the payload and the others point
    to it.  Repeated rows of that page hold it as well.
    """
    spark, date = pages.sparkSession, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("key", F.when(F.octet_length("payload") >= revisit_from, F.sha1("payload")))
    held = rows.where("key is not null").groupBy("key").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(held.drop("n"), "key", "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder)
        out, at, name = None, 0, f"{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            index: list[tuple] = []
            for page_id, url, body, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to"))):
                digest = _digest(body)
                member = gzip.compress(_record(page_id, url, body, digest, date, refers_to), 3)
                out.write(member)
                index.append((page_id, url, digest, name, at, len(member)))
                at += len(member)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), _types(INDEX))], names=INDEX.names)
        if out is not None:
            out.close()

    index = f"{folder}/index"
    rows.select("page_id", "url", "payload", "refers_to").mapInArrow(run, INDEX).write.parquet(index)
    return spark.read.schema(INDEX).parquet(index)


def _types(schema: T.StructType) -> list[pa.DataType]:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return [kinds[f.dataType.simpleString()] for f in schema]


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that the rows of ``index`` name, in any order.

    The digest of a response is computed from its payload; that of a revisit is the one it states.
    ``payloads=False`` leaves the column ``payload`` null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            wanted = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            first = 0
            while first < len(wanted):
                name, start, size = wanted[first]
                end, last = start + size, first + 1
                while last < len(wanted) and wanted[last][0] == name and 0 <= wanted[last][1] - end <= GAP_BYTES and wanted[last][1] - start < READ_BYTES:
                    end = wanted[last][1] + wanted[last][2]
                    last += 1
                with store.open_input_file(f"{path}/{name}") as source:
                    data = source.read_at(end - start, start)
                out = []
                for _, at, length in wanted[first:last]:
                    fields, http, payload = parse_record(gzip.decompress(data[at - start : at - start + length]))
                    kind, refers_to = fields["WARC-Type"], fields.get("WARC-Refers-To")
                    digest = _digest(payload) if kind == "response" else fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    out.append((_page(fields["WARC-Record-ID"]), int(http["Content-Length"]), digest, kind, _page(refers_to), payload if payloads else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _types(RECORDS))], names=RECORDS.names)
                first = last

    places = index.select("file", "offset", "length")
    # The index is small beside what it points to, so tasks are sized by the archived bytes.
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    return places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(run, RECORDS)


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def archive_table(pages: DataFrame) -> DataFrame:
    """Archive all pages in a new folder and read every record back."""
    folder = new_run_dir(pages.sparkSession, "archive")
    return read_records(write_archives(pages, folder), folder, payloads=False).drop("payload")
