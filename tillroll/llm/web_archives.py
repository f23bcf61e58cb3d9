"""Web pages as WARC records in ZIP-packaged archives, written and read in parallel.

An archive is a ZIP file with two members that are stored, not compressed
again: ``archive/data.warc.gz``, one gzip member for each record, and
``indexes/index.jsonl``, where each record begins and how long it is. A reader
thus needs the directory at the file's end, the index, and then only the byte
ranges of the records it wants.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.storage import stored
from tillroll.session import require_shared_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Signatures and sizes of the ZIP format's records.
END, END_SIZE, LONGEST_COMMENT = b"PK\x05\x06", 22, 0xFFFF
END64, LOCATOR64, LOCATOR64_SIZE = b"PK\x06\x06", b"PK\x06\x07", 20
ENTRY, ENTRY_SIZE, LOCAL_SIZE = b"PK\x01\x02", 46, 30
RANGE_BYTES = 4 << 20
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            *([f"WARC-Target-URI: {quote(url, safe='/:?#[]@!$&()*+,;=%~')}"] if url else []),
            f"WARC-Payload-Digest: sha256:{digest}",
            *([f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"] if refers_to is not None else []),
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _packaged(records: list[bytes], ids: list[int]) -> bytes:
    index, at = [], 0
    for page_id, record in zip(ids, records, strict=True):
        index.append(json.dumps({"page_id": page_id, "offset": at, "length": len(record)}))
        at += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        package.writestr(DATA, b"".join(records))
        package.writestr(INDEX, "\n".join(index))
    return out.getvalue()


def _written(batches: Iterator[pa.RecordBatch], folder: str, size: int, date: str) -> Iterator[pa.RecordBatch]:
    """Write archives of about ``size`` bytes. A repeated task writes new files, and only one task's files are listed."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)

    def save(records: list[bytes], ids: list[int]) -> pa.RecordBatch:
        name = f"pages-{uuid.uuid4().hex}.wacz"
        with system.open_output_stream(f"{root}/{name}") as out:
            out.write(_packaged(records, ids))
        return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    records, ids, held = [], [], 0
    for batch in batches:
        columns = (batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to"))
        for row in zip(*columns, strict=True):
            page_id, url, payload, digest, refers_to = (x.as_py() for x in row)
            records.append(gzip.compress(_record(page_id, url, payload, digest, refers_to, date), 1, mtime=0))
            ids.append(page_id)
            held += len(records[-1])
            if held >= size:
                yield save(records, ids)
                records, ids, held = [], [], 0
    if records:
        yield save(records, ids)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 100, size: int = 32 << 20) -> DataFrame:
    """Write a record for each page, and return the archives' paths.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id keeps the payload, and the others refer to it. A null page is
    written as an empty one; rows without an id are not pages.
    """
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = stored(rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1")
                   .drop("pages"), "repeated-payloads")
    typed = rows.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(typed.mapInArrow(partial(_written, folder=folder, size=size, date=date), "path string"), "archives")


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes begin in a ZIP file, and how many they are."""
    size = file.size()
    tail_at = max(0, size - END_SIZE - LONGEST_COMMENT - LOCATOR64_SIZE)
    tail = file.read_at(size - tail_at, tail_at)
    at = tail.rfind(END)
    while at >= 0 and (at + END_SIZE > len(tail) or at + END_SIZE + struct.unpack_from("<H", tail, at + 20)[0] != len(tail)):
        at = tail.rfind(END, 0, at)  # the same four bytes within a comment
    if at < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, begin = struct.unpack_from("<HII", tail, at + 10)
    if tail[max(0, at - LOCATOR64_SIZE):at].startswith(LOCATOR64):
        place, = struct.unpack_from("<Q", tail, at - LOCATOR64_SIZE + 8)
        record = file.read_at(56, place)
        if not record.startswith(END64):
            raise ValueError("the ZIP64 locator points to no ZIP64 directory")
        count, length, begin = struct.unpack_from("<QQQ", record, 32)
    directory, at, found = file.read_at(length, begin), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != ENTRY:
            raise ValueError("broken central directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + ENTRY_SIZE:at + ENTRY_SIZE + name_size].decode()
        extra = directory[at + ENTRY_SIZE + name_size:at + ENTRY_SIZE + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # the numbers that didn't fit 32 bits, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + length:]
        if method == zipfile.ZIP_STORED:
            local = struct.unpack_from("<HH", file.read_at(4, offset + 26))
            found[name] = (offset + LOCAL_SIZE + sum(local), packed)
        at += ENTRY_SIZE + name_size + extra_size + comment_size
    return found


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring records of each archive, as byte ranges to read at once."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            system, name = fs.FileSystem.from_uri(path)
            with system.open_input_file(name) as file:
                held = members(file)
                if DATA not in held or INDEX not in held:
                    raise ValueError(f"{path} has no stored {DATA} and {INDEX}")
                begin, size = held[INDEX][0], held[INDEX][1]
                index = [json.loads(x) for x in file.read_at(size, begin).splitlines()]
            begin, out = held[DATA][0], []
            for record in index:
                if not out or out[-1][1] + record["length"] > RANGE_BYTES:
                    out.append([begin + record["offset"], 0, []])
                out[-1][1] += record["length"]
                out[-1][2].append(record["length"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(out)), pa.array([x[0] for x in out], pa.int64()),
                 pa.array([x[2] for x in out], pa.list_(pa.int64()))], names=["path", "start", "lengths"])


def _parsed(record: bytes) -> dict[str, object]:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest, refers_to = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields.get("WARC-Refers-To")
    if refers_to is None and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {"page_id": int(fields["WARC-Record-ID"][10:-1]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": refers_to and int(refers_to[10:-1]),
            "payload_digest": digest, "payload_bytes": size, "payload": None if refers_to else payload}


def _read(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            system, name = fs.FileSystem.from_uri(row["path"])
            with system.open_input_file(name) as file:
                data, at, out = file.read_at(sum(row["lengths"]), row["start"]), 0, []
            for length in row["lengths"]:
                out.append(_parsed(zlib.decompress(data[at:at + length], wbits=31)))
                at += length
            yield pa.RecordBatch.from_pylist(out, schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of archives (column ``path``) by byte ranges, without unpacking any.

    A revisit has no payload of its own; its digest and bytes are those of the
    page it refers to. Payloads are checked against their digests.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])
    ranges = archives.mapInArrow(_ranges, "path string, start long, lengths array<long>")
    # A fixed number of tasks: the ranges' rows are small, but what they name is not.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(partial(_read, schema=schema), RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder, and list the records that are read back."""
    folder = f"{require_shared_dir(spark)}/page-archives-{uuid.uuid4().hex}"
    archives = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
