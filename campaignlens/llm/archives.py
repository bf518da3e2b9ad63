"""Web archives: WARC records packed in ZIP files, read back by byte ranges.

Each archive is a ZIP file whose members are stored, not compressed: one holds
WARC records, each a gzip member of its own, the other an index with the place
and length of every record. A reader finds the members through the ZIP central
directory (also in its ZIP64 form) and then reads single records from where they
lie, without unpacking or downloading the archive.
"""

from __future__ import annotations

import gzip
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.columns import pack
from campaignlens.sources.tables import fresh_path, materialize_table

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
Batches = Iterator[pa.RecordBatch]

RECORD_SCHEMA = ("archive string, record_id string, url string, record_type string, refers_to string, "
                 "digest string, payload_bytes long, payload binary")


@dataclass
class Member:
    """A stored member of a ZIP file: the place and the number of its bytes."""

    offset: int
    size: int


def zip_members(file: pa.NativeFile) -> dict[str, Member]:
    """Locate the stored members of a ZIP or ZIP64 file from its central directory.

    Only the directory and each member's local header are read. Compressed
    members raise an error, as their bytes cannot be addressed.
    """
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 22)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    length, at = struct.unpack_from("<II", tail, end + 12)
    locator = file.read_at(20, tail_at + end - 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        record = file.read_at(56, struct.unpack_from("<Q", locator, 8)[0])
        if record[:4] != b"PK\x06\x06":
            raise ValueError("damaged ZIP64 end of central directory")
        length, at = struct.unpack_from("<QQ", record, 40)
    directory, place, members = file.read_at(length, at), 0, {}
    while place < len(directory):
        if directory[place:place + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP central directory")
        method = struct.unpack_from("<H", directory, place + 10)[0]
        packed, full = struct.unpack_from("<II", directory, place + 20)
        name_len, extra_len, comment_len = struct.unpack_from("<HHH", directory, place + 28)
        header = struct.unpack_from("<I", directory, place + 42)[0]
        name = directory[place + 46:place + 46 + name_len].decode()
        extra = directory[place + 46 + name_len:place + 46 + name_len + extra_len]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # the fields that are full of ones elsewhere, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method != 0:
            raise ValueError(f"member {name} is compressed; only stored members can be read by range")
        local = file.read_at(30, header)
        members[name] = Member(header + 30 + sum(struct.unpack_from("<HH", local, 26)), full)
        place += 46 + name_len + extra_len + comment_len
    return members


def _record(fields: dict[str, str], payload: bytes) -> bytes:
    """One WARC record with an HTTP response, gzipped."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    fields = fields | {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(http))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + http + b"\r\n\r\n", 1, mtime=0)


def _parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """The fields and the HTTP payload of a gzipped WARC record."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _writer(folder: str, date: str, archive_bytes: int) -> Callable[[Batches], Batches]:
    """Write a partition's rows to archives of about ``archive_bytes``; yields one row an archive.

    Every attempt writes files of its own name, so a repeated task never touches
    another's; only archives that the stored list names are ever read.
    """
    def run(batches: Batches) -> Batches:
        store, base = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            name, index = f"{uuid.uuid4().hex}.zip", io.StringIO()
            with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w") as pack_:
                with pack_.open(RECORDS, "w", force_zip64=True) as member:
                    at = count = 0
                    while row is not None and at < archive_bytes:
                        payload = (row["payload"] or "").encode()
                        fields = {"WARC-Type": row["type"], "WARC-Record-ID": f"<urn:page:{row['record_id']}>",
                                  "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{row['digest']}",
                                  "X-Payload-Length": str(len(payload))}
                        if row["url"] is not None:
                            fields["WARC-Target-URI"] = json.dumps(row["url"])[1:-1]
                        if row["type"] == "revisit":
                            fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{row['refers_to']}>"}
                            payload = b""
                        record = _record(fields, payload)
                        member.write(record)
                        index.write(json.dumps({"url": row["url"], "offset": at, "length": len(record)}) + "\n")
                        at, count, row = at + len(record), count + 1, next(rows, None)
                pack_.writestr(INDEX, index.getvalue())
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([count], pa.int64())})
    return run


def write_archives(pages: DataFrame, record_id: Column, url: Column, payload: Column, folder: str,
                   date: str = "2026-07-01T00:00:00Z", revisit_from: int = 1000,
                   archive_bytes: int = 256 << 20) -> DataFrame:
    """Write one WARC record per row to ZIP archives in ``folder``; returns their names and record counts.

    Of rows with equal payloads of at least ``revisit_from`` bytes, the one with
    the largest ``record_id`` is stored as a response and the others as revisits
    that refer to it. A null payload is empty; a null id ranks lowest. Among rows
    equal in id and payload one is the response. ``folder`` must be reachable
    from all executors.
    """
    rows = (pack(pages, id=record_id, url=url, payload=F.coalesce(payload, F.lit(""))).drop("row")
            .withColumn("digest", F.sha1(F.col("payload").cast("binary")))
            .withColumn("place", F.monotonically_increasing_id()))
    same = (rows.filter(F.octet_length("payload") >= revisit_from).groupBy(F.col("digest").alias("same"))
            .agg(F.max(F.struct("id", "place")).alias("kept"), F.count("*").alias("n")).filter("n > 1"))
    revisits = F.coalesce((F.col("digest") == F.col("same")) & (F.col("place") != F.col("kept.place")), F.lit(False))
    name = lambda c: F.coalesce(c.cast("string"), F.lit("none"))
    typed = rows.join(same, F.expr("digest = same and octet_length(payload) >= " + str(revisit_from)), "left").select(
        name(F.col("id")).alias("record_id"), "url", "payload", "digest",
        F.when(revisits, "revisit").otherwise("response").alias("type"), name(F.col("kept.id")).alias("refers_to"))
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    written = typed.mapInArrow(_writer(folder, date, archive_bytes), "archive string, records long")
    return materialize_table(written, f"{folder}/list")


def _reader(folder: str) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        store, base = fs.FileSystem.from_uri(folder)
        for name in (x for batch in batches for x in batch.column(0).to_pylist()):
            with store.open_input_file(f"{base}/{name}") as file:
                members = zip_members(file)
                index, start = members[INDEX], members[RECORDS].offset
                rows, held = [], 0
                for line in file.read_at(index.size, index.offset).splitlines():
                    entry = json.loads(line)
                    fields, payload = _parse(file.read_at(entry["length"], start + entry["offset"]))
                    plain = lambda key: fields[key][len("<urn:page:"):-1] if key in fields else None
                    rows.append({"archive": name, "record_id": plain("WARC-Record-ID"), "url": entry["url"],
                                 "record_type": fields["WARC-Type"], "refers_to": plain("WARC-Refers-To"),
                                 "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 "payload_bytes": int(fields["X-Payload-Length"]),
                                 "payload": payload if fields["WARC-Type"] == "response" else None})
                    held += len(payload)
                    if held >= BATCH_BYTES:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)
    return run


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names], names)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the listed archives: one row each, with the payload of responses.

    Revisits have no payload of their own; their digest and length are those of
    the page they stand for.
    """
    return archives.select("archive").repartition("archive").mapInArrow(_reader(folder), RECORD_SCHEMA)


def archive_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every crawled page, then list what the archives hold."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    folder = fresh_path(spark, "archives")
    archives = write_archives(pages, F.col("page_id"), F.col("url"), F.col("html"), folder)
    stored = F.col("record_type") == "response"
    number = lambda c: F.expr(f"try_cast({c} as bigint)")
    return read_archives(archives, folder).select(
        number("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("digest")).alias("payload_digest"), "record_type",
        number("refers_to").alias("refers_to"), "url", "archive")
