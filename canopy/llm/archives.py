"""Web archives packed in ZIP files, written and read on the cluster.

An archive is a ZIP file that stores, uncompressed, one member of gzipped WARC
records and one index of them.  The reader never unpacks it: it reads the central
directory (ZIP64 fields included), locates the stored members, and fetches the
records that the index names by byte range.

The folder must be one that every executor reaches; files are opened through
``pyarrow.fs``, so local, HDFS, S3 and GCS addresses work.  Each archive gets a new
name, and only archives in the manifest count, so a task that ran twice adds nothing.

Defined results for odd input: a null payload is an empty one; a null address is left
out of the record; very long payloads stay whole; an empty table writes no archive and
reads back as an empty table; extra columns are ignored.  Record keys must be unique.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORDS, INDEX = "archive/data.warc.gz", "indexes/records.jsonl"
ARCHIVE_BYTES = 32_000_000
#: Neighbouring records are fetched together up to this many bytes.
RANGE_BYTES = 4_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = T.StructType([T.StructField("path", T.StringType()), T.StructField("records", T.LongType())])


def open_folder(address: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder address; Hadoop writes local ones as ``file:/x``."""
    if address.startswith("file:/") and not address.startswith("file://"):
        address = address.removeprefix("file:")
    return fs.FileSystem.from_uri(address)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(key: str, address: str | None, payload: bytes, refers_to: str | None, written: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names an equal response."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:record:{key}>", f"WARC-Date: {written}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response"]
    if address is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else "%20" for c in address))
    if refers_to:
        head += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    else:
        block += payload
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def pack(records: list[tuple[str, bytes]], target: io.IOBase) -> None:
    """Write gzipped records and their index as stored members of one ZIP file."""
    at, lines = 0, []
    for key, data in records:
        lines.append(json.dumps({"key": key, "offset": at, "length": len(data)}))
        at += len(data)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as member:
            for _, data in records:
                member.write(data)
        archive.writestr(zipfile.ZipInfo(INDEX), "\n".join(lines))


def write_archives(pages: DataFrame, folder: str, key: str, payload: str, address: str, written: str, least_bytes: int = 0) -> DataFrame:
    """Write one record per row into archives under ``folder``; return their manifest.

    Of the rows whose payloads are equal and have ``least_bytes`` or more, the one with
    the smallest key is stored as a response and the others as revisits of it.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    sums = pages.where(F.octet_length(body) >= least_bytes).select(F.col(key).alias("_key"), F.sha1(body).alias("_sum"))
    copied = sums.groupBy("_sum").agg(F.min("_key").alias("_first"), F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    revisits = sums.join(copied, "_sum").where("_key <> _first").select("_key", "_first")
    rows = pages.select(F.col(key).alias("_key"), F.col(address).cast("string").alias("_address"), body.alias("_body")).join(revisits, "_key", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        records, held = [], 0

        def flush() -> pa.RecordBatch:
            path = f"{root}/{uuid.uuid4().hex}.zip"
            with system.open_output_stream(path) as stream:
                pack(records, stream)
            return pa.RecordBatch.from_pydict({"path": [path], "records": [len(records)]})

        for batch in batches:
            for one, where, data, first in zip(*(batch.column(k).to_pylist() for k in ("_key", "_address", "_body", "_first"))):
                raw = record(str(one), where, data, None if first is None else str(first), written)
                packer = zlib.compressobj(1, wbits=31)
                records.append((str(one), packer.compress(raw) + packer.flush()))
                held += len(records[-1][1])
                if held >= ARCHIVE_BYTES:
                    yield flush()
                    records, held = [], 0
        if records:
            yield flush()

    system, root = open_folder(folder)
    system.create_dir(root, recursive=True)
    manifest = f"{folder}/manifest"
    rows.mapInArrow(run, MANIFEST).write.parquet(manifest)
    return pages.sparkSession.read.schema(MANIFEST).parquet(manifest)


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Directory values with those that did not fit 32 bits taken from the ZIP64 field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if value == 0xFFFFFFFF else value for value in values]
        at += 4 + size
    return values


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each member's bytes lie in a ZIP file: (offset, length).

    Only the directory and the members' short headers are read.
    """
    size = file.size()
    file.seek(max(0, size - 66_000))
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20: end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, plain, names, extras, notes = struct.unpack_from("<IIHHH", directory, at + 20)
        offset = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46: at + 46 + names].decode()
        plain, packed, offset = _wide(directory[at + 46 + names: at + 46 + names + extras], [plain, packed, offset])
        if method:
            raise ValueError(f"{name} is compressed; only stored members can be read by range")
        file.seek(offset + 26)
        own_name, own_extra = struct.unpack("<HH", file.read(4))
        members[name] = offset + 30 + own_name + own_extra, packed
        at += 46 + names + extras + notes
    return members


def read_records(file: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every indexed record, fetched by byte ranges."""
    members = stored_members(file)
    file.seek(members[INDEX][0])
    entries = [json.loads(line) for line in file.read(members[INDEX][1]).splitlines()]
    start, k = members[RECORDS][0], 0
    while k < len(entries):
        first, stop = entries[k]["offset"], k
        while stop < len(entries) and (stop == k or entries[stop]["offset"] + entries[stop]["length"] - first <= RANGE_BYTES):
            stop += 1
        file.seek(start + first)
        held = file.read(entries[stop - 1]["offset"] + entries[stop - 1]["length"] - first)
        for entry in entries[k:stop]:
            at = entry["offset"] - first
            head, _, block = zlib.decompress(held[at: at + entry["length"]], 31).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, block[: int(fields["Content-Length"])]
        k = stop


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in the manifest of ``folder``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, of revisits too;
    ``payload`` is null for revisits.  A payload that does not match its digest fails the read.
    """
    fields = [T.StructField(n, t) for n, t in (
        ("record_key", T.StringType()), ("address", T.StringType()), ("record_type", T.StringType()), ("refers_to", T.StringType()),
        ("payload_bytes", T.LongType()), ("payload_digest", T.StringType()))]
    if with_payload:
        fields.append(T.StructField("payload", T.BinaryType()))

    def describe(head: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        response = head["WARC-Type"] == "response"
        if response and payload_digest(payload) != digest:
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        named = {k: head[k].removeprefix("<urn:record:").removesuffix(">") for k in ("WARC-Record-ID", "WARC-Refers-To") if k in head}
        size = len(payload) if response else int(http.decode().rpartition("Content-Length: ")[2])
        return {"record_key": named["WARC-Record-ID"], "address": head.get("WARC-Target-URI"), "record_type": head["WARC-Type"],
                "refers_to": named.get("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest,
                "payload": payload if response else None}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        names = [f.name for f in fields]
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with system.open_input_file(path) as file:
                    rows, held = [], 0
                    for found in read_records(file):
                        rows.append(describe(*found))
                        held += len(found[1])
                        if held >= 4 * RANGE_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], types.get(n, pa.string())) for n in names], names)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], types.get(n, pa.string())) for n in names], names)

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("path")
    spread = manifest.repartition(max(1, spark.sparkContext.defaultParallelism), "path")
    return spread.mapInArrow(run, T.StructType(fields))
