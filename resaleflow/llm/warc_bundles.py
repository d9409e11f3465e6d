"""WARC archives as seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames, each holding whole WARC
records, and ends with a seek table in a skippable frame, so ordinary tools
decompress it and readers can jump to a frame. The index names, for every
frame, its place in its bundle and the place of each record inside the frame.
A payload that several pages share is stored once; the others refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEEK_TABLE, SEEK_FOOTER = 0x184D2A5E, 0x8F92EAB1
RECORD_ID = "<urn:page:{}>"
INDEX = "bundle string, frame_start long, frame_size long, records array<struct<record_id:bigint,start:bigint,size:bigint>>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def plan_records(pages: DataFrame, least_shared: int = 1000) -> DataFrame:
    """Each page with its payload, the payload's size and SHA-1, and for a
    revisit the page that holds the payload: the largest page id among equal
    payloads of ``least_shared`` bytes or more. A null html is empty. Rows
    without an id are stored as responses without a number."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    shared = rows.filter(F.col("payload_bytes") >= least_shared).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1").drop("n")
    refers_to = F.when(F.col("holder") != F.col("page_id"), F.col("holder"))
    return rows.join(shared, "digest", "left").select("page_id", "url", "payload", "payload_bytes", "digest", refers_to.alias("refers_to"))


def record(page_id: int, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    named = base64.b32encode(bytes.fromhex(digest)).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {RECORD_ID.format('' if page_id is None else page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {RECORD_ID.format(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{named}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """A skippable frame that lists compressed and plain sizes of all frames."""
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    body = entries + struct.pack("<IBI", len(frames), 0, SEEK_FOOTER)
    return struct.pack("<II", SEEK_TABLE, len(body)) + body


def write_bundles(pages: DataFrame, folder: str, frame_bytes: int = 1 << 20) -> DataFrame:
    """Writes a bundle for each partition into ``folder`` and returns the
    index, which is stored beside them.

    ``folder`` is a new folder that all executors share. A retried task writes
    a bundle of its own, and only bundles of the index count. Frames hold
    ``frame_bytes`` of records, or one larger record. An empty table gives an
    empty index.
    """
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        press = zstandard.ZstdCompressor(level=6)
        frames, index, at = [], [], 0
        rows = (r for b in batches for r in b.to_pylist())
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            held, places = bytearray(), []

            def close_frame() -> None:
                nonlocal at, held, places
                packed = press.compress(bytes(held))
                out.write(packed)
                frames.append((len(packed), len(held)))
                index.append({"bundle": name, "frame_start": at, "frame_size": len(packed), "records": places})
                at, held, places = at + len(packed), bytearray(), []

            for r in rows:
                data = record(r["page_id"], r["url"], r["payload"], r["payload_bytes"], r["digest"], r["refers_to"], date)
                places.append({"record_id": r["page_id"], "start": len(held), "size": len(data)})
                held += data
                if len(held) >= frame_bytes:
                    close_frame()
            if places:
                close_frame()
            out.write(seek_table(frames))
        kind = pa.struct([("record_id", pa.int64()), ("start", pa.int64()), ("size", pa.int64())])
        yield pa.RecordBatch.from_pylist(index, pa.schema([("bundle", pa.string()), ("frame_start", pa.int64()), ("frame_size", pa.int64()), ("records", pa.list_(kind))]))

    plan_records(pages).mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def parse_record(data: bytes) -> dict:
    """A record's page, type, reference, payload digest and size, and payload
    (null for a revisit)."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    pages = {name: fields.get(name, "").removeprefix("<urn:page:").removesuffix(">") for name in ("WARC-Record-ID", "WARC-Refers-To")}
    response = fields["WARC-Type"] == "response"
    return {
        "page_id": int(pages["WARC-Record-ID"]) if pages["WARC-Record-ID"] else None,
        "record_type": fields["WARC-Type"],
        "refers_to": int(pages["WARC-Refers-To"]) if pages["WARC-Refers-To"] else None,
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        "payload_bytes": len(payload) if response else int(http.rpartition(b"Content-Length: ")[2]),
        "payload": payload if response else None,
    }


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that the index lists, each frame read on its own. Filter the
    index, or its arrays of records, to read only some."""
    fields = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    if with_payload:
        fields, schema = [*fields, ("payload", pa.binary())], schema + ", payload binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for frame in (f for b in batches for f in b.to_pylist()):
            with store.open_input_file(f"{root}/{frame['bundle']}") as file:
                file.seek(frame["frame_start"])
                data = zstandard.ZstdDecompressor().decompress(file.read(frame["frame_size"]))
            yield pa.RecordBatch.from_pylist([parse_record(data[r["start"] : r["start"] + r["size"]]) for r in frame["records"]], pa.schema(fields))

    return index.mapInArrow(read, schema)
