"""Web archives in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each with whole WARC
records, and a last frame that any Zstandard reader skips: the seek table with
the sizes of all frames. So a reader can start at any frame, many tasks can
share a bundle, and an index entry (bundle, frame, offset in the frame) leads
straight to one record.

Pages with equal payloads are stored once, as a response record; the others
become revisit records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actionlog.session import checkpointed

#: The seekable format: a skippable frame that ends in the number of frames, a descriptor byte and this number.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id bigint, bundle string, frame int, offset bigint, length bigint"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint"
FULL_RECORD = f"{RECORD}, payload binary"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response record; or, if another page is the original, a revisit record with the HTTP head alone.

    The target URI escapes what no URI may hold and leaves escapes as they are.
    Where it differs from the page's URL, a field of our own has that.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}", "Content-Type: application/http; msgtype=response"]
    if page_id is not None:
        head.append(f"WARC-Record-ID: {_urn(page_id)}")
    if url is not None:
        uri = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
        head.append(f"WARC-Target-URI: {uri}")
        if uri != url:
            head.append(f"Page-URL: {quote(url, safe='')}")
    if original is not None:
        head += [f"WARC-Refers-To: {_urn(original)}", f"WARC-Profile: {_SAME_PAYLOAD}"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse_record(data: bytes, at: int) -> tuple[dict, bytes, int]:
    """(fields of RECORD, payload, end) of the record that begins at a byte of data; a revisit has no payload."""
    stop = data.index(b"\r\n\r\n", at)
    head = dict(x.split(": ", 1) for x in data[at:stop].decode().split("\r\n")[1:])
    end = stop + 4 + int(head["Content-Length"])
    body = data.index(b"\r\n\r\n", stop + 4)
    http = dict(x.split(": ", 1) for x in data[stop + 4 : body].decode().split("\r\n")[1:])
    url = unquote(head["Page-URL"]) if "Page-URL" in head else head.get("WARC-Target-URI")
    number = lambda name: int(head[name][len("<urn:page:") : -1]) if name in head else None
    fields = {
        "page_id": number("WARC-Record-ID"), "url": url, "record_type": head["WARC-Type"], "refers_to": number("WARC-Refers-To"),
        "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": int(http["Content-Length"]),
    }
    payload = data[body + 4 : end]
    if head["WARC-Type"] == "response" and (len(payload), sha1_base32(payload)) != (fields["payload_bytes"], fields["payload_digest"]):
        raise ValueError(f"record {fields['page_id']} doesn't hold the payload that its head states")
    return fields, payload, end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame for frames of (compressed, original) sizes."""
    entries = b"".join(struct.pack("<II", *x) for x in frames)
    return struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, _SEEKABLE)


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """(offset, compressed size) of each frame of a bundle."""
    end = file.size()
    file.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable bundle")
    file.seek(end - 9 - 8 * count)
    sizes = [x[0] for x in struct.iter_unpack("<II", file.read(8 * count))]
    return list(zip(np.cumsum([0, *sizes]).tolist(), sizes, strict=False))


def write_bundles(pages: DataFrame, folder: str, frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 28) -> DataFrame:
    """Writes a record for each row of (page_id, url, html) to bundles in folder; returns their INDEX.

    A null html is an empty payload. Of pages with equal payloads, empty ones
    included, the one with the largest id is the response and the others
    revisit it; rows with that same id are responses too, and so is every page
    without an id if no copy has one. folder is a path or URI that all executors can write.
    A task that is run again writes a new file, and the index names only files
    of tasks that ended well.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = pages.select("page_id", F.unhex(F.sha1(payload)).alias("digest"), F.length(payload).alias("size"))
    originals = digests.groupBy("digest", "size").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    revisits = digests.join(originals, ["digest", "size"]).where("original is not null and not (page_id <=> original)").select(F.col("page_id").alias("_page_id"), "digest", "original").distinct()
    same = F.col("page_id").eqNullSafe(F.col("_page_id")) & (F.unhex(F.sha1(payload)) == F.col("digest"))
    records = pages.select("page_id", "url", "html").join(revisits.hint("shuffle_hash"), same, "left").select("page_id", "url", "html", "original")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        packer = zstandard.ZstdCompressor(level=3)
        file = None

        def close(held: bytearray) -> None:
            add(held)
            file.write(seek_table(frames))
            file.close()

        def add(held: bytearray) -> None:
            if held:
                packed = packer.compress(bytes(held))
                file.write(packed)
                frames.append((len(packed), len(held)))
                held.clear()

        held = bytearray()
        for batch in batches:
            index = []
            for page_id, url, html, original in zip(*[x.to_pylist() for x in batch.columns], strict=True):
                if file is None:
                    name, frames, written = f"{uuid.uuid4().hex}.warc.zst", [], 0
                    system.create_dir(root, recursive=True)
                    file = system.open_output_stream(f"{root}/{name}", compression=None)
                record = warc_record(page_id, url, (html or "").encode(), original, date)
                if held and len(held) + len(record) > frame_bytes:
                    add(held)
                index.append({"page_id": page_id, "bundle": f"{folder}/{name}", "frame": len(frames), "offset": len(held), "length": len(record)})
                held += record
                written += len(record)
                if written > bundle_bytes:
                    close(held)
                    file = None
            yield pa.RecordBatch.from_pylist(index, _arrow_schema(INDEX))
        if file is not None:
            close(held)

    return checkpointed(records.mapInArrow(write, INDEX))


def read_bundles(bundles: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the bundles named in the column bundle, as RECORD and, if wanted, the payload."""
    columns = FULL_RECORD if payloads else RECORD

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in batch.column(0).to_pylist():
                system, path = fs.FileSystem.from_uri(bundle)
                with system.open_input_file(path) as file:
                    table = read_seek_table(file)
                yield pa.RecordBatch.from_arrays([pa.array([bundle] * len(table), pa.string()), pa.array([x[0] for x in table], pa.int64()), pa.array([x[1] for x in table], pa.int64())], names=["bundle", "at", "size"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, at, size in zip(*[x.to_pylist() for x in batch.columns], strict=True):
                data, rows, place = _frame(bundle, at, size), [], 0
                while place < len(data):
                    fields, payload, place = parse_record(data, place)
                    rows.append(fields | ({"payload": payload} if payloads else {}))
                yield pa.RecordBatch.from_pylist(rows, _arrow_schema(columns))

    listed = bundles.select("bundle").distinct().mapInArrow(frames, "bundle string, at bigint, size bigint")
    return listed.repartition("bundle", "at").mapInArrow(records, columns)


def fetch_records(index: DataFrame) -> DataFrame:
    """The records that rows of an INDEX point to, payload included; each frame is unpacked once a run of rows."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, data = None, b""
        for batch in batches:
            rows = []
            for bundle, frame, offset in zip(*[x.to_pylist() for x in batch.columns], strict=True):
                if (bundle, frame) != last:
                    system, path = fs.FileSystem.from_uri(bundle)
                    with system.open_input_file(path) as file:
                        at, size = read_seek_table(file)[frame]
                    last, data = (bundle, frame), _frame(bundle, at, size)
                fields, payload, _ = parse_record(data, offset)
                rows.append(fields | {"payload": payload})
            yield pa.RecordBatch.from_pylist(rows, _arrow_schema(FULL_RECORD))

    near = index.select("bundle", "frame", "offset").repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
    return near.mapInArrow(fetch, FULL_RECORD)


def _frame(bundle: str, at: int, size: int) -> bytes:
    system, path = fs.FileSystem.from_uri(bundle)
    with system.open_input_file(path) as file:
        file.seek(at)
        return zstandard.ZstdDecompressor().decompress(file.read(size))


def _arrow_schema(columns: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in columns.split(","))])
