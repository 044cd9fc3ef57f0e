"""Web archives as seekable Zstandard bundles.

Records are written in WARC 1.1 form and grouped into frames that decompress independently. A bundle
is a run of frames and, as its last (skippable) frame, a seek table in the public Zstandard seekable
format, so a reader fetches one frame to get one record. Bundles are rows of a Parquet table, which
any file system Spark can write to may hold; the index maps each record id to its bundle, frame and
place in the frame.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.llm.rows import written

# Magic numbers of the seekable format: the skippable frame that holds the seek table, and its footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

BUNDLES = "data binary, records array<struct<record_id: string, frame: int, place: int, length: int>>"
RECORDS = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def record(record_id: str, url: str | None, kind: str, refers_to: str | None, digest: str, payload: bytes, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers, with the payload's length, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of one record; a response's payload is held against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    kind = fields["WARC-Type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return {
        "record_id": fields["WARC-Record-ID"][1:-1],
        "url": fields.get("WARC-Target-URI"),
        "record_type": kind,
        "refers_to": fields["WARC-Refers-To"][1:-1] if "WARC-Refers-To" in fields else None,
        "payload_digest": digest,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": payload if kind == "response" else None,
    }


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame: compressed and plain size of each frame, then their number."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    body = entries + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def frame_places(bundle: bytes) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, read from the end of the bundle."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    places, at = [], 0
    for packed, _ in struct.iter_unpack("<II", bundle[-9 - 8 * count : -9]):
        places.append((at, packed))
        at += packed
    return places


def read_record(bundle: bytes, frame: int, place: int, length: int) -> dict:
    """One record by its index entry; only its frame is decompressed."""
    at, size = frame_places(bundle)[frame]
    return parse(zstandard.ZstdDecompressor().decompress(bundle[at : at + size])[place : place + length])


def write_bundles(records: DataFrame, date: str, frame_bytes: int = 1 << 18, bundle_bytes: int = 1 << 22) -> DataFrame:
    """Bundles of the records (``record_id, url, record_type, refers_to, payload_digest, payload``) of each task."""

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=3).compress
        done, sizes, index, frame = bytearray(), [], [], bytearray()

        def end_frame() -> None:
            if frame:
                packed = pack(bytes(frame))
                done.extend(packed)
                sizes.append((len(packed), len(frame)))
                frame.clear()

        def end_bundle() -> pd.DataFrame:
            end_frame()
            row = pd.DataFrame({"data": [bytes(done) + seek_table(sizes)], "records": [list(index)]})
            done.clear(), sizes.clear(), index.clear()
            return row

        for batch in batches:
            for row in batch.itertuples(index=False):
                data = record(row.record_id, row.url, row.record_type, row.refers_to, row.payload_digest, bytes(row.payload), date)
                index.append({"record_id": row.record_id, "frame": len(sizes), "place": len(frame), "length": len(data)})
                frame.extend(data)
                if len(frame) >= frame_bytes:
                    end_frame()
                if len(done) >= bundle_bytes:
                    yield end_bundle()
        if index:
            yield end_bundle()

    return records.mapInPandas(bundle, BUNDLES)


def read_bundles(bundles: DataFrame) -> DataFrame:
    """Every record of the bundles, found through the index and the seek tables."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, records in zip(batch["data"], batch["records"], strict=True):
                places = frame_places(data)
                by_frame: dict[int, list] = {}
                for entry in records:
                    by_frame.setdefault(entry["frame"], []).append(entry)
                for number, entries in by_frame.items():
                    at, size = places[number]
                    frame = zstandard.ZstdDecompressor().decompress(data[at : at + size])
                    yield pd.DataFrame([parse(frame[e["place"] : e["place"] + e["length"]]) for e in entries])

    return bundles.select("data", "records").mapInPandas(unpack, RECORDS)


def archive_pages(
    pages: DataFrame,
    date: str = "2025-01-01T00:00:00Z",
    least_bytes: int = 100,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page and return the table of bundles.

    Among pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest id is the
    response and the others revisit it; a repeated row of the smallest id is a response too. A null html is an
    empty payload; pages without an id have the record id ``page:`` and revisit any equal page that has one.
    """
    rows = pages.select(
        F.col(id_column).cast("string").alias("page"),
        F.col(id_column).alias("page_id"),
        F.col(url_column).cast("string").alias("url"),
        F.encode(F.coalesce(F.col(html_column).cast("string"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("payload_digest", F.sha2("payload", 256))
    repeated = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1 and first_id is not null")
        .select("payload_digest", "first_id")
    )
    # Written first, so that both sides of the join are plain shuffles, whose hot digests Spark can split.
    joined = rows.join(written(repeated, "payloads"), "payload_digest", "left")
    revisits = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    records = joined.select(
        F.concat(F.lit("page:"), F.coalesce("page", F.lit(""))).alias("record_id"),
        "url",
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, F.concat(F.lit("page:"), F.col("first_id").cast("string"))).alias("refers_to"),
        "payload_digest",
        "payload",
    )
    return written(write_bundles(records, date), "warc")
