"""Web archives with a Zstandard dictionary in each file.

One task writes one ``.warc.zst`` file: a skippable frame with a dictionary
built from records of that file, then one frame for each record, so records
can be read alone yet share what pages have in common.  A payload seen before
is archived as a ``revisit`` of the first page that had it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.staging import new_folder, stage

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the frame that holds the dictionary
DICTIONARY_BYTES = 64 * 1024
SAMPLE_BYTES = 4 * 1024 * 1024
LEVEL = 3


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest page_id with the same payload, or null for that page itself.

    Payloads under ``least_bytes`` are never referred to.  A null html counts as empty.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    firsts = (rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return rows.join(firsts, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))


def record(page_id: int, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, but no payload."""
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        head.append(f"WARC-Target-URI: {safe}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the samples' own bytes where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        raw = b"".join(samples)[-DICTIONARY_BYTES:].ljust(8, b"\0")
        return zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _write_file(rows: Iterator[tuple], folder: str, date: str) -> Iterator[tuple[str, int]]:
    """Write all rows to one new file.  Its name is unique to this attempt, so a retry never meets its remains."""
    sample, size = [], 0
    for row in rows:
        sample.append(record(*row, date))
        size += len(sample[-1])
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return
    dictionary = build_dictionary(sample)
    embedded = dictionary.as_bytes()
    dictionary.precompute_compress(level=LEVEL)
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
    store, root = fs.FileSystem.from_uri(folder)
    path, n = f"{root}/{uuid.uuid4().hex}.warc.zst", 0
    with store.open_output_stream(path) as out:
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(embedded)) + embedded)
        for data in chain(sample, (record(*row, date) for row in rows)):
            out.write(compressor.compress(data))
            n += 1
    yield path.rsplit("/", 1)[1], n


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Archive (page_id, url, html, refers_to) rows in ``folder``; returns the files and their record counts.

    ``folder`` is any location that all executors reach.  Only files named in
    the result belong to the archive.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(v.as_py() for v in row) for batch in batches for row in zip(*batch.columns))
        for name, n in _write_file(rows, folder, date):
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n], pa.int64())], names=["file", "records"])

    rows = pages.select("page_id", "url", "html", "refers_to")
    return stage(rows.mapInArrow(write, "file string, records long"), "archive-index")


def read_file(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open ``.warc.zst`` file, one at a time."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(source.read(size))
    with zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True) as stream:
        buffer = b""
        while True:
            while (end := buffer.find(b"\r\n\r\n")) < 0:
                more = stream.read(1 << 16)
                if not more:
                    return
                buffer += more
            lines = buffer[:end].decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines[1:])
            start, length = end + 4, int(headers["Content-Length"])
            parts, have = [buffer], len(buffer)
            while have < start + length + 4:
                parts.append(stream.read(1 << 20))
                if not parts[-1]:
                    raise ValueError("the archive ends within a record")
                have += len(parts[-1])
            buffer = b"".join(parts)
            yield headers, buffer[start:start + length]
            buffer = buffer[start + length + 4:]


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Every archived record: page_id, url, html (null for revisits), payload size and digest, type, refers_to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (x.as_py() for batch in batches for x in batch.column("file")):
            rows, size = [], 0
            with store.open_input_stream(f"{root}/{name}") as source:
                for headers, block in read_file(source):
                    rows.append(_row(headers, block))
                    size += len(block)
                    if size > SAMPLE_BYTES or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    n = max(1, files.count())
    return files.select("file").repartition(n).mapInArrow(
        read, "page_id long, url string, html string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long")


SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def _page(urn: str | None) -> int | None:
    return None if urn is None else int(urn.strip("<>").rsplit(":", 1)[1])


def _row(headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    whole = headers["WARC-Type"] == "response"
    return {
        "page_id": _page(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
        "html": payload.decode() if whole else None,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": headers["WARC-Type"], "refers_to": _page(headers.get("WARC-Refers-To")),
    }


def archive(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write all ``pages`` (page_id, url, html) as archives and read them back.

    Null html is an empty payload and a null url leaves its header out.
    Repeated rows are archived each time.  An empty table writes no file.
    """
    folder = folder or new_folder(pages.sparkSession, "archives")
    return read_archives(write_archives(with_first_copies(pages, least_bytes), folder), folder)
