"""Web archives (WARC) with Zstandard compression and a shared dictionary.

Each archive starts with a skippable frame that holds the dictionary, followed
by one compressed frame per record. Reading loads the dictionary from that frame
first, then takes one frame per record and checks its headers and lengths.
Archives are written by the tasks that hold the pages, into a folder that all
executors share.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKIPPABLE_FRAME = 0x184D2A5D
#: Payloads shorter than this are stored even if they repeat.
LEAST_SHARED = 100
READ_SIZE = 1 << 20


def _open_for(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it; a plain path is a local or mounted one."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}:{digest}")
    target = "".join((url or "").split())
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:uuid:{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}", f"X-Page-ID: {'' if page_id is None else page_id}",
        *([] if refers_to is None else [f"X-Refers-To-Page-ID: {refers_to}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def decode_record(record: bytes) -> dict:
    """Fields of one record; raises ValueError if headers, lengths or the digest do not agree."""

    def headers(block: bytes) -> dict[str, str]:
        return {k.lower(): v for k, _, v in (line.partition(": ") for line in block.decode().split("\r\n")[1:])}

    head, found, rest = record.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    fields = headers(head)
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record of {len(rest) - 4} bytes, not {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size, digest = int(headers(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
    if fields["warc-type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError("the payload is not what the headers say")
    number = lambda name: int(fields[name]) if fields.get(name) else None
    return {"page_id": number("x-page-id"), "payload_bytes": size, "payload_digest": digest, "record_type": fields["warc-type"], "refers_to": number("x-refers-to-page-id"), "url": fields["warc-target-uri"], "payload": payload}


def read_archive(stream: BinaryIO) -> Iterator[dict]:
    """The records of one archive, one at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != SKIPPABLE_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    data = stream.read(size)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None)
    rest = b""
    while rest or (rest := stream.read(READ_SIZE)):
        frame, parts = reader.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else stream.read(READ_SIZE)
            if frame.eof:
                break
            if not rest:
                raise ValueError("the last frame is cut off")
        yield decode_record(b"".join(parts))


def train_dictionary(pages: DataFrame, samples: int = 500, size: int = 32_768) -> bytes:
    """A dictionary from at most `samples` pages, picked by a hash of their ids; empty if they are too few."""
    picked = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(samples)
    texts = pages.select("page_id", F.substring("html", 1, 20_000).alias("html")).join(F.broadcast(picked), "page_id").limit(samples).select("html")
    found = [(html or "").encode() for (html,) in texts.collect()]
    try:
        return zstandard.train_dictionary(size, found).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few or too uniform samples
        return b""


def write_archives(pages: DataFrame, folder: str, dictionary: bytes = b"", pages_per_file: int = 20_000) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html) below `folder`; return path and n_records of each archive.

    Of the pages with equal payloads of at least LEAST_SHARED bytes, that with the
    smallest page_id is stored and the others refer to it. Rows without page_id
    are stored. A task that runs again writes new files, and only those it
    returns count. The returned table must be stored before it is used twice.
    """
    html = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    shared = html.where((F.octet_length("html") >= LEAST_SHARED) & F.col("page_id").isNotNull())
    first = shared.groupBy(F.col("digest").alias("shared_digest")).agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = html.join(first, html["digest"] == first["shared_digest"], "left")
    rows = rows.withColumn("refers_to", F.when(F.col("first") < F.col("page_id"), F.col("first"))).select("page_id", "url", "html", "digest", "refers_to")

    def written(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _open_for(folder)
        system.create_dir(base, recursive=True)
        writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        stream, name, n = None, "", 0
        for part in parts:
            for page_id, url, text, digest, refers_to in part.itertuples(index=False):
                if stream is None:
                    name = f"{folder}/{uuid.uuid4().hex}.warc.zst"
                    stream = system.open_output_stream(f"{base}/{name.rpartition('/')[2]}", compression=None)
                    stream.write(struct.pack("<II", SKIPPABLE_FRAME, len(dictionary)) + dictionary)
                whole = lambda x: None if pd.isna(x) else int(x)
                stream.write(writer.compress(encode_record(whole(page_id), url, text.encode(), digest, whole(refers_to))))
                n += 1
                if n == pages_per_file:
                    stream.close()
                    yield pd.DataFrame({"path": [name], "n_records": [n]})
                    stream, n = None, 0
        if stream is not None:
            stream.close()
            yield pd.DataFrame({"path": [name], "n_records": [n]})

    return rows.mapInPandas(written, "path string, n_records long")


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """The records of all archives of a table with path and n_records; fails if an archive lacks some.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to, url
    and, if asked for, payload, which is empty for revisits.
    """
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", *["payload"] * payloads]
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string" + ", payload binary" * payloads

    def records(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for path, expected in part.itertuples(index=False):
                system, inside = _open_for(path)
                n, held = 0, []
                with system.open_input_stream(inside, compression=None) as stream:
                    for record in read_archive(stream):
                        n += 1
                        held.append([record[c] for c in columns])
                        if len(held) == 500:
                            yield _frame(held, columns)
                            held = []
                if n != expected:
                    raise ValueError(f"{path} has {n} records, not {expected}")
                yield _frame(held, columns)

    # By number, since the few bytes of this table would else be merged into one task.
    return archives.select("path", "n_records").repartition(max(archives.count(), 1)).mapInPandas(records, schema)


def _frame(rows: list[list], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
