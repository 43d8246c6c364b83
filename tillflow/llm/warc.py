"""WARC archives: write whole-file gzip streams, normalise them, read by offset.

An archive compressed as one gzip stream can only be read from its start. The
normaliser inflates such a file once, as a stream, writes each record as a gzip
member of its own and lists every record's offset in a sidecar index
(``.index``, tab-separated: offset, compressed length, record id). A reader then
opens any record alone.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import create_file, new_folder, open_file, stored

DIGEST = "sha1:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, payload binary"
)


def page_uri(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def page_of(uri: str) -> int | None:
    number = uri.strip("<>").removeprefix("urn:page:")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None,
           is_revisit: bool) -> bytes:
    """One WARC/1.1 record; a revisit has the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if is_revisit else payload)
    target = "".join((url or "").split())
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if is_revisit else 'response'}",
        f"WARC-Record-ID: <{page_uri(page_id)}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: {DIGEST}{digest}",
        *([f"WARC-Refers-To: <{page_uri(first)}>", f"WARC-Profile: {PROFILE}"] * is_revisit),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_headers(stream: BinaryIO) -> dict[str, str]:
    """Header fields up to the blank line, by lower-case name; the first line under ''."""
    fields = {"": stream.readline().decode().strip()}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


class Inflated(io.RawIOBase):
    """The content of a gzip file of any number of members, read as a stream.

    A file that ends within a member raises ``EOFError``.
    """

    def __init__(self, source: BinaryIO, portion: int = 1 << 18):
        self.source, self.portion = source, portion
        self.inflate, self.waiting, self.is_inside = zlib.decompressobj(31), b"", False

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            given = self.waiting or self.source.read(self.portion)
            if not given and self.is_inside:
                raise EOFError("the gzip stream ends early")
            if not given:
                return 0
            if self.inflate.eof:
                self.inflate = zlib.decompressobj(31)
            content = self.inflate.decompress(given, len(buffer))
            self.waiting = self.inflate.unconsumed_tail or self.inflate.unused_data
            self.is_inside = not self.inflate.eof
            if content:
                buffer[: len(content)] = content
                return len(content)


def records(stream: BinaryIO) -> Iterator[tuple[str, bytes]]:
    """(record id, record with its closing blank lines) for each record of an open stream.

    A record shorter than its Content-Length raises ``EOFError``.
    """
    while first := stream.readline():
        if not first.strip():
            continue
        head = [first]
        while (line := stream.readline()).strip():
            head.append(line)
        fields = parse_headers(io.BytesIO(b"".join([*head, line])))
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise EOFError(f"record {fields['warc-record-id']} has {len(block)} of {size} bytes")
        yield fields["warc-record-id"], b"".join([*head, line, block, b"\r\n\r\n"])


def deflate(content: bytes, level: int = 6) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(content) + packer.flush()


def write_archives(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write a record for each page (page_id, url, html) and return the archives' paths.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id is a response and the others revisit it. Archives are whole-file
    gzip streams. A null html is an empty payload; a null id counts as smallest.
    """
    folder = new_folder(pages.sparkSession, "warc")
    # The digest is cheap, so it is taken twice rather than shuffling the payloads for it.
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(payload).alias("sha"))
    shared = (
        rows.filter(F.octet_length(payload) >= least_bytes)
        .groupBy("sha")
        .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, sink = f"{folder}/{uuid.uuid4().hex}.warc.gz", None
        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
        for batch in batches:
            for page_id, url, html, first in zip(*(c.to_pylist() for c in batch.columns)):
                sink = sink or create_file(path)
                content = (html or "").encode()
                digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
                is_revisit = first is not None and first != page_id
                made = record(page_id, url, content, digest, first, is_revisit)
                sink.write(packer.compress(made))
        if sink is not None:
            sink.write(packer.flush())
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    linked = rows.join(shared, "sha", "left").select("page_id", "url", "html", "first")
    return stored(linked.mapInArrow(write, "path string"), "archives")


def normalise(archives: DataFrame) -> DataFrame:
    """Rewrite archives (path) of any gzip layout with one member for each record.

    Returns the new archives' paths; each has its offset index beside it.
    """
    folder = new_folder(archives.sparkSession, "warc-members")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                stream = io.BufferedReader(Inflated(open_file(source)), 1 << 18)
                with create_file(path) as members, create_file(f"{path}.index") as index:
                    for record_id, content in records(stream):
                        member = deflate(content)
                        members.write(member)
                        index.write(f"{offset}\t{len(member)}\t{record_id}\n".encode())
                        offset += len(member)
                yield pa.RecordBatch.from_pydict({"path": [path]})

    spread = archives.repartition(max(1, archives.count()), "path")
    return stored(spread.mapInArrow(rewrite, "path string"), "normalised")


def read_record(archive: BinaryIO, offset: int, length: int) -> dict:
    """One record of a normalised archive, by its place in the index."""
    archive.seek(offset)
    stream = io.BytesIO(zlib.decompress(archive.read(length), 31))
    fields, http = parse_headers(stream), parse_headers(stream)
    is_revisit = fields["warc-type"] == "revisit"
    size = int(http["content-length"])
    return {
        "page_id": page_of(fields["warc-record-id"]),
        "payload_bytes": size,
        "payload_digest": fields["warc-payload-digest"].removeprefix(DIGEST),
        "record_type": fields["warc-type"],
        "refers_to": page_of(fields["warc-refers-to"]) if is_revisit else None,
        "payload": None if is_revisit else stream.read(size),
    }


def read_archives(archives: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every record of normalised archives (path), each opened at its indexed offset."""
    names = columns or [field.split()[0] for field in READ.split(", ")]
    schema = ", ".join(field for field in READ.split(", ") if field.split()[0] in names)
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in schema.split(", ")])

    def batch_of(found: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(found, arrow)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                archive, found, size = open_file(path), [], 0
                for line in io.BytesIO(open_file(f"{path}.index").read()):
                    offset, length, _ = line.split(b"\t")
                    got = read_record(archive, int(offset), int(length))
                    found.append({name: got[name] for name in arrow.names})
                    size += got["payload_bytes"]
                    if size > 4_000_000:
                        yield batch_of(found)
                        found, size = [], 0
                yield batch_of(found)

    spread = archives.repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(read, schema)
