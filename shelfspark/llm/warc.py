"""Web archives (WARC 1.1) of stored pages, and a normaliser for archives that
were compressed as one gzip stream.

A stream of that kind can only be read from its start. The normaliser inflates
it once, writes every record again as a gzip member of its own, and lists the
members' offsets in a file beside the archive; readers then open any record
alone. Pages with equal payloads are stored once: the others are revisits.
"""

from __future__ import annotations

import json
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.shared_files import read_file, write_file

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Inflated bytes that the normaliser asks for at once.
CHUNK = 1 << 18
#: Records that one task reads back at a time.
READ_RECORDS = 2_000
RESULT = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _page(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(header: str | None) -> int | None:
    number = (header or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit of ``original``
    that keeps only the HTTP header. The URL's white space is escaped."""
    revisit = original is not None
    target = "".join(f"%{ord(c):02X}" if c.isspace() else c for c in url or "") or f"urn:page:{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _page(page_id), "WARC-Date": date, "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{b32encode(sha1(payload).digest()).decode()}",
    } | ({"WARC-Refers-To": _page(original), "WARC-Profile": PROFILE} if revisit else {}) | {
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def header_fields(head: bytes) -> dict[str, str]:
    """The named fields of a header block, without its first line."""
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def inflated(source: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, in pieces."""
    inflate = zlib.decompressobj(31)
    while data := source.read(CHUNK):
        while data:
            yield inflate.decompress(data, CHUNK)
            data = inflate.unconsumed_tail
            if inflate.eof:
                data, inflate = inflate.unused_data, zlib.decompressobj(31)
    yield inflate.flush()


def records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The WARC records of a stream, each with the blank lines after it."""
    held, need = bytearray(), 0
    for piece in pieces:
        held += piece
        while held:
            if not need:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 4 + int(header_fields(bytes(held[:end]))["Content-Length"]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError(f"the archive ends within a record, {len(held)} bytes after its start")


def normalise(folder: str, source: str, target: str) -> list[tuple[int, int]]:
    """Rewrite an archive with a gzip member for each record, and the offsets
    and lengths of the members as JSON in ``<target>.index``."""

    def rewrite(out: BinaryIO) -> list[tuple[int, int]]:
        index, at = [], 0
        with read_file(folder, source) as stream:
            for record in records(inflated(stream)):
                member = zlib.compress(record, 6, 31)
                out.write(member)
                index.append((at, len(member)))
                at += len(member)
        return index

    index = write_file(folder, target, rewrite)
    write_file(folder, f"{target}.index", lambda out: out.write(json.dumps(index).encode()))
    return index


def read_record(member: bytes) -> tuple:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of one
    member. A response's payload is measured and digested again; a revisit's
    values come from its header."""
    head, block = zlib.decompress(member, 31).split(b"\r\n\r\n", 1)
    fields = header_fields(head)
    http, payload = block[:-4].split(b"\r\n\r\n", 1)
    if fields["WARC-Type"] == "revisit":
        size, digest = int(header_fields(http)["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), b32encode(sha1(payload).digest()).decode()
    return _page_id(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], _page_id(fields.get("WARC-Refers-To"))


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> list[str]:
    """Write every page to archives in a shared folder, each one gzip stream,
    and return their names.

    Of pages with equal payloads the smallest id is the response and the
    others revisit it; NULL is an empty payload. Pages without an id revisit a
    page that has one, and are responses where none has. A payload that very
    many pages share is counted before rows move, and its rows can be split.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.encode(html_col, "utf-8"), F.lit(b"")).alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    shared = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    dealt = rows.join(shared, "digest", "left").select("id", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"pages-{TaskContext.get().partitionId():06}.warc.gz"

        def fill(out: BinaryIO) -> int:
            stream, n = zlib.compressobj(1, wbits=31), 0
            for batch in batches:
                for row in range(batch.num_rows):
                    page_id, url, payload, original = (c[row].as_py() for c in batch.columns)
                    out.write(stream.compress(warc_record(page_id, url, payload, original, date)))
                    n += 1
            out.write(stream.flush())
            return n

        n = write_file(folder, f"stream-{name}", fill)
        yield pa.RecordBatch.from_pylist([{"name": name}] if n else [], pa.schema([("name", pa.string())]))

    return sorted(r.name for r in dealt.mapInArrow(write, "name string").collect())  # a name for each partition


def archive_pages(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages in ``folder``, normalise the archives, and read every
    record back: page_id, payload_bytes, payload_digest (SHA-1 in base 32),
    record_type and refers_to. Extra columns of ``pages`` don't matter."""
    spark = pages.sparkSession
    names = write_archives(pages, folder, date)
    if not names:
        return spark.createDataFrame([], RESULT)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x for b in batches for x in b.column(0).to_pylist()):
            index = normalise(folder, f"stream-{name}", name)
            parts = [index[i:i + READ_RECORDS] for i in range(0, len(index), READ_RECORDS)]
            yield pa.RecordBatch.from_pydict({"name": [name] * len(parts), "start": [p[0][0] for p in parts], "sizes": [[n for _, n in p] for p in parts]},
                                             pa.schema([("name", pa.string()), ("start", pa.int64()), ("sizes", pa.list_(pa.int64()))]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for b in batches for x in b.to_pylist()):
            with read_file(folder, part["name"]) as archive:
                archive.seek(part["start"])
                rows = [read_record(archive.read(n)) for n in part["sizes"]]
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                             names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    files = spark.createDataFrame([(n,) for n in names], "name string").repartition(len(names))
    return files.mapInArrow(rewrite, "name string, start long, sizes array<long>").mapInArrow(read, RESULT)
