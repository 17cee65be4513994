"""Web archives: pages written as WARC records, and a sequential reader that checks them.

Each record is a gzip member of its own, so a reader can start at any record.
Pages with equal payloads are stored once: the one with the largest id as a
response, the others as revisits that refer to it and hold the HTTP headers
only. Tasks write archives under new names to shared storage; only the names
that Spark commits are read, so a task that ran twice leaves no double.

The reader takes an archive in pieces: it inflates member by member, cuts
records by their content length and compares each block and payload with its
digest. A damaged record raises :class:`DamagedArchive`.

A null page counts as an empty payload. Rows that repeat the largest id of
their payload are all responses. Pages with a null id get an empty record name.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.tables import read
from orderstar.session import stored, work_dir

PIECE = 2**20
ARCHIVE_BYTES = 256 * 2**20
PAGE_NAME = "urn:page:"
END = b"\r\n\r\n"


class DamagedArchive(ValueError):
    """An archive that breaks off, is framed wrongly or holds other bytes than its digests say."""


def digest_text(sha1) -> str:
    """A SHA-1 hash in base 32."""
    return base64.b32encode(sha1.digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a gzip member that holds a WARC record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_NAME}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + digest_text(hashlib.sha1(payload)),
        "WARC-Block-Digest": "sha1:" + digest_text(hashlib.sha1(block)),
        "WARC-Refers-To": None if refers_to is None else f"<{PAGE_NAME}{refers_to}>",
        "WARC-Profile": None if refers_to is None else
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(END) + packer.flush()


class _Member:
    """The inflated bytes of one gzip member, read in pieces of bounded size."""

    def __init__(self, stream: BinaryIO, packed: bytes) -> None:
        self.stream, self.packed = stream, packed
        self.inflater = zlib.decompressobj(31)
        self.ready = b""

    def more(self) -> bool:
        """Inflate the next piece; false at the member's end."""
        while not self.inflater.eof:
            self.packed = self.packed or self.stream.read(PIECE)
            if not self.packed:
                raise DamagedArchive("the archive breaks off within a record")
            try:
                found = self.inflater.decompress(self.packed, PIECE)
            except zlib.error as error:
                raise DamagedArchive(str(error)) from error
            self.packed = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail
            if found:
                self.ready += found
                return True
        return False

    def head(self, most: int | None = None) -> bytes:
        """Up to and including the next empty line."""
        while END not in self.ready:
            if (most is not None and len(self.ready) > most) or not self.more():
                raise DamagedArchive("a record's header has no end")
        found, _, self.ready = self.ready.partition(END)
        return found + END

    def take(self, n: int) -> Iterator[bytes]:
        """The next n bytes, piece by piece."""
        while n:
            if not self.ready and not self.more():
                raise DamagedArchive("a record is shorter than its content length")
            piece, self.ready = self.ready[:n], self.ready[n:]
            n -= len(piece)
            yield piece


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def _page(name: str | None) -> int | None:
    number = (name or "").strip("<>").removeprefix(PAGE_NAME)
    return int(number) if number else None


def records(stream: BinaryIO) -> Iterator[dict]:
    """The records of an archive in order, each checked: what it holds of a page, without the payload itself."""
    packed = stream.read(PIECE)
    while packed:
        member = _Member(stream, packed)
        fields = _fields(member.head())
        block, payload = hashlib.sha1(), hashlib.sha1()
        http = member.head()
        rest = int(fields["content-length"]) - len(http)
        if rest < 0:
            raise DamagedArchive("a record is longer than its content length")
        block.update(http)
        for piece in member.take(rest):
            block.update(piece)
            payload.update(piece)
        if b"".join(member.take(len(END))) != END or member.ready or member.more():
            raise DamagedArchive("a record does not end where its content length says")
        response = fields["warc-type"] == "response"
        said = fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-block-digest"].removeprefix("sha1:") != digest_text(block) or (
                response and said != digest_text(payload)):
            raise DamagedArchive(f"digest of {fields['warc-record-id']} differs")
        yield {
            "page_id": _page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
            "payload_bytes": rest if response else int(_fields(http)["content-length"]), "payload_digest": said,
            "record_type": fields["warc-type"], "refers_to": _page(fields.get("warc-refers-to")),
        }
        packed = member.packed or stream.read(PIECE)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``; returns their paths and record counts."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(pages["html"], F.lit("")).cast("binary")
    rows = pages.select(pages["page_id"].cast("bigint").alias("page_id"), pages["url"].alias("url"),
                        html.alias("payload"), F.sha1(html).alias("digest"))
    shared = stored(
        rows.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "shared-payloads",
    )
    linked = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, done = None, []
        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to")]):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, count = store.open_output_stream(f"{root}/{name}", compression=None), 0
                out.write(record(*row, date))
                count += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    done.append((f"{folder}/{name}", count))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", count))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["path", "records"])

    return stored(linked.mapInArrow(run, "path string, records bigint"), "archive-names")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of archives (path): page_id, url, payload_bytes, payload_digest, record_type, refers_to."""
    schema = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint")
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, at = fs.FileSystem.from_uri(path)
                with store.open_input_stream(at, compression=None) as stream:
                    found: list[dict] = []
                    for one in records(stream):
                        found.append(one)
                        if len(found) == 5000:
                            yield _batch(found, names, types)
                            found = []
                    yield _batch(found, names, types)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, schema)


def _batch(found: list[dict], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], t) for n, t in zip(names, types)], names)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to archives and read back."""
    return read_archives(write_archives(read(spark, sf_dir, "pages"), work_dir(spark, "archives")))
