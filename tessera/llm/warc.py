"""Web archives: pages written as WARC records and read back one after another.

Every record is a gzip member of its own, so that a reader can start at any record and a damaged one
costs no other. The reader goes through an archive from start to end: it decompresses piece by piece,
takes each record's length from its headers, and checks the digest of what it has read. Neither side
holds a whole archive in memory. A payload that stands in several pages is stored once; the others
revisit it.

Archives are opened with ``pyarrow.fs``: local and shared folders, S3, Google Cloud Storage, or HDFS.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import portions
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen

#: An archive that has reached this size is closed and a new one begun.
ARCHIVE_BYTES = 256 << 20
#: Shorter payloads are stored again each time, since a revisit record would save little.
LEAST_SHARED_BYTES = 1000
_PIECE = 1 << 16
_END = b"\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"
#: A payload with many copies is looked up in so many parts.
_PARTS = 64


def _named(headers: list[tuple[str, object]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in headers).encode()


def write_record(out: BinaryIO, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, written_at: str) -> int:
    """Append a page's record to ``out`` and return the bytes written.

    With ``refers_to`` the record only names the page that has the same payload.
    """
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\n" + _named([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]) + b"\r\n"
    body = payload if refers_to is None else b""
    headers: list[tuple[str, object]] = [("WARC-Type", "response" if refers_to is None else "revisit"),
                                         ("WARC-Record-ID", f"<{_ID}{'' if page_id is None else page_id}>"), ("WARC-Date", written_at)]
    if url is not None:
        headers.append(("WARC-Target-URI", quote(url, safe=string.punctuation)))
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<{_ID}{refers_to}>"), ("WARC-Profile", _SAME_PAYLOAD)]
    headers += [("WARC-Payload-Digest", digest), ("Content-Type", "application/http; msgtype=response"),
                ("Content-Length", len(http) + len(body))]
    zipped, size = zlib.compressobj(wbits=31), 0
    for part in (b"WARC/1.1\r\n" + _named(headers) + b"\r\n" + http, body, _END):
        size += out.write(zipped.compress(part))
    return size + out.write(zipped.flush())


class _Member:
    """One gzip member of an archive, decompressed as far as it is read."""

    def __init__(self, archive: BinaryIO, start: bytes):
        self.archive, self.raw, self.ready, self.lines_size = archive, start, b"", 0
        self.unzip = zlib.decompressobj(wbits=31)

    def _more(self) -> bool:
        """Decompress a further piece; False at the end of the member."""
        while not self.unzip.eof:
            raw = self.raw or self.archive.read(_PIECE)
            piece = self.unzip.decompress(raw, _PIECE)
            self.raw = self.unzip.unconsumed_tail
            if piece:
                self.ready += piece
                return True
            if not raw and not self.unzip.eof:
                raise ValueError("the archive ends inside a record")
        return False

    def line(self) -> bytes:
        while b"\r\n" not in self.ready:
            if not self._more():
                raise ValueError("the record ends inside its headers")
        found, self.ready = self.ready.split(b"\r\n", 1)
        self.lines_size += len(found) + 2
        return found

    def headers(self) -> dict[str, str]:
        found = {}
        while line := self.line():
            name, _, value = line.decode().partition(":")
            found[name.lower()] = value.strip()
        return found

    def content(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            if not self.ready and not self._more():
                raise ValueError("the record is shorter than its headers say")
            piece, self.ready = self.ready[:size], self.ready[size:]
            size -= len(piece)
            yield piece

    def close(self) -> bytes:
        """Check that the record ends here and return the bytes read beyond it."""
        while self._more():
            pass
        if self.ready != _END:
            raise ValueError("the record is longer than its headers say")
        return self.unzip.unused_data


def _page(name: str | None) -> int | None:
    number = (name or "").strip("<>").removeprefix(_ID)
    return int(number) if number else None


def read_records(archive: BinaryIO, with_payload: bool = False) -> Iterator[dict[str, object]]:
    """All records of an archive in their order, as dictionaries with the columns of :func:`read_archives`."""
    rest = archive.read(_PIECE)
    while rest:
        member = _Member(archive, rest)
        if member.line() != b"WARC/1.1":
            raise ValueError("no record begins here")
        record = member.headers()
        before = member.lines_size
        member.line()
        http = member.headers()
        is_response, sha1, size, kept = record["warc-type"] == "response", hashlib.sha1(), 0, []
        for piece in member.content(int(record["content-length"]) - (member.lines_size - before)):
            sha1.update(piece)
            size += len(piece)
            if with_payload:
                kept.append(piece)
        digest, length = base64.b32decode(record["warc-payload-digest"].removeprefix("sha1:")).hex(), int(http["content-length"])
        yield {"page_id": _page(record["warc-record-id"]), "url": record.get("warc-target-uri"), "payload_bytes": length,
               "payload_digest": digest, "record_type": record["warc-type"], "refers_to": _page(record.get("warc-refers-to")),
               "intact": (size, sha1.hexdigest()) == (length, digest) if is_response else size == 0,
               "payload": b"".join(kept) if with_payload and is_response else None}
        rest = member.close() or archive.read(_PIECE)


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("intact", pa.bool_()), ("payload", pa.binary())])
_ARCHIVE = pa.schema([("archive", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])


def write_archives(pages: DataFrame, folder: str, *, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id, url, payload`` and ``refers_to``) to WARC files in ``folder``.

    Returns the list of archives (``archive, records, bytes``), which is stored beside them. Only listed
    files count: a task that is run again writes new files, and those of the lost attempt stay unlisted.
    Tasks write apart from each other, each its own archives.
    """
    written_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(f"{folder}/archives")
        files.create_dir(root, recursive=True)
        out, name, records, size, closed = None, "", 0, 0, []
        try:
            for batch in portions(batches, 64):
                for page in batch.to_pylist():
                    if out is None:
                        name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                        out = files.open_output_stream(f"{root}/{name}", compression=None)
                    size += write_record(out, page["page_id"], page["url"], page["payload"] or b"", page["refers_to"], written_at)
                    records += 1
                    if size >= archive_bytes:
                        out.close()
                        out = None
                        closed.append((name, records, size))
        finally:
            if out is not None:
                out.close()
        if out is not None:
            closed.append((name, records, size))
        yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/archives/{n}", "records": r, "bytes": b} for n, r, b in closed], _ARCHIVE)

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("payload").cast("binary"),
                        F.col("refers_to").cast("long"))
    return write_and_reopen(rows.mapInArrow(run, "archive string, records long, bytes long"), f"{folder}/listing")


def read_archives(archives: DataFrame, *, with_payload: bool = False) -> DataFrame:
    """Read every record of the listed archives, one archive per task.

    Returns ``page_id, url, payload_bytes, payload_digest`` (SHA-1 as lower-case hex), ``record_type``,
    ``refers_to``, ``intact`` (whether length and digest of the content are those in the headers) and, if
    asked for, the ``payload`` of responses. Archives that break the record format stop the job.
    """
    fields = [field for field in _RECORD if with_payload or field.name != "payload"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["archive"].to_pylist():
                files, path = fs.FileSystem.from_uri(uri)
                with files.open_input_stream(path, compression=None) as archive:
                    rows: list[dict[str, object]] = []
                    for record in read_records(archive, with_payload):
                        rows.append(record)
                        if len(rows) == (16 if with_payload else 4096):
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, intact boolean"
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(
        run, columns + (", payload binary" if with_payload else ""))


def find_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, digest`` and ``refers_to`` of the pages whose payload is stored with another page.

    Of the pages with equal payloads of ``LEAST_SHARED_BYTES`` or more, the one with the largest id keeps it.
    """
    thin = pages.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).select("page_id", "digest")
    kept = thin.groupBy("digest").agg(F.max("page_id").alias("refers_to"), (
        (F.min("page_id") != F.max("page_id")) | (F.count("page_id") < F.count(F.lit(1)))).alias("shared"))
    # the rows of a payload with very many copies are spread over parts
    kept = kept.where("shared AND refers_to IS NOT NULL").select("digest", "refers_to", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part"))
    spread = thin.distinct().withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(_PARTS)).cast("int"))
    return spread.join(kept, ["digest", "part"]).where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select("page_id", "digest", "refers_to")


def archive_pages(pages: DataFrame, *, payload: str = "html") -> DataFrame:
    """Store all ``pages`` (``page_id``, ``url`` and ``payload``) as web archives; returns their list.

    A NULL payload counts as empty. Rows that repeat the id and payload of the page that keeps it are stored
    in full like that page. No pages give an empty list.
    """
    folder = fresh_dir(pages.sparkSession, "web_archives")
    full = pages.select("page_id", "url", F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    revisits = write_and_reopen(find_revisits(full), f"{folder}/revisits").select(
        F.col("page_id").alias("id"), F.col("digest").alias("same"), "refers_to")
    # dealt by page, archives come out even whatever files the pages came in, and at every size
    rows = full.join(revisits.hint("merge"), F.col("page_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("same")), "left")
    return write_archives(rows, folder)
