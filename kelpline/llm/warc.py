"""WARC archives of web pages: one gzip member per record, written and read in parallel.

Of pages with equal payloads of at least ``least_shared`` bytes, the one with the largest
number is stored; the others become ``revisit`` records that refer to it. Smaller payloads are
stored each time. The files are ordinary ``.warc.gz`` archives under another ending.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.llm.store import new_folder
from kelpline.sources.tables import read_table

RECORDS_PER_FILE = 2_000
_WIDE = 2**64
_FIRST_READ = 1 << 16

PAGE_SCHEMA = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
)


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id % _WIDE)}>"


def _page_id(record_id: str) -> int:
    number = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    return number - _WIDE if number >= _WIDE // 2 else number


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, digest: str, size: int, date: str) -> bytes:
    """One WARC record; a revisit has ``refers_to`` and keeps no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = http if refers_to is not None else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url) if url else f"urn:page:{page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: {digest}", f"WARC-Block-Digest: {_digest(block)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def with_originals(pages: DataFrame, least_shared: int = 1000) -> DataFrame:
    """``page_id, url, payload, digest, refers_to`` of every page; a null html is empty."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    shared = (
        pages.where(F.octet_length("payload") >= least_shared)
        .groupBy(F.sha1("payload").alias("digest")).agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    return pages.withColumn("digest", F.sha1("payload")).join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to"))


def write_warc(pages: DataFrame, path: str, least_shared: int = 1000, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write pages (``page_id, url, html``) as compressed archives in the new folder ``path``.

    Pages without a number are refused, since records are named by it. Rows repeated whole give
    repeated records. The compressed records go through Spark's text writer, which commits
    files whole. It ends every record with a zero byte: the last byte of a gzip member below
    16 MB is that zero, and after a larger one it is the padding that readers skip.
    """
    def records(parts):
        for part in parts:
            out = []
            for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in part.columns)):
                if page_id is None:
                    raise ValueError("a page without page_id can't be archived")
                named = "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
                packer = zlib.compressobj(5, zlib.DEFLATED, 31)
                member = packer.compress(record(page_id, url, payload, refers_to, named, len(payload), date)) + packer.flush()
                out.append(member.removesuffix(b"\0"))
            yield pa.record_batch({"value": pa.array(out, pa.binary())})

    packed = with_originals(pages, least_shared).mapInArrow(records, "value binary")
    (packed.select(F.col("value").cast("string").alias("value")).write.option("encoding", "ISO-8859-1").option("lineSep", "\0")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


class _Members:
    """Uncompressed bytes of an archive in order, across its gzip members."""

    def __init__(self, data: bytes):
        self.data, self.at, self.held = memoryview(data), 0, b""
        self.member = None

    def _more(self) -> bool:
        if self.member is None:
            while self.at < len(self.data) and self.data[self.at] == 0:
                self.at += 1
            if self.at == len(self.data):
                return False
            self.member = zlib.decompressobj(31)
        piece = self.data[self.at : self.at + _FIRST_READ]
        if not len(piece):
            raise ValueError("the archive ends within a gzip member")
        self.held += self.member.decompress(piece)
        self.at += len(piece) - len(self.member.unused_data)
        if self.member.eof:
            self.member = None
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Bytes up to ``mark``, which is passed over; None at the end of the archive."""
        while (found := self.held.find(mark)) < 0:
            if not self._more():
                if self.held:
                    raise ValueError("the archive ends within a record")
                return None
        out, self.held = self.held[:found], self.held[found + len(mark) :]
        return out

    def take(self, n: int) -> bytes:
        parts, size = [self.held], len(self.held)
        while size < n:
            self.held = b""
            if not self._more():
                raise ValueError("the archive ends within a record")
            parts.append(self.held)
            size += len(self.held)
        whole = b"".join(parts)
        self.held = whole[n:]
        return whole[:n]


def _check(digest: str | None, data: bytes, record: str) -> None:
    """Compare ``data`` with a digest, if there is one and it is SHA-1, in base 32 or hexadecimal."""
    if digest and digest.lower().startswith("sha1:"):
        named, found = digest[5:], hashlib.sha1(data)
        if named.lower() != found.hexdigest() and named.upper() != base64.b32encode(found.digest()).decode():
            raise ValueError(f"wrong digest in record {record}")


def read_records(data: bytes):
    """Header fields, by lower-case name, and block of each record of one archive.

    Digests are verified where a record has them.
    """
    members = _Members(data)
    while (head := members.until(b"\r\n\r\n")) is not None:
        version, *lines = head.decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record: {version[:40]!r}")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        block = members.take(int(fields["content-length"]))
        if members.take(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than its Content-Length")
        _check(fields.get("warc-block-digest"), block, fields["warc-record-id"])
        yield fields, block


def _payload(fields: dict[str, str], block: bytes) -> tuple[int | None, bytes]:
    """Length and bytes of a record's payload: what follows the HTTP header, if there is one.

    A revisit has no payload; its length is what the HTTP header says, or unknown.
    """
    if not fields.get("content-type", "").startswith("application/http"):
        return len(block), block
    http, _, payload = block.partition(b"\r\n\r\n")
    header = {name.strip().lower(): value.strip() for name, _, value in (line.partition(b":") for line in http.split(b"\r\n")[1:])}
    if fields["warc-type"] == "revisit":
        return int(header[b"content-length"]) if header.get(b"content-length", b"").isdigit() else None, b""
    if b"transfer-encoding" not in header:  # archives differ in whether the digest covers the encoding
        _check(fields.get("warc-payload-digest"), payload, fields["warc-record-id"])
    return len(payload), payload


def _read(spark: SparkSession, path: str, describe, schema: pa.Schema) -> DataFrame:
    def run(parts):
        for part in parts:
            for content in part.column("content"):
                rows = [row for fields, block in read_records(content.as_buffer()) if (row := describe(fields, block)) is not None]
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, ", ".join(f"{f.name} {kinds[f.type]}" for f in schema))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC archives in ``path``, of any type and origin.

    Columns are ``record_id, record_type, target_uri, date, content_type, refers_to, payload_bytes``
    and ``payload``; what a record doesn't say is null. An archive is read in one task.
    """
    schema = pa.schema([(c, pa.string()) for c in ("record_id", "record_type", "target_uri", "date", "content_type", "refers_to")] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
    names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-date", "content-type", "warc-refers-to")

    def describe(fields: dict[str, str], block: bytes) -> dict:
        size, payload = _payload(fields, block)
        return dict(zip(schema.names, (*map(fields.get, names), size, payload)))

    return _read(spark, path, describe, schema)


def read_warc(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Pages of archives that ``write_warc`` made; ``payload`` is null for revisits."""
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in (PAGE_SCHEMA + ", payload binary" * with_payload).split(", "))])

    def describe(fields: dict[str, str], block: bytes) -> dict:
        size, payload = _payload(fields, block)
        kind, refers = fields["warc-type"], fields.get("warc-refers-to")
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        row = (_page_id(fields["warc-record-id"]), fields["warc-target-uri"], size, digest, kind, refers and _page_id(refers), payload if kind == "response" else None)
        return dict(zip(schema.names, row))

    return _read(spark, path, describe, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report each as read back from the archives."""
    path = new_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), path)
    return read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
