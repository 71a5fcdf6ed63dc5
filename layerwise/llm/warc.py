"""Writing web pages as WARC archives and reading archives in parallel.

Archives are gzip files of one member per record. The reader needs no index:
each task takes a range of bytes, looks for the magic bytes of a gzip member,
checks a candidate by decoding its first bytes, which have to be a WARC
header, and owns the records that start inside its range. From the first
record on, members follow one another.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.llm.common import TaskFile, byte_ranges, file_system, settle
from layerwise.sources import storage
from layerwise.sources.tables import read_source

MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Compressed bytes that one task scans.
RANGE_BYTES = 64 << 20
#: Bytes fetched at once, and bytes handled at once.
_FETCH, _STEP = 1 << 20, 1 << 16


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str, payload: bytes, refers_to: str | None, written: str) -> bytes:
    """One gzip member: a response, or a revisit that leaves the payload out
    and keeps its length and digest."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": written,
        "WARC-Target-URI": "".join(url.splitlines()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    press = zlib.compressobj(6, zlib.DEFLATED, 31)
    return press.compress(head.encode() + block + b"\r\n\r\n") + press.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_revisit_bytes: int = 0) -> None:
    """Write a record per row, one archive per partition.

    Of records with equal payloads of at least ``min_revisit_bytes``, that of
    the largest id is the response and the others revisit it. Null payloads
    are empty, null URLs too; rows of one id that share a payload are all
    responses. Record ids are ``urn:record:<id>``."""
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(url_col, F.lit("")).alias("url"), F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    # only payloads that occur again are looked up; they are written before the join, so that it can split a payload that very many pages share
    kept = settle(
        rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("kept")).where("first < kept").drop("first"),
        "warc",
    )
    refers = F.when((F.col("id") < F.col("kept")) & (F.octet_length("payload") >= min_revisit_bytes), F.concat(F.lit("urn:record:"), F.col("kept").cast("string")))
    records = rows.join(kept, "digest", "left").select(F.concat(F.lit("urn:record:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("record"), "url", "payload", refers.alias("refers_to"))
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = TaskFile(folder, f"part-{TaskContext.get().partitionId():05d}.warc.gz")
        n = 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record", "url", "payload", "refers_to")), strict=True):
                out.write(record(*(x.as_py() for x in row), written))
                n += 1
        out.commit()
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64())], names=["records"])

    records.mapInArrow(write, "records long").agg(F.sum("records")).first()


class _Members:
    """The gzip members of an open file, decoded one by one from any place."""

    def __init__(self, file, size: int):
        self.file, self.size = file, size
        self.at, self.held = 0, b""

    def _read(self, at: int) -> bytes:
        """The next bytes from ``at``, none at the end of the file."""
        ahead = self.at + len(self.held) - at
        if at < self.at or ahead < min(_STEP, self.size - at):
            self.file.seek(at)
            self.at, self.held = at, self.file.read(min(_FETCH, self.size - at))
        return self.held[at - self.at : at - self.at + _STEP]

    def find(self, at: int, stop: int) -> int | None:
        """The first member with a WARC header that starts in [at, stop)."""
        while at < stop:
            data = self._read(at)
            place = data.find(MAGIC)
            while place >= 0 and at + place < stop:
                if self._is_record(at + place):
                    return at + place
                place = data.find(MAGIC, place + 1)
            if at + len(data) >= self.size:
                return None
            at += len(data) - len(MAGIC) + 1
        return None

    def _is_record(self, at: int) -> bool:
        try:
            return zlib.decompressobj(31).decompress(self._read(at)[:4096], 5) == b"WARC/"
        except zlib.error:
            return False

    def decode(self, at: int) -> tuple[bytes, int]:
        """Content of the member at ``at`` and the place after it."""
        press, parts = zlib.decompressobj(31), []
        while not press.eof:
            data = self._read(at)
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(press.decompress(data))
            at += len(data) - len(press.unused_data)
        return b"".join(parts), at


def _parse(content: bytes) -> dict:
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[: int(fields["content-length"])]
    payload, length = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = len(payload)
        if fields["warc-type"] == "revisit":  # the payload is elsewhere; the server's headers still tell its length
            told = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
            length = int(told[0]) if told else None
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if fields["warc-type"] == "response" and digest not in (None, payload_digest(payload)):
        raise ValueError(f"the payload of {bare('warc-record-id')} doesn't match its digest")
    return {"record_id": bare("warc-record-id"), "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"), "refers_to": bare("warc-refers-to"), "payload_bytes": length, "payload_digest": digest, "payload": payload}


_FIELDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_archives(spark: SparkSession, folder: str, payloads: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of all ``*.warc.gz`` files below a folder:
    record_id, record_type, url, refers_to, payload_bytes, payload_digest and,
    if wanted, the payload (empty for revisits).

    A record belongs to the range in which it starts, however long it is. A
    payload that doesn't match its digest, or an archive that ends inside a
    record, fails the read. A range that begins inside an archive stored
    uncompressed within a record would read that archive's records."""
    wanted = _FIELDS if payloads else _FIELDS.remove(_FIELDS.get_field_index("payload"))
    kinds = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                fs, path = file_system(part["path"])
                with fs.open_input_file(path) as file:
                    members = _Members(file, part["size"])
                    at = members.find(part["start"], part["stop"])
                    rows, held = [], 0
                    while at is not None and at < part["stop"]:
                        content, after = members.decode(at)
                        rows.append(_parse(content))
                        held += len(content) if payloads else 256
                        at = after if after >= part["size"] or members._is_record(after) else members.find(after, part["stop"])
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=wanted)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=wanted)

    return byte_ranges(spark, folder, "*.warc.gz", range_bytes).mapInArrow(read, ", ".join(f"{f.name} {kinds[f.type]}" for f in wanted))


def page_archives_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and list what the archives hold: page_id,
    payload_bytes, payload_digest, record_type, refers_to."""
    folder = f"{storage.new_run_dir(spark, 'warc')}/archives"
    write_archives(read_source(spark, root, "pages"), folder)
    page = lambda c: F.regexp_extract(c, r"^urn:record:(-?\d+)$", 1).try_cast("long")
    return read_archives(spark, folder, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
