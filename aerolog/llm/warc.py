"""Web archives (WARC 1.1, one gzip member per record), written and read in parallel.

Writing marks a page as a revisit when an earlier page (smaller id) has the
same payload, so each payload is stored once. Reading is split by byte ranges:
a task looks for gzip's magic number from its range's start, takes a place for
a record when what unpacks there begins with a WARC header, and reads all
records that start inside its range. Archives of any size so spread over a
cluster without an index.

Defined cases: a null page is an empty payload; payloads under
``MIN_REVISIT_BYTES`` are always stored; rows that share the smallest id are
all stored; a page without an id has a record without one. A damaged record
fails the read, naming file and place.
"""

from __future__ import annotations

import gzip
import zlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.sharedfiles import create, new_name, open_at

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
HEAD_BYTES = 4096  # enough packed bytes for a record's first line
MAGIC = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "path string, offset long, record_type string, record_id string, uri string, payload_digest string, payload_bytes long, refers_to string, payload binary"


def payloads(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, uri, payload, digest, first): ``first`` is the page that a revisit refers to, else null."""
    payload = F.coalesce(F.encode(F.col(f"`{html_col}`"), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("uri"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Which pages revisit which is found on ids and digests alone; payloads
    # then move once, spread by page, however many pages share one.
    keys = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("id", "digest")
    firsts = keys.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages")
    later = F.col("first").isNotNull() & (F.col("id").isNull() | (F.col("id") > F.col("first")))
    revisits = keys.join(firsts, "digest").where(later).distinct()
    revisits = revisits.withColumnsRenamed({"id": "revisit_id", "digest": "revisit_digest"})
    same = rows["id"].eqNullSafe(revisits["revisit_id"]) & (rows["digest"] == revisits["revisit_digest"])
    return rows.join(revisits, same, "left").drop("revisit_id", "revisit_digest")


def _record(date: str, page, uri, payload: bytes, digest: str, first) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": None if page is None else f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri and uri.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if first is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if first is None else f"<urn:page:{first}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(rows: DataFrame, folder: str) -> DataFrame:
    """Writes the rows of ``payloads``, one archive for each partition, and returns (path, bytes, records)."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        out, path, size, records = None, None, 0, 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("id", "uri", "payload", "digest", "first"))):
                if out is None:
                    path = new_name(folder, ".warc.gz")
                    out = create(path)
                member = _record(date, *(value.as_py() for value in row))
                out.write(member)
                size, records = size + len(member), records + 1
        if out:
            out.close()
            yield pa.record_batch([pa.array([path]), pa.array([size]), pa.array([records])], names=["path", "bytes", "records"])

    rows.select("id", "uri", "payload", "digest", "first").mapInArrow(write, "path string, bytes long, records long").write.parquet(f"{folder}/written")
    return rows.sparkSession.read.parquet(f"{folder}/written")


def _members(path: str, start: int, stop: int):
    """(place, plain bytes) of the records that start in the byte range."""
    file = open_at(path)
    size = file.size()

    def unpack(place: int, most: int | None = None) -> tuple[bytes, int]:
        """What the member at ``place`` holds, or its first ``most`` bytes, and where it ends."""
        unpacker, parts, at = zlib.decompressobj(31), [], place
        file.seek(place)
        while not unpacker.eof:
            packed = file.read(READ_BYTES if most is None else HEAD_BYTES)
            if not packed:
                raise zlib.error("the file ends inside a record")
            at += len(packed)
            parts.append(unpacker.decompress(packed, most or 0))
            if most:
                break
        return b"".join(parts), at - len(unpacker.unused_data)

    def is_record(place: int) -> bool:
        try:
            return unpack(place, 16)[0].startswith(b"WARC/")
        except zlib.error:
            return False

    def find(place: int) -> int:
        """The first record at or after ``place``, or the range's end."""
        while place < stop:
            file.seek(place)
            block = file.read(READ_BYTES)
            at = block.find(MAGIC)
            while at >= 0:
                if place + at >= stop or is_record(place + at):
                    return place + at
                at = block.find(MAGIC, at + 1)
            if place + len(block) >= size:
                break
            place += len(block) - len(MAGIC) + 1
        return stop

    place = find(start)
    while place < stop:
        try:
            plain, end = unpack(place)
        except zlib.error as err:
            raise ValueError(f"damaged record in {path} at byte {place}: {err}") from err
        yield place, plain
        place = end if end >= stop or is_record(end) else find(end)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _parse(path: str, place: int, plain: bytes) -> dict:
    head, _, rest = plain.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    stored = fields["warc-type"] != "revisit"
    return {
        "path": path,
        "offset": place,
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        "payload_bytes": len(payload) if stored else int(_fields(http).get("content-length", 0)),
        "refers_to": fields.get("warc-refers-to"),
        "payload": payload if stored else None,
    }


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives in ``files`` (path, bytes), as RECORD says."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long")))
    ranges = files.where("bytes > 0").select("path", starts.alias("start"))
    schema = pa.schema(
        [("path", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()), ("uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())]
    )

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rows, size = [], 0
                for place, plain in _members(path, start, start + split_bytes):
                    rows.append(_parse(path, place, plain))
                    size += len(plain)
                    if size >= READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    # A task for each range: there are few, and each stands for much work.
    return ranges.repartitionByRange(max(1, ranges.count()), "path", "start").mapInArrow(read, RECORD)
