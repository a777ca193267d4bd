"""Writes web pages as WARC archives and reads them back.

Responses are stored as servers send them, in chunked transfer framing; long ones are
split into segments, so that archive files stay small however large a page is. Pages
whose payload was stored before become revisit records. Reading groups the continuation
records by the record they continue, puts them in order, verifies the total length and
the payload digest, and removes the transfer framing.

Archives are written and read by Spark's own text and binary file sources, so they can
lie in any store that Spark reaches.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltledger.session import new_run_dir

SEGMENT_BYTES = 32 << 10  # of a response in one record
CHUNK_BYTES = 4 << 10
RECORDS_PER_FILE = 1000
REVISIT_BYTES = 100  # smaller payloads are stored again
_RECORD = ("record_id string, type string, uri string, refers_to string, payload binary, payload_bytes long, "
           "payload_digest string, page_id string, refers_to_page string")
_SEGMENT = "origin string, number int, total long, uri string, digest string, page_id string, block binary"


class DamagedArchive(ValueError):
    """A record that is incomplete or does not match its digest."""


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(c), c) for i in range(0, len(payload), CHUNK_BYTES)
             if (c := payload[i:i + CHUNK_BYTES])]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(framed: bytes) -> bytes:
    """The payload without its chunked framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = framed.find(b"\r\n", at)
        if end < 0:
            raise DamagedArchive("a chunk has no size line")
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if framed[end + 2 + size:end + 4 + size] != b"\r\n":
            raise DamagedArchive("a chunk is shorter than it says")
        parts.append(framed[end + 2:end + 2 + size])
        at = end + 4 + size


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _page(value: object) -> str | None:
    """A page id as the value of a header; a missing one has no header."""
    return None if value is None else quote(str(value), safe="")


def _records(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    http = "application/http; msgtype=response"
    for batch in batches:
        out: list[bytes] = []
        for record, page, url, html, digest, first in zip(*(batch.column(c).to_pylist() for c in range(6)), strict=True):
            # A line break in an address would end its header line.
            url = None if url is None else "".join(url.splitlines())
            own = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:uuid:{record}>", "WARC-Date": date,
                   "Page-ID": _page(page), "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": http}
            payload = (html or "").encode()
            if first is not None:
                own |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:uuid:{first['record']}>",
                        "Refers-To-Page-ID": _page(first["page_id"]),
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                out.append(_record(own, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)))
                continue
            block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
            block += chunked(payload)
            pieces = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
            if len(pieces) == 1:
                out.append(_record(own, block))
                continue
            out.append(_record(own | {"WARC-Segment-Number": 1}, pieces[0]))
            for number, piece in enumerate(pieces[1:], 2):
                out.append(_record({
                    "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid4()}>", "WARC-Date": date,
                    "WARC-Segment-Origin-ID": f"<urn:uuid:{record}>", "WARC-Segment-Number": number,
                    "WARC-Segment-Total-Length": len(block) if number == len(pieces) else None}, piece))
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])


def write_archives(pages: DataFrame, path: str, captured: datetime | None = None) -> None:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files into the new folder ``path``.

    The payload is the page's HTML in UTF-8, a null one empty. Of equal payloads of at
    least 100 bytes, the page with the smallest id is stored and the others revisit it.
    Repeated rows and rows without a page id each have a record; other columns are ignored.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    own = pages.select(F.expr("uuid()").alias("record"), "page_id", "url", "html",
                       F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    # Stored, so that revisits refer to the ids that are written; as tightly as page texts allow.
    copy = new_run_dir(pages.sparkSession, "pages")
    own.write.option("compression", "zstd").parquet(copy)
    own = pages.sparkSession.read.schema(own.schema).parquet(copy)
    place = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "record")
    repeated = (own.filter(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    marked = own.join(repeated, "digest", "left").select(
        "record", "page_id", "url", "html", "digest",
        F.when(F.col("first.record") != F.col("record"), F.col("first")).alias("first"))
    (marked.mapInArrow(lambda batches: _records(batches, date), "value binary")
     .select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def records_in(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and block of each record of one archive file."""
    if archive[:2] == b"\x1f\x8b":
        archive = gzip.decompress(archive)
    at = 0
    while at < len(archive):
        end = archive.find(b"\r\n\r\n", at)
        if end < 0 or not archive.startswith(b"WARC/", at):
            raise DamagedArchive(f"no record at byte {at}")
        lines = archive[at:end].decode().split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        size = int(fields["content-length"])
        at = end + 4 + size
        if archive[at:at + 4] != b"\r\n\r\n":
            raise DamagedArchive(f"a record ends early, at byte {at}")
        yield fields, archive[end + 4:at]
        at += 4


def _response(fields: dict[str, str], block: bytes) -> dict:
    """A row of the result from a record's headers and its whole HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    http = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("latin-1").split("\r\n"))}
    row = {"record_id": fields["warc-record-id"].strip("<>"), "type": fields["warc-type"],
           "uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
           "payload": None, "payload_bytes": int(http.get("content-length", 0)),
           "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
           **{column: unquote(fields[name]) if fields.get(name) is not None else None
              for column, name in (("page_id", "page-id"), ("refers_to_page", "refers-to-page-id"))}}
    if fields["warc-type"] == "response":
        payload = unchunked(body) if http.get("transfer-encoding", "").lower() == "chunked" else body
        if row["payload_digest"] not in (None, hashlib.sha256(payload).hexdigest()):
            raise DamagedArchive(f"{row['record_id']} does not match its digest")
        row |= {"payload": payload, "payload_bytes": len(payload)}
    return row


def _whole(files: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Records that are not segmented."""
    for file in _files(files):
        rows = [_response(fields, block) for fields, block in records_in(file)
                if "warc-segment-number" not in fields and fields["warc-type"] in ("response", "revisit")]
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _segments(files: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for file in _files(files):
        rows = [{"origin": fields.get("warc-segment-origin-id", fields["warc-record-id"]).strip("<>"),
                 "number": int(fields["warc-segment-number"]), "uri": fields.get("warc-target-uri"),
                 "total": int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None,
                 "digest": fields.get("warc-payload-digest"), "page_id": fields.get("page-id"), "block": block}
                for fields, block in records_in(file) if "warc-segment-number" in fields]
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for content in batch.column(0):
            yield content.as_py()


def _assembled(segments: pa.Table, schema: pa.Schema) -> pa.Table:
    """The response whose segments these are."""
    rows = sorted(segments.to_pylist(), key=lambda r: r["number"])
    block = b"".join(r["block"] for r in rows)
    if [r["number"] for r in rows] != list(range(1, len(rows) + 1)) or rows[-1]["total"] != len(block):
        raise DamagedArchive(f"{rows[0]['origin']} lacks segments")
    fields = {"warc-record-id": rows[0]["origin"], "warc-type": "response", "warc-target-uri": rows[0]["uri"],
              "warc-payload-digest": rows[0]["digest"] or "", "page-id": rows[0]["page_id"]}
    return pa.Table.from_pylist([_response(fields, block)], schema=schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All responses and revisits in the WARC files of a folder, with whole, unframed payloads.

    A revisit has no payload of its own, but its size and digest. An incomplete or
    altered record fails the read with :class:`DamagedArchive`.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    files = spark.read.format("binaryFile").load(path).select("content")
    empty = spark.createDataFrame([], _RECORD)
    record, segment = to_arrow_schema(empty.schema), to_arrow_schema(spark.createDataFrame([], _SEGMENT).schema)
    whole = files.mapInArrow(lambda batches: _whole(batches, record), _RECORD)
    # Few pages are segmented: reading twice is cheaper than moving every page.
    joined = (files.mapInArrow(lambda batches: _segments(batches, segment), _SEGMENT)
              .groupBy("origin").applyInArrow(lambda table: _assembled(table, record), _RECORD))
    return whole.unionByName(joined)


def archive_digests(records: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Size, digest and record type of each archived page, and the page a revisit refers to."""
    return records.select(F.col("page_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest",
                          F.col("type").alias("record_type"), F.col("refers_to_page").cast(id_type).alias("refers_to"))
