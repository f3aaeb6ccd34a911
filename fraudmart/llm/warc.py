"""Web archives (WARC 1.1): write pages as records, read records back and put segmented ones together.

Responses are stored with chunked transfer framing. A block longer than a segment continues in further
records, which may lie anywhere in the archives; they name the record they belong to and their number in it.
"""

from __future__ import annotations

import datetime
import gzip
import hashlib
import re
import sys
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fraudmart.llm.tables import lookup, stored
from fraudmart.session import ship_by_value

LEAST_SHARED_BYTES = 100
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 2000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BREAK = b"\r\n\r\n"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(payload[i:i + size]), payload[i:i + size]) for i in range(0, len(payload), size)]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; a ValueError if the framing is broken or ends early."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        at = end + 2
        if not size:
            return b"".join(parts)
        if body[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk does not end where it should")
        parts.append(body[at:at + size])
        at += size + 2


def record(fields: dict[str, str | int | None], block: bytes) -> bytes:
    """One record without the line breaks after it. Line breaks within a field become spaces."""
    lines = [f"{k}: {re.sub(r'[\r\n]+', ' ', str(v))}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode() + BREAK + block


def page_records(page: int | None, url: str | None, payload: bytes, refers_to: int | None, digest: str, date: str,
                 segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """A page's records: a response in as many segments as it needs, or a revisit that refers to another page."""
    name = f"<urn:uuid:{uuid.uuid4()}>"
    common = {"WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{digest}", "Page-Id": page}
    kind = {"Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        return [record({"WARC-Type": "revisit", "WARC-Record-ID": name, "WARC-Profile": PROFILE, "Refers-To-Page-Id": refers_to}
                       | common | kind, HTTP_HEAD + b"\r\n")]
    block = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        return [record({"WARC-Type": "response", "WARC-Record-ID": name} | common | kind, block)]
    out = [record({"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Segment-Number": 1} | common | kind, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        out.append(record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Segment-Number": number,
                           "WARC-Segment-Origin-ID": name, "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}
                          | common, part))
    return out


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                   segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record per page into archives under `folder`.

    Of pages with equal payloads of at least LEAST_SHARED_BYTES, the one with the smallest id is stored and the
    others are revisits of it. Null html is an empty payload. Pages without an id are always stored.
    """
    base = pages.select(pages[f"`{id_column}`"].cast("long").alias("page"), pages[f"`{url_column}`"].cast("string").alias("url"),
                        F.coalesce(pages[f"`{html_column}`"].cast("string"), F.lit("")).cast("binary").alias("payload"))
    base = base.withColumn("digest", F.sha2("payload", 256))
    first = (base.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
             .agg(F.min("page").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for i in range(batch.num_rows):
                page, url, payload, digest, refers_to = (column[i].as_py() for column in batch.columns)
                out += page_records(page, url, payload, refers_to, digest, date, segment_bytes)
                size += len(payload)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                    out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    told = base.join(lookup(stored(first, "shared-payloads")), "digest", "left").select(
        "page", "url", "payload", "digest", F.when(F.col("page") > F.col("first"), F.col("first")).alias("refers_to"))
    # The text writer passes bytes on as they are, and ends each record with the two line breaks it needs.
    (told.mapInArrow(encode, "record binary").select(F.col("record").cast("string"))
     .write.mode("overwrite").option("lineSep", BREAK.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, with names in lower case, and the block of each record of an archive."""
    if archive[:2] == b"\x1f\x8b":
        archive = gzip.decompress(archive)
    at = archive.find(b"WARC/")
    while 0 <= at < len(archive):
        end = archive.index(BREAK, at)
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start, size = end + 4, int(fields["content-length"])
        yield fields, archive[start:start + size]
        at = start + size
        while archive[at:at + 2] == b"\r\n":
            at += 2


PARTS = "origin string, segment int, total long, type string, page long, refers_to long, digest string, block binary"
PAGES = "page_id long, record_type string, refers_to long, payload_digest string, payload binary, complete boolean"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages in all archives under `folder`, each put together from its segments.

    `complete` is false, and the payload null, where a segment is missing, the total length differs, the
    chunked framing is broken or the payload does not have its digest. A revisit has no payload of its own.
    """
    def parse(segmented: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for archive in batch.column(0):
                    rows = [segment(f, block) for f, block in parse_records(archive.as_py())
                            if f.get("warc-type") in ("response", "revisit", "continuation") and ("warc-segment-number" in f) == segmented]
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA)
        return run

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                payload, complete = None, r["type"] == "revisit"
                numbers = [p["segment"] for p in r["parts"]]
                block = b"".join(p["block"] for p in r["parts"])
                if r["type"] == "response" and (numbers == [0] or numbers == [*range(1, len(numbers) + 1)] and r["total"] == len(block)):
                    head, _, body = block.partition(BREAK)
                    try:
                        payload = unchunked(body) if b"\r\ntransfer-encoding: chunked" in head.lower() else body
                        complete = not r["digest"] or hashlib.sha256(payload).hexdigest() == r["digest"]
                    except ValueError:
                        complete = False
                rows.append({"page_id": r["page"], "record_type": r["type"], "refers_to": r["refers_to"], "payload_digest": r["digest"],
                             "payload": payload if complete else None, "complete": complete})
            yield pa.RecordBatch.from_pylist(rows, RESULT)

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    lead = F.when(F.col("type") != "continuation", F.struct("type", "page", "refers_to", "digest"))
    # Only what is segmented has to be shuffled.
    whole = files.mapInArrow(parse(False), PARTS).select(F.array(F.struct("segment", "block")).alias("parts"), "total", "type", "page", "refers_to", "digest")
    joined = (files.mapInArrow(parse(True), PARTS).groupBy("origin")
              .agg(F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"), F.max("total").alias("total"), F.max(lead).alias("lead"))
              .select("parts", "total", "lead.*"))
    return whole.unionByName(joined).mapInArrow(assemble, PAGES)


def segment(f: dict[str, str], block: bytes) -> dict:
    """A record as a row of PARTS."""
    number = lambda name: int(f[name]) if name in f else None
    return {"origin": f.get("warc-segment-origin-id", f.get("warc-record-id")), "segment": number("warc-segment-number") or 0,
            "total": number("warc-segment-total-length"), "type": f["warc-type"], "page": number("page-id"),
            "refers_to": number("refers-to-page-id"), "digest": f.get("warc-payload-digest", "").removeprefix("sha256:"), "block": block}


SCHEMA = pa.schema([("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("type", pa.string()), ("page", pa.int64()),
                    ("refers_to", pa.int64()), ("digest", pa.string()), ("block", pa.binary())])
RESULT = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                    ("payload", pa.binary()), ("complete", pa.bool_())])

ship_by_value(sys.modules[__name__])
