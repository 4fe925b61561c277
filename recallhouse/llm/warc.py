"""Web archives (WARC): write pages as records in segments, read them back and reassemble the segments.

A record's block is an HTTP response with chunked transfer framing. A block that is
longer than a segment continues in further records, which name the first one as
their origin and count up; the last tells the total length. Pages whose payload
another page has already are written as revisits, without payload.

Archives go through Spark's own writer and reader, so they can be in any store.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 8192
CHUNK_BYTES = 4096
#: Bounds an archive's size, as a record's size is bounded by a segment.
RECORDS_PER_ARCHIVE = 5000
#: Payloads below this size are never written as revisits.
LEAST_REVISIT_BYTES = 100
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8_000_000


def with_originals(pages: DataFrame, payload: Column) -> DataFrame:
    """``pages`` with payload, digest and refers_to: the smallest page_id with the same payload, null for that page.

    Payloads below LEAST_REVISIT_BYTES refer to none. Rows that share the smallest page_id, or
    of which none has one, all refer to none. Only digests that occur more
    than once are joined back; a digest that very many pages share is one row there.
    """
    hashed = pages.withColumn("payload", F.coalesce(payload.cast("binary"), F.lit(b""))).withColumn(
        "digest", F.sha2("payload", 256))
    shared = hashed.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy(F.col("digest").alias("_digest")).agg(
        F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return hashed.join(shared, hashed["digest"] == shared["_digest"], "left").withColumn(
        "refers_to", F.when(~F.col("_first").eqNullSafe(F.col("page_id")), F.col("_first"))).drop("_digest", "_first")


def _chunked(payload: bytes) -> bytes:
    chunks = (payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join([*(b"%x\r\n%s\r\n" % (len(c), c) for c in chunks), b"0\r\n\r\n"])


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> Iterator[bytes]:
    """The records of a page, without the two line ends that follow each.

    Records have names of their own, as pages may share an id or have none. The page's id is a field, and a revisit names the page
    that has its payload.
    """
    record = uuid.uuid4()
    name = f"<urn:uuid:{record}>"
    first = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name, "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()) if url else None, "WARC-Payload-Digest": f"sha256:{digest}", "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        yield _record(first | {"WARC-Profile": _SAME_PAYLOAD, "Refers-To-Page-ID": refers_to}, _HTTP)
        return
    block = _HTTP + _chunked(payload)
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    yield _record(first | ({"WARC-Segment-Number": 1} if len(parts) > 1 else {}), parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(record, str(number))}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
        }, part)


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, payload, digest, refers_to) as gzipped archives in the new folder ``path``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                rows = whole.slice(start, 500).to_pylist()
                yield pa.RecordBatch.from_pydict({"record": [r for page in rows for r in page_records(**page, date=date)]})

    rows = pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "record binary")
    rows.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option(
        "maxRecordsPerFile", RECORDS_PER_ARCHIVE).option("compression", "gzip").text(path)


def _parsed(archive: io.BufferedIOBase) -> Iterator[dict]:
    while line := archive.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        whole = lambda name: int(fields[name]) if fields.get(name) else None
        yield {
            "record_id": fields.get("warc-record-id"), "type": fields.get("warc-type"),
            "origin": fields.get("warc-segment-origin-id"), "number": whole("warc-segment-number"),
            "total": whole("warc-segment-total-length"), "page_id": whole("page-id"), "refers_to": whole("refers-to-page-id"),
            "digest": fields.get("warc-payload-digest"), "block": archive.read(int(fields.get("content-length", 0))),
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzipped archives in ``path``, segments apart."""
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("origin", pa.string()), ("number", pa.int32()),
                        ("total", pa.int64()), ("page_id", pa.int64()), ("refers_to", pa.int64()), ("digest", pa.string()), ("block", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                with io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))) as archive:
                    for record in _parsed(archive):
                        rows.append(record)
                        held += len(record["block"])
                        if held > _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        run, "record_id string, type string, origin string, number int, total long, page_id long, refers_to long, digest string, block binary")


def reassemble(records: DataFrame) -> DataFrame:
    """One row per origin: record_id, type, page_id, refers_to, digest, blocks (in order) and complete.

    Records without a segment number pass as they are. Segments are grouped by
    their origin's identifier and ordered by number. They are complete if the numbers run
    from 1 without a gap, the last gives the total length and the blocks add up to it. A
    segment that was archived twice counts once. Continuations without
    their first segment are incomplete, too, with null type.
    """
    single = records.where("number IS NULL").select(
        "record_id", "type", "page_id", "refers_to", "digest", F.array("block").alias("blocks"), F.lit(True).alias("complete"))
    first = F.col("number") == 1
    grouped = records.where("number IS NOT NULL").groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *[F.max(F.when(first, F.col(c))).alias(c) for c in ("type", "page_id", "refers_to", "digest")], F.max("total").alias("total"),
        F.sort_array(F.collect_set(F.struct("number", "block"))).alias("parts"))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    in_order = F.transform("parts", lambda p: p["number"]) == F.sequence(F.lit(1), F.size("parts"))
    return single.unionByName(grouped.select(
        "record_id", "type", "page_id", "refers_to", "digest", F.col("parts.block").alias("blocks"),
        F.coalesce(in_order & (length == F.col("total")), F.lit(False)).alias("complete")))


def http_payload(message: bytes) -> bytes | None:
    """The body of an HTTP response, without its chunked framing; None if a chunk is cut off or malformed."""
    head, _, body = message.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    chunks, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(chunks)
        chunk = body[end + 2:end + 2 + size]
        if len(chunk) < size:
            return None
        chunks.append(chunk)
        at = end + size + 4
    return None


def payloads(whole: DataFrame) -> DataFrame:
    """record_id, type, page_id, refers_to, digest and payload of reassembled records.

    The payload is null for revisits, incomplete records and broken framing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for big in batches:
            for start in range(0, big.num_rows, 1000):
                batch = big.slice(start, 1000)
                bodies = [http_payload(b"".join(r["blocks"])) if r["complete"] and r["type"] == "response" else None
                          for r in batch.select(["type", "blocks", "complete"]).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(bodies, pa.binary())],
                                                 [*batch.schema.names[:5], "payload"])

    return whole.select("record_id", "type", "page_id", "refers_to", "digest", "blocks", "complete").mapInArrow(
        run, "record_id string, type string, page_id long, refers_to long, digest string, payload binary")
