"""Crawled pages in WARC archives: writing them, and putting their payloads together again.

Each page becomes one HTTP response record.  Bodies longer than ``chunk`` bytes carry
chunked transfer framing.  A record longer than ``segment`` bytes is cut: its first part
is followed by continuation records, which name it as their origin, count up from two,
and end with the total length.  A page whose payload another page holds as well becomes a
revisit record without a body.

The parts of a record may lie in any files of the archive.  Reading groups them by origin,
orders them by number, verifies the total length, and then takes the framing off.  Records
in one piece, usually nearly all, are neither shuffled nor copied; the files are read twice instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.llm.tables import saved

RECORDS_PER_FILE = 4096
_BATCH_BYTES = 8 << 20
_END = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, number int, origin string, total_length long, body binary")


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode("utf-8", "surrogatepass") + block


def chunked(body: bytes, size: int) -> bytes:
    """``body`` with chunked transfer framing."""
    pieces = [body[at : at + size] for at in range(0, len(body), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(piece), piece) for piece in [*pieces, b""])


def unchunked(framed: bytes) -> bytes | None:
    """The body inside chunked transfer framing; None if the framing is broken or ends early."""
    pieces, at = [], 0
    while (line := framed.find(b"\r\n", at)) >= 0:
        try:
            size = int(framed[at:line].partition(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(pieces)
        at = line + 2 + size
        if size < 0 or framed[at : at + 2] != b"\r\n":
            return None
        pieces.append(framed[line + 2 : at])
        at += 2
    return None


def page_records(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, segment: int, chunk: int) -> list[bytes]:
    """The records of one page: a revisit, or a response with its continuations."""
    name = f"<urn:page:{page_id}:{digest}>"
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": name, "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    sized = head + b"Content-Length: %d\r\n\r\n" % len(payload)
    if refers_to:
        return [_record(fields | {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}:{digest}>"}, sized)]
    block = sized + payload if len(payload) <= chunk else head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload, chunk)
    if len(block) <= segment:
        return [_record(fields, block)]
    parts = [block[at : at + segment] for at in range(0, len(block), segment)]
    more = [{"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{digest}:{n}>", "WARC-Date": fields["WARC-Date"],
             "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": n} for n in range(2, len(parts) + 1)]
    more[-1]["WARC-Segment-Total-Length"] = len(block)
    return [_record(f, part) for f, part in zip([fields | {"WARC-Segment-Number": 1}, *more], parts)]


def write_archives(pages: DataFrame, path: str, least: int = 1000, segment: int = 1 << 15, chunk: int = 1 << 13) -> None:
    """Write ``pages`` (page_id, url, html) to new WARC files in the folder ``path``.

    Of pages with equal payloads of at least ``least`` bytes, the one with the largest
    page_id is a response and the others revisit it.  A missing html is an empty payload.
    A missing url is left out; blanks and control characters in it become %20.  Rows that
    repeat a page_id have a record each.  A missing page_id is written as ``none``.  Record
    names hold page_id and payload digest: ``<urn:page:PAGE_ID:DIGEST>``.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")))
    shared = (pages.filter(F.octet_length("html") >= least).groupBy(digest.alias("digest"))
              .agg(F.max("page_id").alias("kept"), F.count("*").alias("pages")).filter("pages > 1").select("digest", "kept"))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"), digest.alias("digest"))
    rows = rows.join(saved(shared, "shared-payloads"), "digest", "left")
    older = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))
    rows = rows.select(F.coalesce(F.col("page_id").cast("string"), F.lit("none")), "url", "payload", "digest", F.when(older, F.col("kept")).cast("string"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                found = page_records(*[column[i].as_py() for column in batch.columns], segment, chunk)
                done += found
                size += sum(map(len, found))
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["value"])
                    done, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["value"])

    (rows.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", _END.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _head(data: bytes, at: int) -> tuple[dict[str, str], int]:
    """The named fields after the first line at ``at``, and where their block begins."""
    end = data.find(_END, at)
    if end < 0:
        return {}, len(data)
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}, end + len(_END)


def http_payload(block: bytes) -> tuple[bytes | None, int | None]:
    """The body of an HTTP response without its framing, and the length that its head states."""
    fields, at = _head(block, 0)
    length = int(fields["content-length"]) if fields.get("content-length", "").isdigit() else None
    if fields.get("transfer-encoding", "").lower() == "chunked":
        return unchunked(block[at:]), length
    return block[at:], length


def _records(data: bytes, segmented: bool) -> Iterator[tuple]:
    """Rows of ``_RECORD`` for the records of a file that are segmented, or for all others, whose bodies are payloads."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        fields, begin = _head(data, at)
        at = begin + int(fields.get("content-length", 0))
        number = fields.get("warc-segment-number")
        if bool(number) != segmented:
            continue
        block = data[begin:at]
        body, length = (block, None) if number else http_payload(block)
        if fields.get("warc-type") == "revisit":
            body = None
        elif not number:
            length = None if body is None else len(body)
        yield (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-refers-to"),
               fields.get("warc-payload-digest"), length, number and int(number), fields.get("warc-segment-origin-id"),
               int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None, body)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit in the WARC files of a folder.

    Columns: record_id, record_type, target_uri, refers_to, payload_digest, payload_bytes,
    payload.  The digest is the one that the record states.  A revisit has no payload and
    states its length.  A response whose parts are missing, repeat with other contents, or
    miss the stated total length has neither payload nor length.
    """
    types = (pa.string(),) * 5 + (pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.binary())
    names = [column.split()[0] for column in _RECORD.split(", ")]

    def records(segmented: bool) -> DataFrame:
        def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            for batch in batches:
                for content in batch["content"]:
                    rows, size = [], 0
                    for row in _records(content.as_py(), segmented):
                        rows.append(row)
                        size += len(row[-1] or b"") + 200
                        if size >= _BATCH_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch_of(rows)

        files = spark.read.format("binaryFile").load(path).filter("length > 0").select("content")
        return files.mapInArrow(parsed, _RECORD)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                block = one["payload"][0].as_py()
                payload = None if block is None else http_payload(block)[0]
                new = [pa.array([payload], pa.binary()), pa.array([None if payload is None else len(payload)], pa.int64())]
                yield pa.RecordBatch.from_arrays([*one.columns[:-2], *new], one.schema.names)

    rows = saved(records(segmented=True), "record-segments")
    told = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest"]
    whole = records(segmented=False).select(*told, F.col("body").alias("payload"), "payload_bytes")
    parts = (rows.filter("record_type = 'continuation'").groupBy(F.col("origin").alias("record_id"))
             .agg(F.array_sort(F.collect_set(F.struct("number", "total_length", "body"))).alias("parts")))
    first = rows.filter("number = 1").join(parts, "record_id", "left")
    block = F.concat(F.col("body").cast("string"), F.array_join(F.transform("parts", lambda p: p["body"].cast("string")), "")).cast("binary")
    in_order = F.transform("parts", lambda p: p["number"]) == F.sequence(F.lit(2), F.size("parts") + 1)
    complete = in_order & (F.octet_length(block) == F.element_at("parts", -1)["total_length"])
    joined = first.select(*told, F.when(complete, block).alias("payload"), F.lit(None).cast("long").alias("payload_bytes"))
    return whole.unionByName(joined.mapInArrow(decoded, joined.schema))
